"""Gold layer: the customer and product dimensions and the sales fact.

The dimensions keep the source semantics on purpose: every product version
is a dimension row and duplicate CRM customers are not removed, so the fact
multiplies a sales line by its product versions and its matching customers.
``starmart.plans.star`` builds the de-duplicated star used for analytics.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.codes import first_known
from starmart.functions.numbers import integer_value
from starmart.operators.surrogate import with_dense_key
from starmart.plans.silver import SILVER_TABLES, publish_silver_tables
from starmart.sources.catalog import Warehouse

DIM_CUSTOMER_COLUMNS = (
    "customer_key", "customer_id", "customer_number", "first_name", "last_name", "country",
    "marital_status", "gender", "birthdate", "create_date",
)
DIM_PRODUCT_COLUMNS = (
    "product_key", "product_id", "product_number", "product_name", "category_id", "category",
    "subcategory", "maintenance_flag", "product_line", "start_date",
)
FACT_COLUMNS = (
    "order_number", "product_key", "customer_id", "order_date", "ship_date", "due_date",
    "sales_amount", "quantity", "price",
)
# Surrogate key orderings: the business ordering column first, then every
# other output column, so the numbering is repeatable.
CUSTOMER_KEY_ORDER = DIM_CUSTOMER_COLUMNS[1:]
PRODUCT_KEY_ORDER = ("start_date", "product_number", "product_id", "product_name",
                     "category_id", "category", "subcategory", "maintenance_flag",
                     "product_line")


def customer_attributes(customers: DataFrame, demographics: DataFrame,
                        locations: DataFrame) -> DataFrame:
    """Merge the three customer sources (inner joins, no surrogate key yet).

    A customer missing from either ERP table drops out; repeated CRM rows
    multiply.  Gender comes from CRM unless unknown, then from ERP.
    """
    c, d, loc = customers.alias("c"), demographics.alias("d"), locations.alias("l")
    joined = (c.join(d, F.col("c.customer_key") == F.col("d.customer_number"), "inner")
               .join(loc, F.col("c.customer_key") == F.col("l.customer_number"), "inner"))
    return joined.select(
        F.col("c.customer_id"),
        F.col("c.customer_key").alias("customer_number"),
        F.col("c.first_name"),
        F.col("c.last_name"),
        F.col("l.country"),
        F.col("c.marital_status"),
        first_known(F.col("c.gender"), F.col("d.gender")).alias("gender"),
        F.col("d.birth_date").alias("birthdate"),
        F.col("c.create_date"),
    )


def customer_dimension(customers: DataFrame, demographics: DataFrame,
                       locations: DataFrame) -> DataFrame:
    """``dim_customer``: merged customers numbered 1..N by customer id as text."""
    attrs = customer_attributes(customers, demographics, locations)
    return with_dense_key(attrs, "customer_key", CUSTOMER_KEY_ORDER).select(*DIM_CUSTOMER_COLUMNS)


def product_attributes(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Every product version with its category attributes (left join, no key yet).

    Without a category match the attributes are NULL, distinct from the
    ``"None"`` maintenance flag of a known category.
    """
    p, k = products.alias("p"), categories.alias("k")
    joined = p.join(k, F.col("p.category_id") == F.col("k.category_id"), "left")
    return joined.select(
        F.col("p.product_id"), F.col("p.product_number"), F.col("p.product_name"),
        F.col("p.category_id"), F.col("k.category"), F.col("k.subcategory"),
        F.col("k.maintenance_flag"), F.col("p.product_line"), F.col("p.start_date"),
    )


def product_dimension(products: DataFrame, categories: DataFrame) -> DataFrame:
    """``dim_products``: versions numbered 1..N by day-first start date text.

    Day-first text sorts by day, then month, then year; that is the
    established key order and is kept.
    """
    attrs = product_attributes(products, categories)
    return with_dense_key(attrs, "product_key", PRODUCT_KEY_ORDER).select(*DIM_PRODUCT_COLUMNS)


def sales_fact(sales: DataFrame, dim_products: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """``fact_sales``: each sales line resolved against both dimensions (left joins).

    A product with k versions gives k rows.  The customer id is matched as a
    number (``'007'`` matches 7) and the dimension's text id is output, NULL
    when unmatched.
    """
    s = sales.alias("s")
    p = dim_products.select("product_number", "product_key").alias("p")
    c = dim_customer.select(
        F.col("customer_id"), integer_value(F.col("customer_id")).alias("customer_value")
    ).alias("c")
    joined = (s.join(p, F.col("s.product_number") == F.col("p.product_number"), "left")
               .join(c, F.col("s.customer_id") == F.col("c.customer_value"), "left"))
    return joined.select(
        F.col("s.order_number"), F.col("p.product_key"), F.col("c.customer_id"),
        F.col("s.order_date"), F.col("s.ship_date"), F.col("s.due_date"),
        F.col("s.sales_amount"), F.col("s.quantity"), F.col("s.price"),
    )


def build_customer_dimension(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Build ``dim_customer`` from the saved silver tables and publish it."""
    dim = customer_dimension(
        warehouse.read(spark, "silver", SILVER_TABLES["crm_cust_info"]),
        warehouse.read(spark, "silver", SILVER_TABLES["erp_cust_az12"]),
        warehouse.read(spark, "silver", SILVER_TABLES["erp_loc_a101"]),
    )
    warehouse.publish(dim, "gold", "dim_customer")
    return warehouse.read(spark, "gold", "dim_customer")


def build_product_dimension(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Build ``dim_products`` from the saved silver tables and publish it."""
    dim = product_dimension(
        warehouse.read(spark, "silver", SILVER_TABLES["crm_prd_info"]),
        warehouse.read(spark, "silver", SILVER_TABLES["erp_px_cat_g1v2"]),
    )
    warehouse.publish(dim, "gold", "dim_products")
    return warehouse.read(spark, "gold", "dim_products")


def build_sales_fact(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Build ``fact_sales`` from saved silver sales and the saved dimensions."""
    fact = sales_fact(
        warehouse.read(spark, "silver", SILVER_TABLES["crm_sales_details"]),
        warehouse.read(spark, "gold", "dim_products"),
        warehouse.read(spark, "gold", "dim_customer"),
    )
    warehouse.publish(fact, "gold", "fact_sales")
    return warehouse.read(spark, "gold", "fact_sales")


def gold_dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the three customer silver tables, then ``dim_customer``; return it."""
    wh = Warehouse.for_session(spark)
    publish_silver_tables(spark, source_dir, ("crm_cust_info", "erp_cust_az12", "erp_loc_a101"), wh)
    return build_customer_dimension(spark, wh)


def gold_dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the product and category silver tables, then ``dim_products``; return it."""
    wh = Warehouse.for_session(spark)
    publish_silver_tables(spark, source_dir, ("crm_prd_info", "erp_px_cat_g1v2"), wh)
    return build_product_dimension(spark, wh)


def gold_fact_sales(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Write silver, both dimensions, then the fact from the saved dimensions."""
    wh = warehouse or Warehouse.for_session(spark)
    publish_silver_tables(spark, source_dir, tuple(SILVER_TABLES), wh)
    with ThreadPoolExecutor(max_workers=2) as pool:
        for future in [pool.submit(build_customer_dimension, spark, wh),
                       pool.submit(build_product_dimension, spark, wh)]:
            future.result()
    return build_sales_fact(spark, wh)
