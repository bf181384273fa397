"""The de-duplicated star used by analytics.

The gold tables reproduce the source semantics, which multiply a sales line
by every product version and every duplicate customer.  Analytics instead
resolve each sales line to one current product version and one customer
profile:

* ``current_products`` keeps, per product number, the version with the latest
  start date, then the largest numeric product id, then the largest product
  key.  Because the product key follows the dimension's sort order, "largest
  key" is the maximum of that sort order, so no key needs computing.
* ``deduplicated_customers`` keeps, per numeric customer id, the profile with
  the latest creation date, then the smallest customer key (the minimum of the
  dimension's sort order).
* ``current_star_sales`` joins every silver sales line to both, never
  multiplying a line.

All reductions are ``max_by``/``min_by`` aggregates (partial aggregation on
the map side, then one shuffle on the grouping key).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.codes import UNKNOWN
from starmart.functions.dates import parse_day_first
from starmart.functions.numbers import integer_value
from starmart.plans.gold import (
    CUSTOMER_KEY_ORDER, DIM_CUSTOMER_COLUMNS, DIM_PRODUCT_COLUMNS, PRODUCT_KEY_ORDER,
    customer_attributes, customer_dimension, product_attributes, product_dimension,
)
from starmart.plans.silver import dated_sales_frame, silver_frame
from starmart.sources.catalog import Warehouse

STAR_COLUMNS = ("order_number", "product_number", "customer_id", "order_date", "sales_amount",
                "quantity", "price", "category", "product_line", "country")


def _struct(names) -> Column:
    return F.struct(*[F.col(n) for n in names])


def _latest_version_order(keyed: bool) -> Column:
    """Sort key whose maximum is the current version of a product.

    The dimension's sort order stands in for the product key; when the key
    is present it breaks the remaining ties (identical repeated rows).
    """
    order = (*PRODUCT_KEY_ORDER, "product_key") if keyed else PRODUCT_KEY_ORDER
    return F.struct(parse_day_first(F.col("start_date")).alias("d"),
                    integer_value(F.col("product_id"), "decimal(38,0)").alias("i"),
                    _struct(order).alias("k"))


def _latest_profile_order(keyed: bool) -> Column:
    """Sort key whose minimum is the kept profile of a customer id."""
    newest_first = F.coalesce(-F.unix_date(F.col("create_date")), F.lit(2**31 - 1))
    order = (*CUSTOMER_KEY_ORDER, "customer_key") if keyed else CUSTOMER_KEY_ORDER
    return F.struct(newest_first.alias("d"), _struct(order).alias("k"))


def reduce_to_current(products: DataFrame) -> DataFrame:
    """One row per product number: the current version (see module docstring)."""
    cols = list(products.columns)
    return (products.groupBy("product_number")
            .agg(F.max_by(_struct(cols), _latest_version_order("product_key" in cols)).alias("r"))
            .select(*[F.col(f"r.{c}") for c in cols]))


def reduce_to_latest_profile(customers: DataFrame) -> DataFrame:
    """One row per integer customer id: the most recently created profile."""
    cols = list(customers.columns)
    numeric = customers.withColumn("__id", integer_value(F.col("customer_id")))
    return (numeric.where(F.col("__id").isNotNull()).groupBy("__id")
            .agg(F.min_by(_struct(cols), _latest_profile_order("customer_key" in cols)).alias("r"))
            .select(F.col("__id").alias("customer_id"),
                    *[F.col(f"r.{c}") for c in cols if c != "customer_id"]))


def product_attrs(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_attributes(silver_frame(spark, source_dir, "crm_prd_info"),
                              silver_frame(spark, source_dir, "erp_px_cat_g1v2"))


def customer_attrs(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_attributes(silver_frame(spark, source_dir, "crm_cust_info"),
                               silver_frame(spark, source_dir, "erp_cust_az12"),
                               silver_frame(spark, source_dir, "erp_loc_a101"))


def current_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current product versions, without surrogate keys (cheap form for joins)."""
    return reduce_to_current(product_attrs(spark, source_dir))


def deduplicated_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """One profile per numeric customer id, without surrogate keys."""
    return reduce_to_latest_profile(customer_attrs(spark, source_dir))


def current_product_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """``dim_products`` reduced to one current version per product number."""
    dim = product_dimension(silver_frame(spark, source_dir, "crm_prd_info"),
                            silver_frame(spark, source_dir, "erp_px_cat_g1v2"))
    cur = reduce_to_current(dim)
    return cur.select("product_number", *[c for c in DIM_PRODUCT_COLUMNS if c != "product_number"])


def customer_dimension_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """``dim_customer`` reduced to one profile per numeric customer id."""
    dim = customer_dimension(silver_frame(spark, source_dir, "crm_cust_info"),
                             silver_frame(spark, source_dir, "erp_cust_az12"),
                             silver_frame(spark, source_dir, "erp_loc_a101"))
    return reduce_to_latest_profile(dim).select(*DIM_CUSTOMER_COLUMNS[1:2], "customer_key",
                                                *DIM_CUSTOMER_COLUMNS[2:])


def star_sales(sales: DataFrame, products: DataFrame, customers: DataFrame,
               carry: tuple[str, ...] = ()) -> DataFrame:
    """Resolve silver sales lines to one product version and one customer each.

    ``sales`` may carry the order date as a DATE column ``order_dt``;
    otherwise the day-first text is read back.  ``carry`` names more customer
    columns to add.
    """
    order_dt = (F.col("s.order_dt") if "order_dt" in sales.columns
                else parse_day_first(F.col("s.order_date")))
    s = sales.alias("s")
    p = products.select("product_number", "category", "product_line").alias("p")
    c = customers.select("customer_id", "country", *carry).alias("c")
    joined = (s.join(p, F.col("s.product_number") == F.col("p.product_number"), "left")
               .join(c, F.col("s.customer_id") == F.col("c.customer_id"), "left"))
    return joined.select(
        F.col("s.order_number"), F.col("s.product_number"), F.col("s.customer_id"),
        order_dt.alias("order_date"),
        F.col("s.sales_amount"), F.col("s.quantity"), F.col("s.price"),
        F.coalesce(F.col("p.category"), F.lit(UNKNOWN)).alias("category"),
        F.coalesce(F.col("p.product_line"), F.lit(UNKNOWN)).alias("product_line"),
        F.coalesce(F.col("c.country"), F.lit(UNKNOWN)).alias("country"),
        *[F.col(f"c.{name}") for name in carry],
    )


def current_star_sales(spark: SparkSession, source_dir: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every silver sales line with its current product and de-duplicated customer."""
    return star_sales(dated_sales_frame(spark, source_dir),
                      current_products(spark, source_dir),
                      deduplicated_customers(spark, source_dir), carry)


def sales_star_from_warehouse(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """The star built from the saved silver tables of a warehouse."""
    def silver(table: str) -> DataFrame:
        return warehouse.read(spark, "silver", table)

    products = reduce_to_current(product_attributes(silver("crm_products"),
                                                    silver("erp_product_category")))
    customers = reduce_to_latest_profile(customer_attributes(
        silver("crm_customer"), silver("erp_customers"), silver("erp_customer_location")))
    return star_sales(silver("crm_sales"), products, customers)


def publish_sales_star(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Save the star as gold ``sales_star`` once, so reports read it instead of rebuilding it.

    Every report in ``starmart.plans.analytics`` that works on star rows has
    a function taking the star DataFrame (for example ``country_category_sales``).
    """
    warehouse.publish(sales_star_from_warehouse(spark, warehouse), "gold", "sales_star")
    return warehouse.read(spark, "gold", "sales_star")
