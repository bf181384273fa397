"""A sales star with history: each line points to the product and the customer as they were on its order date.

Both dimensions hold every version, each under its own key, and a row with key 0
that stands for unknown.  Keys follow the order of the versions' contents, so a
rebuild over the same tables gives the same keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.numbers import integer_value
from starmart.operators.segments import segmented_window
from starmart.operators.surrogate import with_dense_key
from starmart.plans.history import customer_history_scd2, ranged_versions
from starmart.plans.silver import dated_sales_frame, silver_frame
from starmart.sources.catalog import Warehouse

PRODUCTS, CUSTOMERS, SALES = "dim_product_history", "dim_customer_history", "fact_sales_history"


def _with_unknown(dimension: DataFrame, key: str) -> DataFrame:
    """``dimension`` with its key first and one more row: key 0, everything else NULL."""
    columns = [key, *[c for c in dimension.columns if c != key]]
    unknown = dimension.sparkSession.range(1).select(
        *[(F.lit(0) if c == key else F.lit(None)).cast(dimension.schema[c].dataType).alias(c) for c in columns])
    return dimension.select(*columns).unionByName(unknown)


def product_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every dated product version with its category, validity and ``product_key``."""
    versions = ranged_versions(spark, source_dir)
    kinds = ["category", "subcategory", "maintenance_flag"]
    categories = silver_frame(spark, source_dir, "erp_px_cat_g1v2").groupBy("category_id").agg(
        F.min(F.struct(*kinds)).alias("kind"))
    rows = versions.join(categories, "category_id", "left").select(
        "product_number", "product_id", "product_name", "category_id", *[F.col(f"kind.{k}") for k in kinds],
        "product_cost", "product_line", "valid_from", F.date_sub("next_from", 1).alias("valid_to"), "is_current")
    return _with_unknown(with_dense_key(rows, "product_key", ["valid_from", "product_number", "product_id", *[
        c for c in rows.columns if c not in ("valid_from", "product_number", "product_id")]]), "product_key")


def customer_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer profile version with its validity and ``customer_key``."""
    rows = customer_history_scd2(spark, source_dir).withColumnRenamed("customer_key", "business_key")
    return _with_unknown(with_dense_key(rows, "customer_key", ["customer_id", "version"], distinct_rows=True),
                         "customer_key")


def _product_ranges(products: DataFrame) -> DataFrame:
    """The version of each product that counts from each start date until the next."""
    rank = F.struct(integer_value(F.col("product_id"), "decimal(38,0)"), "product_id", "product_key")
    winners = products.where("product_key > 0").groupBy("product_number", "valid_from").agg(
        F.max_by(F.struct("product_id", "product_key"), rank).alias("version"))
    return segmented_window(winners, ["product_number"], ["valid_from"], following={"next_from": "valid_from"},
                            distinct_rows=True)


def _customer_ranges(customers: DataFrame) -> DataFrame:
    """The profile of each numeric id that counts from each start date until the next.

    A profile without a date has always counted; without such a one, the first
    profile also counts before its own date.
    """
    known = customers.withColumn("id", integer_value(F.col("customer_id"))).where("id IS NOT NULL")
    version, order = F.struct("customer_id", "version", "customer_key"), F.struct("customer_id", "version")
    winners = known.groupBy("id", "valid_from").agg(F.max_by(version, order).alias("version"))
    first = known.groupBy("id").agg(F.min_by(version, F.struct("valid_from", order)).alias("version"),
                                    F.count_if(F.col("valid_from").isNull()).alias("undated"))
    first = first.where("undated = 0").select("id", F.lit(None).cast("date").alias("valid_from"), "version")
    return segmented_window(winners.unionByName(first), ["id"], ["valid_from"], following={"next_from": "valid_from"},
                            distinct_rows=True)


def resolve_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Each sales line with the keys of its product and customer on the order date; 0 where there is none."""
    def in_effect(alias):
        start, end = F.col(f"{alias}.valid_from"), F.col(f"{alias}.next_from")
        return (start.isNull() | (F.col("order_dt") >= start)) & (end.isNull() | (F.col("order_dt") < end))

    found = (sales.alias("s")
             .join(_product_ranges(products).alias("p"),
                   (F.col("s.product_number") == F.col("p.product_number")) & in_effect("p") & F.col("order_dt").isNotNull(), "left")
             .join(_customer_ranges(customers).alias("c"),
                   (F.col("s.customer_id") == F.col("c.id")) & in_effect("c") & F.col("order_dt").isNotNull(), "left"))
    zero = F.lit(0).cast("bigint")
    return found.select(
        "order_number", F.coalesce("p.version.product_key", zero).alias("product_key"),
        F.coalesce("c.version.customer_key", zero).alias("customer_key"), "s.product_number", "s.customer_id",
        F.col("order_dt").alias("order_date"), "sales_amount", "quantity", "price", "p.version.product_id",
        F.col("c.version.customer_id").alias("profile_id"), F.col("c.version.version").alias("customer_version"))


def historical_sales_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish both dimensions with all their versions and the fact that points to them; return the fact."""
    wh = Warehouse.for_session(spark)
    wh.publish(product_versions(spark, source_dir), "gold", PRODUCTS)
    wh.publish(customer_versions(spark, source_dir), "gold", CUSTOMERS)
    wh.publish(resolve_sales(dated_sales_frame(spark, source_dir), wh.read(spark, "gold", PRODUCTS),
                             wh.read(spark, "gold", CUSTOMERS)), "gold", SALES)
    return wh.read(spark, "gold", SALES)
