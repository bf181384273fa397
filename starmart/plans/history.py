"""Histories and point-in-time lookups.

* Type-2 histories of product versions and of customer profiles, with
  validity ranges rebuilt from start dates (source end dates are unreliable).
* Product surrogate keys that survive refreshes (a persistent key map).
* As-of lookup of the product version in effect on each order date, and the
  gross margin that costs each line at that version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import parse_day_first
from starmart.functions.numbers import integer_value
from starmart.operators.segments import segmented_window
from starmart.operators.surrogate import with_dense_key
from starmart.plans.gold import product_dimension
from starmart.plans.silver import clean_categories, clean_products, dated_sales_frame, silver_frame
from starmart.sources.catalog import Warehouse
from starmart.sources.tables import read_source

KEY_MAP_TABLE = "product_key_map"


def dated_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver product versions with a readable start date, as DATE ``valid_from``."""
    products = silver_frame(spark, source_dir, "crm_prd_info")
    return (products.withColumn("valid_from", parse_day_first(F.col("start_date")))
            .where(F.col("valid_from").isNotNull())
            .withColumn("id_value", integer_value(F.col("product_id"), "decimal(38,0)")))


def ranged_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dated product versions with ``next_from``, the start of the next one, and ``is_current``."""
    return segmented_window(dated_versions(spark, source_dir), ["product_number"],
                            ["valid_from", "id_value", "product_id"],
                            following={"next_from": "valid_from"}, is_last="is_current")


def product_history_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 product history: each version valid until the day before the next starts."""
    return ranged_versions(spark, source_dir).select("product_number", "product_id", "product_cost", "product_line",
                         "valid_from", F.date_sub("next_from", 1).alias("valid_to"), "is_current")


def customer_history_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 history of CRM profile versions per customer id (exact repeats collapse)."""
    profiles = (silver_frame(spark, source_dir, "crm_cust_info")
                .where(F.col("customer_id").isNotNull()).distinct())
    order = ["create_date", "customer_key", "first_name", "last_name", "marital_status", "gender"]
    ranged = segmented_window(profiles, ["customer_id"], order, row_number="version",
                              following={"next_from": "create_date"}, is_last="is_current",
                              distinct_rows=True)
    return ranged.select("customer_id", "version", "customer_key", "first_name", "last_name",
                         "marital_status", "gender", F.col("create_date").alias("valid_from"),
                         F.date_sub("next_from", 1).alias("valid_to"), "is_current")


def assign_stable_keys(old_map: DataFrame, new_products: DataFrame) -> DataFrame:
    """Keys for the product ids of ``new_products`` given an existing key map.

    Known ids keep their (smallest) key; unknown ids get keys after the
    largest existing key, in order of start date (NULL first), then id.
    """
    known = old_map.groupBy("product_id").agg(F.min("product_key").alias("product_key"))
    ids = (new_products.groupBy("product_id")
           .agg(F.min(parse_day_first(F.col("start_date"))).alias("start")))
    kept = ids.join(known, "product_id", "inner").select(
        "product_id", "product_key", F.lit(False).alias("is_new"))
    fresh = ids.join(known, "product_id", "left_anti")
    top = old_map.select(F.coalesce(F.max("product_key"), F.lit(0))).scalar()
    numbered = with_dense_key(fresh, "__n", ["start", "product_id"], distinct_rows=True)
    added = numbered.select("product_id", (top + F.col("__n")).cast("bigint").alias("product_key"),
                            F.lit(True).alias("is_new"))
    return kept.unionByName(added)


def update_key_map(spark: SparkSession, warehouse: Warehouse, products: DataFrame) -> DataFrame:
    """Merge ``products`` into the persistent key map; return the keys of their ids.

    The map (product_id, product_key) lives in the warehouse.  Known ids keep
    their key; new ids are appended after the largest key.  Merging the same
    products again changes nothing.
    """
    if warehouse.latest(spark, "gold", KEY_MAP_TABLE):
        warehouse.register(spark, "gold", KEY_MAP_TABLE)
        current = warehouse.read(spark, "gold", KEY_MAP_TABLE)
    else:
        current = spark.createDataFrame([], "product_id STRING, product_key BIGINT")
    assigned = assign_stable_keys(current, products).checkpoint(eager=True)
    merged = current.unionByName(assigned.where("is_new").select("product_id", "product_key"))
    warehouse.publish(merged, "gold", KEY_MAP_TABLE)
    return assigned


def stable_surrogate_keys(spark: SparkSession, source_dir: str, cutoff: str = "2022-01-01") -> DataFrame:
    """Seed the key map from versions before ``cutoff``, then merge the full extract.

    The seed is the product dimension over versions whose raw start date
    text sorts below ``cutoff``.  The result has one row per product id of
    the full extract: its key, and whether the merge added it.
    """
    raw = read_source(spark, source_dir, "crm_prd_info")
    categories = clean_categories(read_source(spark, source_dir, "erp_px_cat_g1v2"))
    earlier = raw.where(F.col("prd_start_dt") < cutoff)
    seed = product_dimension(clean_products(earlier), categories).select("product_id", "product_key")
    # A namespace of its own, so that a map in use never loses its keys to this run.
    wh = Warehouse.for_session(spark, namespace=f"keys_{uuid.uuid4().hex}")
    wh.publish(seed, "gold", KEY_MAP_TABLE)
    return update_key_map(spark, wh, clean_products(raw))


def version_ranges(versions: DataFrame) -> DataFrame:
    """Validity ranges [valid_from, next_from) of the versions winning each start date.

    Among versions with the same start, the largest numeric product id wins.
    """
    winners = (versions.groupBy("product_number", "valid_from")
               .agg(F.max_by(F.struct("product_id", "product_cost", "category_id"),
                             F.struct("id_value", "product_id")).alias("v")))
    # One winner per (product_number, valid_from): the rows are distinct.
    ranged = segmented_window(winners, ["product_number"], ["valid_from"],
                              following={"next_from": "valid_from"}, distinct_rows=True)
    return ranged.select("product_number", "valid_from", "next_from", "v.product_id",
                         "v.product_cost", "v.category_id")


def sales_product_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sales line with the product version in effect on its order date.

    A range join: equal product number, order date within the version's
    validity range, so each line matches at most one version.
    """
    sales = dated_sales_frame(spark, source_dir).alias("s")
    ranges = version_ranges(dated_versions(spark, source_dir)).alias("v")
    cond = ((F.col("s.product_number") == F.col("v.product_number"))
            & (F.col("s.order_dt") >= F.col("v.valid_from"))
            & (F.col("v.next_from").isNull() | (F.col("s.order_dt") < F.col("v.next_from"))))
    return sales.join(ranges, cond, "left").select(
        F.col("s.order_number"), F.col("s.product_number"), F.col("s.customer_id"),
        F.col("s.order_dt").alias("order_date"), F.col("s.sales_amount"), F.col("s.quantity"),
        F.col("v.product_id"), F.col("v.product_cost"), F.col("v.category_id"))


def sales_margin_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, cost and margin per (category, year), costing lines at the as-of version."""
    lines = sales_product_as_of(spark, source_dir).where(
        F.col("product_id").isNotNull() & F.col("sales_amount").isNotNull()
        & F.col("quantity").isNotNull() & F.col("product_cost").isNotNull())
    names = (silver_frame(spark, source_dir, "erp_px_cat_g1v2").groupBy("category_id")
             .agg(F.min("category").alias("category")))
    joined = lines.join(names, "category_id", "left")
    return (joined.groupBy(F.coalesce("category", F.lit("n/a")).alias("category"),
                           F.year("order_date").alias("order_year"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("sales_amount").cast("bigint").alias("revenue"),
                 F.sum(F.col("quantity") * F.col("product_cost")).cast("bigint").alias("cost"))
            .withColumn("margin", F.col("revenue") - F.col("cost")))


def product_version_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each dated product version against its predecessor: cost change, line and name changes.

    Versions are ordered as in the type-2 history (start date, then numeric
    product id, then id text).  The first version of a product has no
    predecessor, so its change columns are NULL.
    """
    versions = dated_versions(spark, source_dir)
    prev = segmented_window(versions, ["product_number"], ["valid_from", "id_value", "product_id"],
                            previous={"previous_product_id": "product_id",
                                      "previous_cost": "product_cost",
                                      "previous_line": "product_line",
                                      "previous_name": "product_name"})
    has_prev = F.col("previous_product_id").isNotNull()
    return prev.select(
        "product_number", "product_id", "valid_from", "previous_product_id", "previous_cost",
        "product_cost", (F.col("product_cost") - F.col("previous_cost")).alias("cost_change"),
        F.try_divide((F.col("product_cost") - F.col("previous_cost")).cast("double"),
                     F.nullif(F.col("previous_cost"), F.lit(0)).cast("double")).alias("cost_change_ratio"),
        F.when(has_prev, ~F.col("product_line").eqNullSafe(F.col("previous_line"))).alias("line_changed"),
        F.when(has_prev, ~F.col("product_name").eqNullSafe(F.col("previous_name"))).alias("name_changed"))
