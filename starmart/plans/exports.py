"""Views of published tables: SQL read-back, ordered preview, partitioned export."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import parse_day_first
from starmart.operators.frames import preview as preview_rows
from starmart.plans.gold import (
    FACT_COLUMNS, customer_dimension, gold_dim_products, gold_fact_sales, product_dimension, sales_fact,
)
from starmart.plans.silver import SILVER_TABLES, silver_frame
from starmart.sources.catalog import Warehouse, read_back_sql


def sql_readback(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish ``dim_products`` and read it back through SQL by its qualified name."""
    gold_dim_products(spark, source_dir)
    wh = Warehouse.for_session(spark)
    return read_back_sql(spark, wh.table_name("gold", "dim_products"))


def preview(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` fact rows in a stated order (all columns ascending, NULLs first); saves no table."""
    silver = {name: silver_frame(spark, source_dir, name) for name in SILVER_TABLES}
    fact = sales_fact(silver["crm_sales_details"],
                      product_dimension(silver["crm_prd_info"], silver["erp_px_cat_g1v2"]),
                      customer_dimension(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"]))
    return preview_rows(fact, n, list(FACT_COLUMNS))


def export_by_month(fact: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write the fact partitioned by order year and month, replacing the folder's content.

    Rows are range-partitioned on (year, month, order number) first: each
    task then writes to few month folders, and a month holding a large share
    of the rows is split over several tasks instead of one.
    """
    spark = fact.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_dt = parse_day_first(F.col("order_date"))
    dated = fact.withColumns({"order_year": F.year(order_dt), "order_month": F.month(order_dt)})
    (dated.repartitionByRange(n, "order_year", "order_month", "order_number")
          .write.mode("overwrite").partitionBy("order_year", "order_month").parquet(path))


def rows_per_partition(spark: SparkSession, path: str) -> DataFrame:
    """Rows per (order_year, order_month) folder, read back from the export."""
    back = spark.read.parquet(path)
    return (back.groupBy(F.col("order_year").cast("int").alias("order_year"),
                         F.col("order_month").cast("int").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("row_count")))


def partitioned_fact_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the fact by order month and report rows per written partition."""
    fact = gold_fact_sales(spark, source_dir)
    wh = Warehouse.for_session(spark)
    path = os.path.join(wh.root, wh.namespace, "exports", "fact_sales_by_month")
    export_by_month(fact, path)
    return rows_per_partition(spark, path)


def table_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish silver ``crm_customer`` and scan it back by its qualified name."""
    from starmart.plans.silver import publish_silver
    return publish_silver(spark, source_dir, "crm_cust_info")


def table_overwrite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish silver ``crm_customer`` twice; the second write replaces the first."""
    from starmart.plans.silver import publish_silver
    publish_silver(spark, source_dir, "crm_cust_info")
    return publish_silver(spark, source_dir, "crm_cust_info")


def table_overwrite_format(spark: SparkSession, source_dir: str, fmt: str = "orc") -> DataFrame:
    """Publish silver ``crm_customer`` in another storage format and read it back."""
    from starmart.plans.silver import publish_silver
    base = Warehouse.for_session(spark)
    wh = Warehouse(base.root, namespace=f"{base.namespace}_{fmt}", format=fmt)
    return publish_silver(spark, source_dir, "crm_cust_info", wh)
