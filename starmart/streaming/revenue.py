"""Revenue per order day, maintained from the landed feed as corrections arrive.

Per sales key (trimmed order number, trimmed product number) only the latest
line counts: greatest received_at, then file name, then line number.  Each batch
saves the latest line of each of its keys.  Where an earlier batch saved a line
of the same key, the day of the line that no longer counts is corrected.  The
saved lines lie in ranges of the order number, so a batch reads only the files
that may hold its orders.  All of it runs in Spark's own operators.

A batch that runs again replaces what it wrote and reads only earlier batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.dates import parse_compact_date
from starmart.functions.text import trim_spaces
from starmart.sources.markers import path_exists

BATCH = "batch_id"
KEYS = ("order_key", "product_key")


def keyed_lines(landed: DataFrame) -> DataFrame:
    """Landed rows by sales key: ``line`` (order date and amount) and its ``version``."""
    return landed.select(
        trim_spaces(F.col("sls_ord_num")).alias("order_key"), trim_spaces(F.col("sls_prd_key")).alias("product_key"),
        F.struct(parse_compact_date(F.col("sls_order_dt")).alias("order_date"),
                 F.col("sls_sales").cast("bigint").alias("amount")).alias("line"),
        F.struct("received_at", "file_name", "line_no").alias("version"))


class DailyTotalsSink:
    """``foreachBatch`` function that keeps totals per order day up to date."""

    def __init__(self, out_dir: str):
        self.lines, self.days = os.path.join(out_dir, "lines"), os.path.join(out_dir, "days")

    def changes(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Save the batch's latest lines; return what they add to each day and take from it."""
        spark, own = batch.sparkSession, os.path.join(self.lines, f"{BATCH}={batch_id}")
        latest = batch.groupBy(*KEYS).agg(F.max_by("line", "version").alias("line"), F.max("version").alias("version"))
        latest.repartitionByRange(*KEYS).write.mode("overwrite").parquet(own)
        new = spark.read.parquet(own)
        low, high = new.agg(F.min("order_key"), F.max("order_key")).first()
        order = F.col("order_key")
        held = spark.read.parquet(self.lines).where(
            (F.col(BATCH) < batch_id) & (order.isNull() | order.between(F.lit(low), F.lit(high))))
        h, n = held.alias("h"), new.select(*KEYS).alias("n")
        same = [F.col(f"h.{k}").eqNullSafe(F.col(f"n.{k}")) for k in KEYS]
        earlier = h.join(n, same[0] & same[1], "left_semi").drop(BATCH).withColumn("earlier", F.lit(True))
        old = F.when(F.col("earlier"), F.col("version"))
        return (earlier.unionByName(new.withColumn("earlier", F.lit(False))).groupBy(*KEYS)
                .agg(F.max_by("line", "version").alias("now"), F.max_by("line", old).alias("before"))
                .select(F.explode(F.array(F.struct(F.lit(1).alias("sign"), F.col("now").alias("line")),
                                          F.struct(F.lit(-1).alias("sign"), F.col("before").alias("line")))).alias("c"))
                .where("c.line IS NOT NULL")
                .select("c.line.order_date", F.col("c.sign").cast("bigint").alias("lines"),
                        (F.col("c.sign") * F.coalesce("c.line.amount", F.lit(0))).alias("revenue"),
                        F.when(F.col("c.line.amount").isNotNull(), F.col("c.sign")).otherwise(0)
                        .cast("bigint").alias("amounts")))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, totals = batch.sparkSession, self.changes(batch, batch_id)
        if path_exists(spark, self.days):
            earlier = spark.read.parquet(self.days).where(F.col(BATCH) < batch_id)
            last = earlier.select(F.max(BATCH)).first()[0]
            if last is not None:
                totals = totals.unionByName(earlier.where(F.col(BATCH) == last).drop(BATCH))
        totals = totals.groupBy("order_date").agg(
            *[F.sum(c).alias(c) for c in ("lines", "revenue", "amounts")]).where("lines > 0")
        totals.write.mode("overwrite").parquet(os.path.join(self.days, f"{BATCH}={batch_id}"))


def start_revenue_by_day(landed: DataFrame, out_dir: str, checkpoint_dir: str, *,
                         available_now: bool = True) -> StreamingQuery:
    """Start the revenue stream over a stream of landed rows."""
    writer = (keyed_lines(landed).writeStream.foreachBatch(DailyTotalsSink(out_dir))
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def revenue_by_day(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest totals: lines and revenue per order day (a missing day is one group)."""
    days = spark.read.parquet(os.path.join(out_dir, "days"))
    last = days.select(F.max(BATCH)).first()[0]
    return days.where(F.col(BATCH) == last).select(
        "order_date", "lines", F.when(F.col("amounts") > 0, F.col("revenue")).alias("revenue"))
