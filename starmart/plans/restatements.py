"""How reported monthly revenue changed as late and corrected feed lines arrived.

A line counts from the month it was received until the month in which a later
line of the same order and product replaces it.  So each line adds to its order
month once and is taken back at most once, and running sums of these changes
give the report as known at any month end.  No month is computed anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import parse_compact_date
from starmart.functions.text import trim_spaces
from starmart.plans.feed import parse_lines
from starmart.session import checkpoint_root
from starmart.sources.tables import FEED_TABLE, read_source


def first_deliveries(lines: DataFrame) -> DataFrame:
    """Lines of each file's first delivery, the one that counts when a file is sent again."""
    first = lines.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
    return lines.join(first, ["file_name", "received_at"], "left_semi")


def restated_revenue(rows: DataFrame) -> DataFrame:
    """Lines and revenue per order month as known at the end of each month with arrivals."""
    version = F.struct("received_at", "file_name", "line_no")
    value = F.struct(F.trunc(parse_compact_date(F.col("sls_order_dt")), "month").alias("order_month"),
                     F.col("sls_sales").cast("bigint").alias("amount"))
    keys = ["order_key", "product_key"]
    latest = (rows.withColumns({"order_key": trim_spaces(F.col("sls_ord_num")),
                                "product_key": trim_spaces(F.col("sls_prd_key")),
                                "since": F.trunc("received_at", "month")})
              .groupBy(*keys, "since").agg(F.max_by(value, version).alias("v")))
    # At most one row for each month of a key, however many lines the key has.
    until = F.lead("since").over(Window.partitionBy(*keys).orderBy("since"))
    changes = latest.withColumn("until", until).select("v.*", F.explode(F.array(
        F.struct(F.col("since").alias("known_month"), F.lit(1).alias("sign")),
        F.struct(F.col("until").alias("known_month"), F.lit(-1).alias("sign")))).alias("c"))
    monthly = (changes.where("c.known_month IS NOT NULL").groupBy("order_month", "c.known_month").agg(
        F.sum("c.sign").alias("lines"), F.sum(F.col("c.sign") * F.coalesce("amount", F.lit(0))).alias("revenue"),
        F.sum(F.when(F.col("amount").isNotNull(), F.col("c.sign")).otherwise(0)).alias("amounts")))
    checkpoint_root(rows.sparkSession)
    monthly = monthly.checkpoint(eager=True)  # one row for each pair of months at most
    order = Window.partitionBy("order_month").orderBy("known_month")
    known = monthly.select(*[F.sum(c).over(order).alias(c) for c in ("lines", "revenue", "amounts")],
                           "order_month", F.col("known_month").alias("since"),
                           F.lead("known_month").over(order).alias("until"))
    months = [F.lit(r[0]) for r in monthly.select("known_month").distinct().orderBy("known_month").collect()]
    holds = F.filter(F.array(*months).cast("array<date>"), lambda m: (m >= F.col("since")) & (F.col("until").isNull() | (m < F.col("until"))))
    return (known.where("lines > 0").withColumn("known_month", F.explode(holds))
            .select("known_month", "order_month", F.col("lines").cast("bigint").alias("lines"),
                    F.when(F.col("amounts") > 0, F.col("revenue")).cast("bigint").alias("revenue")))


def revenue_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue of the delivered feed lines as known at each later month end."""
    return restated_revenue(parse_lines(first_deliveries(read_source(spark, source_dir, FEED_TABLE))))
