"""Days whose revenue is far from what the days before lead one to expect.

The median of the last 60 days is expected, which single odd days hardly move.
A day is unusual if it is further from that than three quarters of it, or than three
robust standard deviations where revenue scatters more.  A day with almost no
revenue is always unusual unless such days are common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.plans.silver import dated_sales_frame
from starmart.session import checkpoint_root


def _median(values: Column) -> Column:
    """Median of an array without NULLs; NULL when it is empty."""
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def unusual_days(revenue: DataFrame, window: int = 60) -> DataFrame:
    """Each calendar date with its ``revenue``, what was ``expected``, and whether it is ``unusual``.

    ``revenue`` has ``order_date`` and ``revenue``, one row per date with orders.
    Dates between the first and the last without a row have revenue 0; the first
    ``window`` dates are never unusual.
    """
    checkpoint_root(revenue.sparkSession)
    revenue = revenue.checkpoint(eager=True)
    days = revenue.agg(F.explode(F.sequence(F.min("order_date"), F.max("order_date"))).alias("order_date"))
    days = days.join(revenue, "order_date", "left").select("order_date", F.coalesce("revenue", F.lit(0)).alias("revenue"))
    # One row a day: the calendar bounds what this window orders.
    earlier = Window.orderBy("order_date").rowsBetween(-window, -1)
    days = days.select("*", F.collect_list(F.col("revenue").cast("double")).over(earlier).alias("past"))
    days = days.withColumn("expected", _median(F.col("past")))
    scatter = _median(F.transform("past", lambda v: F.abs(v - F.col("expected"))))
    days = days.withColumn("scatter", scatter)
    expected, away = F.col("expected"), F.col("revenue") - F.col("expected")
    limit = F.greatest(0.75 * expected, 3 * 1.4826 * F.col("scatter"))
    low = F.when(F.col("scatter") < expected / 3, F.least(limit, 0.9 * expected)).otherwise(limit)
    unusual = (F.size("past") == window) & ((away > limit) | (-away > low))
    return days.select("order_date", "revenue", "expected", F.coalesce(unusual, F.lit(False)).alias("unusual"))


def unusual_revenue_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every date between the first and the last order, with days of unusual revenue marked."""
    lines = dated_sales_frame(spark, source_dir).where("order_dt IS NOT NULL")
    return unusual_days(lines.groupBy(F.col("order_dt").alias("order_date")).agg(
        F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("bigint").alias("revenue")))
