"""How customers stay: waiting times until they order again, and what changes revenue from year to year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.segments import segmented_window
from starmart.plans.customers import customer_orders
from starmart.plans.star import current_star_sales
from starmart.session import checkpoint_root

CHANGES = ("won", "won_back", "lost", "more", "less")


def waiting_curve(waits: DataFrame, *group: str) -> DataFrame:
    """Share still waiting after each number of days, by ``group`` (the product-limit estimate).

    ``waits`` has ``days``, ``ended`` and how many ``orders`` that holds for.  Those that still wait count as at risk
    until their last day, so recent customers don't make the share look too high or too low.
    """
    per_day = waits.groupBy(*group, "days").agg(F.sum("orders").alias("waited"),
                                           F.sum(F.when(F.col("ended"), F.col("orders")).otherwise(0)).alias("reordered"))
    # From here on there is one row for each number of days.
    longest_first = Window.partitionBy(*group).orderBy(F.desc("days"))
    at_risk = per_day.withColumn("at_risk", F.sum("waited").over(longest_first)).where("reordered > 0")
    so_far = Window.partitionBy(*group).orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    return at_risk.select(*group, "days", "at_risk", "reordered",
                          F.product(1 - F.col("reordered") / F.col("at_risk")).over(so_far).alias("share_waiting"))


def repurchase_waiting_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of orders not yet followed by another after each number of days: first orders, and all later ones."""
    checkpoint_root(spark)
    orders = segmented_window(customer_orders(spark, source_dir).drop("order_revenue"), ["customer_id"],
                              ["order_date", "order_number"], row_number="order_seq",
                              following={"next_date": "order_date"}, distinct_rows=True)
    orders = orders.groupBy((F.col("order_seq") == 1).alias("first_order"), "order_date", "next_date").agg(
        F.count("*").alias("orders"))
    orders = orders.checkpoint(eager=True)  # at most one row for each pair of dates
    latest = orders.select(F.max("order_date")).scalar()
    waits = orders.select("first_order", F.datediff(F.coalesce("next_date", latest), "order_date").alias("days"),
                          F.col("next_date").isNotNull().alias("ended"), "orders")
    return waiting_curve(waits, "first_order")


def bridge(spend: DataFrame) -> DataFrame:
    """Per country and year, what customers won, won back, lost, growing and shrinking add to revenue.

    ``spend`` has one row per ``country``, ``customer_id`` and ``order_year``
    with orders, and the ``amount`` spent.  Every year between the first and
    the last has a row for every country.
    """
    years = spend.agg(F.min("order_year").alias("first"), F.max("order_year").alias("last"))
    first, last = years.select("first").scalar(), years.select("last").scalar()
    history = Window.partitionBy("country", "customer_id").orderBy("order_year")  # one row a year
    year, amount = F.col("order_year"), F.col("amount")
    rows = spend.select("*", F.lag("order_year").over(history).alias("before"), F.lag("amount").over(history).alias("spent"),
                        F.lead("order_year").over(history).alias("after"))
    change = amount - F.col("spent")
    kind = (F.when(F.col("before").isNull(), "won").when(F.col("before") < year - 1, "won_back")
            .when(change > 0, "more").otherwise("less"))
    value = F.when(F.col("before") == year - 1, change).otherwise(amount)

    def entry(of, opening, closing, kind, value):
        return F.struct(of.alias("order_year"), opening.alias("opening"), closing.alias("closing"),
                        kind.alias("kind"), value.alias("value"))

    zero, stays = F.lit(0).cast("bigint"), F.col("after") == year + 1
    this_year = entry(year, zero, amount, kind, value)
    next_year = entry(year + 1, amount, zero, F.when(~F.coalesce(stays, F.lit(False)), "lost"), -amount)
    entries = rows.select("country", F.inline(F.array(this_year, next_year))).where(F.col("order_year") <= last)
    grid = spend.select("country").distinct().select(
        "country", F.explode(F.sequence(first, last)).alias("order_year"), zero.alias("opening"), zero.alias("closing"),
        F.lit(None).cast("string").alias("kind"), zero.alias("value"))
    sums = [F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("value"))), zero).alias(k) for k in CHANGES]
    return entries.unionByName(grid).groupBy("country", "order_year").agg(
        F.sum("opening").alias("opening"), *sums, F.sum("closing").alias("closing"))


def revenue_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each country's revenue from one year to the next, by customers won, won back, lost, growing and shrinking."""
    checkpoint_root(spark)
    star = current_star_sales(spark, source_dir).where("order_date IS NOT NULL")
    spend = star.groupBy("country", "customer_id", F.year("order_date").alias("order_year")).agg(
        F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("bigint").alias("amount"))
    return bridge(spend.checkpoint(eager=True))
