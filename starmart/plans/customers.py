"""Customer behaviour analytics: order sequences, RFM, cohorts, age bands.

Per-customer ordered computations use ``segmented_window`` so that a
customer holding a large share of all orders is still split across tasks.
Global rankings (RFM quintiles) use the distributed dense key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.segments import segmented_window
from starmart.operators.surrogate import with_dense_key
from starmart.plans.analytics import dated_sales
from starmart.plans.silver import silver_frame
from starmart.plans.star import current_star_sales
from starmart.functions.dates import parse_day_first

AGE_BANDS = ((25, "under 25"), (35, "25-34"), (45, "35-44"), (55, "45-54"), (65, "55-64"))
OLDEST_BAND = "65+"
UNKNOWN_BAND = "unknown"


def customer_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders (customer_id, order_number) of lines with a readable order date.

    order_date is the earliest line date; order_revenue sums the lines'
    amounts (NULLs ignored, 0 when none).
    """
    lines = dated_sales(spark, source_dir).where(F.col("order_dt").isNotNull())
    return (lines.groupBy("customer_id", "order_number")
            .agg(F.min("order_dt").alias("order_date"),
                 F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("bigint").alias("order_revenue")))


def customer_order_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's position in its customer's history and days since the previous one."""
    orders = customer_orders(spark, source_dir).drop("order_revenue")
    # One row per (customer, order): the rows are distinct.
    seq = segmented_window(orders, ["customer_id"], ["order_date", "order_number"],
                           row_number="order_seq", previous={"prev_date": "order_date"},
                           distinct_rows=True)
    return seq.select("customer_id", "order_number", "order_date", "order_seq",
                      F.datediff("order_date", "prev_date").alias("gap_days"))


def customer_running_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cumulative revenue of each customer over their orders in date order."""
    orders = customer_orders(spark, source_dir)
    run = segmented_window(orders, ["customer_id"], ["order_date", "order_number"],
                           running_sums={"running_revenue": "order_revenue"}, distinct_rows=True)
    return run.select("customer_id", "order_number", "order_date", "order_revenue",
                      F.col("running_revenue").cast("bigint").alias("running_revenue"))


def _tile(position: Column, total: Column, tiles: int = 5) -> Column:
    """Tile 1..tiles of a 1-based position among ``total`` rows, earlier tiles larger."""
    q = F.floor(total / tiles)
    r = total % tiles
    big = r * (q + 1)
    return (F.when(position <= big, F.floor(F.try_divide(position - 1, q + 1)) + 1)
            .otherwise(r + F.floor(F.try_divide(position - big - 1, q)) + 1)).cast("int")


def rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores (5 is best).

    Ranking by recency descending is ranking by last order date ascending,
    so the three global rankings need no reference date; the reference date
    and the customer count are read from the ranked (checkpointed) rows.
    """
    orders = customer_orders(spark, source_dir)
    per_customer = (orders.groupBy("customer_id")
                    .agg(F.max("order_date").alias("last_order"),
                         F.count(F.lit(1)).alias("frequency"),
                         F.sum("order_revenue").cast("bigint").alias("monetary")))
    # One row per customer: the rows are distinct.
    ranked = with_dense_key(per_customer, "__r", ["last_order", "customer_id"], distinct_rows=True)
    ranked = with_dense_key(ranked, "__f", ["frequency", "customer_id"], distinct_rows=True)
    ranked = with_dense_key(ranked, "__m", ["monetary", "customer_id"], distinct_rows=True)
    as_of = F.date_add(ranked.select(F.max("last_order")).scalar(), 1)
    total = ranked.select(F.count(F.lit(1))).scalar()
    return ranked.select("customer_id", F.datediff(as_of, F.col("last_order")).alias("recency_days"),
                         "frequency", "monetary",
                         _tile(F.col("__r"), total).alias("r_score"),
                         _tile(F.col("__f"), total).alias("f_score"),
                         _tile(F.col("__m"), total).alias("m_score"))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each first-purchase month cohort active k months later."""
    lines = dated_sales(spark, source_dir).where(F.col("order_dt").isNotNull())
    active = lines.select("customer_id", F.trunc("order_dt", "month").alias("month")).distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    offset = (F.months_between(F.col("month"), F.col("cohort_month"))).cast("int")
    activity = active.join(cohorts, "customer_id").select("customer_id", "cohort_month",
                                                            offset.alias("month_offset"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = activity.groupBy("cohort_month", "month_offset").agg(
        F.count(F.lit(1)).alias("customers"))
    return (counts.join(sizes, "cohort_month")
            .select("cohort_month", "month_offset", "customers", "cohort_size",
                    (F.col("customers") / F.col("cohort_size")).alias("retention")))


def _full_years(born: Column, on: Column) -> Column:
    """Completed years between two dates (the birthday must have been reached)."""
    before_birthday = ((F.month(on) < F.month(born))
                       | ((F.month(on) == F.month(born)) & (F.dayofmonth(on) < F.dayofmonth(born))))
    return F.year(on) - F.year(born) - F.when(before_birthday, 1).otherwise(0)


def age_band(age: Column) -> Column:
    expr = F.when(age.isNull() | (age < 0), F.lit(UNKNOWN_BAND))
    for upper, label in AGE_BANDS:
        expr = expr.when(age < upper, F.lit(label))
    return expr.otherwise(F.lit(OLDEST_BAND))


def revenue_by_age_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and revenue by the customer's age band on the order date."""
    star = current_star_sales(spark, source_dir, carry=("birthdate",)).where(F.col("order_date").isNotNull())
    band = age_band(_full_years(parse_day_first(F.col("birthdate")), F.col("order_date")))
    return (star.groupBy(band.alias("age_band"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("bigint").alias("revenue")))


def repeat_purchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per category, the share of its customers with two or more orders in it."""
    star = current_star_sales(spark, source_dir)
    per_customer = (star.groupBy("category", "customer_id")
                    .agg(F.count_distinct("order_number").alias("orders")))
    return (per_customer.groupBy("category")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if(F.col("orders") >= 2).alias("repeat_customers"))
            .withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers")))


def distinct_products_per_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct products, distinct orders and lines per customer."""
    sales = silver_frame(spark, source_dir, "crm_sales_details")
    return (sales.groupBy("customer_id")
            .agg(F.count_distinct("product_number").alias("products"),
                 F.count_distinct("order_number").alias("orders"),
                 F.count(F.lit(1)).alias("lines")))


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Historical value and a simple projected annual value per customer.

    From the customer's orders (as in ``customer_orders``): tenure_days runs
    from the first to the last order date inclusive; orders_per_year is the
    order count scaled to 365.25 days of tenure; projected_annual_value is
    the average order value times orders_per_year.
    """
    orders = customer_orders(spark, source_dir)
    per_customer = orders.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_revenue").cast("bigint").alias("revenue"))
    tenure = (F.datediff("last_order", "first_order") + 1).alias("tenure_days")
    staged = per_customer.select("*", tenure)
    aov = F.col("revenue") / F.col("orders")
    per_year = F.col("orders") * F.lit(365.25) / F.col("tenure_days")
    return staged.select("customer_id", "first_order", "last_order", "tenure_days", "orders",
                         "revenue", aov.alias("avg_order_value"), per_year.alias("orders_per_year"),
                         (aov * per_year).alias("projected_annual_value"))
