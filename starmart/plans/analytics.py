"""Sales analytics over silver sales and the de-duplicated star.

Each job is a declarative aggregate; partial (map-side) aggregation runs
before every shuffle, so hot products and customers are pre-reduced.  Top-k
reports use ``row_number() <= k`` filters, which Spark plans with a
per-partition group limit before the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.segments import segmented_window
from starmart.plans.silver import dated_sales_frame, silver_frame
from starmart.plans.star import current_products, current_star_sales, product_attrs

PIVOT_YEARS = tuple(range(2018, 2026))


def _sum_or_zero(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def dated_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver sales lines with the three dates also as DATE values."""
    return dated_sales_frame(spark, source_dir)


def product_count_by_category_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product versions per (category, product line); NULL category is a group."""
    return (product_attrs(spark, source_dir).groupBy("category", "product_line")
            .agg(F.count(F.lit(1)).alias("product_count")))


def country_category_sales(star: DataFrame) -> DataFrame:
    """Lines, revenue and units per (country, category) of star rows."""
    return (star.groupBy("country", "category")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("sales_amount").cast("bigint").alias("revenue"),
                 F.sum("quantity").cast("bigint").alias("units")))


def sales_by_country_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, revenue and units per (country, category) over the star."""
    return country_category_sales(current_star_sales(spark, source_dir))


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, distinct orders, revenue and units per month of a readable order date."""
    sales = dated_sales(spark, source_dir).where(F.col("order_dt").isNotNull())
    return (sales.groupBy(F.trunc("order_dt", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("order_number").alias("orders"),
                 F.sum("sales_amount").cast("bigint").alias("revenue"),
                 F.sum("quantity").cast("bigint").alias("units")))


def top_products_by_revenue(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` product numbers with the highest revenue (ties by product number)."""
    per_product = (silver_frame(spark, source_dir, "crm_sales_details")
                   .groupBy("product_number")
                   .agg(_sum_or_zero(F.col("sales_amount")).alias("revenue"),
                        F.count(F.lit(1)).alias("lines")))
    top = per_product.orderBy(F.col("revenue").desc(), F.col("product_number").asc()).limit(k)
    # At most k rows remain, so a global window over them is bounded.
    rank = F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("product_number")))
    return top.select(rank.alias("rank"), "product_number", "revenue", "lines")


def product_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class every sold product A, B or C by the revenue of the products ranked before it.

    A while those hold less than 80 % of all positive revenue, B below 95 %,
    else C; products without positive revenue are always C.  Ranking and running
    sum are split over tasks, so any number of products can be classed.
    """
    products = (silver_frame(spark, source_dir, "crm_sales_details").groupBy("product_number")
                .agg(_sum_or_zero(F.col("sales_amount")).alias("revenue"))
                .withColumns({"all": F.lit(0), "falling": -F.col("revenue"),
                              "gain": F.greatest("revenue", F.lit(0).cast("bigint"))}))
    ranked = segmented_window(products, ["all"], ["falling", "product_number"], row_number="rank",
                              running_sums={"held": "gain"}, distinct_rows=True)
    total = products.select(F.sum("gain").cast("decimal(30,0)")).scalar()
    before = (F.col("held") - F.col("gain")).cast("decimal(30,0)") * 100
    abc = (F.when((F.col("revenue") > 0) & (before < total * 80), "A")
           .when((F.col("revenue") > 0) & (before < total * 95), "B").otherwise("C"))
    share = F.col("held").cast("double") / F.nullif(total, F.lit(0)).cast("double")
    return ranked.select("product_number", F.col("rank").cast("bigint").alias("rank"), "revenue",
                         share.alias("cumulative_share"), abc.alias("abc_class"))


def top_customers(star: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest-revenue customers of each country in star rows."""
    per_customer = (star.groupBy("country", "customer_id")
                    .agg(_sum_or_zero(F.col("sales_amount")).alias("revenue")))
    w = Window.partitionBy("country").orderBy(F.col("revenue").desc(), F.col("customer_id").asc())
    return (per_customer.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("country", "rank", "customer_id", "revenue"))


def top_customers_per_country(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` highest-revenue customers of each country (ties by customer id)."""
    return top_customers(current_star_sales(spark, source_dir), k)


def category_revenue_share(star: DataFrame) -> DataFrame:
    """Each category's revenue in star rows and its share of the total."""
    per_category = (star.groupBy("category")
                    .agg(_sum_or_zero(F.col("sales_amount")).alias("revenue")))
    # One row per category: a small table, so an unpartitioned total is cheap.
    total = F.sum("revenue").over(Window.partitionBy())
    return per_category.select("category", "revenue",
                               (F.col("revenue") / F.nullif(total, F.lit(0))).alias("share"))


def revenue_share_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category's revenue and share of the total (NULL amounts count as 0)."""
    return category_revenue_share(current_star_sales(spark, source_dir))


def yearly_category_revenue(star: DataFrame) -> DataFrame:
    """Revenue per (category, order year) of dated star rows (NULL amounts as 0)."""
    dated = star.where(F.col("order_date").isNotNull())
    return (dated.groupBy("category", F.year("order_date").alias("order_year"))
            .agg(_sum_or_zero(F.col("sales_amount")).alias("revenue")))


def category_growth(star: DataFrame) -> DataFrame:
    """Revenue per (category, year) of star rows against the category's previous year."""
    # One row per category and year: a small result, so its window is cheap.
    w = Window.partitionBy("category").orderBy("order_year")
    before = F.when(F.lag("order_year").over(w) == F.col("order_year") - 1, F.lag("revenue").over(w))
    yearly = yearly_category_revenue(star).withColumn("prev_revenue", before)
    growth = (F.col("revenue") - F.col("prev_revenue")) / F.nullif(F.col("prev_revenue"), F.lit(0))
    return yearly.select("category", "order_year", "revenue", "prev_revenue", growth.alias("growth"))


def yoy_growth_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per (category, year) against the same category's previous year."""
    return category_growth(current_star_sales(spark, source_dir))


def moving_avg_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three-month moving average over a gap-free calendar of months."""
    sales = dated_sales(spark, source_dir).where(F.col("order_dt").isNotNull())
    monthly = sales.groupBy(F.trunc("order_dt", "month").alias("first")).agg(
        _sum_or_zero(F.col("sales_amount")).alias("held"))
    # One row per calendar month: bounded by the date span, not the data volume.
    until = F.coalesce(F.add_months(F.lead("first").over(Window.orderBy("first")), -1), "first")
    months = F.explode(F.sequence("first", "until", F.expr("INTERVAL 1 MONTH"))).alias("month")
    filled = monthly.withColumn("until", until).select("first", "held", months).select(
        "month", F.when(F.col("month") == F.col("first"), F.col("held")).otherwise(0).alias("revenue"))
    w = Window.orderBy("month").rowsBetween(-2, Window.currentRow)
    return filled.select("month", "revenue", F.avg("revenue").over(w).alias("moving_avg"))


def revenue_rollup(star: DataFrame) -> DataFrame:
    """Revenue and lines of dated star rows rolled up from (country, category, year)."""
    dated = (star.where(F.col("order_date").isNotNull())
             .withColumn("order_year", F.year("order_date")))
    level = (F.grouping("country") + F.grouping("category") + F.grouping("order_year")).cast("int")
    return (dated.rollup("country", "category", "order_year")
            .agg(level.alias("level"), _sum_or_zero(F.col("sales_amount")).alias("revenue"),
                 F.count(F.lit(1)).alias("lines"))
            .select("country", "category", "order_year", "level", "revenue", "lines"))


def revenue_rollup_country_category_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and lines rolled up from (country, category, year) to the grand total."""
    return revenue_rollup(current_star_sales(spark, source_dir))


def quantity_by_line_and_year(star: DataFrame, years=PIVOT_YEARS) -> DataFrame:
    """Units of star rows per product line, one column per order year in ``years``."""
    dated = (star.withColumn("order_year", F.year("order_date"))
             .where(F.col("order_year").isin(*years)))
    pivoted = (dated.groupBy("product_line").pivot("order_year", list(years))
               .agg(F.sum("quantity").cast("bigint")))
    return pivoted.select("product_line", *[F.col(str(y)).alias(f"qty_{y}") for y in years])


def quantity_pivot_line_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units sold per product line with one column per order year 2018..2025."""
    return quantity_by_line_and_year(current_star_sales(spark, source_dir))


def lines_with_product_line(spark: SparkSession, source_dir: str) -> DataFrame:
    sales = dated_sales(spark, source_dir).alias("s")
    products = current_products(spark, source_dir).select("product_number", "product_line").alias("p")
    return sales.join(products, F.col("s.product_number") == F.col("p.product_number"), "left") \
        .select("s.*", F.coalesce(F.col("p.product_line"), F.lit("n/a")).alias("line"))


def shipping_lead_time_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-to-ship lead time and late lines per product line."""
    lines = lines_with_product_line(spark, source_dir).where(
        F.col("order_dt").isNotNull() & F.col("ship_dt").isNotNull())
    lead = F.datediff("ship_dt", "order_dt")
    late = F.when(F.col("due_dt").isNotNull() & (F.col("due_dt") < F.col("ship_dt")), 1).otherwise(0)
    return (lines.groupBy(F.col("line").alias("product_line"))
            .agg(F.count(F.lit(1)).alias("lines"), F.avg(lead).alias("avg_lead_days"),
                 F.max(lead).cast("int").alias("max_lead_days"),
                 F.sum(late).cast("bigint").alias("late_lines")))


def late_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines shipped after their due date, with the days late."""
    sales = dated_sales(spark, source_dir).where(F.col("ship_dt") > F.col("due_dt"))
    return sales.select("order_number", "product_number", "customer_id",
                        F.col("order_dt").alias("order_date"), F.col("ship_dt").alias("ship_date"),
                        F.col("due_dt").alias("due_date"),
                        F.datediff("ship_dt", "due_dt").alias("days_late"))


def approx_distinct_customers_monthly(spark: SparkSession, source_dir: str,
                                      lg_config_k: int = 14) -> DataFrame:
    """Distinct buying customers per month, estimated with an HLL sketch.

    Each task builds a mergeable sketch per month (no shuffle of customer
    ids).  With ``lg_config_k=14`` the relative standard error is about 0.8
    percent, and small sets are held as exact coupon lists.
    """
    sales = dated_sales(spark, source_dir).where(F.col("order_dt").isNotNull())
    return (sales.groupBy(F.trunc("order_dt", "month").alias("month"))
            .agg(F.hll_sketch_agg("customer_id", lg_config_k).alias("sketch"))
            .select("month", F.round(F.hll_sketch_estimate("sketch")).cast("bigint")
                    .alias("customers_estimate")))


def price_quantiles(star: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 unit price per product line of star rows."""
    priced = star.where(F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    return (priced.groupBy("product_line").agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
            .select("product_line", "lines", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def approx_price_quantiles_by_line(spark: SparkSession, source_dir: str,
                                   accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 unit price per product line (rank error 1/accuracy)."""
    return price_quantiles(current_star_sales(spark, source_dir), accuracy)


def heavy_hitter_products(spark: SparkSession, source_dir: str, share: float = 0.01) -> DataFrame:
    """Products carrying at least ``share`` of all sales lines.

    Counts are exact: a grouped count is pre-aggregated per task, so only one
    row per product and task crosses the network, which is cheaper and
    tighter than a frequency sketch.
    """
    sales = silver_frame(spark, source_dir, "crm_sales_details")
    per_product = sales.groupBy("product_number").agg(F.count(F.lit(1)).alias("lines_estimate"))
    total = sales.select(F.count(F.lit(1))).scalar()
    return per_product.where(F.col("lines_estimate") >= total * share)


def price_outliers(spark: SparkSession, source_dir: str, min_lines: int = 5,
                   z: float = 3.0) -> DataFrame:
    """Lines whose positive unit price lies more than ``z`` standard deviations from the mean.

    Per-product statistics come from a grouped aggregate (pre-aggregated per
    task) joined back to the lines, so a product carrying a large share of
    the lines is never gathered into one task.
    """
    priced = (silver_frame(spark, source_dir, "crm_sales_details")
              .where(F.col("price").isNotNull() & (F.col("price") > 0)))
    stats = (priced.groupBy("product_number")
             .agg(F.count(F.lit(1)).alias("n"), F.avg("price").alias("mean_price"),
                  F.stddev_pop("price").alias("sd"))
             .where((F.col("n") >= min_lines) & (F.col("sd") > 0)))
    lines = priced.select("order_number", "product_number", "price").alias("l")
    joined = lines.join(stats.alias("s"), "product_number")
    return (joined.where(F.abs(F.col("price") - F.col("mean_price")) > z * F.col("sd"))
            .select("order_number", "product_number", "price", "mean_price",
                    ((F.col("price") - F.col("mean_price")) / F.col("sd")).alias("z_score")))
