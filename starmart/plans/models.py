"""Model-based jobs: customer segments, revenue forecasts, category prediction.

Training and scoring run in Spark ML (JVM-side, distributed).  Forecasts use
the SQL regression aggregates, so each category's trend is one grouped
aggregate rather than a per-group Python fit.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    IDF, HashingTF, IndexToString, RegexTokenizer, SQLTransformer, StandardScaler, StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.silver import dated_sales_frame, silver_frame
from starmart.plans.star import current_products
from starmart.session import checkpoint_root

SEGMENT_FEATURES = ("recency_days", "frequency", "monetary", "categories", "avg_order_value")


def customer_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: recency, order count, spend, category breadth, average order value.

    ``lines_by_category`` maps each category to the customer's number of lines in it.
    """
    sales = dated_sales_frame(spark, source_dir).alias("s")
    products = current_products(spark, source_dir).select("product_number", "category").alias("p")
    lines = (sales.join(products, F.col("s.product_number") == F.col("p.product_number"), "left")
             .select("s.customer_id", "s.order_number", "s.sales_amount",
                     F.coalesce("p.category", F.lit("n/a")).alias("category"), "s.order_dt"))
    as_of = F.date_add(lines.select(F.max("order_dt")).scalar(), 1)
    mix = (lines.groupBy("customer_id", "category").agg(F.count(F.lit(1)).alias("n")).groupBy("customer_id")
           .agg(F.map_from_entries(F.collect_list(F.struct("category", "n"))).alias("lines_by_category")))
    per_customer = lines.groupBy("customer_id").agg(
        F.max("order_dt").alias("last_order"),
        F.count_distinct("order_number").alias("frequency"),
        F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("double").alias("monetary"),
        F.count_distinct("category").alias("categories"))
    return per_customer.join(mix, "customer_id").select(
        "customer_id", "lines_by_category",
        F.coalesce(F.datediff(as_of, F.col("last_order")), F.lit(-1)).cast("double").alias("recency_days"),
        F.col("frequency").cast("double").alias("frequency"), "monetary",
        F.col("categories").cast("double").alias("categories"),
        (F.col("monetary") / F.col("frequency")).alias("avg_order_value"))


def customer_segments(spark: SparkSession, source_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster customers into ``k`` behavioural segments (k-means on scaled features).

    Counts and amounts enter on a log scale, so that a few heavy buyers don't
    make a segment of their own; the product mix enters as category shares.
    """
    checkpoint_root(spark)
    features = customer_features(spark, source_dir).checkpoint(eager=True)
    categories = [r[0] for r in features.select(F.explode("lines_by_category")).select("key").distinct()
                  .orderBy("key").collect()]  # the few names of the category list
    mix = F.col("lines_by_category")
    lines = F.aggregate(F.map_values(mix), F.lit(0).cast("bigint"), lambda a, n: a + n)
    logs = {f"log_{c}": F.log1p(F.greatest(F.col(c), F.lit(0.0))) for c in SEGMENT_FEATURES}
    shares = {f"share_{i}": F.coalesce(F.try_element_at(mix, F.lit(c)), F.lit(0)) / lines
              for i, c in enumerate(categories)}
    features = features.withColumns(logs | shares)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=[*logs, *shares], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
    ])
    model = pipeline.fit(features)
    scored = model.transform(features)
    return scored.select("customer_id", *SEGMENT_FEATURES, F.col("segment").cast("int"))


def monthly_category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per (category, month) of readable order dates (NULL amounts as 0)."""
    sales = dated_sales_frame(spark, source_dir).alias("s")
    products = current_products(spark, source_dir).select("product_number", "category").alias("p")
    lines = (sales.join(products, F.col("s.product_number") == F.col("p.product_number"), "left")
             .select(F.coalesce("p.category", F.lit("n/a")).alias("category"),
                     F.trunc(F.col("s.order_dt"), "month").alias("month"),
                     F.coalesce("s.sales_amount", F.lit(0)).alias("amount"))
             .where(F.col("month").isNotNull()))
    return lines.groupBy("category", "month").agg(F.sum("amount").cast("double").alias("revenue"))


def fit_trend_season(history: DataFrame) -> DataFrame:
    """Per category: linear trend over the month index plus a calendar-month factor.

    All categories share one calendar up to the last month of the history; a
    month without sales counts as zero from a category's first sale on.
    """
    last = history.select(F.max("month")).scalar()
    held = F.map_from_entries(F.collect_list(F.struct("month", "revenue"))).alias("held")
    months = F.explode(F.sequence("first", last, F.expr("INTERVAL 1 MONTH"))).alias("month")
    history = (history.groupBy("category").agg(F.min("month").alias("first"), held)
               .select("category", "held", months)
               .select("category", "month", F.coalesce(F.try_element_at("held", F.col("month")), F.lit(0.0))
                       .alias("revenue")))
    t = F.months_between("month", F.lit("2000-01-01").cast("date")).cast("double")
    indexed = history.withColumn("t", t)
    trend = indexed.groupBy("category").agg(
        F.regr_slope("revenue", "t").alias("slope"), F.regr_intercept("revenue", "t").alias("intercept"),
        F.avg("revenue").alias("mean_revenue"), F.max("month").alias("last_month"))
    fitted = indexed.join(trend, "category").withColumn(
        "ratio", F.col("revenue") / F.nullif(F.coalesce(F.col("intercept") + F.col("slope") * F.col("t"),
                                                         F.col("mean_revenue")), F.lit(0.0)))
    season = fitted.groupBy("category", F.month("month").alias("calendar_month")).agg(
        F.avg("ratio").alias("season"))
    return trend.join(season, "category")


def forecast(history: DataFrame, horizon: int = 3) -> DataFrame:
    """Revenue forecasts for the ``horizon`` months after the last month of the history."""
    model = fit_trend_season(history).checkpoint(eager=True)  # a row for each category and calendar month
    heads = model.select("category", "slope", "intercept", "mean_revenue", "last_month").distinct()
    future = heads.select("*", F.explode(F.sequence(F.add_months("last_month", 1),
                                                    F.add_months("last_month", horizon),
                                                    F.expr("INTERVAL 1 MONTH"))).alias("month"))
    t = F.months_between("month", F.lit("2000-01-01").cast("date")).cast("double")
    base = F.coalesce(F.col("intercept") + F.col("slope") * t, F.col("mean_revenue"))
    seasons = model.select("category", "calendar_month", "season")
    joined = future.join(seasons, (future.category == seasons.category)
                         & (F.month(future.month) == seasons.calendar_month), "left")
    return joined.select(future.category, future.month,
                         F.greatest(base * F.coalesce("season", F.lit(1.0)), F.lit(0.0))
                         .alias("forecast_revenue"))


def monthly_sales_forecast(spark: SparkSession, source_dir: str, horizon: int = 3) -> DataFrame:
    """Forecast each category's revenue for the next ``horizon`` months."""
    checkpoint_root(spark)
    return forecast(monthly_category_revenue(spark, source_dir).checkpoint(eager=True), horizon)


def labelled_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product versions with their category, NULL where the category id is unknown."""
    products = silver_frame(spark, source_dir, "crm_prd_info").alias("p")
    categories = silver_frame(spark, source_dir, "erp_px_cat_g1v2").groupBy("category_id").agg(
        F.min("category").alias("category")).alias("k")
    return (products.join(categories, F.col("p.category_id") == F.col("k.category_id"), "left")
            .select("p.product_id", "p.product_number", "p.product_name", "p.category_id",
                    "k.category"))


def category_model(training: DataFrame):
    """Name words, the category code and its parts -> category, multinomial naive Bayes.

    Terms are hashed term frequencies weighted by IDF.  Returns the fitted
    label indexer and the fitted feature + classifier pipeline.
    """
    indexer = StringIndexer(inputCol="category", outputCol="label", handleInvalid="skip").fit(training)
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="product_name", outputCol="words", pattern=r"[^\p{L}]+",
                       toLowercase=True),
        SQLTransformer(statement="SELECT *, concat(words, transform(array_distinct(concat("
                       "array(lower(coalesce(category_id, ''))), split(lower(coalesce(category_id, '')), '_'))), "
                       "c -> concat('code_', c))) AS terms FROM __THIS__"),
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=1 << 14),
        IDF(inputCol="tf", outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial"),
    ]).fit(indexer.transform(training))
    return indexer, pipeline


def predict_categories(model, products: DataFrame) -> DataFrame:
    """Add predicted_category and its probability to ``products``."""
    indexer, pipeline = model
    scored = pipeline.transform(products)
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_category",
                            labels=indexer.labels)
    return to_name.transform(scored).withColumn(
        "probability", F.array_max(vector_to_array("probability")))


def product_category_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the category of products whose category id has no category row."""
    products = labelled_products(spark, source_dir).withColumn(
        "product_name", F.coalesce("product_name", F.lit("")))
    training = products.where(F.col("category").isNotNull())
    unknown = products.where(F.col("category").isNull()).drop("category")
    model = category_model(training)
    return predict_categories(model, unknown).select(
        "product_id", "product_number", "product_name", "category_id", "predicted_category",
        "probability")
