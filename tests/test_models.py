"""Model jobs checked on held-out data."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart.plans import models
from tests.conftest import data_dir


def test_category_classifier_held_out_accuracy(spark):
    products = models.labelled_products(spark, data_dir("sf0.01")).where(
        F.col("category").isNotNull()).withColumn("product_name", F.coalesce("product_name", F.lit("")))
    held_out = F.abs(F.hash("product_number")) % 5 == 0
    train, test = products.where(~held_out), products.where(held_out)
    model = models.category_model(train)
    scored = models.predict_categories(model, test.drop("category").join(
        test.select("product_id", F.col("category").alias("truth")), "product_id"))
    rows = scored.select("truth", "predicted_category").collect()
    accuracy = sum(r.truth == r.predicted_category for r in rows) / len(rows)
    assert len(rows) > 20
    assert accuracy >= 0.8


def test_forecast_beats_flat_mean_on_held_out_months(spark):
    history = models.monthly_category_revenue(spark, data_dir("sf0.01"))
    last = history.agg(F.max("month")).first()[0]
    cutoff = F.add_months(F.lit(last), -3)
    train = history.where(F.col("month") <= cutoff)
    actual = history.where(F.col("month") > cutoff)
    predicted = models.forecast(train, horizon=3)
    joined = actual.join(predicted, ["category", "month"])
    means = train.groupBy("category").agg(F.avg("revenue").alias("mean"))
    j = joined.join(means, "category").select(
        F.abs(F.col("revenue") - F.col("forecast_revenue")).alias("e_model"),
        F.abs(F.col("revenue") - F.col("mean")).alias("e_mean")).agg(
        F.sum("e_model").alias("m"), F.sum("e_mean").alias("b")).first()
    assert j.m < j.b


def test_segments_cover_every_customer(spark):
    src = data_dir("sf0.001")
    seg = models.customer_segments(spark, src, k=3)
    feats = models.customer_features(spark, src)
    assert seg.count() == feats.count()
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= {0, 1, 2}
