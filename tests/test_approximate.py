"""Approximate queries stay within their stated error against exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from starmart.plans import analytics
from starmart.plans.star import current_star_sales
from tests.conftest import data_dir


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_distinct_customers_within_five_percent_and_exact_when_small(spark, tables):
    src = data_dir(tables)
    approx = {r.month: r.customers_estimate
              for r in analytics.approx_distinct_customers_monthly(spark, src).collect()}
    sales = analytics.dated_sales(spark, src).where(F.col("order_dt").isNotNull())
    exact = {r.month: r.n for r in sales.groupBy(F.trunc("order_dt", "month").alias("month"))
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for month, n in exact.items():
        if n < 100:
            assert approx[month] == n
        assert abs(approx[month] - n) <= 0.05 * n


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_price_quantiles_rank_within_one_percent(spark, tables):
    src = data_dir(tables)
    star = current_star_sales(spark, src).where(F.col("price").isNotNull())
    prices = {}
    for r in star.select("product_line", "price").collect():
        prices.setdefault(r.product_line, []).append(r.price)
    for r in analytics.approx_price_quantiles_by_line(spark, src).collect():
        values = sorted(prices[r.product_line])
        n = len(values)
        assert r.lines == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, "estimate must be a present value"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_heavy_hitters_meet_thresholds(spark, tables):
    src = data_dir(tables)
    sales = analytics.silver_frame(spark, src, "crm_sales_details")
    n = sales.count()
    exact = {r.product_number: r.c for r in sales.groupBy("product_number")
             .agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.product_number: r.lines_estimate
           for r in analytics.heavy_hitter_products(spark, src).collect()}
    for p, c in exact.items():
        if c >= 0.01 * n:
            assert p in got
        if c < 0.009 * n:
            assert p not in got
    for p, est in got.items():
        assert abs(est - exact[p]) <= 0.001 * n
