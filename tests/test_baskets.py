"""Pairs of items within orders, also where one order is very large."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from starmart.plans import baskets


@pytest.mark.parametrize("block", [4, 200])
def test_large_orders_give_each_pair_once(spark, monkeypatch, block):
    monkeypatch.setattr(baskets, "BLOCK", block)
    orders = {"large": range(60), "small": range(3), "single": [7], "edge": range(4)}
    items = spark.createDataFrame([(o, f"p{k:02d}") for o, held in orders.items() for k in held],
                                  "order_number string, product_number string")
    want = sorted((o, f"p{a:02d}", f"p{b:02d}") for o, held in orders.items()
                  for a, b in itertools.combinations(held, 2))
    assert sorted(tuple(r) for r in baskets._pairs(items).collect()) == want


def test_many_tasks_share_one_order(spark):
    items = spark.range(5_000).select(F.lit("one").alias("order_number"),
                                      F.format_string("p%05d", "id").alias("product_number"))
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "16",
                "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():  # tasks as on a cluster, where inputs are too large to merge or broadcast
            spark.conf.set(name, value)
        held = baskets._pairs(items).groupBy(F.spark_partition_id()).count().collect()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    total = 5_000 * 4_999 // 2
    assert sum(r["count"] for r in held) == total
    assert len(held) == 16 and max(r["count"] for r in held) < total / 6


def test_repeated_lines_are_dropped_after_the_lines_are_spread(spark, tmp_path):
    lines = [("SO1", "CO-RF-P1"), ("SO1", "CO-RF-P1"), ("SO1", "CO-RF-P2"), ("SO2", "CO-RF-P1")]
    (spark.createDataFrame(lines, "sls_ord_num string, sls_prd_key string")
     .withColumns({"sls_cust_id": F.lit(1).cast("bigint"),
                   **dict.fromkeys(("sls_order_dt", "sls_ship_dt", "sls_due_dt"), F.lit(20250101)),
                   **dict.fromkeys(("sls_sales", "sls_quantity", "sls_price"), F.lit(1))})
     .write.parquet(str(tmp_path / "crm_sales_details.parquet")))
    items = baskets.order_items(spark, str(tmp_path))
    plan = items._jdf.queryExecution().executedPlan().toString()  # what runs first stands last
    assert "HashAggregate" in plan and plan.rindex("HashAggregate") < plan.index("Exchange")
    assert len(items.collect()) == 3
