"""Exports, forecasts of customer behaviour, restated revenue and the daily update."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.plans import feed, privacy, restatements
from starmart.plans.gold import sales_fact
from starmart.plans.silver import silver_frame
from starmart.sources.catalog import Warehouse
from starmart.sources.tables import FEED_TABLE, read_source
from tests.conftest import data_dir


def test_pseudonyms_are_keyed_hashes(spark):
    key = hashlib.sha256(b"a secret for this test").digest()
    got = spark.range(3).select(privacy.pseudonym(F.col("id"), "a secret for this test")).collect()
    assert [r[0] for r in got] == [hmac.new(key, str(i).encode(), "sha256").hexdigest() for i in range(3)]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_shared_customers_hide_in_groups(spark, tables):
    people = privacy.anonymised_star_export(spark, data_dir(tables)).collect()
    groups = Counter((r.country, r.gender, r.birth_decade) for r in people)
    assert not groups or min(groups.values()) >= 5
    sales = Warehouse.for_session(spark).read(spark, "gold", "shared_sales")
    assert "customer_id" not in sales.columns
    assert {r[0] for r in sales.select("pseudonym").distinct().collect()} <= {r.pseudonym for r in people}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_restated_revenue_equals_replaying_every_month(spark, tables):
    lines = read_source(spark, data_dir(tables), FEED_TABLE)
    rows = feed.parse_lines(restatements.first_deliveries(lines)).collect()
    expected = {}
    for known in {r.received_at.date().replace(day=1) for r in rows}:
        end = (known + dt.timedelta(32)).replace(day=1)
        latest = {}
        for r in sorted(rows, key=lambda r: (r.received_at, r.file_name, r.line_no)):
            if r.received_at.date() < end:
                latest[tuple(x and x.strip(" ") for x in (r.sls_ord_num, r.sls_prd_key))] = r
        months = defaultdict(list)
        for r in latest.values():
            try:
                month = dt.datetime.strptime(f"{r.sls_order_dt:08d}", "%Y%m%d").date().replace(day=1)
            except (TypeError, ValueError):
                month = None
            months[month].append(r.sls_sales)
        for month, amounts in months.items():
            held = [a for a in amounts if a is not None]
            expected[known, month] = len(amounts), sum(held) if held else None
    got = restatements.revenue_restatements(spark, data_dir(tables)).collect()
    assert {(r.known_month, r.order_month): (r.lines, r.revenue) for r in got} == expected
    assert len(got) == len(expected)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_daily_updates_equal_a_fact_built_from_merged_sales(spark, tables):
    source = data_dir(tables)
    lines = read_source(spark, source, FEED_TABLE)
    got = sorted(map(tuple, feed.daily_warehouse_update(spark, source).collect()), key=repr)
    wh = Warehouse.for_session(spark)
    merged = feed.merge_sales(silver_frame(spark, source, "crm_sales_details"),
                              feed.latest_feed_rows(feed.parse_lines(lines)))
    fact = sales_fact(merged, wh.read(spark, "gold", "dim_products"), wh.read(spark, "gold", "dim_customer"))
    assert got == sorted(map(tuple, fact.collect()), key=repr)
    again = feed.apply_deliveries(spark, wh, lines)
    assert sorted(map(tuple, again.collect()), key=repr) == got
