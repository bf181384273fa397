"""Waiting times, revenue bridge, purchase sequences and unusual days."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest

from starmart.plans import alerts, retention, retention_sql, sequences
from tests.compare import assert_same_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (retention.repurchase_waiting_time, retention_sql.REPURCHASE_WAITING_TIME_SQL),
    (retention.revenue_bridge, retention_sql.REVENUE_BRIDGE_SQL),
    (sequences.purchase_sequences, retention_sql.PURCHASE_SEQUENCES_SQL)])
def test_matches_duckdb(spark, job, sql, tables):
    assert_same_rows(job(spark, data_dir(tables)), data_dir(tables), sql)


def test_sequences_match_brute_force(spark):
    random = np.random.default_rng(4)
    rows = [(int(c), f"P{p}", dt.date(2024, 1, 1) + dt.timedelta(int(d)))
            for c, p, d in zip(random.integers(0, 20, 300), random.integers(0, 7, 300), random.integers(0, 9, 300), strict=True)]
    bought = spark.createDataFrame(rows + rows[:50], "customer_id long, product_number string, order_dt date")
    found = {tuple(r.sequence): r.customers for r in sequences.frequent_sequences(bought, percent=30).collect()}
    want = {}
    for size in (2, 3):
        for wanted in itertools.product(sorted({p for _, p, _ in rows}), repeat=size):
            n = 0
            for customer in {c for c, _, _ in rows}:
                done = dt.date.min
                for product in wanted:
                    done = min((d for c, p, d in rows if (c, p) == (customer, product) and d > done), default=dt.date.max)
                n += done < dt.date.max
            if n >= 6:
                want[wanted] = n
    assert found == want and any(len(s) == 3 for s in want)


def test_unusual_days_are_found_and_later_days_change_nothing(spark):
    random = np.random.default_rng(9)
    start, n = dt.date(2023, 1, 1), 400
    level = 10_000 * (1 + 0.3 * np.sin(np.arange(n) / 60))
    amounts = (level * np.clip(random.normal(1, 0.22, n), 0.4, 1.7)).astype(int)
    planted = {100: 5, 180: 0, 250: 5, 251: 0, 333: 5}
    for day, factor in planted.items():
        amounts[day] *= factor
    rows = [(start + dt.timedelta(k), int(a)) for k, a in enumerate(amounts) if k != 180]  # a day without a row

    def run(part):
        df = spark.createDataFrame(part, "order_date date, revenue long")
        return {(r.order_date - start).days: (r.revenue, r.expected, r.unusual) for r in alerts.unusual_days(df).collect()}

    found = run(rows)
    assert sorted(found) == list(range(n)) and found[180][0] == 0
    flagged = {k for k, r in found.items() if r[2]}
    assert set(planted) <= flagged and len(flagged - set(planted)) <= 0.02 * n
    assert found[0][1] is None and not any(found[k][2] for k in range(60))
    assert run(rows[:300]) == {k: r for k, r in found.items() if k <= 300}


def test_unusual_days_of_the_sales_extract(spark):
    rows = alerts.unusual_revenue_days(spark, data_dir("sf0.1")).collect()
    assert len(rows) == (max(r.order_date for r in rows) - min(r.order_date for r in rows)).days + 1
    assert sum(r.unusual for r in rows) <= 0.02 * len(rows)
