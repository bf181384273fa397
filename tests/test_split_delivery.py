"""A delivery written as several files lands whole, whatever order its parts come in."""

from __future__ import annotations

import datetime

import pytest

from starmart.plans.feed import SALES_FIELDS
from starmart.streaming import ingest


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_parts_of_a_delivery_land_once(spark, tmp_path, order):
    """Made-up feed lines; a later delivery of the same file is dropped."""
    first, again = datetime.datetime(2025, 1, 2), datetime.datetime(2025, 1, 9)
    lines = [",".join(SALES_FIELDS), *(f"SO{k},P,1,20250101,20250102,20250103,5,1,5" for k in range(2, 7))]
    rows = [("a.csv", first, k + 1, line) for k, line in enumerate(lines)]
    sink = ingest.FeedIngestSink(str(tmp_path))
    for batch, part in enumerate(order):
        sink(spark.createDataFrame(rows[2 * part:2 * part + 2], ingest.LINES_SCHEMA), batch)
    sink(spark.createDataFrame([(r[0], again, *r[2:]) for r in rows], ingest.LINES_SCHEMA), 3)
    landed = ingest.landed_rows(spark, str(tmp_path)).collect()
    assert sorted(r.line_no for r in landed) == [2, 3, 4, 5, 6]
    assert {r.received_at for r in landed} == {first}
    assert ingest.quarantined_rows(spark, str(tmp_path)).count() == 0
