"""Streaming ingestion of delivered feed files, with stops and a crash mid-batch."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from starmart.plans import feed
from starmart.streaming import ingest, revenue
from starmart.streaming.invoices import issued_documents, start_order_invoices
from starmart.streaming.late import late_lines, start_late_lines

SCHEMA = "file_name string, received_at timestamp_ntz, line_no bigint, line string"
HEADER = ",".join(feed.SALES_FIELDS)
SWAPPED = HEADER.replace("sls_ship_dt,sls_due_dt", "sls_due_dt,sls_ship_dt")


def delivery(name, received, lines, header=HEADER):
    rows = [(name, received, 1, header)]
    rows += [(name, received, i + 2, text) for i, text in enumerate(lines)]
    return rows


def deliveries():
    """Made-up deliveries in arrival order: corrections, a redelivery, bad and blank lines."""
    d = dt.datetime
    return [
        delivery("f1.csv", d(2025, 3, 2), ["SO1,P1,10,20250301,20250303,20250310,100,1,100",
                                           "SO1,P2,10,20250301,20250303,20250310,50,1,50",
                                           "bad,line", ""]),
        delivery("f2.csv", d(2025, 3, 20), ['"SO1",P1 ,10,20250301,20250310,20250303,120,1,120',
                                            "SO2,P1,11,20250201,20250205,20250210,70,1,N/A"],
                 header="﻿" + SWAPPED + "\r"),
        delivery("f1.csv", d(2025, 3, 25), ["SO9,P9,99,20250301,20250303,20250310,999,1,999"]),
        delivery("f3.csv", d(2025, 4, 1), ["SO3,P3,12,20250315,20250318,20250320,,2,5\r",
                                           "SO1,P2,10,20250301,20250303,20250310,,1,"]),
    ]


def stage(spark, rows, folder, index):
    path = os.path.join(folder, f"arrival-{index:03d}")
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(path + "-tmp")
    part = [n for n in os.listdir(path + "-tmp") if n.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, f"arrival-{index:03d}.parquet")
    os.replace(os.path.join(path + "-tmp", part), target)
    stamp = time.time() - 1000 + index
    os.utime(target, (stamp, stamp))


def expected_landing(spark, rows):
    lines = spark.createDataFrame(rows, SCHEMA)
    first = lines.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
    kept = lines.join(first, ["file_name", "received_at"], "left_semi")
    return sorted(map(tuple, feed.parse_lines(kept)
                      .select("file_name", "line_no", "received_at", *feed.SALES_FIELDS).collect()))


def test_restart_between_batches_loses_and_doubles_nothing(spark, tmp_path):
    arrivals, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    batches = deliveries()
    for i, rows in enumerate(batches[:2]):
        stage(spark, rows, arrivals, i)
    ingest.start_ingest(spark, arrivals, out, ckpt).awaitTermination()
    for i, rows in enumerate(batches[2:], start=2):
        stage(spark, rows, arrivals, i)
    ingest.start_ingest(spark, arrivals, out, ckpt).awaitTermination()
    got = sorted(map(tuple, ingest.landed_rows(spark, out).collect()))
    assert got == expected_landing(spark, [r for b in batches for r in b])
    assert not [r for r in got if r[0] == "f1.csv" and r[3] == "SO9"]


class Crash(Exception):
    pass


class CrashingSink(ingest.FeedIngestSink):
    """Fails once, after recording deliveries but before landing the lines."""

    crashed = False

    def accepted_deliveries(self, batch, batch_id):
        accepted = super().accepted_deliveries(batch, batch_id)
        if batch_id == 1 and not CrashingSink.crashed:
            CrashingSink.crashed = True
            accepted.write.mode("overwrite").parquet(os.path.join(self.registry, f"batch_id={batch_id}"))
            raise Crash()
        return accepted


def test_crash_inside_a_batch_is_repaired_on_restart(spark, tmp_path):
    arrivals, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    batches = deliveries()
    for i, rows in enumerate(batches):
        stage(spark, rows, arrivals, i)
    query = (ingest.read_line_stream(spark, arrivals, 1).writeStream
             .foreachBatch(CrashingSink(out)).option("checkpointLocation", ckpt)
             .trigger(availableNow=True).start())
    with pytest.raises(Exception):
        query.awaitTermination()
    ingest.start_ingest(spark, arrivals, out, ckpt).awaitTermination()
    got = sorted(map(tuple, ingest.landed_rows(spark, out).collect()))
    assert got == expected_landing(spark, [r for b in batches for r in b])


class LateCrash(ingest.FeedIngestSink):
    """Fails once, after writing a batch but before the stream commits it."""

    crashed = False

    def __call__(self, batch, batch_id):
        super().__call__(batch, batch_id)
        if batch_id == 1 and not LateCrash.crashed:
            LateCrash.crashed = True
            raise Crash()


def plain_documents(rows, latest):
    """Invoices and notes worked out order by order in plain Python."""
    week, out = dt.timedelta(hours=168), []
    orders = {}
    for file_name, line_no, received, order, product, *_, amount, _, _ in rows:
        if (order or "").strip(" "):
            orders.setdefault(order.strip(" "), []).append((received, file_name, line_no, product and product.strip(" "), amount or 0))

    def total(lines, at):
        kept = {}
        for received, _, _, product, amount in sorted(lines, key=lambda r: r[:3]):
            if received <= at:
                kept[product] = amount
        return sum(kept.values())

    for order, lines in orders.items():
        due = min(r[0] for r in lines) + week
        if due <= latest:
            out.append((order, 1, "invoice", due, total(lines, due)))
            at, number = total(lines, due), 1
            for received in sorted({r[0] for r in lines if r[0] > due}):
                change = total(lines, received) - at
                if change:
                    number, at = number + 1, at + change
                    out.append((order, number, "debit" if change > 0 else "credit", received, change))
    return sorted(out)


def test_following_streams_meet_each_line_once_after_a_late_crash(spark, tmp_path):
    arrivals, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    batches = deliveries()
    last = max(r[1] for b in batches for r in b) + dt.timedelta(days=30)
    # The feed moves on with a delivery that is dropped: another copy of the first file.
    batches += [delivery("f4.csv", dt.datetime(2025, 4, 3), ["SO1,P1,10,20250301,20250303,20250310,90,1,90"]),
                delivery("f1.csv", last, ["SO8,P1,10,20250301,20250303,20250310,90,1,90"])]

    def follow():
        landed = ingest.read_landing_stream(spark, out, 1)
        start_late_lines(landed, str(tmp_path / "late"), str(tmp_path / "ck-late")).awaitTermination()
        start_order_invoices(landed, out, str(tmp_path / "inv"), str(tmp_path / "ck-inv")).awaitTermination()

    for i, rows in enumerate(batches):
        stage(spark, rows, arrivals, i)
    query = (ingest.read_line_stream(spark, arrivals, 1).writeStream.foreachBatch(LateCrash(out))
             .option("checkpointLocation", ckpt).trigger(availableNow=True).start())
    with pytest.raises(Exception):
        query.awaitTermination()
    follow()  # the batch that failed to commit is already visible
    ingest.start_ingest(spark, arrivals, out, ckpt).awaitTermination()
    follow()
    landed = ingest.landed_rows(spark, out)
    assert sorted(map(tuple, landed.collect())) == expected_landing(spark, [r for b in batches for r in b])
    late = sorted(map(tuple, spark.read.parquet(str(tmp_path / "late")).collect()))
    assert late == sorted(map(tuple, late_lines(landed).collect())) and late
    documents = sorted(map(tuple, issued_documents(spark, str(tmp_path / "inv")).collect()))
    assert documents == plain_documents(map(tuple, landed.collect()), last)
    assert {d[2] for d in documents} == {"invoice", "debit", "credit"}


def test_revenue_by_day_and_late_lines_equal_batch_results(spark, tmp_path):
    arrivals, out = str(tmp_path / "in"), str(tmp_path / "out")
    for i, rows in enumerate(deliveries()):
        stage(spark, rows, arrivals, i)
    ingest.start_ingest(spark, arrivals, out, str(tmp_path / "ck1")).awaitTermination()
    landed = ingest.landed_rows(spark, out)
    revenue.start_revenue_by_day(ingest.read_landing_stream(spark, out), str(tmp_path / "rev"),
                                 str(tmp_path / "ck2")).awaitTermination()
    got = {r.order_date: (r.lines, r.revenue)
           for r in revenue.revenue_by_day(spark, str(tmp_path / "rev")).collect()}
    # SO1/P1 corrected to 120, SO1/P2 corrected to a NULL amount, SO3/P3 NULL amount.
    assert got == {dt.date(2025, 3, 1): (2, 120), dt.date(2025, 3, 15): (1, None)}
    start_late_lines(ingest.read_landing_stream(spark, out), str(tmp_path / "late"),
                     str(tmp_path / "ck3")).awaitTermination()
    streamed = sorted(map(tuple, spark.read.parquet(str(tmp_path / "late")).collect()))
    assert streamed == sorted(map(tuple, late_lines(landed).collect()))
    assert {r[2] for r in streamed} >= {dt.datetime(2025, 3, 20)}


def test_quarantine_holds_the_bad_lines_of_accepted_deliveries(spark, tmp_path):
    arrivals, out = str(tmp_path / "in"), str(tmp_path / "out")
    batches = deliveries()
    for i, rows in enumerate(batches):
        stage(spark, rows, arrivals, i)
    ingest.start_ingest(spark, arrivals, out, str(tmp_path / "ck")).awaitTermination()
    lines = spark.createDataFrame([r for b in batches for r in b], SCHEMA)
    first = lines.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
    kept = lines.join(first, ["file_name", "received_at"], "left_semi")
    expected = sorted(map(tuple, feed.quarantine_lines(kept).collect()))
    got = sorted(map(tuple, ingest.quarantined_rows(spark, out).collect()))
    assert got == expected
    assert {r[-1] for r in got} == {"field_count", "bad_number"}


class FailingTotals(revenue.DailyTotalsSink):
    """Writes the snapshot of batch 1, then fails once before the batch is committed."""

    failed = False

    def __call__(self, deltas, batch_id):
        super().__call__(deltas, batch_id)
        if batch_id == 1 and not FailingTotals.failed:
            FailingTotals.failed = True
            raise Crash()


def test_revenue_stream_recovers_from_a_failed_batch(spark, tmp_path):
    arrivals, out = str(tmp_path / "in"), str(tmp_path / "out")
    for i, rows in enumerate(deliveries()):
        stage(spark, rows, arrivals, i)
    ingest.start_ingest(spark, arrivals, out, str(tmp_path / "ck1")).awaitTermination()
    rev, ck = str(tmp_path / "rev"), str(tmp_path / "ck2")
    landed = ingest.read_landing_stream(spark, out, max_files_per_trigger=1)
    first = (revenue.keyed_lines(landed).writeStream.foreachBatch(FailingTotals(rev))
             .option("checkpointLocation", ck).trigger(availableNow=True).start())
    with pytest.raises(Exception):
        first.awaitTermination()
    revenue.start_revenue_by_day(ingest.read_landing_stream(spark, out, max_files_per_trigger=1),
                                 rev, ck).awaitTermination()
    assert FailingTotals.failed
    got = {r.order_date: (r.lines, r.revenue) for r in revenue.revenue_by_day(spark, rev).collect()}
    assert got == {dt.date(2025, 3, 1): (2, 120), dt.date(2025, 3, 15): (1, None)}


def test_all_tasks_share_the_parsing_of_one_file(spark, tmp_path, monkeypatch):
    lines = [f"SO{k},P1,10,20250301,20250303,20250310,100,1,100" for k in range(400)]
    stage(spark, delivery("f1.csv", dt.datetime(2025, 3, 2), lines), str(tmp_path / "in"), 0)
    held = []

    def classify(kept):
        held.extend(r["count"] for r in kept.groupBy(F.spark_partition_id()).count().collect())
        return feed.classify_lines(kept)

    monkeypatch.setattr(ingest, "classify_lines", classify)
    out = str(tmp_path / "out")
    ingest.start_ingest(spark, str(tmp_path / "in"), out, str(tmp_path / "ckpt")).awaitTermination()
    assert sum(held) == 401 and len(held) == 4 and max(held) < 200
    assert ingest.landed_rows(spark, out).count() == 400
    landed = os.path.join(out, "landing", "batch_id=0")  # followers that take one file at a time see the batch whole
    assert len([n for n in os.listdir(landed) if n.endswith(".parquet")]) == 1
