"""Feed parsing, quarantine, validation and redelivery against a plain-Python parser."""

from __future__ import annotations

import collections

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starmart.plans import feed
from starmart.sources.catalog import Warehouse
from tests.conftest import data_dir

FIELDS = feed.SALES_FIELDS
NUMERIC = {n: (t != "string") for n, t in feed.FIELD_TYPES.items()}
LIMITS = {"bigint": 2**63, "int": 2**31}


def split_line(text: str) -> list[str]:
    """Commas outside double quotes separate fields; quoted fields lose their quotes."""
    fields, cur, quotes_after = [], [], text.count('"')
    seen = 0
    for ch in text:
        if ch == '"':
            seen += 1
        if ch == "," and (quotes_after - seen) % 2 == 0:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    out = []
    for f in fields:
        if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
            f = f[1:-1].replace('""', '"')
        out.append(f)
    return out


def number_ok(v: str, dtype: str) -> bool:
    if v == "":
        return True
    body = v[1:] if v.startswith("-") else v
    if not body or not all("0" <= c <= "9" for c in body):
        return False
    return -LIMITS[dtype] <= int(v) < LIMITS[dtype]


def brute_force(folder: str):
    rows = pq.read_table(f"{folder}/sales_extract_lines.parquet").to_pylist()
    headers = {}
    for r in rows:
        if r["line_no"] == 1:
            h = r["line"]
            h = h[1:] if h.startswith("﻿") else h
            h = h[:-1] if h.endswith("\r") else h
            headers[(r["file_name"], r["received_at"])] = h.split(",")
    good, bad, status = [], [], collections.Counter()
    for r in rows:
        if r["line_no"] <= 1:
            continue
        key = (r["file_name"], r["received_at"])
        text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        if text == "":
            status[key, "blank"] += 1
            continue
        header = headers.get(key)
        fields = split_line(text)
        if header is None or len(fields) != len(header):
            bad.append((*key, r["line_no"], r["line"], "field_count"))
            status[key, "bad"] += 1
            continue
        values = {n: (fields[header.index(n)] if n in header else None) for n in FIELDS}
        if not all(values[n] is None or number_ok(values[n], feed.FIELD_TYPES[n])
                   for n in FIELDS if NUMERIC[n]):
            bad.append((*key, r["line_no"], r["line"], "bad_number"))
            status[key, "bad"] += 1
            continue
        typed = tuple(None if values[n] in (None, "") else
                      (int(values[n]) if NUMERIC[n] else values[n]) for n in FIELDS)
        good.append((*key, r["line_no"], *typed))
        status[key, "good"] += 1
    return good, bad, status, headers


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_parse_and_quarantine_match_plain_parser(spark, tables):
    folder = data_dir(tables)
    good, bad, _, _ = brute_force(folder)
    lines = spark.read.parquet(f"{folder}/sales_extract_lines.parquet")
    got_good = sorted(tuple(r) for r in feed.parse_lines(lines).collect())
    got_bad = sorted(tuple(r) for r in feed.quarantine_lines(lines).collect())
    assert got_good == sorted(good)
    assert got_bad == sorted(bad)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_file_validation_counts_add_up(spark, tables):
    folder = data_dir(tables)
    _, _, status, headers = brute_force(folder)
    lines = spark.read.parquet(f"{folder}/sales_extract_lines.parquet")
    for r in feed.validate_files(lines).collect():
        key = (r.file_name, r.received_at)
        assert r.data_lines == r.blank_lines + r.good_lines + r.bad_lines
        assert r.good_lines == status[key, "good"]
        assert r.bad_lines == status[key, "bad"]
        assert r.blank_lines == status[key, "blank"]
        header = headers.get(key)
        assert r.header_ok == (header is not None and sorted(header) == sorted(FIELDS))
        assert r.standard_order == (header == list(FIELDS))


def test_split_keeps_quoted_commas_and_trailing_empties(spark):
    # Made-up lines for the test.
    df = spark.createDataFrame([('a,"b,c",,"d""e"',), ('x,,',), ('',)], "line string")
    from starmart.functions.lines import split_quoted
    got = [r[0] for r in df.select(split_quoted(df.line)).collect()]
    assert got == [["a", "b,c", "", 'd"e'], ["x", "", ""], [""]]


def test_redelivered_files_compare_line_sets(spark):
    # Made-up deliveries: f1 twice with the same lines, f2 twice with different lines.
    import datetime as dt
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 5)
    rows = [("f1", t1, 1, "h"), ("f1", t1, 2, "a"), ("f1", t2, 2, "a"), ("f1", t2, 1, "h"),
            ("f2", t1, 1, "h"), ("f2", t1, 2, "a"), ("f2", t2, 1, "h"), ("f2", t2, 2, "b"),
            ("f3", t1, 1, "h")]
    lines = spark.createDataFrame(rows, "file_name string, received_at timestamp_ntz, "
                                        "line_no bigint, line string")
    got = {r.file_name: (r.deliveries, r.identical) for r in feed.redelivered(lines).collect()}
    assert got == {"f1": (2, True), "f2": (2, False)}


def test_upsert_keeps_latest_delivery_and_is_idempotent(spark):
    # Made-up sales lines: base has keys k1 (twice) and k2; the feed corrects k1 twice.
    import datetime as dt
    from starmart.plans.silver import clean_sales
    schema = ("sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, "
              "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int")
    base = clean_sales(spark.createDataFrame(
        [("SO1", "P1", 1, 20250101, 20250105, 20250110, 10, 1, 10),
         ("SO1", "P1", 1, 20250101, 20250105, 20250110, 10, 1, 10),
         ("SO2", "P2", 2, 20250101, 20250105, 20250110, 20, 2, 10)], schema))
    parsed = spark.createDataFrame(
        [("f1", dt.datetime(2025, 2, 1), 2, "SO1", "P1 ", 1, 20250101, 20250105, 20250110, 30, 3, 10),
         ("f2", dt.datetime(2025, 3, 1), 2, " SO1", "P1", 1, 20250101, 20250105, 20250110, 40, 4, 10),
         ("f0", dt.datetime(2025, 1, 1), 9, "SO3", "P3", 3, 20250101, 20250105, 20250110, 5, 1, 5)],
        "file_name string, received_at timestamp_ntz, line_no bigint, " + schema)
    rows = feed.latest_feed_rows(parsed)
    once = feed.merge_sales(base, rows)
    twice = feed.merge_sales(once, rows)
    got = sorted((((r.order_number, r.product_number), r.sales_amount) for r in once.collect()))
    assert got == [(("SO1", "P1"), 40), (("SO2", "P2"), 20), (("SO3", "P3"), 5)]
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


@pytest.mark.parametrize("tables", ["sf0.1", "odd"])
def test_redelivered_files_match_plain_sets(spark, tables):
    folder = data_dir(tables)
    rows = pq.read_table(f"{folder}/sales_extract_lines.parquet").to_pylist()
    deliveries = collections.defaultdict(lambda: collections.defaultdict(set))
    for r in rows:
        deliveries[r["file_name"]][r["received_at"]].add((r["line_no"], r["line"]))
    expected = {}
    for name, by_time in deliveries.items():
        if len(by_time) > 1:
            sets = list(by_time.values())
            expected[name] = (len(by_time), min(by_time), max(by_time),
                              all(s == sets[0] for s in sets))
    lines = spark.read.parquet(f"{folder}/sales_extract_lines.parquet")
    got = {r.file_name: (r.deliveries, r.first_received_at, r.last_received_at, r.identical)
           for r in feed.redelivered(lines).collect()}
    assert got == expected


def test_upsert_over_whole_tables_matches_pandas_merge(spark):
    import pandas as pd

    from starmart.plans.silver import silver_frame

    folder = data_dir("sf0.01")
    base = silver_frame(spark, folder, "crm_sales_details")
    lines = spark.read.parquet(f"{folder}/sales_extract_lines.parquet")
    feed_rows = feed.latest_feed_rows(feed.parse_lines(lines))
    merged = feed.merge_sales(base, feed_rows).toPandas()
    b, f = base.toPandas(), feed_rows.toPandas()
    keys = ["order_number", "product_number"]
    assert not f.duplicated(keys).any()
    kept = b.merge(f[keys], on=keys, how="left", indicator=True)
    kept = kept[kept["_merge"] == "left_only"].drop(columns="_merge")
    expected = pd.concat([kept, f[b.columns]], ignore_index=True)
    assert len(merged) == len(expected)
    assert rows_of(merged) == rows_of(expected)


def rows_of(frame):
    """Rows of a pandas frame as sorted text, NULLs made uniform."""
    clean = frame.astype(object).where(frame.notna(), None)
    return sorted(map(repr, clean.itertuples(index=False, name=None)))


def test_reconciliation_matches_pandas(spark):
    from starmart.plans.silver import silver_frame

    folder = data_dir("sf0.01")
    base = silver_frame(spark, folder, "crm_sales_details")
    lines = spark.read.parquet(f"{folder}/sales_extract_lines.parquet")
    feed_rows = feed.latest_feed_rows(feed.parse_lines(lines))
    merged = feed.merge_sales(base, feed_rows)
    got = {r.order_date: (r.feed_keys, r.matched_keys, r.replaced_rows, r.complete)
           for r in feed.reconcile_merge(base, feed_rows, merged).collect()}
    f, b = feed_rows.toPandas(), base.toPandas()
    keys = ["order_number", "product_number"]
    expected = {}
    replaced = b.merge(f[keys + ["order_date"]].rename(columns={"order_date": "d"}), on=keys)
    for date, group in f.groupby("order_date", dropna=False):
        d = None if isinstance(date, float) else date
        n = len(group)
        r = int((replaced["d"].isna() if d is None else replaced["d"] == d).sum())
        expected[d] = (n, n, r, True)
    assert got == expected


def test_split_reads_left_to_right(spark):
    """Made-up lines with unbalanced and very many quotes."""
    from pyspark.sql import functions as F

    from starmart.functions.lines import split_quoted

    lines = {'a,"b,c",,': ["a", "b,c", "", ""], 'a,1,"7': ["a", "1", '"7'], '"x ""y"", z",2': ['x "y", z', "2"],
             "": [""], '""' * 200_000 + ",b": None, "," * 200_000: None}
    rows = spark.createDataFrame([(k,) for k in lines], "line string").select("line", split_quoted(F.col("line"))).collect()
    for line, fields in rows:
        assert fields == lines[line] if lines[line] else len(fields) == line.count(",") + 1


def test_trailing_line_break_is_no_number(spark):
    from pyspark.sql import functions as F

    from starmart.functions.numbers import integer_value

    rows = spark.createDataFrame([("12",), ("12\n",), ("12\r",)], "v string")
    assert [r[0] for r in rows.select(integer_value(F.col("v"))).collect()] == [12, None, None]


def test_a_new_warehouse_starts_with_an_empty_quarantine(spark):
    for tables in ("sf0.001", "odd"):
        feed.daily_warehouse_update(spark, data_dir(tables))
        bad = Warehouse.for_session(spark).read(spark, "bronze", feed.QUARANTINE_TABLE)
        lines = spark.read.parquet(data_dir(tables) + "/sales_extract_lines.parquet")
        assert sorted(map(tuple, bad.collect())) == sorted(map(tuple, feed.quarantine_lines(lines).collect()))


def test_only_rows_near_given_orders_need_a_join(spark):
    lines = spark.range(50_000).select(F.when(F.col("id") > 0, F.concat(F.lit("SO"), "id")).alias("order_number"), "id")
    orders = lines.where("id % 100 = 0").select("order_number")
    near, far = feed.split_by_orders(lines, orders)
    assert near.where("id % 100 = 0").count() == 500  # the missing number is an order like any other
    assert near.count() < 6_000
    assert sorted(r.id for r in near.unionByName(far).collect()) == list(range(50_000))
