"""Distributed operators against their single-task definitions, on skewed input."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.operators.components import connected_components
from starmart.operators.frames import preview
from starmart.operators.segments import segmented_window
from starmart.operators.surrogate import with_dense_key


def skewed_rows(spark, n=3000, seed=3):
    """One hot key holds a third of the rows; values repeat and include NULLs."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if i % 3 == 0 else (None if i % 97 == 0 else f"k{rng.randrange(200)}")
        day = None if i % 89 == 0 else rng.randrange(50)
        amount = None if i % 31 == 0 else rng.randrange(-5, 100)
        rows.append((key, day, f"o{i:05d}", amount))
    return spark.createDataFrame(rows, "k string, d int, o string, amount int")


def test_dense_key_is_gapless_and_ordered(spark):
    df = skewed_rows(spark)
    keyed = with_dense_key(df, "key", ["k", "d", "o"], partitions=7)
    expected = df.withColumn("key", F.row_number().over(
        Window.orderBy(F.col("k").asc_nulls_first(), F.col("d").asc_nulls_first(), "o")))
    assert sorted(map(tuple, keyed.collect()), key=repr) == sorted(map(tuple, expected.collect()),
                                                                    key=repr)


def test_dense_key_plan_has_no_single_partition_exchange(spark):
    keyed = with_dense_key(skewed_rows(spark), "key", ["k", "d", "o"], partitions=5)
    plan = keyed._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan


def test_segmented_window_matches_plain_window(spark):
    df = skewed_rows(spark)
    got = segmented_window(df, ["k"], ["d", "o"], row_number="rn",
                           running_sums={"run": "amount"}, previous={"prev": "d"},
                           following={"nxt": "o"}, is_last="last", partitions=6)
    w = Window.partitionBy("k").orderBy(F.col("d").asc_nulls_first(), "o")
    expected = df.select(
        "*", F.row_number().over(w).alias("rn"),
        F.coalesce(F.sum("amount").over(w.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0))
        .alias("run"),
        F.lag("d").over(w).alias("prev"), F.lead("o").over(w).alias("nxt"),
        F.lead("o").over(w).isNull().alias("last"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected.collect()),
                                                                  key=repr)


def union_find(edges, nodes):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    for n in nodes:
        find(n)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


def test_connected_components_match_union_find(spark):
    rng = random.Random(11)
    nodes = [f"n{i:04d}" for i in range(400)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(300)]
    edges += [("hub", n) for n in nodes[:120]]              # one high-degree node
    edges += [(f"p{i:03d}", f"p{i + 1:03d}") for i in range(60)]  # a long path
    edges += [("self", "self")]
    df = spark.createDataFrame(edges, "src string, dst string")
    extra = spark.createDataFrame([("lonely",)], "node string")
    got = {r.node: r.component for r in connected_components(df, extra).collect()}
    all_nodes = {x for e in edges for x in e} | {"lonely"}
    assert got == union_find(edges, all_nodes)


def test_preview_orders_nulls_first(spark):
    df = spark.createDataFrame([(2, "b"), (None, "a"), (1, None), (1, "a")], "x int, y string")
    assert [tuple(r) for r in preview(df, 3, ["x", "y"]).collect()] == [(None, "a"), (1, None), (1, "a")]


def test_key_map_keeps_known_keys_and_appends_new_ones(spark, tmp_path):
    from starmart.plans.history import KEY_MAP_TABLE, update_key_map
    from starmart.sources.catalog import Warehouse

    wh = Warehouse(str(tmp_path / "wh"), namespace="keymap_test")
    # Made-up product versions: ids, start dates as day-first text (one missing).
    first = spark.createDataFrame([("p1", "01-01-2020"), ("p2", "01-01-2019")],
                                  "product_id string, start_date string")
    got = {r.product_id: (r.product_key, r.is_new) for r in update_key_map(spark, wh, first).collect()}
    assert got == {"p2": (1, True), "p1": (2, True)}
    later = spark.createDataFrame([("p1", "01-01-2020"), ("p3", None), ("p4", "05-05-2021")],
                                  "product_id string, start_date string")
    got = {r.product_id: (r.product_key, r.is_new) for r in update_key_map(spark, wh, later).collect()}
    assert got == {"p1": (2, False), "p3": (3, True), "p4": (4, True)}
    again = {r.product_id: (r.product_key, r.is_new) for r in update_key_map(spark, wh, later).collect()}
    assert again == {"p1": (2, False), "p3": (3, False), "p4": (4, False)}
    saved = {r.product_id: r.product_key for r in wh.read(spark, "gold", KEY_MAP_TABLE).collect()}
    assert saved == {"p1": 2, "p2": 1, "p3": 3, "p4": 4}


def test_dense_key_splits_a_hot_group_of_copies(spark):
    from starmart.operators.surrogate import with_copy_index

    # A third of the rows are one repeated row; a few other rows repeat too.
    rows = [("same", 1)] * 900 + [(f"r{i % 400}", i % 7) for i in range(1800)]
    df = spark.createDataFrame(rows, "s string, n int")
    copies = with_copy_index(df, chunk_rows=100, partitions=5)
    per_group = {}
    for r in copies.collect():
        per_group.setdefault((r.s, r.n), []).append(r["__copy"])
    assert all(sorted(v) == list(range(len(v))) for v in per_group.values())
    assert len(per_group[("same", 1)]) == 900
    keyed = with_dense_key(df, "key", ["s", "n"], partitions=5, chunk_rows=100)
    assert sorted(r.key for r in keyed.collect()) == list(range(1, len(rows) + 1))
    expected = df.withColumn("key", F.row_number().over(Window.orderBy("s", "n")))
    assert sorted(map(tuple, keyed.collect())) == sorted(map(tuple, expected.collect()))
