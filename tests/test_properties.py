"""Property tests: distributed numbering equals the single-task definition for any input."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.operators.segments import segmented_window
from starmart.operators.surrogate import with_dense_key

rows = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", None]),
              st.one_of(st.none(), st.integers(0, 5)),
              st.integers(0, 3),
              st.one_of(st.none(), st.integers(-10, 10))),
    min_size=0, max_size=60)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, parts=st.integers(1, 6))
def test_dense_key_equals_row_number(spark, data, parts):
    df = spark.createDataFrame(data, "k string, d int, x int, v int")
    order = ["k", "d", "x", "v"]
    got = sorted(r.key for r in with_dense_key(df, "key", order, partitions=parts).collect())
    assert got == list(range(1, len(data) + 1))
    keyed = with_dense_key(df, "key", order, partitions=parts)
    expected = df.withColumn("key", F.row_number().over(
        Window.orderBy(*[F.col(c).asc_nulls_first() for c in order])))
    assert sorted(map(tuple, keyed.collect()), key=repr) == sorted(map(tuple, expected.collect()),
                                                                    key=repr)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, parts=st.integers(1, 6))
def test_segmented_running_sum_equals_window(spark, data, parts):
    df = spark.createDataFrame(data, "k string, d int, x int, v int")
    got = segmented_window(df, ["k"], ["d", "x", "v"], row_number="rn",
                           running_sums={"run": "v"}, partitions=parts)
    w = Window.partitionBy("k").orderBy(*[F.col(c).asc_nulls_first() for c in ("d", "x", "v")])
    expected = df.select("*", F.row_number().over(w).alias("rn"),
                         F.coalesce(F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)),
                                    F.lit(0)).alias("run"))
    # Rows equal in (k, d, x, v) are interchangeable, so compare the multisets.
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected.collect()),
                                                                  key=repr)


edges = st.lists(st.tuples(st.sampled_from([f"n{i}" for i in range(25)] + ["hub"]),
                           st.sampled_from([f"n{i}" for i in range(25)] + ["hub"])),
                 min_size=0, max_size=40)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(graph=edges)
def test_components_equal_union_find(spark, graph):
    from starmart.operators.components import connected_components
    from tests.test_operators import union_find

    df = spark.createDataFrame(graph, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == union_find(graph, {x for e in graph for x in e})
