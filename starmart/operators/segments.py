"""Ordered window functions over segments that may be very large.

``Window.partitionBy(key)`` sends every row of a key to one task, so a key
holding a third of the table becomes one huge task.  ``segmented_window``
computes the usual per-segment results (position, running sums, previous and
next values, last-row flag) exactly, with bounded tasks:

1. Range-partition the rows on (segment keys, ordering).  Spark samples the
   ordering to pick the bounds, so a hot segment is cut into contiguous
   slices spread over many partitions.  The slices are checkpointed to fix
   the partition of each row.
2. Apply the window functions per (segment, slice): each group is at most
   one partition.
3. Summarise each (segment, slice): row count, sums, first and last rows.
   This table has about one row per segment plus one per slice boundary.
4. Carry the summaries forward over the slices of a segment (a segment has
   at most as many slices as there are partitions) and join the carry back.
   Segment keys and slice are packed in one struct, in which NULLs are equal, so
   the join finds the rows where the window functions left them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.surrogate import _COPY, range_partitioned, sort_order, with_copy_index
from starmart.session import checkpoint_root

_SLICE = "__slice"
_PLACE = "__place"
_RN = "__rn"
_ROWS = "__rows"
_ROWS_BEFORE = "__rows_before"
_FIRST = "__first"
_LAST = "__last"
_PREV_LAST = "__prev_last"
_NEXT_FIRST = "__next_first"


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def segmented_window(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str | Column], *,
                     row_number: str | None = None,
                     running_sums: Mapping[str, str] | None = None,
                     previous: Mapping[str, str] | None = None,
                     following: Mapping[str, str] | None = None,
                     is_last: str | None = None,
                     partitions: int | None = None,
                     distinct_rows: bool = False) -> DataFrame:
    """Add per-segment ordered results to ``df``.

    ``partition_by`` names the segment columns (NULL is a segment of its
    own).  ``order_by`` orders rows within a segment (names sort ascending,
    NULLs first) and should be a total order.  Outputs, each optional:

    * ``row_number``: 1-based position in the segment (INT);
    * ``running_sums``: ``{output: column}`` sums from the segment start to
      the current row, NULLs ignored, 0 when none;
    * ``previous`` / ``following``: ``{output: column}`` value of the row
      before / after in the segment, NULL at the edge;
    * ``is_last``: true on the last row of the segment.

    A large group of identical rows is split like any other slice: unless
    ``distinct_rows`` says there are none, copies get a copy index (see
    ``with_copy_index``) that ends the ordering.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    running_sums = dict(running_sums or {})
    previous = dict(previous or {})
    following = dict(following or {})
    keys = list(partition_by)
    order = sort_order(order_by)
    source = df
    if not distinct_rows:
        source = with_copy_index(df, partitions=partitions)
        order = [*order, F.col(_COPY).asc()]
    staged = (range_partitioned(source, [*sort_order(keys), *order], partitions)
              .withColumn(_SLICE, F.spark_partition_id()))
    staged = staged.checkpoint(eager=True).withColumn(
        _PLACE, F.struct(*[_c(k).alias(f"k{i}") for i, k in enumerate(keys)], _c(_SLICE)))

    w = Window.partitionBy(_c(_PLACE)).orderBy(*order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local_cols = {_RN: F.row_number().over(w)}
    for out, src in running_sums.items():
        local_cols[f"__sum_{out}"] = F.coalesce(F.sum(_c(src)).over(running), F.lit(0))
    for out, src in previous.items():
        local_cols[f"__prev_{out}"] = F.lag(_c(src)).over(w)
    for out, src in following.items():
        local_cols[f"__next_{out}"] = F.lead(_c(src)).over(w)
    local = staged.withColumns(local_cols)

    order_cols = [c if isinstance(c, Column) else _c(c) for c in order_by]
    if not distinct_rows:
        order_cols.append(F.col(_COPY))
    order_struct = F.struct(*order_cols)
    aggs = [F.count(F.lit(1)).alias(_ROWS)]
    for out, src in running_sums.items():
        aggs.append(F.coalesce(F.sum(_c(src)), F.lit(0)).alias(f"__total_{out}"))
    if previous:
        aggs.append(F.max_by(F.struct(*[_c(s).alias(o) for o, s in previous.items()]),
                             order_struct).alias(_LAST))
    if following:
        aggs.append(F.min_by(F.struct(*[_c(s).alias(o) for o, s in following.items()]),
                             order_struct).alias(_FIRST))
    summary = staged.groupBy(_c(_PLACE)).agg(*aggs)

    place = F.col(_PLACE)
    ws = Window.partitionBy(*[place[f"k{i}"] for i in range(len(keys))]).orderBy(place[_SLICE])
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = [_c(_PLACE), _c(_ROWS),
                  F.coalesce(F.sum(_ROWS).over(before), F.lit(0)).alias(_ROWS_BEFORE)]
    for out in running_sums:
        carry_cols.append(F.coalesce(F.sum(f"__total_{out}").over(before), F.lit(0))
                          .alias(f"__carry_{out}"))
    if previous:
        carry_cols.append(F.lag(_c(_LAST)).over(ws).alias(_PREV_LAST))
    if following:
        carry_cols.append(F.lead(_c(_FIRST)).over(ws).alias(_NEXT_FIRST))
    carry_cols.append(F.lead(place[_SLICE]).over(ws).isNull().alias("__last_slice"))
    carry = summary.select(*carry_cols)

    a, b = local.alias("a"), carry.alias("b")
    joined = a.join(b, F.col(f"a.{_PLACE}") == F.col(f"b.{_PLACE}"), "inner")

    out_cols = [F.col(f"a.`{c}`") for c in df.columns]
    if row_number:
        out_cols.append((F.col(f"a.{_RN}") + F.col(f"b.{_ROWS_BEFORE}")).cast("int").alias(row_number))
    for out in running_sums:
        out_cols.append((F.col(f"a.`__sum_{out}`") + F.col(f"b.`__carry_{out}`")).alias(out))
    for out in previous:
        out_cols.append(F.when(F.col(f"a.{_RN}") == 1, F.col(f"b.{_PREV_LAST}.`{out}`"))
                        .otherwise(F.col(f"a.`__prev_{out}`")).alias(out))
    for out in following:
        out_cols.append(F.when(F.col(f"a.{_RN}") == F.col(f"b.{_ROWS}"),
                               F.col(f"b.{_NEXT_FIRST}.`{out}`"))
                        .otherwise(F.col(f"a.`__next_{out}`")).alias(out))
    if is_last:
        out_cols.append(((F.col(f"a.{_RN}") == F.col(f"b.{_ROWS}")) & F.col("b.__last_slice"))
                        .alias(is_last))
    return joined.select(*out_cols)
