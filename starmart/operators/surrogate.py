"""Dense 1..N surrogate keys computed without moving every row to one task.

A plain ``row_number().over(Window.orderBy(...))`` has no partitioning, so
Spark plans an ``Exchange SinglePartition`` and numbers the whole table in a
single task.  Here the table is range-partitioned on the ordering (Spark
samples the ordering once to pick the bounds), each partition is sorted
locally and tagged with ``monotonically_increasing_id`` (partition index in
the upper bits, position in the partition in the lower 33 bits).  The tagged
rows are checkpointed to the shared checkpoint folder, so a recomputation
after a lost executor can never see different range bounds.  The
per-partition row counts (one number per partition, bounded by the partition
count) give each partition's starting offset, applied as a literal array:
no join and no single-partition exchange.

Identical rows cannot be told apart by their values, so a large group of
copies would land in one range partition.  Unless the caller knows the rows
are distinct, copies are first counted (a grouped count, pre-aggregated per
task) and re-expanded with a copy index that joins the ordering; very large
counts are expanded in chunks spread over tasks.  The copy index depends
only on the counts, so recomputation always gives the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import checkpoint_root

_ROW_ID = "__row_id"
_COPIES = "__copies"
_CHUNK = "__chunk"
_COPY = "__copy"
_PART = "__part"
_LOCAL_BITS = 33


def sort_order(order_by: Sequence[str | Column]) -> list[Column]:
    """Ascending, NULLs-first sort expressions for names; Columns pass unchanged."""
    return [F.col(f"`{c}`").asc_nulls_first() if isinstance(c, str) else c for c in order_by]


def range_partitioned(df: DataFrame, order: Sequence[Column], partitions: int | None) -> DataFrame:
    """Range-partition on ``order``.

    Without an explicit count the shuffle starts from the session's
    partition count and adaptive execution merges adjacent small ranges,
    which keeps the order intact.
    """
    if partitions:
        return df.repartitionByRange(partitions, *order)
    return df.repartitionByRange(*order)


def with_copy_index(df: DataFrame, chunk_rows: int = 100_000,
                    partitions: int | None = None) -> DataFrame:
    """Add ``__copy``: 0..c-1 over each group of c identical rows, without moving a group to one task."""
    cols = [F.col(f"`{c}`") for c in df.columns]
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias(_COPIES))
    chunks = counted.withColumn(
        _CHUNK, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(_COPIES) - 1,
                                     F.lit(chunk_rows).cast("bigint"))))
    small = chunks.where(F.col(_COPIES) <= chunk_rows)
    big = chunks.where(F.col(_COPIES) > chunk_rows)
    # Only the chunk descriptors of very large groups are shuffled, one per chunk.
    big = (big.repartition(partitions, _CHUNK, *cols) if partitions
           else big.repartition(_CHUNK, *cols))
    last = F.least(F.col(_CHUNK) + chunk_rows, F.col(_COPIES)) - 1
    return (small.unionByName(big)
            .withColumn(_COPY, F.explode(F.sequence(F.col(_CHUNK), last)))
            .drop(_CHUNK, _COPIES))


def with_dense_key(df: DataFrame, name: str, order_by: Sequence[str | Column], *,
                   partitions: int | None = None, distinct_rows: bool = False,
                   chunk_rows: int = 100_000) -> DataFrame:
    """Add ``name`` (BIGINT) numbering rows 1..N without gaps in ``order_by`` order.

    Rows equal in every ordering column are numbered in an arbitrary order;
    pass every output column to make the numbering repeatable.  The result
    has the input columns followed by ``name``.  ``partitions`` fixes the
    number of ranges; by default adaptive execution sizes them.  Pass
    ``distinct_rows=True`` when no two rows are identical, to skip counting
    copies; ``chunk_rows`` is the largest group of copies expanded by one task.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    order = sort_order(order_by)
    source = df
    if not distinct_rows:
        source = with_copy_index(df, chunk_rows=chunk_rows, partitions=partitions)
        order = [*order, F.col(_COPY).asc()]
    staged = (range_partitioned(source, order, partitions)
                .sortWithinPartitions(*order)
                .withColumn(_ROW_ID, F.monotonically_increasing_id()))
    staged = staged.checkpoint(eager=True)
    part = F.shiftright(F.col(_ROW_ID), _LOCAL_BITS)
    # One small row per non-empty range partition reaches the driver: bounded by the partition count.
    counts = dict(staged.groupBy(part.alias(_PART)).agg(F.count(F.lit(1))).collect())
    offsets, running = [], 0
    for p in range(max(counts) + 1 if counts else 0):
        offsets.append(running)
        running += counts.get(p, 0)
    start = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets] or [F.lit(0).cast("bigint")]),
                         (part + 1).cast("int"))
    local = F.col(_ROW_ID) - F.shiftleft(part, _LOCAL_BITS)
    return staged.select(*[F.col(f"`{c}`") for c in df.columns],
                         (start + local + 1).cast("bigint").alias(name))
