"""Whole-frame helpers: trimming, renaming, distinct listings and previews."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starmart.functions.text import trim_spaces


def quoted(name: str) -> str:
    """Back-quote a column name for use in ``F.col``."""
    return "`" + name.replace("`", "``") + "`"


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim U+0020 from both ends of every STRING column; other columns pass through.

    One projection driven by the schema, so the plan has a single Project.
    """
    return df.select(*[
        trim_spaces(F.col(quoted(f.name))).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(quoted(f.name))
        for f in df.schema.fields
    ])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename source columns to business names in one projection.

    Names match case-insensitively, positions are kept, and mapping entries
    naming absent columns are ignored.  Unlike chained renames, swaps are safe.
    """
    lookup = {k.lower(): v for k, v in mapping.items()}
    return df.select(*[F.col(quoted(c)).alias(lookup.get(c.lower(), c)) for c in df.columns])


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of one column, NULL included (partial + final aggregate)."""
    return df.select(F.col(quoted(column))).distinct()


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """Up to ``n`` rows; repeatable when ``order_by`` is given.

    Strings are sorted ascending with NULLs first; pass Column sort
    expressions for other directions.  Ordered previews run as a distributed
    top-k (each partition keeps ``n`` rows, then the tops are merged).
    """
    if not order_by:
        return df.limit(n)
    order = [F.col(quoted(c)).asc_nulls_first() if isinstance(c, str) else c for c in order_by]
    return df.orderBy(*order).limit(n)
