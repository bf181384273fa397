"""Date rules: strict ISO parsing, day-first rendering and compact yyyyMMdd dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
COMPACT_DATE_TEXT = r"^[0-9]{8}$"
DAY_FIRST = "dd-MM-yyyy"


def parse_date(c: Column) -> Column:
    """ISO ``yyyy-MM-dd`` text naming a real calendar date -> DATE, else NULL."""
    return F.when(c.rlike(ISO_DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def format_date(c: Column, pattern: str = DAY_FIRST) -> Column:
    """Render a DATE as text, day first by default; NULL stays NULL."""
    return F.date_format(c, pattern)


def parse_day_first(c: Column) -> Column:
    """Read ``dd-MM-yyyy`` text (as written by :func:`format_date`) back as a DATE."""
    return F.try_to_date(c, DAY_FIRST)


def parse_compact_date(n: Column) -> Column:
    """A ``yyyyMMdd`` integer with exactly 8 digits naming a real date -> DATE.

    0, NULL, negative numbers, other lengths and impossible days give NULL.
    There is no range check.  The date is built arithmetically from the
    digits (no text formatting or pattern parsing).
    """
    year = (n / 10000).cast("int")
    month = ((n / 100).cast("int")) % 100
    day = n % 100
    eight_digits = (n >= 10_000_000) & (n <= 99_999_999)
    midnight = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    return F.when(eight_digits, midnight.cast("date"))


def compact_date_status(n: Column) -> Column:
    """Classify a compact date: null, zero, wrong_length, impossible or valid."""
    text = n.cast("string")
    return (F.when(n.isNull(), F.lit("null"))
            .when(n == 0, F.lit("zero"))
            .when(~text.rlike(COMPACT_DATE_TEXT), F.lit("wrong_length"))
            .when(parse_compact_date(n).isNull(), F.lit("impossible"))
            .otherwise(F.lit("valid")))
