"""Rules for raw text lines of delimited files (JVM-side, no UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"
# A field and the comma before it: plain characters and quoted sections, read from
# left to right without going back.  A quote that is never closed runs to the end.
FIELD = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'


def drop_trailing_cr(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.when(line.endswith("\r"), F.substr(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def drop_leading_bom(line: Column) -> Column:
    """Remove one leading byte-order mark (U+FEFF)."""
    return F.when(line.startswith(BYTE_ORDER_MARK), F.substr(line, F.lit(2))).otherwise(line)


def split_quoted(line: Column) -> Column:
    """Split on commas outside double quotes; quoted fields lose their quotes.

    Inside a quoted field a doubled quote stands for one quote.  Trailing
    empty fields are kept, so the field count is exact.
    """
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(1))
    return F.transform(fields, lambda f: F.when(
        f.startswith('"') & f.endswith('"') & (F.length(f) > 1),
        F.replace(F.substr(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))


def split_plain(line: Column) -> Column:
    """Split on every comma, keeping trailing empty fields."""
    return F.split(line, ",", -1)
