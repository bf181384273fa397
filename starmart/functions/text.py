"""Text rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(c: Column) -> Column:
    """Strip leading and trailing U+0020 only; tabs and no-break spaces stay.

    An all-space value becomes the empty string and NULL stays NULL.
    """
    return F.trim(c)


def is_padded(c: Column) -> Column:
    """True when a text value begins or ends with U+0020 (NULL for NULL)."""
    return c.startswith(" ") | c.endswith(" ")
