"""Key conformance rules.  NULL in gives NULL out."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_head(c: Column, width: int = 5, old: str = "-", new: str = "_") -> Column:
    """The first ``width`` characters with ``old`` characters turned into ``new``.

    ``CO-RF-FR-R92B-58`` -> ``CO_RF`` (the product's category id).
    """
    return F.translate(F.substring(c, 1, width), old, new)


def key_tail(c: Column, start: int = 7) -> Column:
    """Characters from position ``start`` on (1-based); ``""`` when shorter.

    ``CO-RF-FR-R92B-58`` -> ``FR-R92B-58`` (the product number).
    """
    return F.substr(c, F.lit(start))


def strip_prefix(c: Column, prefix: str) -> Column:
    """Drop one leading ``prefix`` (case-sensitive)."""
    return F.when(c.startswith(prefix), F.substr(c, F.lit(len(prefix) + 1))).otherwise(c)


def strip_separators(c: Column, chars: str = "-") -> Column:
    """Remove every occurrence of each character in ``chars``."""
    return F.translate(c, chars, "")
