"""Small helpers that spell common rules as DuckDB SQL expressions.

They are used only to write the independent DuckDB statements that tests
compare the Spark jobs against.
"""

from __future__ import annotations


def trim(x: str) -> str:
    """Strip U+0020 from both ends."""
    return f"trim({x}, ' ')"


def iso_date(x: str) -> str:
    """``yyyy-MM-dd`` text naming a real date -> DATE, else NULL."""
    return (f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END)")


def compact_date(n: str) -> str:
    """8-digit ``yyyyMMdd`` integer naming a real date -> DATE, else NULL."""
    t = f"CAST({n} AS VARCHAR)"
    return (f"(CASE WHEN regexp_full_match({t}, '[0-9]{{8}}') "
            f"THEN CAST(try_strptime({t}, '%Y%m%d') AS DATE) END)")


def day_first(d: str) -> str:
    """DATE -> ``dd-MM-yyyy`` text."""
    return f"strftime({d}, '%d-%m-%Y')"


def read_day_first(x: str) -> str:
    """``dd-MM-yyyy`` text -> DATE."""
    return f"CAST(try_strptime({x}, '%d-%m-%Y') AS DATE)"


def integer_text(x: str, dtype: str = "BIGINT", sign: str = "[+-]?") -> str:
    """Sign-and-digits text -> integer, else NULL."""
    return f"(CASE WHEN regexp_full_match({x}, '{sign}[0-9]+') THEN TRY_CAST({x} AS {dtype}) END)"
