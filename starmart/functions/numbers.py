"""Number rules: strict integer parsing, defaults and unit price repair."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SIGNED_INTEGER_TEXT = r"^[+-]?[0-9]+\z"
MINUS_INTEGER_TEXT = r"^-?[0-9]+\z"


def integer_value(c: Column, dtype: str = "bigint", pattern: str = SIGNED_INTEGER_TEXT) -> Column:
    """Text of an optional sign and digits (leading zeros allowed) -> integer.

    Anything else, including values that do not fit ``dtype``, gives NULL.
    """
    return F.when(c.rlike(pattern), c.try_cast(dtype))


def number_or(c: Column, default: int = 0, dtype: str = "bigint") -> Column:
    """NULL -> ``default``; minus-and-digits text -> that integer; other text -> NULL."""
    return (F.when(c.isNull(), F.lit(default).cast(dtype))
            .otherwise(integer_value(c, dtype, MINUS_INTEGER_TEXT)))


def repair_unit_price(price: Column, amount: Column, quantity: Column) -> Column:
    """Keep a positive price; otherwise amount / quantity (NULL for a 0 or NULL input).

    The result is DOUBLE.  A negative amount yields a negative price.
    """
    derived = F.try_divide(amount.cast("double"), F.nullif(quantity, F.lit(0)).cast("double"))
    return F.when(price > 0, price.cast("double")).otherwise(derived)
