"""Code tables and the recode rule that maps source codes to business labels."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F

# CRM customer gender codes -> label (case-sensitive).
CRM_GENDER = {"M": "Male", "F": "Female"}
# CRM marital status codes -> label (case-sensitive).
MARITAL_STATUS = {"S": "Single", "M": "Married"}
# CRM product line codes -> label (compared upper-cased).
PRODUCT_LINE = {"R": "Road", "M": "Mountain", "S": "Other Sales", "T": "Touring"}
# ERP gender spellings -> label (compared upper-cased).
ERP_GENDER = {("M", "MALE"): "Male", ("F", "FEMALE"): "Female"}
# ERP country codes -> name (case-sensitive); other values pass through.
COUNTRY_NAMES = {"DE": "Germany", ("US", "USA"): "United States"}
# ERP maintenance flag -> text flag (compared upper-cased); anything else is "None".
MAINTENANCE_FLAG = {"YES": "True", "NO": "False"}

UNKNOWN = "n/a"

Codes = Union[str, tuple[str, ...]]


def recode(c: Column, mapping: Mapping[Codes, str], *, ignore_case: bool = False,
           default: Union[str, Column, None] = UNKNOWN,
           blank: Union[str, None] = None) -> Column:
    """Map codes to labels with a first-match CASE expression.

    ``mapping`` keys are one code or a tuple of synonymous codes.  With
    ``ignore_case`` the value is upper-cased before comparison (codes must be
    given upper-case).  ``default`` is the result for anything unmapped,
    including NULL; pass the input column itself to keep unmapped values.
    ``blank``, when given, is the result for NULL and the empty string and is
    tested first.
    """
    probe = F.upper(c) if ignore_case else c
    expr = None
    if blank is not None:
        expr = F.when(c.isNull() | (c == F.lit("")), F.lit(blank))
    for codes, label in mapping.items():
        group = codes if isinstance(codes, tuple) else (codes,)
        cond = probe == F.lit(group[0]) if len(group) == 1 else probe.isin(*group)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    fallback = default if isinstance(default, Column) else F.lit(default)
    if expr is None:
        return fallback
    return expr.otherwise(fallback)


def first_known(*cols: Column, unknown: str = UNKNOWN) -> Column:
    """Source precedence: the first value that is neither NULL nor ``unknown``."""
    return F.coalesce(*[F.nullif(c, F.lit(unknown)) for c in cols], F.lit(unknown))
