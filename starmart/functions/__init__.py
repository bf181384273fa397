"""Column -> Column rules.  All are Spark built-in expressions (no UDFs)."""

from starmart.functions.codes import (
    COUNTRY_NAMES, CRM_GENDER, ERP_GENDER, MAINTENANCE_FLAG, MARITAL_STATUS,
    PRODUCT_LINE, first_known, recode,
)
from starmart.functions.dates import (
    compact_date_status, format_date, parse_compact_date, parse_date,
)
from starmart.functions.keys import key_head, key_tail, strip_prefix, strip_separators
from starmart.functions.numbers import (
    integer_value, number_or, repair_unit_price,
)
from starmart.functions.text import is_padded, trim_spaces

__all__ = [
    "COUNTRY_NAMES", "CRM_GENDER", "ERP_GENDER", "MAINTENANCE_FLAG", "MARITAL_STATUS",
    "PRODUCT_LINE", "first_known", "recode", "compact_date_status", "format_date",
    "parse_compact_date", "parse_date", "key_head", "key_tail", "strip_prefix",
    "strip_separators", "integer_value", "number_or", "repair_unit_price",
    "is_padded", "trim_spaces",
]
