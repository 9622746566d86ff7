"""Column expressions: name comparison, cleaning steps and measures.

Everything here returns a ``Column`` built from Spark's own functions, so the
expressions stay inside whole-stage code generation; no Python runs per row.
"""

from ledgerline.functions.cleaning import (
    clean_decimal,
    clean_empty_to_null,
    clean_flag,
    clean_id,
    clean_optional_timestamp,
    clean_required_timestamp,
    clean_trim_default,
    parse_timestamp,
)
from ledgerline.functions.measures import month_start, months_to_expiry, total_cost
from ledgerline.functions.text import is_blank, name_key, non_blank, trim_spaces

__all__ = [
    "clean_decimal",
    "clean_empty_to_null",
    "clean_flag",
    "clean_id",
    "clean_optional_timestamp",
    "clean_required_timestamp",
    "clean_trim_default",
    "parse_timestamp",
    "month_start",
    "months_to_expiry",
    "total_cost",
    "is_blank",
    "name_key",
    "non_blank",
    "trim_spaces",
]
