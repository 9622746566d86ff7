"""Cleaning steps that turn staged text into typed values.

Each function maps one text column to one typed column. Invalid text becomes
NULL rather than an invented value, so the fact loader can tell a missing value
from a broken one and set broken rows aside with a reason.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.text import _col, trim_spaces

# year-month-day with a 4-digit year and 1-2 digit month and day, optionally
# followed by one space and hour:minute or hour:minute:second.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?)?\z"
# Optional sign, digits, optional fraction (after ',' became '.').
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
DIGITS_PATTERN = r"^[0-9]+\z"
# Value given to a movement whose time is missing.
MISSING_MOVED_AT = dt.datetime(1900, 1, 1, 0, 0, 0)


def clean_empty_to_null(c: Column | str) -> Column:
    """Exactly '' becomes NULL; everything else, '   ' included, is kept."""
    return F.nullif(_col(c), F.lit(""))


def clean_trim_default(c: Column | str, default: str) -> Column:
    """Trim spaces; NULL (but not '') becomes the given label."""
    return trim_spaces(F.coalesce(_col(c), F.lit(default)))


def clean_flag(c: Column | str) -> Column:
    """True only for the word 'true' in any case with outer spaces; never NULL."""
    return F.coalesce(F.lower(trim_spaces(c)) == F.lit("true"), F.lit(False))


def clean_id(c: Column | str) -> Column:
    """Unsigned id: trimmed ASCII digits within bigint, else NULL."""
    t = trim_spaces(c)
    return F.when(t.rlike(DIGITS_PATTERN), t.try_cast("bigint"))


def clean_decimal(c: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """Two-place decimal accepting a decimal comma; NULL when not a number.

    The fraction is cut to ``scale + 1`` digits before rounding, which keeps
    half-away-from-zero rounding exact for any length of input, and values
    that do not fit ``decimal(precision, scale)`` become NULL.
    """
    t = trim_spaces(F.replace(_col(c), F.lit(","), F.lit(".")))
    cut = F.when(
        F.length(F.substring_index(t, ".", -1)) > scale + 1,
        F.regexp_replace(t, r"(\.[0-9]{%d})[0-9]+$" % (scale + 1), "$1"),
    ).otherwise(t)
    value = F.round(cut.try_cast(f"decimal(38,{scale + 1})"), scale)
    limit = F.lit(10 ** (precision - scale)).cast("decimal(38,0)")
    fits = F.abs(value) < limit
    return F.when(t.rlike(DECIMAL_PATTERN) & fits, value.cast(f"decimal({precision},{scale})"))


def parse_timestamp(c: Column | str) -> Column:
    """Parse 'yyyy-M-d[ H:m[:s]]' after trimming spaces; NULL when invalid.

    One pattern checks the shape (so nothing may follow the seconds), then a
    ``try_cast`` to ``timestamp_ntz`` reads the fields, refusing impossible
    dates and times such as 30 February or hour 24 instead of rolling them
    over. No time zone is involved.
    """
    t = trim_spaces(c)
    return F.when(t.rlike(TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))


def clean_required_timestamp(c: Column | str, default: dt.datetime = MISSING_MOVED_AT) -> Column:
    """NULL or '' gives the default; other text parses or becomes NULL."""
    raw = _col(c)
    return F.when(raw.isNull() | (raw == F.lit("")), F.lit(default).cast("timestamp_ntz")).otherwise(
        parse_timestamp(raw)
    )


def clean_optional_timestamp(c: Column | str) -> Column:
    """Blank gives NULL; other text parses or becomes NULL, never an error."""
    return parse_timestamp(c)
