"""Name handling: trimming, blank tests and case- and accent-blind keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Collation under which member names compare: case and accents are ignored,
# so 'León', 'LEON' and 'leon' are one member.
NAME_COLLATION = "UNICODE_CI_AI"
# Collation for natural codes: case and trailing spaces are ignored.
CODE_COLLATION = "UTF8_LCASE_RTRIM"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 only; tabs and other blanks stay."""
    return F.trim(_col(c))


def is_blank(c: Column | str) -> Column:
    """True for NULL, '' and text made only of spaces; never NULL."""
    return F.coalesce(trim_spaces(c) == F.lit(""), F.lit(True))


def non_blank(c: Column | str) -> Column:
    return ~is_blank(c)


def name_key(c: Column | str) -> Column:
    """Comparison key of a member name: trimmed and collated case/accent-blind.

    Equality, grouping and joins on this key follow the collation, while the
    display spelling is kept separately as a plain string.
    """
    return F.collate(trim_spaces(c), NAME_COLLATION)


def code_key(c: Column | str) -> Column:
    """Comparison key of a natural code such as a department id."""
    return F.collate(_col(c), CODE_COLLATION)
