"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space that separates words: space and the control characters tab to carriage return.
BLANKS = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Optimizer rules may copy an expensive column into every place that uses it,
    which inside a lambda means once per element. A lambda variable is never copied.
    """
    return F.transform(F.array(value), body)[0]


def split_words(text: Column, separators: str = BLANKS) -> Column:
    """The pieces of ``text`` between runs of ``separators``; null text has none."""
    pieces = F.split(F.coalesce(text, F.lit("")), separators)
    return F.array_remove(pieces, "")


def free_name(df: DataFrame, stem: str, taken: Iterable[str] = ()) -> str:
    """A column name starting with ``stem`` that neither ``df`` nor ``taken`` uses."""
    used = {c.lower() for c in [*df.columns, *taken]}
    name = stem
    while name.lower() in used:
        name += "_"
    return name
