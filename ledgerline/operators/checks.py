"""Integrity checks that return the offending rows.

Parquet cannot enforce keys, so every constraint is a job whose result is the
set of violations; a strict writer refuses to write when any exist.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class IntegrityError(ValueError):
    """Raised by strict writers when a check finds violations."""


def check_unique(df: DataFrame, key: list[Column | str]) -> DataFrame:
    """Key values held by more than one row, with their row count."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)


def check_foreign_key(child: DataFrame, parent: DataFrame, child_col: str, parent_col: str) -> DataFrame:
    """Child rows whose non-NULL reference has no parent; NULL passes."""
    cond = F.col(f"_c.{child_col}") == F.col(f"_p.{parent_col}")
    return (
        child.where(F.col(child_col).isNotNull()).alias("_c")
        .join(parent.select(parent_col).alias("_p"), cond, "left_anti")
    )


def check_not_null(df: DataFrame, cols: list[str], ident: list[str]) -> DataFrame:
    """One row per (row, required column) holding NULL; '' passes."""
    found = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]), lambda x: x.isNotNull()
    )
    return df.select(*ident, F.explode(found).alias("column_name"))


def require_empty(violations: DataFrame, what: str) -> None:
    """Raise when a check found anything (reads at most a handful of rows)."""
    sample = violations.limit(5).collect()
    if sample:
        raise IntegrityError(f"{what}: {[r.asDict() for r in sample]}")
