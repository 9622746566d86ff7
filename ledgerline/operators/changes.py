"""What changed between two stands of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_rows(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Rows to insert, update or delete to turn ``old`` into ``new``: (key, change, the other columns of ``new``).

    Both have one row per key and the same columns. Values compare exactly; two nulls are equal. A deleted row has nulls.
    """
    others = [c for c in new.columns if c != key]
    before = old.select(key, F.struct(*others).alias("_old"))
    after = new.select(key, F.struct(*others).alias("_new"))
    change = (
        F.when(F.col("_old").isNull(), "insert").when(F.col("_new").isNull(), "delete").when(~F.col("_old").eqNullSafe(F.col("_new")), "update")
    )
    both = before.join(after, key, "full").withColumn("change", change)
    return both.where(F.col("change").isNotNull()).select(key, "change", "_new.*")
