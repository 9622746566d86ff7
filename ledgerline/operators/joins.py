"""Lookups against small tables, broadcast only behind a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a lookup table may have to be broadcast. Lookups here
# hold one row per distinct spelling or per delivered file, a few dozen bytes
# each, so this bound keeps a broadcast well under a hundred megabytes.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, rows: int | None = None, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when its row count is within ``limit``.

    The count is taken when not given (the caller usually knows it already
    because the table was just materialised). Larger tables are left to the
    planner and AQE, which pick a shuffle join and split skewed partitions.
    """
    n = df.count() if rows is None else rows
    return F.broadcast(df) if n <= limit else df
