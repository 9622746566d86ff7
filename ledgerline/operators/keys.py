"""Surrogate keys that are dense, follow first appearance and never change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.ordering import dense_number


def assign_surrogate_keys(
    members: DataFrame,
    existing: DataFrame | None,
    key: str = "key",
    order: tuple[str, ...] = ("first_seen", "name"),
    name: str = "surrogate_key",
) -> DataFrame:
    """Stored members keep their keys; new members get max+1, max+2, ... by order.

    ``members`` holds one row per member with its comparison ``key``;
    ``existing`` holds (key, surrogate) pairs already stored, or None.
    """
    if existing is None:
        start = 1
        new = members
        stored = None
    else:
        top = existing.agg(F.max(name)).first()[0]
        start = int(top or 0) + 1
        new = members.join(existing.select(key), key, "left_anti")
        stored = members.join(existing.select(key, name), key)
    numbered = dense_number(new, [F.col(c) for c in order], name, start=start).df
    numbered = numbered.withColumn(name, F.col(name).cast("int"))
    if stored is None:
        return numbered
    return stored.unionByName(numbered.select(*stored.columns))
