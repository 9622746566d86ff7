"""Merging dimension members whose names differ only in white space around them.

Loading trims spaces but no tabs, line breaks or other blanks, so one warehouse can become two members. Provinces,
categories and states merge by name alone. Warehouses merge within a province and products within a category and
perishable flag, after those have merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import NAME_COLLATION
from ledgerline.operators.joins import broadcast_if_small
from ledgerline.operators.lineage import freeze
from ledgerline.plans.withdrawal import WITHDRAWN
from ledgerline.sources.store import TableSet

# White space as Unicode has it, at either end of a name.
OUTER_BLANKS = r"(?U)\A\s+|\s+\z"


def kept_members(members: DataFrame, key: str, within: tuple[str, ...] = ()) -> DataFrame:
    """Each member's key with the member that it merges into: (key, kept_id, kept_name).

    The shortest name stays, of equally short ones that of the member that appeared first, which has the smallest key.
    """
    bare = F.collate(F.regexp_replace("name", OUTER_BLANKS, ""), NAME_COLLATION)
    named = members.withColumn("_bare", bare)
    first = named.groupBy("_bare", *within).agg(F.min(F.struct(F.length("name").alias("size"), F.col(key).alias("id"), "name")).alias("kept"))
    same = F.col("n._bare") == F.col("f._bare")
    for column in within:
        same = same & F.col(f"n.{column}").eqNullSafe(F.col(f"f.{column}"))
    return named.alias("n").join(first.alias("f"), same).select(
        F.col(f"n.{key}").alias(key), F.col("f.kept.id").alias("kept_id"), F.col("f.kept.name").alias("kept_name"), F.col("n.name").alias("name")
    )


def merge_twins(store: TableSet) -> int:
    """Write the merged dimensions, the fact pointing to them, and ``merged_members``: each merged member with the one kept.

    Returns the current version, which stays if there is nothing to merge.
    """
    dims = {d: store.read(f"dim_{d}") for d in ("province", "warehouse", "category", "product", "state")}
    kept = {d: freeze(kept_members(dims[d], f"{d}_id")) for d in ("province", "category", "state")}
    for child, parent, within in (("warehouse", "province", ("province",)), ("product", "category", ("category", "perishable"))):
        names = kept[parent].select(F.col("name").alias(parent), "kept_name")
        dims[child] = dims[child].join(broadcast_if_small(names), parent, "left").withColumn(parent, F.coalesce("kept_name", parent)).drop("kept_name")
        kept[child] = freeze(kept_members(dims[child], f"{child}_id", within))
    merged = None
    for dim, found in kept.items():
        gone = found.where(F.col(f"{dim}_id") != F.col("kept_id")).select(F.lit(dim).alias("dimension"), F.col(f"{dim}_id").alias("member_id"), "name", "kept_id", "kept_name")
        merged = gone if merged is None else merged.unionByName(gone)
    if merged.isEmpty():
        return store.current_version()
    tables, fact = {}, store.read("fact_movement")
    columns = fact.columns
    for dim, found in kept.items():
        key, table = f"{dim}_id", store.read(f"dim_{dim}").columns
        stay = found.where(F.col(key) == F.col("kept_id")).select(key, "kept_name")
        tables[f"dim_{dim}"] = dims[dim].join(broadcast_if_small(stay), key).withColumn("name", F.col("kept_name")).select(*table)
        if key in columns:
            fact = fact.join(broadcast_if_small(found.select(key, "kept_id")), key, "left").withColumn(key, F.col("kept_id")).drop("kept_id")
    tables |= {name: store.read(name) for name in ("fact_rejects", WITHDRAWN) if store.has(name)}
    return store.write({**tables, "fact_movement": fact.select(*columns), "merged_members": merged})
