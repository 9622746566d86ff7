"""A built warehouse as stored tables: five dimensions, the fact and its rejects, all of one version."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import name_key
from ledgerline.operators import checks
from ledgerline.operators.joins import broadcast_if_small
from ledgerline.plans.inventory import InventoryModel, build_model
from ledgerline.schemas import FACT_COLUMNS, MOVEMENT_REPORT_COLUMNS
from ledgerline.sources.store import TableSet

LOG = logging.getLogger(__name__)
DIMENSIONS = ["dim_province", "dim_warehouse", "dim_category", "dim_product", "dim_state"]


def store_model(store: TableSet, model: InventoryModel, others: dict[str, DataFrame] | None = None) -> int:
    """Write a model's dimensions, fact and rejects, and any ``others``, as the next version."""
    classified = model.classified().persist(StorageLevel.MEMORY_AND_DISK)
    loaded = F.col("reason").isNull()
    try:
        return store.write({
            "dim_province": model.dim_province(),
            "dim_warehouse": model.dim_warehouse(),
            "dim_category": model.dim_category(),
            "dim_product": model.dim_product(),
            "dim_state": model.dim_state(),
            "fact_movement": classified.where(loaded).select(*FACT_COLUMNS),
            "fact_rejects": classified.where(~loaded).select("source_file", "line_no", "raw_movement_id", "reason"),
            **(others or {}),
        })
    finally:
        classified.unpersist()


def build(store: TableSet, rows: DataFrame) -> dict[str, int]:
    """Build the warehouse from staged movement rows as the store's next version, and return the row counts.

    A dimension conflict stops the job before it writes. Staged rows that are neither facts nor rejects raise.
    """
    model = build_model(rows)
    checks.require_empty(model.conflicts, "dimension conflict")
    version = store_model(store, model)
    counts = {"staging": rows.count()} | {name: store.read(name, version).count() for name in [*DIMENSIONS, "fact_movement", "fact_rejects"]}
    if counts["staging"] != counts["fact_movement"] + counts["fact_rejects"]:
        raise checks.IntegrityError(f"staged rows were lost: {counts}")
    LOG.info("warehouse version %d: %s", version, counts)
    return counts


def member_keys(store: TableSet) -> DataFrame:
    """Surrogate keys of all stored members with the names that they compare by (dim, key, key2, member_id)."""
    none = name_key(F.lit(None).cast("string"))
    found = None
    for dim in ("province", "warehouse", "category", "product", "state"):
        second = name_key("category") if dim == "product" else none
        keys = store.read(f"dim_{dim}").select(
            F.lit(dim).alias("dim"), name_key("name").alias("key"), second.alias("key2"), F.col(f"{dim}_id").alias("member_id")
        )
        found = keys if found is None else found.unionByName(keys)
    return found


def named_movements(store: TableSet, fact: DataFrame | None = None) -> DataFrame:
    """The stored fact with member names in place of keys."""
    names = {
        "warehouse": ["warehouse_id", F.col("name").alias("warehouse"), "province"],
        "product": ["product_id", F.col("name").alias("product"), "category", "perishable"],
        "state": ["state_id", F.col("name").alias("state")],
    }
    rows = store.read("fact_movement") if fact is None else fact
    for dim, columns in names.items():
        members = store.read(f"dim_{dim}").select(*columns)
        rows = rows.join(broadcast_if_small(members), f"{dim}_id", "left" if dim == "state" else "inner")
    return rows.select(*MOVEMENT_REPORT_COLUMNS)
