"""Requested corrections to loaded movements, applied in request order.

Each correction may set the state, the quantity and the storage cost; after
every applied correction that leaves both quantity and cost set, the cost is
replaced by quantity x cost (rounded half away from zero), so repeated
corrections compound. A correction whose result does not fit decimal(12,2) is
refused and changes nothing.

The fold is sequential per movement, so corrections are hash-partitioned by
movement and sorted within partitions; a Python function then walks each
partition as a stream of Arrow batches, carrying one movement's state at a
time. Memory stays bounded even for a movement that receives a large share
of all corrections.
"""

from __future__ import annotations

import sys
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import name_key, non_blank
from ledgerline.operators.joins import broadcast_if_small
from ledgerline.operators.lineage import freeze
from ledgerline.sources.store import VersionedTable

# The fold runs in Python workers; ship it by value so executors need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CENT = Decimal("0.01")
LIMIT = Decimal("10000000000")

FOLD_SCHEMA = (
    "movement_id bigint, version int, correction_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, "
    "state_id int, quantity decimal(12,2), storage_cost decimal(12,2), last boolean, refused boolean"
)


def _fold(batches):
    """Corrections sorted by movement and request to versions of each movement and refused corrections.

    The version that holds is kept back until the next one ends it.
    """
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.timestamp("us"), pa.timestamp("us"), pa.int32(), *[pa.decimal128(12, 2)] * 2, pa.bool_(), pa.bool_()]
    names = [c.split()[0] for c in FOLD_SCHEMA.split(", ")]
    table = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
    held = None  # movement, version, correction, valid from, state, quantity, cost
    for batch in batches:
        done = []
        for movement, correction, requested, sets_state, new_state, new_quantity, new_cost, *loaded in zip(*(c.to_pylist() for c in batch.columns)):
            if held is None or held[0] != movement:
                if held is not None:
                    done.append((*held[:4], None, *held[4:], True, False))
                held = (movement, 0, None, None, *loaded)
            state = new_state if sets_state else held[4]
            quantity = held[5] if new_quantity is None else new_quantity
            cost = held[6] if new_cost is None else new_cost
            if quantity is not None and cost is not None:
                cost = (quantity * cost).quantize(CENT, rounding=ROUND_HALF_UP)
            if cost is not None and abs(cost) >= LIMIT:
                done.append((movement, None, correction, requested, None, None, None, None, False, True))
                continue
            done.append((*held[:4], requested, *held[4:], False, False))
            held = (movement, held[1] + 1, correction, requested, state, quantity, cost)
        if done:
            yield table(done)
    if held is not None:
        yield table([(*held[:4], None, *held[4:], True, False)])


def fold_corrections(facts: DataFrame, corrections: DataFrame, states: DataFrame) -> DataFrame:
    """All versions of each corrected movement, the loaded one being 0, plus one row per refused correction."""
    state_ref = states.select(F.col("key").alias("_skey"), F.col("state_id").alias("set_state_id"))
    resolved = corrections.withColumn("_skey", F.when(non_blank("set_state"), name_key("set_state"))).join(
        broadcast_if_small(state_ref), "_skey", "left"
    )
    start = facts.select("movement_id", "state_id", "quantity", "storage_cost")
    ordered = start.join(broadcast_if_small(resolved, corrections.count()), "movement_id").repartition("movement_id").sortWithinPartitions("movement_id", "requested_at", "correction_id")
    return ordered.select(
        "movement_id", "correction_id", F.col("requested_at").cast("timestamp_ntz"), F.col("set_state").isNotNull(), "set_state_id",
        "set_quantity", "set_storage_cost", "state_id", "quantity", "storage_cost",
    ).mapInArrow(_fold, FOLD_SCHEMA)


def apply_corrections(facts: DataFrame, corrections: DataFrame, states: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new fact version, refused corrections)."""
    folded = freeze(fold_corrections(facts, corrections, states))  # both results use it
    changed = ["state_id", "quantity", "storage_cost"]
    final = folded.where("last").select("movement_id", *[F.col(c).alias(f"_{c}") for c in changed], F.col("version").alias("applied"))
    refused = folded.where("refused").select("correction_id", "movement_id")
    touched = F.col("applied").isNotNull()
    updated = facts.join(broadcast_if_small(final), "movement_id", "left").select(
        *[F.when(touched, F.col(f"_{c}")).otherwise(F.col(c)).alias(c) if c in changed else F.col(c) for c in facts.columns],
        F.coalesce(F.col("applied"), F.lit(0)).cast("int").alias("applied"),
    )
    return updated, refused


def movement_versions(facts: DataFrame, corrections: DataFrame, states: DataFrame) -> DataFrame:
    """Every version of every movement and when it held; facts without corrections have the loaded one alone."""
    columns = ["movement_id", "version", "correction_id", "valid_from", "valid_to", "state_id", "quantity", "storage_cost"]
    folded = freeze(fold_corrections(facts, corrections, states)).where("not refused").select(*columns)
    never = F.lit(None).cast("timestamp_ntz")
    loaded = facts.join(folded.where("version = 0").select("movement_id"), "movement_id", "left_anti").select(
        "movement_id", F.lit(0).alias("version"), F.lit(None).cast("bigint").alias("correction_id"),
        never.alias("valid_from"), never.alias("valid_to"), "state_id", "quantity", "storage_cost",
    )
    return folded.unionByName(loaded)


def correct_fact(table: VersionedTable, refused: VersionedTable, corrections: DataFrame, states: DataFrame) -> None:
    """Write the table's next version with the corrections applied, and the refused ones to their own table."""
    updated, not_applied = apply_corrections(table.read(), corrections, states)
    refused.write(not_applied)
    table.write(updated)
