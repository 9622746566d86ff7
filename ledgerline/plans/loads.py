"""Jobs that write tables: purging consumed staging, the geography load,
guarded appends and the fact layout.

Every write goes to a versioned table or set of tables: a new version becomes
current only once it is complete, so a refused or failed job leaves the stored
tables as they were, and a rerun on the same input produces the same tables.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.measures import month_start
from ledgerline.operators import checks
from ledgerline.plans import geography as G
from ledgerline.plans.warehouse import DIMENSIONS, build
from ledgerline.schemas import FACT_COLUMNS
from ledgerline.sources.store import TableSet, VersionedTable

LOG = logging.getLogger(__name__)


def build_and_purge(spark: SparkSession, rows: DataFrame, root: str) -> DataFrame:
    """Copy rows to staging, build the warehouse from it, then empty the staging, which keeps its columns.

    Returns one row per table with its row count, staging first.
    """
    staging = VersionedTable(spark, f"{root}/stg_inventory")
    staging.write(rows)
    written = build(TableSet(spark, f"{root}/warehouse"), staging.read())
    staging.truncate()
    counts = [("staging", staging.read().count())] + [(name, written[name]) for name in ["fact_movement", *DIMENSIONS]]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def load_geography(store: TableSet, rows: DataFrame) -> dict[str, int]:
    """Staged geography rows to department and municipality tables; returns their row counts.

    A repeated municipality code, a NULL id or name, or a municipality whose department is missing stops the job before
    it writes anything, its copy of the staging included. That copy is dropped after both writes.
    """
    checks.require_empty(G.repeated_municipalities(rows), "repeated municipality code")
    checks.require_empty(G.null_required(rows), "missing required value")
    checks.require_empty(G.missing_departments(G.municipality_rows(rows), G.departments(rows)), "municipality without department")
    staging = VersionedTable(store.spark, f"{store.path}/stg_geography")
    staging.write(rows)
    staged = staging.read()
    version = store.write({"departments": G.departments(staged), "municipalities": G.municipality_rows(staged)})
    staging.drop_own()
    counts = {name: store.read(name, version).count() for name in ("departments", "municipalities")}
    LOG.info("geography version %d: %s", version, counts)
    return counts


def append_checked(target: VersionedTable, batch: DataFrame, violations: DataFrame, refused: VersionedTable | None = None) -> bool:
    """Add ``batch`` to the table unless ``violations`` has rows; those are then written to ``refused``.

    Returns whether the batch was added. Only its rows are written, and a refused batch leaves the table as it is.
    """
    if not violations.isEmpty():
        if refused is not None:
            refused.write(violations)
        return False
    target.append(batch.select(*target.read().columns))
    return True


def expiry_violations(batch: DataFrame) -> DataFrame:
    """Rows a guarded insert refuses: expiry strictly before the movement."""
    return batch.where(F.col("expires_at") < F.col("moved_at"))


def write_fact_layout(facts: DataFrame, path: str) -> DataFrame:
    """Rewrite facts divided by movement month, ordered by warehouse and product.

    Range partitioning on (month, warehouse, product) splits a large month
    over several tasks instead of sending a whole month to one, and each task
    writes sorted files, so row-group statistics let warehouse and product
    filters skip data while month filters prune whole folders.
    """
    with_month = facts.withColumn("month", month_start("moved_at"))
    laid_out = with_month.repartitionByRange("month", "warehouse_id", "product_id").sortWithinPartitions(
        "month", "warehouse_id", "product_id"
    )
    table = VersionedTable(facts.sparkSession, path)
    table.write(laid_out, partition_by=["month"])
    return table.read().select(*FACT_COLUMNS, "month")
