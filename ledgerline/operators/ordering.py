"""Source order and dense numbering without single-task windows.

Staged rows are ordered by arrival: (received_at, source_file, line_no). The
order is packed into one ``bigint`` so that every "first appearance" becomes a
plain ``min`` inside a hash aggregate with map-side combining, instead of a
sort-based aggregate over a struct.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.joins import broadcast_if_small
from ledgerline.operators.lineage import checkpointed, freeze

_PARTITION_SHIFT = 33  # monotonically_increasing_id keeps the partition above bit 33
_ROW_MASK = (1 << _PARTITION_SHIFT) - 1
# Source order packs (file rank, line) into one bigint: the line takes the low
# 31 bits, the file rank the bits above.
LINE_BITS = 31


@dataclass
class Numbered:
    """A numbered DataFrame and its row count per group."""

    df: DataFrame
    counts: dict


def dense_number(
    df: DataFrame, order: list[Column | str], name: str, group: str | None = None, start: int = 1
) -> Numbered:
    """Number rows ``start, start+1, ...`` by ``order``, restarting per ``group``.

    A ``row_number()`` over an unpartitioned window pulls every row into one
    task. Here rows are range-sorted across partitions and frozen with a
    checkpoint, so partition boundaries cannot move between passes. Only the
    row count of each (partition, group) reaches the driver; from those it
    derives each partition's offset, which a tiny broadcast table adds back.
    """
    spark = df.sparkSession
    sort_cols = ([F.col(group)] if group else []) + [F.col(c) if isinstance(c, str) else c for c in order]
    sorted_rows = checkpointed(df.orderBy(*sort_cols).withColumn("_mono", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mono"), _PARTITION_SHIFT)
    grp = F.col(group).cast("string") if group else F.lit("")
    tallies = (
        sorted_rows.groupBy(part.alias("_part"), grp.alias("_grp"))
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
        .collect()
    )
    running: dict = {}
    offsets = []
    counts: dict = {}
    for row in sorted(tallies, key=lambda r: (r["_grp"], r["_part"])):
        before = running.get(row["_grp"], 0)
        # the partition's first row of this group gets number `before + start`
        offsets.append((int(row["_part"]), row["_grp"], before + start - int(row["_first"] & _ROW_MASK)))
        running[row["_grp"]] = before + int(row["_n"])
    counts = {g if group else None: n for g, n in running.items()}
    if not offsets:
        empty = sorted_rows.withColumn(name, F.lit(None).cast("bigint")).drop("_mono")
        return Numbered(empty, counts)
    table = spark.createDataFrame(offsets, "_part long, _grp string, _offset long")
    numbered = sorted_rows.join(
        F.broadcast(table), (part == F.col("_part")) & (grp == F.col("_grp"))
    )
    value = F.col("_offset") + F.col("_mono").bitwiseAND(F.lit(_ROW_MASK))
    return Numbered(numbered.withColumn(name, value).drop("_mono", "_part", "_grp", "_offset"), counts)


def running_total(df: DataFrame, order: list[Column], value: str, total: str, rank: str) -> tuple[DataFrame, Decimal]:
    """Rows ranked 1, 2, ... by ``order`` with the exact running total of a decimal column, and its overall sum.

    Rows are range-sorted over partitions and frozen there. Each partition counts and sums alone; the driver gets one
    count and one sum per partition, from which follow the rank and total that each begins with.
    """
    spark = df.sparkSession
    ordered = freeze(df.orderBy(*order).withColumns({"_part": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}))
    wide = F.col(value).cast("decimal(34,2)")
    parts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("n"), F.sum(wide).alias("s")).collect()
    rows, seen, summed = [], 0, Decimal(0)
    for part in sorted(parts, key=lambda r: r["_part"]):
        rows.append((part["_part"], seen, summed))
        seen, summed = seen + part["n"], summed + part["s"]
    begins = spark.createDataFrame(rows, "_part int, _rank long, _total decimal(34,2)")
    within = Window.partitionBy("_part").orderBy("_place")
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = ordered.join(F.broadcast(begins), "_part").withColumns({
        rank: F.col("_rank") + F.row_number().over(within),
        total: (F.col("_total") + F.sum(wide).over(so_far)).cast("decimal(38,2)"),
    })
    return ranked.drop("_part", "_place", "_rank", "_total"), summed


def with_source_order(
    rows: DataFrame,
    file_col: str = "source_file",
    arrival_col: str = "received_at",
    line_col: str = "line_no",
    name: str = "order_key",
) -> DataFrame:
    """Add a ``bigint`` that sorts like (arrival, file, line).

    Files are ranked once (one row per delivered file) and the key is
    ``file_rank << 31 | line``. The file table is broadcast when its row count
    is within the broadcast limit; a line number or file rank that would not
    fit stops the job instead of silently reordering rows.
    """
    files = rows.groupBy(file_col).agg(F.min(arrival_col).alias("_arrival"))
    ranked = dense_number(files, [F.col("_arrival"), F.col(file_col)], "_file_rank", start=0)
    n_files = ranked.counts.get(None, 0)
    if n_files >= 1 << (62 - LINE_BITS):
        raise ValueError("too many files for a bigint source order")
    lookup = broadcast_if_small(ranked.df.select(file_col, "_file_rank"), n_files)
    line = F.col(line_col)
    checked = F.when(
        (line < 0) | (line >= F.lit(1 << LINE_BITS)),
        F.raise_error(F.lit("line number outside the source order range")),
    ).otherwise(line)
    key = F.shiftleft(F.col("_file_rank"), LINE_BITS) + checked
    return rows.join(lookup, file_col, "left").withColumn(name, key.cast("bigint")).drop("_file_rank")
