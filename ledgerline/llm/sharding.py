"""Contiguous shards of nearly equal size, cut from global prefix sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.columns import free_name
from ledgerline.llm.storage import stored

N_SHARDS = 24
# Bytes that a stored document needs besides its text.
RECORD_OVERHEAD = 8

# monotonically_increasing_id() keeps the partition above this bit and the row below it.
ROW_BITS = 33


def document_size(text: Column) -> Column:
    """UTF-8 bytes of the text (null: none) plus the fixed overhead of a record."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + RECORD_OVERHEAD


def balanced_shards(rows: DataFrame, size: str, order_by: list[str], n_shards: int = N_SHARDS) -> DataFrame:
    """Add ``shard`` (0 to n_shards - 1) and ``slot`` (gapless from 0 in each shard).

    The rows are sorted by ``order_by`` across the cluster. Totals per partition
    give each partition its global offset; a row belongs to the shard in whose
    share of all bytes the middle of the row falls. So shards are contiguous in
    the order and differ by about one row's size. Only one row per partition and
    one per shard meet in one place; a repeated key may span partitions.

    Sizes must not be null or negative. Columns of the input named ``shard`` or
    ``slot`` are replaced. An empty table stays empty. Rows that tie in
    ``order_by`` are put in any order.
    """
    rows = rows.drop("shard", "slot")
    tag, place = free_name(rows, "_tag"), free_name(rows, "_place")
    # The tag lets the sort split rows that repeat one key.
    ordered = stored(
        rows.withColumn(tag, F.monotonically_increasing_id())
        .repartitionByRange(*order_by, tag)
        .sortWithinPartitions(*order_by, tag)
        .drop(tag)
        .withColumn(place, F.monotonically_increasing_id())
    )
    part = F.shiftright(place, ROW_BITS)
    sized = ordered.select(F.col(place).alias("place"), part.alias("part"), F.col(size).cast("long").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        sized.groupBy("part")
        .agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
        .select(
            "part",
            F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
            F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
            F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"),
        )
    )
    running = F.sum("size").over(Window.partitionBy("part").orderBy("place"))
    middle = F.col("bytes_before") + running - F.col("size") / 2
    share = F.floor(middle * n_shards / F.greatest("all_bytes", F.lit(1)))
    starts = (
        sized.join(F.broadcast(offsets), "part")
        .withColumn("shard", F.least(share, F.lit(n_shards - 1)).cast("int"))
        .groupBy("shard")
        .agg(
            F.min("place").alias("from_place"),
            F.min(F.col("rows_before") + F.col("place").bitwiseAND((1 << ROW_BITS) - 1)).alias("from_row"),
        )
        .collect()
    )
    # At most one start per shard: the large table is then labelled in one pass without a shuffle.
    shard, first = F.lit(0), F.lit(0)
    for s in sorted(starts, key=lambda s: s.shard):
        here = F.col(place) >= s.from_place
        shard = F.when(here, s.shard).otherwise(shard)
        first = F.when(here, s.from_row).otherwise(first)
    counts = offsets.select(F.col("part").alias(free_name(rows, "_part")), F.col("rows_before").alias(free_name(rows, "_rows")))
    key, ahead = counts.columns
    row = F.col(ahead) + F.col(place).bitwiseAND((1 << ROW_BITS) - 1)
    return (
        ordered.join(F.broadcast(counts), part == F.col(key))
        .withColumn("shard", shard.cast("int"))
        .withColumn("slot", (row - first).cast("long"))
        .drop(place, key, ahead)
    )


def sharded_documents(docs: DataFrame, n_shards: int = N_SHARDS) -> DataFrame:
    """The documents, sorted by id, with ``shard`` and ``slot``."""
    size = free_name(docs, "_size")
    sized = docs.withColumn(size, document_size(F.col("text")))
    return balanced_shards(sized, size, ["doc_id"], n_shards).drop(size)


def shard_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document in one of 24 shards of nearly equal bytes.

    Documents are ordered by id, then by checksum of the text. ``grown_shard`` is
    null: shards cut by size move when their number changes.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id",
        document_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    return balanced_shards(docs, "size", ["doc_id", "text_crc32"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
