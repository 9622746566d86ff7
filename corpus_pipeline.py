"""Preparing a training corpus: from raw documents to balanced shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import decontamination, mixing, near_duplicates, quality_rules, sharding
from ledgerline.llm.storage import new_folder, shuffles_deleted


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.good_documents(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.deduplicated(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontamination.decontaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take what the mixture asks of each source: some texts twice, some in part, some not at all."""
    return mixing.mixed_documents(docs, n_shards=1).withColumn("n_chars", F.length("text").cast("bigint"))


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every row its shard and its place in it."""
    return sharding.sharded_documents(docs)


STAGES = [
    ("quality_rules", keep_good_texts),
    ("near_dedup", keep_one_of_each),
    ("decontamination", drop_benchmark_texts),
    ("source_mix", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each writes its result, which the next one reads.

    The shuffle files of a stage go once its result is written, so they take no room beside those of the next.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = new_folder(spark, name)
        result = stage(spark, docs, folder)
        with shuffles_deleted(spark):
            result.write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
