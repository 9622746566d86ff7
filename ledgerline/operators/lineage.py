"""Cutting lineage with a copy on the shared folder, computing the rows once."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import checkpoint_root

# Lets Spark delete a query's shuffle files as soon as it has ended, not when the driver next collects garbage.
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpointed(df: DataFrame, costly: bool = False) -> DataFrame:
    """Write ``df`` to the checkpoint folder as rows and return the copy, which keeps its partitions.

    An eager checkpoint runs one job to count the rows and a second to write them, which repeats what follows the last
    shuffle. That is little for small tables. The rows of a ``costly`` step are kept in between (memory first, then local
    disk), but then every shuffle partition, however small, stays a task of each later pass.
    """
    if not costly:
        return df.checkpoint(eager=True)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()


def new_folder(spark: SparkSession, name: str) -> str:
    """A path below the checkpoint folder that nothing uses yet."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


@contextmanager
def shuffles_deleted(spark: SparkSession) -> Iterator[None]:
    """Queries that run inside delete their shuffle files when they end."""
    before = spark.conf.get(CLEAN_SHUFFLES, "false")
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEAN_SHUFFLES, before)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once below the checkpoint folder and read it back.

    Later passes then see the same rows, even if executors were lost in between,
    and read only the columns they need. The table keeps partitions as they were
    written, but a reader may see them in other splits. The shuffle files of the step go once it is written.
    Compressed columns take far less room than the rows of ``checkpointed``.
    """
    path = new_folder(df.sparkSession, "step")
    with shuffles_deleted(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def freeze(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, cut its lineage and return the copy, stored as columns."""
    return stored(df)
