"""Session settings the library relies on and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job needs: wall-clock values carry no zone, arithmetic errors
# are raised instead of silently wrapping, and AQE re-plans joins and skewed
# partitions from runtime sizes.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Runtime bloom filters hash join keys with xxhash64, which ignores the
    # collation: spellings equal under the case- and accent-blind collation
    # would be pruned before the join. Joins on member names need them off.
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
}

# Most bytes of a file that one task reads. Staged text takes ten times its stored size and more once it is typed, and
# steps that combine rows before a shuffle (the first row of each movement, distinct texts) hold all rows of a task.
# With Spark's default of 128 MB these outgrow a task's memory and spill on large tables.
SPLIT_BYTES = 24 << 20
SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings above to a session supplied by the caller; a smaller split size of its own stays."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    sizes = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils
    if sizes.byteStringAsBytes(spark.conf.get(SPLIT_SETTING)) > SPLIT_BYTES:
        spark.conf.set(SPLIT_SETTING, str(SPLIT_BYTES))
    checkpoint_root(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder used for checkpoints and written tables.

    The cluster names it in ``spark.checkpoint.dir``; only when nothing is set
    (a local session, as in tests) does the library create one of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = tempfile.mkdtemp(prefix="ledgerline-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"
