"""Named views over DataFrames, for ad hoc SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` under ``name`` for ``spark.sql``; republish after each rebuild."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
