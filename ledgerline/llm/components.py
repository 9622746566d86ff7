"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b) with the smallest node it is connected to: (node, root).

    Each round takes the smallest label among the neighbours and then the label of that label,
    so long chains shrink by half or more. Labels are checkpointed in every round; only the number
    of changes reaches the driver.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).distinct().toDF("node", "other").checkpoint()
    labels = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root")).checkpoint()
    while True:
        near = both.join(labels.toDF("other", "root"), "other").groupBy("node").agg(F.min("root").alias("near"))
        closer = labels.join(near, "node").select("node", "root", F.least("root", "near").alias("next"))
        jump = labels.toDF("next", "beyond")
        moved = closer.join(jump, "next").select("node", F.least("next", "beyond").alias("root"), (F.least("next", "beyond") < F.col("root")).alias("moved"))
        moved = moved.checkpoint()
        labels = moved.select("node", "root")
        if moved.filter("moved").isEmpty():
            return labels
