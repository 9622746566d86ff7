"""The classifier's training sample in the memory of the session's own process."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from ledgerline.llm import quality_classifier as qc


def test_memory_of_the_training_sample(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(5000)]
    rows = [(i, " ".join(rng.choices(words, k=700))) for i in range(1200)]  # made up for the test
    docs = spark.createDataFrame(rows, "doc_id long, text string").localCheckpoint()
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(0, 1200, 3)], "doc_id long, quality int, toxic int")
    tracemalloc.start()
    try:
        scores = qc.quality_scores(docs, labels)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert scores.count() == 1200
    assert peak < 20 << 20


def test_feature_rows():
    column = pa.chunked_array([pa.array([[9], [1, 2], [3]], pa.list_(pa.int32())).slice(1), pa.array([], pa.list_(pa.int32())), pa.array([[], [4, 5]], pa.list_(pa.int32()))])
    assert [r.tolist() for r in qc.feature_rows(column)] == [[1, 2], [3], [], [4, 5]]
    assert all(r.dtype == np.int32 for r in qc.feature_rows(column))
