import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.functions.cleaning import clean_decimal, clean_id, clean_optional_timestamp
from ledgerline.operators.lineage import checkpointed, freeze
from ledgerline.session import SPLIT_SETTING, configure


def test_cleaned_values_end_where_the_text_ends(spark):
    texts = [("12",), ("12\n",), ("2024-01-02",), ("2024-01-02\n",)]
    out = spark.createDataFrame(texts, "t string").select(clean_id("t"), clean_decimal("t"), clean_optional_timestamp("t")).collect()
    day = dt.datetime(2024, 1, 2)
    assert [tuple(r) for r in out] == [(12, Decimal(12), None), (None, None, None), (None, None, day), (None, None, None)]


def test_large_files_are_read_in_splits_that_fit_a_task(spark):
    before = spark.conf.get(SPLIT_SETTING)
    try:
        found = {}
        for size in ("128m", "1g", "16m", "40000"):
            spark.conf.set(SPLIT_SETTING, size)
            configure(spark)
            found[size] = spark.conf.get(SPLIT_SETTING)
    finally:
        spark.conf.set(SPLIT_SETTING, before)
    assert found == {"128m": str(24 << 20), "1g": str(24 << 20), "16m": "16m", "40000": "40000"}


def test_freeze_keeps_rows_and_cuts_lineage(spark):
    df = spark.range(100).withColumn("twice", F.col("id") * 2).where(F.col("id") % 7 != 3)
    frozen = freeze(df)
    assert sorted(frozen.collect()) == sorted(df.collect())
    assert "Range" not in frozen._jdf.queryExecution().optimizedPlan().toString()
    assert not frozen.storageLevel.useMemory


def test_a_small_frozen_step_does_not_keep_every_shuffle_partition(spark):
    counted = spark.range(100).groupBy((F.col("id") % 10).alias("digit")).count()
    for frozen in (freeze(counted), checkpointed(counted)):
        assert frozen.rdd.getNumPartitions() < int(spark.conf.get("spark.sql.shuffle.partitions"))
