"""Monthly movement summary kept from earlier runs.

``refresh`` adds months of the trailing window that the stored summary lacks
and never revises a stored month (so a month first stored while partial stays
partial). ``recompute`` replaces every month the window touches with its
whole-month figures. ``restate`` does so for the months whose facts were
corrected, and ``audit`` compares what is stored with the facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.measures import as_timestamp, month_start, summed_cost
from ledgerline.plans.reports import filter_trailing_month, since_month, trailing_month_start


def _monthly(facts: DataFrame) -> DataFrame:
    return facts.groupBy(month_start("moved_at").alias("month")).agg(
        F.count(F.lit(1)).cast("int").alias("total_mov"),
        summed_cost("decimal(16,2)").alias("total_cost"),
    )


def refresh(facts: DataFrame, stored: DataFrame, as_of) -> DataFrame:
    window = filter_trailing_month(facts, as_of)
    fresh = _monthly(window).join(stored.select("month"), "month", "left_anti")
    return stored.select("month", "total_mov", "total_cost").unionByName(fresh)


def recompute(facts: DataFrame, stored: DataFrame, as_of) -> DataFrame:
    touched = filter_trailing_month(facts, as_of).select(month_start("moved_at").alias("touched")).distinct()
    first_month = trailing_month_start(as_of).replace(day=1)
    candidates = since_month(facts, first_month).where(F.col("moved_at") >= as_timestamp(first_month))
    whole = _monthly(candidates.join(touched, month_start("moved_at") == F.col("touched"), "left_semi"))
    kept = stored.join(touched, F.col("month") == F.col("touched"), "left_anti").select("month", "total_mov", "total_cost")
    return kept.unionByName(whole)


def restate(facts: DataFrame, stored: DataFrame) -> DataFrame:
    """The stored months, with whole-month figures for those in which a fact had corrections ``applied``.

    One aggregate finds the touched months and their figures together.
    """
    months = facts.groupBy(month_start("moved_at").alias("month")).agg(
        F.count(F.lit(1)).alias("total_mov"), summed_cost("decimal(38,2)").alias("total_cost"), F.max("applied").alias("applied")
    )
    touched = months.where(F.col("applied") > 0).select("month", "total_mov", "total_cost", F.lit(True).alias("restated"))
    kept = stored.select(
        "month", F.col("total_mov").cast("bigint").alias("total_mov"), F.col("total_cost").cast("decimal(38,2)").alias("total_cost"), F.lit(False).alias("restated")
    )
    return kept.join(touched.select("month"), "month", "left_anti").unionByName(touched)


def audit(facts: DataFrame, stored: DataFrame) -> DataFrame:
    """One row for each month that is stored or has facts, with both figures and whether they agree."""
    actual = facts.groupBy(month_start("moved_at").alias("month")).agg(
        F.count(F.lit(1)).alias("actual_mov"), summed_cost().alias("actual_cost")
    )
    kept = stored.select("month", F.col("total_mov").alias("stored_mov"), F.col("total_cost").alias("stored_cost"), F.lit(True).alias("_stored"))
    equal = (F.col("stored_mov") == F.col("actual_mov")) & (F.col("stored_cost") == F.col("actual_cost"))
    status = (
        F.when(F.col("_stored").isNull(), "missing").when(F.col("actual_mov").isNull(), "no_facts").when(equal, "equal").otherwise("differs")
    )
    return kept.join(actual, "month", "full").select(
        "month", "stored_mov", "stored_cost",
        F.coalesce("actual_mov", F.lit(0)).cast("bigint").alias("actual_mov"),
        F.coalesce("actual_cost", F.lit(0)).cast("decimal(24,2)").alias("actual_cost"),
        status.alias("status"),
    )
