"""Geography catalogue: flat staged rows to departments and municipalities.

Departments are the parent table: one per department code, named by the
code's first row in source order. Municipalities are the child table: every
staged row, values exactly as staged. Codes compare ignoring case and
trailing spaces; leading zeros matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import code_key
from ledgerline.operators import checks
from ledgerline.operators.ordering import with_source_order
from ledgerline.schemas import GEOGRAPHY_COLUMNS

REQUIRED = ["department_id", "department_name", "municipality_id", "municipality_name"]


def with_geo_order(rows: DataFrame) -> DataFrame:
    """Source order (file name, then line) as one ``bigint``."""
    return with_source_order(rows, arrival_col="source_file")


def departments(rows: DataFrame) -> DataFrame:
    """(department_id, name): the first row's code spelling and name per code.

    First a hash aggregate per exact (code, name) pair, which leaves a tiny
    table however skewed the departments are; the code collation then only
    meets that table.
    """
    ordered = with_geo_order(rows.where(F.col("department_id").isNotNull()))
    pairs = ordered.groupBy("department_id", "department_name").agg(F.min("order_key").alias("first_seen"))
    first = pairs.groupBy(code_key("department_id").alias("key")).agg(
        F.min_by(F.struct("department_id", "department_name"), "first_seen").alias("d")
    )
    return first.select(F.col("d.department_id").alias("department_id"), F.col("d.department_name").alias("name"))


def municipality_rows(rows: DataFrame) -> DataFrame:
    """Every staged row as a municipality, values untouched."""
    return rows.select(
        "municipality_id",
        "department_id",
        F.col("municipality_name").alias("name"),
        "kind",
        "longitude",
        "latitude",
    )


def repeated_municipalities(rows: DataFrame) -> DataFrame:
    return checks.check_unique(rows, [code_key("municipality_id").alias("municipality_id")])


def municipalities(rows: DataFrame) -> DataFrame:
    """The municipality table; raises when a code repeats."""
    checks.require_empty(repeated_municipalities(rows), "repeated municipality code")
    return municipality_rows(rows)


def missing_departments(munis: DataFrame, depts: DataFrame) -> DataFrame:
    """Municipalities whose department code has no department (NULL passes)."""
    child = munis.withColumn("_k", code_key("department_id"))
    parent = depts.select(code_key("department_id").alias("_pk"))
    return checks.check_foreign_key(child, parent, "_k", "_pk").drop("_k")


def null_required(rows: DataFrame) -> DataFrame:
    """One row per (staged row, required column) holding NULL; '' passes."""
    return checks.check_not_null(rows, REQUIRED, ["source_file", "line_no"])


def name_variants(rows: DataFrame) -> DataFrame:
    """Codes staged with two or more distinct names, with the name kept."""
    present = rows.where(F.col("department_id").isNotNull())
    pairs = present.groupBy(code_key("department_id").alias("key"), "department_name").agg(F.lit(1).alias("_one"))
    counts = pairs.groupBy("key").agg(F.count("department_name").alias("names")).where(F.col("names") >= 2)
    kept = departments(rows).select(code_key("department_id").alias("key"), "department_id", F.col("name").alias("kept"))
    return counts.join(kept, "key").select("department_id", "names", "kept")


def municipality_counts(rows: DataFrame) -> DataFrame:
    """Per department: its kept name and the number of municipalities."""
    depts = departments(rows).withColumn("key", code_key("department_id"))
    per_code = (
        rows.where(F.col("department_id").isNotNull())
        .groupBy(code_key("department_id").alias("key"))
        .agg(F.count(F.lit(1)).alias("municipalities"))
    )
    return depts.join(per_code, "key", "left").select(
        "department_id", "name", F.coalesce("municipalities", F.lit(0)).alias("municipalities")
    )


def table_counts(depts: DataFrame, munis: DataFrame) -> DataFrame:
    """Two labelled row counts; an empty table still gives 0."""
    d = depts.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("departments").alias("table_name"), "row_count")
    m = munis.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("municipalities").alias("table_name"), "row_count")
    return d.unionByName(m)


def renamed(rows: DataFrame, label: str = "geo") -> DataFrame:
    """Selected, reordered and renamed columns plus a constant source label."""
    return rows.select(
        F.col("municipality_id").alias("code"),
        F.col("municipality_name").alias("name"),
        F.col("department_id").alias("department"),
        F.lit(label).alias("source"),
    )


def preview(munis: DataFrame, n: int = 10) -> DataFrame:
    """The n municipalities with the smallest codes, in binary code order."""
    return munis.orderBy(F.col("municipality_id").asc()).limit(n)


__all__ = [
    "GEOGRAPHY_COLUMNS",
    "departments",
    "municipalities",
    "municipality_rows",
    "missing_departments",
    "null_required",
    "name_variants",
    "municipality_counts",
    "table_counts",
    "renamed",
    "preview",
]
