"""Row-level jobs over staged movement rows: cleaning views and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.cleaning import (
    DECIMAL_PATTERN,
    clean_decimal,
    clean_empty_to_null,
    clean_flag,
    clean_id,
    clean_optional_timestamp,
    clean_required_timestamp,
    clean_trim_default,
)
from ledgerline.functions.text import name_key, non_blank, trim_spaces
from ledgerline.schemas import MOVEMENT_WIDTHS

ROW_ID = ["source_file", "line_no"]


def row_count(rows: DataFrame, label: str = "staging loaded") -> DataFrame:
    """One labelled row with the number of rows; one row even for empty input."""
    return rows.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(label).alias("step"), "rows")


def empty_dates_to_null(rows: DataFrame) -> DataFrame:
    return rows.select(
        *ROW_ID,
        clean_empty_to_null("moved_at").alias("moved_at"),
        clean_empty_to_null("expires_at").alias("expires_at"),
    )


def trimmed_warehouse(rows: DataFrame, default: str = "SIN_ALMACEN") -> DataFrame:
    return rows.select(*ROW_ID, clean_trim_default("warehouse", default).alias("warehouse"))


def perishable_flags(rows: DataFrame) -> DataFrame:
    return rows.select(*ROW_ID, clean_flag("perishable").alias("perishable"))


def movement_ids(rows: DataFrame) -> DataFrame:
    return rows.select(*ROW_ID, clean_id("movement_id").alias("movement_id"))


def amounts(rows: DataFrame) -> DataFrame:
    return rows.select(
        *ROW_ID,
        clean_decimal("quantity").alias("quantity"),
        clean_decimal("storage_cost").alias("storage_cost"),
    )


def movement_times(rows: DataFrame) -> DataFrame:
    return rows.select(*ROW_ID, clean_required_timestamp("moved_at").alias("moved_at"))


def expiry_times(rows: DataFrame) -> DataFrame:
    return rows.select(*ROW_ID, clean_optional_timestamp("expires_at").alias("expires_at"))


def with_product(rows: DataFrame) -> DataFrame:
    """Rows whose product is present: not NULL, not empty, not only spaces."""
    return rows.where(non_blank("product")).select(*ROW_ID, "product")


def repeated_ids(rows: DataFrame) -> DataFrame:
    """Cleaned ids that occur in two or more rows, with their row count."""
    ids = rows.select(clean_id("movement_id").alias("movement_id")).where(F.col("movement_id").isNotNull())
    return (
        ids.groupBy("movement_id")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def domain_violations(rows: DataFrame, widths: dict[str, int] = MOVEMENT_WIDTHS) -> DataFrame:
    """Text wider than its declared width, and amounts beyond decimal(12,2).

    Each row yields an array of its violations (at most one per column), which
    is exploded; rows without violations yield nothing.
    """
    checks = []
    for column, width in widths.items():
        too_long = F.length(F.col(column)) > width
        problem = F.when(too_long, F.lit("too_long"))
        if column in ("quantity", "storage_cost"):
            text = trim_spaces(F.regexp_replace(F.col(column), ",", "."))
            is_number = text.rlike(DECIMAL_PATTERN)
            out_of_range = is_number & clean_decimal(column).isNull()
            problem = problem.when(out_of_range, F.lit("out_of_range"))
        checks.append(
            F.when(problem.isNotNull(), F.struct(F.lit(column).alias("column_name"), problem.alias("problem")))
        )
    found = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return rows.select(*ROW_ID, F.explode(found).alias("v")).select(*ROW_ID, "v.column_name", "v.problem")


def first_pairs(wh_prov_spellings: DataFrame) -> DataFrame:
    """Distinct (warehouse, province) pairs under the name collation, first spellings.

    Works on per-spelling first appearances, so the collation only meets the
    small table of distinct spellings.
    """
    pairs = wh_prov_spellings.where(non_blank("wh") & non_blank("prov"))
    first = pairs.groupBy(name_key("wh"), name_key("prov")).agg(
        F.min_by(F.struct("wh", "prov"), "first_seen").alias("p")
    )
    return first.select(F.col("p.wh").alias("warehouse"), F.col("p.prov").alias("province"))
