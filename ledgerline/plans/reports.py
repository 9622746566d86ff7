"""Reports over the fact and its dimensions.

Every report starts from the fact (the large side) and joins the small,
materialised dimensions by broadcast. Date and horizon filters compare the
bare fact columns with literals so Catalyst can push them into the scan of a
stored fact; where that is divided by month, date filters name the months too,
so that the scan leaves all other folders out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.measures import as_timestamp, month_start, months_to_expiry, summed_cost, total_cost
from ledgerline.plans.inventory import InventoryModel, resolve_names


def _as_date(value) -> dt.date:
    if isinstance(value, str):
        return dt.date.fromisoformat(value)
    if isinstance(value, dt.datetime):
        return value.date()
    return value


# -- filters ---------------------------------------------------------------

def since_month(facts: DataFrame, first: dt.date) -> DataFrame:
    """Leaves out the folders of earlier months, where the fact is divided by month."""
    return facts.where(F.col("month") >= F.lit(first.replace(day=1))) if "month" in facts.columns else facts


def filter_date_range(facts: DataFrame, start, end) -> DataFrame:
    """Facts moved from start 00:00:00 to end 00:00:00, both included (the end day's later hours are out)."""
    start, end = _as_date(start), _as_date(end)
    facts = since_month(facts, start)
    if "month" in facts.columns:
        facts = facts.where(F.col("month") <= F.lit(end.replace(day=1)))
    return facts.where(F.col("moved_at").between(as_timestamp(start), as_timestamp(end)))


def filter_not_null(df: DataFrame, col: str = "expires_at") -> DataFrame:
    return df.where(F.col(col).isNotNull())


def filter_expiry_horizon(facts: DataFrame, model: InventoryModel, as_of, days: int = 90) -> DataFrame:
    """Facts of perishable products expiring by as_of + days (midnight); no lower bound."""
    horizon = as_timestamp(_as_date(as_of) + dt.timedelta(days=days))
    perishable = model.products.where(F.col("perishable")).select("product_id")
    return facts.where(F.col("expires_at") <= horizon).join(
        model.small(perishable, "product"), "product_id", "left_semi"
    ).select(*facts.columns)


def trailing_month_start(as_of) -> dt.date:
    """The same day one month before as_of, clamped to that month's last day."""
    d = _as_date(as_of)
    year, month = (d.year, d.month - 1) if d.month > 1 else (d.year - 1, 12)
    next_first = dt.date(year + (month == 12), month % 12 + 1, 1)
    last_day = (next_first - dt.timedelta(days=1)).day
    return dt.date(year, month, min(d.day, last_day))


def filter_trailing_month(facts: DataFrame, as_of) -> DataFrame:
    """Facts moved on or after the same day one month before as_of, with no upper bound."""
    start = trailing_month_start(as_of)
    return since_month(facts, start).where(F.col("moved_at") >= as_timestamp(start))


# -- category and group totals ---------------------------------------------

def _totals(df: DataFrame, keys: list[str], with_units: bool = True) -> DataFrame:
    measures = [F.count(F.lit(1)).alias("movements")]
    if with_units:
        measures.append(F.sum("quantity").alias("units"))
    measures.append(summed_cost().alias("total_cost"))
    return df.groupBy(*keys).agg(*measures)


def report_category_totals(facts: DataFrame, model: InventoryModel) -> DataFrame:
    """Movements, units and total cost per category over all facts; unsorted.

    Facts are pre-aggregated per product id (a hash aggregate, combined map
    side) before the small product table gives each id its category.
    """
    per_product = _totals(facts, ["product_id"])
    cat = model.products.select("product_id", "category")
    joined = per_product.join(model.small(cat, "product"), "product_id")
    return joined.groupBy("category").agg(
        F.sum("movements").alias("movements"),
        F.sum("units").cast("decimal(22,2)").alias("units"),
        F.sum("total_cost").cast("decimal(24,2)").alias("total_cost"),
    )


def sort_by_measure(df: DataFrame, measure: str = "total_cost", tiebreak: str = "category") -> DataFrame:
    """Order by a measure descending, ties by a key in binary order."""
    return df.orderBy(F.col(measure).desc(), F.col(tiebreak).asc())


def report_category_period(facts: DataFrame, model: InventoryModel, start, end) -> DataFrame:
    """Per category in a date range: movements, units, total cost; costliest first."""
    in_range = filter_date_range(facts, start, end)
    return sort_by_measure(report_category_totals(in_range, model))


def report_movements(facts: DataFrame, model: InventoryModel) -> DataFrame:
    """One denormalised row per fact."""
    return resolve_names(facts, model)


def report_expiring(facts: DataFrame, model: InventoryModel, as_of, days: int = 90) -> DataFrame:
    """Per perishable product name within the horizon: rows, mean cost, earliest expiry."""
    selected = filter_expiry_horizon(facts, model, as_of, days)
    names = model.products.select("product_id", F.col("name").alias("product"))
    return (
        selected.join(model.small(names, "product"), "product_id")
        .groupBy("product")
        .agg(
            F.count(F.lit(1)).alias("stock"),
            F.avg("storage_cost").alias("avg_cost"),
            F.min("expires_at").alias("first_expiry"),
        )
    )


def report_expiry_detail(facts: DataFrame, model: InventoryModel, as_of) -> DataFrame:
    """Every fact with an expiry, its value and the whole months left."""
    names = model.products.select("product_id", F.col("name").alias("product"))
    return (
        filter_not_null(facts)
        .join(model.small(names, "product"), "product_id")
        .select(
            "movement_id",
            "product",
            "quantity",
            "storage_cost",
            total_cost().alias("total_cost"),
            months_to_expiry("expires_at", _as_date(as_of)).alias("months_left"),
        )
    )


def agg_count_sum(facts: DataFrame, model: InventoryModel) -> DataFrame:
    """Per warehouse: facts, known quantities, units and total cost."""
    per_id = facts.groupBy("warehouse_id").agg(
        F.count(F.lit(1)).alias("movements"),
        F.count("quantity").alias("with_quantity"),
        F.sum("quantity").alias("units"),
        summed_cost().alias("total_cost"),
    )
    names = model.warehouses.select("warehouse_id", F.col("name").alias("warehouse"))
    return per_id.join(model.small(names, "warehouse"), "warehouse_id").select(
        "warehouse", "movements", "with_quantity", "units", "total_cost"
    )


def agg_avg_min(facts: DataFrame, model: InventoryModel) -> DataFrame:
    """Per product name: mean storage cost and earliest expiry, skipping NULLs."""
    names = model.products.select("product_id", F.col("name").alias("product"))
    return (
        facts.join(model.small(names, "product"), "product_id")
        .groupBy("product")
        .agg(F.avg("storage_cost").alias("avg_cost"), F.min("expires_at").alias("first_expiry"))
    )


def agg_by_month(facts: DataFrame) -> DataFrame:
    """Fact count and total cost per calendar month of movement."""
    return facts.groupBy(month_start("moved_at").alias("month")).agg(
        F.count(F.lit(1)).alias("movements"), summed_cost().alias("total_cost")
    )


def province_category_totals(facts: DataFrame, model: InventoryModel, start, end) -> DataFrame:
    """Movements and total cost per (province, category) in a date range."""
    in_range = filter_date_range(facts, start, end)
    per_ids = in_range.groupBy("warehouse_id", "product_id").agg(
        F.count(F.lit(1)).alias("movements"), summed_cost().alias("total_cost")
    )
    wh = model.warehouses.select("warehouse_id", "province")
    pr = model.products.select("product_id", "category")
    joined = per_ids.join(model.small(wh, "warehouse"), "warehouse_id").join(model.small(pr, "product"), "product_id")
    return joined.groupBy("province", "category").agg(
        F.sum("movements").alias("movements"),
        F.sum("total_cost").cast("decimal(24,2)").alias("total_cost"),
    )


def state_totals(facts: DataFrame, model: InventoryModel) -> DataFrame:
    """Movements, units and total cost per state; facts without a state form one group."""
    per_id = _totals(facts, ["state_id"])
    names = model.states.select("state_id", F.col("name").alias("state"))
    return per_id.join(model.small(names, "state"), "state_id", "left").select(
        "state", "movements", F.col("units").cast("decimal(22,2)").alias("units"),
        F.col("total_cost").cast("decimal(24,2)").alias("total_cost"),
    )


def category_month_totals(facts: DataFrame, model: InventoryModel) -> DataFrame:
    """Movements, units and total cost per (category, month of movement)."""
    per = _totals(facts.withColumn("month", month_start("moved_at")), ["product_id", "month"])
    cat = model.products.select("product_id", "category")
    return per.join(model.small(cat, "product"), "product_id").groupBy("category", "month").agg(
        F.sum("movements").alias("movements"),
        F.sum("units").cast("decimal(22,2)").alias("units"),
        F.sum("total_cost").cast("decimal(24,2)").alias("total_cost"),
    )


def report_load_summary(facts: DataFrame, model: InventoryModel) -> DataFrame:
    """One row: fact, product and category table sizes (uncorrelated scalar subqueries)."""
    movements = facts.agg(F.count(F.lit(1))).scalar()
    products = model.products.agg(F.count(F.lit(1))).scalar()
    return model.categories.agg(F.count(F.lit(1)).alias("categories")).select(
        F.lit("database created").alias("status"),
        movements.alias("movements"),
        products.alias("products"),
        "categories",
    )
