"""Named jobs over a folder of staged tables.

Each function takes a session and the folder holding the staged Parquet
tables (``movement_rows``, ``geo_rows``, ``movement_corrections``,
``stored_months``) and returns the job's result as a DataFrame. Report
parameters (date ranges, the reference day) are keyword arguments with the
defaults used in the examples and tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.measures import as_timestamp, month_start, months_to_expiry, total_cost
from ledgerline.functions.text import name_key, non_blank
from ledgerline.operators import checks
from ledgerline.operators.changes import changed_rows
from ledgerline.operators.keys import assign_surrogate_keys as _assign_keys
from ledgerline.plans import reports as R
from ledgerline.plans import staging as S
from ledgerline.operators.dedup import absent_rows, first_per_key
from ledgerline.operators.joins import broadcast_if_small
from ledgerline.operators.lineage import freeze
from ledgerline.plans import analysis, deliveries
from ledgerline.plans import geography as G
from ledgerline.plans import loads as L
from ledgerline.plans import summary
from ledgerline.plans.corrections import apply_corrections, correct_fact, movement_versions
from ledgerline.plans.inventory import InventoryModel, build_model, resolve_names
from ledgerline.plans.nearest import nearest_places
from ledgerline.plans.twins import merge_twins
from ledgerline.plans.warehouse import build, named_movements, store_model
from ledgerline.plans.withdrawal import withdraw
from ledgerline.schemas import (
    DEPARTMENT_DDL,
    FACT_COLUMNS,
    GEOGRAPHY_COLUMNS,
    MONTHLY_SUMMARY_DDL,
    MOVEMENT_COLUMNS,
    MUNICIPALITY_DDL,
)
from ledgerline.session import checkpoint_root, configure, work_path
from ledgerline.sources.store import TableSet, VersionedTable, files_state, rebuild
from ledgerline.sources.tables import read_table, table_path
from ledgerline.sources.views import publish_view
from ledgerline.plans.routines import register_routines

PERIOD = (dt.date(2024, 1, 1), dt.date(2024, 12, 31))
AS_OF = dt.date(2025, 6, 15)

MAX_MODELS = 4
_models: dict = {}


def movement_rows(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return read_table(spark, root, "movement_rows")


def inventory_model(spark: SparkSession, root: str, strict: str | None = None) -> InventoryModel:
    """The dimensions and classified rows of a folder's staged movements.

    Built once per session, folder and state of its files: the dimension tables and spelling maps
    are small and checkpointed, the fact stays a lazy plan over the staging. New or
    changed files lead to a new model; the last MAX_MODELS are remembered.
    ``strict`` names a conflict kind ('warehouse_province', 'product_flag' or
    'all') that makes the call raise instead of returning.
    """
    key = (spark.sparkContext.applicationId, root.rstrip("/"), files_state(spark, table_path(root, "movement_rows")))
    if key not in _models:
        while len(_models) >= MAX_MODELS:
            del _models[next(iter(_models))]
        _models[key] = build_model(movement_rows(spark, root))
    model = _models[key]
    if strict:
        found = model.conflicts if strict == "all" else model.conflicts.where(F.col("kind") == strict)
        checks.require_empty(found, "dimension conflict")
    return model


def _facts(spark: SparkSession, root: str) -> tuple[DataFrame, InventoryModel]:
    """The fact, stored by month when first asked for, and its dimensions.

    Like the model, it is written once for each state of the staged files, so new input shows in every report.
    """
    model = inventory_model(spark, root)
    if model.stored_fact is None:
        model.stored_fact = L.write_fact_layout(model.facts(), work_path(spark, "fact"))
    return model.stored_fact, model


# -- staged rows -------------------------------------------------------------

def table_scan(spark: SparkSession, root: str) -> DataFrame:
    return movement_rows(spark, root)


def agg_row_count(spark: SparkSession, root: str) -> DataFrame:
    return S.row_count(movement_rows(spark, root))


def clean_empty_to_null(spark: SparkSession, root: str) -> DataFrame:
    return S.empty_dates_to_null(movement_rows(spark, root))


def clean_trim_default(spark: SparkSession, root: str) -> DataFrame:
    return S.trimmed_warehouse(movement_rows(spark, root))


def clean_flag(spark: SparkSession, root: str) -> DataFrame:
    return S.perishable_flags(movement_rows(spark, root))


def clean_id(spark: SparkSession, root: str) -> DataFrame:
    return S.movement_ids(movement_rows(spark, root))


def clean_decimal(spark: SparkSession, root: str) -> DataFrame:
    return S.amounts(movement_rows(spark, root))


def clean_required_timestamp(spark: SparkSession, root: str) -> DataFrame:
    return S.movement_times(movement_rows(spark, root))


def clean_optional_timestamp(spark: SparkSession, root: str) -> DataFrame:
    return S.expiry_times(movement_rows(spark, root))


def filter_non_blank(spark: SparkSession, root: str) -> DataFrame:
    return S.with_product(movement_rows(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return S.repeated_ids(movement_rows(spark, root))


def check_domain(spark: SparkSession, root: str) -> DataFrame:
    return S.domain_violations(movement_rows(spark, root))


def distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    return S.first_pairs(inventory_model(spark, root).wh_prov_spellings)


# -- dimensions, facts and rejects ------------------------------------------

def dim_province(spark: SparkSession, root: str) -> DataFrame:
    return inventory_model(spark, root).dim_province()


def dim_warehouse(spark: SparkSession, root: str) -> DataFrame:
    return inventory_model(spark, root, strict="warehouse_province").dim_warehouse()


def dim_category(spark: SparkSession, root: str) -> DataFrame:
    return inventory_model(spark, root).dim_category()


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    return inventory_model(spark, root, strict="product_flag").dim_product()


def dim_state(spark: SparkSession, root: str) -> DataFrame:
    return inventory_model(spark, root).dim_state()


def fact_movement(spark: SparkSession, root: str) -> DataFrame:
    return inventory_model(spark, root).facts()


def fact_rejects(spark: SparkSession, root: str) -> DataFrame:
    return inventory_model(spark, root).rejects()


def reject_reasons_summary(spark: SparkSession, root: str) -> DataFrame:
    rejects = inventory_model(spark, root).rejects()
    return rejects.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def dimension_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return inventory_model(spark, root).conflicts


def assign_surrogate_keys(spark: SparkSession, root: str, boundary: dt.datetime = dt.datetime(2024, 1, 1)) -> DataFrame:
    """Warehouse names numbered by first appearance, stored members first.

    Members seen in rows received before ``boundary`` are numbered first and
    treated as stored; members first seen later continue the sequence.
    """
    staged = inventory_model(spark, root).staged
    spellings = (
        staged.where(non_blank("wh"))
        .groupBy("wh")
        .agg(F.min("order_key").alias("first_seen"), F.min("received_at").alias("first_received"))
    )
    members = spellings.groupBy(name_key("wh").alias("key")).agg(
        F.min_by("wh", "first_seen").alias("name"),
        F.min("first_seen").alias("first_seen"),
        F.min("first_received").alias("first_received"),
    )
    early = members.where(F.col("first_received") < as_timestamp(boundary))
    stored = _assign_keys(early, None)
    everyone = _assign_keys(members, stored.select("key", "surrogate_key"))
    return everyone.select("surrogate_key", "name")


# -- derived measures ---------------------------------------------------------

def derive_month(spark: SparkSession, root: str) -> DataFrame:
    facts, _ = _facts(spark, root)
    return facts.select("movement_id", month_start("moved_at").alias("month"))


def derive_total_cost(spark: SparkSession, root: str) -> DataFrame:
    facts, _ = _facts(spark, root)
    return facts.select("movement_id", total_cost().alias("total_cost"))


def derive_months_to_expiry(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    facts, _ = _facts(spark, root)
    return facts.select("movement_id", months_to_expiry("expires_at", as_of).alias("months"))


# -- filters ------------------------------------------------------------------

def filter_not_null(spark: SparkSession, root: str) -> DataFrame:
    facts, _ = _facts(spark, root)
    return R.filter_not_null(facts).select(*FACT_COLUMNS)


def filter_date_range(spark: SparkSession, root: str, start=PERIOD[0], end=PERIOD[1]) -> DataFrame:
    facts, _ = _facts(spark, root)
    return R.filter_date_range(facts, start, end).select(*FACT_COLUMNS)


def filter_expiry_horizon(spark: SparkSession, root: str, as_of=AS_OF, days: int = 90) -> DataFrame:
    facts, model = _facts(spark, root)
    return R.filter_expiry_horizon(facts, model, as_of, days).select(*FACT_COLUMNS)


def filter_trailing_month(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    facts, _ = _facts(spark, root)
    return R.filter_trailing_month(facts, as_of).select(*FACT_COLUMNS)


def expiry_order_violations(spark: SparkSession, root: str) -> DataFrame:
    facts, _ = _facts(spark, root)
    return facts.where(F.col("expires_at") < F.col("moved_at")).select("movement_id", "moved_at", "expires_at")


# -- joins --------------------------------------------------------------------

def join_key_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows with their warehouse key; rows without a member drop out."""
    model = inventory_model(spark, root)
    wh = model.spellings.where(F.col("dim") == "warehouse").select(
        F.col("spelling").alias("wh"), F.col("member_id").alias("warehouse_id")
    )
    names = model.warehouses.select("warehouse_id", F.col("name").alias("warehouse_name"))
    lookup = wh.join(names, "warehouse_id")
    return model.staged.join(broadcast_if_small(lookup, model.spelling_counts.get("warehouse", 0)), "wh").select(
        "source_file", "line_no", "warehouse_id", "warehouse_name"
    )


def join_partial_key(spark: SparkSession, root: str) -> DataFrame:
    """Products looked up by name only: one row per member sharing the name."""
    model = inventory_model(spark, root)
    spellings = model.product_spellings.where(non_blank("prod")).select("prod").distinct()
    members = model.products.select("key", F.col("name").alias("product_name"), "category")
    lookup = spellings.join(members, name_key("prod") == F.col("key")).select(
        "prod", "product_name", F.col("category").alias("member_category")
    )
    rows = model.staged.select("source_file", "line_no", "prod")
    return rows.join(broadcast_if_small(freeze(lookup)), "prod").select(
        "source_file", "line_no", "product_name", F.col("member_category").alias("category")
    )


def join_optional_lookup(spark: SparkSession, root: str) -> DataFrame:
    facts, model = _facts(spark, root)
    names = model.states.select("state_id", F.col("name").alias("state"))
    return facts.join(model.small(names, "state"), "state_id", "left").select("movement_id", "state")


def join_snowflake(spark: SparkSession, root: str) -> DataFrame:
    facts, model = _facts(spark, root)
    return resolve_names(facts, model).select("movement_id", "warehouse", "province", "product", "category")


# -- reports ------------------------------------------------------------------

def report_movements(spark: SparkSession, root: str) -> DataFrame:
    facts, model = _facts(spark, root)
    return R.report_movements(facts, model)


def report_category_period(spark: SparkSession, root: str, start=PERIOD[0], end=PERIOD[1]) -> DataFrame:
    facts, model = _facts(spark, root)
    return R.report_category_period(facts, model, start, end)


def report_category_totals(spark: SparkSession, root: str) -> DataFrame:
    facts, model = _facts(spark, root)
    return R.report_category_totals(facts, model)


def sort_by_measure(spark: SparkSession, root: str) -> DataFrame:
    return R.sort_by_measure(report_category_totals(spark, root))


def report_expiring(spark: SparkSession, root: str, as_of=AS_OF, days: int = 90) -> DataFrame:
    facts, model = _facts(spark, root)
    return R.report_expiring(facts, model, as_of, days)


def report_expiry_detail(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    facts, model = _facts(spark, root)
    return R.report_expiry_detail(facts, model, as_of)


def report_load_summary(spark: SparkSession, root: str) -> DataFrame:
    facts, model = _facts(spark, root)
    return R.report_load_summary(facts, model)


def agg_count_sum(spark: SparkSession, root: str) -> DataFrame:
    facts, model = _facts(spark, root)
    return R.agg_count_sum(facts, model)


def agg_avg_min(spark: SparkSession, root: str) -> DataFrame:
    facts, model = _facts(spark, root)
    return R.agg_avg_min(facts, model)


def agg_by_month(spark: SparkSession, root: str) -> DataFrame:
    facts, _ = _facts(spark, root)
    return R.agg_by_month(facts)


def province_category_totals(spark: SparkSession, root: str, start=PERIOD[0], end=PERIOD[1]) -> DataFrame:
    facts, model = _facts(spark, root)
    return R.province_category_totals(facts, model, start, end)


def state_totals(spark: SparkSession, root: str) -> DataFrame:
    facts, model = _facts(spark, root)
    return R.state_totals(facts, model)


def category_month_totals(spark: SparkSession, root: str) -> DataFrame:
    facts, model = _facts(spark, root)
    return R.category_month_totals(facts, model)


def check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    """Corrections naming a movement id that has no fact."""
    facts, _ = _facts(spark, root)
    corrections = read_table(spark, root, "movement_corrections")
    missing = checks.check_foreign_key(corrections, facts, "movement_id", "movement_id")
    return missing.select("correction_id", "movement_id")


# -- jobs that write tables ------------------------------------------------------

def warehouse_build(spark: SparkSession, root: str) -> DataFrame:
    """Build the whole warehouse in place of an earlier one; return the written fact with names."""
    rows = movement_rows(spark, root)
    store = TableSet(spark, f"{checkpoint_root(spark)}/warehouse")
    build(store, rows)
    return named_movements(store)


def staging_purge(spark: SparkSession, root: str) -> DataFrame:
    return L.build_and_purge(spark, movement_rows(spark, root), work_path(spark, "warehouse"))


def fact_layout(spark: SparkSession, root: str) -> DataFrame:
    return L.write_fact_layout(inventory_model(spark, root).facts(), work_path(spark, "fact_layout"))


def view_publish(spark: SparkSession, root: str, name: str = "movements_view") -> DataFrame:
    """Publish the movement report under a name and read it back by that name."""
    publish_view(report_movements(spark, root), name)
    return spark.table(name)


def _early_facts(spark: SparkSession, root: str, boundary: dt.datetime) -> tuple[VersionedTable, DataFrame]:
    """A stored fact of the rows received before ``boundary``, and all valid rows."""
    valid = inventory_model(spark, root).valid_rows()
    table = VersionedTable(spark, work_path(spark, "fact_movement"))
    early = first_per_key(valid.where(F.col("received_at") < as_timestamp(boundary)), ["movement_id"], "order_key")
    table.write(early.select(*FACT_COLUMNS))
    return table, valid


def insert_if_absent(spark: SparkSession, root: str, boundary: dt.datetime = dt.datetime(2024, 1, 1)) -> DataFrame:
    """Facts of early rows, then later rows inserted first-wins by id."""
    table, valid = _early_facts(spark, root, boundary)
    late = valid.where(F.col("received_at") >= as_timestamp(boundary))
    table.append(absent_rows(table.read(), late, ["movement_id"], "order_key").select(*FACT_COLUMNS))
    return table.read()


def insert_validated(spark: SparkSession, root: str, boundary: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    """Append the facts of later rows only when none expires before it moved; else write those that do to a table."""
    table, _ = _early_facts(spark, root, boundary)
    facts, _ = _facts(spark, root)
    batch = facts.select(*FACT_COLUMNS).join(table.read().select("movement_id"), "movement_id", "left_anti")
    L.append_checked(table, batch, L.expiry_violations(batch), VersionedTable(spark, f"{table.path}_refused"))
    return table.read()


def update_with_recost(spark: SparkSession, root: str) -> DataFrame:
    """Apply corrections in request order, recosting after each, to a stored fact of its own."""
    facts, model = _facts(spark, root)
    table = VersionedTable(spark, work_path(spark, "fact_movement"))
    table.write(facts.select(*FACT_COLUMNS))
    correct_fact(table, VersionedTable(spark, f"{table.path}_refused"), read_table(spark, root, "movement_corrections"), model.states)
    names = model.states.select("state_id", F.col("name").alias("state"))
    return (
        table.read()
        .join(model.small(names, "state"), "state_id", "left")
        .select("movement_id", "state", "quantity", "storage_cost", "applied")
    )


def monthly_summary_refresh(spark: SparkSession, root: str, as_of=dt.date(2024, 6, 15)) -> DataFrame:
    facts, _ = _facts(spark, root)
    stored = read_table(spark, root, "stored_months")
    table = VersionedTable(spark, work_path(spark, "monthly_summary"), MONTHLY_SUMMARY_DDL)
    table.write(summary.refresh(facts, stored, as_of))
    return table.read()


def monthly_summary_recompute(spark: SparkSession, root: str, as_of=dt.date(2024, 6, 15)) -> DataFrame:
    facts, _ = _facts(spark, root)
    stored = read_table(spark, root, "stored_months")
    table = VersionedTable(spark, work_path(spark, "monthly_summary"), MONTHLY_SUMMARY_DDL)
    table.write(summary.recompute(facts, stored, as_of))
    return table.read()


# -- geography -------------------------------------------------------------------

def geo_rows(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return read_table(spark, root, "geo_rows")


def geo_departments(spark: SparkSession, root: str) -> DataFrame:
    return G.departments(geo_rows(spark, root))


def geo_municipalities(spark: SparkSession, root: str) -> DataFrame:
    return G.municipalities(geo_rows(spark, root))


def union_table_counts(spark: SparkSession, root: str) -> DataFrame:
    rows = geo_rows(spark, root)
    return G.table_counts(G.departments(rows), G.municipalities(rows))


def limit_preview(spark: SparkSession, root: str) -> DataFrame:
    return G.preview(G.municipalities(geo_rows(spark, root)))


def project_rename(spark: SparkSession, root: str) -> DataFrame:
    return G.renamed(geo_rows(spark, root))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return G.null_required(geo_rows(spark, root))


def department_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return G.name_variants(geo_rows(spark, root))


def department_municipality_counts(spark: SparkSession, root: str) -> DataFrame:
    return G.municipality_counts(geo_rows(spark, root))


def geography_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the geography catalogue in place of an earlier one; return the written municipalities."""
    rows = geo_rows(spark, root)
    store = TableSet(spark, f"{checkpoint_root(spark)}/geography")
    L.load_geography(store, rows)
    return store.read("municipalities")


def nearest_municipality(spark: SparkSession, root: str) -> DataFrame:
    return nearest_places(geo_municipalities(spark, root))


def table_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Write departments from odd lines, then rebuild the table from all rows."""
    rows = geo_rows(spark, root)
    path = work_path(spark, "departments")
    rebuild(spark, G.departments(rows.where(F.col("line_no") % 2 == 1)), path, DEPARTMENT_DDL)
    return rebuild(spark, G.departments(rows), path, DEPARTMENT_DDL)


def table_append(spark: SparkSession, root: str, split_line: int = 1000) -> DataFrame:
    """Municipalities of early lines, then the rest appended only if all checks pass."""
    rows = geo_rows(spark, root)
    table = VersionedTable(spark, work_path(spark, "municipalities"), MUNICIPALITY_DDL)
    table.write(G.municipality_rows(rows.where(F.col("line_no") < split_line)))
    batch = G.municipality_rows(rows.where(F.col("line_no") >= split_line))
    combined = table.read().unionByName(batch)
    nulls = checks.check_not_null(batch, ["municipality_id", "department_id", "name"], ["municipality_id"])
    repeated = G.repeated_municipalities(combined.withColumnRenamed("name", "municipality_name"))
    orphans = G.missing_departments(batch, G.departments(rows))
    violations = nulls.select("municipality_id").unionByName(repeated.select("municipality_id").withColumn(
        "municipality_id", F.col("municipality_id").cast("string"))).unionByName(orphans.select("municipality_id"))
    L.append_checked(table, batch, violations)
    return table.read()


def sql_routines(spark: SparkSession, root: str) -> DataFrame:
    """Register the routines, then call the period report from SQL, costliest first."""
    register_routines(spark, report_movements(spark, root))
    return spark.sql(
        "SELECT * FROM category_period(DATE'2024-01-01', DATE'2024-12-31') ORDER BY total_cost DESC, category"
    )


# -- analyses ------------------------------------------------------------------------

def movement_cube(spark: SparkSession, root: str) -> DataFrame:
    facts, model = _facts(spark, root)
    return analysis.movement_cube(facts, model)


def product_abc_classes(spark: SparkSession, root: str) -> DataFrame:
    facts, model = _facts(spark, root)
    return analysis.product_classes(facts, model)


def ignored_resends(spark: SparkSession, root: str) -> DataFrame:
    return analysis.ignored_resends(inventory_model(spark, root))


def monthly_summary_audit(spark: SparkSession, root: str) -> DataFrame:
    facts, _ = _facts(spark, root)
    return summary.audit(facts, read_table(spark, root, "stored_months"))


def movements_exact_product(spark: SparkSession, root: str) -> DataFrame:
    model = inventory_model(spark, root)
    return resolve_names(model.facts_by_own_category(), model)


def stock_by_lot(spark: SparkSession, root: str) -> DataFrame:
    facts, model = _facts(spark, root)
    return analysis.stock_by_lot(facts, model)


def month_completeness(spark: SparkSession, root: str) -> DataFrame:
    return deliveries.month_completeness(inventory_model(spark, root))


def resent_files(spark: SparkSession, root: str) -> DataFrame:
    return deliveries.resent_files(inventory_model(spark, root).staged)


def staging_profile(spark: SparkSession, root: str) -> DataFrame:
    tables = {"movement_rows": (movement_rows(spark, root), MOVEMENT_COLUMNS), "geo_rows": (geo_rows(spark, root), GEOGRAPHY_COLUMNS)}
    profiles = [deliveries.text_profile(rows, columns, name) for name, (rows, columns) in tables.items()]
    return profiles[0].unionByName(profiles[1])


# -- upkeep of a stored warehouse ------------------------------------------------------

def _built(spark: SparkSession, root: str) -> TableSet:
    """The warehouse of a folder's staged movements, written anew."""
    store = TableSet(spark, work_path(spark, "warehouse"))
    store_model(store, inventory_model(spark, root, strict="all"))
    return store


def withdraw_files(
    spark: SparkSession, root: str, start: dt.datetime = dt.datetime(2024, 3, 1), end: dt.datetime = dt.datetime(2024, 4, 1)
) -> DataFrame:
    """Movements of the warehouse after withdrawing the files received from ``start`` until before ``end``."""
    store = _built(spark, root)
    rows = movement_rows(spark, root)
    received = F.col("received_at")
    withdraw(store, rows, rows.where((received >= as_timestamp(start)) & (received < as_timestamp(end))))
    return named_movements(store)


def merge_twin_members(spark: SparkSession, root: str) -> DataFrame:
    """Movements of the warehouse after merging members that differ only in outer white space."""
    store = _built(spark, root)
    merge_twins(store)
    return named_movements(store)


def restate_after_corrections(spark: SparkSession, root: str) -> DataFrame:
    """The monthly summary after all corrections; writes it with the new fact and the refused corrections."""
    facts, model = _facts(spark, root)
    store = TableSet(spark, work_path(spark, "corrected"))
    updated, refused = apply_corrections(facts.select(*FACT_COLUMNS), read_table(spark, root, "movement_corrections"), model.states)
    stored = read_table(spark, root, "stored_months")
    store.write({
        "fact_movement": updated, "refused_corrections": refused, "monthly_summary": lambda written: summary.restate(written("fact_movement"), stored),
    })
    return store.read("monthly_summary")


def movement_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every movement under all corrections, written as a table of its own."""
    facts, model = _facts(spark, root)
    table = VersionedTable(spark, work_path(spark, "movement_history"))
    names = model.states.select("state_id", F.col("name").alias("state"))
    versions = movement_versions(facts, read_table(spark, root, "movement_corrections"), model.states)
    table.write(versions.join(model.small(names, "state"), "state_id", "left").select(
        "movement_id", "version", "correction_id", "valid_from", "valid_to", "state", "quantity", "storage_cost"
    ))
    return table.read()


def publish_changes(
    spark: SparkSession,
    root: str,
    published: dt.datetime = dt.datetime(2025, 7, 1),
    withdrawn: tuple[dt.datetime, dt.datetime] = (dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1)),
) -> DataFrame:
    """What changed in the movements since the publication of what had arrived before ``published``.

    Files received from the first to before the second ``withdrawn`` time have been taken back since.
    """
    rows, received = movement_rows(spark, root), F.col("received_at")
    start, end = map(as_timestamp, withdrawn)
    stands = []
    for stand in (rows.where(received < as_timestamp(published)), rows.where((received < start) | (received >= end))):
        store = TableSet(spark, work_path(spark, "warehouse"))
        build(store, stand)
        stands.append(named_movements(store))
    return changed_rows(*stands, "movement_id")
