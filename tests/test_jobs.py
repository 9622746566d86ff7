"""Named jobs over a small folder of staged tables, with results worked out by hand. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerline import catalog as C
from ledgerline.operators.checks import IntegrityError
from ledgerline.schemas import GEOGRAPHY_STAGING_DDL, MONTHLY_SUMMARY_DDL, MOVEMENT_STAGING_DDL

GEO = [
    ("g1.csv", 2, "05", "Antioquia", "05001", "Medellín", "Municipio", "-75,5", "6,2"),
    ("g1.csv", 3, "05", "ANTIOQUIA", "05002", "Abejorral", "", None, ""),
    ("g2.csv", 2, "88", "San Andrés", "88001", "San Andrés; isla", "Isla", "-81,7", "12,5"),
]
MOVEMENTS = [
    ("a.csv", 2, dt.datetime(2023, 5, 1), "1", "2024-03-01 08:00:00", "Sur", "Lima", "Clavo", "Metal", "false", "Nuevo", "2", "1.50", None),
    ("a.csv", 3, dt.datetime(2023, 5, 1), "2", "2023-04-30", "Norte", "Lima", "Leche", "Comida", "true", None, "1", "4", "2023-06-01"),
    ("b.csv", 2, dt.datetime(2025, 2, 1), "1", "2025-01-31", "Sur", "Lima", "Clavo", "Metal", "false", "Usado", "9", "9", None),
    ("b.csv", 3, dt.datetime(2025, 2, 1), "3", "2024-06-01", "Este", "Cusco", "Leche", "Comida", "true", "NUEVO", "3", "2", "2025-07-01"),
    ("b.csv", 4, dt.datetime(2025, 2, 1), "x", "2024-06-01", "sur", "Lima", "Leche", "Comida", "true", "Nuevo", "3", "2", None),
]
DATE = dt.date


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return staged(spark, str(tmp_path_factory.mktemp("staged")), GEO, MOVEMENTS)


def staged(spark, root, geo, movements):
    tables = {
        "geo_rows": (geo, GEOGRAPHY_STAGING_DDL),
        "movement_rows": (movements, MOVEMENT_STAGING_DDL),
        "stored_months": ([(DATE(2024, 6, 1), 5, Decimal("7.00"))], MONTHLY_SUMMARY_DDL),
        "movement_corrections": (
            [(1, 3, dt.datetime(2026, 1, 1), " usado", None, None), (2, 3, dt.datetime(2026, 1, 1), None, Decimal("9999999999.00"), None), (3, 8, dt.datetime(2026, 1, 1), None, None, None)],
            "correction_id bigint, movement_id bigint, requested_at timestamp_ntz, set_state string, set_quantity decimal(12,2), set_storage_cost decimal(12,2)",
        ),
    }
    for name, (rows, kind) in tables.items():
        spark.createDataFrame(rows, kind).coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")
    return root


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_geography(spark, folder):
    departments = [("05", "Antioquia"), ("88", "San Andrés")]
    towns = [(r[4], r[2], r[5], *r[6:]) for r in GEO]
    assert rows(C.geo_departments(spark, folder)) == rows(C.table_rebuild(spark, folder)) == departments
    assert rows(C.geo_municipalities(spark, folder)) == rows(C.table_append(spark, folder, split_line=3)) == rows(C.geography_load(spark, folder)) == towns
    assert [r[0] for r in C.limit_preview(spark, folder).collect()] == ["05001", "05002", "88001"]
    assert rows(C.union_table_counts(spark, folder)) == [("departments", 2), ("municipalities", 3)]
    assert rows(C.project_rename(spark, folder))[2] == ("88001", "San Andrés; isla", "88", "geo")
    assert rows(C.department_name_variants(spark, folder)) == [("05", 2, "Antioquia")]
    assert rows(C.department_municipality_counts(spark, folder)) == [("05", "Antioquia", 2), ("88", "San Andrés", 1)]
    assert rows(C.check_not_null(spark, folder)) == []


def test_geography_load_refuses_bad_rows(spark, scratch):
    repeated = ("g2.csv", 9, "88", "San Andrés", "88001 ", "Otra", None, None, None)
    unnamed = ("g2.csv", 9, "88", "San Andrés", "88009", None, None, None, None)
    for i, (bad, message) in enumerate([(repeated, "repeated"), (unnamed, "missing required")]):
        root = staged(spark, f"{scratch}/{i}", [*GEO, bad], MOVEMENTS)
        with pytest.raises(IntegrityError, match=message):
            C.geography_load(spark, root)
        # The bad row refuses the whole batch, so the table keeps the rows before it.
        assert len(rows(C.table_append(spark, root, split_line=9))) == 3
    assert rows(C.check_not_null(spark, root)) == [("g2.csv", 9, "municipality_name")]


def test_warehouse_jobs(spark, folder):
    movements = [(1, "Sur", "Clavo", "Nuevo"), (2, "Norte", "Leche", None), (3, "Este", "Leche", "Nuevo")]
    short = lambda df: rows(df.select("movement_id", "warehouse", "product", "state"))
    for job in (C.warehouse_build, C.warehouse_build, C.view_publish, C.report_movements):
        assert short(job(spark, folder)) == movements
    counts = dict(C.staging_purge(spark, folder).collect())
    assert counts == {"staging": 0, "fact_movement": 3, "dim_province": 2, "dim_warehouse": 3, "dim_category": 2, "dim_product": 2, "dim_state": 2}
    assert rows(C.assign_surrogate_keys(spark, folder)) == [(1, "Sur"), (2, "Norte"), (3, "Este")]
    assert rows(C.sql_routines(spark, folder)) == [("Comida", 1, Decimal("3.00"), Decimal("6.00")), ("Metal", 1, Decimal("2.00"), Decimal("3.00"))]
    assert sorted((r.movement_id, r.month) for r in C.fact_layout(spark, folder).collect()) == [(1, DATE(2024, 3, 1)), (2, DATE(2023, 4, 1)), (3, DATE(2024, 6, 1))]


def test_inserts_and_corrections(spark, folder):
    # Movement 1 keeps its first version; movement 3 is new.
    for job in (C.insert_if_absent, C.insert_validated):
        assert sorted((r.movement_id, r.quantity) for r in job(spark, folder).collect()) == [(1, Decimal("2.00")), (2, Decimal("1.00")), (3, Decimal("3.00"))]
    # 3 x 2.00 is 6.00; the second correction would not fit and is refused.
    corrected = {r.movement_id: (r.state, r.storage_cost, r.applied) for r in C.update_with_recost(spark, folder).collect()}
    assert corrected == {1: ("Nuevo", Decimal("1.50"), 0), 2: (None, Decimal("4.00"), 0), 3: ("Usado", Decimal("6.00"), 1)}
    assert rows(C.restate_after_corrections(spark, folder)) == [(DATE(2024, 6, 1), 1, Decimal("18.00"), True)]


def test_movement_history(spark, folder):
    # The second correction of movement 3 is refused, so it makes no version.
    asked = dt.datetime(2026, 1, 1)
    amounts = lambda quantity, cost: (Decimal(quantity), Decimal(cost))
    assert rows(C.movement_history(spark, folder)) == [
        (1, 0, None, None, None, "Nuevo", *amounts("2.00", "1.50")),
        (2, 0, None, None, None, None, *amounts("1.00", "4.00")),
        (3, 0, None, None, asked, "Nuevo", *amounts("3.00", "2.00")),
        (3, 1, 1, asked, None, "Usado", *amounts("3.00", "6.00")),
    ]


def test_monthly_summary(spark, folder):
    stored = (DATE(2024, 6, 1), 5, Decimal("7.00"))
    assert rows(C.monthly_summary_refresh(spark, folder, as_of=DATE(2024, 4, 1))) == [(DATE(2024, 3, 1), 1, Decimal("3.00")), stored]
    assert rows(C.monthly_summary_recompute(spark, folder, as_of=DATE(2024, 6, 15))) == [(DATE(2024, 6, 1), 1, Decimal("6.00"))]


def test_reports_read_the_stored_months_they_need(spark, scratch):
    root = staged(spark, scratch, GEO, MOVEMENTS)
    report = C.report_category_period(spark, root)
    plan = report._jdf.queryExecution().executedPlan().toString()
    filters = next(line for line in plan.splitlines() if "PartitionFilters" in line and "month" in line)
    assert "2024-01-01" in filters and "2024-12-01" in filters
    assert [r.category for r in report.collect()] == ["Comida", "Metal"]
    late = ("c.csv", 2, dt.datetime(2025, 3, 1), "7", "2024-07-01", "Sur", "Lima", "Tubo", "Riego", "false", None, "5", "5", None)
    spark.createDataFrame([late], MOVEMENT_STAGING_DDL).write.mode("append").parquet(f"{root}/movement_rows.parquet")
    assert [r.category for r in C.report_category_period(spark, root).collect()] == ["Riego", "Comida", "Metal"]
