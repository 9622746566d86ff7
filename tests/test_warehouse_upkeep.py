"""Withdrawing files from a stored warehouse and merging its twin members. All rows here are made up for the tests."""

import datetime as dt

import pytest

from ledgerline import catalog as C
from ledgerline.plans import inventory_sql as Q
from ledgerline.plans.twins import merge_twins
from ledgerline.plans.warehouse import build, named_movements
from ledgerline.plans.withdrawal import withdraw, withdrawn_files
from ledgerline.schemas import MOVEMENT_STAGING_DDL
from ledgerline.sources.store import TableSet
from tests.compare import assert_same, duck, rows_of, sql_rows

TABLES = ["dim_province", "dim_warehouse", "dim_category", "dim_product", "dim_state", "fact_movement", "fact_rejects"]


def staged(spark, rows):
    """Rows of (file, line, id, warehouse, province, product, category, state), a day apart by file name."""
    full = [
        (f, n, dt.datetime(2024, 1, ord(f) - 96), i, "2024-01-01", w, p, a, c, "false", s, "2", "1.50", None) for f, n, i, w, p, a, c, s in rows
    ]
    return spark.createDataFrame(full, MOVEMENT_STAGING_DDL)


ROWS = [
    ("a", 2, "1", "Sur", "Lima", "Clavo", "Metal", "Nuevo"),
    ("a", 3, "2", "NORTE", "Lima", "clavo", "Varios", None),
    ("a", 4, "3", "Este", "Cusco", "Tubo", "Metal", "Usado"),
    ("b", 2, "2", "Norte", "LIMA", "Clavo", "Metal", "nuevo"),
    ("b", 3, "4", "Norte", "Lima", "Clavo", "Varios", None),
    ("b", 4, "1", "Sur", "Lima", "Clavo", "Metal", "Viejo"),
    ("c", 2, "5", "Este", None, "Tubo", "Metal", None),
    ("c", 3, "6", "Oeste", "Lima", "Tubo", None, None),
]


@pytest.mark.parametrize("gone", [["a"], ["a", "b"]])
def test_withdrawal_equals_build_without_the_files(spark, scratch, gone):
    rows = staged(spark, ROWS)
    store, fresh = TableSet(spark, f"{scratch}/old"), TableSet(spark, f"{scratch}/new")
    build(store, rows)
    first = store.current_version()
    for name in gone:
        version = withdraw(store, rows, spark.createDataFrame([(name,), ("never delivered",)], "source_file string"))
    build(fresh, staged(spark, [r for r in ROWS if r[0] not in gone]))
    assert_same(rows_of(named_movements(store)), rows_of(named_movements(fresh)))
    assert_same(rows_of(store.read("fact_rejects")), rows_of(fresh.read("fact_rejects")))
    for table in TABLES[:5]:
        names = store.read(table).columns[1:]
        assert_same(rows_of(store.read(table).select(*names)), rows_of(fresh.read(table).select(*names)))
        before = {r["name"].lower(): r[0] for r in store.read(table, first).collect() if table != "dim_product"}
        assert all(before[r["name"].lower()] == r[0] for r in store.read(table).collect() if table != "dim_product")
    assert withdraw(store, rows, rows.where(rows.source_file.isin(gone))) == version == store.current_version()
    assert sorted(r[0] for r in withdrawn_files(store).collect()) == gone


def test_a_withdrawn_fact_gives_way_to_the_next_row(spark, scratch):
    rows = staged(spark, ROWS)
    store = TableSet(spark, scratch)
    build(store, rows)
    withdraw(store, rows, rows.where("source_file = 'a'"))
    found = {r.movement_id: (r.warehouse, r.product, r.category, r.state) for r in named_movements(store).collect()}
    # Nothing but the withdrawn file told the province of warehouse Este, so movement 5 is lost with it.
    assert found == {
        1: ("Sur", "Clavo", "Metal", "Viejo"), 2: ("Norte", "Clavo", "Metal", "nuevo"), 4: ("Norte", "Clavo", "Metal", None), 6: ("Oeste", "Tubo", "Metal", None),
    }


def test_twins_merge_level_by_level(spark, scratch):
    rows = staged(spark, [
        ("a", 2, "1", "Sur\t", "Lima\t", "Clavo\n", "\tMetal", "Nuevo"),
        ("a", 3, "2", "SUR", "lima", "clavo", "metal", " nuevo\t"),
        ("a", 4, "3", "sur\t\t", "Cusco", "clavo", "Varios", None),
        ("b", 2, "4", "Este", "Cusco", "Tubo", "Varios", "Usado"),
    ])
    store = TableSet(spark, scratch)
    build(store, rows)
    facts = store.read("fact_movement").count()
    version = merge_twins(store)
    found = {r.movement_id: (r.warehouse, r.province, r.product, r.category, r.state) for r in named_movements(store).collect()}
    assert found == {
        1: ("SUR", "lima", "clavo", "metal", "Nuevo"), 2: ("SUR", "lima", "clavo", "metal", "Nuevo"),
        3: ("sur\t\t", "Cusco", "clavo", "metal", None), 4: ("Este", "Cusco", "Tubo", "Varios", "Usado"),
    }
    assert facts == 4
    listed = {(r.dimension, r["name"], r.kept_name) for r in store.read("merged_members").collect()}
    assert listed == {("province", "Lima\t", "lima"), ("category", "\tMetal", "metal"), ("state", " nuevo\t", "Nuevo"), ("warehouse", "Sur\t", "SUR"), ("product", "Clavo\n", "clavo")}
    assert merge_twins(store) == version


@pytest.mark.parametrize("job, sql", [("withdraw_files", Q.REMAINING_MOVEMENTS_SQL), ("merge_twin_members", Q.MERGED_MEMBERS_SQL), ("publish_changes", Q.CHANGES_SQL)])
def test_jobs_match_sql(spark, data_root, job, sql):
    folder = f"{data_root}/sf0.001"
    assert_same(rows_of(getattr(C, job)(spark, folder)), sql_rows(duck(folder), sql))
