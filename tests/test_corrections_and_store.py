"""The corrections fold against a plain Python replay, and versioned writes."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.text import name_key
from ledgerline.plans.corrections import apply_corrections, movement_versions
from ledgerline.plans.loads import append_checked, expiry_violations
from ledgerline.plans import summary
from ledgerline.sources.store import TableSet, VersionedTable

FACT_DDL = "movement_id bigint, state_id int, quantity decimal(12,2), storage_cost decimal(12,2)"
CORRECTION_DDL = (
    "correction_id bigint, movement_id bigint, requested_at timestamp_ntz, set_state string, "
    "set_quantity decimal(12,2), set_storage_cost decimal(12,2)"
)

# Made-up facts and corrections; movement 9 is unknown, movement 3 gets enough
# recosting to overflow, and two requests for movement 1 share a time.
FACTS = [(1, 1, Decimal("4.00"), Decimal("1.25")), (2, None, None, Decimal("3.00")), (3, 2, Decimal("1000.00"), Decimal("1000.00"))]
T = dt.datetime(2026, 1, 1)
CORRECTIONS = [
    (1, 1, T, "vendido", None, None),
    (2, 1, T, None, None, None),
    (3, 2, T + dt.timedelta(hours=1), " NO SUCH ", Decimal("2.00"), None),
    (4, 9, T, "Recibido", Decimal("1.00"), None),
    (5, 3, T, None, None, None),
    (6, 3, T + dt.timedelta(hours=2), None, None, None),
    (7, 3, T + dt.timedelta(hours=3), None, None, None),
    (8, 1, T - dt.timedelta(hours=1), None, Decimal("2.00"), None),
]
STATES = {"recibido": 1, "vendido": 2}


def replay():
    facts = {m: [s, q, c, 0] for m, s, q, c in FACTS}
    for cid, mid, _t, st, sq, sc in sorted(CORRECTIONS, key=lambda r: (r[2], r[0])):
        if mid not in facts:
            continue
        s, q, c, n = facts[mid]
        if st is not None:
            s = STATES.get(st.strip().lower())
        q = sq if sq is not None else q
        c = sc if sc is not None else c
        if q is not None and c is not None:
            c = (q * c).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        if any(v is not None and abs(v) >= Decimal("1e10") for v in (q, c)):
            continue
        facts[mid] = [s, q, c, n + 1]
    return {m: tuple(v) for m, v in facts.items()}


def test_fold_matches_replay(spark):
    facts = spark.createDataFrame(FACTS, FACT_DDL)
    corrections = spark.createDataFrame(CORRECTIONS, CORRECTION_DDL)
    states = spark.createDataFrame([("Recibido", 1), ("Vendido", 2)], "name string, state_id int").withColumn(
        "key", name_key("name")
    )
    updated, refused = apply_corrections(facts, corrections, states)
    got = {r.movement_id: (r.state_id, r.quantity, r.storage_cost, r.applied) for r in updated.collect()}
    assert got == replay()
    # 2 x 1.25 = 2.50, then 2 x 2.50 = 5.00, then 2 x 5.00 = 10.00
    assert got[1] == (2, Decimal("2.00"), Decimal("10.00"), 3)
    assert [r.correction_id for r in refused.collect()] == [7]


def test_versions_of_movements(spark):
    """Each applied correction ends the version before it; refused and unknown ones make none."""
    facts, corrections = spark.createDataFrame(FACTS, FACT_DDL), spark.createDataFrame(CORRECTIONS, CORRECTION_DDL)
    states = spark.createDataFrame(list(STATES.items()), "name string, state_id int").select(name_key("name").alias("key"), "state_id", "name")
    found = {}
    for r in movement_versions(facts, corrections, states).orderBy("movement_id", "version").collect():
        found.setdefault(r.movement_id, []).append(r)
    assert set(found) == {1, 2, 3}
    hour = dt.timedelta(hours=1)
    assert [(r.version, r.correction_id, r.valid_from, r.valid_to) for r in found[1]] == [
        (0, None, None, T - hour), (1, 8, T - hour, T), (2, 1, T, T), (3, 2, T, None),
    ]
    assert [r.storage_cost for r in found[1]] == [Decimal("1.25"), Decimal("2.50"), Decimal("5.00"), Decimal("10.00")]
    assert [r.correction_id for r in found[3]] == [None, 5, 6] and found[3][-1].valid_to is None
    for movement, values in replay().items():
        last = found[movement][-1]
        assert (last.state_id, last.quantity, last.storage_cost, last.version) == values


def test_refused_append_leaves_table(spark, scratch):
    table, refused = VersionedTable(spark, f"{scratch}/facts"), VersionedTable(spark, f"{scratch}/refused")
    base = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1))], "movement_id bigint, moved_at timestamp_ntz, expires_at timestamp_ntz"
    )
    table.write(base)
    bad = spark.createDataFrame(
        [(2, dt.datetime(2024, 3, 1), dt.datetime(2024, 2, 1)), (3, dt.datetime(2024, 3, 1), None)],
        "movement_id bigint, moved_at timestamp_ntz, expires_at timestamp_ntz",
    )
    assert not append_checked(table, bad, expiry_violations(bad), refused)
    assert [r.movement_id for r in table.read().collect()] == [1]
    good = bad.where(F.col("movement_id") == 3)
    assert append_checked(table, good, expiry_violations(good), refused)
    assert sorted(r.movement_id for r in table.read().collect()) == [1, 3]
    assert table.versions() == [1, 2]
    assert [r.movement_id for r in refused.read().collect()] == [2]


def test_appends_write_only_new_rows(spark, scratch):
    table = VersionedTable(spark, scratch, "x int")
    rows = lambda *values: spark.createDataFrame([(v,) for v in values], "x int")
    for df in (rows(1, 2), rows(3)):
        table.append(df)
    table.append(rows(4, 4))
    assert sorted(r.x for r in table.read().collect()) == [1, 2, 3, 4, 4]
    assert sorted(r.x for r in table.read(2).collect()) == [1, 2, 3]
    assert spark.read.parquet(f"{scratch}/v000003").count() == 2
    table.write(rows(9))
    table.append(rows(10))
    assert sorted(r.x for r in table.read().collect()) == [9, 10]


def test_table_sets_change_together(spark, scratch):
    store = TableSet(spark, scratch)
    one = spark.createDataFrame([(1,)], "x int")
    assert store.write({"a": one, "b": one}) == 1
    with pytest.raises(Exception):
        store.write({"a": one.limit(0), "b": one.selectExpr("raise_error('made-up failure') AS x")})
    assert store.current_version() == 1 and store.read("a").count() == 1 and not store.has("c")
    assert store.write({"a": one.union(one)}) == 3 and store.read("a").count() == 2 and not store.has("b")


def test_restated_months(spark):
    """Touched months get the figures of all their facts; the others stay, nulls included."""
    d, big = dt.datetime, Decimal("9999999999.99")
    facts = spark.createDataFrame(
        [(d(2024, 1, 31, 23), Decimal("2.00"), Decimal("1.11"), 0), (d(2024, 1, 1), None, Decimal("5.00"), 2), (d(2024, 2, 1), big, big, 1), (d(2024, 3, 1), big, big, 0), (d(2024, 4, 1), None, None, 0)],
        "moved_at timestamp_ntz, quantity decimal(12,2), storage_cost decimal(12,2), applied int",
    )
    m = dt.date
    stored = spark.createDataFrame([(m(2024, 1, 1), 7, Decimal("1.00")), (m(2024, 3, 1), None, None), (m(2023, 1, 1), 3, Decimal("0.00"))], "month date, total_mov int, total_cost decimal(16,2)")
    assert sorted(map(tuple, summary.restate(facts, stored).collect())) == [
        (m(2023, 1, 1), 3, Decimal("0.00"), False), (m(2024, 1, 1), 2, Decimal("2.22"), True),
        (m(2024, 2, 1), 1, Decimal("99999999999800000000.00"), True), (m(2024, 3, 1), None, None, False),
    ]


def test_summary_audit(spark):
    facts = spark.createDataFrame(
        [(dt.datetime(2024, n, 5), Decimal("2.00"), Decimal("1.50")) for n in (1, 2, 3, 4)], "moved_at timestamp_ntz, quantity decimal(12,2), storage_cost decimal(12,2)"
    )
    rows = [(dt.date(2024, 1, 1), 1, Decimal("3.00")), (dt.date(2024, 2, 1), 1, Decimal("3.01")), (dt.date(2024, 3, 1), 1, None), (dt.date(2024, 5, 1), 1, Decimal("3.00"))]
    stored = spark.createDataFrame(rows, "month date, total_mov int, total_cost decimal(16,2)")
    found = {r.month.month: (r.status, r.actual_mov, r.actual_cost) for r in summary.audit(facts, stored).collect()}
    three = Decimal("3.00")
    assert found == {1: ("equal", 1, three), 2: ("differs", 1, three), 3: ("differs", 1, three), 4: ("missing", 1, three), 5: ("no_facts", 0, Decimal("0.00"))}


def test_truncate_keeps_columns(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/staging")
    table.write(spark.createDataFrame([("a", 1)], "x string, y int"))
    table.truncate()
    assert table.read().count() == 0
    assert table.read().columns == ["x", "y"]


def test_declared_schema_is_enforced(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/departments", "department_id string, name string")
    table.write(spark.createDataFrame([("x", "05")], "name string, department_id string"))
    assert [tuple(r) for r in table.read().collect()] == [("05", "x")]
    with pytest.raises(Exception):
        table.write(spark.createDataFrame([(1,)], "other int"))


def test_a_table_of_a_set_may_follow_from_one_written_before_it(spark, scratch):
    store = TableSet(spark, f"{scratch}/set")
    store.write({"rows": spark.range(5), "sizes": lambda written: written("rows").groupBy().count()})
    store.write({"rows": spark.range(7), "sizes": lambda written: written("rows").groupBy().count()})
    assert [store.read("sizes", v).first()[0] for v in (1, 2)] == [5, 7]
