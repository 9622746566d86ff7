"""The incremental ingest gives one result however files are batched and wherever it stops."""

import datetime as dt

import pytest

from ledgerline.operators.lineage import freeze
from ledgerline.schemas import MOVEMENT_STAGING_DDL
from ledgerline.streaming import ingest
from ledgerline.streaming.ingest import LISTING_SETTING, TABLES, IngestStore, ingest_batch, run_ingest


def line(file, no, movement, warehouse, province, product, category, flag="true", quantity="2", cost="3", expires=None):
    arrived = dt.datetime(2024, 1, file)
    return (f"f{file}", no, arrived, movement, "2024-01-01 10:00:00", warehouse, province, product, category, flag, "sold", quantity, cost, expires)


# Rows made up for the test.
FILES = {
    1: [
        line(1, 2, "1", "North", "A", "Nail", "Iron"),
        line(1, 3, "2", "South", None, "Nail", "Iron"),  # waits for South
        line(1, 4, "3", "North", "A", "Glue", None),  # waits for Glue
        line(1, 5, "4", " ", "A", "Nail", "Iron"),
    ],
    2: [
        line(2, 2, "2", "North", "A", "Nail", "Iron", quantity="9"),  # loads before the row that waits
        line(2, 3, "5", "North", "B", "Nail", "Iron"),  # second province
        line(2, 4, "6", "north", "a", "NAIL", "iron", flag="no"),  # second flag
        line(2, 5, "7", "North", "A", "Nail", "Iron", expires="2023-01-01 00:00:00"),
    ],
    3: [
        line(3, 2, "8", "South", "B", "Glue", "Paint", quantity="9000000", cost="900000"),
        line(3, 3, "3", "North", "A", "Nail", "Iron", quantity="7"),  # as early as the row that waited, but later in order
        line(3, 4, "1", "North", "A", "Nail", "Iron"),
    ],
}
EXPECTED = {1: ("North", "A", "Nail", 2), 2: ("North", "A", "Nail", 9), 3: ("North", "A", "Glue", 2), 8: ("South", "B", "Glue", 9000000)}


class Stopped(RuntimeError):
    pass


class StoppingStore(IngestStore):
    """Stops after the write of one table."""

    stop_after = ""

    def put(self, name, batch_id, rows):
        part = super().put(name, batch_id, rows)
        if name == self.stop_after:
            raise Stopped(name)
        return part


def frame(spark, *files):
    return spark.createDataFrame([r for f in files for r in FILES[f]], MOVEMENT_STAGING_DDL)


def check(store):
    rows = store.movements().collect()
    assert {r.movement_id: (r.warehouse, r.province, r["product"], int(r.quantity)) for r in rows} == EXPECTED
    assert len(rows) == len(EXPECTED)
    totals = {r.category: (r.movements, int(r.total_cost)) for r in store.totals().collect()}
    assert totals == {"Iron": (2, 6 + 27), "Paint": (2, 6 + 9000000 * 900000)}
    reasons = sorted((r.raw_movement_id, r.reason) for r in store.read("set_aside").collect())
    assert reasons == [
        ("1", "duplicate"), ("2", "duplicate"), ("3", "duplicate"), ("4", "no_warehouse"),
        ("5", "conflict"), ("6", "conflict"), ("7", "expiry_before_movement"),
    ]
    assert store.waiting().count() == 0


@pytest.mark.parametrize("batches", [[(1,), (2,), (3,)], [(1, 2, 3)], [(1,), (2, 3)]])
def test_batching_does_not_change_the_result(spark, scratch, batches):
    store = IngestStore(spark, f"{scratch}/store")
    for k, files in enumerate(batches):
        ingest_batch(frame(spark, *files), k, store)
    check(store)


def test_a_stop_after_any_write_loses_and_repeats_nothing(spark, scratch):
    store = StoppingStore(spark, f"{scratch}/store")
    ingest_batch(frame(spark, 1), 0, store)
    for store.stop_after in TABLES:
        with pytest.raises(Stopped):
            ingest_batch(frame(spark, 2, 3), 1, store)
    store.stop_after = ""
    ingest_batch(frame(spark, 2, 3), 1, store)
    check(store)


def test_a_batch_reads_only_ids_that_it_can_meet(spark, scratch):
    store = IngestStore(spark, f"{scratch}/store")
    ingest_batch(frame(spark, 1), 0, store)
    far = line(2, 2, str(5 << 20), "North", "A", "Nail", "Iron")
    ingest_batch(spark.createDataFrame([far], MOVEMENT_STAGING_DDL), 1, store)
    ids = lambda *values: spark.createDataFrame([(v,) for v in values], "movement_id long")
    assert [r[0] for r in store.known_ids(ids(5 << 20, (5 << 20) + 9), 2).collect()] == [5 << 20]
    assert sorted(r[0] for r in store.known_ids(ids(2, (5 << 20) + 9), 2).collect()) == [1, 5 << 20]
    assert store.known_ids(ids(9 << 20), 2).count() == 0


def test_members_are_looked_up_without_reading_the_rows_again(spark, scratch, monkeypatch):
    frozen = []
    monkeypatch.setattr(ingest, "freeze", lambda df: frozen.append(df) or freeze(df))
    frame(spark, 1).write.parquet(f"{scratch}/rows")
    ingest_batch(spark.read.parquet(f"{scratch}/rows"), 0, IngestStore(spark, f"{scratch}/store"))
    judged = next(df for df in frozen if "reason" in df.columns)
    leaves = judged._jdf.queryExecution().optimizedPlan().collectLeaves().mkString("\n")
    assert leaves.count("Relation [") == 1


def test_files_are_listed_in_few_tasks(spark, scratch):
    frame(spark, 1, 2, 3).write.partitionBy("source_file").parquet(f"{scratch}/landing")
    before, during = spark.conf.get(LISTING_SETTING), []
    store = run_ingest(
        spark, f"{scratch}/landing", f"{scratch}/store", f"{scratch}/progress", on_batch=lambda _: during.append(int(spark.conf.get(LISTING_SETTING)))
    )
    check(store)
    assert during and max(during) <= 32
    assert spark.conf.get(LISTING_SETTING) == before
