"""Incremental ingest: each arriving staged file is consumed once.

A file stream (``readStream`` with ``trigger(availableNow=True)``) hands
batches of new files to ``foreachBatch``. The result is the same as if files came one by one. Each batch

1. derives its own members and adds those not stored yet: stored
   members keep their keys, new ones continue each dimension's numbering in
   order of first appearance;
2. sets rows aside with a reason (the fact loader's tests, plus ``conflict``
   for a row that would give a warehouse a second province or a
   product-category pair a second flag, and ``expiry_before_movement``);
3. keeps rows whose warehouse or product is no member yet, and tests them again with the next batch;
4. adds one fact for every movement id not stored yet: the row that could load
   at the earliest file, then the first in source order; of the stored ids it
   reads only the folders in which its own can be;
5. adds the batch's facts to the totals per category.

Every batch writes its own part of each table, once: a part that is complete is
never written again. A batch replayed after a stop therefore goes on behind its last complete part. The
stream's checkpoint records which files were consumed, so a restart reads only new files.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.measures import summed_cost
from ledgerline.functions.text import name_key, non_blank
from ledgerline.operators.joins import broadcast_if_small
from ledgerline.operators.lineage import checkpointed, freeze
from ledgerline.operators.ordering import LINE_BITS, dense_number
from ledgerline.plans.inventory import build_members, classify_rows, prepare_staging, spelling_statistics, with_spellings
from ledgerline.schemas import FACT_COLUMNS, FACT_DDL, MOVEMENT_REPORT_COLUMNS, MOVEMENT_STAGING_DDL
from ledgerline.sources.store import _fs

# Where a row came from: the batch, and the source order within it.
ORIGIN_DDL = "first_batch bigint, order_key bigint"
TABLES = {
    "members": "dim string, name string, parent string, perishable boolean, member_id int, first_batch bigint, first_seen bigint",
    "fact_movement": f"{FACT_DDL}, {ORIGIN_DDL}",
    "set_aside": "source_file string, line_no bigint, raw_movement_id string, reason string",
    "waiting": f"{MOVEMENT_STAGING_DDL}, {ORIGIN_DDL}",
    "category_totals": "category string, movements bigint, units decimal(22,2), total_cost decimal(24,2)",
}

# Trimmed names and the flag of a staged row.
NAMES = ["wh", "prov", "prod", "cat", "flag", "st"]

# Spark lists new files in a task for each folder; with thousands of files, starting those tasks takes longer than the listing.
LISTING_TASKS = 32
LISTING_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Facts lie in one folder for each so many movement ids, so a batch need not read the ids of all others.
IDS_PER_FOLDER = 1 << 20
# A batch with ids in more folders than this reads them all.
MOST_FOLDERS = 1000


@dataclass
class IngestStore:
    """Tables kept by the ingest below one root folder, each in one part for every batch."""

    spark: SparkSession
    root: str

    def parts(self, name: str) -> dict[int, str]:
        """The folder of every complete part, by batch."""
        fs, pattern = _fs(self.spark, f"{self.root.rstrip('/')}/{name}/batch-*/try-*/_SUCCESS")
        folders = [status.getPath().getParent() for status in fs.globStatus(pattern) or []]
        return {int(f.getParent().getName().removeprefix("batch-")): f.toString() for f in folders}

    def _read(self, name: str, folders: list[str], ids: set[int] | None = None) -> DataFrame:
        """The rows in some parts; of facts only those in the folders of ``ids``, if given."""
        if name == "fact_movement":
            found = [s.getPath() for f in folders for s in _fs(self.spark, f)[0].globStatus(_fs(self.spark, f"{f}/ids=*")[1])]
            folders = [p.toString() for p in found if ids is None or int(p.getName().removeprefix("ids=")) in ids]
        if not folders:
            return self.spark.createDataFrame([], TABLES[name])
        return self.spark.read.schema(TABLES[name]).parquet(*folders)

    def read(self, name: str, before: int | None = None) -> DataFrame:
        """A table with the parts of all batches, or of those ``before`` one."""
        return self._read(name, [f for b, f in sorted(self.parts(name).items()) if before is None or b < before])

    def put(self, name: str, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write a batch's part of a table unless it is complete, and return it as stored."""
        if batch_id not in self.parts(name):
            schema = self.spark.createDataFrame([], TABLES[name]).schema
            folder = f"{self.root.rstrip('/')}/{name}/batch-{batch_id:09d}/try-{uuid.uuid4().hex}"
            part = rows.select(*schema.names).to(schema)
            if name == "fact_movement":
                part.withColumn("ids", ids_folder()).write.partitionBy("ids").parquet(folder)
            else:
                part.write.parquet(folder)
        return self._read(name, [self.parts(name)[batch_id]])

    def waiting(self, before: int | None = None) -> DataFrame:
        """Rows that waited for a member after the last batch, or after the last one ``before`` a batch."""
        found = {b: f for b, f in self.parts("waiting").items() if before is None or b < before}
        return self._read("waiting", [found[max(found)]] if found else [])

    def known_ids(self, movements: DataFrame, before: int) -> DataFrame:
        """Stored movement ids, from no other folders than those in which the ids of ``movements`` can be."""
        ids = {r[0] for r in movements.select(ids_folder()).distinct().limit(MOST_FOLDERS + 1).collect()}
        parts = [f for b, f in self.parts("fact_movement").items() if b < before]
        return self._read("fact_movement", parts, ids if len(ids) <= MOST_FOLDERS else None).select("movement_id")

    def facts(self) -> DataFrame:
        return self.read("fact_movement").select(*FACT_COLUMNS)

    def totals(self) -> DataFrame:
        """Movements, units and cost per category over all facts so far."""
        return self.read("category_totals").groupBy("category").agg(
            F.sum("movements").alias("movements"),
            F.sum("units").cast("decimal(22,2)").alias("units"),
            F.sum("total_cost").cast("decimal(24,2)").alias("total_cost"),
        )

    def keyed_members(self, before: int | None = None) -> DataFrame:
        m = self.read("members", before)
        return m.withColumn("key", name_key("name")).withColumn(
            "key2", F.when(F.col("dim") == "product", name_key("parent"))
        )

    def movements(self) -> DataFrame:
        """Ingested facts with member names, in the movement report's shape."""
        m = self.read("members")

        def dim(name, id_col, cols):
            return m.where(F.col("dim") == name).select(F.col("member_id").alias(id_col), *cols)

        wh = dim("warehouse", "warehouse_id", [F.col("name").alias("warehouse"), F.col("parent").alias("province")])
        pr = dim("product", "product_id", [F.col("name").alias("product"), F.col("parent").alias("category"), "perishable"])
        st = dim("state", "state_id", [F.col("name").alias("state")])
        return (
            self.facts()
            .join(broadcast_if_small(wh), "warehouse_id")
            .join(broadcast_if_small(pr), "product_id")
            .join(broadcast_if_small(st), "state_id", "left")
            .select(*MOVEMENT_REPORT_COLUMNS)
        )


def ids_folder() -> Column:
    return F.floor(F.col("movement_id") / IDS_PER_FOLDER).cast("bigint")


def new_members(stored: DataFrame, found: DataFrame, batch_id: int) -> DataFrame:
    """The members of a batch that are not stored, numbered after each dimension's maximum."""
    same = (
        (F.col("b.dim") == F.col("s.dim"))
        & (F.col("b.key") == F.col("s.key"))
        & F.col("b.key2").eqNullSafe(F.col("s.key2"))
    )
    new = found.select("dim", "key", "key2", "name", "parent", "perishable", "first_seen").alias("b")
    new = new.join(stored.alias("s"), same, "left_anti")
    # A new member's parent is shown with the stored parent's display name.
    parents = stored.where(F.col("dim").isin("province", "category")).select(
        F.when(F.col("dim") == "province", "warehouse").otherwise("product").alias("dim"),
        F.col("key").alias("pkey"),
        F.col("name").alias("stored_parent"),
    )
    new = new.withColumn("pkey", name_key("parent")).join(parents, ["dim", "pkey"], "left")
    new = new.withColumn("parent", F.coalesce("stored_parent", "parent"))
    numbered = dense_number(new, [F.col("first_seen"), F.col("name")], "rank", group="dim").df
    tops = stored.groupBy("dim").agg(F.max("member_id").alias("top"))
    return numbered.join(tops, "dim", "left").select(
        "dim", "name", "parent", "perishable", (F.coalesce("top", F.lit(0)) + F.col("rank")).cast("int").alias("member_id"),
        F.lit(batch_id).cast("bigint").alias("first_batch"), "first_seen",
    )


def judged_rows(rows: DataFrame, names: DataFrame, members: DataFrame, batch_id: int) -> DataFrame:
    """Typed ``rows`` with member keys, ``reason`` (null: can load) and ``loads_at``.

    ``names`` holds every combination of names as spelled in ``rows``: far fewer rows, so members are looked up there, and
    what is found is sent to the rows rather than the rows to it.
    ``loads_at`` is the file of this batch with which the row, its warehouse and its product are all there; -1 stands for earlier batches.
    """

    spellings = names.count()

    def file_of(order: str):
        return F.when(F.col("first_batch") == batch_id, F.shiftright(order, LINE_BITS)).otherwise(F.lit(-1).cast("bigint"))

    def of(dim: str) -> DataFrame:
        return members.where(F.col("dim") == dim).withColumn("since", file_of("first_seen"))

    def spelled(*columns: str) -> DataFrame:
        return names.where(non_blank(columns[0])).select(*columns).distinct()

    def lookup(column: str, dim: str, key: str, since: str) -> DataFrame:
        """A product name may stand in several categories; its first member counts."""
        found = spelled(column).join(of(dim), name_key(column) == F.col("key"))
        first = F.min_by(F.struct("member_id", "since"), F.struct("first_batch", "first_seen"))
        keyed = found.groupBy(column).agg(first.alias("m")).select(column, F.col("m.member_id").alias(key), F.col("m.since").alias(since))
        return broadcast_if_small(keyed, spellings)

    provinces = (
        spelled("wh", "prov").where(non_blank("prov"))
        .join(of("warehouse").select("key", "parent"), name_key("wh") == F.col("key"))
        .where(name_key("prov") != name_key("parent"))
        .select("wh", "prov", F.lit(True).alias("other_province"))
    )
    flags = (
        spelled("prod", "cat", "flag").where(non_blank("cat"))
        .join(of("product").select("key", "key2", "perishable"), (name_key("prod") == F.col("key")) & (name_key("cat") == F.col("key2")))
        .where(F.col("flag") != F.col("perishable"))
        .select("prod", "cat", "flag", F.lit(True).alias("other_flag"))
    )
    tested = (
        rows.join(broadcast_if_small(provinces, spellings), ["wh", "prov"], "left")
        .join(broadcast_if_small(flags, spellings), ["prod", "cat", "flag"], "left")
        .withColumn("conflict", F.coalesce("other_province", "other_flag", F.lit(False)))
        .withColumn("named", non_blank("wh") & non_blank("prod"))
        .withColumn("since", file_of("order_key"))
        .withColumn("row", F.struct(*[c.split()[0] for c in MOVEMENT_STAGING_DDL.split(", ")]))
    )
    typed = classify_rows(
        tested,
        lookup("wh", "warehouse", "warehouse_id", "warehouse_since"),
        lookup("prod", "product", "product_id", "product_since"),
        lookup("st", "state", "state_id", "state_since"),
        keep=["first_batch", "conflict", "named", "since", "row"],
    )
    reason = (
        F.when(F.col("reason").isin("bad_id", "bad_date"), F.col("reason"))
        .when(F.col("conflict"), F.lit("conflict"))
        .when(F.col("reason").isin("no_warehouse", "no_product") & F.col("named"), F.lit("waiting"))
        .when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("expires_at") < F.col("moved_at"), F.lit("expiry_before_movement"))
    )
    return (
        typed.withColumn("reason", reason)
        .withColumn("row", F.when(F.col("reason") == "waiting", F.col("row")))
        .withColumn("loads_at", F.greatest("since", "warehouse_since", "product_since"))
        .drop("conflict", "named", "since", "warehouse_since", "product_since", "state_since")
    )


def ingest_batch(batch: DataFrame, batch_id: int, store: IngestStore) -> None:
    """Process one batch of staged rows; a replay of a finished batch changes nothing."""
    if batch_id in store.parts("category_totals"):
        return
    staged = prepare_staging(batch)
    spelled = spelling_statistics(staged)
    found = build_members(spelled)[0]
    # Members first, so facts never point at an unknown key.
    store.put("members", batch_id, new_members(store.keyed_members(batch_id), found, batch_id))
    members = checkpointed(store.keyed_members(batch_id + 1))

    waiting = with_spellings(store.waiting(batch_id))
    rows = staged.withColumn("first_batch", F.lit(batch_id).cast("bigint")).unionByName(waiting)
    names = spelled.select(*NAMES).union(waiting.select(*NAMES))
    judged = freeze(judged_rows(rows, names, members, batch_id))
    valid = judged.where(F.col("reason").isNull())
    first = F.min_by(F.struct(*FACT_COLUMNS[1:], "first_batch", "order_key"), F.struct("loads_at", "first_batch", "order_key"))
    winners = valid.groupBy("movement_id").agg(first.alias("fact")).select("movement_id", "fact.*")
    facts = store.put("fact_movement", batch_id, winners.join(store.known_ids(valid, batch_id), "movement_id", "left_anti"))

    repeated = valid.join(facts.select("movement_id", "first_batch", "order_key"), ["movement_id", "first_batch", "order_key"], "left_anti")
    aside = judged.where(F.col("reason") != "waiting").unionByName(repeated.withColumn("reason", F.lit("duplicate")))
    store.put("set_aside", batch_id, aside)
    store.put("waiting", batch_id, judged.where(F.col("reason") == "waiting").select("row.*", "first_batch", "order_key"))

    categories = members.where(F.col("dim") == "product").select(F.col("member_id").alias("product_id"), F.col("parent").alias("category"))
    totals = facts.join(broadcast_if_small(categories), "product_id").groupBy("category").agg(
        F.count(F.lit(1)).alias("movements"), F.sum("quantity").alias("units"), summed_cost().alias("total_cost")
    )
    store.put("category_totals", batch_id, totals)


def run_ingest(
    spark: SparkSession,
    source_dir: str,
    root: str,
    checkpoint: str,
    files_per_batch: int = 100,
    file_format: str = "parquet",
    on_batch=None,
) -> IngestStore:
    """Consume every file present under ``source_dir`` that is not yet recorded.

    Runs with ``availableNow`` and returns when the files present at start are
    consumed; ``on_batch`` is an optional callback run after each batch.
    """
    store = IngestStore(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, batch_id, store)
        if on_batch is not None:
            on_batch(batch_id)

    reader = spark.readStream.schema(MOVEMENT_STAGING_DDL).option("maxFilesPerTrigger", files_per_batch)
    # A file may arrive long after it was written; the default skips those older than a week.
    reader = reader.option("maxFileAge", "36500d")
    if file_format == "csv":
        reader = reader.option("header", True)
    before = spark.conf.get(LISTING_SETTING)
    spark.conf.set(LISTING_SETTING, min(int(before), LISTING_TASKS))
    try:
        stream = reader.format(file_format).load(source_dir)
        query = (
            stream.writeStream.foreachBatch(handle)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        spark.conf.set(LISTING_SETTING, before)
    return store
