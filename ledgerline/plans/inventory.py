"""Inventory warehouse: staged movement rows to dimensions, facts and rejects.

Plan shape
----------
1. One light pass ranks the delivered files and gives every staged row a
   ``bigint`` source order (``order_key``).
2. One pass with grouping sets reduces the staged rows to *spelling
   statistics*: for every exact trimmed spelling of (warehouse, province),
   (product, category, flag) and state, the order of its first row. The
   aggregate is a hash aggregate with map-side combining, so a warehouse that
   holds a tenth of all rows adds nothing special.
3. Dimensions are built from those small tables. Only here do names compare
   under the case- and accent-blind collation; the display name of a member is
   the spelling of its first row and its surrogate key follows first
   appearance.
4. Each spelling is mapped to its member key. The staged rows then find their
   keys with exact-match joins against these spelling maps, broadcast behind a
   row-count check, so the large side never evaluates a collation.
5. Rows that pass every test compete per movement id; the first in source
   order wins (hash aggregate of the minimum order, then a join on
   (id, order)). Everything else is a reject with one reason.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.cleaning import (
    clean_decimal,
    clean_flag,
    clean_id,
    clean_optional_timestamp,
    clean_required_timestamp,
)
from ledgerline.functions.text import NAME_COLLATION, name_key, non_blank, trim_spaces
from ledgerline.operators.joins import broadcast_if_small
from ledgerline.operators.lineage import checkpointed, freeze
from ledgerline.operators.ordering import dense_number, with_source_order
from ledgerline.schemas import FACT_COLUMNS

# Reject reasons, in the order the tests are applied.
REJECT_REASONS = ["bad_id", "bad_date", "no_warehouse", "no_product", "bad_amount", "duplicate"]


class DimensionConflictError(ValueError):
    """A warehouse in two provinces or a product-category pair with both flags."""


def prepare_staging(rows: DataFrame) -> DataFrame:
    """Staged rows plus source order and the trimmed spellings of every name."""
    return with_spellings(with_source_order(rows))


def with_spellings(rows: DataFrame) -> DataFrame:
    """Staged rows plus the trimmed spellings of every name."""
    return rows.withColumns(
        {
            "wh": trim_spaces("warehouse"),
            "prov": trim_spaces("province"),
            "prod": trim_spaces("product"),
            "cat": trim_spaces("category"),
            "flag": clean_flag("perishable"),
            "st": trim_spaces("state"),
        }
    )


def spelling_statistics(staged: DataFrame) -> DataFrame:
    """First appearance of every exact spelling combination, in one pass."""
    stats = staged.groupingSets(
        [["wh", "prov"], ["prod", "cat", "flag"], ["st"]],
        "wh",
        "prov",
        "prod",
        "cat",
        "flag",
        "st",
    ).agg(
        F.min("order_key").alias("first_seen"),
        F.grouping("wh").alias("g_wh"),
        F.grouping("prod").alias("g_prod"),
        F.grouping("st").alias("g_st"),
    )
    return checkpointed(stats)


def _collated_null() -> Column:
    return F.collate(F.lit(None).cast("string"), NAME_COLLATION)


def _level_one(spellings: DataFrame, spelling: str, dim: str) -> DataFrame:
    """Members of a flat dimension: key, first spelling, first appearance."""
    grouped = spellings.where(non_blank(spelling)).groupBy(name_key(spelling).alias("key")).agg(
        F.min_by(spelling, "first_seen").alias("name"),
        F.min("first_seen").alias("first_seen"),
    )
    return grouped.select(
        F.lit(dim).alias("dim"),
        "key",
        _collated_null().alias("key2"),
        "name",
        "first_seen",
        F.lit(None).cast("string").alias("parent"),
        F.lit(None).cast("boolean").alias("perishable"),
        F.lit(1).cast("bigint").alias("variants"),
    )


@dataclass
class InventoryModel:
    """Dimensions, spelling maps and classified rows of one staged input."""

    staged: DataFrame
    stats: DataFrame
    members: DataFrame
    member_counts: dict
    spellings: DataFrame
    spelling_counts: dict
    typed: DataFrame | None = None
    _classified: DataFrame | None = field(default=None, repr=False)
    stored_fact: DataFrame | None = field(default=None, repr=False)

    @property
    def wh_prov_spellings(self) -> DataFrame:
        """First appearance of every exact (warehouse, province) spelling pair."""
        return self.stats.where(F.col("g_wh") == 0).select("wh", "prov", "first_seen")

    @property
    def product_spellings(self) -> DataFrame:
        """First appearance of every exact (product, category, flag) spelling."""
        return self.stats.where(F.col("g_prod") == 0).select("prod", "cat", "flag", "first_seen")

    def _dim(self, dim: str) -> DataFrame:
        return self.members.where(F.col("dim") == dim)

    @property
    def provinces(self) -> DataFrame:
        return self._dim("province").select(F.col("member_id").alias("province_id"), "name", "key", "first_seen")

    @property
    def warehouses(self) -> DataFrame:
        return self._dim("warehouse").select(
            F.col("member_id").alias("warehouse_id"), "name", F.col("parent").alias("province"),
            "key", "first_seen", "variants",
        )

    @property
    def categories(self) -> DataFrame:
        return self._dim("category").select(F.col("member_id").alias("category_id"), "name", "key", "first_seen")

    @property
    def products(self) -> DataFrame:
        return self._dim("product").select(
            F.col("member_id").alias("product_id"), "name", F.col("parent").alias("category"),
            F.col("perishable"), "key", F.col("key2").alias("category_key"), "first_seen", "variants",
        )

    @property
    def states(self) -> DataFrame:
        return self._dim("state").select(F.col("member_id").alias("state_id"), "name", "key", "first_seen")

    def size(self, dim: str) -> int:
        return int(self.member_counts.get(dim, 0))

    def small(self, df: DataFrame, dim: str) -> DataFrame:
        """A dimension view, broadcast when the dimension is within the limit."""
        return broadcast_if_small(df, self.size(dim))

    @property
    def conflicts(self) -> DataFrame:
        """Members that would make a strict build fail."""
        wh = self.warehouses.where(F.col("variants") > 1).select(
            F.lit("warehouse_province").alias("kind"), F.col("name").alias("member"), "variants"
        )
        pr = self.products.where(F.col("variants") > 1).select(
            F.lit("product_flag").alias("kind"),
            F.concat_ws(" / ", "name", "category").alias("member"),
            "variants",
        )
        return wh.unionByName(pr)

    # Dimension tables in their published shape.
    def dim_province(self) -> DataFrame:
        return self.provinces.select("province_id", "name")

    def dim_warehouse(self) -> DataFrame:
        return self.warehouses.select("warehouse_id", "name", "province")

    def dim_category(self) -> DataFrame:
        return self.categories.select("category_id", "name")

    def dim_product(self) -> DataFrame:
        return self.products.select("product_id", "name", "category", "perishable")

    def dim_state(self) -> DataFrame:
        return self.states.select("state_id", "name")

    def _lookup(self, dim: str, spelling: str) -> DataFrame:
        table = self.spellings.where(F.col("dim") == dim).select(
            F.col("spelling").alias(spelling), F.col("member_id").alias(f"{dim}_id")
        )
        return broadcast_if_small(table, self.spelling_counts.get(dim, 0))

    def classify(self, staged: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Staged rows typed and looked up among this model's members, see ``classify_rows``."""
        lookups = [self._lookup(dim, column) for dim, column in (("warehouse", "wh"), ("product", "prod"), ("state", "st"))]
        return classify_rows(staged, *lookups, keep=keep)

    def valid_rows(self) -> DataFrame:
        """Rows that pass every test, before one row per id is chosen."""
        return self.typed.where(F.col("reason").isNull())

    def classified(self) -> DataFrame:
        """Every staged row with its final outcome: reason NULL means it loads."""
        if self._classified is None:
            first = self.valid_rows().groupBy("movement_id").agg(F.min("order_key").alias("order_key"))
            first = first.withColumn("_wins", F.lit(True))
            joined = self.typed.join(first, ["movement_id", "order_key"], "left")
            reason = F.coalesce(F.col("reason"), F.when(F.col("_wins").isNull(), F.lit("duplicate")))
            self._classified = joined.withColumn("reason", reason).drop("_wins")
        return self._classified

    def facts(self) -> DataFrame:
        """One typed row per movement id: its first valid row in source order.

        ``row_number() = 1`` lets Spark insert a partial group limit before the
        shuffle, so each map task sends at most one row per id; an id that
        holds a large share of the rows costs no more than any other.
        """
        return first_rows(self.valid_rows()).select(*FACT_COLUMNS)

    def facts_by_own_category(self) -> DataFrame:
        """The same facts, each with the product of its own staged category where it names one."""
        rows = self.staged.withColumn("pair", F.struct("prod", "cat"))
        facts = first_rows(self.classify(rows, keep=["pair"]).where(F.col("reason").isNull()))
        pairs = self.product_spellings.where(non_blank("prod") & non_blank("cat")).select("prod", "cat").distinct()
        same = (name_key("prod") == F.col("key")) & (name_key("cat") == F.col("category_key"))
        members = freeze(pairs.join(self.products, same).select(F.struct("prod", "cat").alias("pair"), F.col("product_id").alias("own_id")))
        return facts.join(broadcast_if_small(members), "pair", "left").withColumn("product_id", F.coalesce("own_id", "product_id")).select(*FACT_COLUMNS)

    def rejects(self) -> DataFrame:
        """Staged rows that did not load, each with the first failing test."""
        return (
            self.classified()
            .where(F.col("reason").isNotNull())
            .select("source_file", "line_no", "raw_movement_id", "reason")
        )


def with_stored_keys(members: DataFrame, keys: DataFrame) -> DataFrame:
    """Members with their stored key as ``member_id``; those without one are numbered from the largest key on."""
    same = (F.col("m.dim") == F.col("k.dim")) & (F.col("m.key") == F.col("k.key")) & F.col("m.key2").eqNullSafe(F.col("k.key2"))
    found = freeze(members.alias("m").join(keys.alias("k"), same, "left").select("m.*", "k.member_id"))
    new = found.where(F.col("member_id").isNull()).drop("member_id")
    if new.isEmpty():
        return found
    numbered = dense_number(new, [F.col("first_seen"), F.col("name")], "member_id", group="dim").df
    last = keys.groupBy("dim").agg(F.max("member_id").alias("_last"))  # one row per dimension
    numbered = numbered.join(F.broadcast(last), "dim", "left").withColumn(
        "member_id", (F.col("member_id") + F.coalesce("_last", F.lit(0))).cast("int")
    )
    return found.where(F.col("member_id").isNotNull()).unionByName(numbered.drop("_last"))


def first_rows(valid: DataFrame) -> DataFrame:
    """The first of the valid rows of each movement id in source order."""
    first = Window.partitionBy("movement_id").orderBy("order_key")
    return valid.withColumn("_rank", F.row_number().over(first)).where(F.col("_rank") == 1).drop("_rank")


def build_members(stats: DataFrame, keys: DataFrame | None = None):
    """All five dimensions from the spelling statistics, numbered in one pass.

    With ``keys`` (dim, key, key2, member_id) of a stored warehouse, members keep those keys, and new ones continue
    after the largest.
    """
    wp = stats.where(F.col("g_wh") == 0).select("wh", "prov", "first_seen")
    pcf = stats.where(F.col("g_prod") == 0).select("prod", "cat", "flag", "first_seen")
    st = stats.where(F.col("g_st") == 0).select("st", "first_seen")

    provinces = _level_one(wp, "prov", "province")
    categories = _level_one(pcf, "cat", "category")
    states = _level_one(st, "st", "state")

    # Warehouses: rows naming a known province; one province per warehouse.
    prov_ref = provinces.select(F.col("key").alias("pkey"), F.col("name").alias("province"))
    wh_rows = wp.where(non_blank("wh") & non_blank("prov")).withColumn("pkey", name_key("prov"))
    warehouses = (
        wh_rows.join(prov_ref, "pkey")
        .groupBy(name_key("wh").alias("key"))
        .agg(
            F.min_by("wh", "first_seen").alias("name"),
            F.min("first_seen").alias("first_seen"),
            F.min_by("province", "first_seen").alias("parent"),
            F.count_distinct("pkey").alias("variants"),
        )
        .select(
            F.lit("warehouse").alias("dim"), "key", _collated_null().alias("key2"), "name",
            "first_seen", "parent", F.lit(None).cast("boolean").alias("perishable"), "variants",
        )
    )

    # Products: one member per (name, category); both flags on a pair conflict.
    cat_ref = categories.select(F.col("key").alias("ckey"), F.col("name").alias("category"))
    pr_rows = pcf.where(non_blank("prod") & non_blank("cat")).withColumn("ckey", name_key("cat"))
    products = (
        pr_rows.join(cat_ref, "ckey")
        .groupBy(name_key("prod").alias("key"), F.col("ckey").alias("key2"))
        .agg(
            F.min_by("prod", "first_seen").alias("name"),
            F.min("first_seen").alias("first_seen"),
            F.min_by("category", "first_seen").alias("parent"),
            F.min_by("flag", "first_seen").alias("perishable"),
            F.count_distinct("flag").alias("variants"),
        )
        .select("key", "key2", "name", "first_seen", "parent", "perishable", "variants")
        .withColumn("dim", F.lit("product"))
    )

    union = provinces.unionByName(categories).unionByName(states).unionByName(warehouses).unionByName(products)
    if keys is not None:
        members = freeze(with_stored_keys(union, keys))
        counts = {r["dim"]: r["count"] for r in members.groupBy("dim").count().collect()}
        return members, counts, wp, pcf, st
    numbered = dense_number(union, [F.col("first_seen"), F.col("name")], "member_id", group="dim")
    members = numbered.df.withColumn("member_id", F.col("member_id").cast("int"))
    return members, numbered.counts, wp, pcf, st


def build_spellings(members: DataFrame, wp: DataFrame, pcf: DataFrame, st: DataFrame):
    """Map every exact trimmed spelling to its member id, for exact-match joins.

    A product name under several categories maps to the member that appeared
    first, so facts never fan out over categories.
    """
    def ref(dim: str) -> DataFrame:
        return members.where(F.col("dim") == dim).select("key", "member_id", "first_seen")

    wh = (
        wp.where(non_blank("wh")).select(F.col("wh").alias("spelling")).distinct()
        .join(ref("warehouse"), name_key("spelling") == F.col("key"))
        .select(F.lit("warehouse").alias("dim"), "spelling", "member_id")
    )
    pr = (
        pcf.where(non_blank("prod")).select(F.col("prod").alias("spelling")).distinct()
        .join(ref("product"), name_key("spelling") == F.col("key"))
        .groupBy("spelling")
        .agg(F.min_by("member_id", "first_seen").alias("member_id"))
        .select(F.lit("product").alias("dim"), "spelling", "member_id")
    )
    stt = (
        st.where(non_blank("st")).select(F.col("st").alias("spelling"))
        .join(ref("state"), name_key("spelling") == F.col("key"))
        .select(F.lit("state").alias("dim"), "spelling", "member_id")
    )
    spellings = freeze(wh.unionByName(pr).unionByName(stt))
    counts = {r["dim"]: r["count"] for r in spellings.groupBy("dim").count().collect()}
    return spellings, counts


def build_model(rows: DataFrame, strict: bool = False, keys: DataFrame | None = None) -> InventoryModel:
    """Derive dimensions and classified rows from staged movement rows.

    ``keys``: member keys to keep, see ``build_members``.
    With ``strict`` a dimension conflict raises before anything is returned,
    which is how a build refuses to write partial tables.
    """
    staged = prepare_staging(rows)
    stats = spelling_statistics(staged)
    members, member_counts, wp, pcf, st = build_members(stats, keys)
    if strict:
        bad = members.where(F.col("variants") > 1).select("dim", "name", "parent", "variants").limit(5).collect()
        if bad:
            raise DimensionConflictError(f"dimension conflict: {bad}")
    spellings, spelling_counts = build_spellings(members, wp, pcf, st)

    model = InventoryModel(
        staged=staged,
        stats=stats,
        members=members,
        member_counts=member_counts,
        spellings=spellings,
        spelling_counts=spelling_counts,
    )
    model.typed = model.classify(staged, keep=["received_at"])
    return model


def classify_rows(
    staged: DataFrame, wh_lookup: DataFrame, pr_lookup: DataFrame, st_lookup: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Type every staged row, attach member keys and name its first failing test.

    Columns of ``staged`` named in ``keep`` pass through.
    """
    typed = staged.select(
        *keep,
        "source_file",
        "line_no",
        "order_key",
        F.col("movement_id").alias("raw_movement_id"),
        clean_id("movement_id").alias("movement_id"),
        clean_required_timestamp("moved_at").alias("moved_at"),
        "wh",
        "prod",
        "st",
        clean_decimal("quantity").alias("quantity"),
        clean_decimal("storage_cost").alias("storage_cost"),
        clean_optional_timestamp("expires_at").alias("expires_at"),
        non_blank("quantity").alias("_q_given"),
        non_blank("storage_cost").alias("_c_given"),
    )
    # A separate projection, so each cleaned amount is computed once and then
    # tested for NULL, rather than cleaned a second time inside the test.
    typed = typed.withColumn(
        "_bad_amount",
        (F.col("_q_given") & F.col("quantity").isNull()) | (F.col("_c_given") & F.col("storage_cost").isNull()),
    ).drop("_q_given", "_c_given")
    typed = typed.join(wh_lookup, "wh", "left").join(pr_lookup, "prod", "left").join(st_lookup, "st", "left")
    reason = (
        F.when(F.col("movement_id").isNull(), F.lit("bad_id"))
        .when(F.col("moved_at").isNull(), F.lit("bad_date"))
        .when(F.col("warehouse_id").isNull(), F.lit("no_warehouse"))
        .when(F.col("product_id").isNull(), F.lit("no_product"))
        .when(F.col("_bad_amount"), F.lit("bad_amount"))
    )
    return typed.withColumn("reason", reason).drop("_bad_amount", "wh", "prod", "st")


def resolve_names(facts: DataFrame, model: InventoryModel) -> DataFrame:
    """Denormalised movement rows: keys replaced by member names.

    Dimensions are small, materialised tables, broadcast behind their counts.
    """
    wh = model.warehouses.select("warehouse_id", F.col("name").alias("warehouse"), "province")
    pr = model.products.select("product_id", F.col("name").alias("product"), "category", "perishable")
    stt = model.states.select("state_id", F.col("name").alias("state"))
    return (
        facts.join(model.small(wh, "warehouse"), "warehouse_id")
        .join(model.small(pr, "product"), "product_id")
        .join(model.small(stt, "state"), "state_id", "left")
        .select(
            "movement_id",
            "moved_at",
            "warehouse",
            "province",
            "product",
            "category",
            "perishable",
            "state",
            "quantity",
            "storage_cost",
            "expires_at",
        )
    )
