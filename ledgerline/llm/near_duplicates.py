"""Near-duplicate texts by Order MinHash, verified by banded alignment."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.columns import free_name
from ledgerline.llm.components import components
from ledgerline.llm.storage import stored

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# Sketch entries, and how many must agree for two texts to meet. Each entry already stands for two shingles.
ENTRIES, ENTRIES_PER_BAND = 16, 1
# Leaders that a bucket tries one after the other before its remaining texts are compared by their rarest shingles.
LEADER_TURNS = 3
# Shingles whose frequency orders them; a longer list only makes fewer pairs to compare.
FREQUENT_SHINGLES = 200_000
# Texts with a common rare shingle that meet under one join key, about.
TEXTS_PER_KEY = 1000

_random = np.random.default_rng(20)
BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64)
PLACE_FACTORS = _random.integers(1, 2**63, 1024, dtype=np.uint64) | np.uint64(1)
WORD_FACTORS = _random.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
SEEDS = _random.integers(1, 2**63, ENTRIES, dtype=np.uint64) | np.uint64(1)
REPEAT = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """A hash for each word; words stand between white space."""
    data = np.frombuffer(text, np.uint8)
    letters = np.r_[False, (data != 32) & ((data < 9) | (data > 13)), False]
    edges = np.flatnonzero(letters[1:] != letters[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    word_of = np.repeat(starts, np.diff(np.r_[starts, len(data)]))
    values = np.zeros(len(data), np.uint64)
    values[starts[0] :] = BYTE_VALUES[data[starts[0] :]] * PLACE_FACTORS[(np.arange(starts[0], len(data)) - word_of) & 1023]
    np.cumsum(values, out=sums[1:])
    return mixed(sums[ends] - sums[starts])


def shingles(text: bytes) -> np.ndarray:
    return shingles_of(word_hashes(text))


def shingles_of(words: np.ndarray) -> np.ndarray:
    """Hashes of all five-word shingles in text order, the second and later of equal ones told apart.

    A text of fewer words, but not none, is one shingle.
    """
    if not len(words):
        return words
    width = min(SHINGLE_WORDS, len(words))
    n = len(words) - width + 1
    found = np.zeros(n, np.uint64)
    for k in range(width):
        found += words[k : k + n] * WORD_FACTORS[k]
    found = mixed(found)
    order = np.argsort(found, kind="stable")
    ordered = found[order]
    new = np.r_[True, ordered[1:] != ordered[:-1]]
    if not new.all():
        first = np.maximum.accumulate(np.where(new, np.arange(n), 0))
        found[order] = mixed(ordered + (np.arange(n) - first).astype(np.uint64) * REPEAT)
    return found


def order_sketch(found: np.ndarray) -> np.ndarray:
    """Order MinHash: for each seed, the two shingles of smallest hash, joined in text order."""
    places = np.empty((ENTRIES, 2), np.int64)
    for k, seed in enumerate(SEEDS):
        ranks = (found ^ (found >> np.uint64(29))) * seed
        i = int(ranks.argmin())
        j = i
        if len(found) > 1:
            ranks[i] = np.uint64(2**64 - 1)
            j = int(ranks.argmin())
        places[k] = min(i, j), max(i, j)
    return mixed(found[places[:, 0]] * np.uint64(3) + found[places[:, 1]])


def longest_rise(places: np.ndarray) -> np.ndarray:
    """Which of some different numbers make up a longest rising sequence."""
    if (np.diff(places) > 0).all():
        return np.arange(len(places))
    ends: list[int] = []
    last: list[int] = []
    before = np.full(len(places), -1)
    for i, place in enumerate(places.tolist()):
        at = bisect_left(ends, place)
        ends[at : at + 1], last[at : at + 1] = [place], [i]
        before[i] = last[at - 1] if at else -1
    chosen, i = [], last[-1]
    while i >= 0:
        chosen.append(i)
        i = before[i]
    return np.array(chosen[::-1])


def aligned(a: np.ndarray, b: np.ndarray, least: float = MIN_SIMILARITY) -> float:
    """Words (as hashes) that two texts share in the same order, as a part of all their different words.

    Equal shingles anchor the alignment; those further from the diagonal than ``least`` allows are left out. As no
    shingle occurs twice in a text, the best anchors are the longest rising sequence of places. From each run of anchors
    words are compared one by one along its diagonal, back to the run before it, so a changed word costs only itself.
    """
    if min(len(a), len(b)) < SHINGLE_WORDS:
        return float(np.array_equal(a, b))
    _, in_a, in_b = np.intersect1d(shingles_of(a), shingles_of(b), assume_unique=True, return_indices=True)
    near = np.abs(in_a - in_b) <= (len(a) + len(b)) * (1 - least) / (1 + least) + 1
    in_a, in_b = in_a[near], in_b[near]
    if not len(in_a):
        return 0.0
    order = np.argsort(in_a)
    rise = order[longest_rise(in_b[order])]
    in_a, in_b = in_a[rise], in_b[rise]
    turns = np.flatnonzero(np.diff(in_a - in_b)) + 1
    common = done_a = done_b = 0
    for first, last in zip([0, *turns.tolist()], [*(turns - 1).tolist(), len(in_a) - 1]):
        begin = max(done_a - int(in_a[first]), done_b - int(in_b[first]))
        size = int(in_a[last] - in_a[first]) + SHINGLE_WORDS
        if last == len(in_a) - 1:
            size = min(len(a) - int(in_a[first]), len(b) - int(in_b[first]))
        if begin < size:
            done_a, done_b = int(in_a[first]) + size, int(in_b[first]) + size
            common += int((a[in_a[first] + begin : done_a] == b[in_b[first] + begin : done_b]).sum())
    return common / (len(a) + len(b) - common)


def bucket_rows(texts: DataFrame) -> DataFrame:
    """The buckets that each text (digest, text) falls into: (band, bucket, digest)."""
    bands = ENTRIES // ENTRIES_PER_BAND

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, buckets = [], []
            for digest, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = shingles(text.as_buffer())
                if len(found):
                    digests.append(digest)
                    buckets.append(order_sketch(found).reshape(bands, -1))
            if digests:
                keys = mixed((np.stack(buckets) * WORD_FACTORS[:ENTRIES_PER_BAND]).sum(axis=2, dtype=np.uint64))
                yield pa.record_batch(
                    [
                        pa.array(np.tile(np.arange(bands, dtype=np.int32), len(digests))),
                        pa.array(keys.ravel().view(np.int64)),
                        pa.array(digests, pa.binary()).take(pa.array(np.repeat(np.arange(len(digests)), bands))),
                    ],
                    ["band", "bucket", "digest"],
                )

    return texts.select("digest", F.col("text").cast("binary")).mapInArrow(sketch, "band int, bucket long, digest binary")


def compared(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """``pairs`` (a, b) of digests with the ``similarity`` of their texts."""
    wanted = pairs.select("a").union(pairs.select("b")).distinct().toDF("digest")
    bodies = texts.join(wanted, "digest", "left_semi").dropDuplicates(["digest"])

    @F.pandas_udf("double")
    def similarity(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([aligned(word_hashes(x.encode()), word_hashes(y.encode())) for x, y in zip(left, right)], dtype="float64")

    both = pairs.join(bodies.toDF("a", "text_a"), "a").join(bodies.toDF("b", "text_b"), "b")
    return stored(both.select("a", "b", similarity("text_a", "text_b").alias("similarity")))


def rare_shingles(texts: DataFrame) -> DataFrame:
    """The rarest shingles of each text (digest, text, root): (shingle, digest, root, size, place).

    All texts order their shingles alike: those outside the FREQUENT_SHINGLES most frequent by hash, then those by
    frequency. Similar texts share one of the first shingles of each, whatever the order; ``place`` counts from 0.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(text.as_buffer()) for text in batch.column(0)]
            values, n = np.unique(np.concatenate([np.empty(0, np.uint64), *found]), return_counts=True)
            yield pa.record_batch([values.view(np.int64), n.astype(np.int64)], ["shingle", "n"])

    counts = texts.select(F.col("text").cast("binary")).mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counts.filter("n > 2").orderBy(F.desc("n"), "shingle").limit(FREQUENT_SHINGLES).toPandas()
    values = top["shingle"].to_numpy(np.int64).view(np.uint64)
    by_value = np.argsort(values)
    frequent = texts.sparkSession.sparkContext.broadcast((values[by_value], len(values) - by_value))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, ranks = frequent.value
        for batch in batches:
            chosen, sizes = [np.empty(0, np.uint64)], []
            for text in batch.column(2):
                found = np.sort(shingles(text.as_buffer()))
                rank = np.zeros(len(found), np.int64)
                if len(values):
                    at = np.minimum(np.searchsorted(values, found), len(values) - 1)
                    rank = np.where(values[at] == found, ranks[at], 0)
                n = len(found) - int(np.ceil(MIN_SIMILARITY * len(found) - 1e-6)) + 1 if len(found) else 0
                chosen.append(found[np.argsort(rank, kind="stable")[:n]])
                sizes.append((len(found), n))
            size, n = np.array(sizes, np.int64).reshape(-1, 2).T
            row = pa.array(np.repeat(np.arange(len(n)), n))
            place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            yield pa.record_batch(
                [np.concatenate(chosen).view(np.int64), batch.column(0).take(row), batch.column(1).take(row), np.repeat(size, n), place],
                ["shingle", "digest", "root", "size", "place"],
            )

    rows = texts.select("digest", "root", F.col("text").cast("binary"))
    return rows.mapInArrow(choose, "shingle long, digest binary, root binary, size long, place long")


def pairs_between(rows: DataFrame) -> DataFrame:
    """Pairs (a, b) of texts with different roots that may be similar, from their ``rare_shingles``.

    At its first common shingle, each text of a similar pair has enough shingles left for the overlap that the
    similarity needs. Texts of the root that is most frequent at a shingle meet only those of others there.
    Shingles of many texts are dealt over several keys.
    """
    roots = rows.groupBy("shingle", "root").agg(F.count(F.lit(1)).alias("n"))
    usual = roots.groupBy("shingle").agg(F.max(F.struct("n", "root"))["root"].alias("usual"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_roots"))
    met = stored(
        rows.join(usual.filter("n_roots > 1"), "shingle").select(
            "shingle", "digest", "root", "size", "place", (F.col("root") == F.col("usual")).alias("is_usual"), F.ceil(F.col("n") / TEXTS_PER_KEY).alias("n_keys")
        )
    )
    share = MIN_SIMILARITY / (1 + MIN_SIMILARITY)
    shorter = met.filter(F.col("size") - F.col("place") >= 2 * share * F.col("size") - 1e-6).select(
        "shingle", F.col("is_usual").alias("side"), F.pmod(F.xxhash64("digest"), "n_keys").alias("part"), *[F.col(c).alias(f"{c}_a") for c in ("digest", "root", "size", "place")]
    )
    sides = F.when(F.col("is_usual"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    longer = met.withColumn("side", F.explode(sides)).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_keys") - 1)))
    needed = share * (F.col("size_a") + F.col("size")) - 1e-6
    may_be_similar = (
        (F.col("root_a") != F.col("root"))
        & (F.col("size_a") <= F.col("size"))
        & (F.col("size_a") - F.col("place_a") >= needed)
        & (F.col("size") - F.col("place") >= needed)
    )
    found = shorter.join(longer, ["shingle", "side", "part"]).filter(may_be_similar)
    return found.select(F.least("digest_a", "digest").alias("a"), F.greatest("digest_a", "digest").alias("b")).distinct()


def similar_pairs(texts: DataFrame) -> DataFrame:
    """Pairs (a, b) of different texts (digest, text) whose alignment reaches MIN_SIMILARITY, enough to connect all such texts that share a bucket.

    Texts that share a bucket are first compared with one leader, not with each other, so a large group
    of copies makes one comparison for each member; the order that picks the first leaders is the same for all bands, so
    the members mostly meet the same leader again. Where that leaves a bucket in several parts, other leaders
    join most of them. In buckets that still have parts, any two texts may be alike: all that are not yet
    connected are compared if their rarest shingles show that they can share MIN_SIMILARITY of their shingles.
    """
    members = bucket_rows(texts).distinct().withColumn("root", F.col("digest"))
    tried = None
    for turn in range(LEADER_TURNS + 1):
        members = stored(members)
        seed = [F.col("band"), F.lit(turn)] if turn else []
        leader = F.min(F.struct(F.xxhash64("digest", *seed).alias("rank"), "digest", "root")).alias("leader")
        parted = members.groupBy("band", "bucket").agg(F.min("root").alias("least"), F.max("root").alias("most"), leader).filter("least < most")
        members = stored(members.join(parted.select("band", "bucket", "leader"), ["band", "bucket"]))
        if turn < LEADER_TURNS:
            other = F.col("leader.digest")
            pairs = members.filter("root != leader.root").select(F.least("digest", other).alias("a"), F.greatest("digest", other).alias("b")).distinct()
        else:
            bodies = stored(texts.join(members.select("digest", "root").distinct(), "digest").dropDuplicates(["digest"]))
            pairs = pairs_between(stored(rare_shingles(bodies)))
        if tried is not None:
            pairs = pairs.join(tried.select("a", "b"), ["a", "b"], "left_anti")
        found = compared(texts, stored(pairs))
        tried = found if tried is None else tried.union(found)
        similar = tried.filter(F.col("similarity") >= MIN_SIMILARITY)
        if turn < LEADER_TURNS:
            linked = components(similar).toDF("digest", "linked")
            members = members.select("band", "bucket", "digest").join(linked, "digest", "left").select("band", "bucket", "digest", F.coalesce("linked", "digest").alias("root"))
    return similar


def text_classes(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The class of near-duplicates of every row: (id, digest, class_id, keeper).

    Equal texts share a class; so do texts connected by similar pairs. ``class_id`` is the smallest id of
    the class, and ``keeper`` the digest of a text of that id. Null texts count as empty; empty texts
    equal each other. A class without any id has a null ``class_id``.
    """
    digest = F.unhex(F.md5(F.coalesce("text", F.lit(""))))
    texts = docs.select(digest.alias("digest"), F.coalesce("text", F.lit("")).alias("text"))
    linked = components(similar_pairs(texts))
    rows = docs.select(F.col(id_column).alias("id"), digest.alias("digest"))
    rooted = rows.join(linked, F.col("digest") == F.col("node"), "left").select("id", "digest", F.coalesce("root", "digest").alias("root"))
    rooted = stored(rooted)
    first = rooted.groupBy("root").agg(F.min(F.struct(F.col("id").isNull(), "id", "digest")).alias("first"))
    return rooted.join(first, "root").select("id", "digest", F.col("first.id").alias("class_id"), F.col("first.digest").alias("keeper"))


def deduplicated(docs: DataFrame) -> DataFrame:
    """One document of each class of near-duplicates: that with the smallest id."""
    digest, wanted = free_name(docs, "_digest"), free_name(docs, "_id")
    keepers = text_classes(docs).filter("digest = keeper and id <=> class_id").select(F.col("id").alias(wanted), F.col("digest").alias(digest + "of")).distinct()
    rows = docs.withColumn(digest, F.unhex(F.md5(F.coalesce("text", F.lit("")))))
    kept = rows.join(keepers, (F.col(digest) == F.col(digest + "of")) & F.col("doc_id").eqNullSafe(F.col(wanted)))
    return kept.dropDuplicates([digest]).select(*docs.columns)


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicates of every document, and whether the document stands for its class."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return text_classes(docs).select(
        F.col("id").alias("doc_id"), "class_id", F.col("id").eqNullSafe(F.col("class_id")).alias("kept")
    )
