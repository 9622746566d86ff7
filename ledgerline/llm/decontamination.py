"""Finding benchmark passages in training documents by their word windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.columns import LOWER, UPPER, bound, free_name, split_words
from ledgerline.llm.storage import stored

WINDOW = 10
# Everything between words, after lower-casing: ASCII characters but digits and small letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Benchmark windows that are sent to every executor; about 200 MB.
MAX_BROADCAST_WINDOWS = 1_000_000


def benchmark_words(text: Column) -> Column:
    """Words with A-Z lower-cased; other letters stay as they are."""
    return split_words(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), SEPARATORS)


def window_key(words: Column, start: Column, width: int) -> Column:
    """Hash of three words of the window that starts at ``start`` (from 0)."""
    at = sorted({0, width // 2, width - 1})
    return F.xxhash64(F.lit(width), *[F.get(words, start + k) for k in at])


def item_windows(items: DataFrame, width: int = WINDOW) -> DataFrame:
    """The distinct windows of every item: (item, key, window).

    An item with fewer words than ``width``, but not none, is one window.
    """
    words = items.select(F.col("item_id").cast("string").alias("item"), benchmark_words(F.col("text")).alias("words"))
    words = words.filter(F.size("words") > 0).withColumn("width", F.least(F.size("words"), F.lit(width)))
    each = words.select("item", "width", "words", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("width"))).alias("start"))
    key = F.lit(None).cast("bigint")
    for w in range(1, width + 1):
        key = F.when(F.col("width") == w, window_key(F.col("words"), F.col("start"), w)).otherwise(key)
    return each.select("item", key.alias("key"), F.slice("words", F.col("start") + 1, F.col("width")).alias("window")).distinct()


def hit_positions(hits: Column) -> Column:
    """Sorted positions, from 0, of the words inside any of ``hits`` (start, width)."""
    positions = F.flatten(F.transform(hits, lambda h: F.sequence(h.start, h.start + h.width - 1)))
    return F.array_sort(F.array_distinct(positions))


def contamination_by_shuffle(docs: DataFrame, grams: DataFrame, columns: list[str], widths: list[int]) -> DataFrame:
    """As ``contamination``, for more windows (item, key, window) than an executor can hold.

    Windows of documents and items meet by a 128-bit hash of their words. Texts stay where they are: only
    hashes are shuffled, and the hits of each document come back to it.
    """

    def digest(window: Column) -> Column:
        return F.unhex(F.md5(F.array_join(window, " ")))

    def windows(words: Column, width: int) -> Column:
        starts = F.when(F.size(words) >= width, F.sequence(F.lit(0), F.size(words) - width)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.struct(i.alias("start"), F.lit(width).alias("width"), digest(F.slice(words, i + 1, width)).alias("digest")))

    words = benchmark_words(F.col("text")).alias("words")
    texts = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*columns).alias("document"), words))
    each = texts.select("row", F.inline(F.concat(*[windows(F.col("words"), n) for n in widths])))
    wanted = grams.toDF("item", "key", "window").select("item", digest(F.col("window")).alias("digest"))
    hits = each.join(wanted, "digest").groupBy("row").agg(F.collect_set(F.struct("start", "width")).alias("hits"), F.sort_array(F.collect_set("item")).alias("items"))
    return texts.join(hits, "row", "left").select(
        "document.*",
        F.size("words").cast("bigint").alias("n_words"),
        F.coalesce(hit_positions(F.col("hits")), F.array().cast("array<int>")).alias("hit_words"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def contamination(docs: DataFrame, items: DataFrame, columns: list[str], width: int = WINDOW) -> DataFrame:
    """Mark every document with the benchmark items whose windows occur in it.

    The windows of ``items`` (item_id, text) form a hash set that every executor
    holds, as long as there are at most MAX_BROADCAST_WINDOWS; more are joined by
    a shuffle. Each document looks up all of its windows by a short hash and compares the
    words of those found. Only hits, and one marker for each document, are grouped.

    Returns ``columns`` of the documents with ``n_words``, ``hit_words`` (sorted positions from 0 of the words
    inside any occurrence) and ``items`` (sorted ids as strings). Null and empty texts have no words and no
    hits. Items without words are never found; items without an id mark words but are not listed. Repeated documents are each marked.
    """
    names: list[str] = []
    for stem in ("_row", "_words", "_spots", "_spot", "_item", "_key", "_window"):
        names.append(free_name(docs, stem, names))
    row, words, spots, spot, item, key, window = names
    grams = item_windows(items, width).toDF(item, key, window)
    widths = [r[0] for r in grams.select(F.size(window)).distinct().collect()]
    if grams.count() > MAX_BROADCAST_WINDOWS:
        return contamination_by_shuffle(docs, grams, columns, widths)

    marker = F.array(F.struct(F.lit(-1).alias("start"), F.lit(0).cast("bigint").alias("key")))

    def keys(w: Column, n: int) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - n)
        each = F.transform(starts, lambda i: F.struct(i.alias("start"), window_key(w, i, n).alias("key")))
        return F.when(F.size(w) >= n, each).otherwise(F.slice(marker, 2, 1))

    # The marker keeps documents without hits: it meets a marker among the windows.
    no_window = docs.sparkSession.range(1).select(
        F.lit(None).cast("string").alias(item), F.lit(0).cast("bigint").alias(key), F.lit(None).cast("array<string>").alias(window)
    )
    grams = F.broadcast(grams.union(no_window))
    looked_up = (
        docs.select(F.monotonically_increasing_id().alias(row), *columns, benchmark_words(F.col("text")).alias(words))
        .withColumn(spots, bound(F.col(words), lambda w: F.concat(marker, *[keys(w, n) for n in widths])))
        .withColumn(spot, F.explode(spots))
        .drop(spots)
    )
    start = F.col(f"{spot}.start")
    same = F.when(start < 0, F.col(window).isNull()).otherwise(
        F.slice(words, start + 1, F.size(window)) == F.col(window)
    )
    found = looked_up.join(grams, (F.col(f"{spot}.key") == F.col(key)) & same)
    is_marker = start < 0
    document = F.struct(*columns, F.size(words).cast("bigint").alias("n_words"))
    # Grouping may hold all rows of a task, so the words of the texts end here.
    found = found.select(
        row,
        F.when(is_marker, document).alias(spots),
        F.when(~is_marker, F.struct(start.alias("start"), F.size(window).alias("width"))).alias(spot),
        item,
    )
    marked = found.groupBy(row).agg(
        F.first(spots, ignorenulls=True).alias(spots),
        F.collect_set(spot).alias(spot),
        F.sort_array(F.collect_set(item)).alias("items"),
    )
    return marked.select(f"{spots}.*", hit_positions(F.col(spot)).alias("hit_words"), "items")


def decontaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no window of a benchmark item, with all their columns, whatever their names."""
    whole = docs.select(F.struct(*docs.columns).alias("whole"), "text")
    return contamination(whole, items, ["whole"]).filter(F.size("hit_words") == 0).select("whole.*")


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in every document, and how many of its words they cover."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    marked = contamination(docs, items, ["doc_id"])
    n_hit = F.size("hit_words").cast("bigint")
    return marked.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
