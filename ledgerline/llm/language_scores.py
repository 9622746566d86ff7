"""Scores of texts under a context tree and under word frequencies."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import log10

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.context_tree import FREQUENT_GRAMS, FrequentGrams, gram_probabilities
from ledgerline.llm.storage import stored

FOLDS, HELD_OUT = 7, 2
# Words whose counts every worker holds; the counts of others are joined.
FREQUENT_WORDS = 100_000
MAX_COUNTED = 400_000


def is_held_out(key: Column) -> Column:
    """One document in seven, by the checksum of its id as text (null as empty)."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % FOLDS == HELD_OUT


def words_of(text: pa.Scalar) -> list[bytes]:
    """UTF-8 words between white space, A-Z as small letters. Bytes, unlike strings, are lowered and split by ASCII rules alone."""
    return text.as_buffer().to_pybytes().lower().split() if text.is_valid else []


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs in all texts, A-Z as small letters: (word, count)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            return pa.record_batch([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])

        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(words_of(text))
                if len(seen) > MAX_COUNTED:
                    yield counted()
                    seen.clear()
        yield counted()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("count"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with models of the documents that are not held out.

    ``score`` is the log10 probability of the text in a context tree over bytes. ``base_score``
    is that of its words and end with add-one smoothed frequencies. Counts of frequent words are sent to
    the workers; each rare word of a document meets its count in a join, and the sums return to
    the document. Bytes with their contexts are handled in the same way. Null texts are empty: they consist of their end.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    training = docs.filter(~is_held_out(F.col("doc_id")))
    probabilities = gram_probabilities(training, docs.filter(is_held_out(F.col("doc_id"))))
    counts = stored(word_counts(training))
    n_words, n_distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    n_texts = training.count()
    n_tokens, n_kinds = n_words + n_texts, n_distinct + (n_texts > 0)
    top = counts.orderBy(F.desc("count"), "word").limit(FREQUENT_WORDS).toArrow()
    model = spark.sparkContext.broadcast((FrequentGrams.of(probabilities, FREQUENT_GRAMS), {w.as_py().encode(): log10(n.as_py() + 1) for w, n in zip(top["word"], top["count"])}))
    end = log10(n_texts + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, frequent = model.value
        for batch in batches:
            texts = batch.column(2)
            totals, known, sums, rare = [], [], [], []
            for text in texts:
                words = words_of(text)
                found = [x for x in map(frequent.get, words) if x is not None]
                totals.append(len(words) + 1)
                known.append(len(found) + (n_texts > 0))
                sums.append(sum(found) + end)
                rare.append([w for w in words if w not in frequent] if len(found) < len(words) else [])
            scores, rare_grams = grams.score(texts)
            yield pa.record_batch(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array(totals, pa.int64()),
                    pa.array(known, pa.int64()),
                    pa.array(sums, pa.float64()),
                    pa.array(scores, pa.float64()),
                    pa.array(rare, pa.list_(pa.string())),
                    rare_grams,
                ],
                ["row", "doc_id", "n_tokens", "known", "sum", "score", "rare", "rare_grams"],
            )

    columns = "row long, doc_id long, n_tokens long, known long, sum double, score double, rare array<string>, rare_grams array<struct<gram: long, times: long>>"
    scored = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(score, columns))
    met = scored.select("row", F.inline("rare_grams")).join(probabilities, "gram")
    rest = met.groupBy("row").agg(F.sum(F.col("times") * F.col("log_probability")).alias("rest"))
    # The first entry of each document stands for itself; its key is no word, as words hold no blank.
    itself = F.concat(F.lit(" "), F.col("row").cast("string"))
    entries = scored.drop("rare_grams").select("*", F.posexplode(F.concat(F.array(itself), "rare")).alias("place", "word"))
    own = F.col("place") == 0
    document = F.struct("doc_id", "n_tokens", "known", "sum", "score")
    counted = entries.select("row", "word", F.when(own, document).alias("document")).join(counts, "word", "left")
    merged = counted.groupBy("row").agg(
        F.first("document", ignorenulls=True).alias("d"),
        F.count("count").alias("rare_known"),
        F.coalesce(F.sum(F.log10(F.col("count") + 1)), F.lit(0.0)).alias("rare_sum"),
    )
    return merged.join(rest, "row", "left").select(
        "d.doc_id",
        is_held_out(F.col("d.doc_id")).alias("held_out"),
        "d.n_tokens",
        (F.col("d.known") + F.col("rare_known")).alias("n_known"),
        F.lit(n_tokens).cast("bigint").alias("train_tokens"),
        (F.col("d.sum") + F.col("rare_sum") - F.col("d.n_tokens") * F.lit(log10(n_tokens + n_kinds + 1))).alias("base_score"),
        (F.col("d.score") + F.coalesce("rest", F.lit(0.0))).alias("score"),
    )
