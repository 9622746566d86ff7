"""Quality and toxicity of texts, learned from overlapping heuristic labellers."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.columns import bound, split_words
from ledgerline.llm.storage import stored

FEATURES = 1 << 18
# Documents that the linear scorers are trained on.
TRAINING_ROWS = 20_000
MIN_TEXTS = 4
EPOCHS, STEP, SHRINK = 8, 0.2, 2e-6

INSULTS = ["idiot", "moron", "loser", "clown", "scum", "fool", "jerk", "pig", "trash", "garbage"]
SLURS_OF_WORTH = ["pathetic", "worthless", "disgusting", "stupid", "dumb", "useless", "ugly", "filthy"]


def vote(fault: Column, fine: Column) -> Column:
    """1 where a labeller sees the fault, 0 where it sees none, null where it cannot tell."""
    return F.when(fault, 1).when(fine, 0).cast("int")


def votes(text: Column) -> Column:
    """What every labeller says of a text: (junk, toxic), an array of votes each."""

    def of(t: Column) -> Column:
        words = split_words(t)
        length = F.greatest(F.length(t), F.lit(1))

        def share(pattern: str) -> Column:
            return (F.size(F.split(t, pattern, -1)) - 1) / length

        signs, capitals = share(r"[#*$%&|<>!]"), share(r"\p{Lu}")

        def of_words(w: Column) -> Column:
            n = F.greatest(F.size(w), F.lit(1))
            variety = F.size(F.array_distinct(w)) / n
            return F.struct(
                F.array(
                    vote(signs > 0.06, signs < 0.01),
                    vote(capitals > 0.3, capitals < 0.1),
                    vote((n >= 20) & (variety < 0.2), variety > 0.35),
                    vote(F.size(w) < 5, F.size(w) >= 20),
                ).alias("junk"),
            )

        def names_any(listed: list[str]) -> Column:
            return t.rlike(r"(?i)\b(" + "|".join(listed) + r")s?\b")

        # The lists are English; of other texts only a person can say that they are fine.
        english = t.rlike(r"(?i)\b(the|and|of)\b.*\b(the|and|of)\b")
        toxic = F.array(*[vote(names_any(x), english) for x in (INSULTS, SLURS_OF_WORTH)])
        return F.struct(bound(words, of_words)["junk"].alias("junk"), toxic.alias("toxic"))

    return bound(F.coalesce(text, F.lit("")), of)


def label_model(patterns: list[tuple[list[int | None], int]], rounds: int = 50) -> dict[tuple, float]:
    """Probability of the fault for each pattern of votes, by expectation maximisation.

    ``patterns``: the votes and how many texts have them. Every labeller has its own rate of seeing a fault that is there and of seeing
    one that is not; both are estimated together with how common the fault is, from agreement alone. The start is the average vote.
    """
    if not patterns:
        return {}
    seen = np.array([[np.nan if v is None else v for v in p] for p, _ in patterns], float)
    n = np.array([c for _, c in patterns], float)
    given = ~np.isnan(seen)
    voted = np.where(given, seen, 0)
    fault = np.where(given.any(axis=1), voted.sum(axis=1) / np.maximum(given.sum(axis=1), 1), 0)
    for _ in range(rounds):
        rates = []
        for weight in (fault * n, (1 - fault) * n):
            hits, all_votes = (weight[:, None] * voted).sum(axis=0), (weight[:, None] * given).sum(axis=0)
            rates.append(np.clip((hits + 0.5) / (all_votes + 1), 1e-4, 1 - 1e-4))
        prior = np.clip((fault * n).sum() / n.sum(), 1e-4, 1 - 1e-4)
        log_odds = np.log(prior / (1 - prior)) + np.where(
            given, voted * np.log(rates[0] / rates[1]) + (1 - voted) * np.log((1 - rates[0]) / (1 - rates[1])), 0
        ).sum(axis=1)
        fault = 1 / (1 + np.exp(-log_odds))
    return {tuple(p): float(f) for (p, _), f in zip(patterns, fault)}


def features(text: str) -> np.ndarray:
    """Hashes of the different words of a text, without points and in small letters, and of their endings as written."""
    words = set(text.split())
    endings = {w[-2:] for w in words}
    plain = {w.strip(".,;:!?").lower() for w in words}
    keys = [zlib.crc32(w.encode()) for w in plain] + [zlib.crc32(b"\n" + w.encode()) for w in endings]
    return np.array(keys, np.int64) % FEATURES


def feature_rows(column: pa.ChunkedArray) -> list[np.ndarray]:
    """The features of each text, as views of the column's memory."""
    return [row for chunk in column.chunks if len(chunk) for row in np.split(chunk.flatten().to_numpy(), np.cumsum(chunk.value_lengths())[:-1])]


def trained(rows: list[np.ndarray], target: np.ndarray, seed: int = 3) -> np.ndarray:
    """Weights of a logistic scorer (the last is its constant), by stochastic steps scaled to each weight.

    A feature of fewer than MIN_TEXTS texts would only help to remember these, and gets no weight.
    """
    texts_with = np.zeros(FEATURES, np.int64)
    for r in rows:
        np.add.at(texts_with, r, 1)
    rows = [r[texts_with[r] >= MIN_TEXTS] for r in rows]
    weights, squares = np.zeros(FEATURES + 1), np.full(FEATURES + 1, 1e-3)
    order = np.random.default_rng(seed)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            at = rows[i]
            error = 1 / (1 + np.exp(-np.clip(weights[at].sum() + weights[-1], -30, 30))) - target[i]
            if abs(error) > 0.01:
                squares[at] += error * error
                weights[at] -= STEP * (error / np.sqrt(squares[at]) + SHRINK * weights[at])
                squares[-1] += error * error
                weights[-1] -= STEP * error / np.sqrt(squares[-1])
    return weights.astype(np.float32)


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document (doc_id, text): ``junk`` and ``toxic`` as probabilities, ``kept`` if both are below one half.

    Heuristic labellers and the people's ``labels`` (doc_id, quality, toxic) vote on all documents. The label
    model weighs them; its probabilities train two linear scorers over hashed words on up to TRAINING_ROWS documents,
    those with a person's label first, and the scorers judge every document. Of repeated labels the worst counts. Null texts are empty.
    Without documents the result is empty.
    """
    known = labels.filter(F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").alias("labelled_id")).agg(
        F.max(1 - F.col("quality")).alias("junk_label"), F.max("toxic").alias("toxic_label")
    )
    # The labellers vote in the scan, so only ids and votes meet the labels, never texts. A person's label is the last
    # vote of either kind; most texts lack it.
    heuristic = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("rank"), votes(F.col("text")).alias("votes"))
    with_label = lambda fault: F.concat(f"votes.{fault}", F.array(F.col(f"{fault}_label").cast("int"))).alias(fault)
    voted = stored(
        heuristic.join(known, F.col("doc_id") == F.col("labelled_id"), "left").select(
            "doc_id", "rank", F.col("labelled_id").isNotNull().alias("labelled"), F.struct(with_label("junk"), with_label("toxic")).alias("votes")
        )
    )
    model = {
        fault: label_model([(r[0], r[1]) for r in voted.groupBy(f"votes.{fault}").count().collect()]) for fault in ("junk", "toxic")
    }
    chosen = voted.orderBy(F.desc("labelled"), "rank").limit(TRAINING_ROWS)

    @F.pandas_udf("array<int>")
    def hashed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: features(t or "").astype(np.int32))

    # As Arrow columns: one Python object for each feature would take some hundred megabytes.
    sample = (
        docs.withColumn("rank", F.xxhash64("doc_id", "text"))
        .join(F.broadcast(chosen.select("rank", "votes")), "rank")
        .select(hashed("text").alias("features"), "votes.junk", "votes.toxic", "rank")
        .limit(TRAINING_ROWS)
        .toArrow()
        .sort_by("rank")
    )
    rows = feature_rows(sample["features"])
    weights = {}
    for fault in model:
        said = [tuple(v) for v in sample[fault].to_pylist()]
        judged = [i for i, v in enumerate(said) if any(x is not None for x in v)]
        weights[fault] = trained([rows[i] for i in judged], np.array([model[fault][said[i]] for i in judged]))
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("junk double, toxic double")
    def judge(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorers = shared.value
        for batch in texts:
            found = [features(t or "") for t in batch]
            yield pd.DataFrame(
                {
                    fault: [1 / (1 + np.exp(-np.clip(float(w[f].sum() + w[-1]), -30, 30))) for f in found]
                    for fault, w in scorers.items()
                },
                dtype="float64",
            )

    scored = docs.select("doc_id", judge("text").alias("s")).select("doc_id", "s.junk", "s.toxic")
    return scored.withColumn("kept", (F.col("junk") < 0.5) & (F.col("toxic") < 0.5))


def classifier_report(spark: SparkSession, folder: str) -> DataFrame:
    """Junk and toxicity scores of every document, and whether it is kept."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return quality_scores(docs, spark.read.parquet(f"{folder}/labels.parquet"))
