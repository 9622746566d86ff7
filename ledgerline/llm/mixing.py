"""Mixing sources to target weights by Sainte-Laguë apportionment of token blocks."""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.columns import BLANKS, free_name, split_words
from ledgerline.llm.storage import stored

BLOCK_TOKENS = 128
N_SHARDS = 8
MAX_REPEATS = 2
BUDGET_SHARE = 1.5
WEIGHT_CYCLE = (5, 2, 1)
SEED = 17
# Documents of one source that one task puts in order, about, and the fewest parts (as a power of two) that its order is cut into.
ROWS_IN_ORDER = 1_000_000
LEAST_BITS = 7

Source = str | None


def capped_targets(sizes: Mapping[Source, int], weights: Mapping[Source, float], budget: float, cap: float) -> dict[Source, float]:
    """Share ``budget`` by weight, no source above ``cap`` times its size.

    What a capped source cannot take is shared again among the others by weight,
    until none is above its cap.
    """
    targets = {s: 0.0 for s in sizes}
    free = {s for s in sizes if weights.get(s, 0) > 0 and sizes[s] > 0}
    left = budget
    while free:
        unit = left / sum(weights[s] for s in free)
        full = {s for s in free if weights[s] * unit >= cap * sizes[s]}
        for s in full or free:
            targets[s] = float(cap * sizes[s]) if full else weights[s] * unit
        if not full:
            break
        left = max(0.0, left - sum(targets[s] for s in full))
        free -= full
    return targets


def apportion(targets: Mapping[Source, float], n_blocks: int) -> dict[Source, int]:
    """Give ``n_blocks`` to the sources, each next block to the highest target / (2 * held + 1).

    Every source starts with blocks that it is sure to win (its exact share, less
    what rounding of all sources can move), so a few steps per source remain
    however many blocks there are. Ties go to the source listed first.
    """
    total = sum(targets.values())
    if total <= 0 or n_blocks <= 0:
        return {s: 0 for s in targets}
    margin = 1 - len(targets) / n_blocks
    held = {s: max(0, math.floor(n_blocks * t / total * margin) - 1) for s, t in targets.items()}
    queue = [(-t / (2 * held[s] + 1), i, s) for i, (s, t) in enumerate(targets.items()) if t > 0]
    heapq.heapify(queue)
    for _ in range(n_blocks - sum(held.values())):
        _, i, s = queue[0]
        held[s] += 1
        heapq.heapreplace(queue, (-targets[s] / (2 * held[s] + 1), i, s))
    return held


def shard_quotas(targets: Mapping[Source, float], n_blocks: int, n_shards: int) -> list[dict[Source, int]]:
    """Blocks per source for each shard.

    More blocks never cost a source one that it holds, so the difference between two
    running apportionments is a whole, non-negative quota, and every shard
    carries the mixture.
    """
    held = [apportion(targets, n_blocks * k // n_shards) for k in range(n_shards + 1)]
    return [{s: after[s] - before[s] for s in targets} for before, after in zip(held, held[1:])]


def mix_sources(
    rows: DataFrame,
    size: str,
    source: str,
    order_by: list[str],
    weights: Mapping[Source, float] | None = None,
    budget_share: float = BUDGET_SHARE,
    cap: float = MAX_REPEATS,
    block_tokens: int = BLOCK_TOKENS,
    n_shards: int = N_SHARDS,
    seed: int = SEED,
) -> DataFrame:
    """Choose what a training mix takes from each row.

    The budget is ``budget_share`` times all tokens. Blocks of ``block_tokens``
    are apportioned to the sources, shard by shard. The documents of a source
    stand in a seeded order (a hash of ``order_by``), cut into blocks; the quotas
    take the blocks in turn and start again at the end, at most ``cap`` times. A source that gets no
    block gives its target to one shard.

    Adds ``source_size``, ``target``, ``taken`` (tokens, repeats counted) and ``pieces``, an
    array of (shard, repeat, first_token, tokens); columns of these names are
    replaced. Without ``weights`` the sources in order of code points, null last, weigh 5,
    2, 1, 5, ... Only totals per source and per stretch of the order reach the
    driver or are broadcast. Null is a source like any other; rows of size 0 are
    kept and take nothing. Equal rows may swap what they take.
    """
    rows = rows.drop("source_size", "target", "taken", "pieces")
    names: list[str] = []
    for stem in ("_rank", "_stretch", "_start", "_end", "_key", "_before"):
        names.append(free_name(rows, stem, names))
    rank, stretch, start, end, key, before = names
    ranked = rows.withColumn(rank, F.xxhash64(F.lit(seed), *order_by))
    totals = {r[0]: (r[1], r[2]) for r in ranked.groupBy(source).agg(F.sum(size), F.count(F.lit(1))).collect()}
    sources = sorted(totals, key=lambda s: (s is None, s or ""))
    sizes = {s: int(totals[s][0] or 0) for s in sources}
    if weights is None:
        weights = {s: WEIGHT_CYCLE[i % len(WEIGHT_CYCLE)] for i, s in enumerate(sources)}
    budget = budget_share * sum(sizes.values())
    targets = capped_targets(sizes, weights, budget, cap)
    quotas = shard_quotas(targets, round(sum(targets.values()) / block_tokens), n_shards)
    plan = []
    for i, s in enumerate(sources):
        taken, bounds = 0, [0]
        for quota in quotas:
            taken += quota[s] * block_tokens
            bounds.append(min(taken, int(cap * sizes[s])))
        if not taken and targets[s] > 0:
            # Too small for a block: one shard takes the whole target.
            part = min(math.ceil(targets[s]), int(cap * sizes[s]))
            bounds = [part if k > i % n_shards else 0 for k in range(n_shards + 1)]
        plan.append((s, sizes[s], targets[s], bounds))
    schema = f"`{key}` string, source_size long, target double, `{end}` array<long>"
    plans = rows.sparkSession.createDataFrame(plan, schema)

    # Stretches of the hash range split the order of a large source over many tasks.
    bits = max(LEAST_BITS, math.ceil(math.log2(max(1, sum(n for _, n in totals.values()) / ROWS_IN_ORDER))))
    ranked = ranked.withColumn(stretch, F.shiftright(rank, 63 - bits))
    ahead = Window.partitionBy(key).orderBy(stretch).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranked.groupBy(F.col(source).alias(key), stretch)
        .agg(F.sum(size).alias(before))
        .withColumn(before, F.coalesce(F.sum(before).over(ahead), F.lit(0)))
        .withColumnRenamed(stretch, stretch + "of")
    )
    running = Window.partitionBy(source, stretch).orderBy(rank).rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        ranked.withColumn(start, F.sum(size).over(running) - F.col(size))
        .join(F.broadcast(offsets), F.col(source).eqNullSafe(F.col(key)) & (F.col(stretch) == F.col(stretch + "of")))
        .withColumn(start, F.col(start) + F.col(before))
        .drop(key, stretch, stretch + "of", before, rank)
        .join(F.broadcast(plans), F.col(source).eqNullSafe(F.col(key)))
    )

    def piece(repeat: Column, shard: Column) -> Column:
        at = F.col(start) + repeat * F.col("source_size")
        first = F.greatest(at, F.element_at(end, shard + 1))
        last = F.least(at + F.col(size), F.element_at(end, shard + 2))
        return F.struct(
            shard.cast("int").alias("shard"),
            repeat.cast("int").alias("repeat"),
            (first - at).cast("long").alias("first_token"),
            (last - first).cast("long").alias("tokens"),
        )

    every = F.flatten(
        F.transform(
            F.sequence(F.lit(0), F.lit(math.ceil(cap) - 1)),
            lambda repeat: F.transform(F.sequence(F.lit(0), F.lit(n_shards - 1)), lambda shard: piece(repeat, shard)),
        )
    )
    return (
        placed.withColumn("pieces", F.filter(every, lambda p: p.tokens > 0))
        .withColumn("taken", F.aggregate("pieces", F.lit(0).cast("long"), lambda n, p: n + p.tokens))
        .drop(key, start, end)
    )


def cut_words(text: Column, first: Column, n: Column) -> Column:
    """Words ``first`` to ``first + n - 1`` (from 0) of ``text`` with the white space before each."""
    words = F.regexp_extract_all(text, F.lit(f"(?:{BLANKS})?[^\\x20\\x09-\\x0D]+"), F.lit(0))
    return F.array_join(F.slice(words, first.cast("int") + 1, n.cast("int")), "")


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The documents of a mix over ``source``: one row for each piece taken, with the input's columns.

    A piece that is not the whole document carries only its words. ``settings``
    are those of ``mix_sources``. A text without words takes part in no mix.
    """
    size = free_name(docs, "_size")
    sized = docs.withColumn(size, F.size(split_words(F.col("text"))).cast("long"))
    mixed = mix_sources(sized, size, "source", ["doc_id", "text"], **settings)
    piece = free_name(mixed, "_piece")
    each = mixed.withColumn(piece, F.explode("pieces"))
    part = F.when(F.col(f"{piece}.tokens") == F.col(size), F.col("text")).otherwise(
        cut_words(F.col("text"), F.col(f"{piece}.first_token"), F.col(f"{piece}.tokens"))
    )
    return each.withColumn("text", part).select(*docs.columns)


def mixture_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of 150% of the corpus takes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id",
        "source",
        F.xxhash64("text").alias("text_hash"),
        F.size(split_words(F.col("text"))).cast("long").alias("size"),
    )
    return mix_sources(stored(docs), "size", "source", ["doc_id", "text_hash"]).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "pieces"
    )
