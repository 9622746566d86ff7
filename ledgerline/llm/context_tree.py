"""Byte-level language model by context-tree weighting."""

from __future__ import annotations

from collections.abc import Iterator
from math import log, pi
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored

DEPTH = 5
# Bytes with their contexts whose probabilities every worker holds; those of others are joined.
FREQUENT_GRAMS = 300_000
SLOT_BITS = 21
# No gram: these hold six bytes.
NO_GRAM = np.uint64(2**64 - 1)
# Ends every text; no UTF-8 text holds this byte.
END = 0xFF
PIECE = 1 << 21
# Last bytes of a context by which longer ones are dealt to tasks, and how many grams a task takes at a time.
NEAR = 3
BUCKET_GRAMS = 100_000
LOG_TWO, LOG_PI, LOG_TWO_PI = log(2), log(pi), log(2 * pi)


def byte_stream(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts in a row, A-Z as small letters, each behind ``depth`` blanks and before END; where each begins."""
    texts = pc.ascii_lower(pc.fill_null(texts, "")).cast(pa.large_string()).cast(pa.large_binary())
    blanks, end = pa.scalar(b" " * depth, pa.large_binary()), pa.scalar(bytes([END]), pa.large_binary())
    joined = pc.binary_join_element_wise(blanks, texts, end, pa.scalar(b"", pa.large_binary()))
    starts = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset : joined.offset + len(joined) + 1]
    return np.frombuffer(joined.buffers()[2] or b"", np.uint8), starts


def codes(stream: np.ndarray, starts: np.ndarray, first: int, last: int, depth: int) -> np.ndarray:
    """Every byte at ``first`` to ``last`` that a text or its end puts there, below the ``depth`` bytes before it."""
    found = np.zeros(last - first, np.uint64)
    for back in range(depth, -1, -1):
        found <<= np.uint64(8)
        found |= stream[first - back : last - back]
    return found[~is_padding(starts, first, last, depth)]


def is_padding(starts: np.ndarray, first: int, last: int, depth: int) -> np.ndarray:
    """Which places from ``first`` to ``last`` hold the blanks before a text."""
    near = starts[np.searchsorted(starts, first - depth) : np.searchsorted(starts, last)]
    places = (near[:, None] + np.arange(depth)).ravel() - first
    padding = np.zeros(last - first, bool)
    padding[places[(places >= 0) & (places < last - first)]] = True
    return padding


def gram_counts(docs: DataFrame, depth: int = DEPTH) -> DataFrame:
    """How often each byte follows each ``depth`` bytes in all texts: (gram, n), the byte lowest in ``gram``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, totals = np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in batches:
            stream, starts = byte_stream(batch.column(0), depth)
            for first in range(depth, len(stream), PIECE):
                found = np.sort(codes(stream, starts, first, min(first + PIECE, len(stream)), depth))
                cuts = np.flatnonzero(np.r_[True, found[1:] != found[:-1]]) if len(found) else np.empty(0, np.int64)
                grams, totals = add_counts(grams, totals, found[cuts], np.diff(np.r_[cuts, len(found)]))
                if len(grams) > 2 * PIECE:
                    yield pa.record_batch([grams.astype(np.int64), totals], ["gram", "n"])
                    grams, totals = grams[:0], totals[:0]
        yield pa.record_batch([grams.astype(np.int64), totals], ["gram", "n"])

    counted = docs.select("text").mapInArrow(count, "gram long, n long")
    return counted.groupBy("gram").agg(F.sum("n").alias("n"))


def add_counts(keys: np.ndarray, totals: np.ndarray, more: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sums of two lists of counts with sorted keys."""
    every = np.concatenate([keys, more])
    order = np.argsort(every, kind="stable")
    every, each = every[order], np.concatenate([totals, counts])[order]
    cuts = np.flatnonzero(np.r_[True, every[1:] != every[:-1]]) if len(every) else np.empty(0, np.int64)
    return every[cuts], np.add.reduceat(each, cuts) if len(cuts) else each


def log_gamma(x, log):
    """Logarithm of the gamma function for x >= 0.5, by Stirling's series after a shift; ``log`` suits columns or arrays."""
    shifted = x + 6
    product = x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5)
    series = 1 / (12 * shifted) - 1 / (360 * shifted * shifted * shifted) + 1 / (1260 * shifted * shifted * shifted * shifted * shifted)
    return (shifted - 0.5) * log(shifted) - shifted + 0.5 * LOG_TWO_PI + series - log(product)


def block_probability(zeros, ones, log):
    """Log probability that the Krichevsky-Trofimov estimator gives to a sequence with these counts."""
    return log_gamma(zeros + 0.5, log) + log_gamma(ones + 0.5, log) - log_gamma(zeros + ones + 1.0, log) - LOG_PI


class Level(NamedTuple):
    """One of the eight choices of a byte in all contexts of one length, in order of ``nodes``.

    A node has the last bytes of the context on top, then the bits of the byte already chosen behind a leading 1, then
    the bytes further back. ``of`` says which node each node of the next longer contexts (of the longest: each gram) belongs to.
    """

    nodes: np.ndarray
    of: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    own: np.ndarray
    weighted: np.ndarray


def long_levels(grams: np.ndarray, n: np.ndarray, k: int, depth: int) -> tuple[np.ndarray, list[Level]]:
    """Choice ``k`` in the contexts of ``depth`` bytes and fewer, down to NEAR: what each explains alone and with its extensions.

    Also returns the order of grams that the longest contexts refer to. It puts the nodes of every length side by side.
    """
    nodes = grams & ((1 << 8 * (NEAR + 1)) - 256) | (1 << k) + ((grams & 255) >> (8 - k))
    for d in range(NEAR, depth):
        nodes = nodes << 8 | (grams >> 8 * (d + 1)) & 255
    order = np.argsort(nodes)
    nodes, n = nodes[order], n[order].astype(float)
    ones = n * ((grams[order] >> (7 - k)) & 1)
    zeros = n - ones
    levels: list[Level] = []
    for d in range(depth, NEAR - 1, -1):
        new = np.r_[True, nodes[1:] != nodes[:-1]]
        starts = np.flatnonzero(new)
        nodes, zeros, ones = nodes[starts], np.add.reduceat(zeros, starts), np.add.reduceat(ones, starts)
        own = weighted = block_probability(zeros, ones, np.log)
        if levels:
            weighted = np.logaddexp(own, np.add.reduceat(levels[-1].weighted, starts)) - LOG_TWO
        levels.append(Level(nodes, np.cumsum(new) - 1, zeros, ones, own, weighted))
        nodes = nodes >> 8
    return order, levels


def near_level(table: pa.Table, depth: int) -> pa.Table:
    """The nodes of NEAR bytes over the grams (gram, n) of whole such contexts."""
    grams, n = table["gram"].to_numpy().astype(np.uint64), table["n"].to_numpy()
    last = [long_levels(grams, n, k, depth)[1][-1] for k in range(8)]
    columns = [np.concatenate([getattr(x, name) for x in last]) for name in ("nodes", "zeros", "ones", "own", "weighted")]
    return pa.table([columns[0].astype(np.int64), *columns[1:]], ["node", "zeros", "ones", "own", "weighted"])


def finished_grams(table: pa.Table, above: pa.Table, depth: int) -> pa.Table:
    """The probability of each gram, given what the contexts of up to NEAR bytes (``above``) settled."""
    grams, n = table["gram"].to_numpy().astype(np.uint64), table["n"].to_numpy()
    above = above.sort_by("node")
    nodes = above["node"].to_numpy().astype(np.uint64)
    total = np.zeros(len(grams))
    for k in range(8):
        order, levels = long_levels(grams, n, k, depth)
        at = np.searchsorted(nodes, levels[-1].nodes)
        settled, still_open, chance = (above[x].to_numpy()[at] for x in ("settled", "open", "chance"))
        for level, shorter in zip(levels[-2::-1], levels[:0:-1]):
            settled, still_open, chance = settled[shorter.of], still_open[shorter.of], chance[shorter.of]
            seen = level.zeros + level.ones
            estimate = (level.ones + 0.5) / (seen + 1)
            stop = 1.0 if level is levels[0] else np.exp(np.minimum(level.own - LOG_TWO - level.weighted, 0))
            # Where nothing was seen, the shorter contexts decide.
            settled = np.where(seen > 0, settled + still_open * stop * estimate, settled)
            still_open = np.where(seen > 0, still_open * (1 - stop), still_open)
            chance = np.where(seen > 0, settled + still_open * estimate, chance)
        chance = np.clip(chance, 1e-12, 1 - 1e-12)[levels[0].of]
        total[order] += np.log10(np.where((grams[order] >> (7 - k)) & 1 == 1, chance, 1 - chance))
    return pa.table([table["gram"], table["n"], pa.array(total)], ["gram", "n", "log_probability"])


def gram_probabilities(training: DataFrame, others: DataFrame, depth: int = DEPTH) -> DataFrame:
    """Log10 probability of each byte after its context, for all that occur in any text: (gram, n, log_probability).

    Only ``training`` counts in ``n`` and in the model. A byte is eight binary choices. For each, every
    context of up to ``depth`` bytes (more than NEAR) holds the zeros and ones seen so far; all depths are mixed by how well
    each explained the training text against its longer contexts. A choice never seen in a context
    is left to the shorter ones.

    All contexts take part. The longest go, one row for each gram, to the task that holds their last NEAR bytes, which
    works out their part of the tree; the shorter ones, far fewer, are rows of one table for each length.
    """
    unseen = gram_counts(others, depth).withColumn("n", F.lit(0).cast("long"))
    grams = stored(gram_counts(training, depth).union(unseen).groupBy("gram").agg(F.sum("n").alias("n")))
    n_buckets = grams.count() // BUCKET_GRAMS + 1

    def bucket(column: str) -> Column:
        return F.pmod(F.xxhash64(F.shiftright(column, 8).bitwiseAND((1 << 8 * NEAR) - 1)), F.lit(n_buckets)).alias("bucket")

    nodes = "node long, zeros double, ones double, own double, weighted double"
    levels = [stored(grams.groupBy(bucket("gram")).applyInArrow(lambda table: near_level(table, depth), nodes))]
    # From these contexts up: what a context explains alone, and what its extensions explain together.
    high, low = F.greatest("own", "below"), F.least("own", "below")
    for d in range(NEAR - 1, -1, -1):
        shorter = F.col("node").bitwiseAND((1 << 8 * (d + 1)) - 1).alias("node")
        level = levels[-1].groupBy(shorter).agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("weighted").alias("below"))
        mixed = high + F.log1p(F.exp(low - high)) - LOG_TWO
        own = block_probability(F.col("zeros"), F.col("ones"), F.log)
        levels.append(stored(level.withColumn("own", own).withColumn("weighted", mixed).drop("below")))
    # From the empty context down: what is settled so far, and the share still open.
    seen = F.col("zeros") + F.col("ones")
    estimate = (F.col("ones") + 0.5) / (seen + 1)
    above = None
    for d, level in enumerate(reversed(levels)):
        if above is None:
            level = level.withColumns({"settled": F.lit(0.0), "open": F.lit(1.0), "chance": F.lit(0.5)})
        else:
            shorter = F.col("node").bitwiseAND((1 << 8 * d) - 1)
            level = level.withColumn("shorter", shorter).join(above.withColumnRenamed("node", "shorter"), "shorter")
        stop = F.exp(F.least(F.col("own") - LOG_TWO - F.col("weighted"), F.lit(0.0)))
        settled = F.col("settled") + F.col("open") * stop * estimate
        still_open = F.col("open") * (1 - stop)
        above = level.select(
            "node",
            F.when(seen > 0, settled).otherwise(F.col("settled")).alias("settled"),
            F.when(seen > 0, still_open).otherwise(F.col("open")).alias("open"),
            F.when(seen > 0, settled + still_open * estimate).otherwise(F.col("chance")).alias("chance"),
        )
    finished = grams.groupBy(bucket("gram")).cogroup(above.groupBy(bucket("node")))
    return stored(finished.applyInArrow(lambda table, shorter: finished_grams(table, shorter, depth), "gram long, n long, log_probability double"))


def slot_of(grams: np.ndarray) -> np.ndarray:
    """Place of each gram in a table of 2 ** SLOT_BITS."""
    return ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


class FrequentGrams:
    """Probabilities of the most frequent bytes with their contexts, most frequent first."""

    def __init__(self, grams: np.ndarray, log_probability: np.ndarray, depth: int):
        self.grams, self.log_probability, self.depth = grams, log_probability, depth

    def slots(self) -> tuple[np.ndarray, np.ndarray]:
        """A table of grams by their hash, and their probabilities. Of several in one slot the most frequent stays; the others count as rare."""
        held, chances = np.full(1 << SLOT_BITS, NO_GRAM), np.zeros(1 << SLOT_BITS)
        at = slot_of(self.grams[::-1])
        held[at], chances[at] = self.grams[::-1], self.log_probability[::-1]
        return held, chances

    @classmethod
    def of(cls, probabilities: DataFrame, n: int, depth: int = DEPTH) -> FrequentGrams:
        top = probabilities.orderBy(F.desc("n"), "gram").limit(n).select("gram", "log_probability").toArrow()
        return cls(top["gram"].to_numpy().astype(np.uint64), top["log_probability"].to_numpy(), depth)

    def score(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """For each text with its end: the sum over frequent grams, and the list of all others (gram, times)."""
        stream, starts = byte_stream(texts, self.depth)
        held, chances = self.slots()
        totals = np.zeros(len(texts))
        rest_of, rest = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
        for first in range(self.depth, len(stream), PIECE):
            last = min(first + PIECE, len(stream))
            found = codes(stream, starts, first, last, self.depth)
            places = np.flatnonzero(~is_padding(starts, first, last, self.depth)) + first
            text = np.searchsorted(starts, places, side="right") - 1
            at = slot_of(found)
            known = held[at] == found
            totals += np.bincount(text[known], chances[at[known]], len(texts))
            rest_of.append(text[~known])
            rest.append(found[~known])
        of, grams = np.concatenate(rest_of), np.concatenate(rest)
        order = np.lexsort([grams, of])
        of, grams = of[order], grams[order]
        new = np.flatnonzero(np.r_[True, (of[1:] != of[:-1]) | (grams[1:] != grams[:-1])]) if len(of) else np.empty(0, np.int64)
        times = np.diff(np.r_[new, len(of)])
        ends = np.searchsorted(of[new], np.arange(len(texts) + 1)).astype(np.int32)
        pairs = pa.StructArray.from_arrays([pa.array(grams[new].astype(np.int64)), pa.array(times.astype(np.int64))], ["gram", "times"])
        return totals, pa.ListArray.from_arrays(pa.array(ends), pairs)
