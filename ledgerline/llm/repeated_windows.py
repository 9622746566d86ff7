"""Removing passages of a number of words that an earlier document holds too.

Consecutive windows of words that share their smallest short word sequence, the minimiser, travel as one packed string
to the bucket of that sequence. Equal windows have equal minimisers, so each bucket finds its equal windows alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.columns import free_name
from ledgerline.llm.word_windows import run_hashes, run_minima, smallest_holders, window_hashes, word_hashes

WINDOW = 13
MINIMISER = 3
# Text that a task handles at once, and words whose windows share a bucket.
CHUNK_BYTES = 4 << 20
BUCKET_WORDS = 2_000_000
# Sequences that make up this share of a chunk's words are counted over all chunks. They come last in the order of
# minimisers, so that no bucket gets a large share of all windows. There can be few of them, whatever the input.
FREQUENT = 1e-4
LATE = np.uint64(1 << 63)
# Most windows in one packed string: a text that repeats one word stays in pieces.
LONGEST = 200
NO_ID = (1 << 63) - 1

PACKED = "bucket int, ids array<long>, prints array<int>, starts array<int>, words array<int>, text binary, size int"
FOUND = "id long, print int, start int, end int"


class Chunk:
    """Some documents' words in one packed text, documents in the order of their ids."""

    def __init__(self, table: pa.Table) -> None:
        self.ids = table.column(0).to_numpy()
        order = np.argsort(self.ids, kind="stable")
        texts = table.column(2).take(pa.array(order)).to_pylist()
        self.ids, self.prints = self.ids[order], table.column(1).to_numpy()[order]
        split = [t.split() for t in texts]
        self.sizes = np.array([len(w) for w in split], np.int64)
        self.text = b"".join([b" ".join(w) + b" " for w in split if w])
        data = np.frombuffer(self.text, np.uint8)
        self.ends = np.flatnonzero(data == 32)
        self.hashes = word_hashes(data, self.ends)
        self.offsets = np.cumsum(self.sizes) - self.sizes

    def sequences(self) -> np.ndarray:
        return run_hashes(self.hashes, MINIMISER) >> np.uint64(1)


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    held, size = [], 0
    for batch in batches:
        lengths = np.diff(np.r_[0, np.cumsum([len(x) for x in batch.column(2).to_pylist()])])
        at = 0
        for i, length in enumerate(lengths.tolist()):
            size += length
            if size >= CHUNK_BYTES:
                yield Chunk(pa.Table.from_batches([*held, batch.slice(at, i + 1 - at)]))
                held, size, at = [], 0, i + 1
        if at < batch.num_rows:
            held.append(batch.slice(at))
    if held:
        yield Chunk(pa.Table.from_batches(held))


def frequent_sequences(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Short word sequences that make up a fair share of all, and the number of all words."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            found, counts = np.unique(chunk.sequences(), return_counts=True)
            often = counts >= max(2, FREQUENT * len(chunk.hashes))
            columns = [pa.array(np.r_[-1, found[often].astype(np.int64)]), pa.array(np.r_[len(chunk.hashes), counts[often]])]
            yield pa.RecordBatch.from_arrays(columns, ["sequence", "count"])

    counted = texts.mapInArrow(tally, "sequence long, count long").groupBy("sequence").agg(F.sum("count").alias("count"))
    # No more than this many can have their share, and the row of all words counts most.
    rows = counted.orderBy(F.desc("count"), "sequence").limit(int(1 / FREQUENT) + 1).collect()
    n_words = sum(r["count"] for r in rows if r.sequence == -1)
    rows = [r for r in rows if r.sequence != -1 and r["count"] >= FREQUENT * n_words]
    return np.sort(np.array([r.sequence for r in rows], np.uint64)), n_words


def runs(ids: np.ndarray, prints: np.ndarray, places: np.ndarray, owners: np.ndarray) -> list[np.ndarray]:
    """Covered words as (id, print, start, end), from the windows' first words and the texts that they are in."""
    cuts = np.flatnonzero((np.diff(places) != 1) | (np.diff(owners) != 0)) + 1
    begin, last = (np.r_[0, cuts], np.r_[cuts, len(places)] - 1) if len(places) else (places, places)
    return [ids[owners[begin]], prints[owners[begin]], places[begin], places[last] + WINDOW]


def packed_windows(texts: DataFrame, late: np.ndarray, n_buckets: int) -> DataFrame:
    """The texts' windows as packed strings in buckets, many to a row.

    Windows that an earlier text of the same chunk holds stay behind: of a passage that many documents share, a chunk
    sends on one. Their words go along as rows without text, as already known to be covered.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zstd = pa.Codec("zstd", compression_level=3)
        for chunk in chunks(batches):
            order = chunk.sequences()
            if len(late):
                order[late[np.minimum(np.searchsorted(late, order), len(late) - 1)] == order] |= LATE
            least = run_minima(order, WINDOW - MINIMISER + 1)
            owner = np.repeat(np.arange(len(chunk.ids)), np.maximum(chunk.sizes - WINDOW + 1, 0))
            spare = np.cumsum(np.maximum(chunk.sizes - WINDOW + 1, 0)) - np.maximum(chunk.sizes - WINDOW + 1, 0)
            inside = np.arange(len(owner)) - spare[owner]
            windows = chunk.offsets[owner] + inside
            own = chunk.ids[owner]
            known = smallest_holders(chunk.text, chunk.ends, windows, WINDOW, run_hashes(chunk.hashes, WINDOW)[windows], own) < own
            rows = []
            if known.any():
                ids, prints, starts, ends = runs(chunk.ids, chunk.prints, inside[known], owner[known])
                rows.append((int(ids[0] % n_buckets), ids, prints, starts, ends - starts, None, 0))
            windows, inside, owner = windows[~known], inside[~known], owner[~known]
            if len(windows):
                minimiser = least[windows]
                new = (np.diff(windows) != 1) | (np.diff(owner) != 0) | (np.diff(minimiser) != 0)
                begin = np.flatnonzero(np.r_[True, new])
                sizes = np.diff(np.r_[begin, len(windows)])
                pieces = -(-sizes // LONGEST)
                part = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                begin, sizes = np.repeat(begin, pieces) + part * LONGEST, np.minimum(np.repeat(sizes, pieces) - part * LONGEST, LONGEST)
                bucket = (minimiser[begin] % np.uint64(n_buckets)).astype(np.int64)
                sort = np.argsort(bucket, kind="stable")
                begin, words, bucket = begin[sort], (sizes + WINDOW - 1)[sort], bucket[sort]
                starts = np.r_[0, chunk.ends + 1]
                left, right = starts[windows[begin]].tolist(), starts[windows[begin] + words].tolist()
                edges = np.r_[np.flatnonzero(np.r_[True, np.diff(bucket) != 0]), len(bucket)].tolist()
                for a, b in zip(edges, edges[1:]):
                    text = b"".join([chunk.text[i:j] for i, j in zip(left[a:b], right[a:b])])
                    of = owner[begin[a:b]]
                    rows.append((bucket[a], chunk.ids[of], chunk.prints[of], inside[begin[a:b]], words[a:b], zstd.compress(text, asbytes=True), len(text)))
            kinds = [pa.int32(), pa.list_(pa.int64()), *[pa.list_(pa.int32())] * 3, pa.binary(), pa.int32()]
            names = [c.split()[0] for c in PACKED.split(", ")]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return texts.mapInArrow(pack, PACKED)


def covered_words(table: pa.Table) -> pa.Table:
    """The words of one bucket's packed strings that lie in a window which a smaller id holds too."""
    known = table.filter(table.column("text").is_null())
    table = table.filter(table.column("text").is_valid())
    column = lambda t, name: np.concatenate([c.flatten().to_numpy() for c in t.column(name).chunks] or [np.empty(0, np.int64)])
    found = [[column(known, c) for c in ("ids", "prints", "starts", "words")]]
    found[0][3] = found[0][2] + found[0][3]
    if table.num_rows:
        ids, prints, starts, words = (column(table, c).astype(np.int64) for c in ("ids", "prints", "starts", "words"))
        packed = zip(table.column("text"), table.column("size").to_pylist())
        text = b"".join([pa.decompress(t.as_buffer(), n, "zstd", asbytes=True) for t, n in packed])
        del table
        # A bucket has far more words and windows than bytes to spare, so their numbers take 32 bits where these do.
        kind = np.int32 if len(text) < 1 << 31 else np.int64
        ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 32).astype(kind)
        order = np.argsort(ids, kind="stable").astype(kind)
        sizes = (words - WINDOW + 1)[order]
        owner = np.repeat(order, sizes)
        inside = np.arange(len(owner), dtype=kind)
        inside -= np.repeat((np.cumsum(sizes) - sizes).astype(kind), sizes)
        windows = (np.cumsum(words) - words).astype(kind)[owner]
        windows += inside
        hashes = window_hashes(text, ends, WINDOW)[windows]
        own = ids[owner]
        hit = np.flatnonzero(smallest_holders(text, ends, windows, WINDOW, hashes, own) < own)
        found.append(runs(ids, prints, starts[owner[hit]] + inside[hit], owner[hit]))
    columns = [np.concatenate(c) for c in zip(*found)]
    return pa.table([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int32(), pa.int32(), pa.int32()))], ["id", "print", "start", "end"])


def without_covered(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
    """Count the words of each text, and join those outside the given runs by one space."""
    kept, counts, removed = [], [], []
    for text, begin, end in zip(texts, starts, ends):
        words = text.split()
        counts.append(len(words))
        gone: list[dict] = []
        if begin is not None:
            for a, b in sorted(zip(begin.tolist(), end.tolist())):
                if gone and a <= gone[-1]["end"]:
                    gone[-1]["end"] = max(b, gone[-1]["end"])
                else:
                    gone.append({"start": a, "end": b})
            for run in reversed(gone):
                del words[run["start"] : run["end"]]
        removed.append(gone)
        kept.append(b" ".join(words).decode())
    return pd.DataFrame({"kept": kept, "n_words": counts, "removed": removed})


def repeated_windows(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Remove every word that lies in a window of WINDOW words which a document of smaller id holds too.

    Adds ``n_words``, ``kept``, the words that remain joined by one space, and ``removed``, the maximal removed runs as
    (start, end) in words; input columns of these names are replaced. Words stand between blanks and count as they are.
    Windows are compared as the texts came, not as they are left. Null texts have no words. A document without an id
    comes after all others. Rows of equal id take nothing from each other.
    """
    docs = docs.drop("n_words", "kept", "removed")
    names: list[str] = []
    for stem in ("_own", "_print", "_starts", "_ends", "_cut"):
        names.append(free_name(docs, stem, names))
    own, mark, starts, ends, cut = names
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    keyed = docs.withColumns({own: F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)), mark: F.hash("text")})
    texts = keyed.select(F.col(own).alias("id"), F.col(mark).alias("print"), text.alias("text"))
    late, n_words = frequent_sequences(texts)
    packed = packed_windows(texts, late, n_words // BUCKET_WORDS + 1)
    covered = packed.groupBy("bucket").applyInArrow(covered_words, FOUND).distinct()
    per_text = covered.groupBy(F.col("id").alias(own), F.col("print").alias(mark)).agg(
        F.collect_list(F.struct("start", "end")).alias(starts)
    ).select(own, mark, F.col(f"{starts}.start").alias(starts), F.col(f"{starts}.end").alias(ends))
    trim = F.pandas_udf(without_covered, "kept string, n_words long, removed array<struct<start:int,end:int>>")
    return keyed.join(per_text, [own, mark], "left").withColumn(cut, trim(text, starts, ends)).select(
        *docs.columns, f"{cut}.n_words", f"{cut}.kept", f"{cut}.removed"
    )


def window_report(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses when passages that an earlier one holds are removed."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return repeated_windows(docs).select("doc_id", "n_words", n_removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
