"""Removing passages that an earlier document holds, with suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.columns import free_name
from ledgerline.llm.storage import stored
from ledgerline.llm.suffix_arrays import common_prefixes, suffix_array, words_at

LEAST_BYTES = 50
# Bytes of an anchor, and how many anchors start in a string of LEAST_BYTES.
GRAM = 20
PLACES = LEAST_BYTES - GRAM + 1
# Starts of strings that one stretch may hold.
MAX_STARTS = 64
PIECE = 1 << 20
# Text behind one bucket of anchors, and text of one suffix array.
BUCKET_BYTES, ARRAY_BYTES = 16 << 20, 2 << 20
# An anchor of more documents than this, or than this part of all, is dealt out by whole strings.
MANY_DOCUMENTS, MANY_PARTS = 100_000, 100_000
NO_ID = 2**63 - 1

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def stretches(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut the strings of LEAST_BYTES in ``text`` into stretches with one anchor: (first start, number of starts, anchor).

    The anchor of a string is the smallest hash of GRAM bytes in it, so equal strings have equal anchors, and
    neighbours mostly share theirs.
    """
    found = []
    for first in range(0, len(text) - LEAST_BYTES + 1, PIECE):
        data = np.frombuffer(text[first : first + PIECE + LEAST_BYTES - 1], np.uint8)
        words = words_at(data, len(data) - 7)
        n = len(data) - GRAM + 1
        hashes = words[:n] * _FACTORS[0]
        hashes ^= hashes >> np.uint64(31)
        hashes += words[8 : 8 + n] * _FACTORS[1]
        hashes ^= hashes >> np.uint64(29)
        hashes += words[GRAM - 8 : GRAM - 8 + n] * _FACTORS[2]
        hashes ^= hashes >> np.uint64(32)
        hashes *= _FACTORS[0]
        hashes ^= hashes >> np.uint64(29)
        width = 1
        while 2 * width <= PLACES:
            hashes = np.minimum(hashes[:-width], hashes[width:])
            width *= 2
        if width < PLACES:
            hashes = np.minimum(hashes[: width - PLACES], hashes[PLACES - width :])
        cuts = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
        sizes = np.diff(np.r_[cuts, len(hashes)])
        if sizes.max() > MAX_STARTS:
            parts = -(-sizes // MAX_STARTS)
            inner = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            cuts = np.repeat(cuts, parts) + inner * MAX_STARTS
            sizes = np.diff(np.r_[cuts, len(hashes)])
        found.append((cuts + first, sizes, hashes[cuts]))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    return tuple(np.concatenate(x) for x in zip(*found))


def cut_at(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts."""
    return np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, np.int64)


def shared_anchors(texts: DataFrame, n_buckets: int, many: int) -> DataFrame:
    """Anchors that several of ``texts`` (row, text) hold: (row, anchors), in any number of rows for each text.

    ``anchors`` packs the low halves of the hashes. Under row -1 stand anchors of more than ``many`` texts. A task that sees
    an anchor in several texts answers them itself and passes it on once with a count, so common anchors
    cost other tasks no more than rare ones.
    """

    def answers(rows: np.ndarray, anchors: np.ndarray) -> pa.RecordBatch:
        by = np.argsort(rows, kind="stable")
        rows, anchors = rows[by], anchors[by]
        cuts = cut_at(rows)
        packed = [x.tobytes() for x in np.split(anchors, cuts[1:])] if len(cuts) else []
        return pa.record_batch([pa.array(rows[cuts]), pa.array(packed, pa.binary())], ["row", "anchors"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, at = np.unique(batch.column(0).to_numpy(), return_index=True)
            column = batch.column(1)
            each = [np.unique(stretches(column[int(i)].as_py())[2]) for i in at]
            anchors = np.concatenate([*each, np.empty(0, np.uint64)])
            rows = np.repeat(rows, [len(x) for x in each])
            by = np.argsort(anchors, kind="stable")
            anchors, rows = anchors[by], rows[by]
            cuts = cut_at(anchors)
            counts = np.diff(np.r_[cuts, len(anchors)])
            several = np.repeat(counts > 1, counts)
            known = answers(rows[several], anchors[several].astype(np.uint32))
            pass_on = pa.array((known.column(0).to_numpy() % n_buckets).astype(np.int32))
            yield pa.record_batch([pass_on, known.column(0), known.column(1), pa.nulls(len(known), pa.binary())], names)
            one = np.where(counts > 1, -counts, rows[cuts])
            anchors = anchors[cuts]
            bucket = ((anchors >> np.uint64(32)) % np.uint64(n_buckets)).astype(np.int32)
            by = np.lexsort((one, bucket))
            bucket, anchors, one = bucket[by], anchors[by].astype(np.uint32), one[by]
            cuts = cut_at(bucket)
            if len(cuts):
                yield pa.record_batch(
                    [
                        pa.array(bucket[cuts]),
                        pa.nulls(len(cuts), pa.int64()),
                        pa.array([x.tobytes() for x in np.split(anchors, cuts[1:])], pa.binary()),
                        pa.array([x.tobytes() for x in np.split(one, cuts[1:])], pa.binary()),
                    ],
                    names,
                )

    def answer(table: pa.Table) -> pa.Table:
        known = table.filter(pc.is_valid(table["row"])).select(["row", "anchors"])
        table = table.filter(pc.is_null(table["row"]))
        if not len(table):
            return known
        anchors = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in table.column("anchors")])
        rows = np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in table.column("holders")])
        by = np.lexsort((rows, anchors))
        anchors, rows = anchors[by], rows[by]
        # Copies of one text in several batches are one text; counts are kept.
        new = np.r_[True, (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])] | (rows < 0)
        anchors, rows = anchors[new], rows[new]
        cuts = cut_at(anchors)
        total = np.add.reduceat(np.where(rows < 0, -rows, 1), cuts)
        size = np.diff(np.r_[cuts, len(anchors)])
        asking = np.repeat(total > 1, size) & (rows >= 0)
        common = anchors[cuts[total > many]]
        found = answers(np.r_[rows[asking], np.full(len(common), -1)], np.r_[anchors[asking], common])
        return pa.concat_tables([known, pa.Table.from_batches([found])])

    names = ["bucket", "row", "anchors", "holders"]
    gathered = texts.select("row", "text").mapInArrow(gather, "bucket int, row long, anchors binary, holders binary")
    return stored(gathered.groupBy("bucket").applyInArrow(answer, "row long, anchors binary"))


def candidates(texts: DataFrame, common: np.ndarray) -> DataFrame:
    """Stretches of ``texts`` (row, id, text, anchors) with one of the given anchors: (anchor, stretch, row, id, start).

    Under a ``common`` anchor each string is a stretch of its own and goes by its own hash, which spreads them.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces, found = [], []
            for k, (text, held) in enumerate(zip(batch.column(2), batch.column(3))):
                text = text.as_py()
                first, size, anchor = stretches(text)
                low = anchor.astype(np.uint32)
                wanted = np.isin(low, np.frombuffer(b"".join(held.as_py()), np.uint32))
                spread = wanted & np.isin(low, common) if len(common) else None
                if spread is not None and spread.any():
                    wanted &= ~spread
                    each = np.concatenate([np.arange(s, s + n) for s, n in zip(first[spread], size[spread])])
                    strings = [text[s : s + LEAST_BYTES] for s in each.tolist()]
                    own = np.array([int.from_bytes(blake2b(x, digest_size=8).digest(), "little") for x in strings], np.uint64)
                    pieces += strings
                    found.append((own, each, np.full(len(each), k)))
                first, last = first[wanted], first[wanted] + size[wanted] + LEAST_BYTES - 1
                pieces += [text[a:b] for a, b in zip(first.tolist(), last.tolist())]
                found.append((anchor[wanted], first, np.full(len(first), k)))
                if len(pieces) > 50_000 or k == len(batch) - 1:
                    anchors, starts, places = (np.concatenate(x) for x in zip(*found))
                    rows, ids = (batch.column(i).take(pa.array(places)) for i in (0, 1))
                    yield pa.record_batch([pa.array(anchors.view(np.int64)), pa.array(pieces, pa.binary()), rows, ids, pa.array(starts)], names)
                    pieces, found = [], []

    names = ["anchor", "stretch", "row", "id", "start"]
    return texts.mapInArrow(cut, "anchor long, stretch binary, row long, id long, start long")


def in_runs(values: np.ndarray, pieces: np.ndarray) -> pa.Array:
    """The ``values`` of each piece, given by where it starts, as packed pairs of run length and value."""
    new = np.r_[True, values[1:] != values[:-1]]
    new[pieces] = True
    cuts = np.flatnonzero(new)
    pairs = np.stack([np.diff(np.r_[cuts, len(values)]), values[cuts]], axis=1)
    offsets = np.r_[np.searchsorted(cuts, pieces), len(cuts)] * pairs.strides[0]
    return pa.Array.from_buffers(pa.large_binary(), len(pieces), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(pairs)]).cast(pa.binary())


def first_holders(pieces: list[bytes], ids: np.ndarray) -> np.ndarray:
    """For every string of LEAST_BYTES in each piece in turn, the smallest id of a piece that holds it.

    The pieces are dealt into suffix arrays of limited size. In each, neighbours that share LEAST_BYTES are equal strings.
    What the arrays found is merged by binary search of their sorted strings.
    """
    sizes = np.array([len(p) for p in pieces])
    part = (np.cumsum(sizes) - sizes) // ARRAY_BYTES
    arrays = []
    for first, last in zip(cuts := cut_at(part), np.r_[cuts[1:], len(pieces)]):
        text = np.frombuffer(b"".join(pieces[first:last]), np.uint8)
        own = sizes[first:last]
        holder = np.repeat(ids[first:last], own)
        left = np.repeat(np.cumsum(own), own) - np.arange(len(text))
        order = suffix_array(text)
        group = np.cumsum(common_prefixes(text, order, LEAST_BYTES) < LEAST_BYTES)
        whole = left[order] >= LEAST_BYTES
        order, group = order[whole], group[whole]
        heads = cut_at(group)
        least = np.minimum.reduceat(holder[order], heads)
        strings = np.ndarray((len(text) - LEAST_BYTES + 1,), f"S{LEAST_BYTES}", text, strides=(1,))[order[heads]]
        number = np.empty(len(text), np.int64)
        number[order] = np.repeat(np.arange(len(heads)), np.diff(np.r_[heads, len(order)]))
        arrays.append((strings, least, number[left >= LEAST_BYTES]))
    for i, (strings, least, *_) in enumerate(arrays):
        for others, theirs, *_ in arrays[:i]:
            at = np.minimum(np.searchsorted(others, strings), len(others) - 1)
            same = others[at] == strings
            lower = np.minimum(least[same], theirs[at[same]])
            least[same] = lower
            theirs[at[same]] = lower
    return np.concatenate([least[number] for _, least, number in arrays])


def repeated_passages(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Find every byte that lies in a string of LEAST_BYTES which a document of smaller id holds too.

    Adds ``kept``, the UTF-8 bytes that remain, and ``removed``, the maximal removed runs as (start, end) in bytes; input columns of
    these names are replaced. Strings are compared as the texts came, not as they are left. Null texts are empty. A
    document without an id comes after all others. Rows of equal id take nothing from each other.

    Of equal texts only the first one is searched; the others go whole. Short anchors tell which stretches can repeat at all. These are dealt out by anchor, equal ones once, and
    suffix arrays find the first holder of each string in them.
    """
    docs = docs.drop("kept", "removed")
    names: list[str] = []
    for stem in ("_row", "_hits", "_first", "_cut", "_check"):
        names.append(free_name(docs, stem, names))
    row, hits, first, cut, check = names
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    own = F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID))
    # Two hashes recognise equal texts: the first one names a text, and both together tell texts apart.
    keyed = docs.withColumn(row, F.xxhash64("text").bitwiseAND(NO_ID)).withColumn(check, F.xxhash64(F.lit(1), "text"))
    leads = stored(keyed.groupBy(row, check).agg(F.min(own).alias(first)))
    texts = keyed.select(F.col(row).alias("row"), text.alias("text"))
    n_bytes, n_texts = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count(F.lit(1))).first()
    n_buckets = int(n_bytes // BUCKET_BYTES) + 1
    shared = shared_anchors(texts, n_buckets, max(MANY_DOCUMENTS, n_texts // MANY_PARTS))
    common = [np.frombuffer(r.anchors, np.uint32) for r in shared.filter("row = -1").select("anchors").collect()]
    asked = shared.filter("row >= 0").groupBy(F.col("row").alias(row)).agg(F.collect_list("anchors").alias(hits))
    held = keyed.join(leads.join(asked, row), [row, check]).filter(own == F.col(first)).select(F.col(row).alias("row"), own.alias("id"), text.alias("text"), F.col(hits).alias("anchors"))
    found = candidates(held, np.concatenate([*common, np.empty(0, np.uint32)])).withColumn("digest", F.xxhash64("stretch"))

    def holders(table: pa.Table) -> pa.Table:
        stretches = table.column("stretch").to_pylist()
        least = first_holders(stretches, table.column("id").to_numpy())
        starts = np.cumsum([0] + [len(x) - LEAST_BYTES + 1 for x in stretches[:-1]])
        lowest = pa.array(np.minimum.reduceat(least, starts))
        columns = [table.column("anchor"), table.column("digest"), lowest, in_runs(least, starts)]
        return pa.table(columns, ["anchor", "digest", "lowest", "holders"]).filter(pc.less(lowest, table.column("most").combine_chunks()))

    distinct = found.groupBy("anchor", "stretch").agg(F.min("id").alias("id"), F.max("id").alias("most")).withColumn("digest", F.xxhash64("stretch"))
    bucket = F.pmod(F.shiftright("anchor", 7), F.lit(n_buckets))
    # Stretches go out whole to be judged; on the way back to the texts they go by their hashes.
    judged = stored(distinct.groupBy(bucket.alias("bucket")).applyInArrow(holders, "anchor long, digest long, lowest long, holders binary"))
    covered = (
        found.select("anchor", "digest", "row", "id", "start")
        .join(judged.hint("merge"), ["anchor", "digest"])
        .filter("lowest < id")
        .groupBy(F.col("row").alias(row), F.col("id").alias(first))
        .agg(F.collect_list(F.struct("start", "holders")).alias(hits))
    )
    trim = F.pandas_udf(without_repeats, "kept binary, removed array<struct<start:long,end:long>>")
    return (
        keyed.join(leads.join(covered, [row, first], "left"), [row, check])
        .withColumn(cut, trim(text, own, F.col(first), F.col(f"{hits}.start"), F.col(f"{hits}.holders")))
        .select(*docs.columns, f"{cut}.kept", f"{cut}.removed")
    )


def without_repeats(texts: pd.Series, ids: pd.Series, firsts: pd.Series, starts: pd.Series, holders: pd.Series) -> pd.DataFrame:
    """Cut from each text the strings that a smaller id holds.

    ``firsts``: the smallest id with the same text. The strings from each start on have ``holders`` in turn, packed by ``in_runs``.
    """
    kept, removed = [], []
    for text, own, first, places, packed in zip(texts, ids, firsts, starts, holders):
        runs = []
        if first < own and len(text) >= LEAST_BYTES:
            runs, text = [{"start": 0, "end": len(text)}], b""
        elif places is not None:
            size, holder = np.frombuffer(b"".join(packed), np.int64).reshape(-1, 2).T
            pairs = np.array([len(x) // 16 for x in packed])
            ahead = np.cumsum(size) - size
            begin = ahead + np.repeat(np.asarray(places) - ahead[np.cumsum(pairs) - pairs], pairs)
            gone = holder < own
            change = np.zeros(len(text) + 1, np.int64)
            np.add.at(change, begin[gone], 1)
            np.add.at(change, (begin + size + LEAST_BYTES - 1)[gone], -1)
            inside = np.cumsum(change[:-1]) > 0
            text = np.frombuffer(text, np.uint8)[~inside].tobytes()
            edges = np.flatnonzero(np.diff(np.r_[False, inside, False].astype(np.int8)))
            runs = [{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()]
        kept.append(text)
        removed.append(runs)
    return pd.DataFrame({"kept": kept, "removed": removed})


def passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses when passages that an earlier one holds are removed."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return repeated_passages(docs).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
