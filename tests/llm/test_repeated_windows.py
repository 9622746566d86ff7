"""Removed passages against comparing every window with every text."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from ledgerline.llm import repeated_windows as rw
from ledgerline.llm import word_windows as ww


def by_brute_force(rows):
    order = [rw.NO_ID if i is None else i for i, _ in rows]
    words = [(t or "").encode().split() for _, t in rows]
    windows = [{tuple(w[i : i + 13]) for i in range(len(w) - 12)} for w in words]
    found = []
    for own, mine in zip(order, words):
        gone = set()
        for i in range(len(mine) - 12):
            if any(o < own and tuple(mine[i : i + 13]) in theirs for o, theirs in zip(order, windows)):
                gone.update(range(i, i + 13))
        found.append((len(mine), b" ".join(w for i, w in enumerate(mine) if i not in gone).decode(), len(gone)))
    return found


def made_up_rows():
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdeé ", k=rng.randint(1, 6))) for _ in range(60)]

    def prose(n):
        return "".join(rng.choice(words) + rng.choice([" ", "  ", "\n", "\t ", "\x0b"]) for _ in range(n))

    passage, line = prose(40), prose(15)
    texts = [prose(20) + passage + prose(20), " ".join(passage.split()[5:30]), "x " * 900, "y " + "x " * 90, None, "", " \n", "short", prose(12), prose(13)]
    texts += [prose(rng.randint(0, 20)) + line + prose(rng.randint(0, 20)) for _ in range(15)]
    whole = prose(70)
    texts += [whole, whole, whole + "!", whole.replace(" ", "  ")]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    return rows + [(3, "y " + "x " * 90), (3, passage), (None, passage), (None, passage), (0, whole)]


@pytest.mark.parametrize("settings", [{}, {"CHUNK_BYTES": 500, "BUCKET_WORDS": 300, "FREQUENT": 0.01}, {"CHUNK_BYTES": 1, "LONGEST": 3}])
def test_repeated_windows(spark, monkeypatch, settings):
    for name, value in settings.items():
        monkeypatch.setattr(rw, name, value)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, kept string, _own int").repartition(3)
    out = rw.repeated_windows(docs).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1] or "", r[2:])
    got = [(r.doc_id, r.text, r.n_words, r.kept, sum(s.end - s.start for s in r.removed)) for r in out]
    assert sorted(got, key=key) == sorted(((*r, *b) for r, b in zip(rows, by_brute_force(rows))), key=key)
    assert all(r["_own"] == 1 for r in out)


def test_equal_hashes_are_told_apart():
    rng = np.random.default_rng(2)
    words = [bytes([97 + x]) for x in rng.integers(0, 3, 400)]
    text = b" ".join(words) + b" "
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
    windows, ids = np.arange(396), np.arange(396) // 40
    for hashes in (ww.run_hashes(ww.word_hashes(np.frombuffer(text, np.uint8), ends), 5)[windows], windows % 7 * 0, ):
        held = [tuple(words[i : i + 5]) for i in windows]
        expected = [min(j for k, j in zip(held, ids) if k == h) for h in held]
        assert ww.smallest_holders(text, ends, windows, 5, hashes.astype(np.uint64), ids.copy()).tolist() == expected


def test_hashes_do_not_depend_on_the_place(monkeypatch):
    text = b"one two one two " + b"z" * 300 + b" one "
    data = np.frombuffer(text, np.uint8)
    ends = np.flatnonzero(data == 32)
    for size in (1, 5, 1 << 20):
        monkeypatch.setattr(ww, "BLOCK_BYTES", size)
        found = ww.word_hashes(data, ends).tolist()
        assert found[0] == found[2] == found[5] and found[1] == found[3] and len(set(found)) == 3


def test_window_hashes_in_blocks(monkeypatch):
    text = b"".join(b"w%d " % (i % 37) for i in range(500))
    data = np.frombuffer(text, np.uint8)
    ends = np.flatnonzero(data == 32)
    expected = ww.run_hashes(ww.word_hashes(data, ends), 13).tolist()
    for size in (1, 60, 488, 1 << 17):
        monkeypatch.setattr(ww, "BLOCK_WORDS", size)
        assert ww.window_hashes(text, ends.astype(np.int32), 13).tolist() == expected
    assert len(ww.window_hashes(b"one two ", np.array([3, 7]), 13)) == 0


def test_memory_of_a_bucket():
    n, words = 40_000, 20
    text = b"".join(b"%05d " % (i % 99_991) for i in range(n * words))
    ids, places = np.arange(n), np.zeros(n, np.int32)
    packed = pa.compress(text, "zstd", asbytes=True)
    kinds = [pa.int32(), pa.list_(pa.int64()), *[pa.list_(pa.int32())] * 3, pa.binary(), pa.int32()]
    row = [0, ids, places, places, places + words, packed, len(text)]
    table = pa.table([pa.array([v], k) for v, k in zip(row, kinds)], [c.split()[0] for c in rw.PACKED.split(", ")])
    tracemalloc.start()
    try:
        found = rw.covered_words(table)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found.num_rows > 0
    assert peak < 75 * n * words


def test_no_documents(spark):
    assert rw.repeated_windows(spark.createDataFrame([], "doc_id long, text string")).count() == 0
