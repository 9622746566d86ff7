"""Suffix arrays and removed passages against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ledgerline.llm import repeated_passages as rp
from ledgerline.llm.suffix_arrays import common_prefixes, suffix_array


@pytest.mark.parametrize("text", [b"a", b"banana", b"a" * 700, b"ab\0ab\0\0", bytes(random.Random(1).choices(b"ab", k=3000))])
def test_suffix_array_and_common_prefixes(text):
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data)
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    shared = common_prefixes(data, order, 50).tolist()
    for k in range(1, len(text)):
        a, b = text[order[k - 1] :], text[order[k] :]
        assert shared[k] == next((i for i in range(50) if a[i : i + 1] != b[i : i + 1] or i >= len(a)), 50)
    assert shared[0] == 0


def by_brute_force(rows):
    found = []
    order = [rp.NO_ID if i is None else i for i, _ in rows]
    texts = [(t or "").encode() for _, t in rows]
    for own, text in zip(order, texts):
        gone = set()
        for i in range(len(text) - rp.LEAST_BYTES + 1):
            if any(o < own and text[i : i + rp.LEAST_BYTES] in t for o, t in zip(order, texts)):
                gone.update(range(i, i + rp.LEAST_BYTES))
        found.append(bytes(b for i, b in enumerate(text) if i not in gone))
    return found


def made_up_rows():
    rng = random.Random(5)

    def prose(n):
        return " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(n))

    passage, line = prose(30), prose(9)
    texts = [prose(20) + passage + prose(20), passage[5:120] + prose(5), "x" * 400, "y" + "x" * 90 + "y", None, "", "short"]
    texts += [prose(rng.randint(0, 9)) + line + prose(rng.randint(0, 9)) for _ in range(12)]
    whole = prose(60)
    texts += [whole, whole, whole[:200] + "!" + whole[200:]]
    rows = [(i, t) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return rows + [(3, "y" + "x" * 90 + "y"), (None, passage), (None, passage), (0, whole)]


@pytest.mark.parametrize("settings", [{}, {"BUCKET_BYTES": 900}, {"MANY_DOCUMENTS": 3}])
def test_repeated_passages(spark, monkeypatch, settings):
    for name, value in settings.items():
        monkeypatch.setattr(rp, name, value)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, kept string, _row int").repartition(3)
    out = rp.repeated_passages(docs).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1] or "", r[2])
    got = sorted(((r.doc_id, r.text, bytes(r.kept)) for r in out), key=key)
    assert got == sorted(((*r, k) for r, k in zip(rows, by_brute_force(rows))), key=key)
    for r in out:
        text = (r.text or "").encode()
        assert len(text) - len(r.kept) == sum(s.end - s.start for s in r.removed)


def test_arrays_are_merged(monkeypatch):
    rng = random.Random(2)
    text = bytes(rng.choices(b"ab", k=400)) * 2
    pieces = [text[i : i + rng.randint(50, 90)] for i in (rng.randrange(700) for _ in range(60))]
    ids = np.array([rng.randrange(30) for _ in pieces])
    at_once = rp.first_holders(pieces, ids)
    monkeypatch.setattr(rp, "ARRAY_BYTES", 700)
    merged = rp.first_holders(pieces, ids)
    strings = [piece[i : i + 50] for piece in pieces for i in range(len(piece) - 49)]
    assert at_once.tolist() == merged.tolist() == [min(o for p, o in zip(pieces, ids) if s in p) for s in strings]


def test_no_documents(spark):
    assert rp.repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
