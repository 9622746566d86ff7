"""Conversation repair against trying all edits. All turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from ledgerline.llm.conversation_repair import Repair, repaired_conversations
from ledgerline.llm.edit_trails import ROOT, EditTrails

SOUND = re.compile(r"(s?(ua)+)?")


def cheapest(turns):
    """Of all edits with at most two inserted turns in a row, the cheapest: (cost, letters, repaired turns)."""
    found = []

    def go(i, cost, letters, out, inserted):
        if inserted < 2:
            for role in ("user", "assistant"):
                go(i, cost + 3, letters + "I", [*out, (role, "")], inserted + 1)
        if i == len(turns):
            if SOUND.fullmatch("".join(r[:1] for r, _ in out)):
                found.append((cost, letters, out))
            return
        role, text, deleted, unfinished = turns[i]
        go(i + 1, cost + 4, letters + "D", out, 0)
        if not deleted:
            extra = 3 * unfinished
            go(i + 1, cost + extra, letters + "K", [*out, (role, text)], 0)
            for new in ("user", "assistant"):
                go(i + 1, cost + extra + 3, letters + "R", [*out, (new, text)], 0)

    go(0, 0, "", [], 0)
    cost, letters, out = min(found, key=lambda f: f[:2])
    return cost, letters, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()


def test_cheapest_edits_match_trying_all():
    rng = random.Random(3)
    for n in [0, 1, 1, 1, *[2] * 30, *[3] * 12]:
        turns = [(rng.choice(["system", "user", "assistant", "tool"]), f"t{i}", rng.random() < 0.2, rng.random() < 0.3) for i in range(n)]
        repair = Repair()
        for turn in turns:
            repair.turn(*turn)
        assert repair.result() == cheapest(turns), turns


@pytest.mark.parametrize("modulus", [(1 << 61) - 1, 3])
def test_trails_sort_like_strings(monkeypatch, modulus):
    """Also with a modulus so small that most different strings have equal hashes."""
    monkeypatch.setattr("ledgerline.llm.edit_trails.MODULUS", modulus)
    rng, trails, strings = random.Random(4), EditTrails(), {ROOT: ""}
    for _ in range(300):
        node, letter = rng.choice(list(strings)[-20:]), rng.choice("DK")
        strings[trails.add(node, letter)] = strings[node] + letter
    for a, b in itertools.product(rng.sample(list(strings), 60), repeat=2):
        assert trails.before(a, b) == (strings[a] < strings[b])
        assert trails.spell(a) == strings[a]


def test_faults_and_repairs(spark):
    rows = [
        (1, 0, "user", "Hello there."), (1, 1, "assistant", "Good day!"), (1, 2, "user", "Bye."), (1, 4, "user", "Bye."),
        (2, 0, "system", "Be kind."), (2, 1, "user", " \t"), (2, 1, "user", "What now"), (2, 2, "assistant", "Rest. \n"),
        (3, None, None, None), (3, None, "assistant", "Yes."), (None, 7, "user", "Alone?"),
        (4, 0, "user", "No end"),
    ]
    df = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, cost int").repartition(3)
    known = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 9, 9, None)], "conv_id long")
    out = {r.conv_id: r for r in repaired_conversations(df, known).collect()}
    sha = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert tuple(out[1])[1:] == (1, 0, 1, 0, 1, 7, "KKKDI", sha("user:Hello there.", "assistant:Good day!", "user:Bye.", "assistant:"))
    assert tuple(out[2])[1:] == (0, 1, 0, 1, 1, 7, "KDKK", sha("system:Be kind.", "user:What now", "assistant:Rest. \n"))
    assert tuple(out[3])[1:7] == (0, 1, 0, 0, 1, 7)
    assert tuple(out[4])[1:7] == (0, 0, 0, 1, 0, 4) and out[4].audit == "D"
    assert tuple(out[9])[1:] == (0, 0, 0, 0, 0, 0, "", sha())
    assert out[None].audit == "KI" and len(out) == 6
    assert repaired_conversations(df.limit(0)).count() == 0
