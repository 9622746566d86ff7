"""Finding faults in the turns of conversations, and the cheapest edits that mend their structure.

A sound conversation is empty, or it alternates user and assistant turns, beginning with a user and ending with an
assistant, after at most one system turn. Each turn may be kept, given another role or deleted, and turns without text
may be inserted. Of the cheapest ways to a sound conversation, the one whose edit letters sort first is taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.edit_trails import ROOT, EditTrails

REROLE, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3
# What a repaired conversation may hold next: by the initial of its last role, the initials that may follow.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
SOUND_PAIRS = {"su", "ua", "au"}

REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class Repair:
    """The cheapest edits of one conversation, fed turn by turn.

    ``best`` holds, for each initial that the repaired turns so far can end with, the cost, the edits and the running
    hash of the repaired text. Equally cheap edits of the same turns that end alike never begin one another, as the
    longer one would have paid for its extra turns; so the one that sorts first stays first whatever follows.
    """

    def __init__(self) -> None:
        self.trails = EditTrails()
        self.best = {"": (0, ROOT, hashlib.sha256())}
        self.insert()

    def choose(self, options: list[tuple[int, int, str, object, str]]) -> tuple[int, int, object]:
        """The cheapest of (cost, edits before, next edit, hash before, repaired turn)."""
        least = min(o[0] for o in options)
        node = chosen = None
        for option in options:
            if option[0] == least:
                own = self.trails.add(option[1], option[2])
                if node is None or self.trails.before(own, node):
                    node, chosen = own, option
        digest = chosen[3]
        if chosen[4]:
            digest = digest.copy()
            digest.update(chosen[4].encode())
        return least, node, digest

    def insert(self) -> None:
        """Consider inserted turns after what there is; more than two in a row never pay."""
        for initial in ("u", "a", "u"):
            options = [
                (cost + INSERT, node, "I", digest, f"{'' if last == '' else chr(10)}{ROLES[initial]}:")
                for last, (cost, node, digest) in self.best.items()
                if initial in FOLLOWS[last]
            ]
            if not options:
                continue
            new = self.choose(options)
            old = self.best.get(initial)
            if old is None or new[0] < old[0] or new[0] == old[0] and self.trails.before(new[1], old[1]):
                self.best[initial] = new

    def turn(self, role: str, text: str, deleted: bool, unfinished: bool) -> None:
        options: dict[str, list] = {}
        extra = UNFINISHED if unfinished else 0
        for last, (cost, node, digest) in self.best.items():
            options.setdefault(last, []).append((cost + DELETE, node, "D", digest, ""))
            if deleted:
                continue
            line = "" if last == "" else "\n"
            for initial in FOLLOWS[last]:
                if role[:1] == initial:
                    options.setdefault(initial, []).append((cost + extra, node, "K", digest, f"{line}{role}:{text}"))
                if initial in ROLES:
                    new = (cost + extra + REROLE, node, "R", digest, f"{line}{ROLES[initial]}:{text}")
                    options.setdefault(initial, []).append(new)
        self.best = {last: self.choose(found) for last, found in options.items()}
        self.insert()

    def result(self) -> tuple[int, str, str]:
        """Cost, edit letters and the hash of the repaired text."""
        found = None
        for last in ENDS:
            if last in self.best:
                own = self.best[last]
                if found is None or own[0] < found[0] or own[0] == found[0] and self.trails.before(own[1], found[1]):
                    found = own
        return found[0], self.trails.spell(found[1]), found[2].hexdigest()


class Conversation:
    """Faults and repair of one conversation, fed in the order of its turns."""

    def __init__(self, conversation_id) -> None:
        self.id = conversation_id
        self.repair = Repair()
        self.seen: set[bytes] = set()
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
        self.first = self.last = self.role = None
        self.turns = 0

    def add(self, turn: int | None, role: str, text: str, blank: bool, unfinished: bool) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1
        said = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        repeated = not blank and said in self.seen
        self.seen.add(said)
        fault = "blank" if blank else "duplicate" if repeated else "truncated" if unfinished else None
        if fault:
            self.faults[fault] += 1
        if self.role is not None and self.role[:1] + role[:1] not in SOUND_PAIRS:
            self.faults["illegal"] += 1
        self.role = role
        self.repair.turn(role, text, blank or repeated, fault == "truncated")

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return (self.id, gaps, *self.faults.values(), *self.repair.result())


def repaired_conversations(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation of ``rows`` (conv_id, turn, role, text): its faults and its cheapest repair.

    * ``gaps``: turn numbers missing between the smallest and the largest one
    * ``blank``, ``duplicate``, ``truncated``: turns by their first fault: no visible character; role and text seen
      earlier in the conversation; a last visible character that ends no sentence
    * ``illegal``: neighbouring turns whose roles may not follow each other
    * ``cost``, ``audit``: of the cheapest edits, one letter each: Keep, Rerole, Delete, Insert
    * ``repaired_sha256``: of the repaired turns, ``role:text`` each, on lines of their own

    Turns are taken by number, those without one first; turns of equal number by role, then text. A null role or text
    counts as one space. Rows without a conversation id form one conversation. Of ``conversations``, those that
    ``rows`` lacks get zeros, no edits and the hash of an empty text. Other columns are ignored.

    A conversation streams through one task, as its hash needs its turns in order; the task keeps a few numbers for
    each turn, never the texts.
    """
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    turns = rows.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text")
    ).withColumns({
        "blank": ~F.col("text").rlike(r"[^\x20\x09-\x0D]"),
        "unfinished": ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"),
    })
    kind = f"conv_id long, {REPORT}"
    schema = pa.schema([(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in kind.split(", ")])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for conv_id, *turn in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or current.id != conv_id:
                    if current is not None:
                        done.append(current.row())
                    current = Conversation(conv_id)
                current.add(*turn)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)] if done else [pa.array([], f.type) for f in schema], schema=schema)
        if current is not None:
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(current.row(), schema)], schema=schema)

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    found = ordered.mapInArrow(repair, kind)
    if conversations is None:
        return found
    names = [c.split()[0] for c in REPORT.split(", ")]
    whole = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct().alias("all")
    nothing = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit("").cast("binary"), 256)}
    return whole.join(found.alias("found"), F.col("all.conv_id").eqNullSafe(F.col("found.conv_id")), "left").select(
        "all.conv_id", *[F.coalesce(F.col(c), nothing.get(c, F.lit(0).cast("long"))).alias(c) for c in names]
    )
