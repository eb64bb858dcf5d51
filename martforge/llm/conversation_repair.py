"""Repair of conversations whose turns were lost, repeated, cut off or given to the wrong speaker.

A sound conversation is an optional system turn and then pairs of a user's and an assistant's turn.
Of all ways to edit a damaged one into that form, the cheapest is taken:

====== ========================================================== ====
letter edit                                                       cost
====== ========================================================== ====
K      keep the turn                                                 0
R      give it to the speaker whose turn it is                       1
D      delete it; a blank or repeated turn must go                   2
I      insert an empty turn of the speaker whose turn it is          5
====== ========================================================== ====

A turn that breaks off before the end of a sentence costs 5 more unless it is deleted. Among equally
cheap ways, the one whose letters come first in the alphabet wins, compared over the whole conversation.

Method (Viterbi with coalescing survivors): after each turn, the best way to reach each of four
states survives. The survivors' edits form a tree, whose nodes know how many ways go on from them.
Once all survivors share an ancestor, the edits up to it are settled and leave memory. Survivors keep
their alphabetical order from turn to turn, so ties are settled by the complete letters without reading
them again. Only a few bytes per turn go through this step; the texts follow when the edits are known.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.words import slices

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COSTS, DELETE_COSTS, INSERT_COSTS, TRUNCATED_COSTS = 1, 2, 5, 5
# States: nothing yet, after the system turn, after a user's turn, after a pair.
START, SYSTEM, ASKED, ANSWERED = range(4)
ROLES = "sua"  # first letters of the roles that belong in a conversation
KEPT = {(START, "s"): SYSTEM, (START, "u"): ASKED, (SYSTEM, "u"): ASKED, (ASKED, "a"): ANSWERED, (ANSWERED, "u"): ASKED}
NEXT = {START: ASKED, SYSTEM: ASKED, ASKED: ANSWERED, ANSWERED: ASKED}
# Inserts that complete a conversation.
TO_END = {START: "", SYSTEM: INSERT * 2, ASKED: INSERT, ANSWERED: ""}
# The most that the turns to come may cost more from one state (row) than from another (column).
COSTS_MORE = ((0, 0, 5, 0), (10, 0, 5, 10), (7, 5, 0, 5), (2, 0, 5, 0))
# A turn's first fault. Duplicates come last in this order, as of equal turns the first is none.
NO_FAULT, BLANK, TRUNCATED, DUPLICATE = range(4)
WHITE = " \t\n\v\f\r"
# Letters that are handed on together.
PART_EDITS = 1 << 20

FOUND = ("gaps", "blank", "truncated", "duplicate", "illegal", "cost")
PLAN = "conv_id long, part long, edits string, " + ", ".join(f"{name} long" for name in FOUND)
REPAIRED = "conv_id long, position long, edit string, role string, text string"
DIGESTS = "conv_id long, sha256 string"


def plan_repairs(turns: DataFrame) -> DataFrame:
    """The cheapest edits of every conversation in ``turns`` (conv_id, turn, role, text).

    Columns: conv_id, part, edits (a letter per edit), and what was found: gaps (turn numbers that are
    missing), blank, duplicate, truncated (turns by their first fault), illegal (neighbours that may not
    follow each other) and cost. A conversation is one row, unless it has over a million edits; then
    its rows add up. Turns come in the order of their numbers, null first; different turns with one
    number in a fixed order. A null role or text is one space. Only turns without a conv_id are left out.
    """
    ended = F.rtrim("text", F.lit(WHITE))
    light = _said(turns).select(
        "conv_id", "turn", "hash", "check", F.substring("role", 1, 1).alias("initial"), (ended == "").alias("white"),
        F.right(ended, F.lit(1)).isin(".", "!", "?").alias("whole"),
    )
    # A copy of an earlier turn is found by its hashes, so no text is shuffled here.
    copies = Window.partitionBy("conv_id", "hash", "check").orderBy("turn")
    fault = (
        F.when(F.col("white"), BLANK).when(F.row_number().over(copies) > 1, DUPLICATE)
        .when(F.col("whole"), NO_FAULT).otherwise(TRUNCATED)
    )
    light = _conversations(light.withColumn("fault", fault), "turn", "hash", "check", "fault")
    return light.select("conv_id", "turn", "initial", "fault").mapInArrow(_plan, PLAN)


def repair(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The conversations of ``turns`` after the edits that ``plan_repairs`` found for them.

    Columns: conv_id, position (from 0), edit, role and text. A partition holds whole conversations,
    in order. Turns to be given to another speaker get the role ``user`` or ``assistant``. Conversations of
    which nothing is left have no row.
    """
    edits = plans.select("conv_id", F.col("part").alias("turn"), F.lit(0).alias("kind"), "edits")
    both = edits.unionByName(_said(turns).withColumn("kind", F.lit(1)), allowMissingColumns=True)
    both = _conversations(both, "kind", "turn", "hash", "check")
    return both.select("conv_id", "edits", "role", "text").mapInArrow(_repair, REPAIRED)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """conv_id and the SHA-256 of ``role:text`` of all its turns, one per line, right from ``repair``."""
    return repaired.select("conv_id", "role", "text").mapInArrow(_digest, DIGESTS)


def _said(turns: DataFrame) -> DataFrame:
    """Turns with defaults in place of nulls, and two hashes of who said what."""
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
    )
    return said.select("*", F.xxhash64("role", "text").alias("hash"), F.xxhash64(F.lit(1), "text", "role").alias("check"))


def _conversations(rows: DataFrame, *order: str) -> DataFrame:
    """Whole conversations in one partition each, their rows in order (nulls first)."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


@dataclass(eq=False)
class _Node:
    """Edits that some survivors share, after those of ``parent``."""

    parent: _Node | None = None
    edits: bytearray = field(default_factory=bytearray)
    children: set[_Node] = field(default_factory=set)


@cache
def _steps(initial: str, fault: int) -> list[list[tuple[int, int, str]]]:
    """Per state before a turn: the cheapest (state after it, cost, letters) for every state after it."""
    table = []
    for before in range(4):
        best: dict[int, tuple[int, str]] = {}

        def offer(state: int, cost: int, letters: str) -> None:
            best[state] = min(best.get(state, (cost, letters)), (cost, letters))

        state, more = before, TRUNCATED_COSTS if fault == TRUNCATED else 0
        for inserts in range(3):  # a third one leads back to where the first did
            cost, letters = inserts * INSERT_COSTS, INSERT * inserts
            offer(state, cost + DELETE_COSTS, letters + DELETE)
            if fault not in (BLANK, DUPLICATE):
                offer(NEXT[state], cost + more + REROLE_COSTS, letters + REROLE)
                if (state, initial) in KEPT:
                    offer(KEPT[state, initial], cost + more, letters + KEEP)
            state = NEXT[state]
        table.append([(state, *found) for state, found in best.items()])
    return table


class Repair:
    """The cheapest edits of one conversation, turn by turn."""

    def __init__(self) -> None:
        self.root = _Node()
        # Per state reached: cost, place in the alphabetical order of the survivors, and edits.
        self.survivors: dict[int, tuple[int, int, _Node]] = {START: (0, 0, self.root)}

    def turn(self, initial: str, fault: int) -> None:
        steps = _steps(initial if initial in ROLES else "", fault)
        best: dict[int, tuple[int, int, str, int]] = {}
        for before, (cost, order, _) in self.survivors.items():
            for state, more, letters in steps[before]:
                way = (cost + more, order, letters, before)
                if state not in best or way < best[state]:
                    best[state] = way
        # A state goes if another one is cheaper whatever follows.
        kept = {
            s: way for s, way in best.items()
            if all(way[0] <= other[0] + COSTS_MORE[o][s] for o, other in best.items())
        }
        users: dict[int, list[int]] = {}
        for state, way in kept.items():
            users.setdefault(way[3], []).append(state)
        order = {s: i for i, s in enumerate(sorted(kept, key=lambda s: kept[s][1:3]))}
        after = {}
        for before, (_, _, node) in self.survivors.items():
            going_on = users.get(before, [])
            for state in going_on:
                tip = node
                if len(going_on) > 1:
                    tip = _Node(node)
                    node.children.add(tip)
                tip.edits += kept[state][2].encode()
                after[state] = (kept[state][0], order[state], tip)
            if not going_on:
                self._forget(node)
        self.survivors = after

    def _forget(self, node: _Node) -> None:
        """Drop edits that no survivor shares."""
        while node.parent is not None and not node.children:
            node.parent.children.discard(node)
            node = node.parent

    def settled(self) -> bytes:
        """Edits that all survivors share and that were not returned before."""
        out = bytearray()
        while len(self.root.children) == 1:
            out += self.root.edits
            self.root = self.root.children.pop()
            self.root.parent = None
        if not self.root.children:  # a single survivor
            out += self.root.edits
            self.root.edits.clear()
        return bytes(out)

    def end(self) -> tuple[int, bytes]:
        """Cost of the whole conversation, and the edits not returned before."""
        ways = [
            (cost + len(TO_END[state]) * INSERT_COSTS, order, TO_END[state], node)
            for state, (cost, order, node) in self.survivors.items()
        ]
        cost, _, letters, node = min(ways, key=lambda way: way[:3])
        parts = [letters.encode()]
        while node is not None:
            parts.append(bytes(node.edits))
            node = node.parent
        return cost, b"".join(reversed(parts))


class _Planned:
    """Edits and faults of one conversation since its last row was handed on."""

    def __init__(self, conv_id: int) -> None:
        self.conv_id, self.part, self.repair = conv_id, 0, Repair()
        self.last: int | None = None
        self.before: str | None = None
        self._start_part()

    def _start_part(self) -> None:
        self.edits, self.found = bytearray(), dict.fromkeys(FOUND, 0)

    def turn(self, number: int | None, initial: str, fault: int) -> None:
        if number is not None:
            self.found["gaps"] += max(0, number - self.last - 1) if self.last is not None else 0
            self.last = number
        if fault:
            self.found[("", "blank", "truncated", "duplicate")[fault]] += 1
        self.found["illegal"] += self.before is not None and self.before + initial not in ("su", "ua", "au")
        self.before = initial
        self.repair.turn(initial, fault)
        self.edits += self.repair.settled()

    def row(self, last: bool) -> tuple:
        if last:
            self.found["cost"], rest = self.repair.end()
            self.edits += rest
        row = self.conv_id, self.part, self.edits.decode(), *self.found.values()
        self.part += 1
        self._start_part()
        return row


def _batch(schema: str, rows: list[tuple]) -> Iterator[pa.RecordBatch]:
    if rows:
        columns = [column.split() for column in schema.split(", ")]
        kinds = {"long": pa.int64(), "string": pa.string()}
        arrays = [pa.array(values, kinds[kind]) for values, (_, kind) in zip(zip(*rows), columns)]
        yield pa.RecordBatch.from_arrays(arrays, [name for name, _ in columns])


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now = None
    for batch in batches:
        rows = []
        for conv_id, turn, initial, fault in zip(*(c.to_pylist() for c in batch.columns)):
            if now is None or conv_id != now.conv_id:
                rows += [now.row(last=True)] if now else []
                now = _Planned(conv_id)
            now.turn(turn, initial, fault)
            if len(now.edits) >= PART_EDITS:
                rows.append(now.row(last=False))
        yield from _batch(PLAN, rows)
    if now:
        yield from _batch(PLAN, [now.row(last=True)])


class _Conversation:
    """Applies the edits of one conversation to its turns, in order."""

    def __init__(self, conv_id: int) -> None:
        self.conv_id, self.edits, self.at, self.position, self.state = conv_id, "", 0, 0, START

    def _say(self, edit: str, role: str | None, text: str) -> tuple:
        if role is None:
            self.state = NEXT[self.state]
            role = "user" if self.state == ASKED else "assistant"
        else:
            self.state = KEPT[self.state, role[:1]]
        self.position += 1
        return self.conv_id, self.position - 1, edit, role, text

    def inserted(self) -> Iterator[tuple]:
        while self.edits[self.at: self.at + 1] == INSERT:
            self.at += 1
            yield self._say(INSERT, None, "")

    def edited(self, role: str, text: str) -> Iterator[tuple]:
        yield from self.inserted()
        edit = self.edits[self.at]
        self.at += 1
        if edit != DELETE:
            yield self._say(edit, role if edit == KEEP else None, text)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now = None
    for some in (p for b in batches for p in slices(b, "text")):
        rows: list[tuple] = []
        for conv_id, edits, role, text in zip(*(c.to_pylist() for c in some.columns)):
            if now is None or conv_id != now.conv_id:
                rows += now.inserted() if now else []
                now = _Conversation(conv_id)
            if edits is not None:
                now.edits += edits
            else:
                rows += now.edited(role, text)
        yield from _batch(REPAIRED, rows)
    if now:
        yield from _batch(REPAIRED, list(now.inserted()))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, digest = None, sha256()
    for batch in batches:
        done: list[tuple] = []
        for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if conv_id != conv:
                done += [(conv, digest.hexdigest())] if conv is not None else []
                conv, digest = conv_id, sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield from _batch(DIGESTS, done)
    if conv is not None:
        yield from _batch(DIGESTS, [(conv, digest.hexdigest())])
