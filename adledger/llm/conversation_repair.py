"""Mending the structure of damaged chats with the fewest, cheapest edits.

A sound conversation is an optional system turn and then pairs of a user and an assistant turn, or nothing.
Turns can be kept, given the role that fits, or deleted, and empty turns can be inserted. The edits are found by
iterative-deepening A*: a depth-first search in the ASCII order of the edits' initials under a growing cost
bound, which remembers from where a budget was too small. So the first path that ends well is both a cheapest one
and the first of those in ASCII order.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACES = " \t\n\v\f\r"
BLOCK = 16  # turns searched at once; longer searches revisit their turns too often
COST = {"K": 0, "R": 1, "D": 2, "I": 5}
TRUNCATED = 5  # more, for a truncated turn that stays

# Where a conversation can stand: at its start, after a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
SOUND = frozenset({START, ASSISTANT})
_KEPT = {(START, "s"): SYSTEM, (USER, "a"): ASSISTANT} | {(place, "u"): USER for place in (START, SYSTEM, ASSISTANT)}
ROLES = {USER: "user", ASSISTANT: "assistant"}

EDITS = "conv_id long, turn long, edit string, fault string, old_role string, role string, text string"


def _next(place: int) -> int:
    """The place after a turn that got the role that fits."""
    return ASSISTANT if place == USER else USER


def _moves(turns: str, i: int, place: int) -> Iterator[tuple[str, int, int, int]]:
    """(initial, turns used, next place, cost) of every edit that is possible, in ASCII order.

    ``turns`` has two letters for each turn: its role's initial, and its fault's (a space for none).
    """
    role, fault = turns[2 * i : 2 * i + 2] if 2 * i < len(turns) else ("", "")
    if role:
        yield "D", 1, place, COST["D"]
    yield "I", 0, _next(place), COST["I"]
    if role and fault not in "bd":
        more = TRUNCATED if fault == "t" else 0
        if (place, role) in _KEPT:
            yield "K", 1, _KEPT[place, role], COST["K"] + more
        yield "R", 1, _next(place), COST["R"] + more


@lru_cache(maxsize=100_000)
def cheapest_edits(turns: str, place: int, goals: frozenset[int]) -> tuple[int, str] | None:
    """(cost, initials) of the best edits that lead from ``place`` to one of ``goals``, or None if none do.

    Of paths that cost the same, the first in ASCII order is found, as a state is left for good only when
    everything from it on is too dear.
    """
    n = len(turns) // 2
    least = [0] * (n + 1)  # every faulty turn costs two or more
    for i in reversed(range(n)):
        least[i] = least[i + 1] + (2 if turns[2 * i + 1] != " " else 0)
    failed: dict[tuple[int, int], int] = {}
    for bound in range(least[0], 2 * n + 16):  # deleting all turns and inserting a pair always suffices, if anything does
        path, trail = [], [(0, place, bound, _moves(turns, 0, place))]
        while trail:
            i, at, budget, moves = trail[-1]
            if i == n and at in goals:
                return bound, "".join(path)
            for initial, used, then, cost in moves:
                left = budget - cost
                if left >= least[i + used] and failed.get((i + used, then), -1) < left:
                    path.append(initial)
                    trail.append((i + used, then, left, _moves(turns, i + used, then)))
                    break
            else:
                failed[i, at] = max(budget, failed.get((i, at), -1))
                trail.pop()
                if path:
                    path.pop()
    return None


@dataclass
class _Conversation:
    """A conversation on its way through the search, block by block.

    After each block the best edits up to every place are known. What they have in common is settled and leaves
    at once, so a very long conversation isn't held in memory.
    """

    conv_id: int | None
    place: int = START
    rows: list[tuple] = field(default_factory=list)  # not settled yet
    searched: int = 0  # of these rows
    best: dict[int, tuple[int, str]] = field(default_factory=lambda: {START: (0, "")})

    def search(self, last: bool) -> Iterator[tuple]:
        turns = "".join((r[2][:1] or "?") + (r[1][:1] or " ") for r in self.rows[self.searched :])
        reached: dict[int, tuple[int, str]] = {}
        for goals in [SOUND] if last else [frozenset({place}) for place in range(4)]:
            ways = []
            for place, (cost, edits) in self.best.items():
                found = cheapest_edits(turns, place, goals)
                if found:
                    ways.append((cost + found[0], edits + found[1]))
            if ways:
                reached[min(goals)] = min(ways)
        self.best, self.searched = reached, len(self.rows)
        settled = os.path.commonprefix([edits for _, edits in reached.values()])
        yield from self._apply(settled)
        self.best = {place: (cost, edits[len(settled) :]) for place, (cost, edits) in reached.items()}

    def _apply(self, edits: str) -> Iterator[tuple]:
        used = 0
        for edit in edits:
            turn = fault = old = role = text = None
            if edit != "I":
                turn, fault, old, text = self.rows[used]
                used += 1
            if edit == "K":
                self.place, role = _KEPT[self.place, old[:1]], old
            elif edit == "D":
                text = None
            else:
                self.place = _next(self.place)
                role, text = ROLES[self.place], text or ""
            yield self.conv_id, turn, edit, fault or None, old, role, text
        self.rows, self.searched = self.rows[used:], self.searched - used


def _packed(rows: list[tuple], columns: str) -> pa.RecordBatch:
    schema = pa.schema([(c.split()[0], pa.int64() if c.endswith("long") else pa.string()) for c in columns.split(", ")])
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, out = None, []
    for batch in batches:
        for conv_id, *row in zip(*[column.to_pylist() for column in batch.columns]):
            if held is None or held.conv_id != conv_id:
                if held:
                    out += held.search(last=True)
                held = _Conversation(conv_id)
            elif len(held.rows) - held.searched >= BLOCK:
                out += held.search(last=False)
            held.rows.append(tuple(row))
        if out:
            yield _packed(out, EDITS)
            out = []
    out = list(held.search(last=True)) if held else []
    if out:
        yield _packed(out, EDITS)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that mend each conversation: conv_id, turn, edit, fault, old_role, role, text.

    ``turns`` has conv_id, turn, role and text; turns are taken by number, nulls first, and equal numbers by role
    and text. A null role or text counts as one space. ``edit`` is K (keep), R (new role), D (delete) or I
    (insert); ``fault`` the first that holds of blank, duplicate (role and text came earlier) and truncated (no
    ``.``, ``!`` or ``?`` at the end). Blank and duplicate turns must go. ``role`` and ``text`` are those of the
    mended conversation, null where a turn was deleted. Rows of a conversation lie together and in order. Rows
    without a conv_id make up one conversation, and other columns are ignored.

    One exchange brings a conversation together; it passes through its task in blocks.
    """
    space = F.lit(" ")
    known = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        F.coalesce(F.col("role").cast("string"), space).alias("role"), F.coalesce(F.col("text").cast("string"), space).alias("text"),
    ).repartition("conv_id")
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    end = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    fault = F.when(end == "", "blank").when(F.row_number().over(earlier) > 1, "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    ordered = known.select("conv_id", "turn", F.coalesce(fault, F.lit("")).alias("fault"), "role", "text")
    ordered = ordered.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    return ordered.mapInArrow(_repair, EDITS)


REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired_sha256 string"
)
LEGAL = {"su", "ua", "au"}  # initials of neighbouring roles


class _Report:
    """Counts and digests of one conversation, taken from its edits in order."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.first = self.last = self.before = None
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.turns = self.illegal = self.cost = 0
        self.audit: list[str] = []
        self.digest = hashlib.sha256()
        self.kept = False

    def add(self, turn: int | None, edit: str, fault: str | None, old_role: str | None, role: str | None, text: str | None) -> None:
        self.audit.append(edit)
        self.cost += COST[edit]
        if edit != "I":
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.turns = turn, self.turns + 1
            if fault:
                self.faults[fault] += 1
            if fault == "truncated" and edit != "D":
                self.cost += TRUNCATED
            if self.before is not None and self.before + old_role[:1] not in LEGAL:
                self.illegal += 1
            self.before = old_role[:1]
        if edit != "D":
            self.digest.update(("\n" if self.kept else "").encode() + f"{role}:{text}".encode())
            self.kept = True

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = None
    for batch in batches:
        done = []
        for conv_id, *edit in zip(*[column.to_pylist() for column in batch.columns]):
            if held is None or held.conv_id != conv_id:
                if held:
                    done.append(held.row())
                held = _Report(conv_id)
            held.add(*edit)
        if done:
            yield _packed(done, REPORT)
    if held:
        yield _packed([held.row()], REPORT)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for every conv_id of ``conversations``: what was wrong with its turns, and what mending takes.

    ``gaps`` counts the turn numbers that are missing between the first and the last one, ``illegal`` the
    neighbours whose roles don't follow each other. ``audit`` has the initials of all edits and ``repaired_sha256``
    the digest of the mended conversation, a line ``role:text`` for each turn. A conversation without turns
    needs no edits and is empty. The digest runs over the whole conversation, so one task reads it through.
    """
    found = repair_conversations(turns).mapInArrow(_report, REPORT).withColumnRenamed("conv_id", "found_id")
    asked = conversations.select(F.col("conv_id").cast("long")).distinct()
    every = asked.join(found, F.col("conv_id").eqNullSafe(F.col("found_id")), "left")
    empty = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    names = [c.split()[0] for c in REPORT.split(", ")[1:]]
    return every.select("conv_id", *[F.coalesce(name, empty.get(name, F.lit(0))).alias(name) for name in names])
