"""Conversation repair: the cheapest edits that make a conversation well-formed.

A well-formed conversation is empty, or an optional system turn and then user and assistant turns
in pairs. Turns that are blank or repeat an earlier one have to go; other turns can be kept, be
given another role or go; missing turns can be put in. The edits are found by dynamic programming
over the four states in which such a conversation can stand.

Each state's edits so far are a linked node, so that the states share what they have in common.
Among equally cheap repairs the one whose edit letters sort first wins: two nodes are compared by
searching for their longest common prefix with rolling hashes and jump pointers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
KEEP, DELETE, REROLE, INSERT = "K", "D", "R", "I"
DELETE_COST, REROLE_COST, INSERT_COST, TRUNCATED_COST = 4, 3, 3, 3

START, SYSTEM, USER, ASSISTANT = range(4)  # what the repaired conversation ends with
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
GIVEN = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}  # role of a new or changed turn

REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_BASE, _PRIME = 0x1F3D5B79, (1 << 61) - 1


class Trail:
    """Edit letters as linked nodes, each an edit after those of its parent; node 0 is empty.

    A node also points to one far ancestor. The distances follow the skew binary numbers, which
    makes any ancestor reachable in logarithmic time with a single pointer a node.
    """

    def __init__(self):
        self.parent, self.jump, self.depth, self.letter, self.hash = [0], [0], [0], [""], [0]

    def extend(self, node: int, letter: str) -> int:
        far = self.jump[node]
        even = self.depth[node] - self.depth[far] == self.depth[far] - self.depth[self.jump[far]]
        self.parent.append(node)
        self.jump.append(self.jump[far] if even else node)
        self.depth.append(self.depth[node] + 1)
        self.letter.append(letter)
        self.hash.append((self.hash[node] * _BASE + ord(letter)) % _PRIME)
        return len(self.parent) - 1

    def ancestor(self, node: int, depth: int) -> int:
        while self.depth[node] > depth:
            far = self.jump[node]
            node = far if self.depth[far] >= depth else self.parent[node]
        return node

    def letters(self, node: int) -> str:
        found = []
        while node:
            found.append(self.letter[node])
            node = self.parent[node]
        return "".join(reversed(found))

    def before(self, one: int, other: int) -> bool:
        """Whether the letters of ``one`` sort before those of ``other``."""
        depth = min(self.depth[one], self.depth[other])
        a, b = self.ancestor(one, depth), self.ancestor(other, depth)
        last = None
        while self.hash[a] != self.hash[b]:
            last = a, b
            far = self.jump[a], self.jump[b]  # equally deep, as the nodes are
            a, b = far if self.hash[far[0]] != self.hash[far[1]] else (self.parent[a], self.parent[b])
        if a != b and self.letters(a) != self.letters(b):  # two prefixes only hash alike
            return self.letters(one) < self.letters(other)
        return self.letter[last[0]] < self.letter[last[1]] if last else self.depth[one] < self.depth[other]


@lru_cache(1 << 16)
def _short_repair(turns: str) -> tuple[int, str]:
    return _repair(turns)


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest repair, the first of equally cheap ones in ASCII order.

    ``turns`` has two characters for each turn: the role's initial (s, u, a or another character)
    and the fault (b blank, d duplicate, t truncated, or another character for none).
    """
    return _short_repair(turns) if len(turns) <= 40 else _repair(turns)


def _repair(turns: str) -> tuple[int, str]:
    trail = Trail()

    def offer(states: dict, state: int, cost: int, node: int, letter: str) -> None:
        held = states.get(state)
        if held is None or cost < held[0]:
            states[state] = cost, trail.extend(node, letter)
        elif cost == held[0]:
            made = trail.extend(node, letter)
            if trail.before(made, held[1]):
                states[state] = cost, made

    def with_inserts(states: dict) -> dict:
        for state in (START, SYSTEM, ASSISTANT, USER):  # two in a row lead from START to ASSISTANT
            if state in states:
                cost, node = states[state]
                offer(states, NEXT[state][GIVEN[state][0]], cost + INSERT_COST, node, INSERT)
        return states

    states = with_inserts({START: (0, 0)})
    for at in range(0, len(turns), 2):
        initial, fault = turns[at], turns[at + 1]
        after: dict = {}
        for state, (cost, node) in states.items():
            offer(after, state, cost + DELETE_COST, node, DELETE)
            if fault in "bd":
                continue
            extra = TRUNCATED_COST if fault == "t" else 0
            if initial in NEXT[state]:
                offer(after, NEXT[state][initial], cost + extra, node, KEEP)
            offer(after, NEXT[state][GIVEN[state][0]], cost + REROLE_COST + extra, node, REROLE)
        states = with_inserts(after)
    ends = [states[s] for s in (START, ASSISTANT) if s in states]
    cost = min(c for c, _ in ends)
    return cost, min(trail.letters(node) for c, node in ends if c == cost)


def plain_turns(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role and text alone; a null role or text is one space."""
    return turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))


def _fault(seen: Column) -> Column:
    """A turn's first fault: blank, duplicate or truncated (no full stop, ! or ? at its end)."""
    end = F.rtrim("text", F.lit(SPACE))
    return F.when(end == "", "b").when(seen > 1, "d").when(~F.substring(end, -1, 1).isin(".", "!", "?"), "t").otherwise("-")


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults and the cheapest edits that repair it.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns count in the order
    of ``turn``, nulls first, then of role and text. ``gaps`` counts turn numbers that are missing
    between the smallest and the greatest; ``blank``, ``duplicate`` and ``truncated`` count turns by
    their first fault, ``illegal`` neighbours whose roles can't follow each other. ``audit`` has a
    letter for each edit: K keeps a turn, R gives it the other role, D deletes it and I inserts an
    empty one. Rows without conv_id are one conversation.

    Rows are shuffled once, by conversation. Finding repeats and ordering turns are sorts, which
    spill to disk; Python sees each turn's two letters only, so a conversation of any length
    streams through its task.
    """
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    initial = F.substring("role", 1, 1)
    rows = plain_turns(turns).repartition("conv_id").withColumn("_seen", seen).sortWithinPartitions("conv_id", "turn", "role", "text", "_seen")
    letters = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("-"), _fault(F.col("_seen")))
    return rows.select("conv_id", "turn", letters.alias("letters")).mapInArrow(_reports, REPORT)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    """Rows that follow each other with the same first value."""
    return groupby((row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))), key=lambda row: row[0])


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in REPORT.split(", ")])
    reports = []
    for conv_id, rows in _runs(batches):
        low = high = None
        distinct, letters = 0, []
        for _, turn, pair in rows:
            letters.append(pair)
            if turn is not None and turn != high:
                low, high, distinct = turn if low is None else low, turn, distinct + 1
        turns = "".join(letters)
        gaps = high - low + 1 - distinct if distinct else 0
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(turns[::2], turns[2::2]))
        reports.append((conv_id, gaps, *(turns[1::2].count(f) for f in "bdt"), illegal, *cheapest_edits(turns)))
        if len(reports) == 10_000:
            yield _batch(reports, schema)
            reports = []
    yield _batch(reports, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def repaired_turns(turns: DataFrame, report: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, place (from 1), edit, role and text.

    ``report`` is what ``repair_report`` found for the same turns, best stored. Each conversation's
    edits travel ahead of its turns, so both are read as one stream. Inserted turns have an empty
    text. Rows of a conversation follow each other in order.
    """
    text = F.lit(None).cast("string")
    plans = report.select("conv_id", "audit", F.lit(None).cast("long").alias("turn"), text.alias("role"), text.alias("text"))
    rows = plain_turns(turns).select("conv_id", text.alias("audit"), "turn", "role", "text").unionByName(plans)
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "text")
    return rows.select("conv_id", "audit", "role", "text").mapInArrow(_repaired, "conv_id long, place long, edit string, role string, text string")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
    made, size = [], 0
    for conv_id, rows in _runs(batches):
        state, place = START, 0
        for edit in next(rows)[1]:
            role, text = ("", "") if edit == INSERT else next(rows)[2:]
            if edit == DELETE:
                continue
            role = role if edit == KEEP else GIVEN[state]
            state, place = NEXT[state][role[0]], place + 1
            made.append((conv_id, place, edit, role, text))
            size += len(text)
            if size > 1 << 20 or len(made) == 10_000:
                yield _batch(made, schema)
                made, size = [], 0
    yield _batch(made, schema)


def digests(repaired: DataFrame) -> DataFrame:
    """conv_id and the SHA-256 of each conversation's ``role:text`` lines.

    ``repaired`` comes straight from ``repaired_turns``, whose rows are in order. A digest covers a
    whole conversation in sequence, so it's computed while the rows stream by.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, found = pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())]), []
        for conv_id, rows in _runs(batches):
            digest, line = hashlib.sha256(), ""
            for _, _, _, role, text in rows:
                digest.update(f"{line}{role}:{text}".encode())
                line = "\n"
            found.append((conv_id, digest.hexdigest()))
            if len(found) == 10_000:
                yield _batch(found, schema)
                found = []
        yield _batch(found, schema)

    return repaired.mapInArrow(run, "conv_id long, sha256 string")
