"""Conversations made to alternate again, at the least cost.

A repaired conversation has no turns, or an optional system turn and then pairs of a user
and an assistant turn. Each turn is kept, given another role or deleted, and missing turns
are inserted. The cheapest edits come from a Viterbi pass over what the conversation may
have last: nothing, a system, a user or an assistant turn. The best way to each of these
states survives a turn, as a leaf of a tree of edits that point back to those before them.
A branch goes when its last survivor does, and edits are emitted as soon as all survivors
share them, so that only unresolved turns stay in memory.

Among equally cheap edits, those win whose initials come first in ASCII. That compares
unresolved edits from their start. Survivors are kept in this order, so that those after
the next turn are put in order by it and by their last edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

START, SYSTEM, USER, ASSISTANT = range(4)
#: What a user and an assistant turn may come after.
_BEFORE = {USER: (START, SYSTEM, ASSISTANT), ASSISTANT: (USER,)}
_ROLES = {USER: "user", ASSISTANT: "assistant"}
_FORCED = ("blank", "duplicate")


@dataclass(frozen=True)
class Costs:
    """Of each edit, and of a truncated turn that stays."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def gap(self, one: int, other: int) -> int:
        """The most that it can cost to go on from state `one` as if it were `other`."""
        to_user = self.insert if one == USER else 0  # an assistant turn first
        return {START: to_user + (self.delete if one != SYSTEM else max(self.delete, 2 * self.insert)), SYSTEM: to_user,
                USER: 0 if one == USER else self.insert, ASSISTANT: 2 * self.insert if one == SYSTEM else to_user}[other]


class Edit(NamedTuple):
    """An edit by its initial (K, R, D or I); `role` is the new one, and `row` None for an insertion."""

    initial: str
    role: str | None
    row: dict | None


class _Node:
    """An edit in the tree; it lives as long as it has children or is the end of a survivor."""

    __slots__ = ("before", "children", "edit")

    def __init__(self, edit: Edit | None, before: _Node | None):
        self.edit, self.before, self.children = edit, before, set()
        if before:
            before.children.add(self)


class Repair:
    """The pass over one conversation: add() takes its rows in order, and finish() ends it. Both return edits."""

    def __init__(self, costs: Costs):
        self.costs, self.root = costs, _Node(None, None)
        self.survivors = {START: (0, self.root)}  # in the order of their edits' initials

    def add(self, row: dict) -> list[Edit]:
        ways = []
        for rank, (state, (cost, _)) in enumerate(self.survivors.items()):
            ways.append((state, cost + self.costs.delete, rank, [Edit("D", None, row)]))
            if row["fault"] in _FORCED:
                continue
            extra = cost + (self.costs.truncated if row["fault"] == "truncated" else 0)
            if row["role"][:1] == "s" and state == START:
                ways.append((SYSTEM, extra, rank, [Edit("K", row["role"], row)]))
            for new, name in _ROLES.items():
                first, price = [], extra
                if state not in _BEFORE[new]:  # the other one of the pair is missing
                    first, price = [Edit("I", _ROLES[USER if new == ASSISTANT else ASSISTANT], None)], extra + self.costs.insert
                if row["role"][:1] == name[0]:
                    ways.append((new, price, rank, [*first, Edit("K", row["role"], row)]))
                ways.append((new, price + self.costs.rerole, rank, [*first, Edit("R", name, row)]))
        return self._survive(ways)

    def finish(self) -> list[Edit]:
        """Add the turns that are missing at the end, and emit what is left."""
        ways = []
        for rank, (state, (cost, _)) in enumerate(self.survivors.items()):
            missing = {SYSTEM: [USER, ASSISTANT], USER: [ASSISTANT]}.get(state, [])
            ways.append((ASSISTANT, cost + self.costs.insert * len(missing), rank, [Edit("I", _ROLES[m], None) for m in missing]))
        return self._survive(ways)

    def _survive(self, ways: list[tuple]) -> list[Edit]:
        """Keep the best of the `ways` to each state: state, cost, rank of the survivor that it goes on from, new edits."""
        ends = [node for _, node in self.survivors.values()]
        best: dict[int, tuple] = {}
        for state, cost, rank, edits in ways:
            key = (cost, rank, [e.initial for e in edits])
            if state not in best or key < best[state][0]:
                best[state] = key, edits
        self.survivors = {}
        for state, ((cost, rank, _), edits) in sorted(best.items(), key=lambda x: x[1][0][1:]):
            if any(cost > other[0][0] + self.costs.gap(rival, state) for rival, other in best.items() if rival != state):
                continue  # whatever follows, going on from the rival is cheaper
            node = ends[rank]
            for edit in edits:
                node = _Node(edit, node)
            self.survivors[state] = cost, node
        alive = {node for _, node in self.survivors.values()}
        for node in ends:
            while node.before and not node.children and node not in alive:
                node.before.children.discard(node)
                node = node.before
        return self._shared(alive)

    def _shared(self, alive: set[_Node]) -> list[Edit]:
        """Cut the edits off the tree that all survivors share."""
        shared = []
        while len(self.root.children) == 1 and self.root not in alive:
            self.root = self.root.children.pop()
            self.root.before = None
            shared.append(self.root.edit)
        return shared


_EDITS = pa.schema([("conv_id", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string()),
                    ("turn", pa.int64()), ("old_role", pa.string()), ("fault", pa.string())])


def with_faults(turns: DataFrame) -> DataFrame:
    """Each turn's first `fault`: blank (no character but ASCII white space), duplicate (role and text of an earlier
    turn of the conversation), truncated (its last such character does not end a sentence), or null."""
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *text).repartition("conv_id")
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(earlier, "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    return rows.withColumn("fault", fault)


def repair_conversations(turns: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """Find the cheapest edits that make every conversation alternate.

    `turns` has `conv_id`, `turn`, `role` and `text`. A null role or text counts as empty, and
    rows without a conversation as one. Turns go by `turn` (null first), then role and text; a
    role counts by its first letter. Blank and duplicate turns are deleted.

    Returns one row per edit, in order: `conv_id`, `edit` (K for keep, R for another role, D for
    delete, I for insert), `role` and `text` of the repaired turn (null if deleted), and `turn`,
    `old_role` and `fault` of the turn it was (null if inserted). A conversation is in one
    partition, passes through turn by turn, and holds those in memory that are not resolved yet.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, repair = None, None

        def told(edits: list[Edit]) -> Iterator[dict]:
            for initial, role, row in edits:
                text = None if initial == "D" else row["text"] if row else ""
                old = {"turn": row["turn"], "old_role": row["role"], "fault": row["fault"]} if row else {}
                yield {"conv_id": conversation, "edit": initial, "role": role, "text": text} | old

        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if repair is None or row["conv_id"] != conversation:
                    if repair:
                        out += told(repair.finish())
                    conversation, repair = row["conv_id"], Repair(costs)
                out += told(repair.add(row))
            yield pa.RecordBatch.from_pylist(out, _EDITS)
        if repair:
            yield pa.RecordBatch.from_pylist(list(told(repair.finish())), _EDITS)

    return with_faults(turns).sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(
        run, "conv_id long, edit string, role string, text string, turn long, old_role string, fault string")


class _Summary:
    """Sums up the edits of one conversation."""

    def __init__(self, costs: Costs):
        self.prices = {"K": 0, "R": costs.rerole, "D": costs.delete, "I": costs.insert}
        self.truncated = costs.truncated
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.first = self.last = self.before = None
        self.distinct = self.illegal = self.cost = 0
        self.audit, self.hash = [], None

    def add(self, edit: dict) -> None:
        initial = edit["edit"]
        self.audit.append(initial)
        self.cost += self.prices[initial]
        if initial != "D":
            self.cost += self.truncated if edit["fault"] == "truncated" else 0
            line = f"{edit['role']}:{edit['text']}".encode()
            if self.hash:
                self.hash.update(b"\n" + line)
            else:
                self.hash = hashlib.sha256(line)
        if initial == "I":
            return
        if edit["fault"]:
            self.faults[edit["fault"]] += 1
        role = edit["old_role"][:1]
        self.illegal += self.before is not None and self.before + role not in ("su", "ua", "au")
        self.before = role
        if edit["turn"] is not None and edit["turn"] != self.last:
            self.first = edit["turn"] if self.first is None else self.first
            self.last, self.distinct = edit["turn"], self.distinct + 1

    def row(self, conversation: int | None) -> dict:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return {"conv_id": conversation, "gaps": gaps, **self.faults, "illegal": self.illegal, "cost": self.cost,
                "audit": "".join(self.audit), "repaired_sha256": (self.hash or hashlib.sha256()).hexdigest()}


_SUMMARY = pa.schema([("conv_id", pa.int64())] + [(c, pa.int64()) for c in (
    "gaps", "blank", "duplicate", "truncated", "illegal", "cost")] + [("audit", pa.string()), ("repaired_sha256", pa.string())])


def summarise_repairs(edits: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """One row per conversation of repair_conversations' output, which must be in its order and partitions.

    Returns `conv_id`, `gaps` (turn numbers missing between the first and the last), `blank`,
    `duplicate` and `truncated` (turns by fault), `illegal` (neighbours that don't alternate),
    `cost`, `audit` (the edits' initials) and `repaired_sha256` (of role, colon and text of the
    repaired turns, joined by line feeds).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, summary = None, None
        for batch in batches:
            rows = []
            for edit in batch.to_pylist():
                if summary is None or edit["conv_id"] != conversation:
                    if summary:
                        rows.append(summary.row(conversation))
                    conversation, summary = edit["conv_id"], _Summary(costs)
                summary.add(edit)
            yield pa.RecordBatch.from_pylist(rows, _SUMMARY)
        if summary:
            yield pa.RecordBatch.from_pylist([summary.row(conversation)], _SUMMARY)

    return edits.mapInArrow(run, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                                 "audit string, repaired_sha256 string")
