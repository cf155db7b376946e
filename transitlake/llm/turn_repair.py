"""Repair conversations whose turns are blank, repeated, cut off or out of order, at the least cost.

A repaired conversation may open with a system turn; after that, user and assistant take turns, and
the assistant has the last word.  Turns can be kept, given another role, deleted or inserted, each at
a cost.  The cheapest repair is found from the end backwards: for each of four states (what may
come next) a vector holds the cost of the best way to finish.

Only a few such vectors exist once their smallest entry is taken off, and only a few kinds of turns.
So the step over every block of ``BLOCK`` turns is computed once for every vector, and
conversations are processed a block at a time by looking it up.  To name the edits, each block is
expanded again, backwards from the vector behind it, and walked through from the front.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.llm.storage import stored
from transitlake.llm.words import SPACE
from transitlake.operators.ordering import ORDER_COL, stage_in_order

BLOCK = 4
RELABEL, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
BLANKS = "".join(chr(b) for b in np.flatnonzero(SPACE))

# States: nothing yet, after system, after user, after assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_REPLY = (_USER, _USER, _ASSISTANT, _USER)  # the role that comes next, and the state after it
_NEVER = 1 << 20
# Kinds of turns: 0 must go; 1 to 4 have the role system, user, assistant or another one; 5 to 8 the same, cut off.
KINDS = 9
_ROLES = "sua"

Vector = tuple[int, ...]


def _with_inserts(cost: list[int]) -> Vector:
    """Let every state reach the others by inserted turns."""
    for _ in range(2):
        cost = [min(c, INSERT + cost[_REPLY[q]]) for q, c in enumerate(cost)]
    return tuple(cost)


END: Vector = _with_inserts([0, _NEVER, _NEVER, 0])


def _kept(kind: int, state: int) -> int | None:
    """The state after keeping a turn as it is, None if it may not stand there."""
    role = (kind - 1) % 4
    if role == 0:
        return _SYSTEM if state == _START else None
    return role + 1 if role < 3 and role + 1 == _REPLY[state] else None


def _edits(kind: int, state: int, after: Vector) -> Iterator[tuple[str, int, int]]:
    """Ways to deal with a turn, in the order of their letters: letter, state after it, cost to the end."""
    yield "D", state, DELETE + after[state]
    if kind:
        cut_off = CUT_OFF if kind > 4 else 0
        if (kept := _kept(kind, state)) is not None:
            yield "K", kept, cut_off + after[kept]
        yield "R", _REPLY[state], RELABEL + cut_off + after[_REPLY[state]]


def _before(kind: int, after: Vector) -> Vector:
    """The vector before a turn from the one behind it."""
    return _with_inserts([min(cost for _, _, cost in _edits(kind, q, after)) for q in range(4)])


def _reduced(cost: Vector) -> Vector:
    return tuple(c - min(cost) for c in cost)


@lru_cache(maxsize=1)
def block_table() -> tuple[list[Vector], np.ndarray]:
    """All reduced vectors, and the one before each block of turns (``[vector, kind, kind, ...]``)."""
    vectors, found = [_reduced(END)], {_reduced(END): 0}
    single = []
    for vector in vectors:  # grows while new vectors turn up
        for kind in range(KINDS):
            before = _reduced(_before(kind, vector))
            if before not in found:
                found[before] = len(vectors)
                vectors.append(before)
            single.append(found[before])
    step = np.array(single, np.int16).reshape(-1, KINDS)
    table = np.empty((len(vectors), *[KINDS] * BLOCK), np.int16)
    for block in product(range(KINDS), repeat=BLOCK):
        at = np.arange(len(vectors))
        for kind in reversed(block):
            at = step[at, kind]
        table[(slice(None), *block)] = at
    return vectors, table.reshape(len(vectors), -1)


@lru_cache(maxsize=1 << 16)
def _walk(block: bytes, behind: Vector, state: int) -> tuple[str, bytes]:
    """The edits of a block of turns from ``state`` on, first in the order of letters, and the state after each."""
    costs = [behind]
    for kind in reversed(block):
        costs.append(_before(kind, costs[-1]))
    costs.reverse()
    letters, states = "", []
    for k, kind in enumerate(block):
        turn_left = True
        while turn_left:
            best = costs[k][state]
            ways = [(letter, then) for letter, then, cost in _edits(kind, state, costs[k + 1]) if cost == best]
            if INSERT + costs[k][_REPLY[state]] == best:
                ways.append(("I", _REPLY[state]))
            letter, state = min(ways)
            letters += letter
            states.append(state)
            turn_left = letter == "I"
    return letters, bytes(states)


def cheapest_edits(kinds: bytes) -> tuple[str, bytes]:
    """The cheapest repair of a conversation as letters (Delete, Insert, Keep, Relabel), and the state after each.

    Of several, the first in the order of the letters.
    """
    vectors, table = block_table()
    whole = len(kinds) // BLOCK * BLOCK
    behind = END
    for kind in reversed(kinds[whole:]):
        behind = _reduced(_before(kind, behind))
    at = vectors.index(behind)
    codes = np.frombuffer(kinds[:whole], np.uint8).reshape(-1, BLOCK) @ (KINDS ** np.arange(BLOCK - 1, -1, -1))
    behind_block = np.empty(len(codes), np.int16)
    for k in range(len(codes) - 1, -1, -1):
        behind_block[k] = at
        at = table[at, codes[k]]
    blocks = [(kinds[k * BLOCK : (k + 1) * BLOCK], vectors[v]) for k, v in enumerate(behind_block)]
    letters, states, state = [], [], _START
    for block, behind in [*blocks, (kinds[whole:], END)]:
        edits, then = _walk(block, behind, state)
        letters.append(edits)
        states.append(then)
        state = then[-1] if then else state
    while state not in (_START, _ASSISTANT):
        state = _REPLY[state]
        letters.append("I")
        states.append(bytes([state]))
    return "".join(letters), b"".join(states)


_EDITS = "step long, edit string, place long, set_role string"
_SET_ROLE = np.array([None, None, "user", "assistant"], object)


def _edit_rows(ids: list, turns: list[tuple[bytes, np.ndarray]], id_type: pa.DataType) -> pa.RecordBatch:
    """One row per edit: its number, its letter, the turn that it is about, and the role that it sets."""
    columns: list[list] = [[], [], [], [], []]
    for conv_id, (kinds, places) in zip(ids, turns):
        letters, states = cheapest_edits(kinds)
        edit = np.array(list(letters), object)
        place = np.full(len(edit), -1)
        place[edit != "I"] = places
        role = np.where((edit == "I") | (edit == "R"), _SET_ROLE[np.frombuffer(states, np.uint8)], None)
        for column, values in zip(columns, ([conv_id] * len(edit), range(len(edit)), edit, place, role)):
            column.extend(values)
    place = np.array(columns[3], np.int64)
    types = (id_type, pa.int64(), pa.string(), pa.int64(), pa.string())
    arrays = [pa.array(c, t) for c, t in zip(columns, types)]
    arrays[3] = pa.array(place, mask=place < 0)
    return pa.RecordBatch.from_arrays(arrays, names=["conv_id", "step", "edit", "place", "set_role"])


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of conversations that come in order, each whole in one partition; 9 bytes a turn are held."""
    open_id, parts, id_type = None, [], None
    for batch in batches:
        id_type = batch.column("conv_id").type
        runs = pc.run_end_encode(batch.column("conv_id"))
        kinds, places = batch.column("kind").to_numpy(), batch.column("place").to_numpy()
        ids, turns, start = [], [], 0
        for conv_id, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            if parts and conv_id != open_id:
                ids.append(open_id)
                turns.append(_joined(parts))
                parts = []
            open_id = conv_id
            parts.append((kinds[start:end].astype(np.uint8).tobytes(), places[start:end].copy()))
            start = end
        if ids:
            yield _edit_rows(ids, turns, id_type)
    if parts:
        yield _edit_rows([open_id], [_joined(parts)], id_type)


def _joined(parts: list[tuple[bytes, np.ndarray]]) -> tuple[bytes, np.ndarray]:
    return b"".join(p[0] for p in parts), np.concatenate([p[1] for p in parts])


def _fault(first: Column) -> Column:
    """The first fault of a turn, NULL if it has none; ``first`` tells whether its role and text are new."""
    text = F.rtrim(F.col("text"), F.lit(BLANKS))
    return (
        F.when(text == "", "blank")
        .when(~first, "duplicate")
        .when(~F.substring(text, -1, 1).isin(".", "!", "?"), "truncated")
    )


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair every conversation at the least cost.

    ``turns`` has conv_id, turn, role and text; other columns do not matter.  Turns come in the
    order of ``turn``, NULLs first, then role and text.  A null role or text counts as empty, and a
    null conv_id as a conversation of its own.

    A turn is faulty if it is ``blank``, if it is a ``duplicate`` (the conversation had its role and text
    before), or if it is ``truncated`` (it ends in no full stop, exclamation or question mark); the
    first of these counts.  Blank and repeated turns must be deleted; keeping a truncated one costs
    ``CUT_OFF``.  A role is known by its first letter.

    Returns one row per edit: conv_id, ``step`` (from 0), ``edit`` (K kept, R given another role, D
    deleted, I inserted), ``fault``, ``turn``, ``old_role``, ``role`` and ``text``.  Without the deleted
    turns, the rows are the repaired conversation.
    """
    turns = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    turns = stage_in_order(turns, [F.asc("conv_id"), F.asc_nulls_first("turn"), F.asc("role"), F.asc("text")], costly=False)
    same = Window.partitionBy("conv_id", "role", "text").orderBy(ORDER_COL)
    turns = turns.withColumn("first", F.row_number().over(same) == 1).select(
        "conv_id", "turn", F.col("role").alias("old_role"), "text", F.col(ORDER_COL).alias("place"), _fault(F.col("first")).alias("fault")
    )
    turns = stored(turns, "judged-turns")

    role = F.position(F.substring("old_role", 1, 1), F.lit(_ROLES))
    role = F.when((role > 0) & (F.col("old_role") != ""), role).otherwise(len(_ROLES) + 1)
    kind = F.when(F.coalesce(F.col("fault").isin("blank", "duplicate"), F.lit(False)), 0).otherwise(
        role + F.when(F.col("fault").isNotNull(), 4).otherwise(0)
    )
    kinds = turns.select("conv_id", "place", kind.cast("int").alias("kind"))
    key = turns.schema["conv_id"].dataType.simpleString()
    edits = kinds.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(_repaired, f"conv_id {key}, {_EDITS}")
    return edits.join(turns.drop("conv_id"), "place", "left").select(
        "conv_id", "step", "edit", "fault", "turn", "old_role",
        F.coalesce("set_role", "old_role").alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )


class _Summary:
    """What the edits of one conversation add up to, taken in order without keeping its texts."""

    def __init__(self, conv_id: object) -> None:
        self.conv_id = conv_id
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal = self.cost = self.turns = 0
        self.first = self.last = self.before = None
        self.audit: list[str] = []
        self.digest, self.kept = hashlib.sha256(), 0

    def add(self, edit: str, fault: str | None, turn: int | None, old_role: str | None, role: str, text: str) -> None:
        self.audit.append(edit)
        self.cost += {"D": DELETE, "I": INSERT, "R": RELABEL, "K": 0}[edit]
        if edit != "I":
            if fault:
                self.faults[fault] += 1
            self.cost += CUT_OFF * (fault == "truncated" and edit != "D")
            self.illegal += self.before is not None and self.before + old_role[:1] not in ("su", "ua", "au")
            self.before = old_role[:1]
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last = turn
                self.turns += 1
        if edit != "D":
            self.digest.update(f"{chr(10) if self.kept else ''}{role}:{text}".encode())
            self.kept += 1

    def row(self) -> dict:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return {
            "conv_id": self.conv_id, "gaps": gaps, **self.faults, "illegal": self.illegal, "cost": self.cost,
            "audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest(),
        }


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    summary, schema = None, None
    for batch in batches:
        schema = pa.schema(
            [batch.schema.field("conv_id"), *((c, pa.int64()) for c in _COUNTS), ("audit", pa.string()), ("repaired_sha256", pa.string())]
        )
        done = []
        names = ("edit", "fault", "turn", "old_role", "role", "text")
        for conv_id, *edit in zip(*(batch.column(c).to_pylist() for c in ("conv_id", *names))):
            if summary is None or conv_id != summary.conv_id:
                if summary:
                    done.append(summary.row())
                summary = _Summary(conv_id)
            summary.add(*edit)
        yield pa.RecordBatch.from_pylist(done, schema)
    if summary:
        yield pa.RecordBatch.from_pylist([summary.row()], schema)


def repair_summaries(edits: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conv_id of ``conversations`` about the ``edits`` of :func:`repair_conversations`.

    Returns ``gaps`` (missing numbers between the first and the last turn), the number of ``blank``,
    ``duplicate`` and ``truncated`` turns, ``illegal`` (neighbours whose roles may not follow each
    other), ``cost``, ``audit`` (the letters of the edits) and ``repaired_sha256``, the digest of the
    repaired turns as ``role:text`` lines.  A conversation without edits has zeros and empty texts.

    A digest is one stream by its nature, so each conversation is read by one task, but never held.
    """
    key = edits.schema["conv_id"].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in _COUNTS)
    ordered = edits.repartition("conv_id").sortWithinPartitions("conv_id", "step")
    found = ordered.mapInArrow(_summaries, f"conv_id {key}, {counts}, audit string, repaired_sha256 string")
    ids = conversations.select(F.col("conv_id").alias("id")).distinct()
    return ids.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("id").alias("conv_id"),
        *(F.coalesce(c, F.lit(0)).alias(c) for c in _COUNTS),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
