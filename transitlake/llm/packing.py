"""Pack tokenized documents into as few sequences of a fixed length as possible.

Only lengths matter for the plan, and there are no more of them than tokens in a sequence.
So the plan is made for the table of counts by length, however many documents there are:

* Reduction after Martello and Toth: a piece and its partner are fixed for good when they
  fill a sequence exactly, or when no two pieces fit beside the first and the partner is the
  largest that does.  Any packing can be changed to have them without more sequences.
* What is left is packed best fit, longest first.  Sequences that look alike are filled at
  once, so this takes steps by the number of lengths, not of pieces.

Every piece then gets a number among the pieces of its length, and the plan says where the
piece with that number goes.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.llm import byte_bpe
from transitlake.llm.storage import stored
from transitlake.llm.words import tidied

#: Pieces of one length are numbered in this many parts, so a common length is no single task.
NUMBERING_PARTS = 256

Slot = tuple[int, int, int, int, int]  # length, first number, pieces per sequence, first sequence, offset


def plan_packing(counts: dict[int, int], capacity: int) -> tuple[list[Slot], int]:
    """Where the pieces of each length go, and how many sequences that takes.

    Number ``i`` of a length is in the last slot of that length whose first number is not
    above ``i``; with ``j`` pieces before it there, it lies in sequence ``first + j // per``
    at ``offset + j % per * length``.
    """
    left = {size: n for size, n in counts.items() if n}
    used = dict.fromkeys(left, 0)
    slots: list[Slot] = []
    n_sequences = 0

    def place(size: int, n: int, per: int, sequence: int, offset: int) -> None:
        slots.append((size, used[size], per, sequence, offset))
        used[size] += n
        left[size] -= n

    for size in sorted(left, reverse=True):
        while left[size]:
            sizes = sorted(s for s, n in left.items() if n - (s == size))
            room = capacity - size
            at = bisect_left(sizes, room + 1)
            if not at:  # nothing fits beside it
                n = left[size]
                place(size, n, 1, n_sequences, 0)
            else:
                partner, least = sizes[at - 1], sizes[0]
                second = least if left[least] - (least == size) > 1 else (sizes[1] if len(sizes) > 1 else capacity)
                if partner != room and least + second <= room:
                    break
                n = left[size] // 2 if partner == size else min(left[size], left[partner])
                if partner == size:
                    place(size, 2 * n, 2, n_sequences, 0)
                else:
                    place(size, n, 1, n_sequences, 0)
                    place(partner, n, 1, n_sequences, size)
            n_sequences += n

    rooms: list[int] = []  # free tokens of the open sequences, in order
    open_at: dict[int, list[tuple[int, int]]] = {}  # the same: ranges of sequences (first, number)

    def reopen(room: int, first: int, n: int) -> None:
        if n and room:
            if room not in open_at:
                insort(rooms, room)
            open_at.setdefault(room, []).append((first, n))

    for size in sorted(left, reverse=True):
        while left[size]:
            at = bisect_left(rooms, size)
            if at == len(rooms):
                n = -(-left[size] // (capacity // size))
                reopen(capacity, n_sequences, n)
                n_sequences += n
                continue
            room = rooms[at]
            first, n = open_at[room].pop()
            if not open_at[room]:
                del open_at[room], rooms[at]
            per = min(room // size, left[size])
            full = min(n, left[size] // per)
            place(size, full * per, per, first, capacity - room)
            reopen(room - per * size, first, full)
            reopen(room, first + full, n - full)
    return slots, n_sequences


def _pieces(batches: Iterator[pa.RecordBatch], path: str, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows: list[tuple] = []
        for doc_id, value in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
            ids = np.append(byte_bpe.encode(value.as_py() or "", path), end_id).astype("<u4")
            cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
            for k, (start, end) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                rows.append((doc_id, k, start, end - start, zlib.crc32(ids[start:end].tobytes())))
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        columns = zip(*rows, strict=True) if rows else [()] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=["doc_id", "piece", "start", "length", "ids_crc32"]
        )
    byte_bpe.forget()  # Spark keeps the worker for later stages, which need no vocabulary


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Pack each text's token ids, followed by ``end_id``, into sequences of ``capacity`` tokens.

    Only documents longer than a sequence are cut; their first piece may be shorter, the
    others fill a sequence.  Returns a row per piece: ``doc_id``, ``piece`` (from 0),
    ``start`` (ids of the document before it), ``length``, ``ids_crc32`` (of the ids as
    little-endian 32-bit integers), ``sequence_id`` and ``offset`` (its place there, without
    gaps).  Null and empty texts are the one ``end_id``.  Repeated rows are packed each; a
    null doc_id stays null.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    pieces = stored(rows.mapInArrow(lambda b: tidied(_pieces(b, tokenizer, capacity, end_id)), schema), "pieces")
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(NUMBERING_PARTS)).alias("part")

    # At most `capacity` lengths times NUMBERING_PARTS rows, whatever the input.
    counts = pieces.groupBy("length", part).agg(F.count(F.lit(1)).alias("n")).toPandas().sort_values(["length", "part"])
    totals = {int(size): int(n) for size, n in counts.groupby("length")["n"].sum().items()}
    base = np.zeros((capacity + 1, NUMBERING_PARTS), np.int64)
    base[counts["length"], counts["part"]] = counts.groupby("length")["n"].cumsum() - counts["n"]
    slots = np.array(sorted(plan_packing(totals, capacity)[0]), np.int64).reshape(-1, 5)
    edges = np.searchsorted(slots[:, 0], np.arange(capacity + 2))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, part, number = (batch.column(c).to_numpy() for c in ("length", "part", "number"))
            number = base[length, part] + number - 1
            slot = np.empty(len(length), np.int64)
            for size in np.unique(length):
                own, lo, hi = length == size, edges[size], edges[size + 1]
                slot[own] = lo + np.searchsorted(slots[lo:hi, 1], number[own], "right") - 1
            _, first, per, sequence, offset = slots[slot].T
            before = number - first
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence + before // per), pa.array(offset + before % per * length)],
                names=[*batch.schema.names[:5], "sequence_id", "offset"],
            )

    order = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    numbered = pieces.withColumn("part", part).withColumn("number", F.row_number().over(order))
    return numbered.mapInArrow(place, schema + ", sequence_id long, offset long")
