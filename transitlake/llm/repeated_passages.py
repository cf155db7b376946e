"""Remove passages that an earlier document, or the same text further up, already has.

Recompression finds them.  Rounds over a text replace runs of one word, then pairs of
neighbouring symbols, by new symbols.  A symbol's name is a hash of what it stands for, so
all tasks name alike without a shared dictionary, and whether two neighbours pair depends on
their names alone: equal passages get equal symbols inside.  Each symbol carries the stretch
of words that decided it.  Every window of words is then labelled with the longest symbol
decided wholly within it, so equal windows always bear equal labels.  Longest counts bytes, not
words: six short common words meet by chance far more often than a few long ones.

Consecutive windows with one label form a stretch.  Stretches whose label occurs once in the
collection are unique.  Of the others, equal stretches are matched whole, which settles the
inside of every long repeat; only where stretches with one label differ, at the ends of
repeats, are single windows compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.storage import keep_matching, stored
from transitlake.llm.words import U, Pieces, mix, powers, text_slices, tidied, words_of

PAIR_ROUNDS = 3
LONGEST = 6  # words in a symbol
PART = 1 << 13  # words that are labelled at a time
FAR = 1 << 20  # a stretch reaching this far out lies in no window
_LENGTH_BITS = 8


@dataclass(slots=True)
class Symbols:
    """Symbols of consecutive texts: name, words covered, words that decided it, and text starts."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray
    opens: np.ndarray

    def take(self, at: np.ndarray) -> Symbols:
        return Symbols(*(getattr(self, k)[at] for k in ("name", "start", "end", "low", "high", "opens")))

    def around(self) -> tuple[np.ndarray, np.ndarray]:
        """How far the symbols before and after each one reach; beyond all windows at a text's ends."""
        before, after = np.empty_like(self.low), np.empty_like(self.high)
        before[1:], after[:-1] = self.low[:-1], self.high[1:]
        closes = np.append(self.opens[1:], True)
        before[self.opens], after[closes] = -FAR, self.end[-1] + FAR
        return before, after


def _name_runs(s: Symbols) -> Symbols:
    """One symbol for each run of one word; a run beyond ``LONGEST`` is left out of all labels but its words'."""
    first = np.flatnonzero(np.append(True, s.name[1:] != s.name[:-1]) | s.opens)
    last = np.append(first[1:], len(s.name)) - 1
    before, after = s.around()
    count = last - first + 1
    out = s.take(first)
    out.name = np.where(count > 1, mix(out.name + mix(count.astype(U))), out.name)
    out.end, out.low, out.high = s.end[last], before[first], after[last]
    out.low[count > LONGEST] = -FAR
    return out


def _name_pairs(s: Symbols, turn: int) -> Symbols:
    """Join each left symbol with a right one after it; the names say which are left and which right."""
    right = (mix(s.name + U(turn)) & U(1)).astype(bool)
    short = np.append(s.end[1:] - s.start[:-1] <= LONGEST, False)
    joins = ~right & np.append(right[1:] & ~s.opens[1:], False) & short
    before, after = s.around()
    keep = np.flatnonzero(~np.append(False, joins[:-1]))
    out, pair = s.take(keep), joins[keep]
    at = keep[pair] + 1
    out.name[pair] = mix(out.name[pair] * U(3) + mix(s.name[at]))
    out.end[pair] = s.end[at]
    out.high[pair] = s.high[at]
    out.low[pair] = s.low[keep[pair]]
    # Whether a single symbol stayed alone was decided by the neighbour it could have joined.
    alone_left, alone_right = ~pair & ~right[keep], ~pair & right[keep]
    out.high[alone_left] = np.maximum(out.high[alone_left], after[keep][alone_left])
    out.low[alone_right] = np.minimum(out.low[alone_right], before[keep][alone_right])
    return out


def window_labels(words: Pieces, window: int) -> np.ndarray:
    """A label for the window that begins at each word; equal windows have equal labels.

    The label depends on nothing outside the window, so long texts are worked through in parts that
    overlap by a window.
    """
    n = len(words.hash)
    if n > 2 * PART:
        parts = (words.cut(k, min(n, k + PART + window)) for k in range(0, n, PART))
        return np.concatenate([window_labels(part, window)[:PART] for part in parts])
    at = np.arange(n)
    opens = np.zeros(n + 1, bool)
    opens[words.first] = True
    level = Symbols(words.hash, at, at + 1, at, at + 1, opens[:n])
    best = np.zeros((window + 1, n + 1), U)  # by length and start of the deciding stretch
    reach = np.append(0, np.cumsum(words.end - words.start))
    levels = [level, _name_runs(level)]
    for turn in range(-1, PAIR_ROUNDS + 1):
        level = levels[turn + 1] if turn < 1 else _name_pairs(level, turn)
        fits = np.flatnonzero(level.high - level.low <= window)
        size = np.minimum(reach[level.end[fits]] - reach[level.start[fits]], (1 << _LENGTH_BITS) - 1).astype(U)
        rank = (size << U(64 - _LENGTH_BITS)) | (level.name[fits] >> U(_LENGTH_BITS))
        np.maximum.at(best, (level.high[fits] - level.low[fits], level.low[fits]), rank)
    label = best[1].copy()  # a view would keep the whole table
    for length in range(2, window + 1):
        label[:-1] = np.maximum(label[:-1], label[1:])
        np.maximum(label, best[length], out=label)
    return label[:n]


def _window_hashes(words: Pieces, window: int) -> np.ndarray:
    """Hash of the ``window`` words from each word on, by doubling; only starts with as many words count."""
    n = len(words.hash)
    have, size, total, done = mix(words.hash), 1, np.zeros(n, U), 0
    while done < window:
        if (window >> (size.bit_length() - 1)) & 1:
            part = np.zeros(n, U)
            part[: max(0, n - done)] = have[done:]
            total = mix(total * U(5) + part)
            done += size
        double = have * U(7)
        double[: max(0, n - size)] += have[size:]
        have, size = mix(double), size * 2
    return total


def _repeats_above(row: np.ndarray, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For the windows at ``starts``: whether the same text has the same window further up."""
    key = hashes[starts] + mix(row[starts].astype(U))
    order = np.argsort(key, kind="stable")
    again = np.zeros(len(starts), bool)
    again[order[1:]] = key[order[1:]] == key[order[:-1]]
    return again


def _starts(words: Pieces, row: np.ndarray, window: int) -> np.ndarray:
    return np.flatnonzero(np.arange(len(row)) + window <= words.first[1:][row])


def _tags(words: Pieces) -> np.ndarray:
    """A number for each text, to tell texts with one doc_id apart."""
    total = np.concatenate([np.zeros(1, U), np.cumsum(words.hash, dtype=U)])[words.first]
    return (mix(total[1:] - total[:-1]) >> U(33)).astype(np.int32)


def _stretches(batches: Iterator[pa.RecordBatch], window: int, windows: bool) -> Iterator[pa.RecordBatch]:
    """Stretches of windows with one label; with ``windows``, each one's window hashes as well."""
    for batch in batches:
        ids = batch.column("doc_id")
        for offset, data, bounds in text_slices(batch.column("text")):
            words = words_of(data, bounds)
            row = words.row()
            starts = _starts(words, row, window)
            hashes = _window_hashes(words, window)
            starts = starts[~_repeats_above(row, hashes, starts)]
            if not len(starts):
                continue
            label = window_labels(words, window)[starts]
            first = np.flatnonzero(
                np.append(True, (label[1:] != label[:-1]) | (starts[1:] != starts[:-1] + 1) | (row[starts[1:]] != row[starts[:-1]]))
            )
            total = np.concatenate([np.zeros(1, U), np.cumsum(hashes[starts] * powers(len(starts))[0][: len(starts)], dtype=U)])
            ends = np.append(first[1:], len(starts))
            content = mix((total[ends] - total[first]) * powers(len(starts))[1][first] + (ends - first).astype(U))
            owner = row[starts[first]]
            columns = [
                pa.array(label[first].view(np.int64)),
                pa.array(content.view(np.int64)),
                ids.take(pa.array(owner + offset)),
                pa.array((starts[first] - words.first[owner]).astype(np.int32)),
                pa.array((ends - first).astype(np.int32)),
                pa.array(_tags(words)[owner]),
            ]
            names = ["label", "content", "doc_id", "start", "length", "tag"]
            if windows:
                edges = pa.array(np.append(first, len(starts)).astype(np.int32))
                columns.append(pa.ListArray.from_arrays(edges, pa.array(hashes[starts].view(np.int64))))
                names.append("windows")
            yield pa.RecordBatch.from_arrays(columns, names=names)


_STRETCH = "label long, content long, doc_id long, start int, length int, tag int"


def _without(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Drop the words of the marked windows and of windows repeated within a text.

    Every slice of texts is passed on by itself, so a worker never holds the new texts of a whole batch.
    """
    for batch in batches:
        others = batch.select([name for name in batch.schema.names if name != "spans"])
        for offset, data, bounds in text_slices(batch.column("text")):
            spans = batch.column("spans").slice(offset, len(bounds) - 1).to_pylist()
            kept_texts, n_words, n_removed = [], [], []
            words = words_of(data, bounds)
            row = words.row()
            starts = _starts(words, row, window)
            again = starts[_repeats_above(row, _window_hashes(words, window), starts)]
            change = np.zeros(len(row) + 1, np.int64)
            np.add.at(change, again, 1)
            np.add.at(change, again + window, -1)
            tags = _tags(words)
            for r in range(len(bounds) - 1):
                for span in spans[r] or ():
                    if span["tag"] == tags[r]:
                        at = words.first[r] + span["start"]
                        change[at] += 1
                        change[at + span["length"] + window - 1] -= 1
            gone = np.cumsum(change[:-1]) > 0
            for r in range(len(bounds) - 1):
                own = data[bounds[r] : bounds[r + 1]].tobytes().split()
                out = gone[words.first[r] : words.first[r + 1]]
                removed = int(out.sum())
                if removed:
                    own = [own[k] for k in np.flatnonzero(~out)]
                kept_texts.append(b" ".join(own))
                n_words.append(len(out))
                n_removed.append(removed)
            yield pa.RecordBatch.from_arrays(
                [
                    *others.slice(offset, len(bounds) - 1).columns,
                    pa.array(n_words, pa.int64()),
                    pa.array(n_removed, pa.int64()),
                    pa.array(kept_texts).cast(pa.string()),
                ],
                names=[*others.schema.names, "n_words", "n_removed", "kept_text"],
            )


def repeated_windows(docs: DataFrame, window: int = 20) -> DataFrame:
    """Stretches of windows that also begin in a document with a smaller doc_id.

    Returns ``doc_id``, ``start`` (word position of the first window), ``length`` (windows
    in the stretch) and ``tag`` (which text, where a doc_id repeats).
    """
    named = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    stretches = stored(named.mapInArrow(lambda b: tidied(_stretches(b, window, False)), _STRETCH), "stretches")
    common = stretches.groupBy("label").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(stretches.join(common, "label", "left_semi"), "shared-stretches")
    kinds = stored(shared.groupBy("label", "content").agg(F.min("doc_id").alias("earliest")), "stretch-kinds")
    whole = shared.join(kinds, ["label", "content"]).where("doc_id > earliest").select("doc_id", "start", "length", "tag")

    # Labels with unlike stretches: compare the windows of each kind's earliest stretch.
    mixed = kinds.groupBy("label").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("label")
    first = stored(kinds.join(mixed, "label", "left_semi").withColumnRenamed("earliest", "doc_id"), "unlike-stretches")
    texts = keep_matching(named, first.select("doc_id").distinct(), "doc_id")
    full = texts.mapInArrow(lambda b: tidied(_stretches(b, window, True)), _STRETCH + ", windows array<long>")
    full = keep_matching(full, first.select("label").distinct(), "label").join(first, ["label", "content", "doc_id"], "left_semi")
    full = stored(full.select("label", "doc_id", "tag", "start", "windows"), "window-hashes")
    single = full.select("label", "doc_id", "tag", "start", F.posexplode("windows").alias("step", "window"))
    single = single.select("label", "window", "doc_id", "tag", (F.col("start") + F.col("step")).alias("start"))
    origin = single.groupBy("label", "window").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
    edges = single.join(origin.where("latest > earliest"), ["label", "window"]).where("doc_id > earliest")
    return whole.unionByName(edges.select("doc_id", "start", F.lit(1).alias("length"), "tag"))


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word that lies in a window of ``window`` words that occurred before.

    A window occurred before when its words, unchanged and in order, also begin in a
    document with a smaller doc_id, or further up in the same text.  All windows are judged
    on the input.  ``docs`` needs ``doc_id`` (long) and ``text``; its other columns stay,
    except that ``n_words``, ``n_removed`` and ``kept_text`` (the kept words joined by single
    spaces) are set here.

    Null and empty texts have no words and an empty ``kept_text``.  Texts that share a
    doc_id are not compared with each other, and texts without a doc_id only with
    themselves.
    """
    docs = docs.drop("n_words", "n_removed", "kept_text", "spans").withColumn("doc_id", F.col("doc_id").cast("long"))
    spans = repeated_windows(docs, window).groupBy("doc_id").agg(F.collect_list(F.struct("start", "length", "tag")).alias("spans"))
    spans = stored(spans, "repeated-spans")
    ids = spans.select("doc_id")
    touched = keep_matching(docs, ids, "doc_id").join(spans, "doc_id").select(*docs.columns, "spans")
    none = F.lit(None).cast(spans.schema["spans"].dataType).alias("spans")
    rest = keep_matching(docs, ids, "doc_id", inside=False).select("*", none)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return touched.unionByName(rest).mapInArrow(
        lambda b: tidied(_without(b, window)), schema + ", n_words long, n_removed long, kept_text string"
    )
