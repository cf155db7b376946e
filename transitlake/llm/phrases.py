"""Mine the phrases of each language whose words keep company more often than they go apart.

Frequent phrases are found by Toivonen's method.  A sample of the documents proposes phrases.  A pass
over all documents then counts every phrase whose two parts, without its last and without its first
word, were proposed: the proposed ones and their negative border.  A phrase of the border that turns
out frequent means that longer ones may have been missed; it is proposed as well, and another pass
counts what that admits.  This ends when the border holds nothing frequent, after three more
passes at most, since each makes the phrases one word longer.

These passes count 64-bit hashes.  The proposed phrases go to the tasks as a bit map of fixed size,
whatever the size of the collection; a bit set by chance only has a phrase counted in vain.
A last pass counts the frequent phrases by their texts, so no result depends on a hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.llm.storage import stored
from transitlake.llm.words import U, hash_ranges, mix, text_slices, tidied

LONGEST = 4  # words in a phrase
SAMPLE = 0.25  # share of the documents that proposes phrases
#: Share of the expected count that a phrase needs in the sample; below 1, so that few are missed by chance.
CAUTION = 0.5
MAP_BITS = 27  # the map of proposed phrases has 2 ** MAP_BITS bits, 16 MB
SCALE = 2_000_000
_SLICE = 1 << 20

_BREAK = np.zeros(256, bool)
_BREAK[[ord(c) for c in ".,;:!?\n\x0b\x0c\r"]] = True
_GAP = _BREAK.copy()
_GAP[[ord(" "), ord("\t")]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


@dataclass(slots=True)
class Words:
    """Words of consecutive texts: byte ranges, the piece each lies in, the language's and their own hashes."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    language: np.ndarray
    hash: np.ndarray

    def phrases(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each length: keys of the phrases from each word on, whether they stay in a piece, and the keys one word shorter."""
        key = self.language
        for length in range(1, min(longest, len(self.hash)) + 1):
            n = len(self.hash) - length + 1
            shorter, key = key, mix(key[:n] * U(3) + self.hash[length - 1 :])
            yield length, key, self.piece[:n] == self.piece[length - 1 :], shorter

    def texts(self, first: np.ndarray, length: int) -> pa.Array:
        """The phrases of ``length`` words that begin with the words ``first``, joined by single spaces."""
        solid = ~_GAP[self.data]
        keep = solid | np.append(False, solid[:-1])
        data = np.where(solid, _LOWER[self.data], np.uint8(ord(" ")))[keep]
        place = np.append(0, np.cumsum(keep))
        start = place[self.start[first]]
        last = first + length - 1
        size = place[self.start[last]] + self.end[last] - self.start[last] - start
        offsets = np.append(0, np.cumsum(size))
        at = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], size)
        return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[at]))


def _words(batch: pa.RecordBatch) -> Iterator[tuple[Words, np.ndarray, list[str]]]:
    """The words of a batch in slices, each word's language by number, and the languages."""
    languages = batch.column("lang").dictionary_encode()
    names = [name.encode() for name in languages.dictionary.to_pylist()]
    bounds = np.append(0, np.cumsum([len(name) for name in names]))
    seeds = hash_ranges(np.frombuffer(b"".join(names), np.uint8), bounds[:-1], bounds[1:])
    codes = languages.indices.to_numpy()
    for offset, data, bounds in text_slices(batch.column("text"), _SLICE):
        solid = np.zeros(len(data) + 2, bool)
        solid[1:-1] = ~_GAP[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[bounds] = True
        start = np.flatnonzero(solid[1:] & (~solid[:-1] | edge))
        end = np.flatnonzero(solid[:-1] & (~solid[1:] | edge))
        row = np.searchsorted(bounds, start, "right") - 1
        piece = np.append(0, np.cumsum(_BREAK[data]))[start] + row
        code = codes[offset + row]
        yield Words(data, start, end, piece, seeds[code], hash_ranges(data, start, end, fold=True)), code, languages.dictionary.to_pylist()


def _has(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys & U((1 << MAP_BITS) - 1)
    return (bits[at >> U(3)] >> (at & U(7)).astype(np.uint8)) & np.uint8(1) > 0


def _admitted(bits: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Whether both parts of each phrase, one word shorter, are in the map."""
    parts = _has(bits, shorter)
    return parts[:-1] & parts[1:]


def _count_keys(batches: Iterator[pa.RecordBatch], new: np.ndarray | None, old: np.ndarray | None, longest: int) -> Iterator[pa.RecordBatch]:
    """Count phrases that ``new`` admits and ``old`` did not; all of them without ``new``."""
    for batch in batches:
        for words, _, _ in _words(batch):
            for length, keys, wanted, shorter in words.phrases(longest):
                if length == 1 and old is not None:
                    continue
                if length > 1 and new is not None:
                    wanted &= _admitted(new, shorter)
                    if old is not None:
                        wanted &= ~_admitted(old, shorter)
                keys, counts = np.unique(keys[wanted], return_counts=True)
                size = pa.array(np.full(len(keys), length, np.int32))
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), size, pa.array(counts)], names=["key", "size", "n"])


def _count_texts(batches: Iterator[pa.RecordBatch], bits: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Count the phrases in the map by their texts; the empty phrase counts the words of a language."""
    for batch in batches:
        for words, code, names in _words(batch):
            found = np.bincount(code, minlength=len(names))
            columns = [([""] * len(names), np.arange(len(names)), np.zeros(len(names), np.int64), found)]
            for length, keys, wanted, _ in words.phrases(LONGEST):
                at = np.flatnonzero(wanted & _has(bits, keys))
                _, first, counts = np.unique(keys[at], return_index=True, return_counts=True)
                columns.append((words.texts(at[first], length), code[at[first]], np.full(len(first), length), counts))
            for text, lang, size, counts in columns:
                lang = pa.array(names, pa.string()).take(pa.array(lang))
                arrays = [lang, pa.array(text).cast(pa.string()), pa.array(size, pa.int32()), pa.array(counts, pa.int64())]
                yield pa.RecordBatch.from_arrays(arrays, names=["lang", "phrase", "size", "f"])


def _bit_map(keys: DataFrame) -> np.ndarray:
    """A map with the bits of all ``keys`` set; at most ``2 ** MAP_BITS / 32`` numbers reach the driver."""
    bit = F.col("key").bitwiseAND((1 << MAP_BITS) - 1)
    parts = keys.groupBy(F.shiftright(bit, 5).cast("int").alias("at")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(31).cast("int"))).alias("bits")
    )
    table = parts.toArrow()
    out = np.zeros(1 << (MAP_BITS - 5), np.uint32)
    out[table["at"].to_numpy()] = table["bits"].to_numpy().astype(np.uint32)
    return out.view(np.uint8)


def frequent_phrases(docs: DataFrame, least: int = 30, sample: float = SAMPLE) -> DataFrame:
    """How often every phrase of up to ``LONGEST`` words occurs in its language, if ``least`` times or more.

    Returns lang, phrase (words joined by single spaces), size (words in it) and f.  The row with an
    empty phrase holds the number of words of the language, whatever that is.
    """
    docs = docs.select("text", F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    context = docs.sparkSession.sparkContext

    def counted(texts: DataFrame, new: np.ndarray | None = None, old: np.ndarray | None = None, longest: int = LONGEST) -> DataFrame:
        shared = context.broadcast((new, old))
        keys = texts.mapInArrow(lambda b: tidied(_count_keys(b, *shared.value, longest)), "key long, size int, n long")
        return keys.groupBy("key", "size").agg(F.sum("n").alias("n"))

    some = docs.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(sample * (1 << 20)))
    enough = max(2, round(CAUTION * sample * least))
    proposed = stored(counted(some, longest=LONGEST - 1).where(F.col("n") >= enough).select("key"), "proposed-phrases")
    frequent, old, new = None, None, _bit_map(proposed)
    while True:
        found = stored(counted(docs, new, old).where(F.col("n") >= least).select("key", "size"), "frequent-phrases")
        frequent = found if frequent is None else frequent.unionByName(found)
        missed = stored(found.where(F.col("size") < LONGEST).join(proposed, "key", "left_anti").select("key"), "missed-phrases")
        if missed.isEmpty():
            break
        proposed = proposed.unionByName(missed)
        old, new = new, new | _bit_map(missed)

    bits = context.broadcast(_bit_map(frequent))
    texts = docs.mapInArrow(lambda b: tidied(_count_texts(b, bits.value)), "lang string, phrase string, size int, f long")
    return texts.groupBy("lang", "phrase", "size").agg(F.sum("f").alias("f")).where((F.col("f") >= least) | (F.col("size") == 0))


def _part(words: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, least: int = 30, covered: int = 80, top: int = 2000, sample: float = SAMPLE) -> DataFrame:
    """The ``top`` phrases of two to four words of each language whose words keep company best.

    Texts are split into pieces at punctuation and line breaks, and pieces into words at spaces and
    tabs; A-Z counts as a-z.  A phrase must occur ``least`` times.  It is cut where its two parts,
    which occur ``l`` and ``r`` times, hold together least; ``score`` is ``SCALE * a / (l + r)`` there,
    rounded down, ``a`` being its own count.  It is left out if a longer phrase contains it and occurs
    at least ``covered`` percent as often.

    Returns lang, rank (from 1), phrase, a, l, r, n (all words of the language) and score.  Documents
    without a language form the language ``und``; null and empty texts have no words; repeated
    rows count each time.
    """
    counts = stored(frequent_phrases(docs, least, sample), "phrase-counts")
    words = F.split("phrase", " ")
    long = counts.where("size > 1").select("lang", "phrase", "size", F.col("f").alias("a"), words.alias("words"))

    cuts = long.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    rest = _part(F.col("words"), F.col("k") + 1, F.col("size") - F.col("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(F.col("words"), F.lit(1), F.col("k")).alias("first"), rest.alias("rest"))
    part = counts.select("lang", "phrase", "f")
    cuts = cuts.join(part.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"])
    cuts = cuts.join(part.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
    score = F.expr(f"cast({SCALE} * cast(a as decimal(20, 0)) div (cast(l as decimal(20, 0)) + r) as long)")
    weakest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # Each phrase tells those inside it how often it occurs itself.
    inner = long.where("size > 2").select("lang", "a", "words", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length"))
    inner = inner.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("start"))
    inner = inner.groupBy("lang", _part(F.col("words"), F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer"))
    often = F.col("longer").cast("decimal(20, 0)") * 100 >= F.col("a").cast("decimal(20, 0)") * covered
    left = weakest.join(inner, ["lang", "phrase"], "left").where(F.col("longer").isNull() | ~often)

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    totals = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
