"""Quality rules: fixed floors, and how far a text's make-up is from its language's.

Three histograms describe a text: its characters by class, its common words by which of the
language's common words they are, and all its words by whether they are common at all.  The
same over all documents of a language is the reference.  The Jensen-Shannon distance between
the two, from 0 to 1, is small for prose and large for tables of symbols, shouted text, code,
lists of names or random letters.  Short texts stray by chance, so the distance counts only
from a number of words on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.llm.storage import stored
from transitlake.llm.words import SPACE, U, Pieces, hash_ranges, mix, sequence_hashes, text_slices, words_of

REFERENCE = ("lang", "classes", "words", "counts", "all_words")
COMMON_WORDS = 50
LEAST_WORDS = 50  # shorter texts fail
GUARD_WORDS = 100  # the distance counts from here on
FARTHEST_CHARACTERS = 0.45
FARTHEST_WORDS = 0.75
FARTHEST_COMMON = 0.3

# Classes of bytes: space, lower case, upper case, digit, full stop and comma, other marks, above ASCII.
_CLASS = np.full(256, 5, np.int8)
_CLASS[SPACE] = 0
_CLASS[ord("a") : ord("z") + 1] = 1
_CLASS[ord("A") : ord("Z") + 1] = 2
_CLASS[ord("0") : ord("9") + 1] = 3
_CLASS[[ord("."), ord(",")]] = 4
_CLASS[128:] = 6
_CLASSES = 7
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.append(0, np.cumsum(flags, dtype=np.int64))
    return total[bounds[1:]] - total[bounds[:-1]]


def _character_counts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    classes = _CLASS[data]
    return np.stack([_sums(classes == c, bounds) for c in range(_CLASSES)], axis=1)


def _again(row: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value: whether its text has it elsewhere too, and whether it has it further up."""
    key = value + mix(row.astype(U))
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    later, shared = np.zeros(len(key), bool), np.zeros(len(key), bool)
    later[order[1:]] = same
    shared[order[1:]] |= same
    shared[order[:-1]] |= same
    return shared, later


def _repeated_words(words: Pieces) -> np.ndarray:
    """Words of each text in three-word windows that it has twice or more."""
    row, n = words.row(), len(words.hash)
    inside = np.zeros(n + 1, np.int64)
    if n >= 3:
        whole = np.flatnonzero(row[2:] == row[:-2])
        shared = whole[_again(row[whole], sequence_hashes(words.hash, 3)[whole])[0]]
        np.add.at(inside, shared, 1)
        np.add.at(inside, shared + 3, -1)
    return _sums(np.cumsum(inside[:-1]) > 0, words.first)


def _repeated_lines(data: np.ndarray, bounds: np.ndarray, words: Pieces) -> np.ndarray:
    """Lines of each text with a word that equal an earlier line of it."""
    breaks = np.flatnonzero(data == 10)
    start = np.sort(np.concatenate([bounds[:-1], breaks + 1]), kind="stable")
    row = np.searchsorted(bounds, start, "right") - 1
    first = np.append(True, start[1:] != start[:-1])  # an empty text begins where the next one does
    start, row = start[first], row[first]
    inside = row < len(bounds) - 1
    start, row = start[inside], row[inside]
    end = np.minimum(np.append(start[1:], len(data)), bounds[1:][row])
    end = np.where((end > start) & (data[np.maximum(end, 1) - 1] == 10), end - 1, end) if len(data) else end
    with_word = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end, row = start[with_word], end[with_word], row[with_word]
    later = _again(row, hash_ranges(data, start, end))[1]
    return np.bincount(row[later], minlength=len(bounds) - 1)


def _language_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Character classes and words of each language in a batch."""
    for batch in batches:
        codes, languages = _codes(batch.column("lang"))
        parts: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        for offset, data, bounds in text_slices(batch.column("text")):
            own = codes[offset : offset + len(bounds) - 1]
            counts, words = _character_counts(data, bounds), words_of(data, bounds, fold=True)
            for code in np.unique(own):
                sums = counts[own == code].sum(axis=0)
                parts.append((np.full(_CLASSES, code), np.zeros(_CLASSES, np.int8), np.arange(_CLASSES), sums))
                names, n = np.unique(words.hash[own[words.row()] == code], return_counts=True)
                parts.append((np.full(len(names), code), np.ones(len(names), np.int8), names.view(np.int64), n))
                parts.append((np.array([code]), np.array([2], np.int8), np.array([0]), np.array([n.sum()])))
        for code, kind, value, n in parts:
            columns = [languages.take(pa.array(code)), pa.array(kind.astype(np.int32)), pa.array(value), pa.array(n.astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "kind", "value", "n"])


def _codes(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    coded = column.cast(pa.string()).fill_null("").dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary


def language_references(docs: DataFrame) -> DataFrame:
    """A row per language: counts of character classes, its common words' hashes, their counts, and that of all words.

    Gathered over all documents and stored, with ``COMMON_WORDS`` words for each language.
    """
    counts = docs.select("text", "lang").mapInArrow(_language_counts, "lang string, kind int, value long, n long")
    counts = counts.groupBy("lang", "kind", "value").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang", "kind").orderBy(F.desc("n"), "value"))
    top = counts.withColumn("rank", rank).where(F.col("rank") <= COMMON_WORDS)

    def listed(kind: int) -> Column:
        return F.sort_array(F.collect_list(F.when(F.col("kind") == kind, F.struct("value", "n"))))

    total = F.coalesce(F.max(F.when(F.col("kind") == 2, F.col("n"))), F.lit(0))
    found = top.groupBy("lang").agg(listed(0).alias("classes"), listed(1).alias("w"), total.alias("all_words"))
    return stored(found.select("lang", "classes.n", "w.value", F.col("w.n").alias("counts"), "all_words").toDF(*REFERENCE), "languages")


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2) of each row of ``p`` to ``q``; rows without counts are at 1."""
    total = p.sum(axis=1, keepdims=True)
    p, q = p / np.maximum(total, 1), q / max(q.sum(), 1e-300)
    middle = np.maximum((p + q) / 2, 1e-300)
    divergence = (p * np.log2(np.maximum(p, 1e-300) / middle) + q * np.log2(np.maximum(q, 1e-300) / middle)).sum(axis=1) / 2
    return np.where(total[:, 0] > 0, np.sqrt(np.clip(divergence, 0, 1)), 1.0)


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes, _ = _codes(batch.column("lang"))
        for offset, data, bounds in text_slices(batch.column("text")):
            words, n_rows = words_of(data, bounds), len(bounds) - 1
            folded, row = hash_ranges(data, words.start, words.end, fold=True), words.row()
            characters = _character_counts(data, bounds)
            n_words, letters = np.diff(words.first), (data & 0xC0) != 0x80
            own, (by_class, by_word, by_common) = codes[offset : offset + n_rows], np.zeros((3, n_rows))
            for code in np.unique(own):
                at = own == code
                first = offset + int(np.argmax(at))
                classes, common, n = (batch.column(c)[first].values for c in ("classes", "words", "counts"))
                if classes is None:
                    continue
                by_class[at] = jensen_shannon(characters[at].astype(float), classes.to_numpy().astype(float))
                if width := len(common):
                    common, n = common.to_numpy().view(U), n.to_numpy().astype(float)
                    order, inside = np.argsort(common), at[row]
                    common, n, word, text = common[order], n[order], folded[inside], row[inside]
                    place = np.minimum(np.searchsorted(common, word), width - 1)
                    hit = common[place] == word
                    counts = np.bincount(text[hit] * width + place[hit], minlength=n_rows * width).reshape(n_rows, width)
                    by_word[at] = jensen_shannon(counts[at].astype(float), n)
                    known = np.stack([counts.sum(axis=1), n_words - counts.sum(axis=1)], axis=1)[at].astype(float)
                    by_common[at] = jensen_shannon(known, np.array([n.sum(), batch.column("all_words")[first].as_py() - n.sum()]))
            columns = {
                "n_words": n_words,
                "word_chars": _sums(letters & ~SPACE[data], bounds),
                "n_symbols": _sums(_SYMBOL[data], bounds),
                "n_dup_lines": _repeated_lines(data, bounds, words),
                "n_repeat_words": _repeated_words(words),
                "character_distance": by_class,
                "word_distance": by_word,
                "common_distance": by_common,
            }
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(offset, n_rows), *(pa.array(c) for c in columns.values())], names=["doc_id", *columns]
            )


def judge_quality(docs: DataFrame, references: DataFrame) -> DataFrame:
    """Measure every whole text and decide whether to keep it.

    Returns a row per input row: ``doc_id``; ``n_words``, ``word_chars`` (characters in
    words), ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier one),
    ``n_repeat_words`` (words in three-word windows found twice or more);
    ``character_distance``, ``word_distance`` (of the common words among each other) and
    ``common_distance`` (of common and uncommon words); ``base_failed`` (fewer than
    ``LEAST_WORDS`` words, or over half of them repeated) and ``kept``.

    A null text counts as empty and fails.  A null language is a language of its own.  All
    distances are 0 for a language that ``references`` does not have.
    """
    schema = (
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "character_distance double, word_distance double, common_distance double"
    )
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"))
    rows = rows.join(references, "lang", "left")  # few languages are sent to every executor, many are joined by a shuffle
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    far = (F.col("character_distance") > FARTHEST_CHARACTERS) | (F.col("word_distance") > FARTHEST_WORDS)
    far |= F.col("common_distance") > FARTHEST_COMMON
    judged = rows.mapInArrow(_judged, schema).withColumn("base_failed", failed)
    return judged.withColumn("kept", ~(F.col("base_failed") | ((F.col("n_words") >= GUARD_WORDS) & far)))
