"""Exact token counts at every prefix of a text.

A sequence of BPE tokens is the encoding of its text exactly when each two neighbours are
the encoding of theirs.  So the encoding of a prefix ends in the one token that goes with
the encoding of what precedes it, and its length is one more than there: one pass over a
word gives the counts at all its prefixes.  Words repeat, so their tables are kept, and a
text's table is put together from them.  It answers how many tokens any truncation has, and
how much text a budget buys, without encoding again.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm import byte_bpe

KEPT_WORDS = 400_000
_GAP = regex.compile(r"\s{2,}(?=\S)")
_CLIPPED = regex.compile(r"'(?:re|ve|ll)")


class PrefixCounter:
    """Token counts at every prefix of texts, for one vocabulary."""

    def __init__(self, path: str) -> None:
        self.ranks, self.added = byte_bpe.load(path)
        self.longest = max(map(len, self.ranks))
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        self.words: dict[str, bytes] = {}
        self.starts: dict[bytes, tuple[bytes, int]] = {}
        self.pairs: dict[tuple[bytes, bytes], bool] = {}

    def _stays(self, left: bytes, right: bytes) -> bool:
        """Whether the two tokens are the encoding of their joined bytes."""
        known = self.pairs.get((left, right))
        if known is None:
            both, ranks = left + right, self.ranks
            parts = [both[k : k + 1] for k in range(len(both))]
            while len(parts) > 1:
                rank, at = min((ranks.get(parts[k] + parts[k + 1], len(ranks)), k) for k in range(len(parts) - 1))
                if rank == len(ranks):
                    break
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            if len(self.pairs) > 2 * KEPT_WORDS:
                self.pairs.clear()
            known = self.pairs[left, right] = parts == [left, right]
        return known

    def word(self, word: str) -> bytes:
        """Counts at the prefixes of one word of the split pattern, as 32-bit integers."""
        data, ranks, known = word.encode(), self.ranks, self.starts
        if len(known) > 2 * KEPT_WORDS:
            known.clear()
        last, count = [b""], [0]
        for end in range(1, len(data) + 1):
            state = known.get(data[:end]) if end <= self.longest else None  # words share their beginnings
            if state is None:
                for begin in range(max(0, end - self.longest), end):
                    token = data[begin:end]
                    if token in ranks and (not begin or self._stays(last[begin], token)):
                        state = token, count[begin] + 1
                        break
                if end <= self.longest:
                    known[data[:end]] = state
            last.append(state[0])
            count.append(state[1])
        if len(data) != len(word):  # only prefixes of whole characters
            count = [0] + [n for n, after in zip(count[1:], [*data[1:], 0], strict=True) if after & 0xC0 != 0x80]
        if len(self.words) > KEPT_WORDS:
            self.words.clear()
        table = self.words[word] = array("I", count[1:]).tobytes()
        return table

    def _plain(self, text: str) -> np.ndarray:
        words, known = byte_bpe.WORD.findall(text), self.words
        tables = [known.get(word) or self.word(word) for word in words]
        if not tables:
            return np.zeros(0, np.int64)
        counts = np.frombuffer(b"".join(tables), np.uint32).astype(np.int64)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        totals = np.cumsum(counts[ends - 1])
        counts[ends[0] :] += np.repeat(totals[:-1], np.diff(ends))
        # A prefix that ends in white space has all of it in one word, though a letter after it would take the last.
        for gap in _GAP.finditer(text):
            table = known.get(gap[0]) or self.word(gap[0])
            before = counts[gap.start() - 1] if gap.start() else 0
            counts[gap.end() - 1] = before + np.frombuffer(table, np.uint32)[-1]
        # A clipped word cut after its first letter is an apostrophe and a letter.
        for clip in _CLIPPED.finditer(text):
            at = np.searchsorted(ends, clip.start(), "right")
            if (ends[at - 1] if at else 0) == clip.start():
                counts[clip.start() + 1] = (totals[at - 1] if at else 0) + 2
        return counts

    def __call__(self, text: str) -> np.ndarray:
        """The number of tokens of the first 1, 2, ... characters; added tokens in the text count as one."""
        parts = self.special.split(text) if self.special else [text]
        if len(parts) == 1:
            return self._plain(text)
        out, before = [], 0
        for plain, special in zip(parts[::2], [*parts[1::2], ""], strict=True):
            out.append(self._plain(plain + special[:-1]) + before)
            if special:
                before = (int(out[-1][len(plain) - 1]) if plain else before) + 1
                out.append(np.array([before]))
        return np.concatenate(out)


@lru_cache(maxsize=2)
def prefix_counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def _count(batches: Iterator[pa.RecordBatch], path: str, budget: int, tables: bool) -> Iterator[pa.RecordBatch]:
    counter = prefix_counter(path)
    for batch in batches:
        sizes, totals, fits, prefixes = [], [], [], []
        for value in batch.column("text"):
            text = value.as_py() or ""
            counts = counter(text)
            sizes.append(len(text.encode()))
            totals.append(int(counts[-1]) if text else 0)
            fits.append(len(text) if totals[-1] <= budget else int(np.flatnonzero(counts <= budget)[-1]) + 1 if budget else 0)
            prefixes.append(counts if tables else None)
        columns = [pa.array(x, pa.int64()) for x in (sizes, totals, fits)]
        names = ["n_bytes", "n_tokens", "n_chars_in_budget"]
        if tables:
            columns.append(pa.array(prefixes, pa.list_(pa.int64())))
            names.append("prefix_tokens")
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", *names])


def count_tokens(docs: DataFrame, tokenizer: str, budget: int = 1024, tables: bool = False) -> DataFrame:
    """Count the tokens of each whole text and find how much of it a budget holds.

    ``tokenizer`` is the path of a byte-level BPE file of the ``tokenizers`` library, the
    same on all machines.  Returns a row per input row: ``doc_id``, ``n_bytes`` (UTF-8),
    ``n_tokens``, ``n_chars_in_budget`` (characters of the longest prefix with at most
    ``budget`` tokens), ``over_limit`` (more tokens than that), and with ``tables`` the
    counts at all prefixes as ``prefix_tokens``.  Null and empty texts have no bytes and no
    tokens; a null doc_id stays null, and repeated rows are counted each.
    """
    schema = "doc_id long, n_bytes long, n_tokens long, n_chars_in_budget long" + ", prefix_tokens array<long>" * tables
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counted = rows.mapInArrow(lambda batches: _count(batches, tokenizer, budget, tables), schema)
    return counted.withColumn("over_limit", F.col("n_tokens") > budget)
