"""Varied SentencePiece segmentations by merge dropout, the same again for the same seed.

BPE merges the best-ranked neighbours first, from an agenda.  Here each merge taken from the
agenda is skipped with a fixed chance, which a hash of the seed, the document, the place of the word
and the number of the merge decides.  So the draws are new for every merge of a text, but a task
that runs again gives the same pieces.  All segmentations decode to the text, byte for byte.

Words of one length are merged together, one merge of each at a time, as rows of an array.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.words import U, mix, tidied

TOGETHER = 1 << 19  # characters of the texts that are encoded at a time
LONG_WORD = 40  # characters; longer words are merged one by one
SPACE = "▁"
_NONE = 1 << 30  # neighbours that make no piece
_SHIFT = 32


class MergeSampler:
    """Encodes and decodes with the pieces of a SentencePiece BPE model that has all single bytes.

    Inside, a piece is known by its rank, and a character that is no piece by ``self.base`` plus its
    code point.  Joining two neighbours gives a rank again, so the best merge is the smallest number.
    """

    def __init__(self, path: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        self.byte = np.zeros(256, np.int32)
        self.bytes = [b""] * len(ids)
        pieces = {}
        for k in ids:
            piece = model.id_to_piece(k)
            if model.is_byte(k):
                value = int(piece[3:-1], 16)
                self.byte[value], self.bytes[k] = k, bytes([value])
            elif not (model.is_control(k) or model.is_unknown(k)):
                pieces[piece.replace(SPACE, " ")] = k
                self.bytes[k] = piece.replace(SPACE, " ").encode()
        best = sorted(pieces.items(), key=lambda item: (-model.get_score(item[1]), item[1]))
        self.id = np.array([k for _, k in best], np.int32)
        self.base = len(best)
        rank = {piece: r for r, (piece, _) in enumerate(best)}
        self.symbol = np.arange(self.base, self.base + 0x110000)
        for piece, r in rank.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = r

        def number(part: str) -> int | None:
            return int(self.symbol[ord(part)]) if len(part) == 1 else rank.get(part)

        joins = {}
        for piece, r in rank.items():
            for cut in range(1, len(piece)):
                left, right = number(piece[:cut]), number(piece[cut:])
                if left is not None and right is not None:
                    joins[left << _SHIFT | right] = r
        self.joins = joins
        self.pairs = np.array(sorted(joins) or [-1], np.int64)
        self.joined = np.array([joins.get(pair, _NONE) for pair in self.pairs.tolist()], np.int64)

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of what each two neighbours make; -1 stands for no neighbour."""
        pair = left << _SHIFT | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.joined[at], _NONE)

    def _merge_rows(self, parts: np.ndarray, keys: np.ndarray, limit: int) -> np.ndarray:
        """Merge words of one length, a row each; what is left of a row stands first, then -1."""
        out = parts
        rows, ranks = np.arange(len(parts)), self._join(parts[:, :-1], parts[:, 1:])
        parts, columns = parts.copy(), np.arange(parts.shape[1])
        for turn in range(2 * parts.shape[1]):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(ranks), int)
            best = ranks[np.arange(len(ranks)), at] if ranks.shape[1] else np.full(len(ranks), _NONE)
            live = best < _NONE
            if not live.all():
                out[rows[~live]] = parts[~live]
                rows, parts, ranks, at, best, keys = (x[live] for x in (rows, parts, ranks, at, best, keys))
            if not len(rows):
                break
            skip = _draw(keys, turn) < limit
            each = np.arange(len(rows))
            ranks[each[skip], at[skip]] = _NONE
            each, at, best = each[~skip], at[~skip], best[~skip]
            behind = columns > at[:, None]
            old, after = parts[each], np.full((len(each), len(columns)), -1)
            after[:, :-1] = old[:, 1:]
            new = np.where(behind, after, old)
            new[np.arange(len(each)), at] = best
            old, after = ranks[each], np.full((len(each), len(columns) - 1), _NONE)
            after[:, :-1] = old[:, 1:]
            made = np.where(behind[:, :-1], after, old)
            here = np.arange(len(each))
            padded = np.concatenate([np.full((len(each), 1), -1), new, np.full((len(each), 1), -1)], axis=1)
            right = self._join(best, padded[here, at + 2])
            inner = at < made.shape[1]
            made[here[inner], at[inner]] = right[inner]
            first = at > 0
            made[here[first], at[first] - 1] = self._join(padded[here, at], best)[first]
            parts[each], ranks[each] = new, made
        return out

    def _merge_long(self, parts: list[int], key: np.ndarray, limit: int) -> list[int]:
        """The same for one long word, with its neighbours kept in an agenda."""
        n, joins = len(parts), self.joins
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda: list[tuple[int, int, int, int]] = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] < n:
                pair = parts[left], parts[after[left]]
                if (r := joins.get(pair[0] << _SHIFT | pair[1])) is not None:
                    heappush(agenda, (r, left, *pair))

        for k in range(n - 1):
            offer(k)
        skips, turn = (_draw(key, np.arange(2 * n)) < limit).tolist(), 0
        while agenda:
            r, left, a, b = heappop(agenda)
            right = after[left]
            if parts[left] != a or right >= n or parts[right] != b:
                continue
            turn += 1
            if skips[turn - 1]:
                continue
            parts[left], parts[right] = r, -1
            after[left] = after[right]
            if after[left] < n:
                before[after[left]] = left
            offer(before[left])
            offer(left)
        return [part for part in parts if part >= 0]

    def encode(self, texts: list[str], keys: list[int], dropout: float = 0.0) -> list[np.ndarray]:
        """Ids of the pieces of each text, whose key decides the draws; the model's own ones without dropout."""
        codes = np.frombuffer("".join(f" {text}" if text else "" for text in texts).encode("utf-32-le"), np.uint32)
        size = np.array([len(text) + 1 if text else 0 for text in texts])
        bounds = np.append(0, np.cumsum(size))
        if not len(codes):
            return [np.zeros(0, np.int32) for _ in texts]
        # Words begin at a space that follows none; no piece goes beyond that.
        space = codes == ord(" ")
        opens = space & np.append(True, ~space[:-1])
        opens[bounds[:-1][size > 0]] = True
        start = np.flatnonzero(opens)
        length = np.diff(np.append(start, len(codes)))
        text = np.searchsorted(bounds, start, "right") - 1
        key = mix(np.array(keys, U)[text] + (start - bounds[text]).astype(U))
        limit = min(1 << 32, round(dropout * (1 << 32)))

        symbols = self.symbol[codes]
        out = np.full(len(codes), -1)
        order = np.argsort(length, kind="stable")
        edges = np.searchsorted(length[order], np.arange(LONG_WORD + 2))
        for n in range(1, LONG_WORD + 1):
            own = order[edges[n] : edges[n + 1]]
            if len(own):
                at = start[own][:, None] + np.arange(n)
                out[at] = self._merge_rows(symbols[at], key[own], limit)
        for k in order[edges[LONG_WORD + 1] :].tolist():
            left = self._merge_long(symbols[start[k] : start[k] + length[k]].tolist(), key[k], limit)
            out[start[k] : start[k] + len(left)] = left
        return [self._ids(out[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]

    def _ids(self, parts: np.ndarray) -> np.ndarray:
        """The ids of the pieces, with a character that is no piece as its bytes."""
        parts = parts[parts >= 0]
        plain = parts < self.base
        if plain.all():
            return self.id[parts]
        out, at = [], 0
        for k in np.flatnonzero(~plain).tolist():
            out += [self.id[parts[at:k]], self.byte[list(chr(parts[k] - self.base).encode())]]
            at = k + 1
        return np.concatenate([*out, self.id[parts[at:]]])

    def decode(self, ids: np.ndarray) -> str:
        return b"".join([self.bytes[k] for k in ids.tolist()])[1:].decode()


def _draw(key: np.ndarray, turn: int | np.ndarray) -> np.ndarray:
    """32 bits that are new for every key and turn."""
    return (mix(key + np.asarray(turn + 1).astype(U) * U(0x9E3779B97F4A7C15)) >> U(32)).astype(np.int64)


@lru_cache(maxsize=2)
def merge_sampler(path: str) -> MergeSampler:
    """One sampler for each model."""
    return MergeSampler(path)


def sample_pieces(docs: DataFrame, model: str, dropout: float = 0.1, seed: int = 0) -> DataFrame:
    """Encode each whole text with merge dropout and decode it again.

    ``model`` is the path of a SentencePiece BPE model with byte fallback, the same on all
    machines.  What is skipped is drawn by ``seed`` and doc_id, for each place in the text
    on its own: a word may split differently wherever it occurs.

    Returns a row per input row: ``doc_id``, ``ids``, ``n_pieces`` and ``restored`` (the ids
    decode to the text).  Null and empty texts have no pieces; rows
    without a doc_id share their draws, and repeated rows split alike.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = merge_sampler(model)
        for batch in batches:
            at = 0
            while at < len(batch):
                texts, size = [], 0
                while size <= TOGETHER and at + len(texts) < len(batch):
                    texts.append(batch.column("text")[at + len(texts)].as_py() or "")
                    size += len(texts[-1])
                own = batch.column("doc_id")[at : at + len(texts)]
                ids = sampler.encode(texts, [xxhash.xxh64_intdigest(f"{seed}:{doc_id}") for doc_id in own.to_pylist()], dropout)
                restored = [sampler.decode(found) == text for found, text in zip(ids, texts)]
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, ids)]), pa.int32()), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([own, lists, pa.array(restored)], names=["doc_id", "ids", "restored"])
                at += len(texts)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(lambda b: tidied(encode(b)), "doc_id long, ids array<int>, restored boolean").withColumn("n_pieces", F.size("ids"))
