"""Toxic passages as maximum-scoring segments of a text.

Every word has a score: how much more often labelled toxic documents hold it, or words that
begin like it, than clean ones.  It is a log-odds ratio under a Dirichlet prior that is
centred on all documents together, and only clear differences count; any other word costs a
little.  Passages whose scores add up highest are found in one scan over the text.  Random
text would give some as well, fewer the higher they score: extreme-value theory says how
many, from the rate of scoring words in clean documents.  A document's passages that stand
out from what its length explains make its evidence, which labelled documents turn into a
probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.llm.storage import keep_matching, stored
from transitlake.llm.words import U, Pieces, hash_ranges, sequence_hashes, text_slices, tidied, words_of

SAMPLE_DOCUMENTS = 20_000  # labelled documents that the model is fitted on, at most
STEMS = (4, 5, 6)  # bytes of a word's beginning that have a score of their own
PRIOR_WEIGHT = 1.0
CLEAR = 6.0  # standard deviations that the toxic share of a word's documents lies above that of all
LEAST_TOXIC = 5  # toxic documents with a word that has a score
TOP_SCORE = 5.0


@dataclass(frozen=True)
class ToxicityModel:
    """Scores of words and word beginnings by hash, and how evidence becomes a probability."""

    features: np.ndarray
    scores: np.ndarray
    cost: float  # of a word without a score
    rate: float  # decay of the chance of a passage with its score
    words: float  # in an average clean text
    weight: float
    bias: float

    def word_scores(self, data: np.ndarray, words: Pieces) -> np.ndarray:
        """The score of the longest scored beginning of each word, the whole word first; else 0."""
        out = np.zeros(len(words.hash))
        if len(self.features):
            for feature in _features(data, words):
                at = np.minimum(np.searchsorted(self.features, feature), len(self.features) - 1)
                out = np.where((out == 0) & (self.features[at] == feature), self.scores[at], out)
        return out

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.weight * evidence + self.bias)))


def _features(data: np.ndarray, words: Pieces) -> Iterator[np.ndarray]:
    yield words.hash
    for size in reversed(STEMS):
        yield hash_ranges(data, words.start, np.minimum(words.end, words.start + size), fold=True) ^ U(size)


def segments(scores: np.ndarray, cost: float) -> list[tuple[int, int, float]]:
    """All maximal segments with a positive sum, as (first word, end, sum), in one scan.

    Words with score 0 cost ``cost`` each.  No segment can be extended or joined with
    another for a higher sum.
    """
    found: list[tuple[int, int, float, float]] = []  # first, end, sum before, sum after
    total, last = 0.0, 0
    for at in np.flatnonzero(scores > 0).tolist():
        total -= cost * (at - last)
        first, before = at, total
        total += float(scores[at])
        last = at + 1
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= before:
                k -= 1
            if k < 0 or found[k][3] >= total:
                found.append((first, last, before, total))
                break
            first, before = found[k][0], found[k][2]
            del found[k:]
    return [(first, end, after - before) for first, end, before, after in found]


def _scored(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    least = -np.log(model.words + 1)  # nothing found, in a text of any length
    for batch in batches:
        evidence, passages = [], []
        for _, data, bounds in text_slices(batch.column("text")):
            words = words_of(data, bounds, fold=True)
            scores = model.word_scores(data, words)
            for lo, hi in zip(words.first[:-1], words.first[1:], strict=True):
                length = np.log(hi - lo + 1)
                found = segments(scores[lo:hi], model.cost) if scores[lo:hi].any() else []
                clear = [(a, b, model.rate * s - length) for a, b, s in found if model.rate * s > length]
                highest = max((model.rate * s - length for _, _, s in found), default=least)
                evidence.append(sum(e for _, _, e in clear) if clear else max(least, highest))
                passages.append([{"start": a, "end": b, "evidence": e} for a, b, e in clear])
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("evidence", pa.float64())]))
        score = model.probability(np.array(evidence, float))
        columns = [batch.column("doc_id"), pa.array(evidence, pa.float64()), pa.array(score), pa.array(passages, kind)]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "evidence", "score", "passages"])


def _copy_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest hash of four words in a row, which copies of a text nearly always share."""
    for batch in batches:
        keys = []
        for _, data, bounds in text_slices(batch.column("text")):
            words = words_of(data, bounds, fold=True)
            for lo, hi in zip(words.first[:-1], words.first[1:], strict=True):
                keys.append(sequence_hashes(words.hash[lo:hi], min(4, hi - lo)).min() if hi > lo else U(0))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.array(keys, U).view(np.int64))], names=[*batch.schema.names, "copy"]
        )


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean documents of the batch each word and word beginning is."""
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
        for offset, data, bounds in text_slices(batch.column("text")):
            words = words_of(data, bounds, fold=True)
            row = words.row()
            for feature in _features(data, words):
                both = np.unique(np.rec.fromarrays([feature, row], names="feature,row"))
                names, at = np.unique(both.feature, return_inverse=True)
                bad = np.bincount(at, toxic[offset + both.row], len(names)).astype(np.int64)
                counts = [names.view(np.int64), bad, np.bincount(at, minlength=len(names)) - bad]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in counts], names=["feature", "toxic", "clean"])


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Weight and bias of a logistic regression with one input, by Newton's method and a slight pull to zero."""
    rows, fit = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ fit, -30, 30)))
        hessian = (rows * (p * (1 - p))[:, None]).T @ rows + 1e-2 * np.eye(2)
        fit -= np.linalg.solve(hessian, rows.T @ (p - y) + 1e-2 * fit)
    return float(fit[0]), float(fit[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on at most ``SAMPLE_DOCUMENTS`` labelled documents, the ones with the lowest hashes.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with nulls are left out, and a
    document labelled more than once is toxic if any label says so.  Word scores come from
    three quarters of the sample and the calibration from the rest.  Without toxic or without
    clean documents, every text gets the share of toxic labels as its probability.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = stored(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS), "labelled-sample")
    texts = keep_matching(docs.select("doc_id", "text"), sample.select("doc_id"), "doc_id").join(sample, "doc_id")
    texts = texts.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.col("toxic").cast("int").alias("toxic"))
    # Copies of a document count once, else whatever they say would look toxic or clean.
    texts = texts.mapInArrow(lambda b: tidied(_copy_keys(b)), "doc_id long, text string, toxic int, copy long")
    texts = texts.groupBy("copy").agg(F.min_by(F.struct("doc_id", "text", "toxic"), "doc_id").alias("one")).select("copy", "one.*")
    texts = stored(texts.withColumn("apart", (F.pmod("copy", F.lit(4)) == 0).cast("int")), "labelled-texts")
    counts = texts.where("apart = 0").select("text", "toxic").mapInArrow(lambda b: tidied(_document_counts(b)), "feature long, toxic long, clean long")
    # At most a part of the words of the sample's toxic texts.
    counts = counts.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where(F.col("toxic") >= LEAST_TOXIC).toPandas()
    size = {bool(r["toxic"]): r["count"] for r in texts.where("apart = 0").groupBy("toxic").count().collect()}
    n_bad, n_good = size.get(True, 0), size.get(False, 0)

    bad, good = counts["toxic"].to_numpy(float), counts["clean"].to_numpy(float)
    prior = PRIOR_WEIGHT * (bad + good) / max(1, n_bad + n_good)
    in_bad, in_good = bad + prior, good + prior
    out_bad, out_good = n_bad + PRIOR_WEIGHT - in_bad, n_good + PRIOR_WEIGHT - in_good
    odds = np.log(in_bad / np.maximum(out_bad, 0.5)) - np.log(in_good / np.maximum(out_good, 0.5))
    share = n_bad / max(1, n_bad + n_good)
    clear = bad - share * (bad + good) > CLEAR * np.sqrt(share * (1 - share) * (bad + good))
    features = counts["feature"].to_numpy(np.int64).view(U)[clear]
    order = np.argsort(features)
    scores = np.minimum(odds[clear], TOP_SCORE)[order]

    n_words = F.avg(F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)))
    length = max(1.0, texts.where("apart = 0 AND toxic = 0").agg(n_words).first()[0] or 0.0)
    # Chance of each scored feature per word of clean text.
    chance = max(1e-7, float((good[clear] + 0.5).sum() / max(1, n_good)) / length) if clear.any() else 1e-7
    mean = float(np.average(scores, weights=good[clear][order] + 0.5)) if clear.any() else 1.0
    cost = min(1.0, max(0.02, 2 * chance * mean))
    low, high = 1e-6, 20.0  # the rate at which a word's expected exponential score is one
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chance * np.exp(middle * mean) + (1 - chance) * np.exp(-middle * cost) < 1 else (low, middle)
    model = ToxicityModel(features[order], scores, cost, low, length, 0.0, 0.0)

    rest = texts.where("apart = 1").select("doc_id", "text")
    seen = score_toxicity(rest, model).select("doc_id", "evidence").join(sample, "doc_id").toPandas()  # bounded by the sample
    truth = seen["toxic"].to_numpy(float)
    if not len(seen) or truth.min() == truth.max():
        share = (n_bad + 0.5 + truth.sum()) / (n_bad + n_good + 1 + len(truth))
        return ToxicityModel(features[order], scores, cost, low, length, 0.0, float(np.log(share / (1 - share))))
    return ToxicityModel(features[order], scores, cost, low, length, *_logistic(seen["evidence"].to_numpy(float), truth))


def held_out(doc_id: Column) -> Column:
    """Documents kept for testing: a third, by the CRC-32 of the decimal doc_id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text and list its toxic passages.

    Returns a row per input row: ``doc_id``, ``evidence``, ``score`` (0 to 1, higher for
    toxic) and ``passages`` (word positions ``start`` and ``end``, ``evidence``).  Null and
    empty texts have no passages and the same evidence as any text without a toxic word, that of an
    average clean one.
    """
    schema = "doc_id long, evidence double, score double, passages array<struct<start: int, end: int, evidence: double>>"
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(lambda b: tidied(_scored(b, model)), schema)
