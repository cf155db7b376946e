import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from transitlake.llm import nearest
from transitlake.llm.nearest import GROWTH, nearest_neighbours


def crowd(n: int, seed: int = 1) -> np.ndarray:
    """Made-up vectors: loose groups in 32 dimensions."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(40, 32))
    return centres[rng.integers(0, 40, n)] + 0.9 * rng.normal(size=(n, 32))


def table(spark, vectors):
    return spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")


def true_distances(vectors, query, k):
    distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
    return np.sort(np.delete(distance, query))[:k]


def test_buckets_find_the_neighbours_without_seeing_all(spark):
    vectors = crowd(8_000)
    found = nearest_neighbours(table(spark, vectors), F.col("vec_id") % 100 == 0, least=0).toPandas()
    right = 0
    for query, rows in found.groupby("query_id"):
        right += (rows["score"] <= true_distances(vectors, query, 10)[-1] + 1e-9).sum()
    assert right / (80 * 10) >= 0.9


def test_the_share_compared_falls_as_the_collection_grows():
    shares = []
    for n in (2_000, 20_000):
        batch = pa.record_batch({"vec_id": pa.array(range(n)), "vector": pa.array(list(crowd(n)))})
        bucket = {r: np.concatenate([b.column(r).to_numpy() for b in nearest._filed([batch], 1)]) for r in ("outer", "inner")}
        held = {(32, 0): np.bincount(bucket["outer"] * 64 + bucket["inner"], minlength=64 * 64)}
        seen = 0
        for looks in nearest._probing([batch.slice(0, 50)], 1, held, {32: 0.85 * n**GROWTH}):
            for outer, bits in zip(looks.column("outer").to_pylist(), looks.column("inner").to_pylist(), strict=True):
                inner = np.unpackbits(np.frombuffer(bits, np.uint8)).astype(bool)
                seen += held[32, 0].reshape(64, 64)[outer][inner].sum()
        shares.append(seen / (50 * n))
    assert shares[1] < 0.65 * shares[0]


def test_blocks_change_nothing(spark, monkeypatch):
    vectors = crowd(600)
    vectors[300:] = vectors[7]  # half of all vectors are one
    rows = table(spark, vectors)
    whole = nearest_neighbours(rows, F.col("vec_id") % 20 == 0, k=5).collect()
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 40)
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", 4)
    assert sorted(nearest_neighbours(rows, F.col("vec_id") % 20 == 0, k=5).collect()) == sorted(whole)
    copies = [r["vec_id"] for r in sorted(whole) if r["query_id"] == 400]
    assert copies == [7, 300, 301, 302, 303]


@pytest.mark.parametrize("vectors", [[], [[1e200, 0.0]], [[2.0], [3.0], [-1.0]]])
def test_few_and_extreme_vectors(spark, vectors):
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = nearest_neighbours(rows, F.lit(True), k=2).orderBy("query_id", "rank").collect()
    assert [r["vec_id"] for r in found] == ([1, 2, 0, 2, 0, 1] if len(vectors) == 3 else [])
