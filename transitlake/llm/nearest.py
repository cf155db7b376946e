"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-rotation (random signs and a Hadamard transform, three times) spreads a unit vector
evenly over the axes; its hash is the signed axis nearest to it.  Every table has two
rotations of its own, and a bucket is a pair of signed axes, so there are thousands of
buckets.  A query looks in the buckets nearest to it until they hold a number of vectors that
grows more slowly than the collection (``GROWTH``): the more vectors there are, the nearer
are the wanted ones, and the smaller is the share that has to be compared.  What the buckets
hold is ranked by exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROWTH = 0.75  # a query meets effort * n ** GROWTH of n vectors in each table
AXES = 64  # axes of a rotation that are looked at, so that no table has more than (2 * AXES) ** 2 buckets
BLOCK_ROWS = 20_000  # vectors that a task compares with its queries, about
BLOCK_QUERIES = 50_000  # queries that a task holds, about


def rotate(vectors: np.ndarray, seed: int) -> np.ndarray:
    """A pseudo-rotation of each row, on a power of two of dimensions."""
    size = 1 << max(0, vectors.shape[1] - 1).bit_length()
    out = np.zeros((len(vectors), size))
    out[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng(seed).choice((-1.0, 1.0), (3, size))
    for turn in range(3):
        out *= signs[turn]
        half = 1
        while half < size:
            pairs = out.reshape(len(out), -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), size)
            half *= 2
        out /= np.sqrt(size)
    return out


def _nearness(vectors: np.ndarray, table: int) -> list[np.ndarray]:
    """How near each vector is to the signed axes of the table's two rotations; axis k and its opposite are 2k and 2k + 1."""
    unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    turned = [rotate(unit, 2 * table + k)[:, :AXES] for k in range(2)]
    return [np.stack([t, -t], axis=2).reshape(len(t), -1) for t in turned]


def _matrix(lists: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    return (lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists).flatten().to_numpy().reshape(-1, size)


def _slices(batches: Iterator[pa.RecordBatch], numbers: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Identifiers and vectors of one length, so many at a time that ``numbers`` are enough for their hashing."""
    for batch in batches:
        ids, lists = batch.column("vec_id").to_numpy(), batch.column("vector")
        sizes = lists.value_lengths().to_numpy()
        for size in np.unique(sizes):
            own, step = np.flatnonzero(sizes == size), max(1, numbers // int(size))
            for k in range(0, len(own), step):
                yield ids[own[k : k + step]], _matrix(lists.take(pa.array(own[k : k + step])), int(size))


def _batch(ids: np.ndarray, vectors: np.ndarray, table: int, outer: np.ndarray, inner: pa.Array) -> pa.RecordBatch:
    size = vectors.shape[1]
    edges = np.arange(len(ids) + 1, dtype=np.int32) * np.int32(size)
    keys = [np.full(len(ids), size, np.int32), np.full(len(ids), table, np.int32), outer.astype(np.int32)]
    columns = [pa.array(ids), pa.ListArray.from_arrays(edges, pa.array(vectors.ravel())), *map(pa.array, keys), inner]
    return pa.RecordBatch.from_arrays(columns, names=["vec_id", "vector", "size", "table", "outer", "inner"])


def _filed(batches: Iterator[pa.RecordBatch], tables: int) -> Iterator[pa.RecordBatch]:
    """Each vector with its bucket in every table: the nearest axes of both rotations."""
    for ids, vectors in _slices(batches, 1 << 20):
        for table in range(tables):
            outer, inner = (near.argmax(axis=1) for near in _nearness(vectors, table))
            yield _batch(ids, vectors, table, outer, pa.array(inner.astype(np.int32)))


def _probing(
    batches: Iterator[pa.RecordBatch], tables: int, held: dict[tuple[int, int], np.ndarray], enough: dict[int, float]
) -> Iterator[pa.RecordBatch]:
    """Each query with the buckets that it looks in: a row for each outer axis, with the set of inner ones as bits."""
    for ids, vectors in _slices(batches, 1 << 12):
        size = vectors.shape[1]
        for table in range(tables):
            outer, inner = _nearness(vectors, table)
            full = held[size, table]
            order = np.argsort(-(outer[:, :, None] + inner[:, None, :]).reshape(len(ids), -1), axis=1)
            met = full[order]
            wanted = (np.cumsum(met, axis=1) - met < enough[size]) & (met > 0)
            chosen = np.zeros(wanted.shape, bool)
            np.put_along_axis(chosen, order, wanted, axis=1)
            chosen = chosen.reshape(len(ids), outer.shape[1], -1)
            row, axis = np.nonzero(chosen.any(axis=2))
            bits = np.packbits(chosen[row, axis], axis=1)
            yield _batch(ids[row], vectors[row], table, axis, pa.array([b.tobytes() for b in bits], pa.binary()))


_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def _ranked(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest rows of one block for each query, ties to the smaller vec_id."""
    if not queries.num_rows or not rows.num_rows:
        return _FOUND.empty_table()
    rows, size = rows.sort_by("vec_id"), queries["size"][0].as_py()
    ids, vectors, inner = rows["vec_id"].to_numpy(), _matrix(rows["vector"], size), rows["inner"].to_numpy()
    bits = np.frombuffer(b"".join(queries["inner"].to_pylist()), np.uint8).reshape(queries.num_rows, -1)
    found = []
    for query, vector, looks in zip(queries["vec_id"].to_numpy(), _matrix(queries["vector"], size), bits, strict=True):
        own = np.flatnonzero(np.unpackbits(looks)[inner].astype(bool) & (ids != query))
        distance = np.sqrt(((vectors[own] - vector) ** 2).sum(axis=1))
        near = np.flatnonzero(distance <= np.partition(distance, k - 1)[k - 1]) if len(own) > k else np.arange(len(own))
        near = near[np.argsort(distance[near], kind="stable")][:k]
        found.append((np.full(len(near), query), ids[own[near]], distance[near]))
    return pa.table([np.concatenate(column) for column in zip(*found, strict=True)], schema=_FOUND)


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    tables: int = 4,
    effort: float = 0.85,
    least: int = 1_000,
    column: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest other vectors of each query by Euclidean distance, from the probed buckets.

    ``vectors`` has ``vec_id`` and an array of numbers in ``column``; ``is_query`` picks the
    queries among its rows.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``, the exact distance.  Equal distances go to the smaller vec_id.  In each of the
    ``tables`` a query meets ``effort * n ** GROWTH`` of ``n`` vectors, but ``least`` if there
    are as many; more effort finds more of the true neighbours.

    Rows without a vec_id and vectors that are null, empty, zero or hold nulls or non-finite
    numbers take no part, and vectors of different lengths are not compared.  Rows that
    repeat a vec_id are one vector, the same one to a query with that vec_id.
    """
    sound = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col(column).cast("array<double>").alias("vector"), is_query.alias("asks")
    ).where(F.col("vec_id").isNotNull() & F.coalesce(sound, F.lit(False)))
    schema = "vec_id long, vector array<double>, size int, table int, outer int, inner "
    block = ["size", "table", "outer"]
    index = rows.select("vec_id", "vector").mapInArrow(lambda b: _filed(b, tables), schema + "int")
    # A row per bucket: at most tables times (2 * AXES) ** 2 for each length of vectors.
    held: dict[tuple[int, int], np.ndarray] = {}
    for r in index.groupBy(*block, "inner").agg(F.count(F.lit(1)).alias("n")).collect():
        axes = 2 * min(AXES, 1 << (r["size"] - 1).bit_length())
        held.setdefault((r["size"], r["table"]), np.zeros(axes * axes, np.int64))[r["outer"] * axes + r["inner"]] = r["n"]
    enough = {size: max(least, effort * int(full.sum()) ** GROWTH) for (size, _), full in held.items()}
    asked = rows.where("asks").select("vec_id", "vector").dropDuplicates(["vec_id"])
    many = asked.limit(BLOCK_QUERIES + 1).count() > BLOCK_QUERIES
    asked = asked.mapInArrow(lambda b: _probing(b, tables, held, enough), schema + "binary")
    # Vectors with one outer axis are split among tasks, and so are the queries that look there.
    asking = {tuple(r)[:3]: r["n"] for r in asked.groupBy(*block).agg(F.count(F.lit(1)).alias("n")).collect()} if many else {}
    splits = []
    for (size, table), full in held.items():
        for outer, n in enumerate(full.reshape(int(len(full) ** 0.5), -1).sum(axis=1).tolist()):
            splits.append((size, table, outer, -(-n // BLOCK_ROWS), -(-asking.get((size, table, outer), 1) // BLOCK_QUERIES)))
    splits = F.broadcast(rows.sparkSession.createDataFrame(splits, "size int, table int, outer int, parts int, lists int"))

    def one(of: str) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.col(of)).cast("int")

    def each(of: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(of) - 1))

    index = index.join(splits, block).withColumn("part", one("parts")).withColumn("list", each("lists")).drop("parts", "lists")
    asked = asked.join(splits, block).where("parts > 0").withColumn("list", one("lists")).withColumn("part", each("parts")).drop("parts", "lists")
    found = (
        asked.groupBy(*block, "part", "list")
        .cogroup(index.groupBy(*block, "part", "list"))
        .applyInArrow(lambda q, r: _ranked(q, r, k), "query_id long, vec_id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    found = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")).withColumn("rank", F.row_number().over(best))
    return found.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
