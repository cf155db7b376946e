"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles; a document's sketch is its ``SKETCH`` smallest
shingle hashes.  Documents with the same set of shingles become one class.  Inverted lists
of the retained values bring similar classes together, where the union of two sketches
estimates their similarity and the full sets confirm it.

Which lists a class enters: two sets of the wanted similarity share most of their sketches,
so they also share a value among the ``length - overlap + 1`` rarest ones of each.  Only
these are listed, which keeps passages that many documents quote out of the lists.  The
overlap allowed for lies ``SIGMAS`` standard deviations below its mean.

Every list is led by the member with the most shared values.  Members of all lists with the
same leader meet in one group, which compares everyone who is not yet connected and returns
only the links that connect them.  Groups beyond ``BLOCK_SHINGLES`` are dealt in blocks, and
each two blocks meet in a task of their own, so no task holds a whole large group and no
pair is written out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.components import connected_components
from transitlake.llm.storage import keep_matching, stored
from transitlake.llm.words import U, give_back, mix, sequence_hashes, text_slices, tidied, words_of

SKETCH = 64
SIGMAS = 4.0
LARGE_GROUP = 100_000  # shingles in a task after which its memory is given back
BLOCK_SHINGLES = 1_500_000


def shingle_sets(text: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted hashes: ``size`` words, or all words of a shorter text."""
    for _, data, bounds in text_slices(text):
        words = words_of(data, bounds, fold=True)
        whole = sequence_hashes(words.hash, size)
        for lo, hi in zip(words.first[:-1], words.first[1:], strict=True):
            if hi - lo >= size:
                yield np.unique(whole[lo : hi - size + 1])
            else:
                yield sequence_hashes(words.hash[lo:hi], hi - lo) if hi > lo else np.zeros(0, U)


def _sketch_batches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n, one, two, lengths, values = [], [], [], [0], []
        for shingles in shingle_sets(batch.column("text"), size):
            n.append(len(shingles))
            one.append(np.add.reduce(mix(shingles), dtype=U))
            two.append(np.bitwise_xor.reduce(mix(shingles + U(1)), initial=U(0)))
            values.append(shingles[:SKETCH].copy())  # a view would keep the whole set
            lengths.append(lengths[-1] + len(values[-1]))
        flat = np.concatenate([np.zeros(0, U), *values]).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(n, pa.int64()),
                pa.array(np.array(one, U).view(np.int64)),
                pa.array(np.array(two, U).view(np.int64)),
                pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.array(flat)),
            ],
            names=["doc_id", "n_shingles", "print_a", "print_b", "sketch"],
        )


def _overlap(n_shingles, kept, similarity: float):
    """Least number of shared sketch values to expect of a set and any other with ``similarity``.

    Chance comes in where the union of both is larger than a sketch; it has up to
    ``n_shingles / similarity`` shingles, when the other set contains this one.
    """
    mean = kept * F.lit(similarity)
    spread = F.sqrt(kept * similarity * (1 - similarity) * F.greatest(F.lit(0.0), 1 - SKETCH * similarity / n_shingles))
    return F.greatest(F.lit(1), F.floor(mean - SIGMAS * spread + 1e-9))


def _links(ids: np.ndarray, sets: list[np.ndarray], side: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """Links that connect the members as all links of at least ``similarity`` would.

    With two sides, only members of different sides are compared.
    """
    sizes = np.array([len(s) for s in sets])
    kept = np.minimum(sizes, SKETCH)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    names, columns = np.unique(np.concatenate(sets), return_inverse=True)  # columns follow the order of the hashes
    none = len(names)
    sketches = np.full((len(ids), SKETCH), none)
    for i, s in enumerate(starts[:-1]):
        sketches[i, : kept[i]] = columns[s : s + kept[i]]
    last = np.where(sizes > SKETCH, sketches[:, -1], none - 1)  # the sketch of a short set is the whole set
    percent, margin = round(100 * similarity), SIGMAS * np.sqrt(similarity * (1 - similarity) / SKETCH)
    group, order = np.arange(len(ids)), np.arange(len(ids))
    retained, mark, out = np.zeros(none + 1, bool), np.zeros(none, bool), []
    two_sides = side.min() != side.max()
    for i in order:
        near = (order > i) & (group != group[i]) & (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i]))
        near = np.flatnonzero(near & (side != side[i]) if two_sides else near)
        if not len(near):
            continue
        # The smallest values of the union of both sketches estimate the similarity.
        own = sketches[i, : kept[i]]
        retained[own] = True
        common = retained[sketches[near]].sum(axis=1)
        retained[own] = False
        limit = np.minimum(last[i], last[near])
        union = np.searchsorted(own, limit, "right") + (sketches[near] <= limit[:, None]).sum(axis=1) - common
        near = near[common >= (similarity - margin) * union]
        full = columns[starts[i] : starts[i + 1]]
        mark[full] = True
        for j in near:
            if group[i] != group[j]:
                common = np.count_nonzero(mark[columns[starts[j] : starts[j + 1]]])
                if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                    out.append((int(ids[i]), int(ids[j])))
                    group[group == group[j]] = group[i]
        mark[full] = False
    return out


def near_duplicates(docs: DataFrame, shingle: int = 4, similarity: float = 0.8) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of at least ``similarity``.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.  A-Z count as
    a-z.  Returns a row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest doc_id that links lead to, the row's own included) and ``kept`` (true for the
    document that names the component).

    Null and empty texts and texts of white space have no shingles and no links.  Rows that
    repeat a doc_id are one document for the links: they share its component.  Rows with a
    null doc_id are returned with a null component and kept.
    """
    size = int(shingle)
    sketched = stored(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
            lambda batches: tidied(_sketch_batches(batches, size)),
            "doc_id long, n_shingles long, print_a long, print_b long, sketch array<long>",
        ),
        "sketches",
    )
    full = sketched.where("n_shingles > 0 AND doc_id IS NOT NULL")
    same = ["n_shingles", "print_a", "print_b"]
    heads = full.groupBy(*same).agg(F.min("doc_id").alias("head"))
    # Equal sets: a link to the smallest doc_id of the class.
    equal = full.join(heads, same).where("doc_id <> head").select(F.col("doc_id").alias("a"), F.col("head").alias("b"))

    classes = full.join(heads.withColumnRenamed("head", "doc_id"), [*same, "doc_id"], "left_semi")
    values = classes.select("doc_id", "n_shingles", F.size("sketch").alias("kept"), F.explode("sketch").alias("value"))
    spread = values.groupBy("value").agg(F.count(F.lit(1)).alias("listed")).where("listed > 1")
    shared = (
        values.join(spread, "value")
        .groupBy("doc_id", "n_shingles", "kept")
        .agg(F.sort_array(F.collect_set(F.struct("listed", "value"))).alias("rare"))  # at most SKETCH values
        .withColumn("n_shared", F.size("rare"))
        .withColumn("take", F.col("n_shared") - _overlap(F.col("n_shingles"), F.col("kept"), similarity) + 1)
        .where("take > 0")
        .select("doc_id", "n_shared", "n_shingles", F.explode(F.slice("rare", F.lit(1), F.col("take").cast("int"))).alias("r"))
        .select("doc_id", "n_shared", "n_shingles", F.col("r.value").alias("value"))
    )
    shared = stored(shared, "inverted-lists")
    led = shared.groupBy("value").agg(
        F.max(F.struct("n_shared", (-F.col("doc_id")).alias("less"))).alias("lead"), F.count(F.lit(1)).alias("members")
    )
    led = led.where("members > 1").select("value", (-F.col("lead.less")).alias("leader"))
    members = shared.join(led, "value").groupBy("leader", "doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    members = stored(members, "list-members")

    # Groups by leader, in blocks by the amount of text; each two blocks meet in one task.
    groups = members.groupBy("leader").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    dealt = (
        members.join(groups, "leader")
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
        .select("leader", "doc_id", "block", other)
        .select(
            "leader",
            "doc_id",
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
            "block",
        )
    )
    wanted = members.select("doc_id").distinct()
    texts = keep_matching(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), wanted, "doc_id")

    def compare(group: pa.Table) -> pa.Table:
        ids = group["doc_id"].to_numpy()
        order = np.argsort(ids != group["leader"].to_numpy(), kind="stable")  # the leader links most
        sets = list(shingle_sets(group["text"].cast(pa.large_string()).take(pa.array(order)), size))
        found = _links(ids[order], sets, group["block"].to_numpy()[order], similarity)
        if sum(map(len, sets)) > LARGE_GROUP:
            give_back()
        return pa.table({name: pa.array([link[k] for link in found], pa.int64()) for k, name in enumerate("ab")})

    similar = dealt.join(texts, "doc_id").groupBy("leader", "low", "high").applyInArrow(compare, "a long, b long")
    component = connected_components(stored(equal.unionByName(similar), "links"))
    return (
        sketched.select("doc_id", "n_shingles")
        .join(component, sketched["doc_id"] == component["node"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
