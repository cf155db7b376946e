"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.storage import stored


def _to_smallest(links: DataFrame) -> DataFrame:
    """Link each node's neighbours ``b`` and the node ``a`` itself to the smallest of them all."""
    least = links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return links.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """Name each linked node's component by its smallest node.

    ``links`` has two long columns ``a`` and ``b``; their order, repeats and self-links do
    not matter.  Returns ``node`` and ``component`` for every node that has a link; a table
    without links gives an empty result.

    Each pass links every node's larger neighbours to its smallest neighbour, then its
    smaller neighbours and itself to the smallest.  Passes go on until nothing changes,
    about the logarithm of the longest chain.  Only minima are gathered per node, so a node
    with very many links is no burden to one task.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = _to_smallest(large.distinct())
        small = small.select("b", "least").unionByName(small.select(F.col("a").alias("b"), "least"))
        links = stored(small.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct(), "stars")
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
