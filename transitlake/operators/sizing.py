"""Join sides, partitions and expressions sized to the work: what to broadcast, spread or compute once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.schema import BROADCAST_ROW_LIMIT
from transitlake.session import checkpoint_root


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, materialize: bool = False) -> DataFrame:
    """Return ``df`` with a broadcast hint when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows of the (small, dimension-like) side.
    Beyond the bound the side is returned unhinted, so Spark plans a shuffle join and
    adaptive execution can still split skewed keys.

    With ``materialize`` the side is first written as a reliable checkpoint (in the
    session's shared checkpoint folder), so a side that is small but costly to compute
    (one that scans a large table) is computed once for both the check and the join.
    """
    if materialize:
        checkpoint_root(df.sparkSession)
        df = df.checkpoint(eager=True)
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread_for_cpu(df: DataFrame, key: str) -> DataFrame:
    """Spread ``df`` over the cluster's cores when its scan yields fewer partitions.

    CPU-heavy row work (parsing every field of every raw line) runs in the scan's tasks.
    A few large unsplittable inputs (one Parquet row group, one compressed file) would
    leave most cores idle, so such input is hash-partitioned on the unique ``key`` into
    ``defaultParallelism`` parts: one shuffle of the raw rows, deterministic on retry.
    Input already split at least that finely is returned unchanged, with no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key)


def computed_once(value: Column) -> Column:
    """``value`` for use in ``select``, computed once per row however often later steps read it.

    Spark moves a filter below the projections that it reads from and repeats their expressions
    in it, once for every mention.  With costly expressions on top of each other these copies
    multiply.  A filter does not move below an ``explode``, and one value gives one row.
    """
    return F.explode(F.array(value))
