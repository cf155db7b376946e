"""Export order and dense ids without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.schema import EXPORT_SORT_KEYS, MODES, REMAINING_SORT_COLUMNS
from transitlake.session import checkpoint_root, fresh_path

ORDER_COL = "_ord"
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def mode_rank(c: Column) -> Column:
    """0 for subway, 1 for streetcar, 2 for bus, 3 for anything else."""
    expr = F.when(c == MODES[0], 0)
    for i, m in enumerate(MODES[1:], start=1):
        expr = expr.when(c == m, i)
    return expr.otherwise(len(MODES))


def export_sort(by_mode: bool = True, extra: tuple[str, ...] = ()) -> list[Column]:
    """Sort expressions of the processed exports, all ascending with NULLs last.

    Mode rank (when ``by_mode``), then date, source, line, station, time, then the
    remaining columns so that only identical rows tie.  Texts compare by code point.
    """
    keys = [F.asc_nulls_last(c) for c in (*EXPORT_SORT_KEYS, *REMAINING_SORT_COLUMNS, *extra)]
    return ([mode_rank(F.col("source"))] if by_mode else []) + keys


def pinned(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once and kept as Parquet in the shared work folder, its order aside.

    Later steps read only the columns that they need, so this suits rows that many steps read.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_in_order(df: DataFrame, sort_cols: list[Column], costly: bool = True) -> DataFrame:
    """Globally sort ``df`` and materialize it with an order column, cutting the lineage.

    The sort range-partitions on the full key, so even a hot date is spread over many
    tasks.  ``_ord`` encodes (partition, position within partition) and grows along the
    global order.  The reliable checkpoint pins that order for every later action and
    survives executor loss.

    A global sort reads its input twice, first to sample the key.  Rows that are ``costly``
    to compute are therefore kept before they are sorted.
    """
    df = pinned(df) if costly else df
    return df.orderBy(*sort_cols).withColumn(ORDER_COL, F.monotonically_increasing_id()).transform(pinned)


def dense_ids(staged: DataFrame, offset: int = 0, id_col: str = "id") -> DataFrame:
    """Number the rows of :func:`stage_in_order` output ``offset+1 .. offset+N`` in order.

    Only the per-partition row counts (one row per partition) are gathered; each row's id
    is its partition's running offset plus its position in the partition.
    """
    part = F.shiftright(F.col(ORDER_COL), _LOCAL_BITS)
    local = F.col(ORDER_COL).bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = staged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_start"),
    )
    # One row per partition of the staged data: bounded by the partition count, not the data.
    numbered = staged.join(F.broadcast(starts), part == F.col("_part")).withColumn(
        id_col, (F.lit(offset) + F.coalesce(F.col("_start"), F.lit(0)) + local + 1).cast("bigint")
    )
    return numbered.drop("_part", "_start")
