"""The fact table: load constraints, dense ids, constraint-checked appends, layout and summaries.

Plain Parquet has no constraints, sequences or transactions, so each is an explicit step:

* constraints are counted in one aggregate before anything is written;
* ids are dense and follow the unified export order, computed from per-partition counts;
* a load is written out of sight and shown by one rename, so a stopped job leaves no visible rows;
* rewritten layouts and refreshed summaries are written as new versions, and readers
  always take the newest version whose write completed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlake.functions.dates import month_start
from transitlake.operators.ordering import dense_ids, export_sort, pinned, stage_in_order
from transitlake.operators.sizing import computed_once
from transitlake.plans.reports import daily_counts, monthly_by_mode
from transitlake.schema import BATCH_COLUMNS, FACT_COLUMNS, FACT_SCHEMA, VALID_BOUNDS
from transitlake.session import committed_versions, list_children, new_version_name, path_exists, rename, write_marker

# ---------------------------------------------------------------- constraints

_VALID_TIME = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def constraint_predicates() -> dict[str, Column]:
    """Name -> predicate that is true when a row BREAKS that load constraint.

    NOT NULL on date, station and source; delay and gap not negative (NULL passes);
    bound one of N, E, S, W (NULL passes); time a valid ``HH:mm:ss`` (NULL passes).
    """
    return {
        "date_not_null": F.col("date").isNull(),
        "station_not_null": F.col("station").isNull(),
        "source_not_null": F.col("source").isNull(),
        "min_delay_nonneg": F.coalesce(F.col("min_delay") < 0, F.lit(False)),
        "min_gap_nonneg": F.coalesce(F.col("min_gap") < 0, F.lit(False)),
        "bound_valid": F.col("bound").isNotNull() & ~F.col("bound").isin(*VALID_BOUNDS),
        "time_valid": F.col("time").isNotNull() & ~F.col("time").rlike(_VALID_TIME),
    }


def enforce_constraints(batch: DataFrame) -> DataFrame:
    """One row per load constraint: (constraint, violations), all seven always present.

    A single aggregate over the batch (one scan, partial counts per task), then an
    unpivot of the one-row result.
    """
    preds = constraint_predicates()
    wide = batch.agg(*[F.count_if(p).cast("bigint").alias(name) for name, p in preds.items()])
    stacked = wide.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("constraint"), F.col(n).alias("violations")) for n in preds])
        ).alias("c")
    )
    return stacked.select(
        F.col("c.constraint").alias("constraint"),
        F.coalesce(F.col("c.violations"), F.lit(0)).cast("bigint").alias("violations"),
    )


def _failed_list() -> Column:
    names = sorted(constraint_predicates().items())
    return F.array_compact(F.array(*[F.when(p, F.lit(n)) for n, p in names]))


def rejected_rows(batch: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Batch rows breaking at least one constraint, with ``failed``: the broken names, ascending."""
    return (
        batch.select(*keep, *BATCH_COLUMNS, computed_once(_failed_list()).alias("failed"))
        .where(F.size("failed") > 0)
    )


def passing_rows(batch: DataFrame) -> DataFrame:
    """Batch rows that break no load constraint (the complement of :func:`rejected_rows`)."""
    return batch.select("*", computed_once(_failed_list()).alias("_failed")).where(F.size("_failed") == 0).drop("_failed")


class ConstraintViolation(ValueError):
    """A batch broke load constraints; nothing was written."""

    def __init__(self, counts: dict[str, int]):
        self.counts = counts
        broken = ", ".join(f"{k}={v}" for k, v in sorted(counts.items()))
        super().__init__(f"batch rejected, constraints broken: {broken}")


def check_constraints(batch: DataFrame) -> None:
    """Raise :class:`ConstraintViolation` naming every broken constraint (one small collect)."""
    broken = {r["constraint"]: int(r["violations"]) for r in enforce_constraints(batch).collect() if r["violations"]}
    if broken:
        raise ConstraintViolation(broken)


# ---------------------------------------------------------------- ids


def assign_ids(batch: DataFrame, offset: int = 0, costly: bool = True, by: tuple[str, ...] = ()) -> DataFrame:
    """Batch rows with ``id`` offset+1 .. offset+N in unified export order.

    Order: subway, streetcar, bus; date, source, line, station, time; then the other
    columns, all ascending with NULLs last.  A range-partitioned sort spreads even a hot
    date over many tasks; only per-partition row counts reach the driver side.  The columns
    ``by`` come before all others in the order, and stay.
    """
    staged = stage_in_order(batch.select(*by, *BATCH_COLUMNS), [*map(F.col, by), *export_sort(by_mode=True)], costly)
    return dense_ids(staged, offset, "id").select(*by, *FACT_COLUMNS)


# ---------------------------------------------------------------- the fact table

TABLE_SCHEMA = T.StructType(FACT_SCHEMA.fields + [T.StructField("year", T.IntegerType())])


def _with_year(df: DataFrame) -> DataFrame:
    return df.select(*FACT_COLUMNS, F.year("date").cast("int").alias("year"))


def _loads(spark: SparkSession, path: str) -> list[list[str]]:
    """Folders with the table's rows: published loads, and partitions that lie in ``path`` itself."""
    names = [n for n in list_children(spark, path) if not n.startswith(("_", "."))]
    loads = [f"{path}/{n}" for n in names if n.startswith("load=")]
    own = [f"{path}/{n}" for n in names if not n.startswith("load=")]
    return [group for group in (own, loads) if group]


def read_fact_table(spark: SparkSession, path: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """The fact table at ``path`` (Parquet, partitioned by source and year): the 14 columns.

    With ``first`` or ``last`` only the incidents from or up to that day, read from the
    partitions of those years.
    """
    path = path.rstrip("/")
    groups = _loads(spark, path)
    rows = spark.createDataFrame([], TABLE_SCHEMA)
    for k, group in enumerate(groups):
        part = spark.read.schema(TABLE_SCHEMA).option("basePath", path).parquet(*group).select(*FACT_COLUMNS, "year")
        rows = rows.unionByName(part) if k else part
    if first is not None:
        rows = rows.where((F.col("year") >= first.year) & (F.col("date") >= F.lit(first)))
    if last is not None:
        rows = rows.where((F.col("year") <= last.year) & (F.col("date") <= F.lit(last)))
    return rows.select(*FACT_COLUMNS)


def publish_load(rows: DataFrame, path: str, side_files: Callable[[str], None] | None = None) -> None:
    """Add ``rows`` to the table as a whole: written out of sight, then shown by one rename.

    ``side_files`` may write more into the folder it is given (names beginning with ``_`` are
    no table rows); they become visible together with the rows.
    """
    spark, name = rows.sparkSession, new_version_name()
    hidden = f"{path}/_{name}"
    _with_year(rows).write.partitionBy("source", "year").parquet(hidden)
    if side_files:
        side_files(hidden)
    rename(spark, hidden, f"{path}/load={name}")


def create_fact_table(spark: SparkSession, path: str, initial: DataFrame | None = None) -> None:
    """Create the table if absent, empty or holding ``initial`` (rows already carrying ids).

    A table is there when its folder has any rows or was declared before; it is then left as
    it is.
    """
    path = path.rstrip("/")
    if _loads(spark, path) or path_exists(spark, f"{path}/_DECLARED"):
        return
    if initial is not None:
        publish_load(initial.select(*FACT_COLUMNS), path)
    write_marker(spark, f"{path}/_DECLARED")


def top_id(spark: SparkSession, path: str) -> int:
    """The largest id in the table, 0 when it has no rows."""
    return int(read_fact_table(spark, path).agg(F.max("id")).first()[0] or 0)


def bulk_load(spark: SparkSession, path: str, batch: DataFrame) -> DataFrame:
    """Append ``batch`` with fresh dense ids when every load constraint holds.

    The batch is computed once and kept; its constraints are counted first, and any
    violation raises :class:`ConstraintViolation` with nothing written.  New ids continue
    after the table's largest id, in unified export order.  Readers see all of a load or,
    if it was stopped, nothing of it.  One load runs at a time.  Returns the whole table.
    """
    batch = pinned(batch.select(*BATCH_COLUMNS))
    check_constraints(batch)
    create_fact_table(spark, path)
    publish_load(assign_ids(batch, top_id(spark, path), costly=False), path.rstrip("/"))
    return read_fact_table(spark, path)


# ---------------------------------------------------------------- layout


#: About 100 MB of incidents.
ROWS_PER_PART = 2_000_000


def crossed(*columns: str, bits: int = 12) -> Column:
    """A place on a space-filling curve through the hashes of ``columns``.

    Rows near each other on the curve share few values of any of the columns, so files cut from it
    each hold a small part of the values, of every column alike.
    """
    hashes = [F.xxhash64(c) for c in columns]
    taken = [
        F.shiftleft(F.getbit(h, F.lit(b)).cast("long"), b * len(hashes) + k) for b in range(bits) for k, h in enumerate(hashes)
    ]
    return reduce(lambda a, b: a.bitwiseOR(b), taken)


def write_layout(delays: DataFrame, root: str, rows_per_part: int = ROWS_PER_PART) -> str:
    """Write ``delays`` as a new version below ``root``, partitioned by source and year.

    A year of a mode is cut into parts of about ``ROWS_PER_PART`` that lie together on a curve
    through its stations and lines, so a station or a line is found in few files; Bloom filters
    tell which.  A busy station is cut further by date, and parts do not grow with the table.
    Each file is sorted by date, so Parquet's page statistics prune date ranges.  The version
    becomes visible to :func:`read_layout` only once its write has committed.  Returns its path.
    """
    spark = delays.sparkSession
    path = f"{root.rstrip('/')}/{new_version_name()}"
    n_parts = -(-delays.count() // rows_per_part) or 1
    (
        _with_year(delays)
        .repartitionByRange(n_parts, "source", "year", crossed("station", "line"), "date", "id")
        .sortWithinPartitions("source", "year", "date")
        .write.partitionBy("source", "year")
        .options(**{f"parquet.bloom.filter.enabled#{c}": "true" for c in ("station", "line")})
        .parquet(path)
    )
    return path


def read_layout(spark: SparkSession, root: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """The newest completely written version below ``root``, or its incidents between two days."""
    versions = committed_versions(spark, root.rstrip("/"))
    if not versions:
        raise FileNotFoundError(f"no completed table version below {root}")
    return read_fact_table(spark, versions[-1], first, last)


# ---------------------------------------------------------------- views and summaries


def register_fact_view(spark: SparkSession, path: str, name: str = "delays") -> None:
    """A temporary view over the fact table at ``path`` that lists its files anew on every query.

    ``path`` may be plain Parquet, or a table that :func:`bulk_load` appends to: the view then
    covers every published load, and partitions that lie in the table's own folder.
    """
    path = path.rstrip("/")
    names = list_children(spark, path)
    loads, own = (any(n.startswith(prefix) for n in names) for prefix in ("load=", "source="))
    if not (loads or own or "_DECLARED" in names):
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT * FROM parquet.`{path}`")
        return
    if not loads:  # the view needs one load to know its columns
        empty = spark.createDataFrame([], TABLE_SCHEMA).drop("source", "year").coalesce(1)
        version = new_version_name()
        empty.write.parquet(f"{path}/_{version}/source=none/year=0")
        rename(spark, f"{path}/_{version}", f"{path}/load={version}")
    parts = ["load=*", "source=*"] if own else ["load=*"]
    rows = (f"SELECT {', '.join(FACT_COLUMNS)} FROM parquet.`{path}/{part}` WITH (basePath = '{path}')" for part in parts)
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {' UNION ALL '.join(rows)}")


def publish_daily_counts_view(spark: SparkSession, fact_view: str = "delays", name: str = "daily_counts_view") -> DataFrame:
    """Create or replace the daily counts view over ``fact_view``; always reflects current rows."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {name} AS "
        f"SELECT date, source, count(*) AS n FROM {fact_view} GROUP BY date, source"
    )
    return spark.table(name)


SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("month", T.DateType()),
        T.StructField("source", T.StringType()),
        T.StructField("n", T.LongType(), False),
    ]
)


def create_monthly_summary(spark: SparkSession, root: str) -> None:
    """Create the stored monthly summary, empty, if no completed version exists yet."""
    if committed_versions(spark, root.rstrip("/")):
        return
    spark.createDataFrame([], SUMMARY_SCHEMA).coalesce(1).write.parquet(f"{root.rstrip('/')}/{new_version_name()}")


def refresh_monthly_summary(delays: DataFrame, root: str) -> DataFrame:
    """Recompute the monthly counts into a new version and return the published summary.

    Readers keep reading the previous version until the new write commits; a failed
    refresh leaves no committed version, so the old one stays current.
    """
    spark = delays.sparkSession
    create_monthly_summary(spark, root)
    monthly_by_mode(delays).write.parquet(f"{root.rstrip('/')}/{new_version_name()}")
    return read_monthly_summary(spark, root)


def read_monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    """The newest completed summary version, ordered by month and source."""
    versions = committed_versions(spark, root.rstrip("/"))
    if not versions:
        raise FileNotFoundError(f"no monthly summary below {root}; create it first")
    return spark.read.schema(SUMMARY_SCHEMA).parquet(versions[-1]).orderBy("month", "source")


__all__ = [
    "ConstraintViolation",
    "assign_ids",
    "bulk_load",
    "check_constraints",
    "constraint_predicates",
    "create_fact_table",
    "create_monthly_summary",
    "daily_counts",
    "enforce_constraints",
    "month_start",
    "passing_rows",
    "publish_load",
    "publish_daily_counts_view",
    "read_fact_table",
    "read_layout",
    "read_monthly_summary",
    "refresh_monthly_summary",
    "register_fact_view",
    "rejected_rows",
    "top_id",
    "write_layout",
]
