"""Repeated loads: add what a rebuilt batch has new, set bad rows aside, and keep the books.

Every ingest rebuilds its whole batch, so most rows of a later load are in the table already.
A load here appends the others, and stores next to them what it set aside, a line for the
ledger, and the monthly counts as they are after it.  All of this becomes visible by one
rename (see :func:`transitlake.plans.warehouse.publish_load`), so a stopped load leaves
neither rows nor counts.  One load runs at a time.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlake.operators.ordering import pinned, stored
from transitlake.operators.sizing import broadcast_if_small
from transitlake.plans.etl import ingest_all
from transitlake.plans.reports import monthly_by_mode
from transitlake.plans.warehouse import (
    SUMMARY_SCHEMA,
    TABLE_SCHEMA,
    assign_ids,
    create_fact_table,
    passing_rows,
    publish_load,
    read_fact_table,
    rejected_rows,
    top_id,
)
from transitlake.schema import BATCH_COLUMNS, DUPLICATE_KEYS
from transitlake.session import list_children, new_version_name, path_exists, rename, write_marker
from transitlake.sources.catalog import ExtractCatalog

LEDGER_SCHEMA = "run string, n_loaded long, n_skipped long, n_quarantined long"
_LEDGER, _QUARANTINE, _MONTHS = "_ledger", "_quarantine", "_months"


def _loads_with(spark: SparkSession, path: str, part: str) -> list[str]:
    """Folders named ``part`` of the published loads that have one, oldest load first."""
    loads = [f"{path.rstrip('/')}/{n}/{part}" for n in list_children(spark, path) if n.startswith("load=")]
    return [p for p in loads if path_exists(spark, p)]


def not_in_table(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """The ``rows`` whose date, time, station, line, source and vehicle no row of the table has.

    NULL equals NULL, and texts compare exactly.  Only the table's partitions for the years of
    ``rows`` are read.
    """
    span = rows.agg(F.min("date").alias("first"), F.max("date").alias("last")).first()
    known = read_fact_table(spark, path, span["first"], span["last"]).select(*(F.col(k).alias(f"_{k}") for k in DUPLICATE_KEYS))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in DUPLICATE_KEYS]
    return rows.join(known, same, "left_anti")


def load_new_incidents(spark: SparkSession, path: str, batch: DataFrame, run: str = "") -> None:
    """Append the incidents of ``batch`` that the table at ``path`` does not hold yet.

    Rows that break a load constraint go to the quarantine.  Of the rest, a row is skipped if
    the table held its incident before this load; repeats within the batch are all loaded.  New
    ids continue after the table's largest one, in export order.  A batch without new rows
    still gets its ledger line, which ``run`` names.
    """
    path = path.rstrip("/")
    batch = stored(batch.select(*BATCH_COLUMNS), "batch")
    create_fact_table(spark, path)
    good = passing_rows(batch)
    fresh = stored(not_in_table(spark, path, good), "fresh")
    n_good, n_fresh = good.count(), fresh.count()
    n_bad = batch.count() - n_good
    added = monthly_by_mode(fresh).withColumnRenamed("n", "n_added")
    months = (
        monthly_counts(spark, path)
        .join(added, ["month", "source"], "full")
        .select("month", "source", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n", "n_added")))
        .withColumn("n", F.col("n") + F.col("n_added"))
    )
    line = {"run": run, "n_loaded": n_fresh, "n_skipped": n_good - n_fresh, "n_quarantined": n_bad}

    def side_files(folder: str) -> None:
        rejected_rows(batch).write.parquet(f"{folder}/{_QUARANTINE}")
        months.coalesce(1).write.parquet(f"{folder}/{_MONTHS}")
        write_marker(spark, f"{folder}/{_LEDGER}/run.json", json.dumps(line))

    publish_load(assign_ids(fresh, top_id(spark, path), costly=False), path, side_files)


def first_runs(rows: DataFrame) -> DataFrame:
    """The ``rows`` whose incident no earlier ``_run`` has; repeats within a run stay."""
    earliest = F.min("_run").over(Window.partitionBy(*DUPLICATE_KEYS))
    return rows.withColumn("_first", earliest).where("_run = _first").drop("_first")


def counts_by_run(stored: DataFrame, fresh: DataFrame, n_runs: int) -> DataFrame:
    """The monthly counts after each run: _run, month, source, n and n_added.

    ``stored`` are the counts before the first run, ``fresh`` the rows that the runs add.
    """
    month = F.trunc("date", "month").alias("month")
    added = fresh.groupBy("_run", month, "source").agg(F.count(F.lit(1)).alias("n_added"))
    before = stored.select(F.lit(-1).alias("_run"), "month", "source", F.col("n").alias("n_added"))
    changes = before.unionByName(added)
    runs = F.explode(F.sequence(F.lit(-1), F.lit(n_runs - 1))).alias("_run")
    every = changes.select("month", "source").distinct().select(runs, "month", "source")
    none = every.withColumn("n_added", F.lit(0).cast("long"))
    steps = changes.unionByName(none).groupBy("_run", "month", "source").agg(F.sum("n_added").alias("n_added"))
    n = F.sum("n_added").over(Window.partitionBy("month", "source").orderBy("_run"))
    return steps.select("_run", "month", "source", n.alias("n"), "n_added").where("_run >= 0 AND n > 0")


def load_by_day(spark: SparkSession, path: str, catalog: ExtractCatalog, lookup: DataFrame) -> None:
    """Load the files of each landing day as a run of its own, in order; ``run`` names the day.

    The result is that of :func:`load_new_incidents` for one day after the other.  What each day
    adds, sets aside and counts is found for all days together, since a row is new to its day if
    neither the table nor an earlier day has its incident.  The days then become visible one by
    one, each as a whole, so a stop leaves the days before it complete.
    """
    path = path.rstrip("/")
    create_fact_table(spark, path)
    landed = F.to_date("landed_ts")
    days = sorted(r["day"] for r in catalog.files.select(landed.alias("day")).distinct().collect())
    if not days:
        return
    places = spark.createDataFrame(list(enumerate(days)), "_run int, day date")
    files = catalog.files.select(F.col("path").alias("raw_file"), landed.alias("day")).join(F.broadcast(places), "day")
    rows = ingest_all(catalog, lookup).join(broadcast_if_small(files.select("raw_file", "_run")), "raw_file")
    batch = pinned(rows.select("_run", *BATCH_COLUMNS))
    good, bad = passing_rows(batch), rejected_rows(batch, keep=("_run",))
    fresh = pinned(first_runs(not_in_table(spark, path, good)))
    n_good, n_fresh, n_bad = ({r["_run"]: r["count"] for r in part.groupBy("_run").count().collect()} for part in (good, fresh, bad))

    hidden = f"{path}/_{new_version_name()}"
    table = assign_ids(fresh, top_id(spark, path), costly=False, by=("_run",)).withColumn("year", F.year("date"))
    table.write.partitionBy("_run", "source", "year").parquet(f"{hidden}/rows")
    bad.repartitionByRange("_run", "date", "time", "station").write.partitionBy("_run").parquet(f"{hidden}/{_QUARANTINE}")
    months = counts_by_run(monthly_counts(spark, path), fresh, len(days))
    months.repartition("_run").write.partitionBy("_run").parquet(f"{hidden}/{_MONTHS}")
    for k, day in enumerate(days):
        load, loaded = f"{hidden}/rows/_run={k}", n_fresh.get(k, 0)
        line = {"run": str(day), "n_loaded": loaded, "n_skipped": n_good.get(k, 0) - loaded, "n_quarantined": n_bad.get(k, 0)}
        write_marker(spark, f"{load}/{_LEDGER}/run.json", json.dumps(line))
        for part in (_QUARANTINE, _MONTHS):
            if path_exists(spark, f"{hidden}/{part}/_run={k}"):
                rename(spark, f"{hidden}/{part}/_run={k}", f"{load}/{part}")
        rename(spark, load, f"{path}/load={new_version_name()}")


def load_ledger(spark: SparkSession, path: str) -> DataFrame:
    """One row per load: run, rows loaded, skipped and quarantined."""
    found = _loads_with(spark, path, _LEDGER)
    return spark.read.schema(LEDGER_SCHEMA).json(found) if found else spark.createDataFrame([], LEDGER_SCHEMA)


def quarantined_rows(spark: SparkSession, path: str) -> DataFrame:
    """Every row that a load set aside, with ``failed``: the constraints that it breaks."""
    found = _loads_with(spark, path, _QUARANTINE)
    schema = rejected_rows(read_fact_table(spark, path)).schema
    return spark.read.schema(schema).parquet(*found) if found else spark.createDataFrame([], schema)


def monthly_counts(spark: SparkSession, path: str) -> DataFrame:
    """Incidents per month and source, as stored with the newest load; equal to a full recount.

    Loads of another kind do not store counts.  Those published since the last stored counts
    are counted on the spot, and so is the whole table when it has none.
    """
    path = path.rstrip("/")
    stored = _loads_with(spark, path, _MONTHS)
    if not stored:
        return monthly_by_mode(read_fact_table(spark, path)).select(*SUMMARY_SCHEMA.names)
    counts = spark.read.schema(SUMMARY_SCHEMA).parquet(stored[-1])
    known = stored[-1].removesuffix(f"/{_MONTHS}")
    later = [p for n in list_children(spark, path) if n.startswith("load=") and (p := f"{path}/{n}") > known]
    if later:
        rows = spark.read.schema(TABLE_SCHEMA).option("basePath", path).parquet(*later)
        counts = counts.unionByName(monthly_by_mode(rows)).groupBy("month", "source").agg(F.sum("n").alias("n"))
    return counts


def load_history(spark: SparkSession, path: str) -> DataFrame:
    """Per load, month and source with new rows: run, month, source, n_added, and n, the count after the load."""
    found = _loads_with(spark, path, _MONTHS)
    if not found:
        return spark.createDataFrame([], "run string, month date, source string, n_added long, n long")
    load = F.regexp_extract(F.input_file_name(), r"/load=([^/]+)/", 1)
    months = spark.read.schema("month date, source string, n long, n_added long").parquet(*found).withColumn("load", load)
    runs = spark.read.schema(LEDGER_SCHEMA).json(_loads_with(spark, path, _LEDGER)).select("run", load.alias("load"))
    return months.where("n_added > 0").join(runs, "load").select("run", "month", "source", "n_added", "n")
