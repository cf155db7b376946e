"""Repeated loads, their ledger and counts, and the view that follows them."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.test_warehouse import batch, row
from transitlake import jobs
from transitlake.operators.ordering import stored
from transitlake.plans import etl, loads, warehouse
from transitlake.plans.reports import monthly_by_mode
from transitlake.schema import DUPLICATE_KEYS


def recount(spark, path):
    return sorted(map(tuple, monthly_by_mode(warehouse.read_fact_table(spark, path)).collect()))


def stored_counts(spark, path):
    return sorted(map(tuple, loads.monthly_counts(spark, path).collect()))


def test_only_new_incidents_are_added(spark, scratch):
    path = os.path.join(scratch, "delays")
    first = [row("2024-07-01", "KING"), row("2024-07-01", "KING"), row("2024-07-02", "UNION", line=None), row("2024-07-03", None)]
    loads.load_new_incidents(spark, path, batch(spark, first), "one")
    assert warehouse.read_fact_table(spark, path).count() == 3
    assert stored_counts(spark, path) == recount(spark, path)
    second = [*first, row("2024-08-01", "KING", source="bus"), row("2024-07-02", "union", line=None), row("2024-07-04", "KING", delay="-1")]
    for run in ("two", "three"):
        loads.load_new_incidents(spark, path, batch(spark, second), run)
    table = warehouse.read_fact_table(spark, path).orderBy("id").collect()
    assert [r.id for r in table] == [1, 2, 3, 4, 5]
    assert [(r.station, r.source) for r in table[3:]] == [("union", "subway"), ("KING", "bus")]
    ledger = sorted(map(tuple, loads.load_ledger(spark, path).collect()))
    assert ledger == [("one", 3, 0, 1), ("three", 0, 5, 2), ("two", 2, 3, 2)]
    broken = sorted((r.date, r.failed) for r in loads.quarantined_rows(spark, path).collect())
    assert broken[0] == (dt.date(2024, 7, 3), ["station_not_null"]) and broken[-1] == (dt.date(2024, 7, 4), ["min_delay_nonneg"])
    assert stored_counts(spark, path) == recount(spark, path)
    assert sorted(map(tuple, loads.load_history(spark, path).collect())) == [
        ("one", dt.date(2024, 7, 1), "subway", 3, 3),
        ("two", dt.date(2024, 7, 1), "subway", 1, 4),
        ("two", dt.date(2024, 8, 1), "bus", 1, 1),
    ]


def test_counts_include_loads_of_another_kind(spark, scratch):
    path = os.path.join(scratch, "delays")
    loads.load_new_incidents(spark, path, batch(spark, [row("2024-07-01", "KING")]))
    warehouse.bulk_load(spark, path, batch(spark, [row("2024-07-01", "KING"), row("2024-09-01", "KING")]))
    assert stored_counts(spark, path) == recount(spark, path)
    loads.load_new_incidents(spark, path, batch(spark, [row("2024-07-09", "KING")]))
    assert stored_counts(spark, path) == recount(spark, path)


def test_stopped_load_leaves_nothing(spark, scratch, monkeypatch):
    path = os.path.join(scratch, "delays")
    loads.load_new_incidents(spark, path, batch(spark, [row("2024-07-01", "KING")]))
    more = batch(spark, [row("2024-07-02", "KING"), row("2024-07-02", None)])

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(loads, "write_marker", stop)
        loads.load_new_incidents(spark, path, more)
    assert warehouse.read_fact_table(spark, path).count() == 1
    assert loads.load_ledger(spark, path).count() == 1 and loads.quarantined_rows(spark, path).count() == 0
    assert stored_counts(spark, path) == recount(spark, path)
    loads.load_new_incidents(spark, path, more)
    assert warehouse.read_fact_table(spark, path).count() == 2


def keys(df):
    return df.select(*DUPLICATE_KEYS)


def test_two_runs_over_the_extracts(spark, small_dir, scratch):
    got = jobs.load_new_incidents(spark, small_dir, os.path.join(scratch, "delays"))
    before = jobs.delays(spark, small_dir)
    assert before.select(*got.columns).exceptAll(got).count() == 0
    good = warehouse.passing_rows(jobs.batch(spark, small_dir))
    assert keys(good).subtract(keys(got)).count() == 0
    added = got.join(before, "id", "left_anti")
    assert keys(added).intersect(keys(before)).count() == 0
    ids = [r.id for r in added.select("id").orderBy("id").collect()]
    top = before.agg(F.max("id")).first()[0]
    assert ids == list(range(top + 1, top + 1 + len(ids)))


def test_daily_runs_keep_the_counts(spark, small_dir, scratch):
    path = os.path.join(scratch, "delays")
    runs = jobs.scheduled_updates(spark, small_dir, path)
    assert stored_counts(spark, path) == recount(spark, path)
    table = warehouse.read_fact_table(spark, path)
    assert runs.agg(F.sum("n_added")).first()[0] == table.count() - jobs.delays(spark, small_dir).count()
    newest = {(r.month, r.source): r.n for r in runs.orderBy("run").collect()}
    assert newest.items() <= {(m, s): n for m, s, n in recount(spark, path)}.items()


def test_days_loaded_together_equal_days_loaded_in_turn(spark, small_dir, scratch):
    together, in_turn = os.path.join(scratch, "together"), os.path.join(scratch, "in_turn")
    sc = spark.sparkContext
    sc.setJobGroup("together", "all days")
    jobs.scheduled_updates(spark, small_dir, together)
    n_jobs = len(sc.statusTracker().getJobIdsForGroup("together"))
    sc.setLocalProperty("spark.jobGroup.id", None)
    catalog, lookup = jobs.extract_catalog(spark, small_dir), jobs.code_lookup(spark, small_dir)
    day = F.to_date("landed_ts")
    days = [r[0] for r in catalog.files.select(day).distinct().orderBy(day).collect()]
    warehouse.create_fact_table(spark, in_turn, jobs.delays(spark, small_dir))
    rows = etl.unified_batch(catalog, lookup).join(catalog.files.select(F.col("path").alias("raw_file"), day.alias("landed")), "raw_file").cache()
    for d in days:
        loads.load_new_incidents(spark, in_turn, rows.where(F.col("landed") == d), str(d))
    for read in (warehouse.read_fact_table, loads.load_ledger, loads.load_history, loads.quarantined_rows, loads.monthly_counts):
        a, b = (sorted(map(repr, read(spark, p).collect())) for p in (together, in_turn))
        assert a == b, read.__name__
    assert n_jobs < 10 * len(days)


@pytest.mark.parametrize("own_partitions", [False, True])
def test_view_follows_loads(spark, scratch, own_partitions):
    path = os.path.join(scratch, "delays")
    old = warehouse.assign_ids(batch(spark, [row("2023-07-01", "KING")]))
    if own_partitions:  # partitions that lie in the table's own folder
        old.withColumn("year", F.year("date")).write.partitionBy("source", "year").parquet(path)
    else:
        warehouse.create_fact_table(spark, path, old)
    warehouse.register_fact_view(spark, path, "followed_delays")
    view = warehouse.publish_daily_counts_view(spark, "followed_delays", "followed_counts")
    assert view.count() == 1
    for day in ("2024-07-01", "2024-07-02"):
        warehouse.bulk_load(spark, path, batch(spark, [row(day, "KING"), row("2023-07-01", "UNION")]))
    got = {r.date.isoformat(): r.n for r in spark.table("followed_counts").collect()}
    assert got == {"2023-07-01": 3, "2024-07-01": 1, "2024-07-02": 1}


def test_view_of_an_empty_table(spark, scratch):
    path = os.path.join(scratch, "delays")
    warehouse.create_fact_table(spark, path)
    warehouse.register_fact_view(spark, path, "empty_delays")
    assert spark.table("empty_delays").count() == 0
    warehouse.bulk_load(spark, path, batch(spark, [row("2024-07-01", "KING")]))
    assert spark.table("empty_delays").count() == 1


def test_stored_rows_are_read_by_column(spark, capsys):
    rows = stored(spark.createDataFrame([(1, "a"), (2, None)], "n int, t string"), "rows")
    assert sorted(rows.collect()) == [(1, "a"), (2, None)]
    rows.select("n").explain()
    assert "ReadSchema: struct<n:int>" in capsys.readouterr().out
