"""Rows survive stops, restarts, other cluster sizes and files with other columns."""

import datetime as dt
import glob
import os

import pytest
from test_warehouse import batch, row

from transitlake.plans import quality, reports, warehouse
from transitlake.schema import BATCH_COLUMNS
from transitlake.sources.lookup import load_code_lookup


def test_create_leaves_rows_without_marker_alone(spark, scratch):
    path = f"{scratch}/delays"
    rows = warehouse.assign_ids(batch(spark, [row("2024-07-01", "KING"), row("2023-07-02", "UNION")]))
    rows.selectExpr("*", "year(date) AS year").write.partitionBy("source", "year").parquet(path)
    os.remove(f"{path}/_SUCCESS")
    warehouse.create_fact_table(spark, path)
    assert warehouse.read_fact_table(spark, path).count() == 2
    table = warehouse.bulk_load(spark, path, batch(spark, [row("2024-07-05", "BLOOR")]))
    assert sorted(r.id for r in table.collect()) == [1, 2, 3]


def test_a_load_stopped_before_publishing_shows_nothing(spark, scratch, monkeypatch):
    path = f"{scratch}/delays"
    warehouse.bulk_load(spark, path, batch(spark, [row("2024-07-01", "KING")]))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(warehouse, "rename", stop)
        warehouse.bulk_load(spark, path, batch(spark, [row("2024-07-02", "KING")]))
    assert warehouse.read_fact_table(spark, path).count() == 1
    assert warehouse.bulk_load(spark, path, batch(spark, [row("2024-07-02", "KING")])).count() == 2


def test_layout_reads_only_the_years_asked_for(spark, scratch):
    rows = warehouse.assign_ids(batch(spark, [row(f"{y}-07-01", f"S{k}") for y in (2022, 2023, 2024) for k in range(40)]))
    path = warehouse.write_layout(rows, scratch, rows_per_part=10)
    assert len(glob.glob(f"{path}/source=subway/year=2023/*.parquet")) > 1  # one busy day, several tasks
    found = warehouse.read_layout(spark, scratch, dt.date(2023, 1, 1), dt.date(2023, 12, 31)).where("source = 'subway'")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "year" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert found.count() == 40


def test_duplicates_and_spellings_by_hand(spark):
    rows = batch(spark, [row("2024-07-01", s) for s in ("KING", "KING", "king ", " ", "", "BLOOR")] + [row("2024-07-02", "A"), row("2024-07-02", "A")])
    sample = quality.duplicate_sample(quality.duplicate_groups(rows)).collect()
    assert [(r.station, r.n, r.n_groups) for r in sample] == [("KING", 2, 2), ("A", 2, 2)]
    loaded = batch(spark, [row("2024-07-01", "KING"), row("2024-07-09", "KING")])
    both = quality.cross_load_duplicates(loaded, rows).collect()
    assert [(r.station, r.n_loaded, r.n_batch) for r in both] == [("KING", 1, 2)]
    spelled = {r.folded: (r.variants, r.n_rows) for r in reports.station_spelling_variants(rows).collect()}
    assert spelled == {"king": (["KING", "king "], 3), "": (["", " "], 2)}
    assert rows.columns == list(BATCH_COLUMNS)
