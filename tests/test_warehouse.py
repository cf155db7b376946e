import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from transitlake.plans import warehouse
from transitlake.schema import BATCH_COLUMNS, FACT_SCHEMA

BATCH_SCHEMA = (
    "date date, time string, day string, station string, line string, bound string, code string, "
    "min_delay decimal(18,4), min_gap decimal(18,4), vehicle decimal(18,4), source string, raw_file string, "
    "description string"
)


def batch(spark, rows):
    return spark.createDataFrame(rows, BATCH_SCHEMA).select(*BATCH_COLUMNS)


def row(date, station, source="subway", time="07:00:00", bound="N", delay="5", gap="3", line="YU"):
    return (
        dt.date.fromisoformat(date) if date else None, time, "Monday", station, line, bound, "MUSC",
        Decimal(delay) if delay is not None else None, Decimal(gap) if gap is not None else None,
        Decimal("1"), source, "raw_subway/x.csv", None,
    )


def test_constraints_are_counted_and_listed(spark):
    # Made-up batch: one row breaks three constraints, one breaks the time format.
    b = batch(
        spark,
        [
            row("2024-07-01", "KING"),
            row(None, None, delay="-1"),
            row("2024-07-02", "KING", time="7:00", bound="X"),
        ],
    )
    counts = {r.constraint: r.violations for r in warehouse.enforce_constraints(b).collect()}
    assert counts["date_not_null"] == 1 and counts["station_not_null"] == 1 and counts["min_delay_nonneg"] == 1
    assert counts["bound_valid"] == 1 and counts["time_valid"] == 1 and counts["min_gap_nonneg"] == 0
    assert warehouse.rejected_rows(b).count() == 2
    assert warehouse.passing_rows(b).count() == 1


def test_ids_are_dense_in_export_order(spark):
    rows = [row(f"2024-07-{d:02d}", f"S{d % 3}", source=s) for d in range(1, 29) for s in ("bus", "subway", "streetcar")]
    ided = warehouse.assign_ids(batch(spark, rows).repartition(5), offset=100).collect()
    assert sorted(r.id for r in ided) == list(range(101, 101 + len(rows)))
    by_id = [r for r in sorted(ided, key=lambda r: r.id)]
    ranks = {"subway": 0, "streetcar": 1, "bus": 2}
    keys = [(ranks[r.source], r.date) for r in by_id]
    assert keys == sorted(keys)


def test_bulk_load_is_all_or_nothing(spark, scratch):
    path = os.path.join(scratch, "delays")
    good = batch(spark, [row("2024-07-01", "KING"), row("2024-07-02", "UNION", source="bus")])
    table = warehouse.bulk_load(spark, path, good)
    assert sorted(r.id for r in table.collect()) == [1, 2]

    bad = batch(spark, [row("2024-07-03", "KING"), row("2024-07-04", None)])
    with pytest.raises(warehouse.ConstraintViolation):
        warehouse.bulk_load(spark, path, bad)
    assert warehouse.read_fact_table(spark, path).count() == 2

    table = warehouse.bulk_load(spark, path, batch(spark, [row("2024-07-05", "BLOOR")]))
    assert sorted(r.id for r in table.collect()) == [1, 2, 3]


def test_monthly_summary_keeps_previous_version_until_refreshed(spark, scratch):
    root = os.path.join(scratch, "summary")
    warehouse.create_monthly_summary(spark, root)
    assert warehouse.read_monthly_summary(spark, root).count() == 0
    fact = batch(spark, [row("2024-07-01", "KING"), row("2024-08-01", "KING")]).withColumn("id", F.lit(1))
    got = warehouse.refresh_monthly_summary(fact, root).collect()
    assert [(r.month, r.source, r.n) for r in got] == [
        (dt.date(2024, 7, 1), "subway", 1),
        (dt.date(2024, 8, 1), "subway", 1),
    ]


def test_lookups_find_a_station_or_a_line_in_few_files(spark, scratch):
    # Made-up incidents of one year: every station has incidents on several lines.
    rows = spark.range(40_000).selectExpr(
        "id", "date_add(DATE'2024-01-01', CAST(id % 366 AS INT)) AS date", "concat('S', id * 7919 % 400) AS station",
        "concat('L', id * 104729 % 97) AS line", "'bus' AS source",
    )
    rows = rows.select(*(F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in FACT_SCHEMA))
    table = spark.read.parquet(warehouse.write_layout(rows, scratch, rows_per_part=400))
    files = table.withColumn("file", F.input_file_name())
    n_files = files.select("file").distinct().count()
    per_value = [files.groupBy(c).agg(F.count_distinct("file").alias("n")).agg(F.avg("n")).first()[0] for c in ("station", "line")]
    assert n_files > 80 and all(n < n_files / 4 for n in per_value)
    assert warehouse.read_layout(spark, scratch).exceptAll(rows).count() == 0 and table.count() == rows.count()
