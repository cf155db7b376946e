"""Ingest on a small hand-built catalog holding the awkward cases the extracts contain."""

import datetime as dt
import re
from decimal import Decimal

from pyspark.sql import functions as F

from transitlake.operators.normalize import drop_incomplete, standard_rows
from transitlake.plans import etl
from transitlake.schema import TARGETS
from transitlake.sources import catalog as catalog_src


def test_discover_and_skip(catalog):
    found = {r.raw_file for r in catalog_src.discover_files(catalog.files).collect()}
    assert found == {
        "raw_subway/subway_2024_07.csv",
        "raw_bus/bus_2024_07.CSV",
        "raw_bus/ragged.csv",
        "raw_streetcar/streetcar_2019.xls",
        "raw_streetcar/streetcar_2024.xlsx",
        "raw_streetcar/empty.xlsx",
        "raw_subway/header_only.csv",
    }
    skipped = {r.raw_file for r in catalog_src.skip_unreadable(catalog.files, catalog.sheets, catalog.rows).collect()}
    assert skipped == {"raw_bus/ragged.csv", "raw_streetcar/streetcar_2019.xls", "raw_streetcar/empty.xlsx"}


def test_ingest_cleans_resolves_and_enriches(catalog, lookup):
    out = {r.row_id: r for r in etl.ingest_all(catalog, lookup).collect()}
    # Lines without a usable date or station are dropped; skipped files give nothing.
    assert set(out) == {1, 2, 5, 6, 11}

    r = out[1]
    assert (r.date, r.time, r.station, r.bound, r.code) == (dt.date(2024, 7, 1), "07:05:00", "KING STN", "N", "MUSC")
    assert (r.min_delay, r.min_gap, r.vehicle) == (Decimal("5"), Decimal("10"), Decimal("5491"))
    assert r.description == "Miscellaneous Speed Control" and r.source == "subway"

    r = out[2]
    assert (r.date, r.time, r.min_delay, r.min_gap, r.bound) == (dt.date(2024, 7, 2), "19:05:00", None, Decimal("-3"), "N")
    assert r.code == "musc" and r.description is None  # the description join is case-sensitive

    r = out[5]  # short line: missing trailing cells are NULL
    assert (r.time, r.day, r.code, r.min_gap, r.line, r.vehicle, r.bound) == (None, None, None, None, None, None, None)

    r = out[6]  # aliases: Report Date, Route, Station before Stop before Location, Direction, Bus
    assert (r.date, r.line, r.station, r.bound, r.min_delay, r.vehicle) == (
        dt.date(2024, 7, 5), "7", "SECOND ST", "S", Decimal("12"), Decimal("8001")
    )
    assert r.source == "bus" and r.raw_file == "raw_bus/bus_2024_07.CSV"

    r = out[11]  # workbook date-times keep their date; Station wins over Location
    assert (r.date, r.station, r.line, r.min_delay, r.source) == (dt.date(2024, 7, 10), "STN", "504", Decimal("15"), "streetcar")


def test_ingest_mode_filters_one_mode(catalog, lookup):
    assert {r.row_id for r in etl.ingest_mode(catalog, lookup, "subway").collect()} == {1, 2, 5}
    assert etl.ingest_mode(catalog, lookup, "streetcar").count() == 1


def test_documented_alias_gains(catalog):
    from transitlake.plans.quality import documented_alias_gains

    got = sorted((r.raw_file, r.target, r.header_name, r.position, r.n_lines) for r in documented_alias_gains(catalog).collect())
    assert got == [("raw_bus/bus_2024_07.CSV", "date", "Report Date", 1, 1)]


def test_cleaning_makes_no_method_that_the_jvm_leaves_uncompiled(spark, capsys):
    cells = F.array(*[F.lit("2024-01-05")] * len(TARGETS))
    lines = spark.range(3).select("id", cells.alias("cells"), F.lit("bus").alias("source"), F.lit("a.csv").alias("raw_file"))
    positioned = lines.select("*", *[F.lit(i).alias(f"pos_{t}") for i, t in enumerate(TARGETS, start=1)])
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan shows its code before it runs
    try:
        drop_incomplete(standard_rows(positioned, keep=("id",))).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
