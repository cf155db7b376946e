"""Written exports and the checks on them and on batches, with answers worked out by hand."""

import os

from tests.test_warehouse import batch, row
from transitlake.plans import etl, quality
from transitlake.schema import STANDARD_COLUMNS
from transitlake.sources.catalog import ExtractCatalog

SUBWAY = [("2024-07-01", "KING STN"), ("2024-07-02", "UNION"), ("2024-07-04", "BLOOR")]


def test_required_columns_are_compared_with_the_header(spark, scratch):
    path = os.path.join(scratch, "export")
    spark.createDataFrame([("2024-07-01", "KING", "x")], "date string, Station string, more string").write.csv(path, header=True)
    found = {r["column"] for r in quality.check_required_columns(spark, path).collect() if r["present"]}
    assert found == {"date"}
    absent = quality.check_required_columns(spark, os.path.join(scratch, "none")).collect()
    assert [(r["column"], r["present"]) for r in absent] == [(c, False) for c in STANDARD_COLUMNS]


def test_ranges_and_directions(spark):
    delays = ["-1", "0", "720", "720.5", None, "5000"]
    b = batch(spark, [row("2024-07-01", "KING", delay=d, gap="-0.5", bound=w) for d, w in zip(delays, ["N", "n", None, "X", "W", ""])])
    assert dict(map(tuple, quality.check_ranges(b).collect())) == {"min_delay": 3, "min_gap": 6}
    assert quality.check_categories(b).first()["bound_invalid"] == 3
    assert dict(map(tuple, quality.check_ranges(b.limit(0)).collect())) == {"min_delay": 0, "min_gap": 0}
    assert quality.check_categories(b.limit(0)).first()["bound_invalid"] == 0


def test_lines_without_a_listed_sheet_or_file_stay(spark, catalog):
    more = spark.createDataFrame([(98, 999, 1, ["2024-07-06", "KING"]), (99, 77, 1, ["2024-07-06", "KING"])], catalog.rows.schema)
    sheet = spark.createDataFrame([(77, 999, 1, None, ["Date", "Station"])], catalog.sheets.schema)
    wider = ExtractCatalog(catalog.files, catalog.sheets.unionByName(sheet), catalog.rows.unionByName(more))
    got = {r.row_id: r for r in etl.normalize_records(wider).collect()}
    assert len(got) == wider.rows.count()
    assert all(v is None for v in tuple(got[98])[1:])
    assert got[99].station == "KING" and got[99].source is None and got[99].raw_file is None
