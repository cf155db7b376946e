import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from transitlake.functions.cleaning import (
    coerce_numeric,
    drop_null_tokens,
    normalize_bound,
    parse_date,
    parse_time,
    trim_text,
)
from transitlake.plans import etl, warehouse
from transitlake.schema import TARGETS


def one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_trim_text_strips_unicode_space_and_blanks(spark):
    got = one_col(spark, ["  a b ", "\tx ", "   ", "", None, "Keep Case"], trim_text)
    assert got == ["a b", "x", None, None, None, "Keep Case"]


def test_drop_null_tokens(spark):
    got = one_col(spark, ["NA", "N/A", "#N/A", "null", "nan", "", "x", "NA "], drop_null_tokens)
    assert got[:6] == [None] * 6
    assert got[6:] == ["x", "NA "]


def test_parse_date_layouts_and_junk(spark):
    got = one_col(
        spark,
        ["2024-07-01", "2024-07-01 00:00:00", "2024/07/01", "7/1/2024", "1-Jul-24", "01-Jul-2024", "soon", "2021-02-30", "45296", None],
        parse_date,
    )
    want = dt.date(2024, 7, 1)
    assert got[:6] == [want] * 6
    assert got[6:] == [None, None, None, None]


def test_parse_time_forms_and_junk(spark):
    got = one_col(spark, ["07:05", "7:05", "07:05:09", "7:05 PM", "12:00 AM", "24:00", "25:61", "x", None], parse_time)
    assert got == ["07:05:00", "07:05:00", "07:05:09", "19:05:00", "00:00:00", None, None, None, None]


def test_normalize_bound(spark):
    got = one_col(spark, ["N", "north", " s ", "W", "E", "NB", "N/B", "none", "B", None], normalize_bound)
    assert got[:5] == ["N", "N", "S", "W", "E"]
    assert got[5:] == [None] * 5


def test_coerce_numeric_keeps_negatives_and_rejects_text(spark):
    got = one_col(spark, ["5", "5.0", "2.5", "-3", " 7 ", "x", "1,000", "5d", "", None, "721"], coerce_numeric)
    assert got[:5] == [Decimal("5"), Decimal("5"), Decimal("2.5"), Decimal("-3"), Decimal("7")]
    assert got[5:10] == [None] * 5
    assert got[10] == Decimal("721")


def test_cells_are_cleaned_once_per_row(catalog, spark):
    lookup = spark.createDataFrame([("subway", "MUSC", "Misc")], "source string, code string, description string")
    rows = etl.unified_batch(catalog, lookup)
    for found in (warehouse.rejected_rows(rows), warehouse.passing_rows(rows)):
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("element_at(cells") == len(TARGETS)
