import datetime as dt
import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

ROOT = Path(__file__).resolve().parents[1]
sys.path.insert(0, str(ROOT))
# Python workers (pandas functions) import the package from the same folder.
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (str(ROOT), os.environ.get("PYTHONPATH")) if p)


@pytest.fixture(scope="session")
def spark():
    s = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="tests-ckpt-"))
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return str(data_root / "odd")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="tests-")


TS = dt.datetime(2025, 1, 10, 8, 0)


@pytest.fixture(scope="session")
def catalog(spark):
    from transitlake.sources.catalog import ExtractCatalog

    # Made-up listing, sheets and lines for the test.
    files = spark.createDataFrame(
        [
            (1, "raw_subway/subway_2024_07.csv", TS),
            (2, "raw_bus/bus_2024_07.CSV", TS),
            (3, "raw_bus/ragged.csv", TS),
            (4, "raw_bus/old/bus_2019.csv", TS),
            (5, "raw_bus/ReadMe.csv", TS),
            (6, "raw_streetcar/streetcar_2019.xls", TS),
            (7, "raw_streetcar/streetcar_2024.xlsx", TS),
            (8, "raw_streetcar/empty.xlsx", TS),
            (9, "raw_subway/Code Descriptions.csv", TS),
            (10, "raw_subway/header_only.csv", TS),
        ],
        "file_id bigint, path string, landed_ts timestamp_ntz",
    )
    sheets = spark.createDataFrame(
        [
            (11, 1, 1, None, ["Date", "Time", "Day", "Station", "Code", "Min Delay", "Min Gap", "Bound", "Line", "Vehicle"]),
            (21, 2, 1, None, ["Report Date", "Route", "Time", "Location", "Stop", " direction ", "Delay", "Gap", "Bus", "_id"]),
            (31, 3, 1, None, ["Date", "Station"]),
            (41, 4, 1, None, ["Date", "Station"]),
            (51, 5, 1, None, ["Date", "Station"]),
            (71, 7, 1, "Jul 2024", ["DATE", "Line", "Location", "Station", "Mins Delay"]),
            (101, 10, 1, None, ["Date", "Station"]),
        ],
        "sheet_id bigint, file_id bigint, sheet_no int, sheet_name string, header array<string>",
    )
    rows = spark.createDataFrame(
        [
            (1, 11, 1, ["2024-07-01", "07:05", "Monday", " KING STN ", "MUSC", "5", "10", "N", "YU", "5491.0"]),
            (2, 11, 2, ["7/2/2024", "7:05 PM", "Tuesday", "UNION", "musc", "x", "-3", "north", "YU", "0"]),
            (3, 11, 3, ["soon", "07:05", "Monday", "KING", "MUSC", "5", "10", "N", "YU", "1"]),
            (4, 11, 4, ["2024-07-03", "07:05", "Monday", "N/A", "MUSC", "5", "10", "N", "YU", "1"]),
            (5, 11, 5, ["2024-07-04", "25:61", "", "BLOOR", "", "2.5", "", "NB"]),
            (6, 21, 1, ["2024-07-05", "7", "08:00", "MAIN ST", "SECOND ST", "S", "12", "", "8001", "99"]),
            (7, 31, 1, ["2024-07-06", "KING"]),
            (8, 31, 2, ["2024-07-07", "KING", "EXTRA"]),
            (9, 41, 1, ["2024-07-08", "KING"]),
            (10, 51, 1, ["2024-07-09", "KING"]),
            (11, 71, 1, ["2024-07-10 00:00:00", "504", "LOC", "STN", "15"]),
        ],
        "row_id bigint, sheet_id bigint, line_no int, cells array<string>",
    )
    return ExtractCatalog(files, sheets, rows)


@pytest.fixture(scope="session")
def lookup(spark):
    from transitlake.sources.lookup import load_code_lookup

    # Made-up lookup rows: one code is padded, one code is listed twice.
    codes = spark.createDataFrame(
        [
            (1, "raw_subway", 1, " MUSC ", "Miscellaneous Speed Control"),
            (2, "raw_streetcar", 1, "ETO", "Other"),
            (3, "raw_streetcar", 2, "ETO", "Other, again"),
        ],
        "entry_id bigint, folder string, line_in_file int, code string, description string",
    )
    return load_code_lookup(codes)
