"""The landed-extract catalog: raw files, their sheets (with header cells) and data lines.

A landing zone records every raw file once (``files``: file_id, path, landed_ts), every
sheet of it with the header row exactly as written (``sheets``: sheet_id, file_id,
sheet_no, sheet_name, header), and every data line below the header (``rows``: row_id,
sheet_id, line_no, cells).  The ingest reads these three tables instead of re-parsing
files, so cleaning scales with the cluster and never re-opens a file.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.operators.sizing import broadcast_if_small
from transitlake.schema import MODES

_MODE_FOLDERS = tuple(f"raw_{m}" for m in MODES)


@dataclass(frozen=True)
class ExtractCatalog:
    files: DataFrame
    sheets: DataFrame
    rows: DataFrame

    @classmethod
    def from_parquet(
        cls, spark: SparkSession, files_path: str, sheets_path: str, rows_path: str
    ) -> "ExtractCatalog":
        return cls(
            spark.read.parquet(files_path),
            spark.read.parquet(sheets_path),
            spark.read.parquet(rows_path),
        )

    def landed_before(self, moment: dt.datetime) -> "ExtractCatalog":
        """The same catalog as it was at ``moment`` (no time zone): later files are not listed."""
        return replace(self, files=self.files.where(F.col("landed_ts") < F.lit(moment).cast("timestamp_ntz")))


def mode_of_path(path) -> "F.Column":
    """Mode named by the first path component (``raw_bus/...`` -> ``bus``)."""
    return F.regexp_replace(F.substring_index(path, "/", 1), "^raw_", "")


def _base_name(path):
    return F.substring_index(path, "/", -1)


def extension(path):
    return F.lower(F.regexp_extract(_base_name(path), r"(\.[^.]*)$", 1))


def is_data_file(path: Column) -> Column:
    """Whether the ingest reads the file at ``path`` (see :func:`discover_files`)."""
    base = F.lower(_base_name(path))
    return (
        (F.size(F.split(path, "/")) == 2)
        & F.substring_index(path, "/", 1).isin(*_MODE_FOLDERS)
        & extension(path).isin(".csv", ".xlsx", ".xls")
        & (base != "code descriptions.csv")
        & ~base.contains("readme")
    )


def discover_files(files: DataFrame) -> DataFrame:
    """Data files the ingest reads: directly inside a mode folder, CSV or workbook.

    Keeps ``.csv``, ``.xlsx`` and ``.xls`` (any case) one level below ``raw_subway``,
    ``raw_streetcar`` or ``raw_bus``; drops the lookup file ``Code Descriptions.csv``
    and any name containing ``readme``.  Returns file_id, raw_file, source, extension.
    """
    path = F.col("path")
    return files.where(is_data_file(path)).select(
        "file_id",
        path.alias("raw_file"),
        mode_of_path(path).alias("source"),
        extension(path).alias("extension"),
        "landed_ts",
    )


def unreadable_reason(kind: Column, n_sheets: Column, ragged: Column) -> Column:
    """Why a file of the extension ``kind`` cannot be read, else NULL (see :func:`skip_unreadable`)."""
    return (
        F.when(kind == ".xls", F.lit("legacy .xls workbooks are not decoded"))
        .when((kind == ".xlsx") & (F.coalesce(n_sheets, F.lit(0)) == 0), F.lit("not a workbook: no sheets"))
        .when((kind == ".csv") & ragged, F.lit("a line has more fields than the header"))
    )


def skip_unreadable(files: DataFrame, sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """Discovered files that cannot be read as a whole, with the reason.

    A legacy ``.xls`` workbook is not decoded; an ``.xlsx`` without sheets is not a
    workbook; a CSV in which some line has more fields than its header cannot be parsed.
    Short lines and header-only CSVs are readable.  Returns file_id, raw_file, reason.
    """
    found = discover_files(files)
    sheet_counts = sheets.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_sheets"))

    # Over-long CSV lines: one pass over the data lines, joined to the (small) CSV sheets.
    csv_sheets = sheets.join(
        found.where(F.col("extension") == ".csv").select("file_id"), "file_id", "left_semi"
    ).select("sheet_id", "file_id", F.size("header").alias("width"))
    ragged = (
        rows.select("sheet_id", F.size("cells").alias("n_cells"))
        .join(broadcast_if_small(csv_sheets), "sheet_id")
        .where(F.col("n_cells") > F.col("width"))
        .groupBy("file_id")
        .agg(F.lit(True).alias("ragged"))
    )

    flagged = (
        found.join(sheet_counts, "file_id", "left")
        .join(ragged, "file_id", "left")
        .select("file_id", "raw_file", unreadable_reason(F.col("extension"), F.col("n_sheets"), F.col("ragged")).alias("reason"))
    )
    return flagged.where(F.col("reason").isNotNull())


def usable_sheets(catalog: ExtractCatalog) -> DataFrame:
    """Sheets of discovered, readable files: sheet_id, header, raw_file, source, sheet_no."""
    found = discover_files(catalog.files)
    bad = skip_unreadable(catalog.files, catalog.sheets, catalog.rows).select("file_id")
    return (
        catalog.sheets.join(found.select("file_id", "raw_file", "source"), "file_id")
        .join(bad, "file_id", "left_anti")
        .select("sheet_id", "file_id", "sheet_no", "header", "raw_file", "source")
    )
