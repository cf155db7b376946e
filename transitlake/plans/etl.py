"""Ingest: raw extract lines -> cleaned, enriched delay rows -> ordered CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.operators.aliases import sheet_positions
from transitlake.operators.enrich import enrich_descriptions
from transitlake.operators.normalize import drop_incomplete, normalize_lines
from transitlake.operators.ordering import ORDER_COL, export_sort, stage_in_order
from transitlake.operators.sizing import broadcast_if_small
from transitlake.schema import BATCH_COLUMNS, MODES, STANDARD_COLUMNS
from transitlake.sources.catalog import ExtractCatalog, mode_of_path, usable_sheets
from transitlake.sources.processed import write_processed_csv


def normalize_records(catalog: ExtractCatalog, include_documented: bool = True) -> DataFrame:
    """Every raw data line as a standard row: row_id plus the twelve standard columns.

    Covers all lines of the catalog, whatever folder their file sits in; ``source`` is
    the first path component without ``raw_``.  A line whose sheet is not listed gives a row
    of NULLs, and one whose file is not listed has neither ``source`` nor ``raw_file``.
    """
    sheets = catalog.sheets.join(
        catalog.files.select("file_id", F.col("path").alias("raw_file"), mode_of_path(F.col("path")).alias("source")),
        "file_id",
        "left",
    )
    positioned = sheet_positions(sheets.select("sheet_id", "header", "raw_file", "source"), include_documented)
    return normalize_lines(catalog.rows, broadcast_if_small(positioned.drop("header")), unlisted=True)


def ingest_lines(catalog: ExtractCatalog, sheets: DataFrame | None = None, include_documented: bool = True) -> DataFrame:
    """Standard rows (row_id + 12 columns) of the discovered, readable files, incomplete rows kept."""
    sheets = usable_sheets(catalog) if sheets is None else sheets
    positioned = sheet_positions(sheets.select("sheet_id", "header", "raw_file", "source"), include_documented)
    # The usable sheets depend on a scan of every line (the unreadable-file check): pin them.
    return normalize_lines(catalog.rows, broadcast_if_small(positioned.drop("header"), materialize=True))


def ingest_all(catalog: ExtractCatalog, lookup: DataFrame, include_documented: bool = True) -> DataFrame:
    """Cleaned, enriched rows of all modes: row_id and the 13 batch columns.

    Lines of skipped files never enter; rows without date or station are dropped;
    descriptions come from the row's own mode lookup.  Fact rows are scanned once and
    never shuffled: sheet metadata and the lookups are the broadcast sides.
    """
    rows = drop_incomplete(ingest_lines(catalog, include_documented=include_documented))
    return enrich_descriptions(rows, lookup).select("row_id", *BATCH_COLUMNS)


def ingest_mode(catalog: ExtractCatalog, lookup: DataFrame, mode: str, include_documented: bool = True) -> DataFrame:
    """One mode's cleaned, enriched rows (row_id + 13 columns); no readable file gives no rows."""
    return ingest_all(catalog, lookup, include_documented).where(F.col("source") == mode)


def unified_batch(catalog: ExtractCatalog, lookup: DataFrame) -> DataFrame:
    """The processed batch of all three modes with the 13 batch columns (unordered)."""
    return ingest_all(catalog, lookup).select(*BATCH_COLUMNS)


EXPORT_NAMES = {m: f"{m}_delays.csv" for m in MODES} | {"all": "all_delays.csv"}


def export_paths(out_dir: str) -> dict[str, str]:
    """Export folder per mode and for the unified file (key ``all``)."""
    base = out_dir.rstrip("/")
    return {k: f"{base}/{v}" for k, v in EXPORT_NAMES.items()}


def stage_batch(batch: DataFrame) -> DataFrame:
    """Sort the batch into unified export order once and checkpoint it (see stage_in_order)."""
    return stage_in_order(batch.select(*BATCH_COLUMNS), export_sort(by_mode=True))


def run_etl(spark: SparkSession, catalog: ExtractCatalog, lookup: DataFrame, out_dir: str) -> DataFrame:
    """Clean all modes, write the four CSV exports and return the unified rows.

    The batch is sorted once into unified order (subway, streetcar, bus; then date,
    source, line, station, time, then the rest; NULLs last) and checkpointed.  The
    per-mode exports are filters of that staged data, so each write keeps the order
    without another sort.  Each export folder replaces the previous run's.
    """
    staged = stage_batch(unified_batch(catalog, lookup))
    paths = export_paths(out_dir)
    for mode in MODES:
        write_processed_csv(staged.where(F.col("source") == mode), paths[mode])
    write_processed_csv(staged, paths["all"])
    return staged.select(*BATCH_COLUMNS)


def write_mode_csv(catalog: ExtractCatalog, lookup: DataFrame, mode: str, path: str) -> DataFrame:
    """Write one mode's export on its own (replacing ``path``) and return its staged rows.

    Rows are sorted by date, source, line, station, time (then the rest, NULLs last) and
    checkpointed once, so the write keeps that order across its part files.
    """
    staged = stage_in_order(ingest_mode(catalog, lookup, mode).select(*BATCH_COLUMNS), export_sort(by_mode=False))
    write_processed_csv(staged, path)
    return staged.select(*BATCH_COLUMNS)


def write_unified_csv(catalog: ExtractCatalog, lookup: DataFrame, path: str) -> DataFrame:
    """Write the unified export (subway, then streetcar, then bus, each in export order)."""
    staged = stage_batch(unified_batch(catalog, lookup))
    write_processed_csv(staged, path)
    return staged.select(*BATCH_COLUMNS)


def sort_export_rows(df: DataFrame) -> DataFrame:
    """Order rows as the exports list them (no mode rank), as a plain global sort."""
    return df.orderBy(*export_sort(by_mode=False))


__all__ = [
    "ORDER_COL",
    "STANDARD_COLUMNS",
    "export_paths",
    "ingest_all",
    "ingest_mode",
    "normalize_records",
    "run_etl",
    "stage_batch",
    "unified_batch",
    "write_mode_csv",
    "write_unified_csv",
]
