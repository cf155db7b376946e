"""Runnable jobs: each takes a SparkSession and a folder of Parquet tables and returns a DataFrame.

The folder holds the landed-extract catalog (``extract_files``, ``extract_sheets``,
``extract_rows``), the cause-code lookup rows (``cause_codes``) and the fact table
(``loaded_delays``), one ``<name>.parquet`` each.  Jobs that write (exports, loads,
layouts, summaries, streams) put their output in a new folder below the session's work
folder (``transitlake.work.dir``, else ``spark.checkpoint.dir``).

The functions here only wire tables to the library's DataFrame functions with the
documented defaults; the logic lives in ``transitlake.plans``, ``operators`` and
``sources``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.plans import audits, causes, disruptions, drivers, etl, forecast, loads, quality, reports, stations, warehouse
from transitlake.schema import BATCH_COLUMNS, MODES
from transitlake.session import fresh_path
from transitlake.sources.catalog import ExtractCatalog
from transitlake.sources import catalog as catalog_src
from transitlake.sources.landing import land_extracts, landed_lookup
from transitlake.sources.lookup import load_code_lookup as _lookup_rows
from transitlake.sources.processed import read_processed_csv as _read_processed
from transitlake.operators.aliases import resolve_aliases as _resolve


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def extract_catalog(spark: SparkSession, data_dir: str) -> ExtractCatalog:
    return ExtractCatalog.from_parquet(
        spark,
        table_path(data_dir, "extract_files"),
        table_path(data_dir, "extract_sheets"),
        table_path(data_dir, "extract_rows"),
    )


def delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table ``loaded_delays``."""
    return read_table(spark, data_dir, "loaded_delays")


def code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lookup_rows(read_table(spark, data_dir, "cause_codes"))


def batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The processed batch: all modes' cleaned, enriched rows (the 13 batch columns)."""
    return etl.unified_batch(extract_catalog(spark, data_dir), code_lookup(spark, data_dir))


# ---------------------------------------------------------------- reports on the fact table


def top_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 subway stations in 2024 by incident count."""
    return reports.top_stations(delays(spark, data_dir))


def top_stations_all_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_stations_all_modes(delays(spark, data_dir))


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_counts(delays(spark, data_dir))


def monthly_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_by_mode(delays(spark, data_dir))


def station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.station_counts(delays(spark, data_dir))


def monthly_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_pivot(delays(spark, data_dir))


def yearly_mode_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.yearly_mode_summary(delays(spark, data_dir))


def recent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.recent_rows(delays(spark, data_dir))


def recent_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.recent_in_range(delays(spark, data_dir))


def filter_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every subway incident of the fact table."""
    return reports.filter_source(delays(spark, data_dir), "subway")


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every incident of 2024 (both end days included)."""
    return reports.filter_date_range(delays(spark, data_dir))


# The lookups below use the fact table's busiest station and line, so they always touch
# real rows whatever the table holds.  Picking them is one grouped count.
HISTORY_FROM = "2014-01-01"
HISTORY_TO = "2025-12-31"


def busiest(df: DataFrame, column: str) -> str:
    row = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc(column))
        .first()
    )
    return row[column] if row else ""


def station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every incident at the busiest station text, 2014 to 2025, newest first."""
    d = delays(spark, data_dir)
    return reports.station_history(d, busiest(d, "station"), HISTORY_FROM, HISTORY_TO)


def line_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every incident on the busiest line, 2014 to 2025, newest first."""
    d = delays(spark, data_dir)
    return reports.line_history(d, busiest(d, "line"), HISTORY_FROM, HISTORY_TO)


def sort_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subway incidents in export order with their 1-based position."""
    return reports.sort_delays(delays(spark, data_dir), "subway")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.null_profile(delays(spark, data_dir))


def check_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.check_weekday(delays(spark, data_dir))


def unmapped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.unmapped_codes(delays(spark, data_dir), code_lookup(spark, data_dir))


def vehicle_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.vehicle_completeness(delays(spark, data_dir))


def station_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.station_spelling_variants(delays(spark, data_dir))


def mode_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.mode_comparison(delays(spark, data_dir))


def hourly_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_histogram(delays(spark, data_dir))


def rush_hour_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rush_hour_stats(delays(spark, data_dir))


def station_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.station_hour_heatmap(delays(spark, data_dir))


def cause_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cause_distribution(delays(spark, data_dir))


def cause_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cause_monthly_trend(delays(spark, data_dir))


def weather_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weather_seasonality(delays(spark, data_dir), code_lookup(spark, data_dir))


def delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delay_quantiles(delays(spark, data_dir))


def station_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.station_cardinality(delays(spark, data_dir))


def disruption_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disruptions: incidents on a line that follow each other within an hour."""
    return disruptions.disruption_episodes(delays(spark, data_dir))


def knock_on_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often one mode's incidents are followed by another's at the station, and a week earlier."""
    return disruptions.knock_on_delays(delays(spark, data_dir))


def repeat_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each cause comes back on the same vehicle within 30 days."""
    return disruptions.repeat_failures(delays(spark, data_dir))


def route_delay_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance of an incident per line, weekday and hour, with the latest year's outcome."""
    return forecast.route_delay_probability(delays(spark, data_dir))


def delay_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The minutes that each line, station, cause and hour adds to a delay."""
    return drivers.delay_drivers(delays(spark, data_dir))


def station_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The frequent station name that each rare, misspelled or abbreviated one most likely means."""
    return stations.station_corrections(delays(spark, data_dir))


def incident_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Causes of delays in all modes, from the code lookup or else the raw incident text."""
    return causes.incident_causes(extract_catalog(spark, data_dir), code_lookup(spark, data_dir))


# ---------------------------------------------------------------- ingest


def discover_files(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_table(spark, data_dir, "extract_files")
    return catalog_src.discover_files(files).select("raw_file", "source").orderBy("raw_file")


def skip_unreadable(spark: SparkSession, data_dir: str) -> DataFrame:
    c = extract_catalog(spark, data_dir)
    return catalog_src.skip_unreadable(c.files, c.sheets, c.rows).select("raw_file", "reason")


def resolve_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return _resolve(read_table(spark, data_dir, "extract_sheets"))


def load_code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return code_lookup(spark, data_dir)


def normalize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return etl.normalize_records(extract_catalog(spark, data_dir))


def ingest_mode(spark: SparkSession, data_dir: str, mode: str = "subway") -> DataFrame:
    return etl.ingest_mode(extract_catalog(spark, data_dir), code_lookup(spark, data_dir), mode)


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.ingest_audit(extract_catalog(spark, data_dir))


def documented_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheets and fields that only the documented header aliases resolve, with their line counts."""
    return quality.documented_alias_gains(extract_catalog(spark, data_dir))


def null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells that are a missing-value token, per mode, field and token, with counts."""
    return audits.null_token_cells(extract_catalog(spark, data_dir))


def trim_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text cells whose outer white space the cleaning strips, with the trimmed text and counts."""
    return audits.trimmed_cells(extract_catalog(spark, data_dir))


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw date text, the date it parses to, and how often it occurs."""
    return audits.date_outcomes(extract_catalog(spark, data_dir))


def parse_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw time text, its HH:mm:ss value, and how often it occurs."""
    return audits.time_outcomes(extract_catalog(spark, data_dir))


def normalize_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw direction text, its N/E/S/W value, and how often it occurs."""
    return audits.bound_outcomes(extract_catalog(spark, data_dir))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw delay, gap and vehicle text, its number, and how often it occurs."""
    return audits.numeric_outcomes(extract_catalog(spark, data_dir))


def add_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard fields that usable sheets have no column for (filled with NULL), per sheet."""
    return audits.absent_fields(extract_catalog(spark, data_dir))


def merge_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sheet of every readable workbook with its header width, lines read and lines kept."""
    return audits.merged_sheets(extract_catalog(spark, data_dir))


def union_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The processed batch: all three modes' cleaned rows by column name (13 columns)."""
    return batch(spark, data_dir)


def write_mode_csv(spark: SparkSession, data_dir: str, mode: str = "subway", out_dir: str | None = None) -> DataFrame:
    """Write one mode's export on its own, then read the file back as text."""
    path = etl.export_paths(out_dir or fresh_path(spark, "exports"))[mode]
    etl.write_mode_csv(extract_catalog(spark, data_dir), code_lookup(spark, data_dir), mode, path)
    return _read_processed(spark, path)


def write_unified_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the unified export on its own, then read the file back as text."""
    path = etl.export_paths(out_dir or fresh_path(spark, "exports"))["all"]
    etl.write_unified_csv(extract_catalog(spark, data_dir), code_lookup(spark, data_dir), path)
    return _read_processed(spark, path)


def run_etl(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean all modes, write the four exports below ``out_dir`` (a new folder if None)."""
    out = out_dir or fresh_path(spark, "exports")
    return etl.run_etl(spark, extract_catalog(spark, data_dir), code_lookup(spark, data_dir), out)


def ingest_folder(spark: SparkSession, raw_dir: str, landed_dir: str, out_dir: str) -> DataFrame:
    """Clean a folder of raw CSV files, workbooks and code lookups into the four exports.

    The exports are stored in ``out_dir``, the parsed files in ``landed_dir``, and next to these
    ``skipped_files.csv``, which names each data file that could not be read, and why.
    """
    catalog = land_extracts(spark, raw_dir, landed_dir)
    skipped = catalog_src.skip_unreadable(catalog.files, catalog.sheets, catalog.rows).select("raw_file", "reason")
    skipped.write.mode("overwrite").option("header", True).csv(f"{landed_dir.rstrip('/')}/skipped_files.csv")
    return etl.run_etl(spark, catalog, landed_lookup(catalog), out_dir)


def read_processed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exports, then read the unified one back as text."""
    out = fresh_path(spark, "exports")
    run_etl(spark, data_dir, out)
    return _read_processed(spark, etl.export_paths(out)["all"])


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exports, then check them."""
    out = fresh_path(spark, "exports")
    run_etl(spark, data_dir, out)
    return quality.validation_report(spark, etl.export_paths(out))


def _written_exports(spark: SparkSession, data_dir: str) -> dict[str, str]:
    out = fresh_path(spark, "exports")
    run_etl(spark, data_dir, out)
    return etl.export_paths(out)


def check_outputs_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exports, then report each of the four as OK or MISSING."""
    return quality.check_outputs_present(spark, _written_exports(spark, data_dir))


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exports, then list which standard columns the unified file's header has."""
    return quality.check_required_columns(spark, _written_exports(spark, data_dir)["all"])


def reconcile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exports, then count each mode's lines, their sum and the unified file's."""
    return quality.reconcile_row_counts(spark, _written_exports(spark, data_dir))


# ---------------------------------------------------------------- batch checks


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_ranges(batch(spark, data_dir))


def check_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_categories(batch(spark, data_dir))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_groups(batch(spark, data_dir))


def duplicate_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_sample(quality.duplicate_groups(batch(spark, data_dir)))


def cross_load_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.cross_load_duplicates(delays(spark, data_dir), batch(spark, data_dir))


def enforce_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.enforce_constraints(batch(spark, data_dir))


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.rejected_rows(batch(spark, data_dir))


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.assign_ids(batch(spark, data_dir), 0)


# ---------------------------------------------------------------- warehouse


def bulk_load(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Load the batch's constraint-passing rows into a copy of the fact table.

    The table starts as ``loaded_delays`` (created if absent); rows breaking a constraint
    are kept apart (see :func:`rejected_rows`), the rest are appended with fresh ids.
    """
    spark_table = table_dir or fresh_path(spark, "delays")
    warehouse.create_fact_table(spark, spark_table, delays(spark, data_dir))
    return warehouse.bulk_load(spark, spark_table, warehouse.passing_rows(batch(spark, data_dir)))


def load_new_incidents(
    spark: SparkSession, data_dir: str, table_dir: str | None = None, first_until: dt.datetime = dt.datetime(2025, 7, 1)
) -> DataFrame:
    """Load the extracts twice into a copy of the fact table: those landed by then, later all of them.

    Each run rebuilds its whole batch, and only incidents that the table lacks are appended.
    Returns the table after both runs.
    """
    path = table_dir or fresh_path(spark, "delays")
    warehouse.create_fact_table(spark, path, delays(spark, data_dir))
    catalog, lookup = extract_catalog(spark, data_dir), code_lookup(spark, data_dir)
    for run, landed in (("first", catalog.landed_before(first_until)), ("all", catalog)):
        loads.load_new_incidents(spark, path, etl.unified_batch(landed, lookup), run)
    return warehouse.read_fact_table(spark, path)


def scheduled_updates(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Load each landing day's files on its own, in order, and keep the monthly counts up to date.

    Returns what every run added per month and mode, with the stored count after it.
    """
    path = table_dir or fresh_path(spark, "delays")
    warehouse.create_fact_table(spark, path, delays(spark, data_dir))
    catalog, lookup = extract_catalog(spark, data_dir), code_lookup(spark, data_dir)
    loads.load_by_day(spark, path, catalog, lookup)
    return loads.load_history(spark, path).withColumn("run", F.to_date("run"))


def create_fact_table(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Create a fact table holding ``loaded_delays`` if absent; a second create leaves it as is.

    Returns the table's rows (the 14 columns), read back from its partitioned layout.
    """
    path = table_dir or fresh_path(spark, "delays")
    warehouse.create_fact_table(spark, path, delays(spark, data_dir))
    warehouse.create_fact_table(spark, path)
    return warehouse.read_fact_table(spark, path)


def table_layout(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rewrite the fact table partitioned by source and year; return the new layout's rows."""
    target = root or fresh_path(spark, "delays-layout")
    warehouse.write_layout(delays(spark, data_dir), target)
    return warehouse.read_layout(spark, target)


def daily_counts_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``daily_counts_view`` over the fact table and read it."""
    warehouse.register_fact_view(spark, table_path(data_dir, "loaded_delays"), "delays")
    return warehouse.publish_daily_counts_view(spark, "delays", "daily_counts_view")


def monthly_summary_create(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Declare the stored monthly summary if absent, fill it, and read it after another create, which changes nothing."""
    target = root or fresh_path(spark, "monthly-summary")
    warehouse.create_monthly_summary(spark, target)
    warehouse.create_monthly_summary(spark, target)
    warehouse.refresh_monthly_summary(delays(spark, data_dir), target)
    warehouse.create_monthly_summary(spark, target)
    return warehouse.read_monthly_summary(spark, target)


def monthly_summary_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Create the stored monthly summary if absent, refresh it, and read the published version."""
    target = root or fresh_path(spark, "monthly-summary")
    warehouse.create_monthly_summary(spark, target)
    return warehouse.refresh_monthly_summary(delays(spark, data_dir), target)


__all__ = [n for n in dir() if not n.startswith("_") and n not in ("annotations", "BATCH_COLUMNS", "MODES")]
