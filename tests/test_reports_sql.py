"""Each report against its SQL, run by DuckDB over the same tables."""

import datetime as dt
import decimal
from pathlib import Path

import duckdb
import pytest

from transitlake import jobs
from transitlake.plans import reports

CASES = {
    "daily_counts": (jobs.daily_counts, reports.DAILY_COUNTS_SQL),
    "monthly_by_mode": (jobs.monthly_by_mode, reports.MONTHLY_BY_MODE_SQL),
    "station_counts": (jobs.station_counts, reports.STATION_COUNTS_SQL),
    "monthly_pivot": (jobs.monthly_pivot, reports.MONTHLY_PIVOT_SQL),
    "yearly_mode_summary": (jobs.yearly_mode_summary, reports.YEARLY_MODE_SUMMARY_SQL),
    "top_stations": (jobs.top_stations, reports.TOP_STATIONS_SQL),
    "top_stations_all_modes": (jobs.top_stations_all_modes, reports.TOP_STATIONS_ALL_MODES_SQL),
    "recent_rows": (jobs.recent_rows, reports.RECENT_ROWS_SQL),
    "recent_in_range": (jobs.recent_in_range, reports.RECENT_IN_RANGE_SQL),
    "null_profile": (jobs.null_profile, reports.NULL_PROFILE_SQL),
    "check_weekday": (jobs.check_weekday, reports.CHECK_WEEKDAY_SQL),
    "unmapped_codes": (jobs.unmapped_codes, reports.UNMAPPED_CODES_SQL),
    "vehicle_completeness": (jobs.vehicle_completeness, reports.VEHICLE_COMPLETENESS_SQL),
    "mode_comparison": (jobs.mode_comparison, reports.MODE_COMPARISON_SQL),
    "hourly_histogram": (jobs.hourly_histogram, reports.HOURLY_HISTOGRAM_SQL),
    "rush_hour_stats": (jobs.rush_hour_stats, reports.RUSH_HOUR_STATS_SQL),
    "station_hour_heatmap": (jobs.station_hour_heatmap, reports.STATION_HOUR_HEATMAP_SQL),
    "cause_distribution": (jobs.cause_distribution, reports.CAUSE_DISTRIBUTION_SQL),
    "cause_monthly_trend": (jobs.cause_monthly_trend, reports.CAUSE_MONTHLY_TREND_SQL),
    "weather_seasonality": (jobs.weather_seasonality, reports.WEATHER_SEASONALITY_SQL),
}


def norm(v):
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows(rs):
    out = [tuple(norm(v) for v in r) for r in rs]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def duck(folder):
    con = duckdb.connect()
    for p in Path(folder).glob("*.parquet"):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request, small_dir, odd_dir):
    folder = small_dir if request.param == "small" else odd_dir
    return folder, duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, tables, name):
    folder, con = tables
    job, sql = CASES[name]
    assert rows(job(spark, folder).collect()) == rows(con.execute(sql).fetchall())


def test_history_and_sort_match_sql(spark, small_dir):
    con = duck(small_dir)
    d = jobs.delays(spark, small_dir)
    station = jobs.busiest(d, "station")
    got = reports.station_history(d, station, "2014-01-01", "2025-12-31").collect()
    want = con.execute(reports.history_sql("station", station, "2014-01-01", "2025-12-31")).fetchall()
    assert [tuple(norm(v) for v in r) for r in got] == [tuple(norm(v) for v in r) for r in want]
    got = reports.sort_delays(d, "bus").collect()
    want = con.execute(reports.sort_delays_sql("bus")).fetchall()
    assert [tuple(norm(v) for v in r) for r in got] == [tuple(norm(v) for v in r) for r in want]


def test_quantiles_close_to_exact(spark, small_dir):
    con = duck(small_dir)
    got = {r.source: r for r in jobs.delay_quantiles(spark, small_dir).collect()}
    exact = con.execute(
        "SELECT source, quantile_disc(min_delay, 0.5), quantile_disc(min_delay, 0.9) FROM loaded_delays "
        "WHERE min_delay IS NOT NULL GROUP BY source"
    ).fetchall()
    for source, p50, p90 in exact:
        assert abs(float(got[source].p50) - float(p50)) <= 1.0
        assert abs(float(got[source].p90) - float(p90)) <= 2.0
