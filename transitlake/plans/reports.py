"""Reports over the fact table (id + 13 batch columns).

Every report is one declarative plan: filters on ``date`` and ``source`` reach the
Parquet scan, aggregates run partial-then-final so only per-key counts shuffle, and
top-k reports end in ``TakeOrderedAndProject`` or a per-group window limit.  Each
``*_SQL`` constant states the same result in portable SQL over a ``loaded_delays``
(and ``cause_codes``) table; the tests compare the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions.cleaning import trim_text
from transitlake.functions.dates import DEFAULT_FROM, DEFAULT_TO, in_date_range, month_start
from transitlake.operators.ordering import dense_ids, export_sort, stage_in_order
from transitlake.operators.sizing import broadcast_if_small
from transitlake.schema import FACT_COLUMNS

TOP_K = 20
RECENT_K = 100


def _double(c):
    return F.col(c).cast("double")


# ---------------------------------------------------------------- counts


def daily_counts(delays: DataFrame) -> DataFrame:
    """Incidents per date and mode; days without incidents have no row."""
    return delays.groupBy("date", "source").agg(F.count(F.lit(1)).alias("n"))


DAILY_COUNTS_SQL = """
SELECT date, source, CAST(count(*) AS BIGINT) AS n FROM loaded_delays GROUP BY date, source
"""


def monthly_by_mode(delays: DataFrame) -> DataFrame:
    """Incidents per calendar month (first day, as a date) and mode, ordered by both."""
    return (
        delays.groupBy(month_start(F.col("date")).alias("month"), "source")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("month", "source")
    )


MONTHLY_BY_MODE_SQL = """
SELECT CAST(date_trunc('month', date) AS DATE) AS month, source, CAST(count(*) AS BIGINT) AS n
FROM loaded_delays GROUP BY 1, 2 ORDER BY 1, 2
"""


def station_counts(delays: DataFrame) -> DataFrame:
    """Incidents per exact station text (spellings are not merged)."""
    return delays.groupBy("station").agg(F.count(F.lit(1)).alias("n"))


STATION_COUNTS_SQL = """
SELECT station, CAST(count(*) AS BIGINT) AS n FROM loaded_delays GROUP BY station
"""


def monthly_pivot(delays: DataFrame, modes: Sequence[str] = ("bus", "streetcar", "subway")) -> DataFrame:
    """Month x mode count matrix; a mode without incidents in a month shows 0.

    Written as conditional counts in one aggregate rather than ``pivot``, which would
    leave empty cells NULL and needs a distinct-values pass when values are not given.
    """
    return delays.groupBy(month_start(F.col("date")).alias("month")).agg(
        *[F.count_if(F.col("source") == m).cast("bigint").alias(m) for m in modes]
    )


MONTHLY_PIVOT_SQL = """
SELECT CAST(date_trunc('month', date) AS DATE) AS month,
       CAST(count(*) FILTER (WHERE source = 'bus') AS BIGINT) AS bus,
       CAST(count(*) FILTER (WHERE source = 'streetcar') AS BIGINT) AS streetcar,
       CAST(count(*) FILTER (WHERE source = 'subway') AS BIGINT) AS subway
FROM loaded_delays GROUP BY 1
"""


def yearly_mode_summary(delays: DataFrame) -> DataFrame:
    """Per year and mode: incidents, total delay minutes (0 if none) and mean delay."""
    return delays.groupBy(F.year("date").alias("year"), "source").agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("min_delay"), F.lit(0)).cast("decimal(38,4)").alias("total_delay"),
        F.avg(_double("min_delay")).alias("avg_delay"),
    )


YEARLY_MODE_SUMMARY_SQL = """
SELECT CAST(year(date) AS INTEGER) AS year, source, CAST(count(*) AS BIGINT) AS n,
       CAST(coalesce(sum(min_delay), 0) AS DECIMAL(38,4)) AS total_delay,
       avg(CAST(min_delay AS DOUBLE)) AS avg_delay
FROM loaded_delays GROUP BY 1, 2
"""


# ---------------------------------------------------------------- filters


def filter_source(delays: DataFrame, source: str = "subway") -> DataFrame:
    """Incidents of one mode (exact match); on a table partitioned by source, one folder is read."""
    return delays.where(F.col("source") == source)


FILTER_SOURCE_SQL = """
SELECT * FROM loaded_delays WHERE source = 'subway'
"""


def filter_date_range(delays: DataFrame, date_from: str = DEFAULT_FROM, date_to: str = DEFAULT_TO) -> DataFrame:
    """Incidents from ``date_from`` to ``date_to``, both days included; the bounds reach the scan."""
    return delays.where(in_date_range(F.col("date"), date_from, date_to))


FILTER_DATE_RANGE_SQL = """
SELECT * FROM loaded_delays WHERE date >= DATE '2024-01-01' AND date < DATE '2024-12-31' + INTERVAL 1 DAY
"""


# ---------------------------------------------------------------- top-k and lookups


def top_stations(
    delays: DataFrame,
    source: str = "subway",
    date_from: str = DEFAULT_FROM,
    date_to: str = DEFAULT_TO,
    k: int = TOP_K,
) -> DataFrame:
    """The ``k`` stations with most incidents for one mode in an inclusive date range.

    Ordered by count descending, then station; ties at the cut go to the smaller
    station text.  Plans as scan (pushed filters) -> partial count -> one shuffle of
    per-station counts -> final count -> TakeOrderedAndProject.
    """
    return (
        delays.where((F.col("source") == source) & in_date_range(F.col("date"), date_from, date_to))
        .groupBy("station")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("station"))
        .limit(k)
    )


def top_stations_sql(source: str = "subway", date_from: str = DEFAULT_FROM, date_to: str = DEFAULT_TO, k: int = TOP_K) -> str:
    return f"""
SELECT station, CAST(count(*) AS BIGINT) AS n FROM loaded_delays
WHERE source = '{source}' AND date >= DATE '{date_from}' AND date < DATE '{date_to}' + INTERVAL 1 DAY
GROUP BY station ORDER BY n DESC, station LIMIT {k}
"""


TOP_STATIONS_SQL = top_stations_sql()


def top_stations_all_modes(
    delays: DataFrame, date_from: str = DEFAULT_FROM, date_to: str = DEFAULT_TO, k: int = TOP_K
) -> DataFrame:
    """Top-``k`` stations of every mode at once, with each station's rank in its mode.

    Counts are reduced per (mode, station) first; the rank window then sees one row per
    station and Spark applies the rank limit inside each task before the final shuffle.
    """
    counts = (
        delays.where(in_date_range(F.col("date"), date_from, date_to))
        .groupBy("source", "station")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("source").orderBy(F.desc("n"), F.asc("station"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("source", F.col("rank").cast("int").alias("rank"), "station", "n")
    )


TOP_STATIONS_ALL_MODES_SQL = """
SELECT source, CAST(rank AS INTEGER) AS rank, station, n FROM (
  SELECT source, station, n, row_number() OVER (PARTITION BY source ORDER BY n DESC, station) AS rank
  FROM (SELECT source, station, CAST(count(*) AS BIGINT) AS n FROM loaded_delays
        WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY source, station)
) WHERE rank <= 20
"""

def _newest_first() -> list:
    return [F.desc("date"), F.desc_nulls_last("time"), F.asc("id")]


def recent_rows(delays: DataFrame, k: int = RECENT_K) -> DataFrame:
    """The ``k`` newest incidents: date and time descending (NULL times last), then id."""
    return delays.select(*FACT_COLUMNS).orderBy(*_newest_first()).limit(k)


RECENT_ROWS_SQL = """
SELECT * FROM loaded_delays ORDER BY date DESC, time DESC NULLS LAST, id LIMIT 100
"""


def recent_in_range(
    delays: DataFrame, date_from: str = DEFAULT_FROM, date_to: str = DEFAULT_TO, k: int = RECENT_K
) -> DataFrame:
    """The ``k`` newest incidents in an inclusive date range, by date descending then id."""
    return (
        delays.where(in_date_range(F.col("date"), date_from, date_to))
        .select(*FACT_COLUMNS)
        .orderBy(F.desc("date"), F.asc("id"))
        .limit(k)
    )


RECENT_IN_RANGE_SQL = """
SELECT * FROM loaded_delays WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
ORDER BY date DESC, id LIMIT 100
"""


def station_history(delays: DataFrame, station: str, date_from: str = DEFAULT_FROM, date_to: str = DEFAULT_TO) -> DataFrame:
    """Every incident at one exact station text in an inclusive date range, newest first."""
    return (
        delays.where((F.col("station") == station) & in_date_range(F.col("date"), date_from, date_to))
        .select(*FACT_COLUMNS)
        .orderBy(*_newest_first())
    )


def line_history(delays: DataFrame, line: str, date_from: str = DEFAULT_FROM, date_to: str = DEFAULT_TO) -> DataFrame:
    """Every incident on one exact line or route in an inclusive date range, newest first."""
    return (
        delays.where((F.col("line") == line) & in_date_range(F.col("date"), date_from, date_to))
        .select(*FACT_COLUMNS)
        .orderBy(*_newest_first())
    )


def history_sql(column: str, value: str, date_from: str = DEFAULT_FROM, date_to: str = DEFAULT_TO) -> str:
    value = value.replace("'", "''")
    return f"""
SELECT * FROM loaded_delays WHERE {column} = '{value}'
AND date BETWEEN DATE '{date_from}' AND DATE '{date_to}'
ORDER BY date DESC, time DESC NULLS LAST, id
"""


def sort_delays(delays: DataFrame, source: str) -> DataFrame:
    """One mode's incidents with ``ord``, their 1-based position in export order.

    Export order: date, source, line, station, time, then day, bound, code, min_delay,
    min_gap, vehicle, raw_file, description, id, all ascending with NULLs last.  The
    positions come from a range-partitioned sort plus per-partition counts, so no task
    ever holds more than its share of the mode.
    """
    staged = stage_in_order(
        delays.where(F.col("source") == source).select(*FACT_COLUMNS), export_sort(by_mode=False, extra=("id",)), costly=False
    )
    return dense_ids(staged, 0, "ord").select("ord", *FACT_COLUMNS)


def sort_delays_sql(source: str) -> str:
    keys = "date, source, line, station, time, day, bound, code, min_delay, min_gap, vehicle, raw_file, description, id"
    order = ", ".join(f"{k} ASC NULLS LAST" for k in keys.split(", "))
    return f"""
SELECT CAST(row_number() OVER (ORDER BY {order}) AS BIGINT) AS ord, *
FROM loaded_delays WHERE source = '{source}'
"""


# ---------------------------------------------------------------- data-quality aggregates


def null_profile(delays: DataFrame) -> DataFrame:
    """NULL counts of date, station and source in one scan; an empty table gives zeros."""
    return delays.agg(
        *[F.coalesce(F.count_if(F.col(c).isNull()), F.lit(0)).cast("bigint").alias(f"null_{c}") for c in ("date", "station", "source")]
    )


NULL_PROFILE_SQL = """
SELECT CAST(count(*) FILTER (WHERE date IS NULL) AS BIGINT) AS null_date,
       CAST(count(*) FILTER (WHERE station IS NULL) AS BIGINT) AS null_station,
       CAST(count(*) FILTER (WHERE source IS NULL) AS BIGINT) AS null_source
FROM loaded_delays
"""


def check_weekday(delays: DataFrame) -> DataFrame:
    """Per mode, rows whose recorded weekday (trimmed, any case) is not the date's weekday.

    Abbreviations count as mismatches; a NULL weekday never does.
    """
    mismatch = F.col("day").isNotNull() & (
        F.coalesce(F.lower(trim_text(F.col("day"))), F.lit("")) != F.lower(F.date_format("date", "EEEE"))
    )
    return delays.groupBy("source").agg(F.count_if(mismatch).cast("bigint").alias("mismatches"))


CHECK_WEEKDAY_SQL = """
SELECT source, CAST(count(*) FILTER (WHERE day IS NOT NULL
       AND lower(trim(day)) <> lower(dayname(date))) AS BIGINT) AS mismatches
FROM loaded_delays GROUP BY source
"""


def unmapped_codes(delays: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per mode, non-NULL codes with no exact (case-sensitive) entry in that mode's lookup.

    Codes are counted first, so the anti-join sees one row per (mode, code).
    """
    counts = delays.where(F.col("code").isNotNull()).groupBy("source", "code").agg(F.count(F.lit(1)).alias("n"))
    known = lookup.where(F.col("code").isNotNull()).select("source", "code").distinct()
    return counts.join(broadcast_if_small(known), ["source", "code"], "left_anti")


UNMAPPED_CODES_SQL = """
SELECT d.source, d.code, CAST(count(*) AS BIGINT) AS n FROM loaded_delays d
WHERE d.code IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM cause_codes c
  WHERE regexp_replace(c.folder, '^raw_', '') = d.source
    AND regexp_replace(c.code, '^\\s+|\\s+$', '', 'g') = d.code)
GROUP BY d.source, d.code
"""


def vehicle_completeness(delays: DataFrame) -> DataFrame:
    """Per mode and input file: rows and rows without a vehicle number (0 is present)."""
    return delays.groupBy("source", "raw_file").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("vehicle").isNull()).cast("bigint").alias("n_missing")
    )


VEHICLE_COMPLETENESS_SQL = """
SELECT source, raw_file, CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE vehicle IS NULL) AS BIGINT) AS n_missing
FROM loaded_delays GROUP BY source, raw_file
"""


def station_spelling_variants(delays: DataFrame) -> DataFrame:
    """Station texts that differ only in case or white space.

    Each distinct text is folded (lower-cased, outer white space removed, inner runs
    collapsed to one space; accents and abbreviations stay).  Rows are counted per
    exact text first, so the fold groups see one row per distinct spelling.
    """
    per_text = delays.where("station IS NOT NULL").groupBy("station").agg(F.count(F.lit(1)).alias("n"))
    folded = F.regexp_replace(F.lower(F.coalesce(trim_text(F.col("station")), F.lit(""))), r"(?U)[\s\x1c-\x1f]+", " ")
    return (
        per_text.withColumn("folded", folded)
        .groupBy("folded")
        .agg(
            F.sort_array(F.collect_list("station")).alias("variants"),
            F.count(F.lit(1)).alias("n_variants"),
            F.sum("n").cast("bigint").alias("n_rows"),
        )
        .where(F.col("n_variants") >= 2)
    )


# ---------------------------------------------------------------- distributions


def mode_comparison(delays: DataFrame) -> DataFrame:
    """Per mode: incidents, mean and sample deviation of delay and of gap."""
    return delays.groupBy("source").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(_double("min_delay")).alias("avg_delay"),
        F.stddev_samp(_double("min_delay")).alias("sd_delay"),
        F.avg(_double("min_gap")).alias("avg_gap"),
        F.stddev_samp(_double("min_gap")).alias("sd_gap"),
    )


MODE_COMPARISON_SQL = """
SELECT source, CAST(count(*) AS BIGINT) AS n,
       avg(CAST(min_delay AS DOUBLE)) AS avg_delay, stddev_samp(CAST(min_delay AS DOUBLE)) AS sd_delay,
       avg(CAST(min_gap AS DOUBLE)) AS avg_gap, stddev_samp(CAST(min_gap AS DOUBLE)) AS sd_gap
FROM loaded_delays GROUP BY source
"""


def _hour():
    return F.substring("time", 1, 2).try_cast("int")


def hourly_histogram(delays: DataFrame) -> DataFrame:
    """Incidents per mode and hour, and their ratio to the mode's mean hour (timed rows / 24)."""
    per_hour = (
        delays.where(F.col("time").isNotNull())
        .groupBy("source", _hour().alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    total = F.sum("n").over(Window.partitionBy("source"))
    return per_hour.select("source", "hour", "n", (F.col("n") / (total / 24.0)).alias("ratio"))


HOURLY_HISTOGRAM_SQL = """
SELECT source, hour, n, n / (sum(n) OVER (PARTITION BY source) / 24.0) AS ratio FROM (
  SELECT source, CAST(substr(time, 1, 2) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS n
  FROM loaded_delays WHERE time IS NOT NULL GROUP BY 1, 2)
"""


def rush_hour_stats(delays: DataFrame) -> DataFrame:
    """Delay level and spread for morning [07,09), evening [16,18) and off-peak, per mode."""
    t = F.col("time")
    period = (
        F.when((t >= "07:00:00") & (t < "09:00:00"), "morning")
        .when((t >= "16:00:00") & (t < "18:00:00"), "evening")
        .otherwise("off_peak")
    )
    return (
        delays.where(t.isNotNull())
        .groupBy("source", period.alias("period"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(_double("min_delay")).alias("avg_delay"),
            F.stddev_samp(_double("min_delay")).alias("sd_delay"),
        )
    )


RUSH_HOUR_STATS_SQL = """
SELECT source, period, CAST(count(*) AS BIGINT) AS n,
       avg(CAST(min_delay AS DOUBLE)) AS avg_delay, stddev_samp(CAST(min_delay AS DOUBLE)) AS sd_delay
FROM (SELECT *, CASE WHEN time >= '07:00:00' AND time < '09:00:00' THEN 'morning'
                     WHEN time >= '16:00:00' AND time < '18:00:00' THEN 'evening'
                     ELSE 'off_peak' END AS period
      FROM loaded_delays WHERE time IS NOT NULL)
GROUP BY source, period
"""


def station_hour_heatmap(delays: DataFrame) -> DataFrame:
    """Incidents per mode, exact station text and hour of day."""
    return (
        delays.where(F.col("time").isNotNull())
        .groupBy("source", "station", _hour().alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


STATION_HOUR_HEATMAP_SQL = """
SELECT source, station, CAST(substr(time, 1, 2) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS n
FROM loaded_delays WHERE time IS NOT NULL GROUP BY 1, 2, 3
"""


def cause_distribution(delays: DataFrame, all_label: str = "all") -> DataFrame:
    """Count, share and rank of each cause code per mode and over all modes.

    Rows are reduced to (mode, code) first; the all-modes rows are a roll-up of that
    small aggregate.  Share and rank windows run over one row per code.
    """
    per_mode = (
        delays.where(F.col("code").isNotNull())
        .groupBy("source", "code")
        .agg(F.count(F.lit(1)).alias("n"), F.min("description").alias("description"))
    )
    overall = per_mode.groupBy("code").agg(
        F.sum("n").alias("n"), F.min("description").alias("description")
    ).select(F.lit(all_label).alias("source"), "code", "n", "description")
    both = per_mode.unionByName(overall)
    w_total = Window.partitionBy("source")
    w_rank = Window.partitionBy("source").orderBy(F.desc("n"))
    return both.select(
        "source",
        "code",
        "description",
        F.col("n").cast("bigint").alias("n"),
        (F.col("n") / F.sum("n").over(w_total)).alias("share"),
        F.rank().over(w_rank).cast("int").alias("rank"),
    )


CAUSE_DISTRIBUTION_SQL = """
WITH m AS (
  SELECT source, code, count(*) AS n, min(description) AS description
  FROM loaded_delays WHERE code IS NOT NULL GROUP BY source, code
), b AS (
  SELECT source, code, n, description FROM m
  UNION ALL
  SELECT 'all', code, sum(n), min(description) FROM m GROUP BY code
)
SELECT source, code, description, CAST(n AS BIGINT) AS n,
       CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY source) AS share,
       CAST(rank() OVER (PARTITION BY source ORDER BY n DESC) AS INTEGER) AS rank
FROM b
"""


def cause_monthly_trend(delays: DataFrame) -> DataFrame:
    """Per month, mode and code: incidents and their share of the month's rows of that mode."""
    per = delays.groupBy(month_start(F.col("date")).alias("month"), "source", "code").agg(
        F.count(F.lit(1)).alias("n")
    )
    total = F.sum("n").over(Window.partitionBy("month", "source"))
    return per.select("month", "source", "code", "n", (F.col("n") / total).alias("share")).where(
        F.col("code").isNotNull()
    )


CAUSE_MONTHLY_TREND_SQL = """
SELECT month, source, code, n, share FROM (
  SELECT month, source, code, n, CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY month, source) AS share
  FROM (SELECT CAST(date_trunc('month', date) AS DATE) AS month, source, code, CAST(count(*) AS BIGINT) AS n
        FROM loaded_delays GROUP BY 1, 2, 3))
WHERE code IS NOT NULL
"""

WEATHER_WORDS = ("WEATHER", "SNOW", "STORM")


def weather_codes(lookup: DataFrame, words: Sequence[str] = WEATHER_WORDS) -> DataFrame:
    """Distinct lookup codes whose description mentions any of ``words`` (ignoring case)."""
    pattern = "(?i)" + "|".join(words)
    return lookup.where(F.col("description").rlike(pattern) & F.col("code").isNotNull()).select("code").distinct()


def weather_seasonality(delays: DataFrame, lookup: DataFrame, codes: Sequence[str] | None = None) -> DataFrame:
    """Per calendar month over all years and modes: incidents, weather incidents and share.

    Weather codes default to the lookup codes described with WEATHER, SNOW or STORM.
    """
    if codes is None:
        flagged = delays.join(
            broadcast_if_small(weather_codes(lookup).withColumn("_weather", F.lit(True))), "code", "left"
        )
        is_weather = F.coalesce(F.col("_weather"), F.lit(False))
    else:
        flagged = delays
        is_weather = F.col("code").isin(*codes)
    return (
        flagged.groupBy(F.month("date").alias("month_of_year"))
        .agg(F.count_if(is_weather).cast("bigint").alias("n_weather"), F.count(F.lit(1)).alias("n"))
        .select("month_of_year", "n_weather", "n", (F.col("n_weather") / F.col("n")).alias("share"))
    )


WEATHER_SEASONALITY_SQL = """
WITH w AS (
  SELECT DISTINCT regexp_replace(code, '^\\s+|\\s+$', '', 'g') AS code FROM cause_codes
  WHERE regexp_matches(description, '(?i)WEATHER|SNOW|STORM')
)
SELECT CAST(month(date) AS INTEGER) AS month_of_year,
       CAST(count(*) FILTER (WHERE code IN (SELECT code FROM w)) AS BIGINT) AS n_weather,
       CAST(count(*) AS BIGINT) AS n,
       count(*) FILTER (WHERE code IN (SELECT code FROM w)) / count(*) AS share
FROM loaded_delays GROUP BY 1
"""


def delay_quantiles(delays: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per mode: count of delay values and approximate p50, p90 and p99.

    ``percentile_approx`` returns observed values whose rank error is at most
    N / ``accuracy``; its sketches merge map-side, so no mode's values gather in one task.
    """
    q = F.percentile_approx(_double("min_delay"), [0.5, 0.9, 0.99], accuracy)
    return (
        delays.groupBy("source")
        .agg(F.count("min_delay").alias("n"), q.alias("q"))
        .select("source", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def station_cardinality(delays: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per mode and year: exact rows and a HyperLogLog++ estimate of distinct station texts."""
    return delays.groupBy("source", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.approx_count_distinct("station", rsd).cast("bigint").alias("approx_stations")
    )


__all__ = [name for name in dir() if not name.startswith("_") and name not in ("annotations",)]
