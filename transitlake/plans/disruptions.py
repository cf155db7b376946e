"""What incidents have to do with each other: disruptions on a route, knock-on delays between modes, repeated failures.

The reports look at neighbours in time.  A busy line or station may hold a large share of all
incidents, so none of them is sorted as one group: rows are first reduced to distinct moments, then
compared within a day, and only the few stretches that a day leaves are compared across days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions.dates import is_clock_time, wall_clock, wall_seconds
from transitlake.operators.sizing import broadcast_if_small

DAY = 86400


def _stretch_start(at: Column, since: Column, window: Window, pause: int) -> Column:
    """For each row of ``window``: where the stretch that it belongs to began.

    A stretch goes on while ``at`` comes at most ``pause`` seconds after the ``since`` of the row before.
    """
    before = F.lag(since).over(window)
    begins = F.when(before.isNull() | (at - before > pause), at)
    return F.last(begins, ignorenulls=True).over(window.rowsBetween(Window.unboundedPreceding, 0))


def disruption_episodes(delays: DataFrame, pause_minutes: int = 60) -> DataFrame:
    """Disruptions: incidents of one source and line that follow each other closely.

    Each incident extends the disruption when it comes at most ``pause_minutes`` after the one
    before; midnight does not end it.  Rows without a line or a valid time take no part.  Returns
    source, line, started, ended (wall clock), n (rows), n_stations and max_delay.

    A day of a line leaves at most 24 stretches more than an hour apart, so joining the stretches of
    all days stays small however busy the line is.
    """
    pause = pause_minutes * 60
    rows = delays.where(F.col("line").isNotNull() & is_clock_time(F.col("time")))
    moments = rows.groupBy("source", "line", wall_seconds(F.col("date"), F.col("time")).alias("at"), "station").agg(
        F.count(F.lit(1)).alias("n"), F.max("min_delay").alias("max_delay")
    )
    in_day = Window.partitionBy("source", "line", F.floor(F.col("at") / DAY)).orderBy("at")
    stretches = (
        moments.withColumn("stretch", _stretch_start(F.col("at"), F.col("at"), in_day, pause))
        .groupBy("source", "line", "stretch", "station")
        .agg(F.max("at").alias("last"), F.sum("n").alias("n"), F.max("max_delay").alias("max_delay"))
    )
    over_days = Window.partitionBy("source", "line").orderBy("stretch")
    started = (
        stretches.groupBy("source", "line", "stretch")
        .agg(F.max("last").alias("last"))
        .withColumn("started", _stretch_start(F.col("stretch"), F.col("last"), over_days, pause))
        .drop("last")
    )
    totals = [F.max("last").alias("last"), F.sum("n").alias("n"), F.max("max_delay").alias("max_delay")]
    by_station = stretches.join(started, ["source", "line", "stretch"]).groupBy("source", "line", "started", "station").agg(*totals)
    return (
        by_station.groupBy("source", "line", "started")
        .agg(*totals, F.count(F.lit(1)).alias("n_stations"))
        .select(
            "source", "line", wall_clock(F.col("started")).alias("started"), wall_clock(F.col("last")).alias("ended"),
            "n", "n_stations", "max_delay",
        )
    )


DISRUPTION_EPISODES_SQL = """
WITH moments AS (
    SELECT source, line, station, min_delay, date + CAST(time AS TIME) AS moment
    FROM loaded_delays
    WHERE line IS NOT NULL AND regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
), marked AS (
    SELECT *, CASE WHEN moment <= lag(moment) OVER w + INTERVAL 60 MINUTE THEN 0 ELSE 1 END AS begins
    FROM moments WINDOW w AS (PARTITION BY source, line ORDER BY moment)
), numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY source, line ORDER BY moment ROWS UNBOUNDED PRECEDING) AS episode FROM marked
)
SELECT source, line, min(moment) AS started, max(moment) AS ended, CAST(count(*) AS BIGINT) AS n,
       CAST(count(DISTINCT station) AS BIGINT) AS n_stations, max(min_delay) AS max_delay
FROM numbered GROUP BY source, line, episode
"""


def knock_on_delays(delays: DataFrame, within_minutes: int = 60) -> DataFrame:
    """How often incidents of one mode are followed by another mode's at the same station.

    For each station and ordered pair of different sources there: n, the distinct moments of
    ``source``; n_followed, those with an incident of ``other`` later than the moment but at most
    ``within_minutes`` later; n_usual, the same for the moments a week earlier.  Rows without a
    valid time take no part.

    Moments are grouped by station and slots of ``within_minutes``, so a moment needs to look only
    into its own slot and the next, and a slot holds no more moments than it has seconds.
    """
    within = within_minutes * 60
    at = wall_seconds(F.col("date"), F.col("time")).alias("at")
    moments = delays.where(is_clock_time(F.col("time"))).select("station", "source", at).distinct()
    counts = moments.groupBy("station", "source").agg(F.count(F.lit(1)).alias("n"))
    pairs = counts.join(counts.select("station", F.col("source").alias("other")), "station").where("source <> other")

    slot = F.floor(F.col("at") / within)
    slots = moments.groupBy("station", F.col("source").alias("other"), slot.alias("slot")).agg(F.collect_list("at").alias("others"))
    asked = moments.select("station", "source", "at", F.explode(F.array(F.lit(0), F.lit(-7 * DAY))).alias("shift"))
    asked = asked.withColumn("at", F.col("at") + F.col("shift"))
    asked = asked.select("*", F.explode(F.array(slot, slot + 1)).alias("slot"))
    follows = F.exists("others", lambda t: (t > F.col("at")) & (t <= F.col("at") + within))
    hits = (
        asked.join(slots, ["station", "slot"])
        .where((F.col("source") != F.col("other")) & follows)
        .select("station", "source", "other", "at", "shift")
        .distinct()
        .groupBy("station", "source", "other")
        .agg(F.count_if(F.col("shift") == 0).alias("n_followed"), F.count_if(F.col("shift") != 0).alias("n_usual"))
    )
    return pairs.join(hits, ["station", "source", "other"], "left").select(
        "station", "source", "other", "n", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_followed", "n_usual"))
    )


KNOCK_ON_DELAYS_SQL = """
WITH moments AS (
    SELECT DISTINCT station, source, date + CAST(time AS TIME) AS moment
    FROM loaded_delays WHERE regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
), pairs AS (
    SELECT a.station, a.source, b.source AS other
    FROM (SELECT DISTINCT station, source FROM moments) a JOIN (SELECT DISTINCT station, source FROM moments) b
      ON a.station = b.station AND a.source <> b.source
)
SELECT p.station, p.source, p.other, CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM moments o WHERE o.station = p.station AND o.source = p.other
              AND o.moment > m.moment AND o.moment <= m.moment + INTERVAL 60 MINUTE)) AS BIGINT) AS n_followed,
       CAST(count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM moments o WHERE o.station = p.station AND o.source = p.other
              AND o.moment > m.moment - INTERVAL 7 DAY AND o.moment <= m.moment - INTERVAL 7 DAY + INTERVAL 60 MINUTE)) AS BIGINT) AS n_usual
FROM pairs p JOIN moments m ON m.station = p.station AND m.source = p.source
GROUP BY p.station, p.source, p.other
"""


def repeat_failures(delays: DataFrame, within_days: int = 30) -> DataFrame:
    """How often a cause comes back on the same vehicle within ``within_days``, per source and code.

    A case is a source, vehicle, code and date; rows without a code, or with a vehicle that is NULL
    or 0, are none.  Returns n (cases), n_returned, and p_return: the chance of a return, allowing
    for cases near the end of the data, which were watched for less time (the Kaplan-Meier method).
    """
    latest = delays.groupBy("source").agg(F.max("date").alias("latest"))
    cases = delays.where("code IS NOT NULL AND vehicle <> 0").select("source", "vehicle", "code", "date").distinct()
    later = F.lead("date").over(Window.partitionBy("source", "vehicle", "code").orderBy("date"))
    cases = cases.withColumn("later", later).join(broadcast_if_small(latest), "source")
    days = F.least(F.date_diff(F.coalesce("later", "latest"), F.col("date")), F.lit(within_days + 1))
    returned = F.col("later").isNotNull() & (days <= within_days)
    counts = cases.groupBy("source", "code", days.alias("days")).agg(F.count(F.lit(1)).alias("n"), F.count_if(returned).alias("back"))
    # At most within_days + 2 rows for each source and code.
    watched = F.sum("n").over(Window.partitionBy("source", "code").orderBy(F.desc("days")))
    stays = F.when(F.col("days").between(1, within_days), 1 - F.col("back") / F.col("watched"))
    return (
        counts.withColumn("watched", watched)
        .groupBy("source", "code")
        .agg(F.sum("n").alias("n"), F.sum("back").alias("n_returned"), (1 - F.coalesce(F.product(stays), F.lit(1.0))).alias("p_return"))
    )


REPEAT_FAILURES_SQL = """
WITH cases AS (
    SELECT DISTINCT source, vehicle, code, date FROM loaded_delays WHERE code IS NOT NULL AND vehicle <> 0
), followed AS (
    SELECT c.*, lead(c.date) OVER (PARTITION BY c.source, vehicle, code ORDER BY c.date) AS later, latest
    FROM cases c JOIN (SELECT source, max(date) AS latest FROM loaded_delays GROUP BY source) USING (source)
), timed AS (
    SELECT source, code, coalesce(later, latest) - date AS days, later IS NOT NULL AS back FROM followed
), chances AS (
    SELECT t.source, t.code, d, count(*) FILTER (WHERE back AND days = d) AS r, count(*) AS w
    FROM timed t JOIN range(1, 31) AS steps(d) ON days >= d GROUP BY ALL
)
SELECT source, code, CAST(count(*) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE back AND days <= 30) AS BIGINT) AS n_returned,
       1 - coalesce((SELECT product(1 - r / w) FROM chances c WHERE c.source = t.source AND c.code = t.code), 1) AS p_return
FROM timed t GROUP BY source, code
"""
