"""How likely a route is to have an incident at a given weekday and hour."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.functions.dates import is_clock_time
from transitlake.operators.sizing import broadcast_if_small

HOURS = 7 * 24


def _weekdays(first: dt.date, last: dt.date) -> list[int]:
    """How often each weekday, Monday first, occurs between two days, both included."""
    weeks, rest = divmod((last - first).days + 1, 7)
    return [weeks + ((k - first.weekday()) % 7 < rest) for k in range(7)]


def route_delay_probability(delays: DataFrame, fade: float = 0.6, pooled_days: float = 200.0) -> DataFrame:
    """The chance of an incident per source, line, weekday (1 is Monday) and hour in the latest year.

    Only earlier years teach the forecast.  One cell of a route has few incidents, so its own rate
    is pooled with what the route's total and the habits of its mode make likely: the forecast is
    the share of days with an incident, as if ``pooled_days`` more days had passed at the likely
    rate.  A year counts ``fade`` times as much as the year after it, since traffic changes.

    Returns source, line, weekday, hour, p, and, to judge it by, n_days and n_hit: the days of that
    weekday in the latest year so far, and those with an incident of the line in that hour.
    Lines without earlier years have no rows, and neither have rows without a line or valid time.
    """
    spark = delays.sparkSession
    rows = delays.where(F.col("line").isNotNull() & is_clock_time(F.col("time")))
    span = rows.agg(F.min("date").alias("first"), F.max("date").alias("last")).first()
    first, last = span["first"] or dt.date(1970, 1, 1), span["last"] or dt.date(1970, 1, 1)
    new_year = dt.date(last.year, 1, 1)
    n_days = _weekdays(new_year, last)
    learned = [0.0] * 7
    for year in range(first.year, last.year):
        days = _weekdays(max(first, dt.date(year, 1, 1)), dt.date(year, 12, 31))
        learned = [a + fade ** (last.year - 1 - year) * b for a, b in zip(learned, days)]
    calendar = F.broadcast(
        spark.createDataFrame([(k, n_days[k], learned[k]) for k in range(7)], "day int, n_days long, learned double")
    )

    cell = F.weekday("date") * 24 + F.substring("time", 1, 2).cast("int")
    hits = rows.select("source", "line", "date", cell.alias("cell")).distinct()
    weight = F.pow(F.lit(fade), last.year - 1 - F.year("date"))
    seen = hits.groupBy("source", "line", "cell").agg(
        F.sum(F.when(F.col("date") < new_year, weight)).alias("past"), F.count_if(F.col("date") >= new_year).alias("n_hit")
    )
    lines = seen.groupBy("source", "line").agg(F.sum("past").alias("of_line")).where("of_line > 0")
    grid = lines.select("*", F.explode(F.sequence(F.lit(0), F.lit(HOURS - 1))).alias("cell"))

    # The share of each hour of the week in its mode's incidents; one more in each hour keeps all above 0.
    habits = seen.groupBy("source", "cell").agg(F.coalesce(F.sum("past"), F.lit(0.0)).alias("of_cell"))
    totals = habits.groupBy("source").agg((F.sum("of_cell") + HOURS).alias("of_source"))
    habits = habits.join(totals, "source").select("source", "cell", (F.col("of_cell") + 1).alias("of_cell"))
    totals = broadcast_if_small(totals)
    likely = F.col("of_line") * F.coalesce("of_cell", F.lit(1.0)) / F.col("of_source") / F.col("learned")
    past = F.coalesce("past", F.lit(0.0))
    return (
        grid.join(seen, ["source", "line", "cell"], "left")
        .join(broadcast_if_small(habits), ["source", "cell"], "left")
        .join(totals, "source")
        .join(calendar, F.floor(F.col("cell") / 24) == F.col("day"))
        .select(
            "source", "line", (F.col("day") + 1).alias("weekday"), (F.col("cell") % 24).alias("hour"),
            ((past + pooled_days * F.least(likely, F.lit(0.99))) / (F.col("learned") + pooled_days)).alias("p"),
            "n_days", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        )
    )
