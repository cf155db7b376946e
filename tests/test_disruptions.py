"""Disruptions, knock-on delays and the forecast of incidents."""

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.test_reports_sql import duck, rows
from transitlake import jobs
from transitlake.plans import disruptions
from transitlake.plans.forecast import route_delay_probability

FIELDS = "source string, line string, station string, date date, time string, min_delay decimal(18,4)"


def incidents(spark, *items):
    # Made-up incidents of one subway line unless an item says otherwise.
    return spark.createDataFrame(
        [(source, line, station, dt.date.fromisoformat(day), time, None) for source, line, station, day, time in items], FIELDS
    )


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_reports_match_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    con = duck(folder)
    assert rows(jobs.disruption_episodes(spark, folder).collect()) == rows(con.execute(disruptions.DISRUPTION_EPISODES_SQL).fetchall())
    assert rows(jobs.knock_on_delays(spark, folder).collect()) == rows(con.execute(disruptions.KNOCK_ON_DELAYS_SQL).fetchall())
    assert rows(jobs.repeat_failures(spark, folder).collect()) == rows(con.execute(disruptions.REPEAT_FAILURES_SQL).fetchall())


def test_disruption_goes_on_over_midnight_and_ends_after_the_pause(spark):
    got = disruptions.disruption_episodes(
        incidents(
            spark,
            ("subway", "YU", "KING", "2024-01-31", "23:10:00"),
            ("subway", "YU", "king", "2024-02-01", "00:10:00"),
            ("subway", "YU", "KING", "2024-02-01", "01:10:00"),
            ("subway", "YU", "KING", "2024-02-01", "02:10:01"),
            ("subway", "YU", "KING", "2024-02-01", "24:00:00"),
            ("subway", None, "KING", "2024-02-01", "02:10:01"),
            ("bus", "YU", "KING", "2024-02-01", "02:10:01"),
        )
    )
    at = dt.datetime
    assert rows((r.source, r.started, r.ended, r.n, r.n_stations) for r in got.collect()) == [
        ("bus", at(2024, 2, 1, 2, 10, 1), at(2024, 2, 1, 2, 10, 1), 1, 1),
        ("subway", at(2024, 1, 31, 23, 10), at(2024, 2, 1, 1, 10), 3, 2),
        ("subway", at(2024, 2, 1, 2, 10, 1), at(2024, 2, 1, 2, 10, 1), 1, 1),
    ]


def test_busy_line_equals_a_plain_loop(spark):
    steps = [37 * k * k % 5000 for k in range(3000)]
    seconds = [sum(steps[: k + 1]) for k in range(len(steps))]
    base = dt.datetime(2024, 1, 1)
    moments = [base + dt.timedelta(seconds=s) for s in seconds]
    got = disruptions.disruption_episodes(
        incidents(spark, *(("bus", "7", "A", m.date().isoformat(), m.strftime("%H:%M:%S")) for m in moments))
    )
    want, last = defaultdict(int), None
    for m in moments:
        started = m if last is None or (m - last).total_seconds() > 3600 else started
        want[started] += 1
        last = m
    assert {r.started: r.n for r in got.collect()} == want


def log_loss(forecast):
    hit, miss = F.col("n_hit"), F.col("n_days") - F.col("n_hit")
    loss, hits, days = forecast.agg(-F.sum(hit * F.log("p") + miss * F.log(1 - F.col("p"))), F.sum("n_hit"), F.sum("n_days")).first()
    rate = hits / days
    return loss, -(hits * math.log(rate) + (days - hits) * math.log(1 - rate))


def test_forecast_beats_a_constant_one(spark, small_dir):
    loss, constant = log_loss(jobs.route_delay_probability(spark, small_dir))
    assert loss < 0.95 * constant


def test_forecast_learns_from_earlier_years_only(spark, small_dir):
    delays = jobs.delays(spark, small_dir)
    year = delays.agg(F.year(F.max("date"))).first()[0]
    last = delays.orderBy(F.desc("date")).where("line IS NOT NULL AND time IS NOT NULL").limit(1)
    less = delays.where(F.year("date") < year).unionByName(last)
    p = [{(r.source, r.line, r.weekday, r.hour): r.p for r in route_delay_probability(d).collect()} for d in (delays, less)]
    assert p[0].keys() == p[1].keys() and all(0 < v < 1 for v in p[0].values())
    assert all(math.isclose(v, p[1][k]) for k, v in p[0].items())
    assert route_delay_probability(delays.where(F.year("date") == year)).count() == 0
    assert route_delay_probability(delays.limit(0)).count() == 0


def test_days_and_hits_of_the_latest_year(spark):
    got = route_delay_probability(
        incidents(
            spark,
            ("bus", "7", "A", "2023-05-01", "08:00:00"),
            ("bus", "7", "A", "2024-01-01", "08:10:00"),
            ("bus", "7", "A", "2024-01-01", "08:20:00"),
            ("bus", "7", "A", "2024-01-09", "08:00:00"),
            ("bus", "8", "A", "2024-01-09", "08:00:00"),
        )
    )
    days = {(r.weekday, r.hour): (r.n_days, r.n_hit) for r in got.collect()}
    assert len(days) == 7 * 24 and {r.line for r in got.collect()} == {"7"}
    assert days[1, 8] == (2, 1) and days[2, 8] == (2, 1) and days[3, 8] == (1, 0) and days[1, 9] == (2, 0)
