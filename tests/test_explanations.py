"""Causes of delays, what makes them last, and which station a rare name means."""

import math
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from transitlake import jobs
from transitlake.plans.causes import incident_causes
from transitlake.plans.drivers import delay_drivers
from transitlake.plans.stations import station_corrections
from transitlake.sources.catalog import ExtractCatalog

TIMES = 20


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def abbreviates(a, b):
    short, long = sorted((a, b), key=len)
    rest = iter(long)
    return a[:1] == b[:1] != "" and all(c in rest for c in short)


def plain_corrections(counts):
    found = {}
    for name, n in counts.items():
        for other, m in counts.items():
            if other == name or m < TIMES * n:
                continue
            a, b = name.split(" "), other.split(" ")
            if len(a) == len(b) and all(abbreviates(x, y) for x, y in zip(a, b)):
                distance = 0
            elif abs(len(name) - len(other)) > 2 or (distance := edits(name, other)) > 2:
                continue
            found[name] = min(found.get(name, (3,)), (distance, -m, other))
    return {name: (counts[name], other, -m, distance) for name, (distance, m, other) in found.items()}


def corrections(delays):
    return {r["name"]: (r["n"], r["suggestion"], r["n_suggestion"], r["distance"]) for r in station_corrections(delays, TIMES).collect()}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_corrections_equal_a_plain_search(spark, request, folder):
    delays = jobs.delays(spark, request.getfixturevalue(folder))
    counts = Counter(" ".join(r["station"].lower().split()) for r in delays.select("station").collect() if r["station"] is not None)
    want = plain_corrections(counts)
    assert want and corrections(delays) == want


def test_corrections_of_short_long_and_accented_names(spark):
    # Made-up names: the frequent ones first, then changed copies of them.
    long = "platform " * 60 + "end"
    often = {"king station": 60, "é": 40, "abcd": 41, long: 40, "queen  Street": 45}
    once = ["king stn", "kg st", "kin station", "xing statiom", "king stations now", "", "e", "abc", "bcde", "xabcd", long[2:], long[:250] + "x" + long[251:], "QUEEN STRET", "stn king"]
    names = [name for name, n in often.items() for _ in range(n)] + once
    delays = spark.createDataFrame([(n,) for n in names], "station string")
    want = plain_corrections(Counter(" ".join(n.lower().split()) for n in names))
    assert corrections(delays) == want
    assert want["kg st"] == (1, "king station", 60, 0) and want["xing statiom"][3] == 2 and "stn king" not in want


def plain_effects(rows, penalty=10.0):
    """Ridge regression on one column per level, the base left free."""
    levels = sorted({(f, r[f]) for r in rows for f in ("line", "station", "code", "hour")}, key=str)
    place = {level: k + 1 for k, level in enumerate(levels)}
    table = np.zeros((len(rows), len(levels) + 1))
    table[:, 0] = 1
    for k, r in enumerate(rows):
        table[k, [place[f, r[f]] for f in ("line", "station", "code", "hour")]] = 1
    held = np.diag([0.0] + [penalty] * len(levels))
    effects = np.linalg.solve(table.T @ table + held, table.T @ np.array([float(r["min_delay"]) for r in rows]))
    return {("base", None): effects[0]} | {level: effects[k] for level, k in place.items()}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_drivers_equal_a_plain_regression(spark, request, folder):
    delays = jobs.delays(spark, request.getfixturevalue(folder))
    by_source = defaultdict(list)
    for r in delays.where("min_delay BETWEEN 0 AND 720").withColumn("hour", F.substring("time", 1, 2)).collect():
        by_source[r["source"]].append(r)
    got = defaultdict(dict)
    for r in delay_drivers(delays).collect():
        got[r["source"]][r["factor"], r["level"]] = r
    assert got.keys() == by_source.keys()
    for source, rows in by_source.items():
        want = plain_effects(rows)
        assert got[source].keys() == want.keys()
        assert all(math.isclose(got[source][level]["effect"], effect, abs_tol=1e-6) for level, effect in want.items())
        for factor in ("base", "line", "station", "code", "hour"):
            own = [r for (f, _), r in got[source].items() if f == factor]
            assert sum(r["n"] for r in own) == len(rows)
            assert factor == "base" or abs(sum(r["effect"] for r in own)) < 1e-6


def test_drivers_of_an_empty_table(spark, small_dir):
    assert delay_drivers(jobs.delays(spark, small_dir).limit(0)).count() == 0


def test_causes_come_from_the_first_source_that_has_one(spark, catalog, lookup):
    # Made-up lines of one more bus file with an incident column, which the last of two such headers names.
    file = [(50, "raw_bus/incidents.csv", None)]
    sheet = [(501, 50, 1, None, ["Date", "Station", "Incident", " INCIDENT", "Code", "Min Delay"])]
    cells = [
        ["2024-08-01", "A", "no", " late  bus ", "X", "5"],
        ["2024-08-01", "A", "no", "Late bus", "", "-1"],
        ["2024-08-01", "A", "no", "N/A", "x9", "721"],
        ["2024-08-01", "A", "no", "", "", "2.5"],
        ["soon", "A", "no", "Late bus", "", "5"],
    ]
    more = ExtractCatalog(
        catalog.files.unionByName(spark.createDataFrame(file, catalog.files.schema)),
        catalog.sheets.unionByName(spark.createDataFrame(sheet, catalog.sheets.schema)),
        catalog.rows.unionByName(spark.createDataFrame([(900 + k, 501, k, c) for k, c in enumerate(cells)], catalog.rows.schema)),
    )
    got = {(r["source"], r["cause"]): (r["n"], r["total_delay"], round(r["share"], 6)) for r in incident_causes(more, lookup).collect()}
    assert got == {
        ("subway", "MISCELLANEOUS SPEED CONTROL"): (1, Decimal(5), 0.333333),
        ("subway", "MUSC"): (1, Decimal(0), 0.333333),
        ("subway", None): (1, Decimal("2.5"), 0.333333),
        ("streetcar", None): (1, Decimal(15), 1.0),
        ("bus", "LATE BUS"): (2, Decimal(5), 0.4),
        ("bus", "X9"): (1, Decimal(0), 0.2),
        ("bus", None): (2, Decimal("14.5"), 0.4),
    }


def test_every_ingested_line_has_one_cause(spark, small_dir):
    n = {r["source"]: r["n"] for r in jobs.incident_causes(spark, small_dir).groupBy("source").agg(F.sum("n").alias("n")).collect()}
    kept = {m: jobs.batch(spark, small_dir).where(F.col("source") == m) for m in n}
    assert n["bus"] == kept["bus"].count() and n["subway"] <= kept["subway"].count() and set(n) == {"bus", "subway", "streetcar"}
