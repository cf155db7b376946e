"""Why delays last: the minutes that each line, station, cause and hour adds to a delay.

The effects are those of a ridge regression on four text factors.  Stations are by far the most
numerous, and an incident has just one, so they can be eliminated from the normal equations station
by station, wherever their rows lie.  What is left are equations between lines, codes and hours: a
small dense system that is summed up on the cluster and solved exactly, without iterations.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.operators.ordering import pinned
from transitlake.schema import MAX_PLAUSIBLE_MINUTES

#: The factors of the small system.  ``base`` has one level, NULL, which every incident has.
FACTORS = ("base", "line", "code", "hour")
#: Most lines, codes and hours of one source: a system of 128 MB.
MOST_LEVELS = 4_000
CELLS_PER_PART = 200_000
_STATIONS_AT_ONCE = 500


def _with_levels(cells: DataFrame, levels: DataFrame, column: str) -> DataFrame:
    """``cells`` with ``column`` of each factor's level as ``<column>_<factor>``."""
    for factor in FACTORS:
        side = levels.where(F.col("factor") == factor)
        side = F.broadcast(side.select(F.col("source").alias("_source"), F.col("level").alias("_level"), F.col(column).alias(f"{column}_{factor}")))
        same = F.col("source").eqNullSafe(F.col("_source")) & F.col(factor).eqNullSafe(F.col("_level"))
        cells = cells.join(side, same).drop("_source", "_level")
    return cells


def _equations(sizes: dict[str | None, int], penalty: float) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """What some whole stations of a source add to its normal equations once their own effects are eliminated."""

    def of(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        size = sizes[key[0]]
        places = [cells[f"place_{factor}"].to_numpy() for factor in FACTORS]
        n, total = cells["n"].to_numpy(float), cells["total"].to_numpy()
        left = sum(np.bincount(a * size + b, n, size * size) for a in places for b in places).reshape(size, size)
        right = sum(np.bincount(a, total, size) for a in places)
        station = pd.factorize(cells["station"], use_na_sentinel=False)[0]
        for first in range(0, station.max() + 1, _STATIONS_AT_ONCE):
            own = (station >= first) & (station < first + _STATIONS_AT_ONCE)
            row = station[own] - first
            width = row.max() + 1
            counts = sum(np.bincount(row * size + a[own], n[own], width * size) for a in places).reshape(width, size)
            share = counts / (counts[:, :1] + penalty)  # the first place is the base, which all rows of a station have
            left -= share.T @ counts
            right -= share.T @ np.bincount(row, total[own], width)
        return pd.DataFrame({"source": key[0], "place": np.arange(size), "equation": list(np.column_stack([left, right]))})

    return of


def delay_drivers(delays: DataFrame, penalty: float = 10.0) -> DataFrame:
    """The minutes that each line, station, code and hour adds to a delay when the other three are the same.

    Per source, delays from 0 to 720 minutes are explained by a base and an effect of each factor.
    Base and effects minimise the squared errors plus ``penalty`` times the squared effects, which
    holds back what few rows speak for.  Texts compare exactly, and NULL is a level of its own.

    Returns source, factor, level, n (its rows) and effect, with one row per source for the base.
    Raises ``ValueError`` for a source with more than ``MOST_LEVELS`` lines, codes and hours.
    """
    spark = delays.sparkSession
    rows = delays.where(F.col("min_delay").between(0, MAX_PLAUSIBLE_MINUTES)).select(
        "source", "station", F.lit(None).cast("string").alias("base"), "line", "code", F.substring("time", 1, 2).alias("hour"),
        F.col("min_delay").cast("double").alias("minutes"),
    )
    cells = pinned(rows.groupBy("source", "station", *FACTORS).agg(F.count(F.lit(1)).alias("n"), F.sum("minutes").alias("total")))
    each = F.explode(F.array(*(F.struct(F.lit(f).alias("factor"), F.col(f).alias("level")) for f in FACTORS)))
    levels = pinned(cells.select("source", each.alias("of"), "n").groupBy("source", "of.factor", "of.level").agg(F.sum("n").alias("n")))
    sizes = {r["source"]: r["count"] for r in levels.groupBy("source").count().collect()}
    if max(sizes.values(), default=0) > MOST_LEVELS:
        raise ValueError(f"a source has more than {MOST_LEVELS} lines, codes and hours: {sizes}")

    known: dict[str | None, list] = {source: [] for source in sizes}
    for r in sorted(levels.collect(), key=lambda r: FACTORS.index(r["factor"])):
        known[r["source"]].append(r)
    placed = spark.createDataFrame(
        [(s, r["factor"], r["level"], k) for s, rs in known.items() for k, r in enumerate(rs)], "source string, factor string, level string, place long"
    )
    parts = cells.count() // CELLS_PER_PART + 1
    sums = (
        _with_levels(cells, placed, "place")
        .groupBy("source", F.pmod(F.xxhash64("station"), F.lit(parts)).alias("part"))
        .applyInPandas(_equations(sizes, penalty), "source string, place long, equation array<double>")
        .groupBy("source", "place")
        .agg(vector_to_array(Summarizer.sum(array_to_vector("equation"))).alias("equation"))
    )
    equations: dict[str | None, dict[int, list[float]]] = {source: {} for source in sizes}
    for r in sums.toLocalIterator():
        equations[r["source"]][r["place"]] = r["equation"]
    found = []
    for source, rs in known.items():
        system = np.array([equations[source][k] for k in range(len(rs))])
        held = np.diag([0.0 if r["factor"] == "base" else penalty for r in rs])
        effects = np.linalg.solve(system[:, :-1] + held, system[:, -1])
        found += [(source, r["factor"], r["level"], r["n"], float(e)) for r, e in zip(rs, effects, strict=True)]
    solved = spark.createDataFrame(found, "source string, factor string, level string, n long, effect double")

    explained = sum(F.col(f"effect_{factor}") for factor in FACTORS)
    stations = _with_levels(cells, solved, "effect").groupBy("source", F.lit("station").alias("factor"), F.col("station").alias("level"))
    left_over = F.sum(F.col("total") - F.col("n") * explained)
    return solved.unionByName(stations.agg(F.sum("n").alias("n"), (left_over / (F.sum("n") + penalty)).alias("effect")))
