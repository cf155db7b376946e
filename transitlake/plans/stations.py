"""Which station rare, misspelled or abbreviated station names mean.

Names are compared with frequent ones only where they can match at all.  If one name turns into
another by two edits, at least one third of the other stands in it unchanged, at most two places away;
so frequent names are listed by their thirds and looked up by pieces of the rare ones.  An abbreviation
keeps the number of words and each word's first character, which are its key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.functions.cleaning import single_spaced
from transitlake.operators.ordering import pinned


def _third(size: Column, k: int) -> tuple[Column, Column]:
    """Start (from 0) and length of part ``k`` of three of a name with ``size`` characters."""
    start = F.floor(size * k / 3).cast("int")
    return start, F.floor(size * (k + 1) / 3).cast("int") - start


def _pieces(name: Column, edits: int) -> Column:
    """Keys under which a name within ``edits`` (at most 2) of ``name`` may be listed."""
    keys = []
    for longer in range(-edits, edits + 1):  # characters that the other name has more
        size = F.length(name) + longer
        for k in range(3):
            start, length = _third(size, k)
            for moved in range(-edits, edits + 1):
                if abs(moved) + abs(longer + moved) > edits:
                    continue
                at = start + moved
                inside = (size >= 0) & (at >= 0) & (at + length <= F.length(name))
                keys.append(F.when(inside, F.xxhash64(size, F.lit(k), F.substring(name, at + 1, length))))
    return F.array_distinct(F.array_compact(F.array(*keys)))


def _thirds(name: Column) -> Column:
    size = F.length(name)
    parts = ((k, *_third(size, k)) for k in range(3))
    return F.array(*(F.xxhash64(size, F.lit(k), F.substring(name, start + 1, length)) for k, start, length in parts))


def _abbreviates(one: Column, other: Column) -> Column:
    """Whether the shorter word's characters stand in the longer one in the same order."""
    swap = F.length(one) > F.length(other)
    short, long = F.when(swap, other).otherwise(one), F.when(swap, one).otherwise(other)

    def step(at: Column, character: Column) -> Column:  # place of the last character found, -1 once one is missing
        return F.coalesce(F.nullif(F.call_function("locate", character, long, at + 1), F.lit(0)), F.lit(-1))

    return F.aggregate(F.split(short, ""), F.lit(0), step) >= 0


def station_corrections(delays: DataFrame, times: int = 20, edits: int = 2) -> DataFrame:
    """For each rare station name, the frequent one that it most likely stands for.

    Names are station texts without regard to case and white space.  A suggestion has at least
    ``times`` as many rows.  Its distance is 0 when word by word one name abbreviates the other
    (``king stn``, ``king station``), else the number of characters to insert, delete or replace, at
    most ``edits`` (1 or 2).  The smallest distance wins, then the most rows, then the first name in
    code point order.  Returns name, n, suggestion, n_suggestion and distance.
    """
    if edits not in (1, 2):
        raise ValueError("edits must be 1 or 2")
    folded = F.coalesce(single_spaced(F.lower("station")), F.lit(""))
    per_text = delays.where("station IS NOT NULL").groupBy("station").agg(F.count(F.lit(1)).alias("n"))
    names = pinned(per_text.groupBy(folded.alias("name")).agg(F.sum("n").alias("n")))
    frequent = names.where(F.col("n") >= times).select(F.col("name").alias("suggestion"), F.col("n").alias("n_suggestion"))
    more = F.col("n_suggestion") >= F.col("n") * times

    def initials(name: str) -> Column:
        return F.transform(F.split(name, " "), lambda w: F.left(w, F.lit(1)))

    words = F.arrays_zip(F.split("name", " ").alias("one"), F.split("suggestion", " ").alias("other"))
    short = names.where("name <> ''").withColumn("_key", initials("name")).join(frequent.withColumn("_key", initials("suggestion")), "_key")
    short = short.where(more & F.forall(words, lambda w: _abbreviates(w["one"], w["other"]))).withColumn("distance", F.lit(0))

    distance = F.levenshtein("name", "suggestion", edits)
    near = names.withColumn("_key", F.explode(_pieces(F.col("name"), edits)))
    near = near.join(frequent.withColumn("_key", F.explode(_thirds(F.col("suggestion")))), "_key")
    near = near.where(more & (distance >= 0)).withColumn("distance", distance)

    best = F.min(F.struct("distance", (-F.col("n_suggestion")).alias("fewer"), "suggestion")).alias("best")
    found = short.drop("_key").unionByName(near.drop("_key")).groupBy("name", "n").agg(best)
    return found.select("name", "n", "best.suggestion", (-F.col("best.fewer")).alias("n_suggestion"), "best.distance")
