"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from transitlake.session import fresh_path

#: Most rows of a key list that is sent to every executor (8-byte keys: some 20 MB).
KEYS_TO_BROADCAST = 1_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet below the shared folder and return the table read back.

    Later steps then read the same rows however often they run, and a lost executor costs
    a reread, not the steps that made the table.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep_matching(df: DataFrame, keys: DataFrame, column: str, inside: bool = True) -> DataFrame:
    """The rows of ``df`` whose ``column`` is in ``keys``, a table of that one column; or is not.

    A short key list (its rows are counted first) goes to the executors, so wide rows that
    are not wanted are never shuffled; a longer one is joined by a shuffle.
    """
    if keys.limit(KEYS_TO_BROADCAST + 1).count() <= KEYS_TO_BROADCAST:
        keys = keys.hint("broadcast")
    return df.join(keys, df[column].eqNullSafe(keys[column]), "left_semi" if inside else "left_anti")
