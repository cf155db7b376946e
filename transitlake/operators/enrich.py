"""Attach cause descriptions from each mode's lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame

from transitlake.operators.sizing import broadcast_if_small


def enrich_descriptions(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join on (source, code), exact and case-sensitive.

    No match, a NULL code or a mode without lookup gives a NULL description.  A code
    listed twice in a lookup yields one row per listing.  The lookup is a few hundred
    rows per mode, so it is broadcast behind a size check and fact rows never shuffle.
    """
    side = lookup.select("source", "code", "description").where("code IS NOT NULL")
    return rows.join(broadcast_if_small(side), ["source", "code"], "left")
