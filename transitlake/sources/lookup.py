"""Cause-code lookups: per-mode (code, description) pairs for the description join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.functions.cleaning import drop_null_tokens, trim_text


def load_code_lookup(cause_codes: DataFrame) -> DataFrame:
    """entry_id, source, code, description from the lookup-file rows.

    ``folder`` names the mode (``raw_subway`` -> ``subway``).  Codes lose outer white
    space and keep their case; descriptions stay exactly as written (double-encoded
    punctuation and double spaces included).  Missing-value tokens become NULL first.
    A code listed twice keeps both rows.
    """
    return cause_codes.select(
        F.col("entry_id").cast("bigint").alias("entry_id"),
        F.regexp_replace(F.col("folder"), "^raw_", "").alias("source"),
        trim_text(drop_null_tokens(F.col("code"))).alias("code"),
        drop_null_tokens(F.col("description")).alias("description"),
    )
