"""What causes delays, in all modes, from the lookup's descriptions and what was noted in the raw files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.functions.cleaning import drop_null_tokens, single_spaced, trim_text
from transitlake.operators.aliases import sheet_positions
from transitlake.operators.enrich import enrich_descriptions
from transitlake.operators.normalize import drop_incomplete, normalize_lines
from transitlake.operators.ordering import pinned
from transitlake.operators.sizing import broadcast_if_small
from transitlake.schema import MAX_PLAUSIBLE_MINUTES
from transitlake.sources.catalog import ExtractCatalog, usable_sheets

INCIDENT_HEADER = "incident"


def _last_position(header: Column, name: str) -> Column:
    """1-based place of the last column called ``name`` (trimmed, ignoring case), NULL without one."""
    return F.array_max(F.transform(header, lambda h, k: F.when(F.lower(trim_text(h)) == name, k + 1)))


def incident_causes(catalog: ExtractCatalog, lookup: DataFrame) -> DataFrame:
    """Causes per source over the lines that the ingest keeps, each line once.

    A line's cause is its code's description, else the text in its ``Incident`` column, else the code
    itself; upper-cased and with single spaces, so that spellings of one cause count together.  Returns
    source, cause (NULL for lines without any), n, total_delay (plausible minutes, 0 if none) and share
    of the source's lines.

    Lines are counted by code and incident text first; only these groups are described and folded.
    """
    sheets = usable_sheets(catalog)
    positioned = sheet_positions(sheets.select("sheet_id", "header", "raw_file", "source"))
    positioned = positioned.withColumn("_at", _last_position(F.col("header"), INCIDENT_HEADER)).drop("header")
    lines = normalize_lines(catalog.rows, broadcast_if_small(positioned, materialize=True), keep=("cells", "_at"))
    incident = trim_text(drop_null_tokens(F.try_element_at("cells", F.col("_at"))))
    minutes = F.when(F.col("min_delay").between(0, MAX_PLAUSIBLE_MINUTES), F.col("min_delay"))
    noted = (
        drop_incomplete(lines)
        .groupBy("source", "code", incident.alias("incident"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(minutes).alias("total_delay"))
    )
    first = lookup.groupBy("source", "code").agg(F.min("description").alias("description"))
    cause = F.coalesce(*(single_spaced(F.upper(F.col(c))) for c in ("description", "incident", "code")))
    causes = pinned(
        enrich_descriptions(noted, first)
        .groupBy("source", cause.alias("cause"))
        .agg(F.sum("n").alias("n"), F.coalesce(F.sum("total_delay"), F.lit(0)).cast("decimal(38,4)").alias("total_delay"))
    )
    lines_of = causes.groupBy("source").agg(F.sum("n").alias("_all"))  # one row per mode
    return causes.join(F.broadcast(lines_of), "source").select("source", "cause", "n", "total_delay", (F.col("n") / F.col("_all")).alias("share"))
