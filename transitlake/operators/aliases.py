"""Header alias resolution: which header column of each sheet supplies each standard field."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.functions.cleaning import trim_text
from transitlake.operators.sizing import computed_once
from transitlake.schema import TARGETS, alias_table


def _with_positions(sheets: DataFrame, include_documented: bool) -> DataFrame:
    """``sheets`` with ``pos_<field>`` columns, found in each header by itself: nothing is joined or shuffled."""
    aliases = sorted(alias_table(include_documented), key=lambda entry: entry[2])
    backwards = F.reverse(F.transform("header", lambda name: F.lower(trim_text(name))))
    # The last column of every alias, counted from 1; one expression for all keeps the generated code small.
    found = F.transform(
        F.array(*[F.lit(alias) for _, alias, _ in aliases]),
        lambda alias: F.size("_names") + 1 - F.nullif(F.array_position("_names", alias), F.lit(0)),
    )
    positions = [
        F.coalesce(F.lit(None), *[F.get("_found", F.lit(i)) for i, (t, _, _) in enumerate(aliases) if t == target]).cast("int").alias(f"pos_{target}")
        for target in TARGETS
    ]
    named = sheets.select("*", computed_once(backwards).alias("_names"))
    return named.select(*sheets.columns, computed_once(found).alias("_found")).select(*sheets.columns, *positions)


def resolve_aliases(sheets: DataFrame, include_documented: bool = True) -> DataFrame:
    """One row per sheet and standard field: sheet_id, target, position, header_name.

    Header names are trimmed and compared ignoring case.  The earliest alias in the
    field's priority list wins; when several columns match that alias, the last column
    wins.  ``position`` is 1-based; both it and ``header_name`` are NULL when no column
    matches.  With ``include_documented=False`` only the original ingest's aliases apply.
    """
    found = _with_positions(sheets.select("sheet_id", "header"), include_documented)
    fields = F.array(*[F.struct(F.lit(t).alias("target"), F.col(f"pos_{t}").alias("position")) for t in TARGETS])
    return found.select("sheet_id", "header", F.inline(fields)).select(
        "sheet_id", "target", "position", F.get("header", F.col("position") - 1).alias("header_name")
    )


def sheet_positions(sheets: DataFrame, include_documented: bool = True) -> DataFrame:
    """``sheets`` plus one ``pos_<field>`` column per standard field (NULL when absent)."""
    return _with_positions(sheets, include_documented)
