"""Audits of the ingest's steps over the whole landed catalog.

Each audit shows what one cleaning or reshaping step does to the real lines: which raw
cell texts a parser accepts, rewrites or rejects, which cells are missing-value tokens,
which sheets lack a field, and how every workbook sheet feeds the batch.  They read the
same usable sheets and lines as the ingest, so their counts add up to it.

Cell audits group on (source, field, raw text) before anything else: the grouping is a
partial aggregate in every task, so a raw text that fills a third of a column (a busy
station, a common direction) costs one row per task in the shuffle, and the parsers run
once per distinct text afterwards instead of once per line.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.functions.cleaning import drop_null_tokens, trim_text
from transitlake.operators.aliases import resolve_aliases, sheet_positions
from transitlake.operators.normalize import clean_field, normalize_lines
from transitlake.operators.sizing import broadcast_if_small
from transitlake.schema import NULL_TOKENS, TARGETS
from transitlake.sources.catalog import ExtractCatalog, usable_sheets

TEXT_FIELDS = ("day", "station", "bound", "line", "code")
NUMERIC_FIELDS = ("min_delay", "min_gap", "vehicle")


def raw_cell_counts(catalog: ExtractCatalog, fields: Sequence[str] = TARGETS, include_documented: bool = True) -> DataFrame:
    """(source, field, raw_value, n): how often each raw cell text feeds each field.

    Only lines of discovered, readable files count, and only cells that exist (a short
    line or a field without a header column has no cell).  The raw text is exactly as
    landed: NULL tokens and outer white space included.
    """
    sheets = usable_sheets(catalog)
    positioned = sheet_positions(sheets.select("sheet_id", "header", "source"), include_documented).drop("header")
    # The usable sheets depend on a scan of every line (the unreadable-file check): pin them.
    side = broadcast_if_small(positioned, materialize=True)
    cells = F.array(
        *[F.struct(F.lit(f).alias("field"), F.try_element_at(F.col("cells"), F.col(f"pos_{f}")).alias("raw_value")) for f in fields]
    )
    return (
        catalog.rows.select("sheet_id", "cells")
        .join(side, "sheet_id")
        .select("source", F.inline(cells))
        .where(F.col("raw_value").isNotNull())
        .groupBy("source", "field", "raw_value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def cleaning_outcomes(
    catalog: ExtractCatalog,
    fields: Sequence[str],
    clean: Callable[[str, Column], Column] | None = None,
    keep: Callable[[Column, Column], Column] | None = None,
) -> DataFrame:
    """(source, field, raw_value, cleaned, n) for every distinct raw text of ``fields``.

    ``clean(field, raw)`` gives the cleaned value (default: the ingest's full cleaning of
    that field: NULL tokens, trimming, then the field's parser), shown as text, NULL when
    the value is dropped.  ``keep(raw, cleaned)`` selects which outcomes to list (default
    all).
    """
    clean = clean or (lambda f, raw: clean_field(f, trim_text(drop_null_tokens(raw))))
    counts = raw_cell_counts(catalog, fields)
    raw = F.col("raw_value")
    cleaned = F.lit(None).cast("string")
    for f in fields:
        cleaned = F.when(F.col("field") == f, clean(f, raw).cast("string")).otherwise(cleaned)
    out = counts.select("source", "field", "raw_value", cleaned.alias("cleaned"), F.col("n").cast("bigint"))
    return out.where(keep(F.col("raw_value"), F.col("cleaned"))) if keep else out


def null_token_cells(catalog: ExtractCatalog, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Cells that are exactly a missing-value token, per mode and field, with their count."""
    return cleaning_outcomes(catalog, TARGETS, keep=lambda raw, _: raw.isin(*tokens))


def trimmed_cells(catalog: ExtractCatalog) -> DataFrame:
    """Text cells that trimming changes (outer white space removed, or blank to NULL)."""
    return cleaning_outcomes(
        catalog,
        TEXT_FIELDS,
        clean=lambda _, raw: trim_text(drop_null_tokens(raw)),
        keep=lambda raw, cleaned: ~raw.isin(*NULL_TOKENS) & ~raw.eqNullSafe(cleaned),
    )


def date_outcomes(catalog: ExtractCatalog) -> DataFrame:
    """Every distinct raw date text with the date it parses to (NULL when rejected)."""
    return cleaning_outcomes(catalog, ("date",))


def time_outcomes(catalog: ExtractCatalog) -> DataFrame:
    """Every distinct raw time text with its ``HH:mm:ss`` value (NULL when rejected)."""
    return cleaning_outcomes(catalog, ("time",))


def bound_outcomes(catalog: ExtractCatalog) -> DataFrame:
    """Every distinct raw direction text with the N/E/S/W it maps to (NULL otherwise)."""
    return cleaning_outcomes(catalog, ("bound",))


def numeric_outcomes(catalog: ExtractCatalog, fields: Sequence[str] = NUMERIC_FIELDS) -> DataFrame:
    """Every distinct raw delay, gap and vehicle text with its decimal value (NULL when rejected)."""
    return cleaning_outcomes(catalog, fields)


def absent_fields(catalog: ExtractCatalog, include_documented: bool = True) -> DataFrame:
    """(raw_file, source, sheet_no, field, n_lines): standard fields a usable sheet has no column for.

    Those fields are added as NULL for every line of the sheet; ``n_lines`` says how many.
    """
    sheets = usable_sheets(catalog)
    missing = resolve_aliases(sheets.select("sheet_id", "header"), include_documented).where(F.col("position").isNull())
    lines = catalog.rows.groupBy("sheet_id").agg(F.count(F.lit(1)).alias("n_lines"))
    return (
        missing.join(sheets.select("sheet_id", "raw_file", "source", "sheet_no"), "sheet_id")
        .join(lines, "sheet_id", "left")
        .select(
            "raw_file",
            "source",
            "sheet_no",
            F.col("target").alias("field"),
            F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        )
    )


def merged_sheets(catalog: ExtractCatalog, include_documented: bool = True) -> DataFrame:
    """Every sheet of every readable workbook, as merged into the batch.

    One row per sheet: raw_file, source, sheet_no, sheet_name, n_columns (header cells),
    n_lines (data lines) and n_kept (lines with a date and a station after cleaning).
    Each sheet is read with its own header, so a sheet whose columns differ from the
    first still contributes; a sheet with no lines reports zeros.  One pass over the lines.
    """
    sheets = usable_sheets(catalog).where(F.lower(F.col("raw_file")).endswith(".xlsx"))
    positioned = sheet_positions(sheets.select("sheet_id", "header", "raw_file", "source"), include_documented)
    side = broadcast_if_small(positioned.drop("header"), materialize=True)
    lines = normalize_lines(catalog.rows, side, keep=("sheet_id",))
    per_sheet = lines.groupBy("sheet_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("date").isNotNull() & F.col("station").isNotNull()).alias("n_kept"),
    )
    names = catalog.sheets.select("sheet_id", "sheet_name")
    return (
        sheets.join(names, "sheet_id")
        .join(per_sheet, "sheet_id", "left")
        .select(
            "raw_file",
            "source",
            "sheet_no",
            "sheet_name",
            F.size("header").cast("int").alias("n_columns"),
            F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
            F.coalesce(F.col("n_kept"), F.lit(0)).cast("bigint").alias("n_kept"),
        )
    )
