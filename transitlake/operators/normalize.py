"""Turn raw data lines into standard delay rows with built-in expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.functions.cleaning import (
    coerce_numeric,
    drop_null_tokens,
    normalize_bound,
    parse_date,
    parse_time,
    trimmed_texts,
)
from transitlake.operators.sizing import computed_once, spread_for_cpu
from transitlake.schema import STANDARD_COLUMNS, TARGETS


def picked_cells() -> list[Column]:
    """First step: each standard field's cell text, NULL tokens removed, then trimmed.

    Missing cells (short lines) and fields without a header column are NULL.  The ten
    cells are cleaned by one ``transform`` over an array, so the cleaning code is
    generated once rather than once per field; a single generated method per stage stays
    small enough for the JVM to compile it.
    """
    cells = F.array(*[F.try_element_at(F.col("cells"), F.col(f"pos_{t}")) for t in TARGETS])
    return [computed_once(trimmed_texts(F.transform(cells, lambda v: drop_null_tokens(v)))).alias("_picked")]


def picked_fields() -> list[Column]:
    """The cleaned cells of :func:`picked_cells` as ``_raw_<field>`` columns."""
    return [F.col("_picked")[i].alias(f"_raw_{t}") for i, t in enumerate(TARGETS)]


def _date(text: Column) -> Column:
    """:func:`parse_date` inside a ``transform``, which Spark does not fuse with its neighbours.

    Fused, the parsers of a line and the filter on its date make one method that is too long for
    the JVM to compile.
    """
    return F.transform(F.array(text), lambda v: parse_date(v))[0]


# Field-specific cleaning after NULL tokens are dropped and the text is trimmed; the
# text fields (day, station, line, code) are kept as trimmed.
FIELD_PARSERS = {
    "date": _date,
    "time": parse_time,
    "bound": normalize_bound,
    "min_delay": coerce_numeric,
    "min_gap": coerce_numeric,
    "vehicle": coerce_numeric,
}


def clean_field(field: str, text: Column) -> Column:
    """The standard value of ``field`` from its token-free, trimmed cell text."""
    parser = FIELD_PARSERS.get(field)
    return parser(text) if parser else text


def standard_fields() -> list[Column]:
    """Second step: the twelve standard columns from the ``_raw_*`` texts."""
    return [
        *[clean_field(t, F.col(f"_raw_{t}")).alias(t) for t in TARGETS],
        F.col("source").cast("string").alias("source"),
        F.col("raw_file").cast("string").alias("raw_file"),
    ]


def normalize_lines(
    lines: DataFrame, positioned_sheets: DataFrame, keep: tuple[str, ...] = ("row_id",), unlisted: bool = False
) -> DataFrame:
    """Clean every data line of ``lines`` (sheet_id, cells, ...) against its sheet's header.

    ``positioned_sheets`` carries sheet_id, source, raw_file and the ``pos_*`` columns of
    :func:`transitlake.operators.aliases.sheet_positions`.  It has one row per sheet, so it
    is the broadcast side; the data lines are shuffled only when their input is split more
    coarsely than the cluster has cores (see ``spread_for_cpu``).

    Lines of other sheets are left out or, with ``unlisted``, kept with all fields NULL.
    """
    joined = spread_for_cpu(lines, "row_id").join(positioned_sheets, "sheet_id", "left" if unlisted else "inner")
    return standard_rows(joined, keep)


def standard_rows(positioned_lines: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """The columns ``keep`` and the twelve standard columns of lines that carry their sheet's columns."""
    picked = positioned_lines.select(*keep, "source", "raw_file", *picked_cells())
    fields = picked.select(*keep, "source", "raw_file", *picked_fields())
    return fields.select(*keep, *standard_fields()).select(*keep, *STANDARD_COLUMNS)


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows without a date or a station (including unparseable dates and blank stations)."""
    return df.where(F.col("date").isNotNull() & F.col("station").isNotNull())
