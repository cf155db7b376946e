"""Schemas and fixed vocabularies shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Transit modes in export order: the unified export lists subway, then streetcar, then bus.
MODES = ("subway", "streetcar", "bus")

# The ten standard fields a raw header can supply, in standard column order.
TARGETS = ("date", "time", "day", "station", "line", "bound", "code", "min_delay", "min_gap", "vehicle")

# Header aliases per standard field, in priority order (compared trimmed and ignoring case).
# Each list is the ingest's own aliases; DOCUMENTED_ALIASES adds names the mapping rules
# promise but the original ingest never matched, at lowest priority.
CODE_ALIASES = {
    "date": ["Date"],
    "time": ["Time"],
    "day": ["Day"],
    "station": ["Station", "Stop", "Location"],
    "line": ["Line", "Route"],
    "bound": ["Bound", "Direction"],
    "code": ["Code"],
    "min_delay": ["Min Delay", "Mins Delay", "Delay"],
    "min_gap": ["Min Gap", "Mins Gap", "Gap"],
    "vehicle": ["Vehicle", "Run", "Car", "Train", "Bus"],
}
DOCUMENTED_ALIASES = {
    "date": ["Report Date"],
    "time": ["Delay Time"],
    "min_delay": ["Delay (min)"],
}


def alias_table(include_documented: bool = True) -> list[tuple[str, str, int]]:
    """(target, lower-cased alias, priority) rows; a lower priority number wins."""
    rows = []
    for target in TARGETS:
        names = list(CODE_ALIASES.get(target, []))
        if include_documented:
            names += DOCUMENTED_ALIASES.get(target, [])
        for prio, name in enumerate(names):
            rows.append((target, name.lower(), prio))
    return rows


# Cell texts that the raw readers treat as missing, compared exactly before any trimming.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Direction spellings accepted after trimming and lower-casing; each maps to its first letter.
BOUND_WORDS = ("north", "south", "east", "west", "n", "s", "e", "w")
VALID_BOUNDS = ("N", "E", "S", "W")

# Date layouts tried in order for each raw date text (month names ignore case, yy is 20yy).
DATE_FORMATS = ("yyyy-M-d", "yyyy/M/d", "M/d/yyyy", "d-MMM-yy", "d-MMM-yyyy")

# Plausible delay and gap range in minutes; values outside are reported, never clamped.
MAX_PLAUSIBLE_MINUTES = 720

# Keys of a candidate duplicate incident.
DUPLICATE_KEYS = ("date", "time", "station", "line", "source", "vehicle")

# Export sort: these keys first, then the remaining columns, all ascending with NULLs last.
EXPORT_SORT_KEYS = ("date", "source", "line", "station", "time")

MINUTES = T.DecimalType(18, 4)

# The processed batch: twelve standard columns plus the cause description.
BATCH_COLUMNS = (
    "date", "time", "day", "station", "line", "bound", "code",
    "min_delay", "min_gap", "vehicle", "source", "raw_file", "description",
)
STANDARD_COLUMNS = BATCH_COLUMNS[:-1]
REMAINING_SORT_COLUMNS = tuple(c for c in BATCH_COLUMNS if c not in EXPORT_SORT_KEYS)

BATCH_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("time", T.StringType()),
        T.StructField("day", T.StringType()),
        T.StructField("station", T.StringType()),
        T.StructField("line", T.StringType()),
        T.StructField("bound", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("min_delay", MINUTES),
        T.StructField("min_gap", MINUTES),
        T.StructField("vehicle", MINUTES),
        T.StructField("source", T.StringType()),
        T.StructField("raw_file", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)
FACT_SCHEMA = T.StructType([T.StructField("id", T.LongType())] + BATCH_SCHEMA.fields)
FACT_COLUMNS = tuple(f.name for f in FACT_SCHEMA.fields)

# The processed CSV as read back: every column text.

# Upper bound on rows for a side that may be broadcast to every task.
BROADCAST_ROW_LIMIT = 2_000_000
