"""Data-quality checks over a processed batch and its CSV exports.

Row checks share one aggregate (one scan, partial counts per task); duplicate detection
is one grouped count whose keys include date, time and vehicle, so even the hot station
spreads over many small groups.  Results are DataFrames, never printed text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlake.operators.normalize import normalize_lines
from transitlake.operators.aliases import resolve_aliases, sheet_positions
from transitlake.operators.sizing import broadcast_if_small
from transitlake.operators.ordering import pinned
from transitlake.schema import DUPLICATE_KEYS, MAX_PLAUSIBLE_MINUTES, MODES, STANDARD_COLUMNS, VALID_BOUNDS
from transitlake.sources.catalog import ExtractCatalog, discover_files, mode_of_path, skip_unreadable
from transitlake.sources.processed import read_processed_csv
from transitlake.session import path_exists

_WIDE = "decimal(38,10)"


def _out_of_range(c: str):
    x = F.col(c).try_cast(_WIDE)
    return (x < 0) | (x > MAX_PLAUSIBLE_MINUTES)


def check_ranges(batch: DataFrame, columns: Sequence[str] = ("min_delay", "min_gap")) -> DataFrame:
    """(column, out_of_range): values below 0 or above 720; 0 and 720 pass, NULL is not counted.

    Text columns are read as decimals first, so non-numeric text is not counted either.
    """
    wide = batch.agg(*[F.count_if(_out_of_range(c)).cast("bigint").alias(c) for c in columns])
    stacked = wide.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("v")) for c in columns])).alias("s"))
    return stacked.select(F.col("s.column").alias("column"), F.coalesce("s.v", F.lit(0)).cast("bigint").alias("out_of_range"))


def check_categories(batch: DataFrame) -> DataFrame:
    """One row: bound_invalid, non-NULL bound values other than exactly N, E, S or W."""
    b = F.col("bound")
    return batch.agg(F.coalesce(F.count_if(b.isNotNull() & ~b.isin(*VALID_BOUNDS)), F.lit(0)).cast("bigint").alias("bound_invalid"))


def duplicate_groups(batch: DataFrame, keys: Sequence[str] = DUPLICATE_KEYS) -> DataFrame:
    """Groups of more than one row sharing every key (NULL equals NULL): the keys and n."""
    present = [k for k in keys if k in batch.columns]
    return batch.groupBy(*present).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def duplicate_sample(groups: DataFrame, k: int = 5, keys: Sequence[str] = DUPLICATE_KEYS) -> DataFrame:
    """The first ``k`` duplicate groups in key order (NULLs last), each with n_groups, the total."""
    present = [c for c in keys if c in groups.columns]
    groups = pinned(groups)
    n_groups = groups.count()
    first = groups.orderBy(*[F.asc_nulls_last(c) for c in present]).limit(k)
    return first.withColumn("n_groups", F.lit(n_groups).cast("bigint"))


def cross_load_duplicates(loaded: DataFrame, batch: DataFrame, keys: Sequence[str] = DUPLICATE_KEYS) -> DataFrame:
    """Keys present both in the fact table and in a batch, with each side's row count.

    Each side is reduced to one row per key before the join, so the join sees distinct
    keys only and a hot station or date cannot blow it up.  NULL keys match NULL keys.
    """
    left = loaded.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_loaded")).alias("l")
    right = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_batch")).alias("r")
    cond = [F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys]
    return left.join(right, cond).select(*[F.col(f"l.{k}").alias(k) for k in keys], "n_loaded", "n_batch")


def ingest_audit(catalog: ExtractCatalog, include_documented: bool = True) -> DataFrame:
    """Per discovered file: skipped, rows_read, rows_kept (date and station present), rows_dropped.

    Lines are normalized against their sheet (broadcast side) and counted per file in one
    aggregate; skipped files report zeros.
    """
    found = discover_files(catalog.files)
    bad = skip_unreadable(catalog.files, catalog.sheets, catalog.rows).select("file_id", F.lit(True).alias("skipped"))
    sheets = catalog.sheets.join(found.select("file_id", "raw_file", "source"), "file_id")
    positioned = sheet_positions(sheets.select("sheet_id", "file_id", "header", "raw_file", "source"), include_documented)
    lines = normalize_lines(catalog.rows, broadcast_if_small(positioned.drop("header")), keep=("file_id",))
    per_file = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("read"),
        F.count_if(F.col("date").isNotNull() & F.col("station").isNotNull()).alias("kept"),
    )
    skipped = F.coalesce(F.col("skipped"), F.lit(False))
    read = F.when(skipped, 0).otherwise(F.coalesce(F.col("read"), F.lit(0))).cast("bigint")
    kept = F.when(skipped, 0).otherwise(F.coalesce(F.col("kept"), F.lit(0))).cast("bigint")
    return (
        found.join(bad, "file_id", "left")
        .join(per_file, "file_id", "left")
        .select("raw_file", "source", skipped.alias("skipped"), read.alias("rows_read"), kept.alias("rows_kept"), (read - kept).alias("rows_dropped"))
    )


def documented_alias_gains(catalog: ExtractCatalog) -> DataFrame:
    """Sheets whose field source changes when the documented aliases are accepted.

    One row per sheet and standard field where alias resolution with the documented
    aliases (``Report Date``, ``Delay Time``, ``Delay (min)``) picks a column that the
    ingest's own alias list does not: raw_file, source, sheet_id, target, header_name,
    position and ``n_lines``, the sheet's data lines that gain (or change) that field.
    The line counts are a partial aggregate of the line table joined to the few
    affected sheets.
    """
    sheets = catalog.sheets.join(
        catalog.files.select("file_id", F.col("path").alias("raw_file"), mode_of_path(F.col("path")).alias("source")),
        "file_id",
    ).select("sheet_id", "header", "raw_file", "source")
    with_doc = resolve_aliases(sheets, include_documented=True)
    own = resolve_aliases(sheets, include_documented=False).select(
        "sheet_id", "target", F.col("position").alias("own_position")
    )
    gains = (
        with_doc.join(own, ["sheet_id", "target"])
        .where(F.col("position").isNotNull() & ~F.col("position").eqNullSafe(F.col("own_position")))
        .join(sheets.select("sheet_id", "raw_file", "source"), "sheet_id")
    )
    lines = catalog.rows.groupBy("sheet_id").agg(F.count(F.lit(1)).alias("n_lines"))
    return gains.join(lines, "sheet_id", "left").select(
        "raw_file",
        "source",
        "sheet_id",
        "target",
        "header_name",
        F.col("position").cast("int").alias("position"),
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
    )


# ---------------------------------------------------------------- the export report

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("check", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("value", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


def _csv_columns(spark: SparkSession, path: str) -> list[str]:
    return spark.read.option("header", "true").option("inferSchema", "false").csv(path).columns


def check_outputs_present(spark: SparkSession, exports: dict[str, str]) -> DataFrame:
    """(dataset, status): OK for each export folder whose write finished, else MISSING."""
    rows = [(k, "OK" if path_exists(spark, f"{exports[k].rstrip('/')}/_SUCCESS") else "MISSING") for k in (*MODES, "all")]
    return spark.createDataFrame(rows, "dataset string, status string")


def check_required_columns(spark: SparkSession, path: str) -> DataFrame:
    """(column, present) for the twelve standard columns in the export's header (case-sensitive).

    ``description`` is not required and extra columns are allowed; a missing export has
    none of the columns.
    """
    header = _csv_columns(spark, path) if path_exists(spark, path) else []
    return spark.createDataFrame([(c, c in header) for c in STANDARD_COLUMNS], "column string, present boolean")


def reconcile_row_counts(spark: SparkSession, exports: dict[str, str]) -> DataFrame:
    """(dataset, n): data lines of each mode's export, their sum, and the unified export.

    The counts are one union of per-export aggregates, so an empty export reports 0; a
    missing export reports NULL, and so does the sum when any mode's export is missing.
    """
    parts = [
        read_processed_csv(spark, exports[k]).agg(F.count(F.lit(1)).cast("bigint").alias("n")).select(F.lit(k).alias("dataset"), "n")
        for k in (*MODES, "all")
        if path_exists(spark, exports[k])
    ]
    counts = {r["dataset"]: r["n"] for r in (reduce_union(parts).collect() if parts else [])}
    mode_counts = [counts.get(m) for m in MODES]
    total = sum(mode_counts) if all(v is not None for v in mode_counts) else None
    rows = [(m, counts.get(m)) for m in MODES] + [("sum", total), ("all", counts.get("all"))]
    return spark.createDataFrame(rows, "dataset string, n bigint")


def reduce_union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def validation_report(spark: SparkSession, exports: dict[str, str]) -> DataFrame:
    """Check the four processed exports; one (check, subject, value, passed) row per check.

    ``exports`` maps subway, streetcar, bus and all to export folders.  Files are read as
    text (nothing inferred).  The unified file's row checks are one aggregate; the
    duplicate count is one grouped count.  A missing file gives failed rows, not errors.
    """
    rows: list[tuple] = []
    present = {k: path_exists(spark, f"{p.rstrip('/')}/_SUCCESS") for k, p in exports.items()}
    for k in (*MODES, "all"):
        rows.append(("present", k, int(present.get(k, False)), present.get(k, False)))

    unified = read_processed_csv(spark, exports["all"]) if present.get("all") else None
    header = unified.columns if unified is not None else []
    if unified is not None:  # a column that the file lacks has no values
        unified = unified.select("*", *(F.lit(None).cast("string").alias(c) for c in STANDARD_COLUMNS if c not in header))
    for c in STANDARD_COLUMNS:
        ok = c in header
        rows.append(("column", c, int(ok), ok))

    counts = {}
    for k in (*MODES, "all"):
        counts[k] = read_processed_csv(spark, exports[k]).count() if present.get(k) else None
    for k in MODES:
        rows.append(("rows", k, counts[k], None if counts[k] is not None else False))
    parts = [counts[k] for k in MODES]
    total = sum(parts) if all(v is not None for v in parts) else None
    rows.append(("rows", "sum", total, total is not None and total == counts["all"]))
    rows.append(("rows", "all", counts["all"], None if counts["all"] is not None else False))

    if unified is not None:
        b = F.col("bound")
        agg = unified.agg(
            *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in ("date", "station", "source")],
            *[F.count_if(_out_of_range(c)).alias(f"range_{c}") for c in ("min_delay", "min_gap")],
            F.count_if(b.isNotNull() & ~b.isin(*VALID_BOUNDS)).alias("bad_bound"),
        ).first()
        n_dup = duplicate_groups(unified).count()
        vals = {k: int(agg[k] or 0) for k in agg.asDict()}
    else:
        vals, n_dup = {}, None
    for c in ("date", "station", "source"):
        v = vals.get(f"null_{c}")
        rows.append(("nulls", c, v, v == 0 if v is not None else False))
    for c in ("min_delay", "min_gap"):
        v = vals.get(f"range_{c}")
        rows.append(("out_of_range", c, v, v == 0 if v is not None else False))
    v = vals.get("bad_bound")
    rows.append(("bad_bound", "bound", v, v == 0 if v is not None else False))
    rows.append(("duplicates", "all", n_dup, None if n_dup is not None else False))
    return spark.createDataFrame(rows, REPORT_SCHEMA)
