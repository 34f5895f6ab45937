"""Report bytes to typed specimen rows, and each stage of that as a table.

``parse_reports`` keeps one row per file through every stage and the verdict;
``specimens`` then explodes only the accepted files' rows.  Nothing here
shuffles: the plan is scan -> broadcast folder match -> one projection chain
-> generate.

The stage functions below read the listing and folder tables of a tables
folder and return one stage's output, to inspect or test that stage on real
reports.  Files are narrowed with :func:`structure.keep_where`, never with a
filter over parse-derived columns.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strainline.layout import DEFAULT_LAYOUT, INFERRED, RESULT_COLUMNS, STRICT, ReportLayout
from strainline.operators import columns as cols
from strainline.operators import structure as st
from strainline.operators import validation as val
from strainline.sources import reports as rp
from strainline.sources.tables import read_table


def run_timestamp() -> Column:
    """One UTC instant for every row of a run, taken when the plan is built."""
    return F.lit(datetime.now(timezone.utc)).cast("timestamp")


def parse_reports(files: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Every structural stage, binding, typing and both verdicts, one row per file."""
    return (
        files.transform(st.structure, layout)
        .transform(cols.bind, layout)
        .transform(cols.typed, layout)
        .transform(val.verdicts, layout)
    )


def specimen_array(mode: str, layout: ReportLayout = DEFAULT_LAYOUT) -> Column:
    """The file's result rows under ``mode``: empty unless the file is accepted."""
    reason = F.col("strict_reason" if mode == STRICT else "inferred_reason")
    rows = F.transform(
        F.filter("typed_rows", lambda t: t["sample"].isNotNull()),
        lambda t: cols.specimen_struct(t, mode, layout),
    )
    # A rejected file yields NULL, which inline turns into no rows.
    return F.when(reason.isNull(), rows)


def specimens(
    parsed: DataFrame,
    mode: str = STRICT,
    processed_at: Column | None = None,
    layout: ReportLayout = DEFAULT_LAYOUT,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Accepted files' rows with a numeric sample, in results-table order."""
    stamp = run_timestamp() if processed_at is None else processed_at
    exploded = st.explode_rows(parsed, specimen_array(mode, layout), "sample", *extra, "source_file")
    return exploded.select(
        *extra,
        *[c.column for c in layout.columns],
        "source_file",
        stamp.alias("processed_at"),
    )


def load_reports(spark: SparkSession, tables_dir: str, scope: str = rp.BACKFILL) -> DataFrame:
    listing = rp.read_listing(spark, tables_dir)
    folders = read_table(spark, tables_dir, "watch_folders")
    return rp.scan_reports(listing, folders, scope)


def extract(
    spark: SparkSession, tables_dir: str, mode: str = STRICT, processed_at: Column | None = None
) -> DataFrame:
    """Specimen rows the way the arrival path (strict) or backfill (inferred) makes them."""
    scope = rp.STREAM if mode == STRICT else rp.BACKFILL
    parsed = parse_reports(load_reports(spark, tables_dir, scope))
    return specimens(parsed, mode, processed_at).select(*RESULT_COLUMNS)


# --- One query per stage, over the scanned reports -------------------------


def extract_specimens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of every in-scope report accepted under strict day-first timestamps."""
    return extract(spark, tables_dir, STRICT)


def extract_specimens_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows as a backfill makes them: backfill scope, per-file inferred timestamps."""
    return extract(spark, tables_dir, INFERRED)


def project_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted specimen rows in the results table's eighteen columns and order."""
    return extract(spark, tables_dir, STRICT).select(*RESULT_COLUMNS)


def scan_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every .csv object under a watch prefix, read whole."""
    return load_reports(spark, tables_dir).select(
        "folder_id", "bucket", "source_file", "size", "content"
    )


def decode_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_reports(spark, tables_dir).transform(st.decode).select(
        "bucket", "source_file", "text"
    )


def split_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = load_reports(spark, tables_dir).transform(st.decode).transform(st.lines)
    return df.select("bucket", "source_file", "lines", "n_lines")


def skip_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = load_reports(spark, tables_dir).transform(st.decode).transform(st.lines)
    return df.transform(st.skip_title).select("bucket", "source_file", "body")


def _cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = load_reports(spark, tables_dir).transform(st.decode).transform(st.lines)
    return df.transform(st.skip_title).transform(st.cells)


def read_text_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cells(spark, tables_dir).select(
        "bucket", "source_file", "header", F.col("raw_rows").alias("rows"), "malformed"
    )


def _footers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that can have a footer: not malformed and with a Sample header."""
    df = _cells(spark, tables_dir).transform(st.footer)
    return st.keep_where(df, ~F.col("malformed") & (F.col("sample_pos") > 0))


def flag_footer_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _footers(spark, tables_dir)
    flags = df.select(
        "bucket",
        "source_file",
        F.posexplode_outer("footer_flags").alias("pos", "is_footer"),
    ).filter(F.col("pos").isNotNull())
    return flags.select("bucket", "source_file", (F.col("pos") + 1).cast("int").alias("row_index"), "is_footer")


def cut_at_footer(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _footers(spark, tables_dir)
    return df.select(
        "bucket",
        "source_file",
        "footer_position",
        F.greatest(F.col("footer_position") - 1, F.lit(0)).cast("int").alias("kept_rows"),
    )


def _indexed_kept(df: DataFrame, drop_blank: bool) -> DataFrame:
    """Kept raw rows with their row_index, cells blanked; blank rows dropped if asked."""
    return st.explode_rows(df, st.kept_rows(drop_blank), "row_index", "bucket", "source_file")


def _with_footer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.keep_where(_footers(spark, tables_dir), F.col("footer_position") > 0)


def blank_whitespace_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _with_footer(spark, tables_dir)
    return _indexed_kept(df, drop_blank=False)


def drop_blank_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _with_footer(spark, tables_dir)
    return _indexed_kept(df, drop_blank=True)


def _bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files with a footer, their kept rows bound and typed."""
    df = _with_footer(spark, tables_dir)
    return df.transform(st.body_rows).transform(cols.bind).transform(cols.typed)


def bind_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _bodies(spark, tables_dir)
    return st.explode_rows(df, F.col("bound_rows"), "row_index", "bucket", "source_file")


def _typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.explode_rows(
        _bodies(spark, tables_dir), F.col("typed_rows"), "row_index", "bucket", "source_file", "missing_text"
    )


def parse_sample_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _typed(spark, tables_dir).select("bucket", "source_file", "row_index", "sample", "non_integer")


def coerce_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    numbers = [c.column for c in DEFAULT_LAYOUT.of_kind("number")]
    return _typed(spark, tables_dir).select("bucket", "source_file", "row_index", *numbers)


def parse_timestamp_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _typed(spark, tables_dir).select(
        "bucket",
        "source_file",
        "row_index",
        F.col("ts.strict").alias("timestamp_start"),
        F.col("ts.bad").alias("bad"),
    )


def parse_timestamp_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _typed(spark, tables_dir).select(
        "bucket", "source_file", "row_index", F.col("ts.inferred").alias("timestamp_start")
    )


def keep_text_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    text = [c.column for c in DEFAULT_LAYOUT.of_kind("text")]
    return _typed(spark, tables_dir).select(
        "bucket", "source_file", "row_index", *text, "missing_text"
    )


def add_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _typed(spark, tables_dir).select(
        "bucket", "source_file", "row_index", run_timestamp().alias("processed_at")
    )


def drop_null_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        _typed(spark, tables_dir)
        .filter(F.col("sample").isNotNull())
        .select("bucket", "source_file", "row_index", "sample")
    )


# --- Per-file checks -----------------------------------------------------------


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_reports(load_reports(spark, tables_dir))


def check_min_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = load_reports(spark, tables_dir).transform(st.decode).transform(st.lines)
    return df.select("bucket", "source_file", "n_lines", val.too_short().alias("fails"))


def check_sample_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = st.keep_where(_cells(spark, tables_dir), ~val.too_short() & ~F.col("malformed"))
    return df.select(
        "bucket", "source_file", (~F.array_contains("header", DEFAULT_LAYOUT.key_header)).alias("fails")
    )


def check_footer_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _footers(spark, tables_dir).select(
        "bucket", "source_file", val.footer_not_found().alias("fails")
    )


def check_has_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _with_footer(spark, tables_dir).transform(st.body_rows)
    return df.select("bucket", "source_file", val.no_data_rows().alias("fails"))


def check_has_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = st.keep_where(_bodies(spark, tables_dir), F.size("kept_rows") > 0)
    return df.select("bucket", "source_file", val.no_valid_samples().alias("fails"))


def file_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scanned file accepted or rejected as a whole under both timestamp modes."""
    return _parsed(spark, tables_dir).select(
        "bucket",
        "source_file",
        "strict_reason",
        "inferred_reason",
        "accepted_rows_strict",
        "accepted_rows_inferred",
    )
