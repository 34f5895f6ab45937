"""Jobs of ``(spark, tables_dir)`` auditing scanned reports and their outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strainline.functions.time import ntz_as_utc, seconds_between
from strainline.layout import DEFAULT_LAYOUT
from strainline.operators import audits, overlaps, store
from strainline.operators import manifest as mf
from strainline.operators import structure as st
from strainline.plans.extraction import parse_reports
from strainline.sinks.manifest_store import ManifestStore, new_run_id
from strainline.sources import folders as fl
from strainline.sources import reports as rp
from strainline.sources.tables import read_table
from strainline.workspace import new_run_dir


def parsed_reports(spark: SparkSession, tables_dir: str, scope: str = rp.BACKFILL) -> DataFrame:
    """Scanned reports, parsed and judged, with their folder."""
    listing = rp.read_listing(spark, tables_dir)
    folders = read_table(spark, tables_dir, "watch_folders")
    return parse_reports(rp.scan_reports(listing, folders, scope, keep_folder=True))


def manifest_of(parsed: DataFrame) -> DataFrame:
    """Backfill outcome per file (inferred timestamps), with folder, size and update time."""
    return parsed.select(
        *mf.manifest_columns(F.col("inferred_reason"), F.col("accepted_rows_inferred")),
        "folder_id",
        "size",
        "updated",
    )


def file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scanned file's backfill outcome, inserted rows and destination.

    The manifest is stored with each file's size and update time, which tell a
    later run whether a file is still the one recorded, and is read from there.
    """
    manifests, run = ManifestStore(new_run_dir(spark, "manifest")), new_run_id()
    manifests.write_files(run, manifest_of(parsed_reports(spark, tables_dir)))
    return manifests.files(spark, run).select(*mf.MANIFEST_COLUMNS)


def run_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files found, processed and failed, and rows inserted, for one backfill run."""
    return mf.totals(manifest_of(parsed_reports(spark, tables_dir)))


def daily_ingest_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill outcome per watch folder and upload day."""
    return mf.daily_totals(manifest_of(parsed_reports(spark, tables_dir)))


def failure_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected reports per folder, upload month and strict rejection reason."""
    return mf.failure_counts(parsed_reports(spark, tables_dir))


def destination_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Destinations shared by several scanned reports once subfolders are flattened."""
    return store.destination_collisions(manifest_of(parsed_reports(spark, tables_dir)))


def recover_failed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files in failed folders re-checked under both timestamp rules."""
    listing = rp.read_listing(spark, tables_dir)
    folders = read_table(spark, tables_dir, "watch_folders")
    df = fl.attach_folders(listing, folders).withColumn(
        "folder", fl.first_folder(F.col("name"), "failed_prefix")
    )
    df = df.filter(F.col("folder").isNotNull() & fl.is_csv_name(F.col("name"))).select(
        "bucket", F.col("name").alias("source_file"), "content"
    )
    return parse_reports(df).select(
        "bucket",
        F.col("source_file").alias("name"),
        "strict_reason",
        "inferred_reason",
        F.col("accepted_rows_inferred").alias("inferred_rows"),
    )


def _with_footer(spark: SparkSession, tables_dir: str) -> DataFrame:
    listing = rp.read_listing(spark, tables_dir)
    folders = read_table(spark, tables_dir, "watch_folders")
    df = rp.scan_reports(listing, folders, rp.BACKFILL, keep_folder=True)
    df = df.transform(st.decode).transform(st.lines).transform(st.skip_title).transform(st.cells)
    df = df.transform(st.footer)
    df = st.keep_where(df, ~F.col("malformed") & (F.col("sample_pos") > 0) & (F.col("footer_position") > 0))
    return df.transform(audits.with_footer_rows)


def footer_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each report's statistics footer as typed rows, one per label."""
    return st.explode_rows(_with_footer(spark, tables_dir), F.col("footer_block"), "label", "bucket", "source_file")


def verify_footer_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Footer Mean, SD, Min and Max compared with values recomputed from the accepted rows.

    Recomputed values come from the file's strict extraction rows, which
    exist only for reports in the arrival scope; other files compare with NULL.
    """
    df = st.keep_where(parsed_reports(spark, tables_dir), F.col("strict_reason").isNull())
    df = df.withColumn("footer_block", audits.footer_rows(df))
    in_stream = fl.stream_scope(F.col("source_file"), F.col("folder"))
    rows = F.filter("typed_rows", lambda t: t["sample"].isNotNull() & in_stream)
    df = df.withColumn("_stats", audits.computed_statistics(rows))
    footer = st.explode_rows(df, F.col("footer_block"), "label", "bucket", "source_file", "_stats")
    long = footer.unpivot(
        ["bucket", "source_file", "_stats", "label"], list(DEFAULT_LAYOUT.measurements), "measurement", "footer_value"
    )
    stat = F.col("_stats")[F.col("measurement")]
    computed = (
        F.when(F.col("label") == "mean", stat["mean"])
        .when(F.col("label") == "sd", stat["sd"])
        .when(F.col("label") == "min", stat["min"])
        .when(F.col("label") == "max", stat["max"])
    )
    return long.withColumn("computed_value", computed).select(
        "bucket",
        "source_file",
        "label",
        "measurement",
        "footer_value",
        "computed_value",
        audits.agrees(F.col("footer_value"), F.col("computed_value")).alias("agrees"),
    )


def _headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    listing = rp.read_listing(spark, tables_dir)
    folders = read_table(spark, tables_dir, "watch_folders")
    df = rp.scan_reports(listing, folders).transform(st.decode).transform(st.lines)
    df = df.transform(st.skip_title).transform(st.cells).select("bucket", "source_file", "header", "malformed")
    return st.keep_where(df, ~F.col("malformed"))


def header_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct header lines across reports, with what each lacks or adds."""
    counts = _headers(spark, tables_dir).groupBy("header").agg(F.count(F.lit(1)).alias("files"))
    c = audits.header_census_columns(F.col("header"))
    return counts.select("header", "files", c["missing"].alias("missing"), c["unknown"].alias("unknown"), c["standard"].alias("standard"))


def schema_drift_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports whose header differs from the standard layout, and how."""
    c = audits.header_census_columns(F.col("header"))
    return (
        st.keep_where(_headers(spark, tables_dir), ~c["standard"])
        .select(
            "bucket",
            "source_file",
            c["missing"].alias("missing"),
            c["unknown"].alias("unknown"),
            c["duplicated"].alias("duplicated"),
            c["reordered"].alias("reordered"),
        )
    )


def timestamp_mode_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose start time differs between the strict and the inferred rule."""
    accepted = F.col("strict_reason").isNull() & F.col("inferred_reason").isNull()
    df = parsed_reports(spark, tables_dir)
    rows = st.explode_rows(df, F.when(accepted, F.col("typed_rows")), "row_index", "bucket", "source_file")
    return rows.filter(F.col("sample").isNotNull() & ~F.col("ts.strict").eqNullSafe(F.col("ts.inferred"))).select(
        "bucket",
        "source_file",
        "row_index",
        F.col("ts.text").alias("raw_text"),
        F.col("ts.strict").alias("strict_ts"),
        F.col("ts.inferred").alias("inferred_ts"),
    )


def ambiguous_date_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports whose first timestamp reads as two different days by the two rules."""
    df = parsed_reports(spark, tables_dir).withColumn("first_value", audits.first_timestamp_cell())
    has_rows = ~F.col("malformed") & (F.col("sample_pos") > 0) & (F.col("footer_position") > 0) & (F.size("kept_rows") > 0)
    ambiguous, day_first, month_first = audits.ambiguous_first_date(F.col("first_value"))
    out = F.struct(
        "bucket", "source_file", "first_value", day_first.alias("day_first"), month_first.alias("month_first")
    )
    return st.explode_rows(df, F.when(has_rows & ambiguous, F.array(out)), "source_file")


def upload_to_test_delay(spark: SparkSession, tables_dir: str, late_hours: float = 48.0) -> DataFrame:
    """Hours from a report's last test to its upload, with late uploads flagged."""
    parsed = parsed_reports(spark, tables_dir, rp.STREAM)
    times = F.transform(F.filter("typed_rows", lambda t: t["sample"].isNotNull()), lambda t: t["ts"]["strict"])
    last = parsed.select("bucket", "source_file", "updated", "strict_reason", F.array_max(times).alias("last_test"))
    last = st.keep_where(last, F.col("strict_reason").isNull() & F.col("last_test").isNotNull())
    delay = seconds_between(F.col("updated"), ntz_as_utc(F.col("last_test"))) / 3600.0
    return last.select(
        "bucket", "source_file", "last_test", "updated", delay.alias("delay_hours")
    ).withColumn("late", F.col("delay_hours") > late_hours)


def duplicate_content_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scanned reports byte-identical to another scanned report."""
    listing = rp.read_listing(spark, tables_dir)
    folders = read_table(spark, tables_dir, "watch_folders")
    return store.duplicate_content_groups(rp.scan_reports(listing, folders))


def partly_equal_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted reports that hold mostly the same specimens as another one."""
    return overlaps.partly_equal(overlaps.row_sets(parsed_reports(spark, tables_dir)))


def footer_disagreement_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per accepted report: how many printed footer statistics disagree with its rows.

    Only comparisons where both the printed and the recomputed value exist
    are counted; a report whose footer was exported before its last rows
    (a stale footer) shows a high ``disagreeing`` share.
    """
    checks = verify_footer_statistics(spark, tables_dir).filter(
        F.col("footer_value").isNotNull() & F.col("computed_value").isNotNull()
    )
    return checks.groupBy("bucket", "source_file").agg(
        F.count(F.lit(1)).alias("compared"),
        F.count_if(~F.col("agrees")).alias("disagreeing"),
        (F.count_if(~F.col("agrees")) / F.count(F.lit(1))).alias("disagreeing_share"),
        F.max(F.abs(F.col("footer_value") - F.col("computed_value"))).alias("max_abs_difference"),
    )
