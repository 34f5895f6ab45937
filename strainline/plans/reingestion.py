"""Jobs of ``(spark, tables_dir)`` that read reports again: rebuilding a lost table, previewing a merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strainline.layout import INFERRED, RESULT_COLUMNS, STRICT
from strainline.operators import results, store
from strainline.plans.extraction import extract_specimens, parse_reports, run_timestamp, specimen_array
from strainline.sinks import storage
from strainline.sinks.results_table import ResultsTable
from strainline.sources import folders as fl
from strainline.sources import reports as rp
from strainline.sources.tables import read_table
from strainline.workspace import new_run_dir, staged

#: Result columns that hold what the instrument measured, without a row's lineage.
SPECIMEN_COLUMNS = [c for c in RESULT_COLUMNS if c not in ("source_file", "processed_at")]


def archived_reports(listing: DataFrame, folders: DataFrame) -> DataFrame:
    """Reports in a processed folder, with the ``watch_prefix`` they came from.

    Where several processed folders hold a name, the smallest ``folder_id`` counts.
    """
    name = F.col("name")
    around = F.filter("_folders", lambda f: name.startswith(f["processed_prefix"]))
    first = F.array_min(F.transform(around, lambda f: F.struct(f["folder_id"], f["watch_prefix"].alias("watch_prefix"))))
    archived = fl.attach_folders(listing, folders).withColumn("_folder", first)
    return archived.filter(F.col("_folder").isNotNull() & fl.is_csv_name(name)).select(
        "bucket", name.alias("source_file"), "generation", "content", F.col("_folder.watch_prefix").alias("watch_prefix")
    )


def read_archive(reports: DataFrame, moves: DataFrame) -> DataFrame:
    """One row per archived report: its name before the move, its specimen ``rows`` and why it has none.

    Arrival's timestamp rule is tried first and backfill's second, as either
    may have accepted the report.  The notices in ``moves`` tell the earlier
    name; without one the report is taken to have lain directly in its watch folder.
    """
    rows = F.coalesce(specimen_array(STRICT), specimen_array(INFERRED))
    read = parse_reports(reports).select(
        "bucket", F.col("source_file").alias("moved_to"), "generation", "watch_prefix", "strict_reason", "inferred_reason",
        rows.alias("rows"),
    )
    latest = F.struct((-F.unix_micros("deleted_at")).alias("order"), "name")
    before = moves.filter(F.col("moved_to").isNotNull()).groupBy(
        "bucket", "moved_to", F.col("copy_generation").alias("generation")
    ).agg(F.min(latest)["name"].alias("_before"))
    # The reports are stored first, so that the join moves typed rows and never file contents.
    read = staged(read, "archive").join(before, ["bucket", "moved_to", "generation"], "left")
    flattened = store.destination(F.col("watch_prefix"), F.col("moved_to"))
    return read.withColumn("source_file", F.coalesce("_before", flattened)).drop("_before", "watch_prefix")


def rebuild_from_archive(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The results table rebuilt from the processed folders, after it was lost.

    Writes the table to ``<target>/results`` and the archived reports that give
    no rows, with the reasons, to ``<target>/without_rows``.  ``target`` is a new
    folder; by default, one under the shared checkpoint folder.
    """
    target = target or new_run_dir(spark, "rebuilt")
    folders = read_table(spark, tables_dir, "watch_folders")
    moves = store.move_pairs(read_table(spark, tables_dir, "arrival_events"), folders)
    reports = staged(read_archive(archived_reports(rp.read_listing(spark, tables_dir), folders), moves), "archive")
    reports.filter("rows IS NULL").select(
        "bucket", F.col("moved_to").alias("name"), "source_file", "strict_reason", "inferred_reason"
    ).write.parquet(storage.join(target, "without_rows"))
    table = ResultsTable(storage.join(target, "results"))
    rows = reports.select("source_file", run_timestamp().alias("processed_at"), F.inline("rows"))
    table.replace(rows.select(*RESULT_COLUMNS))
    return table.read(spark)


def changed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Specimen rows that only one side has, of the source files that both sides have.

    ``change`` is ``removed`` for a row of ``old`` and ``added`` for one of
    ``new``.  Rows are compared without their load time; repeats count once and
    NULL equals NULL.
    """
    sides = old.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)))
    sides = staged(
        sides.groupBy("source_file", *SPECIMEN_COLUMNS).agg(F.bool_or(~F.col("_new")).alias("_old"), F.bool_or("_new").alias("_new")),
        "reuploads",
    )
    both = sides.groupBy("source_file").agg(F.bool_or("_old").alias("_had"), F.bool_or("_new").alias("_has"))
    changed = sides.filter(F.col("_old") != F.col("_new")).join(both.filter("_had AND _has"), "source_file", "left_semi")
    return changed.select("source_file", F.when(F.col("_new"), "added").otherwise("removed").alias("change"), *SPECIMEN_COLUMNS)


def reupload_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What would merging the reports that were uploaded again change in the results table?"""
    return changed_rows(results.dedup(read_table(spark, tables_dir, "results_history")), extract_specimens(spark, tables_dir))
