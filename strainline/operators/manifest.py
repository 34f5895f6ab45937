"""The per-file outcome table (manifest) and totals derived from it.

One manifest row per scanned file: accepted (``processed``) or rejected
(``failed``), why, how many rows it added and where it is moved.  Totals are
plain aggregates over it, so they stay consistent with it by construction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strainline.functions.time import utc_date, utc_month
from strainline.operators.store import destination
from strainline.operators.structure import keep_where

PROCESSED = "processed"
FAILED = "failed"

MANIFEST_COLUMNS = ("bucket", "source_file", "status", "reason", "rows_inserted", "moved_to")


def manifest_columns(reason: Column, rows: Column) -> list[Column]:
    """Manifest columns for a parsed, folder-matched report row."""
    accepted = reason.isNull()
    prefix = F.when(accepted, F.col("folder.processed_prefix")).otherwise(F.col("folder.failed_prefix"))
    return [
        F.col("bucket"),
        F.col("source_file"),
        F.when(accepted, F.lit(PROCESSED)).otherwise(F.lit(FAILED)).alias("status"),
        reason.alias("reason"),
        F.when(accepted, rows).otherwise(F.lit(0)).cast("long").alias("rows_inserted"),
        destination(prefix, F.col("source_file")).alias("moved_to"),
    ]


def totals(manifest: DataFrame) -> DataFrame:
    """found, processed and failed files and inserted rows; zeros for an empty manifest."""
    return manifest.agg(*total_columns())


def total_columns() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("found_files"),
        F.count_if(F.col("status") == PROCESSED).alias("processed_files"),
        F.count_if(F.col("status") == FAILED).alias("failed_files"),
        F.coalesce(F.sum("rows_inserted"), F.lit(0)).cast("long").alias("inserted_rows"),
    ]


def daily_totals(manifest: DataFrame) -> DataFrame:
    """Totals per folder and UTC upload day; they sum to :func:`totals`."""
    return manifest.groupBy("folder_id", utc_date(F.col("updated")).alias("day")).agg(*total_columns())


def failure_counts(verdicts: DataFrame, reason: str = "strict_reason") -> DataFrame:
    """Rejected files per folder, UTC upload month and reason."""
    return (
        keep_where(verdicts.select("folder_id", "updated", reason), F.col(reason).isNotNull())
        .groupBy("folder_id", utc_month(F.col("updated")).alias("month"), F.col(reason).alias("reason"))
        .agg(F.count(F.lit(1)).alias("files"))
    )
