"""Cleaning and auditing the results table.

The table is append-only, so a report loaded twice or a retried load leaves
extra rows.  A *load* is one ``(source_file, processed_at)`` pair.

All per-file work here is aggregate-then-join rather than a window over
``source_file``: aggregates combine map-side, and the join back lets adaptive
execution split a file that holds a large share of all rows, where a window
would put that whole file into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainline.functions import text as tf
from strainline.layout import RESULT_COLUMNS


def latest_loads(results: DataFrame) -> DataFrame:
    """Rows of each source file's latest load only."""
    latest = results.groupBy("source_file").agg(F.max("processed_at").alias("processed_at"))
    return results.join(latest, ["source_file", "processed_at"], "left_semi")


def dedup(results: DataFrame) -> DataFrame:
    """Latest load per file, rows equal in all eighteen columns collapsed to one."""
    return latest_loads(results).select(*RESULT_COLUMNS).dropDuplicates(RESULT_COLUMNS)


def repeated_loads(results: DataFrame) -> DataFrame:
    """Files loaded more than once: when, how many rows each load added, and repeats."""
    copies = results.groupBy(*RESULT_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    per_load = copies.groupBy("source_file", "processed_at").agg(
        F.sum("_copies").alias("_rows"),
        F.sum(F.col("_copies") - 1).alias("_extra"),
    )
    per_file = per_load.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("loads"),
        F.min("processed_at").alias("first_loaded_at"),
        F.max("processed_at").alias("last_loaded_at"),
        F.sort_array(F.collect_list(F.struct("processed_at", "_rows"))).alias("_loads"),
        F.sum("_extra").alias("duplicated_rows"),
    )
    return per_file.filter(F.col("loads") >= 2).select(
        "source_file",
        "loads",
        "first_loaded_at",
        "last_loaded_at",
        F.transform("_loads", lambda s: s["_rows"]).alias("rows_per_load"),
        F.col("duplicated_rows").cast("long").alias("duplicated_rows"),
    )


def load_summary(results: DataFrame) -> DataFrame:
    """Per source file: last load time and the rows of that load."""
    latest = latest_loads(results)
    return latest.groupBy("source_file").agg(
        F.max("processed_at").alias("last_loaded_at"),
        F.count(F.lit(1)).alias("loaded_rows"),
    )


def normalised_direction():
    """Test direction trimmed and upper-cased, as MD or TD are compared."""
    return F.upper(tf.strip_edges(F.col("test_direction")))


def normalised_operator():
    return F.upper(tf.strip_edges(F.col("user_initials")))
