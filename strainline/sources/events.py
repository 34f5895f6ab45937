"""Storage arrival notifications."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strainline.sources import folders as fl

EVENT_COLUMNS = (
    "event_id",
    "event_type",
    "bucket",
    "name",
    "generation",
    "event_time",
    "publish_time",
)

FINALIZE = "OBJECT_FINALIZE"
DELETE = "OBJECT_DELETE"


def names_object() -> Column:
    """Bucket and name both present and non-empty (white space counts as present)."""
    return (
        F.col("bucket").isNotNull()
        & (F.length("bucket") > 0)
        & F.col("name").isNotNull()
        & (F.length("name") > 0)
    )


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Notifications that name both a bucket and an object; repeats kept."""
    return events.filter(names_object()).select(*EVENT_COLUMNS)


def filter_watch_scope(events: DataFrame, folders: DataFrame) -> DataFrame:
    """Valid notifications whose object is in a watch folder's stream scope, with folder_id."""
    df = fl.attach_folders(filter_valid_events(events), folders).withColumn("_folder", fl.stream_folder(F.col("name")))
    return df.filter(F.col("_folder").isNotNull()).select(
        *EVENT_COLUMNS, F.col("_folder.folder_id").alias("folder_id")
    )
