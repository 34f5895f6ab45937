"""Watch-folder configuration and matching objects to folders.

A watch folder is a configuration row: a bucket, a watch prefix where reports
land, and the processed and failed prefixes they are moved to.  Objects are
matched by bucket equality and case-sensitive name prefixes.

The folders are grouped into one row per bucket (an array of folder structs,
longest watch prefix first) and joined to the objects on bucket.  That join
is broadcast only after counting the folder rows against a limit; above it,
Spark's shuffle join with adaptive skew handling takes over, since one bucket
usually holds most objects.  Picking the folder inside the bucket's array is a
column expression, so every object yields exactly one row and no shuffle of
the objects is needed to resolve nested prefixes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Folder rows above which the folder table is not broadcast.
MAX_BROADCAST_FOLDERS = 50_000

FOLDER_FIELDS = (
    "folder_id",
    "machine",
    "watch_prefix",
    "processed_prefix",
    "failed_prefix",
    "target_table",
)


def folders_by_bucket(folders: DataFrame) -> DataFrame:
    """One row per bucket: ``_folders`` sorted by watch prefix length, longest first."""
    entry = F.struct(
        (-F.length("watch_prefix")).alias("_order"),
        *[F.col(c) for c in FOLDER_FIELDS],
    )
    return folders.groupBy(F.col("bucket").alias("_folder_bucket")).agg(
        F.sort_array(F.collect_list(entry)).alias("_folders")
    )


def attach_folders(
    objects: DataFrame,
    folders: DataFrame,
    how: str = "inner",
    bucket_col: str = "bucket",
    max_broadcast: int = MAX_BROADCAST_FOLDERS,
) -> DataFrame:
    """Add ``_folders``, the folders of each object's bucket.

    ``how="inner"`` drops objects in buckets without folders; ``"left"`` keeps
    them with NULL ``_folders``.
    """
    grouped = folders_by_bucket(folders)
    if folders.count() <= max_broadcast:
        grouped = F.broadcast(grouped)
    return objects.join(grouped, objects[bucket_col] == grouped["_folder_bucket"], how).drop(
        "_folder_bucket"
    )


def folders_of_names(names: DataFrame, folders: DataFrame, name: str = "source_file") -> DataFrame:
    """``names`` joined with every folder, of any bucket, whose watch prefix starts ``name``.

    A name's leading text is cut at each length that a watch prefix has, so
    that the join is an equality and needs no comparison of all pairs.
    """
    lengths = [r[0] for r in folders.select(F.length("watch_prefix")).distinct().collect()]
    cuts = F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length(name))
    starts = F.transform(cuts, lambda n: F.substring(F.col(name), F.lit(1), n))
    return names.withColumn("watch_prefix", F.explode(starts)).join(folders, "watch_prefix")


def first_folder(name: Column, prefix_field: str = "watch_prefix") -> Column:
    """The most specific folder whose ``prefix_field`` starts ``name``, or NULL."""
    hits = F.filter(F.col("_folders"), lambda f: name.startswith(f[prefix_field]))
    return F.get(hits, 0)


def is_csv_name(name: Column) -> Column:
    return F.lower(name).endswith(".csv")


def stream_scope(name: Column, folder: Column) -> Column:
    """In a watch folder, not already processed or failed, and a .csv name."""
    return (
        folder.isNotNull()
        & ~name.startswith(folder["processed_prefix"])
        & ~name.startswith(folder["failed_prefix"])
        & is_csv_name(name)
    )


def stream_folder(name: Column) -> Column:
    """The most specific folder in whose stream scope the name lies, or NULL.

    A name that lies in the processed folder of one watch folder can still be
    in the scope of another one around it.
    """
    return F.get(F.filter(F.col("_folders"), lambda f: name.startswith(f["watch_prefix"]) & stream_scope(name, f)), 0)


def backfill_scope(name: Column, folder: Column) -> Column:
    """In a watch folder, nested processed and failed prefixes included, .csv name."""
    return folder.isNotNull() & is_csv_name(name)
