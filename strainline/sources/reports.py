"""Report listings: which stored objects are reports to ingest.

A listing is one row per stored object: ``bucket``, ``name``, ``size``,
``updated`` and the whole file as ``content``.  A store laid out as
``<root>/<bucket>/<object name>`` is read in two steps: :func:`list_objects`
finds names without opening anything, and :func:`fetch_objects` reads the
chosen ones.  Spark's ``binaryFile`` source would do both at once, but it
skips empty files and names that start with an underscore or a dot.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strainline.sinks import storage
from strainline.sources import folders as fl
from strainline.sources.tables import read_table
from strainline.workspace import even_tasks_for, staged

BACKFILL = "backfill"
STREAM = "stream"

#: Names listed, and bytes of content read, before a task passes them on.
NAMES_AT_ONCE, BYTES_AT_ONCE = 10_000, 4 << 20
#: Objects that one task opens, at most.  Starting a task's Python side takes as long as reading over a thousand.
OBJECTS_PER_TASK = 2000


def read_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listing table, spread over the session's cores when its scan has fewer partitions.

    Parsing costs far more CPU per byte than reading.  A large scan already
    has more partitions than cores and is left without a shuffle.
    """
    listing, cores = read_table(spark, tables_dir, "report_files"), spark.sparkContext.defaultParallelism
    return listing.repartition(cores) if listing.rdd.getNumPartitions() < cores else listing


def scan_reports(
    listing: DataFrame, folders: DataFrame, scope: str = BACKFILL, keep_folder: bool = False
) -> DataFrame:
    """Reports under each watch prefix, subfolders included, named .csv in any case.

    ``scope="stream"`` also leaves out names under the folder's processed and
    failed prefixes.  Returns ``folder_id, bucket, source_file, size, updated``,
    ``content`` and ``part`` if the listing has them, and the ``folder`` struct when ``keep_folder``.
    """
    name = F.col("name")
    df = fl.attach_folders(listing, folders).withColumn(
        "folder", fl.stream_folder(name) if scope == STREAM else fl.first_folder(name)
    )
    cond = F.col("folder").isNotNull() if scope == STREAM else fl.backfill_scope(name, F.col("folder"))
    cols = [
        F.col("folder.folder_id").alias("folder_id"),
        "bucket",
        F.col("name").alias("source_file"),
        "size",
        "updated",
        *(c for c in ("content", "part") if c in listing.columns),
    ]
    if keep_folder:
        cols.append("folder")
    return df.filter(cond).select(*cols)


def list_objects(spark: SparkSession, root: str, folders: DataFrame) -> DataFrame:
    """``bucket, name, size, updated`` of every object under a watch prefix; none is opened.

    The folder tree is walked level by level, each folder by a task of its
    own, so wide trees are listed by the whole cluster.
    """
    schema = "bucket string, name string, is_folder boolean, size long, updated_us long"

    def list_folders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["bucket", "name", "is_folder", "size", "updated_us"]
        for folder in (f for pdf in batches for f in pdf.itertuples(index=False)):
            rows = []
            for name, *about in storage.entries(storage.join(root, folder.bucket, folder.name)):
                rows.append((folder.bucket, f"{folder.name}/{name}".lstrip("/"), *about))
                if len(rows) == NAMES_AT_ONCE:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
            yield pd.DataFrame(rows, columns=columns)

    parent = F.regexp_replace("watch_prefix", "/?[^/]*$", "")
    level = folders.select("bucket", parent.alias("name")).distinct()
    found = []
    while not found or not level.isEmpty():
        spread = level.repartition(spark.sparkContext.defaultParallelism, "bucket", "name")
        found.append(staged(spread.mapInPandas(list_folders, schema), "listing"))
        level = found[-1].filter("is_folder").select("bucket", "name")
    # Nested watch folders are reached twice.
    objects = reduce(DataFrame.unionByName, found).filter("not is_folder").dropDuplicates(["bucket", "name"])
    return objects.select("bucket", "name", "size", F.timestamp_micros("updated_us").alias("updated"))


def fetch_objects(root: str, wanted: DataFrame) -> DataFrame:
    """Read the objects named by ``wanted`` (``bucket, name``) from a store, on the executors.

    Tasks open their objects by path, so the cost follows the number of named
    objects and not the size of the store.  ``wanted`` is counted first and
    should be a stored table.  Objects that do not exist are skipped; empty
    ones are returned with empty content.  If ``wanted`` tells in which ``part``
    of a run each object belongs, the result does too, and a task gets objects
    of few parts.
    """
    parts = ["part"] if "part" in wanted.columns else []
    columns = [*parts, "bucket", "name", "size", "updated", "content"]
    schema = ", ".join([*(f"{c} string" for c in parts), "bucket string, name string, size long, updated timestamp, content binary"])
    tasks = even_tasks_for(wanted, OBJECTS_PER_TASK)

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, held = [], 0
        for *part, bucket, name in (r for pdf in batches for r in pdf.itertuples(index=False, name=None)):
            fs, path = storage.resolve(storage.join(root, bucket, name))
            info = fs.get_file_info(path)
            if info.type != pafs.FileType.File:
                continue
            with fs.open_input_stream(path) as f:
                content = f.read()
            updated = pd.Timestamp(info.mtime_ns // 1000, unit="us", tz="UTC")
            rows.append((*part, bucket, name, len(content), updated, content))
            held += len(content)
            if held > BYTES_AT_ONCE:
                yield pd.DataFrame(rows, columns=columns)
                rows, held = [], 0
        if rows:
            yield pd.DataFrame(rows, columns=columns)

    names = wanted.select(*parts, "bucket", "name")
    dealt = names.repartitionByRange(tasks, *names.columns) if parts else names.repartition(tasks)
    return dealt.mapInPandas(fetch, schema)
