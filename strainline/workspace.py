"""Shared working folders: checkpoints and per-run scratch space.

Jobs that cut lineage or stage intermediate tables write under the folder the
cluster names in ``spark.checkpoint.dir``, which every executor can reach.
Only a local-mode session without that setting gets a private folder of its
own; on a cluster the setting is required.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

#: Where the tables that ``staged`` returned are written.
_staged_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set first if a local session has none."""
    ensure_checkpoint_dir(spark)
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="strainline-checkpoints-"))


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    root = checkpoint_root(spark)
    path = _join(root, f"{purpose}-{uuid.uuid4().hex[:12]}")
    if _is_local(path):
        os.makedirs(_local(path), exist_ok=True)
    return path


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new table under the checkpoint root, and read from there.

    Cuts the lineage like ``checkpoint()``.  As the result is a plain scan of
    known size, a later join can broadcast it while it is small and can split
    its hot keys when it is not.
    """
    path = _join(checkpoint_root(df.sparkSession), f"{purpose}-{uuid.uuid4().hex[:12]}")
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _staged_paths[table] = path
    return table


def tasks_for(table: DataFrame, rows_per_task: int) -> int:
    """How many tasks to deal a stored table's rows to, when each row costs far more than its bytes tell.

    Spark sizes tasks by bytes, and would put the names of a million files into
    one.  At least every core gets a task.
    """
    return max(table.sparkSession.sparkContext.defaultParallelism, -(-table.count() // rows_per_task))


def even_tasks_for(table: DataFrame, rows_per_task: int) -> int:
    """Like :func:`tasks_for`, but every core gets the same number of tasks, so that none waits for a few last ones."""
    cores = table.sparkSession.sparkContext.defaultParallelism
    return -(-tasks_for(table, rows_per_task) // cores) * cores


def discard(table: DataFrame) -> None:
    """Delete the files of a table that ``staged`` returned; nothing may read it any more."""
    path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_staged_paths.pop(table))
    path.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def _join(root: str, name: str) -> str:
    return root.rstrip("/") + "/" + name


def _is_local(path: str) -> bool:
    return path.startswith("/") or path.startswith("file:")


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path
