"""Gap-based sessions over time, without putting a whole key in one task.

A window partitioned by the session key would send all rows of a busy key to
one task.  Instead rows are range-partitioned on ``(key, time)``, so a busy
key is spread over consecutive partitions in time order, and sessions are
found with a two-pass prefix scan:

1. each partition reports one summary row: its first and last row and the
   last session start it saw for its last key;
2. the driver walks those summaries (one per partition, a bounded list) and
   works out the session each partition's first row continues;
3. each partition then labels its rows, starting from that carried session.

The range-partitioned rows are checkpointed so both passes see exactly the
same partitions.  Python runs per Arrow batch over sorted rows, vectorised
with numpy.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strainline.functions.time import ntz_as_utc, utc_wall_time
from strainline.workspace import ensure_checkpoint_dir, staged

_SUMMARY = T.StructType(
    [
        T.StructField("pid", T.IntegerType()),
        T.StructField("first_key", T.StringType()),
        T.StructField("first_ts", T.LongType()),
        T.StructField("last_key", T.StringType()),
        T.StructField("last_ts", T.LongType()),
        T.StructField("last_start", T.LongType()),
    ]
)


def _starts(keys: np.ndarray, ts: np.ndarray, gap: int, prev_key, prev_ts) -> np.ndarray:
    """Rows that open a session, given the row before the batch (or None)."""
    n = len(ts)
    new = np.zeros(n, dtype=bool)
    if n == 0:
        return new
    if prev_key is None:
        new[0] = False
    else:
        new[0] = (keys[0] != prev_key) or (ts[0] - prev_ts > gap)
    if n > 1:
        new[1:] = (keys[1:] != keys[:-1]) | ((ts[1:] - ts[:-1]) > gap)
    return new


def _summarize(gap: int):
    def run(batches):
        first = last = None
        last_start = None
        for pdf in batches:
            if pdf.empty:
                continue
            keys = pdf["_k"].to_numpy(dtype=object)
            ts = pdf["_t"].to_numpy(dtype=np.int64)
            prev_key, prev_ts = (last if last is not None else (None, None))
            new = _starts(keys, ts, gap, prev_key, prev_ts)
            if first is None:
                first = (keys[0], int(ts[0]))
            idx = np.nonzero(new)[0]
            if len(idx):
                last_start = (keys[idx[-1]], int(ts[idx[-1]]))
            last = (keys[-1], int(ts[-1]))
        if first is None:
            return
        ls = last_start[1] if last_start is not None and last_start[0] == last[0] else None
        yield pd.DataFrame(
            {
                "pid": [TaskContext.get().partitionId()],
                "first_key": [first[0]],
                "first_ts": [first[1]],
                "last_key": [last[0]],
                "last_ts": [last[1]],
                "last_start": pd.array([ls], dtype="Int64"),
            }
        )

    return run


def _carries(summaries, gap: int) -> dict[int, int]:
    """Session start continued by each partition's first row."""
    carry = {}
    prev = None
    for s in sorted(summaries, key=lambda r: r.pid):
        if prev is not None and prev[0] == s.first_key and s.first_ts - prev[1] <= gap:
            start = prev[2]
        else:
            start = s.first_ts
        carry[s.pid] = start
        if s.last_start is not None:
            end_start = s.last_start
        elif s.last_key == s.first_key:
            end_start = start
        else:
            end_start = s.last_ts
        prev = (s.last_key, s.last_ts, end_start)
    return carry


def _assign(gap: int, carry: dict[int, int]):
    def run(batches):
        pid = TaskContext.get().partitionId()
        prev_key = prev_ts = None
        current = carry.get(pid)
        for pdf in batches:
            if pdf.empty:
                continue
            keys = pdf["_k"].to_numpy(dtype=object)
            ts = pdf["_t"].to_numpy(dtype=np.int64)
            new = _starts(keys, ts, gap, prev_key, prev_ts)
            if prev_key is None:
                new[0] = False
            marks = np.where(new, ts, np.iinfo(np.int64).min)
            marks[0] = current if not new[0] else ts[0]
            starts = _pos_fill(new, marks)
            out = pdf.assign(_s=starts)
            current = int(starts[-1])
            prev_key, prev_ts = keys[-1], int(ts[-1])
            yield out

    return run


def _pos_fill(new: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Forward-fill session starts by position (values may decrease across keys)."""
    idx = np.where(new, np.arange(len(new)), 0)
    idx[0] = 0
    last = np.maximum.accumulate(idx)
    return marks[last]


def sessionize(df: DataFrame, key: str, ts: str, gap_seconds: float, partitions: int | None = None) -> DataFrame:
    """Add ``session_start``: the first time of the row's session within its key.

    A row opens a new session when it is its key's first row or comes more
    than ``gap_seconds`` after the previous row of its key; equal times never
    split.  ``ts`` is a zone-less timestamp; NULL times must be filtered first.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    gap = int(round(gap_seconds * 1_000_000))
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumns(
        {"_k": F.col(key).cast("string"), "_t": F.unix_micros(ntz_as_utc(F.col(ts)))}
    )
    ordered = keyed.repartitionByRange(n, "_k", "_t").sortWithinPartitions("_k", "_t").checkpoint()
    summaries = ordered.select("_k", "_t").mapInPandas(_summarize(gap), _SUMMARY).collect()
    carry = _carries(summaries, gap)
    schema = T.StructType(ordered.schema.fields + [T.StructField("_s", T.LongType())])
    labelled = ordered.mapInPandas(_assign(gap, carry), schema)
    return labelled.withColumn("session_start", utc_wall_time(F.timestamp_micros("_s"))).drop(
        "_k", "_t", "_s"
    )


def overlapping(sessions: DataFrame) -> DataFrame:
    """Pairs of sessions of different operators that have an instant in common, both ends included.

    ``sessions`` has operator, session_start and session_end.  Of two such
    sessions one starts while the other runs.  Each session is therefore listed
    under every hour that it touches and looked up under the hour of the other's
    start, so that only sessions of one hour meet and no pair is found twice.
    """
    hour = lambda ts: F.floor(F.unix_micros(ntz_as_utc(F.col(ts))) / 3_600_000_000)
    sessions = staged(sessions.select("operator", "session_start", "session_end"), "sessions")
    running = sessions.withColumn("hour", F.explode(F.sequence(hour("session_start"), hour("session_end")))).alias("a")
    starting = sessions.withColumn("hour", hour("session_start")).alias("b")
    a, b = (lambda name, side=side: F.col(f"{side}.{name}") for side in "ab")
    during = (a("session_start") <= b("session_start")) & (b("session_start") <= a("session_end"))
    # Of two sessions that start together, each starts while the other runs.
    once = (a("session_start") < b("session_start")) | (a("operator") < b("operator"))
    pairs = running.join(starting, (a("hour") == b("hour")) & (a("operator") != b("operator")) & during & once)
    first = a("operator") < b("operator")
    pick = lambda name, own: F.when(first == own, a(name)).otherwise(b(name))
    return pairs.select(
        pick("operator", True).alias("operator"),
        pick("session_start", True).alias("session_start"),
        pick("operator", False).alias("other_operator"),
        pick("session_start", False).alias("other_start"),
        b("session_start").alias("overlap_start"),
        F.least(a("session_end"), b("session_end")).alias("overlap_end"),
    )
