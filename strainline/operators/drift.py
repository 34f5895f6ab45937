"""Drift of testing machines: cumulative sums that start again after each signal.

A sum depends on all rows before it, so a machine's rows have to be taken in
order; they are still spread over many tasks.  Rows are sorted into ranges, and
every task runs its range from the sums that the range before it ends with.
These are not known at first, so all ranges start from zero and are run again
from their neighbours' results until none of them changes.  Sums fall back to
zero all the time, which cuts a range off from its past, so this takes a few
passes however many ranges there are, and the result is exactly that of one
loop over all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainline.functions.time import ntz_as_utc, utc_wall_time
from strainline.workspace import staged

SLACK, LIMIT = 0.5, 5.0
_SIGNALS = "machine string, drift string, started long, detected long, specimens long"
_ENDS = "range int, machine string, high double, high_started long, high_rows long, low double, low_started long, low_rows long"

#: A sum of zero, without a start and rows.
ZERO = (0.0, None, 0)


def step(total: tuple, z: float, at: int) -> tuple:
    """Add a row to a sum: its value, the time of its first row, and its number of rows."""
    value, started, rows = total
    value = max(0.0, value + z - SLACK)
    if value == 0:
        return ZERO
    return value, at if rows == 0 else started, rows + 1


def run_range(batches: Iterator[pd.DataFrame], machine: str | None, sums: list[tuple], signals: list) -> tuple[str | None, list[tuple]]:
    """Run both sums over sorted rows; returns the last machine and its sums."""
    for pdf in batches:
        for name, at, z in zip(pdf["machine"], pdf["at"], pdf["z"]):
            if name != machine:
                machine, sums = name, [ZERO, ZERO]
            for k, (drift, value) in enumerate((("high", z), ("low", -z))):
                sums[k] = step(sums[k], value, at)
                if sums[k][0] > LIMIT:
                    signals.append((machine, drift, sums[k][1], at, sums[k][2]))
                    sums[k] = ZERO
    return machine, sums


def drift_signals(scores: DataFrame) -> DataFrame:
    """Rows (machine, drift, started_at, detected_at, specimens): where a machine left its usual level.

    ``scores`` has one row per specimen: ``machine``, ``timestamp_start``,
    ``source_file``, ``sample`` and ``z``, its distance from the group's mean in
    standard deviations.  Each machine's rows are taken in the order of these
    columns.  What exceeds half a deviation is summed up on each side; a sum
    above 5 signals a drift and starts again at zero.
    """
    spark = scores.sparkSession
    order = ["machine", "at", "source_file", "sample", "z"]
    rows = scores.select("machine", F.unix_micros(ntz_as_utc(F.col("timestamp_start"))).alias("at"), *order[2:])
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The checkpoint keeps the ranges as they are for every pass.
    ranges = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).select("machine", "at", "z").checkpoint()

    def ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId()
        machine, sums = run_range(batches, *carried(number), [])
        if machine is not None:
            yield pd.DataFrame([(number, machine, *sums[0], *sums[1])], columns=[c.split()[0] for c in _ENDS.split(", ")]).astype(
                {"high_started": "Int64", "low_started": "Int64"}
            )

    def signals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = []
        run_range(batches, *carried(TaskContext.get().partitionId()), found)
        yield pd.DataFrame(found, columns=[c.split()[0] for c in _SIGNALS.split(", ")])

    def carried(number: int) -> tuple[str | None, list[tuple]]:
        machine, *sums = starts.get(number, (None, ZERO, ZERO))
        return machine, sums

    starts, before = {}, None
    while starts != before:
        before, latest = starts, (None, ZERO, ZERO)
        found = {r[0]: (r[1], tuple(r[2:5]), tuple(r[5:8])) for r in ranges.mapInPandas(ends, _ENDS).collect()}
        starts = {}
        for number in range(parts):
            starts[number] = latest
            latest = found.get(number, latest)
    out = staged(ranges.mapInPandas(signals, _SIGNALS), "drift")
    moment = lambda name: utc_wall_time(F.timestamp_micros(name))
    return out.select(
        "machine", "drift", moment("started").alias("started_at"), moment("detected").alias("detected_at"), "specimens"
    )
