"""Drift signals against one loop over all rows, and as-of joins against a search of all facts."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from strainline.operators import asof, properties, results
from strainline.operators.drift import drift_signals
from strainline.plans import results_reports as rr
from strainline.sources.tables import read_table

SCORES = "machine string, timestamp_start timestamp_ntz, source_file string, sample long, z double"
START = dt.datetime(2024, 1, 1)


def loop(rows):
    out, sums = [], {}
    for machine, at, _, _, z in sorted(rows):
        for drift, value in (("high", z), ("low", -z)):
            total, started, count = sums.get((machine, drift), (0.0, None, 0))
            total = max(0.0, total + value - 0.5)
            started, count = (started or at, count + 1) if total else (None, 0)
            if total > 5:
                out.append((machine, drift, started, at, count))
                total, started, count = 0.0, None, 0
            sums[machine, drift] = total, started, count
    return sorted(out)


@pytest.mark.parametrize("pull", [0.0, 0.5])
def test_drift_of_a_machine_that_spans_many_tasks(spark, pull):
    # With a pull the sums seldom fall to zero, so ranges depend on many before them.
    rng = random.Random(3)
    rows = [("hot", START + dt.timedelta(minutes=k // 3), f"f{k % 5}", k % 7, rng.gauss(pull, 1)) for k in range(4000)]
    rows += [(f"m{k % 3}", START + dt.timedelta(hours=k), "f", k, rng.gauss(0, 3)) for k in range(90)]
    want = loop(rows)
    rng.shuffle(rows)
    got = sorted(map(tuple, drift_signals(spark.createDataFrame(rows, SCORES)).collect()))
    assert got == want and len(want) > 20


def test_no_scores_no_drift(spark):
    assert drift_signals(spark.createDataFrame([], SCORES)).count() == 0


def test_drift_report_equals_the_loop(spark, sf001):
    clean = results.dedup(read_table(spark, sf001, "results_history"))
    folders = [(f.watch_prefix, f.machine) for f in read_table(spark, sf001, "watch_folders").collect()]
    scores = properties.stress_scores(clean).filter("timestamp_start is not null")
    rows = []
    for r in scores.collect():
        machines = {machine for prefix, machine in folders if r.source_file.startswith(prefix)}
        if len(machines) == 1:
            rows.append((*machines, r.timestamp_start, r.source_file, r.sample, r.z))
    got = sorted(map(tuple, rr.machine_drift_changes(spark, sf001).collect()))
    assert got == loop(rows)


def test_latest_fact_with_a_hot_key_and_ties(spark):
    rng = random.Random(9)
    moment = lambda: START + dt.timedelta(minutes=rng.randint(0, 5000))
    rows = [(n, rng.choice(["hot"] * 8 + ["a", "b", None]), moment() if n % 50 else None) for n in range(1500)]
    facts = [(rng.choice(["hot"] * 8 + ["a", None]), moment(), rng.randint(0, 10**6)) for _ in range(1500)]
    facts += [(key, at, 7) for _, key, at in rows[:200] if at]
    found = asof.with_latest(
        spark.createDataFrame(rows, "n long, k string, at timestamp"), "at",
        spark.createDataFrame(facts, "k string, known timestamp, size long"), "known", F.struct("size"), ["k"],
    )
    got = {r.n: r.fact and r.fact.size for r in found.collect()}
    for n, key, at in rows:
        known = [size for k, when, size in facts if key is not None and at is not None and k == key and when <= at]
        assert got[n] == max(known, default=None)
    assert len(got) == len(rows) == found.count()
