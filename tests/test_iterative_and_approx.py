import datetime as dt
import math
import os
import random
import statistics

from pyspark.sql import functions as F

from strainline.operators import iterative, properties
from strainline.operators.components import connected_components
from strainline.operators.sessions import sessionize
from strainline.plans import results_reports as rr
from strainline.operators import results


def _brute_sessions(rows, gap):
    out = {}
    by_key = {}
    for k, t, _ in rows:
        by_key.setdefault(k, []).append(t)
    for k, times in by_key.items():
        times.sort()
        start = prev = None
        for t in times:
            if prev is None or (t - prev).total_seconds() > gap:
                start = t
            out.setdefault((k, start), []).append(t)
            prev = t
    return {key: (max(ts), len(ts)) for key, ts in out.items()}


def test_sessions_match_brute_force_with_a_hot_key(spark):
    rnd = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    rows = []
    t = base
    # One operator holds most rows, so it spans many range partitions.
    for i in range(3000):
        t = t + dt.timedelta(minutes=rnd.choice([0, 5, 29, 30, 31, 90]))
        rows.append(("HOT", t, f"f{i % 40}"))
    for k in ("A", "B", ""):
        t = base
        for i in range(50):
            t = t + dt.timedelta(minutes=rnd.choice([0, 30, 45]), seconds=rnd.choice([0, 1]))
            rows.append((k, t, f"g{i % 5}"))
    df = spark.createDataFrame(rows, "operator string, ts timestamp_ntz, source_file string")
    labelled = sessionize(df, "operator", "ts", 30 * 60, partitions=37)
    got = {
        (r.operator, r.session_start): (r.end, r.n)
        for r in labelled.groupBy("operator", "session_start")
        .agg(F.max("ts").alias("end"), F.count("*").alias("n"))
        .collect()
    }
    assert got == _brute_sessions(rows, 30 * 60)


def _brute_clip(values, k=3.0, min_values=3):
    vals = list(values)
    n0 = len(vals)
    passes = 0
    while len(vals) >= min_values:
        m = statistics.fmean(vals)
        sd = statistics.stdev(vals)
        keep = [x for x in vals if abs(x - m) <= k * sd]
        if len(keep) == len(vals):
            break
        vals = keep
        passes += 1
    sd = statistics.stdev(vals) if len(vals) > 1 else None
    return n0, len(vals), passes, statistics.fmean(vals) if vals else None, sd


def test_sigma_clip_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    groups = {}
    for g in range(12):
        vals = [rnd.gauss(50, 2) for _ in range(rnd.choice([2, 3, 8, 30]))]
        if g % 3 == 0:
            vals += [200.0, 120.0, 90.0]  # far outliers removed over several passes
        for v in vals:
            rows.append((f"P{g}", " md " if g % 2 else "TD", v, "s.csv"))
        groups[(f"P{g}", "MD" if g % 2 else "TD")] = vals
    rows.append(("P0", "XD", 1.0, "s.csv"))
    rows.append(("P0", "TD", float("inf"), "s.csv"))
    df = spark.createDataFrame(rows, "pellet_id string, test_direction string, max_stress_mpa double, source_file string")
    got = {(r.pellet_id, r.direction): r for r in iterative.sigma_clip(df).collect()}
    want = {k: _brute_clip(v) for k, v in groups.items() if len(v) >= 3}
    assert set(got) == set(want)
    for key, (n0, n1, passes, mean, sd) in want.items():
        r = got[key]
        assert (r.n_initial, r.n_final, r.iterations) == (n0, n1, passes)
        assert math.isclose(r.mean, mean, rel_tol=1e-9)
        assert (r.sd is None and sd is None) or math.isclose(r.sd, sd, rel_tol=1e-9)


def _brute_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for p, e in edges:
        parent[find(("p", p))] = find(("e", e))
    comps = {}
    for p, e in edges:
        comps.setdefault(find(("p", p)), (set(), set()))
        comps[find(("p", p))][0].add(p)
        comps[find(("p", p))][1].add(e)
    out = {}
    for pellets, extrusions in comps.values():
        for p in pellets:
            out[p] = (min(pellets), len(pellets), len(extrusions))
    return out


def test_lineage_components_match_union_find(spark):
    rnd = random.Random(11)
    edges = [(f"P{rnd.randrange(60):03d}", f"E{rnd.randrange(80):03d}") for _ in range(150)]
    # A long chain, so labels need many rounds to settle.
    edges += [(f"Q{i:03d}", f"F{i:03d}") for i in range(20)] + [(f"Q{i + 1:03d}", f"F{i:03d}") for i in range(19)]
    rows = [(f" {p} ", e, "x.csv") for p, e in edges] + [("", "E1", "x.csv"), ("P1", "  ", "x.csv")]
    df = spark.createDataFrame(rows, "pellet_id string, extrusion_id string, source_file string")
    got = {r.pellet_id: (r.component, r.component_pellets, r.component_extrusions)
           for r in iterative.lineage_components(df).collect()}
    assert got == _brute_components(edges)


def test_stress_quantiles_within_rank_tolerance(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    clean = results.dedup(spark.read.parquet(os.path.join(tables, "results_history.parquet")))
    got = {(r.pellet_id, r.direction): r for r in properties.stress_quantiles(clean).collect()}
    vals = {}
    for r in properties.with_direction(clean).select("pellet_id", "direction", "max_stress_mpa").collect():
        x = r.max_stress_mpa
        if x is not None and math.isfinite(x):
            vals.setdefault((r.pellet_id, r.direction), []).append(x)
    assert set(got) == set(vals)
    for key, xs in vals.items():
        xs.sort()
        n = len(xs)
        assert got[key].n == n
        for q, v in ((0.5, got[key].p50), (0.9, got[key].p90)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - exact) for k in ranks) <= max(1, 0.01 * n)


def test_distinct_pellets_within_five_percent(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    got = {r.month: r for r in rr.approx_distinct_pellets_monthly(spark, tables).collect()}
    hist = spark.read.parquet(os.path.join(tables, "results_history.parquet"))
    exact = {
        r.m: (r.rows, r.p)
        for r in hist.groupBy(F.date_format(F.convert_timezone(None, F.lit("UTC"), F.col("processed_at").cast("timestamp_ntz")), "yyyy-MM").alias("m"))
        .agg(F.count("*").alias("rows"), F.count_distinct("pellet_id").alias("p"))
        .collect()
    }
    assert set(got) == set(exact)
    for m, (rows, p) in exact.items():
        assert got[m].rows == rows
        assert abs(got[m].pellets - p) <= 0.05 * p


def test_long_chain_is_one_component(spark):
    ids = spark.range(3000).select((F.col("id") * 7 % 3000).alias("p"), ((F.col("id") + 1) * 7 % 3000).alias("q"))
    links = ids.filter("q != 0").select(F.format_string("%04d", "p").alias("a"), F.format_string("%04d", "q").alias("b"))
    found = connected_components(links)
    assert found.count() == 3000 and [r.component for r in found.select("component").distinct().collect()] == ["0000"]


def test_components_ignore_nulls_and_keep_lone_nodes(spark):
    links = spark.createDataFrame([(1, 2), (2, 1), (5, 5), (None, 3), (4, None), (2, 9), (2, 9)], "x int, y int")
    assert sorted(map(tuple, connected_components(links).collect())) == [(1, 1), (2, 1), (5, 5), (9, 1)]
    assert connected_components(links.limit(0)).count() == 0


def test_groups_of_equal_values_keep_their_row(spark):
    # Their mean is off by one rounding step, so every value lies beyond zero deviations.
    rows = [("P1", "MD", 0.1)] * 3 + [("P2", "MD", 20.1)] * 7
    clipped = iterative.sigma_clip(spark.createDataFrame(rows, "pellet_id string, test_direction string, max_stress_mpa double"))
    assert sorted((r.pellet_id, r.n_final, r.iterations) for r in clipped.collect()) == [("P1", 3, 0), ("P2", 7, 0)]
