import os

import pytest

from strainline.plans import store_reports as sr
from tests.compare import assert_same, duck

CASES = [
    (sr.filter_valid_events, sr.FILTER_VALID_EVENTS_SQL),
    (sr.filter_watch_scope, sr.FILTER_WATCH_SCOPE_SQL),
    (sr.scope_census, sr.SCOPE_CENSUS_SQL),
    (sr.superseded_events, sr.SUPERSEDED_EVENTS_SQL),
    (sr.object_state_from_events, sr.OBJECT_STATE_FROM_EVENTS_SQL),
    (sr.unnotified_files, sr.UNNOTIFIED_FILES_SQL),
    (sr.loaded_but_waiting, sr.LOADED_BUT_WAITING_SQL),
    (sr.reconcile_store_and_results, sr.RECONCILE_STORE_AND_RESULTS_SQL),
    (sr.object_version_at_load, sr.OBJECT_VERSION_AT_LOAD_SQL),
    (sr.move_notice_pairs, sr.MOVE_NOTICE_PAIRS_SQL),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_store_report_matches_sql(spark, data_dir, which, query, sql):
    tables = os.path.join(data_dir, which)
    assert_same(query(spark, tables), duck(tables), sql)


def test_delivery_lag_quantiles_within_rank_tolerance(spark, data_dir):
    import math

    tables = os.path.join(data_dir, "sf0.01")
    got = {r.hour_start: r for r in sr.event_delivery_lag(spark, tables).collect()}
    con = duck(tables)
    lags = con.sql(
        """SELECT date_trunc('hour', event_time) AS h,
                  list(epoch_us(publish_time) - epoch_us(event_time) ORDER BY 1) AS lags
           FROM (SELECT DISTINCT * FROM arrival_events) GROUP BY 1"""
    ).fetchall()
    assert len(lags) == len(got)
    for h, values in lags:
        values = sorted(v / 1e6 for v in values)
        r = got[h.replace(tzinfo=None)] if h.replace(tzinfo=None) in got else got[h]
        n = len(values)
        assert r.n == n and math.isclose(r.max_lag, values[-1])
        for q, v in ((0.5, r.p50_lag), (0.95, r.p95_lag)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if math.isclose(x, v, abs_tol=1e-9)]
            assert ranks and min(abs(k - exact) for k in ranks) <= max(1, 0.01 * n)


def test_folder_match_same_without_broadcast(spark, data_dir):
    from pyspark.sql import functions as F

    from strainline.sources import folders as fl

    tables = os.path.join(data_dir, "odd")
    listing = spark.read.parquet(os.path.join(tables, "report_files.parquet")).select("bucket", "name")
    folders = spark.read.parquet(os.path.join(tables, "watch_folders.parquet"))

    def matched(limit):
        df = fl.attach_folders(listing, folders, how="left", max_broadcast=limit)
        return sorted(
            (r.bucket, r.name, r.fid)
            for r in df.select("bucket", "name", fl.first_folder(F.col("name"))["folder_id"].alias("fid")).collect()
        )

    assert matched(0) == matched(10_000)
