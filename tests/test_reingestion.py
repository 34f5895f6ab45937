import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from strainline.layout import RESULT_COLUMNS
from strainline.plans import reingestion as ri
from strainline.plans import results_reports as rr
from strainline.plans import store_reports as sr
from tests import plain_reports as plain
from tests.compare import duck

MEASURED = [c for c in RESULT_COLUMNS if c not in ("source_file", "processed_at")]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


def _read(tables, name):
    return pq.read_table(os.path.join(tables, name + ".parquet")).to_pylist()


def _values(row):
    return tuple(row[c] for c in MEASURED)


def test_rebuilt_table_has_the_archived_rows_under_their_old_names(spark, tables, tmp_path):
    moves = duck(tables).sql(
        f"SELECT bucket, moved_to, copy_generation, name FROM ({sr.MOVE_NOTICE_PAIRS_SQL}) ORDER BY deleted_at DESC, name"
    ).fetchall()
    before = {}
    for bucket, moved_to, generation, name in moves:
        before.setdefault((bucket, moved_to, generation), name)
    want, unusable = Counter(), set()
    for file in _read(tables, "report_files"):
        around = [f for f in _read(tables, "watch_folders")
                  if f["bucket"] == file["bucket"] and file["name"].startswith(f["processed_prefix"])]
        if not around or not file["name"].lower().endswith(".csv"):
            continue
        folder = min(around, key=lambda f: f["folder_id"])
        name = before.get((file["bucket"], file["name"], file["generation"]),
                          folder["watch_prefix"] + file["name"].rsplit("/", 1)[-1])
        read = plain.extract(file["content"])
        if read["strict_reason"] and read["inferred_reason"]:
            unusable.add((file["bucket"], file["name"], read["inferred_reason"]))
        rows = read["rows_inferred"] if read["strict_reason"] else read["rows_strict"]
        want.update((name, *_values(row)) for row in rows)

    got = ri.rebuild_from_archive(spark, tables, str(tmp_path)).collect()
    assert Counter((r.source_file, *_values(r)) for r in got) == want and want
    assert len({r.processed_at for r in got}) == 1
    without = spark.read.parquet(str(tmp_path / "without_rows")).collect()
    assert {(r.bucket, r.name, r.inferred_reason) for r in without} == unusable


def test_reupload_changes_equal_set_differences(spark, tables):
    old, new = {}, {}
    con = duck(tables)
    dedup = con.sql(rr.RESULTS_DEDUP_SQL)
    for row in (dict(zip(dedup.columns, values)) for values in dedup.fetchall()):
        old.setdefault(row["source_file"], set()).add(_values(row))
    for bucket, name, content in con.sql(
        """SELECT r.bucket, r.name, r.content FROM report_files r WHERE suffix(lower(r.name), '.csv') AND EXISTS (
             SELECT 1 FROM watch_folders f WHERE f.bucket = r.bucket AND starts_with(r.name, f.watch_prefix)
             AND NOT starts_with(r.name, f.processed_prefix) AND NOT starts_with(r.name, f.failed_prefix))"""
    ).fetchall():
        for row in plain.extract(content)["rows_strict"]:
            new.setdefault(name, set()).add(_values(row))
    both = old.keys() & new.keys()
    want = Counter((f, "removed", *row) for f in both for row in old[f] - new[f])
    want.update((f, "added", *row) for f in both for row in new[f] - old[f])
    got = ri.reupload_changes(spark, tables).collect()
    assert Counter((r.source_file, r.change, *_values(r)) for r in got) == want and both


def test_equal_odd_values_are_no_change(spark):
    schema = spark.createDataFrame([], "sample long, max_stress_mpa double, notes string").schema
    fill = lambda df: df.selectExpr(
        *(c if c in df.columns else f"CAST(NULL AS STRING) AS {c}" for c in RESULT_COLUMNS if c != "source_file"), "'a.csv' AS source_file"
    )
    old = spark.createDataFrame([(1, float("inf"), None), (2, 0.0, "x"), (2, 0.0, "x"), (3, 1.0, "x")], schema)
    new = spark.createDataFrame([(1, float("inf"), None), (2, -0.0, "x"), (3, 1.0, "X")], schema)
    got = ri.changed_rows(fill(old), fill(new)).select("change", "sample", "notes").collect()
    assert sorted(map(tuple, got)) == [("added", 3, "X"), ("removed", 3, "x")]
