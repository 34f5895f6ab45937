import os
import tempfile
import time

from pyspark.sql import functions as F

from strainline.layout import RESULT_COLUMNS, RESULT_SCHEMA
from strainline.plans import extraction as ex
from strainline.sinks import storage
from strainline.sinks.results_table import CatalogTable, ResultsTable
from strainline.sources.reports import OBJECTS_PER_TASK, STREAM, fetch_objects, list_objects, scan_reports
from strainline.workspace import even_tasks_for, staged


def _rows(spark, n, source="a.csv"):
    data = [(i, 1.0, None, None, None, None, None, None, "P", "E", "MD", f"{i:03d}", None, None, "", "AB", source, None)
            for i in range(n)]
    return spark.createDataFrame(data, RESULT_SCHEMA)


def test_rewritten_load_replaces_itself(spark):
    table = ResultsTable(tempfile.mkdtemp(prefix="results-"))
    table.write_load(_rows(spark, 5), "l1")
    table.write_load(_rows(spark, 5), "l1")
    table.write_load(_rows(spark, 3, "b.csv"), "l2")
    assert table.read(spark).count() == 8
    table.append(_rows(spark, 5))
    assert table.read(spark).count() == 13


def test_replace_switches_versions_whole(spark):
    table = ResultsTable(tempfile.mkdtemp(prefix="results-"))
    table.append(_rows(spark, 4))
    before = table.current_version()
    table.replace(table.read(spark).filter(F.col("sample") < 2))
    assert table.current_version() != before
    assert sorted(r.sample for r in table.read(spark).select("sample").collect()) == [0, 1]
    assert table.read(spark).columns == RESULT_COLUMNS


def test_load_added_during_a_replacement_survives(spark, monkeypatch):
    table = ResultsTable(tempfile.mkdtemp(prefix="results-"))
    table.append(_rows(spark, 4))
    write = table._write

    def write_while_another_job_appends(rows, load_id, version, overwrite):
        write(rows, load_id, version, overwrite)
        if not overwrite:
            write(_rows(spark, 3, "late.csv"), "late", table.current_version(), True)

    monkeypatch.setattr(table, "_write", write_while_another_job_appends)
    table.replace(table.read(spark).filter(F.col("sample") < 2))
    assert table.read(spark).count() == 5


def test_load_added_just_before_the_switch_survives(spark, monkeypatch):
    table = ResultsTable(tempfile.mkdtemp(prefix="results-"))
    table.append(_rows(spark, 4))
    switch = storage.write_text_atomic

    def switch_after_another_job_appends(uri, text):
        monkeypatch.setattr(storage, "write_text_atomic", switch)
        table.write_load(_rows(spark, 3, "late.csv"), "late")
        switch(uri, text)

    loads = table.loads()
    kept = table.read(spark, loads=loads).filter(F.col("sample") < 2)
    table.append(_rows(spark, 1, "early.csv"))
    monkeypatch.setattr(storage, "write_text_atomic", switch_after_another_job_appends)
    table.replace(kept, loads)
    assert table.read(spark).count() == 2 + 1 + 3
    table.write_load(_rows(spark, 2, "late.csv"), "late")
    assert table.read(spark).count() == 2 + 1 + 2
    table.replace(table.read(spark, with_load=True))
    table.write_load(_rows(spark, 3, "late.csv"), "late")
    assert table.read(spark).count() == 2 + 1 + 3


def test_empty_first_load_reads_as_no_rows(spark):
    table = ResultsTable(tempfile.mkdtemp(prefix="results-"))
    table.append(_rows(spark, 1).limit(0))
    assert table.read(spark).count() == 0
    table.append(_rows(spark, 2))
    assert table.read(spark).count() == 2


def test_extraction_plan_has_no_shuffle_or_python(spark, sf001):
    from strainline.sources import reports as rp

    wide_dir = os.path.join(tempfile.mkdtemp(prefix="listing-"), "report_files")
    n = spark.sparkContext.defaultParallelism * 2
    spark.read.parquet(os.path.join(sf001, "report_files.parquet")).repartition(n).write.parquet(wide_dir)
    listing = spark.read.parquet(wide_dir)
    assert listing.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    folders = spark.read.parquet(os.path.join(sf001, "watch_folders.parquet"))
    files = rp.scan_reports(listing, folders, rp.STREAM)
    plan = ex.specimens(ex.parse_reports(files), "strict")._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "RoundRobinPartitioning" not in plan and "SortMergeJoin" not in plan
    # The only shuffle groups the small folder table before it is broadcast.
    assert plan.count("Exchange hashpartitioning") == 1
    assert "BroadcastHashJoin" in plan


def _store(files):
    """A store made up for a test: {name: content} in bucket b, and each file's manifest values."""
    root = tempfile.mkdtemp(prefix="store-")
    for name, content in files.items():
        path = os.path.join(root, "b", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(content)
        os.utime(path, (1_700_000_000, 1_700_000_000))
    return root


def _moves(spark, *moves):
    return spark.createDataFrame(
        [("b", source, target, size) for source, target, size in moves],
        "bucket string, source_file string, moved_to string, size long",
    ).withColumn("updated", F.timestamp_seconds(F.lit(1_700_000_000)))


def _read(root, name):
    with open(os.path.join(root, "b", name), "rb") as f:
        return f.read()


def test_overlapping_watch_folders_are_each_asked(spark):
    columns = "folder_id long, bucket string, machine string, watch_prefix string, processed_prefix string, failed_prefix string, target_table string"
    folders = spark.createDataFrame(
        [(1, "b", "m", "in/", "out/", "bad/", "t"), (2, "b", "m", "in/sub/", "in/sub/done/", "in/sub/bad/", "t")], columns
    )
    names = ["in/a.csv", "in/sub/b.csv", "in/sub/done/c.CSV", "in/sub/done/c.txt", "out/d.csv", "elsewhere/e.csv"]
    listing = spark.createDataFrame([("b", name, 1, None) for name in names], "bucket string, name string, size long, updated timestamp")
    found = {r.source_file: r.folder_id for r in scan_reports(listing, folders, STREAM).collect()}
    assert found == {"in/a.csv": 1, "in/sub/b.csv": 2, "in/sub/done/c.CSV": 1}


def test_catalog_table_is_created_and_keeps_each_load_once(spark):
    table = CatalogTable("tensile_specimens")
    for load, n in (("l1", 5), ("l1", 4), ("l2", 2)):
        table.write_load(_rows(spark, n), load)
    assert table.read(spark).count() == 6 and table.read(spark).columns == RESULT_COLUMNS


def test_only_names_under_watch_prefixes_are_listed_and_hidden_ones_count(spark):
    root = _store({"in/_x.csv": b"a", "in/sub/.y.csv": b"", "in/z 1+2%.csv": b"abc", "other/never.csv": b"no"})
    folders = spark.createDataFrame([("b", "in/"), ("b", "in/sub/")], "bucket string, watch_prefix string")
    listed = list_objects(spark, root, folders)
    assert {r.name: r.size for r in listed.collect()} == {"in/_x.csv": 1, "in/sub/.y.csv": 0, "in/z 1+2%.csv": 3}
    read = fetch_objects(root, listed.union(listed.limit(1).withColumn("name", F.lit("in/gone.csv"))))
    assert sorted(bytes(r.content) for r in read.collect()) == [b"", b"a", b"abc"]


def test_tasks_fill_all_cores_evenly(spark):
    cores = spark.sparkContext.defaultParallelism
    assert even_tasks_for(staged(spark.range(10 * cores + 1), "rows"), 5) == 3 * cores
    assert even_tasks_for(staged(spark.range(0), "rows"), 5) == cores


def test_a_core_reads_many_objects_in_one_task(spark):
    cores = spark.sparkContext.defaultParallelism
    assert even_tasks_for(staged(spark.range(1500 * cores), "rows"), OBJECTS_PER_TASK) == cores
