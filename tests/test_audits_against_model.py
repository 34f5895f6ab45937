"""Audits of reports compared with a plain-Python reading of the same files."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from strainline.plans import report_audits as ra
from tests import plain_reports as plain

KNOWN = [h for h, _, _ in plain.HEADERS]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


def _reports(tables, prefix="watch_prefix"):
    """(file, its folder, the model's reading) of every report under a prefix."""
    folders = pq.read_table(os.path.join(tables, "watch_folders.parquet")).to_pylist()
    for file in pq.read_table(os.path.join(tables, "report_files.parquet")).to_pylist():
        fits = [f for f in folders if f["bucket"] == file["bucket"] and file["name"].startswith(f[prefix])]
        if fits and file["name"].lower().endswith(".csv"):
            yield file, max(fits, key=lambda f: len(f["watch_prefix"])), plain.extract(file["content"])


def _header(content):
    """The header of a well-formed report, else None."""
    records, unclosed = plain.read_records("\n".join(content.decode("utf-8", errors="replace").splitlines()[1:]))
    wide = records and any(len(r) > len(records[0]) for r in records[1:])
    return None if unclosed or wide or not records else records[0]


def _rows(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in df.collect())


def _outcome(file, folder, model):
    base = file["name"].rsplit("/", 1)[-1]
    reason = model["inferred_reason"]
    prefix = folder["failed_prefix" if reason else "processed_prefix"]
    return ("failed" if reason else "processed"), reason, len(model["rows_inferred"]), prefix + base


def test_manifest_and_its_totals(spark, tables):
    rows, days, targets = Counter(), defaultdict(lambda: [0, 0, 0, 0]), defaultdict(list)
    for file, folder, model in _reports(tables):
        status, reason, n, target = _outcome(file, folder, model)
        rows[file["bucket"], file["name"], status, reason, n, target] += 1
        targets[file["bucket"], target].append(file["name"])
        day = days[folder["folder_id"], file["updated"].date()]
        for i, value in enumerate((1, status == "processed", status == "failed", n)):
            day[i] += value
    assert _rows(ra.file_manifest(spark, tables)) == rows
    assert _rows(ra.daily_ingest_totals(spark, tables)) == Counter((*k, *v) for k, v in days.items())
    assert _rows(ra.run_totals(spark, tables)) == Counter([tuple(map(sum, zip(*days.values())))])
    shared = {k: sorted(v) for k, v in targets.items() if len(v) > 1}
    assert _rows(ra.destination_collisions(spark, tables)) == Counter(
        (*k, len(v), tuple(v), v[-1]) for k, v in shared.items()
    )


def test_rejections(spark, tables):
    want = Counter(
        (folder["folder_id"], f"{file['updated']:%Y-%m}", model["strict_reason"])
        for file, folder, model in _reports(tables) if model["strict_reason"]
    )
    got = {tuple(r)[:3]: r.files for r in ra.failure_reason_counts(spark, tables).collect()}
    assert got == dict(want)
    assert _rows(ra.recover_failed_files(spark, tables)) == Counter(
        (f["bucket"], f["name"], m["strict_reason"], m["inferred_reason"], len(m["rows_inferred"]))
        for f, _, m in _reports(tables, "failed_prefix")
    )


def test_headers(spark, tables):
    variants, drift = Counter(), Counter()
    for file, _, _ in _reports(tables):
        header = _header(file["content"])
        if header is None:
            continue
        variants[tuple(header)] += 1
        first = [header.index(h) for h in KNOWN if h in header]
        if header != KNOWN:
            drift[
                file["bucket"], file["name"], tuple(h for h in KNOWN if h not in header),
                tuple(h for h in header if h not in KNOWN), tuple(h for h in KNOWN if header.count(h) > 1),
                first != sorted(first),
            ] += 1
    assert _rows(ra.header_variants(spark, tables)) == Counter(
        (h, n, tuple(k for k in KNOWN if k not in h), tuple(c for c in h if c not in KNOWN), list(h) == KNOWN)
        for h, n in variants.items()
    )
    assert _rows(ra.schema_drift_files(spark, tables)) == drift


def test_timestamps(spark, tables):
    differ, ambiguous = Counter(), Counter()
    for file, _, model in _reports(tables):
        typed, name = model.get("typed", []), (file["bucket"], file["name"])
        first = next((t["ts_text"] for t in typed if t["ts_text"] != ""), "")
        precision, month_first, day_first, _ = plain.readings(first)
        if precision == "s" and month_first and day_first and month_first != day_first:
            ambiguous[*name, first, day_first, month_first] += 1
        if not model["strict_reason"] and not model["inferred_reason"]:
            for t in typed:
                if t["sample"] is not None and t["ts_strict"] != t["ts_inferred"]:
                    differ[*name, t["row_index"], t["ts_text"], t["ts_strict"], t["ts_inferred"]] += 1
    assert _rows(ra.timestamp_mode_disagreements(spark, tables)) == differ
    assert _rows(ra.ambiguous_date_files(spark, tables)) == ambiguous


def test_upload_delay(spark, tables):
    want = {}
    for file, folder, model in _reports(tables):
        times = [r["timestamp_start"] for r in model["rows_strict"] if r["timestamp_start"]]
        if times and not file["name"].startswith((folder["processed_prefix"], folder["failed_prefix"])):
            delay = file["updated"] - max(times).replace(tzinfo=dt.timezone.utc)
            want[file["bucket"], file["name"]] = max(times), pytest.approx(delay.total_seconds() / 3600)
    got = ra.upload_to_test_delay(spark, tables).collect()
    assert {(r.bucket, r.source_file): (r.last_test, r.delay_hours) for r in got} == want
    assert all(r.late == (r.delay_hours > 48) for r in got)


def test_equal_files(spark, tables):
    groups = defaultdict(list)
    for file, _, _ in _reports(tables):
        if file["content"]:
            groups[file["content"]].append((file["bucket"], file["name"]))
    assert _rows(ra.duplicate_content_groups(spark, tables)) == Counter(
        (*member, *min(g), len(g)) for g in groups.values() if len(g) > 1 for member in g
    )
