"""Partly equal reports against comparing every two reports."""

import itertools
import os
import random
from collections import defaultdict

import pytest

from strainline.operators.overlaps import partly_equal
from strainline.plans import extraction as ex
from strainline.plans import report_audits as ra
from strainline.sources.tables import read_table


def every_pair(files):
    """``files``: {(bucket, name): (set of rows, content)}."""
    for (a, (mine, content)), (b, (theirs, other)) in itertools.combinations(sorted(files.items()), 2):
        shared = len(mine & theirs)
        if 2 * shared > min(len(mine), len(theirs)):
            yield (*a, *b, len(mine), len(theirs), shared, content == other)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_reports_equal_comparing_every_two(spark, data_dir, which):
    tables = os.path.join(data_dir, which)
    content = {(r.bucket, r.name): bytes(r.content) for r in read_table(spark, tables, "report_files").collect()}
    accepted = {(r.bucket, r.source_file) for r in ex.file_verdicts(spark, tables).collect() if r.inferred_reason is None}
    numbered = {(r.bucket, r.source_file, r.row_index) for r in ex.parse_sample_id(spark, tables).collect() if r.sample is not None}
    rows = defaultdict(set)
    for r in ex.bind_headers(spark, tables).collect():
        if tuple(r)[:3] in numbered:
            rows[r.bucket, r.source_file].add(tuple(r)[3:])
    want = set(every_pair({file: (rows[file], content[file]) for file in accepted}))
    got = list(map(tuple, ra.partly_equal_reports(spark, tables).collect()))
    assert set(got) == want and len(got) == len(want)


def test_common_rows_growing_exports_and_copies(spark):
    rng = random.Random(2)
    files = {("b", f"f{k}"): ({f"c{n}" for n in rng.sample(range(12), 5)} | {f"{k}-{n}" for n in range(k % 7)}, str(k)) for k in range(60)}
    files |= {("b", f"grown{k}"): ({f"g{n}" for n in range(k)}, "g") for k in range(1, 12)}
    files |= {("a", f"copy{k}"): ({"x", "y"}, "same" if k % 2 else "other") for k in range(6)}
    rows = [(*name, sorted(rows), content) for name, (rows, content) in files.items()]
    found = partly_equal(spark.createDataFrame(rows, "bucket string, source_file string, rows array<string>, content_hash string"))
    assert sorted(map(tuple, found.collect())) == sorted(every_pair(files))
