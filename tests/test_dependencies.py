import os
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from strainline.plans import results_reports as rr
from tests.compare import duck


def _by_search(rows, columns):
    """Every smallest determining set, found by grouping the rows anew for each set."""
    found = {}
    for size in range(1, len(columns)):
        for chosen in combinations(columns, size):
            for other in set(columns) - set(chosen):
                if any(y == other and set(x) < set(chosen) for x, y in found):
                    continue
                groups = defaultdict(Counter)
                for row in rows:
                    if None not in (key := tuple(row[c] for c in chosen)) and row[other] is not None:
                        groups[key][row[other]] += 1
                counted = sum(g.total() for g in groups.values())
                breaking = counted - sum(max(g.values()) for g in groups.values())
                if counted and breaking * 100 <= counted:
                    found[chosen, other] = (counted, breaking)
    return found


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_same_dependencies_as_a_plain_search(spark, data_dir, tmp_path, which):
    tables = os.path.join(data_dir, which)
    got = {(tuple(r.determinant), r.dependent): (r.counted, r.breaking)
           for r in rr.column_dependencies(spark, tables, str(tmp_path)).collect()}
    table = duck(tables).sql(rr.RESULTS_DEDUP_SQL).select(*rr.TEST_ENTRIES).fetchall()
    want = _by_search([dict(zip(rr.TEST_ENTRIES, row)) for row in table], rr.TEST_ENTRIES)
    assert got == want and want

    written = spark.read.parquet(str(tmp_path / "breaking_rows")).groupBy("determinant", "dependent").count().collect()
    assert {(tuple(r.determinant), r.dependent): r["count"] for r in written} == {k: b for k, (_, b) in want.items() if b}


def test_breaking_row_is_the_rare_spelling(spark):
    from strainline.operators.dependencies import breaking_rows, find_dependencies, value_counts

    rows = [("p1", "e1", k) for k in range(150)] + [("P1", "e1", 150), (None, "e1", 151), ("p2", "e2", 152)]
    df = spark.createDataFrame(rows, "pellet string, film string, row int")
    counts = value_counts(df, ["pellet", "film"])
    found = find_dependencies(counts, ["pellet", "film"])
    assert {(d.determinant, d.dependent, d.counted, d.breaking) for d in found} == {
        (("film",), "pellet", 152, 1), (("pellet",), "film", 152, 0)
    }
    assert [r.row for r in breaking_rows(df, counts, ["pellet", "film"], found).collect()] == [150]

    none = df.limit(0)
    counts = value_counts(none, ["pellet", "film"])
    assert find_dependencies(counts, ["pellet", "film"]) == []
    assert breaking_rows(none, counts, ["pellet", "film"], []).columns == ["determinant", "dependent", *df.columns]


def test_value_combinations_are_dealt_by_number(spark, monkeypatch):
    from strainline.operators import dependencies

    monkeypatch.setattr(dependencies, "COMBINATIONS_PER_TASK", 10)
    counts = dependencies.value_counts(spark.range(100).selectExpr("id AS a", "id % 3 AS b"), ["a", "b"])
    assert counts.count() == 100 and counts.rdd.getNumPartitions() == 10
