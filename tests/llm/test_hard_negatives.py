"""Hard negatives against scoring every pair, on small made-up vectors."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from strainline.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, id string, anchor string"


def every_pair(rows, is_anchor, positives=5, negatives=3):
    usable = [
        (key, [math.floor(256 * x) for x in vector], label)
        for key, vector, label, *_ in rows
        if key is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)
    ]
    out = []
    for k, (anchor, mine, label) in enumerate(usable):
        if not is_anchor(anchor):
            continue
        scores = [(-sum(a * b for a, b in zip(mine, other)), key, kind) for n, (key, other, kind) in enumerate(usable) if n != k]
        for positive, partner, _ in sorted(s for s in scores if s[2] == label)[:positives]:
            fits = sorted(s for s in scores if s[2] != label and 50 * -positive <= 100 * -s[0] <= 95 * -positive)
            out += [(anchor, partner, rank, key, -positive, -score) for rank, (score, key, _) in enumerate(fits[:negatives], 1)]
    return sorted(out)


def mined(spark, rows, **options):
    found = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 5 == 0, **options)
    return sorted(map(tuple, found.collect()))


def vectors(seed, count, size, labels):
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((4, size))
    found = centres[rng.integers(0, 4, count)] + rng.standard_normal((count, size))
    found /= np.linalg.norm(found, axis=1)[:, None]
    return [(k, v, int(rng.integers(0, labels)), "", "") for k, v in enumerate(found.astype(np.float32).tolist())]


@pytest.fixture(params=[(64, 1 << 12), (70, 50)])
def rows(request, monkeypatch):
    size, block = request.param
    monkeypatch.setattr(hn, "_BLOCK_ROWS", block)
    made = vectors(7, 400, size, 3)
    made += [(1000 + k, made[k][1], k % 2, "", "") for k in range(0, 60, 3)]  # copies, tied scores
    odd = [float("nan"), float("inf"), None]
    made += [(2000 + 5 * k, [x] + [0.5] * (size - 1), 1, "", "") for k, x in enumerate(odd)]
    made += [(3000, None, 1, "", ""), (3005, made[0][1], None, "", ""), (None, made[0][1], 1, "", ""), (3010, [], 1, "", ""),
             (3015, [0.3] * 9, 2, "", ""), (3020, [0.0] * size, 0, "", ""), (3025, made[1][1], 99, "", ""), made[10], made[10]]
    random.Random(1).shuffle(made)
    return made


def test_equals_scoring_every_pair(spark, rows):
    assert mined(spark, rows) == every_pair(rows, lambda key: key % 5 == 0)


def test_other_numbers_of_partners(spark):
    made = vectors(3, 80, 5, 2)
    assert mined(spark, made, positives=2, negatives=1) == every_pair(made, lambda key: key % 5 == 0, 2, 1)


def test_without_rows_or_usable_rows(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(5, None, None, None, None), (10, [1e30], 1, None, None)]) == []


def test_intervals_hold_the_score_and_are_narrow():
    made = np.floor(np.array([row[1] for row in vectors(4, 300, 64, 2)]) * 256).astype(np.int32)
    low, high = hn.Codes(made, 5).intervals(hn.Codes(made, 5), slice(0, 300))
    score = made.astype(np.int64) @ made.T
    assert ((low <= score) & (score <= high)).all()
    assert np.median(high - low) < 0.3 * 256**2
