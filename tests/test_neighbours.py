from functools import reduce
from operator import add

import numpy as np
import pytest

from strainline.operators import neighbours


def _plain(points, count):
    for kind, key, place in points:
        away = lambda p: float(np.sqrt(reduce(add, ((a - b) ** 2 for a, b in zip(place, p)))))
        others = sorted((away(p), k) for g, k, p in points if g == kind and k != key)
        for rank, (distance, other) in enumerate(others[:count], 1):
            yield kind, key, rank, other, distance


@pytest.mark.parametrize("searches_at_once", [50_000, 7])
def test_same_neighbours_as_all_pairs(spark, monkeypatch, searches_at_once):
    """Many small cells, a crowded place, ties on a grid, and kinds with few points."""
    monkeypatch.setattr(neighbours, "CELL_ROWS", 8)
    monkeypatch.setattr(neighbours, "SEARCHES_AT_ONCE", searches_at_once)
    numbers = np.random.default_rng(5)
    points = [("a", f"r{k}", numbers.normal(size=3).tolist()) for k in range(150)]
    points += [("a", f"g{k}", [float(k % 5), float(k // 5), 0.0]) for k in range(25)]
    points += [("a", f"c{k}", [1.0, 1.0, 0.0]) for k in range(60)]
    points += [("b", f"b{k}", [float(k), 0.0, 0.0]) for k in range(3)] + [("alone", "x", [0.0, 0.0, 0.0])]
    df = spark.createDataFrame(points, "kind string, key string, place array<double>")
    got = neighbours.nearest_others(df, axes=3, count=4).collect()
    assert sorted(map(tuple, got)) == sorted(_plain(points, 4))


def test_no_points_have_no_neighbours(spark):
    df = spark.createDataFrame([], "kind string, key string, place array<double>")
    assert neighbours.nearest_others(df, axes=3).collect() == []
