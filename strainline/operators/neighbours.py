"""The nearest others of every point, exactly, without comparing all pairs.

Space is cut into cells of similar size.  Each point first searches its own
cell; the distance of the last neighbour found there limits which other cells
can hold a nearer one, and only those are searched as well.  Points at the same
place are searched for once, and of such points only the first few keys can be
among anybody's nearest, so a crowded place costs no more than another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strainline.workspace import staged

#: Points per cell, about, and points of which the cells are measured.
CELL_ROWS, SAMPLE_ROWS = 1_000, 100_000
#: Searches that one task holds for a cell; a cell asked more often is given to several tasks.
SEARCHES_AT_ONCE = 50_000
_DISTANCES_AT_ONCE = 1 << 21


def _cells(sample: np.ndarray, rows: float, first: int = 0) -> tuple[object, int]:
    """Halve ``sample`` along its widest axis down to ``rows`` points: a tree of (axis, cut, low, high), and its cells' end."""
    axis = int(np.ptp(sample, axis=0).argmax())
    cut = np.median(sample[:, axis])
    low = sample[:, axis] <= cut
    if len(sample) <= rows or low.all():
        return first, first + 1
    left, middle = _cells(sample[low], rows, first)
    right, end = _cells(sample[~low], rows, middle)
    return (axis, cut, left, right), end


def _cell_of(tree: object, places: np.ndarray) -> np.ndarray:
    if not isinstance(tree, tuple):
        return np.full(len(places), tree)
    axis, cut, left, right = tree
    low, cells = places[:, axis] <= cut, np.empty(len(places), int)
    cells[low], cells[~low] = _cell_of(left, places[low]), _cell_of(right, places[~low])
    return cells


def _with_cells(points: DataFrame) -> DataFrame:
    """``points`` with the ``cell`` of each; the cells are measured on a sample of bounded size."""
    total = max(points.count(), 1)
    sample = points.select("kind", "place").sample(min(1.0, SAMPLE_ROWS / total), seed=1).toPandas()
    rows = max(CELL_ROWS * min(1.0, SAMPLE_ROWS / total), 2)
    trees = {kind: _cells(np.stack(of_kind), rows)[0] for kind, of_kind in sample.groupby("kind")["place"]}

    @F.pandas_udf("int")
    def cell(kinds: pd.Series, places: pd.Series) -> pd.Series:
        cells = pd.Series(0, index=kinds.index)
        for kind, members in places.groupby(kinds):
            cells[members.index] = _cell_of(trees.get(kind, 0), np.stack(members))
        return cells

    return points.withColumn("cell", cell("kind", "place"))


def _search(searches: DataFrame, stored: DataFrame, count: int) -> DataFrame:
    """For each place in ``searches``, the ``count`` nearest points of the named cell as ``found`` (distance, key)."""

    def nearest(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame()
        held, keys, distances = held.sort_values("key"), [], []
        names, there, here = held["key"].to_numpy(), np.stack(held["place"]), np.stack(asked["place"])
        step = max(_DISTANCES_AT_ONCE // len(there), 1)
        for k in range(0, len(here), step):
            squares = sum((here[k : k + step, None, axis] - there[None, :, axis]) ** 2 for axis in range(there.shape[1]))
            away = np.sqrt(squares)
            order = np.argsort(away, axis=1, kind="stable")[:, :count]
            keys.extend(names[order])
            distances.extend(np.take_along_axis(away, order, axis=1))
        return asked[["kind", "place", "cell"]].assign(keys=keys, distances=distances)

    parts = searches.groupBy("kind", "cell").agg(F.ceil(F.count(F.lit(1)) / SEARCHES_AT_ONCE).cast("int").alias("parts"))
    asked = searches.join(parts, ["kind", "cell"]).withColumn("part", F.pmod(F.hash("place"), "parts")).drop("parts")
    held = stored.join(parts, ["kind", "cell"]).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    held = held.toDF(*held.columns)  # columns of its own, as both sides come from the same table
    by = ["kind", "cell", "part"]
    schema = f"kind string, place array<double>, cell int, keys array<{stored.schema['key'].dataType.simpleString()}>, distances array<double>"
    found = asked.groupBy(*by).cogroup(held.groupBy(*by)).applyInPandas(nearest, schema)
    pairs = F.zip_with("distances", "keys", lambda d, k: F.struct(d.alias("distance"), k.alias("key")))
    return found.select("kind", "place", "cell", pairs.alias("found"))


def _further_cells(own: DataFrame, stored: DataFrame, axes: int, count: int) -> DataFrame:
    """The other cells in which each place of ``own`` may have a neighbour as near as those found."""
    corner = lambda of: F.array(*(of(F.col("place")[k]) for k in range(axes)))
    boxes = stored.groupBy("kind", "cell").agg(corner(F.min).alias("low"), corner(F.max).alias("high")).toPandas()
    boxes = {kind: (b["cell"].to_numpy(), np.stack(b["low"]), np.stack(b["high"])) for kind, b in boxes.groupby("kind")}

    def within_reach(row: tuple) -> np.ndarray:
        cells, low, high = boxes[row.kind]
        gap = np.maximum(np.maximum(low - row.place, row.place - high), 0)
        # A little more than the reach, as the two distances are rounded differently.
        return cells[(np.sqrt((gap**2).sum(axis=1)) <= row.reach * (1 + 1e-9)) & (cells != row.cell)]

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["kind", "place"]].assign(cells=[within_reach(row) for row in batch.itertuples(index=False)])

    reach = F.when(F.size("found") == count, F.element_at("found", -1)["distance"]).otherwise(float("inf"))
    searching = own.select("kind", "place", "cell", reach.alias("reach"))
    visited = searching.mapInPandas(visits, "kind string, place array<double>, cells array<int>")
    return visited.select("kind", "place", F.explode("cells").alias("cell"))


def nearest_others(points: DataFrame, axes: int, count: int = 5) -> DataFrame:
    """Each point's ``count`` nearest others of its kind: ``kind, key, rank, other, distance``.

    ``points`` has ``kind`` (a string; a few kinds), a unique ``key`` within it,
    and ``place``, an array of ``axes`` finite numbers.  Equal distances rank by
    key.  A point with fewer others gets all of them, one without others no row.
    """
    points = staged(points.select("kind", "key", "place"), "points")
    # Spark applies this limit before the shuffle, so a crowded place is not gathered whole.
    firsts = F.row_number().over(Window.partitionBy("kind", "place").orderBy("key"))
    stored = points.withColumn("_nth", firsts).filter(F.col("_nth") <= count + 1)
    stored = staged(_with_cells(staged(stored, "places")), "cells")
    own = staged(_search(stored.filter("_nth = 1").select("kind", "place", "cell"), stored.drop("_nth"), count + 1), "nearest")
    further = staged(_further_cells(own, stored, axes, count + 1), "searches")
    both = own.unionByName(_search(further, stored.drop("_nth"), count + 1))
    best = both.groupBy("kind", "place").agg(F.array_sort(F.flatten(F.collect_list("found"))).alias("found"))
    others = F.slice(F.filter("found", lambda f: f["key"] != F.col("key")), 1, count)
    ranked = points.join(best, ["kind", "place"]).select("kind", "key", F.posexplode(others).alias("rank", "_other"))
    return ranked.select("kind", "key", (F.col("rank") + 1).alias("rank"), F.col("_other.key").alias("other"), "_other.distance")
