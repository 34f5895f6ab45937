"""Which columns determine others, apart from a few rows that are probably typing errors.

A set of columns determines another column when rows that agree in the set also
agree in that column, once at most a small share of rows is taken out.  The
search goes level by level: sets that contain a smaller determining set are
never counted.  All sets of a level are counted together over the distinct
value combinations, so a value held by many rows weighs no more than a rare one.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from strainline.workspace import staged, tasks_for

#: Value combinations in one task at most.  A task multiplies them by up to 140 column sets and keeps the groups in memory.
COMBINATIONS_PER_TASK = 20_000


@dataclass(frozen=True)
class Dependency:
    """``breaking`` of the ``counted`` rows must go for ``determinant`` to determine ``dependent``."""

    determinant: tuple[str, ...]
    dependent: str
    counted: int
    breaking: int


def value_counts(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Each distinct combination of ``columns`` with its number of rows ``n``, stored.

    They are dealt to tasks by their number, as the search multiplies them.
    """
    counts = staged(rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")), "value-counts")
    return counts.repartition(tasks_for(counts, COMBINATIONS_PER_TASK))


def find_dependencies(counts: DataFrame, columns: list[str], percent: int = 1) -> list[Dependency]:
    """Every smallest set of ``columns`` that determines another one but for ``percent`` of the rows.

    Rows with a NULL in the set or in the dependent column do not count for that
    pair; without any other row the set determines nothing.  The number of
    results is bounded by the number of column sets, not by the data.
    """
    found: list[Dependency] = []
    for size in range(1, len(columns)):
        open_pairs = [
            (chosen, other)
            for chosen in combinations(columns, size)
            for other in columns
            if other not in chosen
            and not any(d.dependent == other and set(d.determinant) < set(chosen) for d in found)
        ]
        if not open_pairs:
            break
        groups = _groups(counts, columns, open_pairs).agg(F.sum("n").alias("rows"), F.max("n").alias("most"))
        sums = groups.groupBy("pair").agg(F.sum("rows").alias("counted"), F.sum(F.col("rows") - F.col("most")).alias("breaking"))
        for row in sums.filter(F.col("breaking") * 100 <= F.col("counted") * percent).orderBy("pair").collect():
            found.append(Dependency(*open_pairs[row.pair], row.counted, row.breaking))
    return found


def breaking_rows(rows: DataFrame, counts: DataFrame, columns: list[str], found: list[Dependency]) -> DataFrame:
    """``rows`` that break a dependency, once for each, with its ``determinant`` and ``dependent``.

    Among rows that agree in the determinant, the most frequent dependent value
    is taken as right, and of equally frequent ones the smallest.
    """
    if not found:
        return rows.limit(0).select(F.array(F.lit("")).alias("determinant"), F.lit("").alias("dependent"), *rows.columns)
    pairs = [(d.determinant, d.dependent) for d in found]
    ranked = F.struct((-F.col("n")).alias("order"), "value")
    usual = _groups(counts, columns, pairs).agg(F.min(ranked).alias("usual"), F.sum("n").alias("rows"))
    broken = usual.filter(F.col("rows") > -F.col("usual.order")).select("pair", "key", F.col("usual.value").alias("usual"))

    # Whole rows are joined once, with the few value combinations that break something.
    wrong = _with_pairs(counts, columns, pairs).join(broken, ["pair", "key"]).filter(F.col("value") != F.col("usual"))
    wrong = wrong.groupBy(F.struct(*columns).alias("_values")).agg(F.collect_set("pair").alias("_pairs"))
    named = F.array(*(F.struct(F.array(*map(F.lit, d)).alias("determinant"), F.lit(y).alias("dependent")) for d, y in pairs))
    joined = rows.join(wrong, F.struct(*(rows[c] for c in columns)) == F.col("_values"))
    return joined.select(*(rows[c] for c in rows.columns), F.explode("_pairs").alias("_pair")).select(
        F.get(named, F.col("_pair"))["determinant"].alias("determinant"),
        F.get(named, F.col("_pair"))["dependent"].alias("dependent"),
        *rows.columns,
    )


def _with_pairs(counts: DataFrame, columns: list[str], pairs: list[tuple[tuple[str, ...], str]]) -> DataFrame:
    """``counts`` once per pair that it has all values for: ``pair``, the determinant's ``key``, the dependent ``value``."""
    bit = {c: 1 << k for k, c in enumerate(columns)}
    table = F.array(*(
        F.struct(F.lit(k).alias("pair"), F.lit(sum(bit[c] for c in chosen)).alias("_key"), F.lit(bit[other]).alias("_value"))
        for k, (chosen, other) in enumerate(pairs)
    ))
    missing = reduce(Column.bitwiseOR, (F.when(F.col(c).isNull(), bit[c]).otherwise(0) for c in columns))
    # A struct has a field for every column, so that all pairs share one schema.
    only = lambda kept: F.struct(*(F.when(F.col(kept).bitwiseAND(bit[c]) != 0, F.col(c)).alias(c) for c in columns))
    complete = F.col("_missing").bitwiseAND(F.col("_key").bitwiseOR(F.col("_value"))) == 0
    return (
        counts.withColumn("_missing", missing)
        .select("*", F.inline(table))
        .filter(complete)
        .select(*counts.columns, "pair", only("_key").alias("key"), only("_value").alias("value"))
    )


def _groups(counts: DataFrame, columns: list[str], pairs: list[tuple[tuple[str, ...], str]]) -> GroupedData:
    """Rows per pair, key and value, grouped by pair and key."""
    values = _with_pairs(counts, columns, pairs).groupBy("pair", "key", "value").agg(F.sum("n").alias("n"))
    return values.groupBy("pair", "key")
