"""As-of joins: for each row, the greatest fact about its key up to the row's own time.

A window over a key would send all rows of a busy key to one task.  Instead
each key's time is cut into slices.  Inside a slice a window finds the running
maximum; what earlier slices add is one value each, so it is found over far
fewer rows and joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strainline.workspace import staged

SLICE_MICROS = 3_600_000_000


def with_latest(
    rows: DataFrame, at: str, facts: DataFrame, known_at: str, fact: Column, keys: list[str], name: str = "fact"
) -> DataFrame:
    """``rows`` plus column ``name``: the greatest ``fact`` with equal ``keys`` known by the time ``at``.

    A fact known at exactly that time counts.  NULL where there is none, where
    a key is NULL, or without a time.  Every row is returned once.
    """
    question = F.struct(*rows.columns)
    both = rows.select(*keys, F.col(at).alias("_at"), question.alias("_row")).unionByName(
        facts.dropna(subset=keys).select(*keys, F.col(known_at).alias("_at"), fact.alias("_fact")), allowMissingColumns=True
    )
    sliced = staged(both.withColumn("_slice", F.floor(F.unix_micros("_at") / SLICE_MICROS)), "as-of")
    here = Window.partitionBy(*keys, "_slice").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    asked = sliced.withColumn("_here", F.max("_fact").over(here)).filter(F.col("_row").isNotNull())

    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = sliced.groupBy(*keys, "_slice").agg(F.max("_fact").alias("_total"))
    before = totals.withColumn("_before", F.max("_total").over(earlier)).filter(F.col("_before").isNotNull()).drop("_total")
    return asked.join(before, [*keys, "_slice"], "left").select("_row.*", F.greatest("_here", "_before").alias(name))
