"""Mixing sources to target weights by repeating or leaving out whole documents.

A source's repetition rate is its target share of the mix over its share of
the rows.  Each document draws its number of copies from a Poisson distribution
with that mean: a hash of the document and a seed, read as a number between 0
and 1, is looked up in the cumulative distribution.  The draw needs no state
and gives the same copies whenever a task is run again.  Copies are then
shuffled over the whole output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strainline.llm.rows import free_name

#: Sources that may be broadcast, at about 1 KB each; more are joined by a shuffle.
MAX_BROADCAST_SOURCES = 20_000
#: Rates above this are split into that many equal draws at most this high.
MAX_DRAW_RATE = 16.0
_STEPS = 64  # copies in one draw; beyond them lies a probability under 1e-17 at the highest rate


def tempered_weights(docs: DataFrame, exponent: float = 0.5, source: str = "source") -> DataFrame:
    """Rows (source, weight): each source's number of rows to the power ``exponent``.

    Under 1, this lifts small sources and keeps a huge one from filling the mix.
    """
    return docs.groupBy(F.col(source).alias("source")).agg(
        F.pow(F.count(F.lit(1)).cast("double"), F.lit(exponent)).alias("weight")
    )


def repetition_rates(docs: DataFrame, weights: DataFrame, source: str = "source") -> DataFrame:
    """Rows (source, rate) for every source of ``docs``; the mix is as large as ``docs`` on average.

    Sources without a weight, or with one that is null or not above zero, get
    rate 0.  If no source has a weight, all rates are 0.
    """
    rows = docs.groupBy(F.col(source).alias("source")).agg(F.count(F.lit(1)).alias("rows"))
    known = weights.filter("weight > 0").select(F.col("source").alias("_named"), "weight")
    both = rows.join(known, F.col("source").eqNullSafe(F.col("_named")), "left").drop("_named")
    rows_sum, weight_sum = both.agg(F.sum("rows"), F.sum("weight")).first()
    rate = F.col("weight") / F.lit(weight_sum) * F.lit(rows_sum) / F.col("rows")
    return both.select("source", F.coalesce(rate, F.lit(0.0)).alias("rate"))


def poisson_steps(rate: Column) -> Column:
    """The cumulative Poisson probabilities of 0, 1, ... copies."""
    first = F.struct(F.exp(-rate).alias("p"), F.array(F.exp(-rate)).alias("sums"))
    grow = lambda acc, k: F.struct(
        (acc["p"] * rate / k).alias("p"),
        F.concat(acc["sums"], F.array(F.element_at(acc["sums"], -1) + acc["p"] * rate / k)).alias("sums"),
    )
    return F.aggregate(F.sequence(F.lit(1), F.lit(_STEPS)), first, grow, lambda acc: acc["sums"])


def uniform(*values: Column) -> Column:
    """A number from 0 up to, not including, 1 that depends only on ``values``."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / F.lit(float(1 << 53))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    seed: int = 0,
    source: str = "source",
    keys: tuple[str, ...] = ("doc_id", "text"),
) -> DataFrame:
    """``docs`` repeated towards the source shares in ``weights``, in random order, with a column ``copy``.

    ``weights`` has one row (source, weight) per source; a null source is a
    source like any other.  ``copy`` counts a document's copies from 0.  Rows
    equal in ``keys`` draw the same number of copies.  An empty table gives an
    empty mix.  A column of ``docs`` already named ``copy`` is replaced.
    """
    docs = docs.drop("copy")
    named, steps, draws = (free_name(docs, name) for name in ("_named", "_steps", "_draws"))
    rates = repetition_rates(docs, weights, source)
    parts = F.greatest(F.ceil(F.col("rate") / MAX_DRAW_RATE), F.lit(1)).cast("int")
    table = rates.select(
        F.col("source").alias(named), parts.alias(draws), poisson_steps(F.col("rate") / parts).alias(steps)
    )
    if rates.count() <= MAX_BROADCAST_SOURCES:
        table = F.broadcast(table)
    draw = lambda n: F.filter(
        F.col(steps), lambda step: step <= uniform(*map(F.col, keys), F.lit(seed), n)
    )
    copies = F.flatten(F.transform(F.sequence(F.lit(1), F.col(draws)), draw))
    place = uniform(*map(F.col, keys), F.col("copy"), F.lit(seed + 1))
    mixed = docs.join(table, F.col(source).eqNullSafe(F.col(named))).select(
        *docs.columns, F.posexplode(copies).alias("copy", steps)
    )
    return (
        mixed.withColumn(steps, place).repartition(F.col(steps)).sortWithinPartitions(steps).drop(steps)
    )
