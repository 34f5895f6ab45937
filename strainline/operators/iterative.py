"""Iterative jobs: sigma clipping and connected material lineages.

Both loop over DataFrames until nothing changes.  Each round is an aggregate
and a join, so a large group is combined map-side and split by adaptive skew
handling instead of being held by one task.  Every round's state is written to
the session's checkpoint folder, which keeps the lineage short and lets a lost
executor be recovered from the last round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainline.functions import text as tf
from strainline.functions.numbers import is_finite
from strainline.operators.properties import with_direction
from strainline.operators.components import connected_components
from strainline.workspace import ensure_checkpoint_dir, staged


def sigma_clip(results: DataFrame, k: float = 3.0, min_values: int = 3) -> DataFrame:
    """Repeatedly drop max-stress values beyond ``k`` sample sds per pellet and direction.

    A pass over a group recomputes mean and sd of its remaining values and
    drops every value with ``|x - mean| > k * sd``; a group stops when a pass
    drops nothing or fewer than ``min_values`` remain.  Equal values are never
    dropped, whatever rounding makes of their mean.  Returns one row per group
    that started with at least ``min_values`` values.

    Each round settles the groups whose pass dropped nothing (their round
    statistics are final) and carries forward only the rows of groups that
    changed.  As each round drops a value of every group it carries forward,
    the rounds come to an end.
    """
    ensure_checkpoint_dir(results.sparkSession)
    keys = ["pellet_id", "direction"]
    values = with_direction(results).filter(is_finite(F.col("max_stress_mpa"))).select(
        *keys, F.col("max_stress_mpa").alias("x")
    )
    initial = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_initial")).filter(
        F.col("n_initial") >= min_values
    ).checkpoint()
    alive = values.join(initial.select(*keys), keys, "left_semi").checkpoint()
    settled = []
    removals = []
    while True:
        stats = alive.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n_final"),
            F.avg("x").alias("mean"),
            F.stddev_samp("x").alias("sd"),
            (F.min("x") < F.max("x")).alias("_differ"),
        ).checkpoint()
        judged = alive.join(stats, keys).withColumn(
            "_out",
            F.col("_differ") & (F.col("n_final") >= min_values) & (F.abs(F.col("x") - F.col("mean")) > k * F.col("sd")),
        )
        removed = judged.filter("_out").select(*keys).distinct().checkpoint()
        settled.append(stats.drop("_differ").join(removed, keys, "left_anti"))
        if removed.isEmpty():
            break
        removals.append(removed.withColumn("passes", F.lit(1)))
        alive = judged.filter(~F.col("_out")).join(removed, keys, "left_semi").select(*keys, "x").checkpoint()
    final = reduce(DataFrame.unionByName, settled)
    if removals:
        passes = reduce(DataFrame.unionByName, removals).groupBy(*keys).agg(
            F.sum("passes").cast("int").alias("iterations")
        )
    else:
        passes = initial.select(*keys, F.lit(0).alias("iterations"))
    return (
        initial.join(final, keys)
        .join(passes, keys, "left")
        .select(
            *keys,
            "n_initial",
            "n_final",
            F.coalesce("iterations", F.lit(0)).cast("int").alias("iterations"),
            "mean",
            "sd",
        )
    )


def lineage_components(results: DataFrame) -> DataFrame:
    """Pellets and extrusions linked by shared specimens, as connected components.

    The graph is bipartite (pellet -- extrusion); each component is named after
    its smallest pellet id.
    """
    p = tf.strip_edges(F.col("pellet_id"))
    e = tf.strip_edges(F.col("extrusion_id"))
    named = results.select(p.alias("p"), e.alias("e")).filter((F.col("p") != "") & (F.col("e") != ""))
    # The leading digit keeps both kinds of id apart and sorts pellets first.
    nodes = staged(
        connected_components(named.select(F.concat(F.lit("0"), "p"), F.concat(F.lit("1"), "e"))), "lineages"
    ).select(F.left("node", F.lit(1)).alias("kind"), F.expr("substr(node, 2)").alias("p"), F.expr("substr(component, 2)").alias("label"))
    labels, ext = nodes.filter("kind = '0'"), nodes.filter("kind = '1'")
    sizes_p = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_pellets"))
    sizes_e = ext.groupBy("label").agg(F.count(F.lit(1)).alias("component_extrusions"))
    return (
        labels.join(sizes_p, "label")
        .join(sizes_e, "label", "left")
        .select(
            F.col("p").alias("pellet_id"),
            F.col("label").alias("component"),
            "component_pellets",
            F.coalesce("component_extrusions", F.lit(0)).cast("long").alias("component_extrusions"),
        )
    )
