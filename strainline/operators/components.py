"""Connected components of a graph given as links between nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainline.workspace import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``links``, a table of two node columns.

    The component is its smallest node.  Links are rewired by alternating two
    steps until nothing changes: each node's larger neighbours are linked to
    its smallest neighbour, then its smaller ones are.  Whole neighbourhoods
    move at once, so even a long chain settles in a number of rounds that grows
    with the logarithm of its length.  Every step is an aggregate and a join
    against a written table, so the links of a hub are split over tasks.
    Links with a null end are ignored; a link of a node to itself only names
    the node.  Without links there are no rows.
    """
    a, b = (F.col(name) for name in links.columns)
    links = staged(links.select(a.alias("a"), b.alias("b")).dropna().distinct(), "links")
    alone = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    edges = staged(
        links.filter("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(),
        "links",
    )
    state = _summary(edges)
    while state[0]:
        edges = _lower_neighbours(_upper_neighbours(edges))
        before, state = state, _summary(edges)
        if state == before:
            break
    roots = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return alone.join(roots, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )


def _upper_neighbours(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
        edges.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )
    smallest = staged(
        both.groupBy("node").agg(F.least("node", F.min("other")).alias("root")), "roots"
    )
    return staged(
        edges.join(smallest, edges["low"] == smallest["node"])
        .select("high", F.col("root").alias("low"))
        .distinct(),
        "links",
    )


def _lower_neighbours(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these neighbours."""
    smallest = staged(edges.groupBy("high").agg(F.min("low").alias("root")), "roots")
    moved = edges.join(smallest, "high").filter("low != root").select(F.col("low").alias("high"), "root")
    return staged(
        smallest.unionByName(moved).select("high", F.col("root").alias("low")).distinct(), "links"
    )


def _summary(edges: DataFrame) -> tuple:
    """Number and order-free hashes of the links, equal only for equal sets of links."""
    h = F.xxhash64("high", "low")
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(h), F.sum(h.cast("decimal(38,0)"))).first())
