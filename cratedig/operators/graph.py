"""Connected components of a large graph with DataFrame joins.

Alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (SoCC 2014), which converge in O(log^2 n)
rounds. Large-star hangs each node's greater neighbours on its smallest
neighbour, small-star its smaller ones, until every node hangs on its
component's smallest. Every round is written to the shared work folder, so
lineage stays short and a lost executor repeats at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratedig.sources.kept import keep


def dealt_anew(grouped: DataFrame, column: str) -> DataFrame:
    """Deals an aggregate out by another column than its key, before it is joined by that key.

    A join with an aggregate on the same key takes it where it is, and then
    one task gets all rows of a hot key. If both sides are dealt out for the
    join, adaptive execution can split that key.
    """
    return grouped.repartition(column)


def _hang(edges: DataFrame, smallest: DataFrame) -> DataFrame:
    """Hangs the other end of each edge on the least neighbour of its node."""
    hung = edges.join(dealt_anew(smallest, "least"), "node").where("other != least")
    return hung.select(F.col("other").alias("node"), F.col("least").alias("other"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    smallest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return _hang(both.where("other > node"), smallest).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("node").agg(F.min("other").alias("least"))
    return _hang(edges, smallest).union(smallest.select("node", F.col("least").alias("other"))).distinct()


def _contents(edges: DataFrame) -> tuple:
    """Number and order-free hash of a table's edges; equal for equal tables."""
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, other))")).first())


def component_labels(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every id that occurs in ``links`` (a, b), as (node, component).

    Links have no direction; repeated links, links of an id to itself and null
    ends are allowed and ignored. An id on self-links alone is not returned.
    """
    spark = links.sparkSession
    pairs = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    edges = keep(spark, pairs.distinct(), "links")
    before, now = None, _contents(edges)
    while before != now:
        hung = keep(spark, _large_star(edges), "links")
        edges = keep(spark, _small_star(hung), "links")
        before, now = now, _contents(edges)
    return edges.select("node", F.col("other").alias("component")).union(
        edges.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component, plus the component size.

    ``nodes`` has one column ``node`` (bigint); ``edges`` has ``a`` and ``b``
    (bigint, undirected). Returns (node, component, component_size).
    """
    labelled = nodes.select("node").distinct().join(component_labels(edges), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(dealt_anew(sizes, "component_size"), "component").select("node", "component", "component_size")
