"""Connected components of a large undirected graph with DataFrame rounds.

Uses the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): every round is a
pair of aggregations and joins over the edge list, the number of rounds grows
with log² of the graph size, and at the end every node points to the smallest
node of its component.  Lineage is cut with a reliable ``checkpoint()`` into
the shared checkpoint folder after each round, so a lost executor recomputes
one round, not the whole history.  The cut is also what keeps planning cheap:
each round refers to the previous edge list several times, so without it the
query plan would multiply in size from round to round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souqline.session import shared_dir


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node of u's neighbourhood."""
    both = _both_ways(edges)
    mins = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (both.filter(F.col("v") > F.col("u")).join(mins, "u")
                .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    both = _both_ways(edges)
    smaller = both.filter(F.col("v") < F.col("u"))
    mins = smaller.groupBy("u").agg(F.min("v").alias("m"))
    to_min = smaller.join(mins, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    self_to_min = mins.select("u", F.col("m").alias("v"))
    return (to_min.unionByName(self_to_min)
                  .filter(F.col("u") != F.col("v")).distinct())


def _summary(edges: DataFrame) -> tuple:
    """Number of edges and the sum of their hashes: equal for equal edge lists."""
    digest = F.xxhash64("u", "v").cast("decimal(20,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(digest)).first())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) where component is the smallest node of the node's component.

    ``nodes`` has one column ``node``; ``edges`` has columns ``u`` and ``v``
    (undirected; direction and duplicates do not matter).  Isolated nodes are
    their own component.  Node values must be comparable (e.g. strings).
    """
    shared_dir(edges.sparkSession)
    current = (edges.filter(F.col("u") != F.col("v"))
                    .select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
                    .distinct().checkpoint())
    before = _summary(current)
    while True:
        current = _small_star(_large_star(current)).checkpoint()
        after = _summary(current)
        if after == before:
            break
        before = after
    # At convergence every non-root node has exactly one edge, to its root.
    pointers = current.groupBy("u").agg(F.min("v").alias("component"))
    return (nodes.select("node").distinct()
                 .join(pointers.withColumnRenamed("u", "node"), "node", "left")
                 .select("node", F.coalesce("component", "node").alias("component")))
