"""Connected components of an undirected graph given as an edge DataFrame.

Alternating large-star and small-star rounds (Kiveris, Lattanzi, Mirrokni,
Rastogi and Vassilvitskii, "Connected Components in MapReduce and Beyond",
SoCC 2014) turn every component into a star around its smallest node in a
logarithmic number of rounds.  Each round is a grouped minimum and a join on
the edge list; no round materialises all pairs of a component.  The edge set
is checkpointed every round to cut the lineage, and the loop stops when a
round leaves the edge set unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.session import ensure_checkpoint_dir


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as (u, v) with u > v, self-loops and repeats removed."""
    return (
        edges.where(F.col("u") != F.col("v"))
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.min("v").alias("m"))
    low = low.select("u", F.least("u", "m").alias("m"))
    out = both.join(low, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _canonical(out)


def _small_star(edges: DataFrame) -> DataFrame:
    # edges are (u, v) with v < u: for each u its smaller neighbours.
    low = edges.groupBy("u").agg(F.min("v").alias("m"))
    joined = edges.join(low, "u")
    out = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).union(
        low.select("u", F.col("m").alias("v"))
    )
    return _canonical(out)


def _digest(edges: DataFrame) -> tuple:
    """Count and hash sums of a set of edges; equal sets have equal digests."""
    sums = [F.sum(F.xxhash64("u", "v", F.lit(seed)).cast("decimal(38,0)")) for seed in (1, 2)]
    return tuple(edges.agg(F.count(F.lit(1)), *sums).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node on an edge; ``component`` is the smallest node id.

    ``edges`` has columns ``u`` and ``v`` (bigint).  Isolated nodes do not
    appear, since they have no edge.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    current = _canonical(edges).checkpoint(eager=True)
    before = _digest(current)
    while True:
        current = _small_star(_large_star(current)).checkpoint(eager=True)
        after = _digest(current)
        if after == before:
            break
        before = after
    # After convergence each component is a star: every node points at the component's minimum.
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        current.select(F.col("v").alias("node"), F.col("v").alias("component"))
    ).groupBy("node").agg(F.min("component").alias("component"))
