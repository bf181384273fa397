"""Connected components of a large graph with DataFrame operations.

Alternating Large-Star and Small-Star rounds (Kiveris, Lattanzi, Mirrokni,
Rastogi, Vassilvitskii, "Connected Components in MapReduce and Beyond",
SoCC 2014).  Each round is a grouped minimum and a join, so a node with a
very large neighbourhood is handled by partial aggregation and a
skew-split join rather than by one task.  Rounds repeat until the edge set
stops changing; the graph is then a set of stars centred on each
component's smallest node.  Each round is checkpointed to the shared
checkpoint folder, which cuts lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import checkpoint_root


def _canonical(e: DataFrame) -> DataFrame:
    return (e.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
            .where(F.col("u") != F.col("v")).distinct())


def _large_star(e: DataFrame) -> DataFrame:
    sym = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    mins = sym.groupBy("u").agg(F.min("v").alias("m"))
    out = (sym.join(mins, "u").where(F.col("v") > F.col("u"))
           .select(F.col("v").alias("u"), F.least(F.col("m"), F.col("u")).alias("v")))
    return _canonical(out)


def _small_star(e: DataFrame) -> DataFrame:
    small = e.select(F.col("v").alias("u"), F.col("u").alias("v"))
    mins = small.groupBy("u").agg(F.min("v").alias("m"))
    spokes = small.join(mins, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    centre = mins.select("u", F.col("m").alias("v"))
    return _canonical(spokes.unionByName(centre))


def connected_components(edges: DataFrame, nodes: DataFrame | None = None,
                         max_rounds: int = 64) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``edges`` has string columns ``src`` and ``dst``; ``nodes`` (column
    ``node``) adds isolated nodes.  Returns columns ``node`` and ``component``.
    """
    checkpoint_root(edges.sparkSession)
    e = _canonical(edges.select(F.col("src").alias("u"), F.col("dst").alias("v")))
    e = e.checkpoint(eager=True)
    signature = None
    for _ in range(max_rounds):
        e = _small_star(_large_star(e)).checkpoint(eager=True)
        current = tuple(e.agg(F.count(F.lit(1)),
                                 F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if current == signature:
            break
        signature = current
    else:
        raise RuntimeError("connected components did not converge")
    labels = e.groupBy(F.col("v").alias("node")).agg(F.min("u").alias("component"))
    all_nodes = edges.select(F.col("src").alias("node")).unionByName(
        edges.select(F.col("dst").alias("node")))
    if nodes is not None:
        all_nodes = all_nodes.unionByName(nodes.select("node"))
    all_nodes = all_nodes.where(F.col("node").isNotNull()).distinct()
    return (all_nodes.join(labels, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
