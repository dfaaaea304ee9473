"""Iterative graph algorithms on DataFrames: connected components and weighted PageRank.

Both iterate joins and aggregations until a fixed point.  Each round's state
is checkpointed to the session's shared checkpoint folder, which cuts the
query lineage, so plans stay small and a lost executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.session import ensure_checkpoint_dir


def _materialise(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component = the least node reachable.

    Each round replaces links by ones to smaller nodes: first every node's
    greater neighbours link to its least neighbour, then every node and its
    smaller neighbours do.  Both keep what is connected connected, and the
    graph becomes one star per component within few rounds (about the
    logarithm of its size), however long its chains.  A node with very many
    links costs no more than its share: minima are combined before the
    shuffle, and adaptive execution splits the join.  Links with a NULL end
    are left out.
    """
    def downward(a, b):
        return [F.greatest(a, b).alias("up"), F.least(a, b).alias("down")]

    links = links.where("a IS NOT NULL AND b IS NOT NULL")
    edges = _materialise(links.where("a != b").select(*downward("a", "b")).distinct())
    loops = links.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    state = None
    while True:
        fingerprint = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("up", "down").cast("decimal(38,0)"))).first()
        if fingerprint == state:
            break
        state = fingerprint
        around = edges.select("up", "down").union(edges.select("down", "up")).toDF("node", "other")
        least = around.groupBy("node").agg(F.min("other").alias("least"))
        large = around.where("other > node").join(least, "node").select(
            F.col("other").alias("up"), F.least("node", "least").alias("down")).distinct()
        root = large.groupBy("up").agg(F.min("down").alias("root"))
        small = large.join(root, "up").where("down != root").select(F.col("down").alias("up"), F.col("root").alias("down"))
        edges = _materialise(small.union(root).distinct())
    stars = edges.select(F.col("up").alias("node"), F.col("down").alias("component"))
    return stars.union(edges.select("down", "down")).union(loops).groupBy("node").agg(F.min("component").alias("component"))


def bipartite_components(membership: DataFrame, node: str, group: str) -> DataFrame:
    """Connected components of nodes linked by sharing a group.

    ``membership`` holds (node, group) pairs.  The pairs of nodes are never
    built: every member links to its group's least member.  Returns (node,
    component) with component = the least node id of the component.  Nodes
    without a group are their own component.
    """
    members = membership.select(F.col(node).alias("a"), F.col(group).alias("g")).distinct()
    first = members.groupBy("g").agg(F.min("a").alias("b"))
    linked = members.join(first, "g", "left").select("a", F.coalesce("b", "a").alias("b"))
    return connected_components(linked).toDF(node, "component")


# Edge rows per partition of the iterated tables.
EDGES_PER_PARTITION = 250_000


def weighted_pagerank(edges: DataFrame, nodes: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """PageRank over weighted directed edges (src, dst, w) and a node list (node).

    A node's score flows along its out-edges in proportion to their weights;
    nodes without out-edges spread theirs evenly over all nodes; every node
    also receives the uniform teleport share.  Scores sum to 1.  Iterates
    until the summed absolute change of one round is below ``tol``; each round
    shrinks it at least by the damping factor, so it always gets there.

    Each round joins the previous scores to the edges and sums the inflow per
    destination.  The edges lie in partitions of even size whatever their
    ends, and inflow is summed within each before it is shuffled, so a node
    that a large share of all edges points to does not gather them in one task.
    """
    spark = edges.sparkSession
    n = nodes.select("node").distinct().count()
    if n == 0:
        return spark.createDataFrame([], "node BIGINT, score DOUBLE")
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    weighted = _materialise(edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")))
    parts = max(1, -(-weighted.count() // EDGES_PER_PARTITION))
    links = _materialise(weighted.repartition(parts))
    has_out = links.select(F.col("src").alias("node")).distinct().withColumn("_has_out", F.lit(True))
    node_ids = _materialise(nodes.select("node").distinct().join(has_out, "node", "left").select(
        "node", F.col("_has_out").isNull().alias("dangling")).repartition(max(1, -(-n // EDGES_PER_PARTITION)), "node"))
    ranks = _materialise(node_ids.withColumn("score", F.lit(1.0 / n)))
    dangling = ranks.where("dangling").agg(F.coalesce(F.sum("score"), F.lit(0.0))).first()[0]
    change = tol
    while change >= tol:
        previous = ranks.select(F.col("node").alias("src"), "score")
        flow = links.join(previous, "src").groupBy(F.col("dst").alias("node")).agg(
            F.sum(F.col("p") * F.col("score")).alias("inflow"))
        base = (1.0 - damping) / n + damping * dangling / n
        nxt = _materialise(node_ids.join(flow, "node", "left").select(
            "node", "dangling", (F.lit(base) + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("score")))
        stats = nxt.join(ranks.select("node", F.col("score").alias("old")), "node").agg(
            F.sum(F.abs(F.col("score") - F.col("old"))).alias("change"),
            F.coalesce(F.sum(F.when(F.col("dangling"), F.col("score"))), F.lit(0.0)).alias("dangling")).first()
        ranks, dangling, change = nxt, stats["dangling"], stats["change"]
    return ranks.select("node", "score")
