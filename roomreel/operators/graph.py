"""Iterative graph computations over an edge list, one Spark job per round.

The graph is bipartite (actors and the films they appear in); two actors are linked when
they share a film.  Each round is a pair of joins and aggregations; lineage is cut after
every round with a reliable checkpoint, so a lost executor recomputes at most one round,
and the loop ends when a round changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomreel.session import work_dir

LARGE_GROUP = 100  # nodes; smaller groups have few pairs for each of their nodes


def _edges(memberships: DataFrame, node: str, group: str) -> DataFrame:
    return memberships.select(F.col(node).alias("node"), F.col(group).alias("grp"))


def bfs_levels(spark: SparkSession, memberships: DataFrame, node: str, group: str,
               source) -> DataFrame:
    """(node, degree): least number of shared-group links from ``source`` to each node
    reachable from it (the source has degree 0)."""
    work_dir(spark)
    edges = _edges(memberships, node, group).checkpoint()
    reached = spark.range(1).select(F.lit(source).cast(edges.schema["node"].dataType).alias("node"),
                                    F.lit(0).alias("degree"))
    frontier = reached.select("node")
    seen_groups = edges.select("grp").limit(0)
    degree = 0
    while True:
        groups = (frontier.join(edges, "node").select("grp").distinct()
                  .join(seen_groups, "grp", "left_anti")).checkpoint()
        if groups.isEmpty():
            break
        seen_groups = seen_groups.unionByName(groups).checkpoint()
        degree += 1
        nxt = (groups.join(edges, "grp").select("node").distinct()
               .join(reached.select("node"), "node", "left_anti")).checkpoint()
        if nxt.isEmpty():
            break
        reached = reached.unionByName(nxt.select("node", F.lit(degree).alias("degree"))).checkpoint()
        frontier = nxt
    return reached


def edge_components(spark: SparkSession, edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node on an edge between two different nodes: the smallest
    node connected to it.

    Each round points every node's larger neighbours, and then its smaller ones, at the
    smallest neighbour.  Edges only ever move towards smaller nodes, so a group ends as a star
    around its smallest node after a number of rounds that grows with the logarithm of its
    longest path.  Nodes are never joined on a shared label: a join's hot key is the centre of
    a star, with one row on the other side, which adaptive execution can split.
    """
    work_dir(spark)
    links = (edges.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("v"), F.least(a, b).alias("u")).distinct().checkpoint())
    mark = F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))
    before = links.agg(F.count(F.lit(1)), mark).first()
    while True:
        both = links.select(F.col("v").alias("node"), F.col("u").alias("other")).unionByName(
            links.select(F.col("u").alias("node"), F.col("v").alias("other")))
        least = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("m"))
        larger = (both.join(least, "node").where(F.col("other") > F.col("node"))
                  .select(F.col("other").alias("v"), F.col("m").alias("u")).distinct())
        least = larger.groupBy("v").agg(F.min("u").alias("m"))
        smaller = (larger.join(least, "v")
                   .select(F.explode(F.array(F.struct("v", F.col("m").alias("u")),
                                             F.struct(F.col("u").alias("v"), F.col("m").alias("u")))).alias("e"))
                   .select("e.v", "e.u").where(F.col("v") != F.col("u")).distinct())
        links = smaller.checkpoint()
        after = links.agg(F.count(F.lit(1)), mark).first()
        if after == before:
            break
        before = after
    centres = links.select("u").distinct().select(F.col("u").alias("node"), F.col("u").alias("component"))
    return links.select(F.col("v").alias("node"), F.col("u").alias("component")).unionByName(centres)


def min_label_components(spark: SparkSession, memberships: DataFrame, node: str,
                         group: str) -> DataFrame:
    """(node, component): the smallest node id connected to each node through shared groups."""
    edges = _edges(memberships, node, group)
    first = edges.groupBy("grp").agg(F.min("node").alias("first"))
    found = edge_components(spark, edges.join(first, "grp"), "node", "first")
    return (edges.select("node").distinct().join(found, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))


def shared_group_pairs(memberships: DataFrame, node: str, group: str, min_shared: int) -> DataFrame:
    """(a, b, shared) for node pairs a < b in at least ``min_shared`` common groups.

    Pairs are counted group by group.  As a large group has very many, every node first leaves out
    its ``min_shared - 1`` largest groups of more than ``LARGE_GROUP`` nodes.  A pair that shares
    ``min_shared`` groups still meets in the smallest of them; the groups that either node left
    out are looked up afterwards, for pairs that they can bring to ``min_shared``.
    """
    m = memberships.select(F.col(node).alias("n"), F.col(group).alias("g")).dropna().distinct()
    large = m.groupBy("g").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > LARGE_GROUP)
    largest_first = Window.partitionBy("n").orderBy(F.desc("size"), F.desc("g"))
    left_out = (m.join(large, "g").withColumn("rank", F.row_number().over(largest_first))
                .where(F.col("rank") < min_shared).select("n", "g"))
    lists = left_out.groupBy("n").agg(F.collect_list("g").alias("groups"))
    kept = (m.join(left_out, ["n", "g"], "left_anti")
            .join(lists.select("n", F.size("groups").alias("out")), "n", "left").select("g", "n", F.coalesce("out", F.lit(0)).alias("out")))
    pairs = (kept.select("g", F.col("n").alias("a"), F.col("out").alias("out_a"))
             .join(kept.select("g", F.col("n").alias("b"), F.col("out").alias("out_b")), "g").where(F.col("a") < F.col("b"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("met"), F.max(F.col("out_a") + F.col("out_b")).alias("out"))
             .where(F.col("met") + F.col("out") >= min_shared))
    missing = (pairs.where(F.col("out") > 0)
               .join(lists.select(F.col("n").alias("a"), F.col("groups").alias("of_a")), "a", "left")
               .join(lists.select(F.col("n").alias("b"), F.col("groups").alias("of_b")), "b", "left")
               .select("a", "b", F.explode(F.array_union(F.coalesce("of_a", F.array()), F.coalesce("of_b", F.array()))).alias("g")))
    in_large = m.join(large, "g", "left_semi")
    found = (missing.join(in_large.select(F.col("n").alias("a"), "g"), ["a", "g"], "left_semi")
             .join(in_large.select(F.col("n").alias("b"), "g"), ["b", "g"], "left_semi")
             .select("a", "b", F.lit(1).cast("bigint").alias("met")))
    return (pairs.select("a", "b", "met").unionByName(found).groupBy("a", "b").agg(F.sum("met").alias("shared"))
            .where(F.col("shared") >= min_shared))
