"""Connected components with DataFrame joins.

Links are rewired in rounds until every component is a star around its least node. In each round a
node first hands its larger neighbours to the least one it knows, then joins its smaller neighbours
to the least of them. Distances shrink by a factor per round, so long chains need few rounds, and
no node's links are ever gathered in one place: only the least neighbour is, by an aggregation that
is combined on the map side. Each round is checkpointed into the cluster's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrelay.session import shared_dir


def _round(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    handed = both.where(F.col("other") > F.col("node")).join(least, "node").select(
        F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct()
    root = handed.groupBy("high").agg(F.min("low").alias("root"))
    joined = handed.join(root, "high").where(F.col("low") != F.col("root")).select(F.col("low").alias("high"), F.col("root").alias("low"))
    return joined.union(root).distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of the links (a, b) that is linked to another node;
    component is the least node that it reaches. Null ends and links of a node to itself count for
    nothing. Rounds go on until one changes no link."""
    shared_dir(links.sparkSession)  # checkpoint() needs a folder
    state = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
    now = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint()
    before, after = None, state(now)
    while after != before:
        now = _round(now).checkpoint()
        before, after = after, state(now)
    roots = now.select("low").distinct()
    return now.union(roots.select("low", "low")).toDF("node", "component")


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(left, component) for every left node of the edges: component is the least left node that it
    reaches over right nodes."""
    edges = edges.select(left, right).distinct()
    # All left nodes of a right node are linked to the least of them, which keeps them connected.
    least = edges.groupBy(right).agg(F.min(left).alias("least"))
    found = connected_components(edges.join(least, right), left, "least")
    return edges.select(left).distinct().join(found.withColumnRenamed("node", left), left, "left").select(
        left, F.coalesce("component", left).alias("component"))
