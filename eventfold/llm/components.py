"""Connected components of a large graph by repeated joins, with nothing gathered on the driver but a checksum."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.operators.skew import salted_join
from eventfold.session import cut_lineage


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    tied = salted_join(both.where("v > u"), _smallest_neighbour(both), ["u"])
    return tied.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them.

    After the step before, a node has few smaller neighbours, so its rows may meet in one task.
    """
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    smallest = _smallest_neighbour(down)
    tied = down.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return tied.union(smallest.select("u", F.col("m").alias("v"))).where("u <> v").distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Each linked node with the smallest node it can reach: columns ``node`` and ``component``.

    ``links`` holds undirected links between nodes of an ordered type; self-links and repeats do no harm,
    and rows with a NULL end are ignored. Nodes without links are not returned. The two star steps alternate
    until nothing changes, which takes about as many turns as the logarithm of the longest path. Every turn is
    checkpointed, so a lost executor costs one turn at most.
    """
    # Every turn reads its edges several times, so the links are worked out once before.
    edges = cut_lineage(links.select(F.col(left).alias("u"), F.col(right).alias("v")).where("u <> v"))
    before = None
    while True:
        edges = cut_lineage(_small_star(_large_star(edges)))
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(stars.select(F.col("component").alias("node"), "component").distinct())
