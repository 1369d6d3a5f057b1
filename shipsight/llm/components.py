"""Connected components of a link table, by repeated contraction on the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipsight.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of the links (a, b) with one node of its component: returns node, component.

    In each round a node moves to its smallest neighbour, and that neighbour's
    own move is followed once more. Links are then drawn between the places moved
    to, and those within one place disappear, until none is left.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    labels = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    labels = labels.withColumn("component", F.col("node"))
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("b"))
        nearest = stored(nearest, "component_moves")
        onward = nearest.select(F.col("a").alias("b"), F.col("b").alias("c"))
        moves = stored(nearest.join(onward, "b").select(F.col("a").alias("old"), F.col("c").alias("new")), "component_moves")
        labels = labels.join(moves, labels["component"] == moves["old"], "left").select(
            "node", F.coalesce("new", "component").alias("component")
        )
        labels = stored(labels, "component_labels")
        links = (
            links.join(moves, links["a"] == moves["old"]).select(F.col("new").alias("a"), "b")
            .join(moves, F.col("b") == moves["old"]).select("a", F.col("new").alias("b"))
        )
        links = stored(links.where("a <> b").distinct(), "links")
    return labels
