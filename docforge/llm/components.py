"""Distributed connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docforge.operators.joins import salted_join
from docforge.storage import stage


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined_df = salted_join(
        edges, _min_neighbours(edges).withColumnRenamed("node", "root"), "root"
    )
    return joined_df.select(
        "node", F.coalesce("least", "root").alias("root")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = salted_join(edges, _min_neighbours(edges), "node", "inner")
    return joined_df.select(
        new_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_leaf", "end")
    )
    unconverged = (F.count("*") > 1) & (F.max("is_leaf") == 1)
    return (
        endpoints.groupBy("end")
        .agg(unconverged.alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest id in its connected component.

    `edges` must have two columns of non-null node ids. Root nodes get no row of their own. Each
    iteration is materialized, and convergence takes O(log^2 n) iterations.
    """
    src, dst = edges.columns
    directed = edges.where(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst), F.least(src, dst)
    )
    edges = stage(directed.toDF("node", "root").distinct())
    step, next_step = _large_star, _small_star
    while not _is_star_forest(edges):
        edges = stage(step(edges))
        step, next_step = next_step, step
    return edges
