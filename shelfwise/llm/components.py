"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.joins import join_on
from shelfwise.sources.storage import materialize


def _min_neighbours(edges: DataFrame, node_column: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_column)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = join_on(edges, _min_neighbours(edges, "low"), ["low"], "left")
    return joined_df.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined_df = join_on(edges, _min_neighbours(edges, "high"), ["high"])
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined_df.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("links")
    )
    return degrees.filter("is_high = 1 AND links > 1").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` has the columns ``left`` and ``right``; self-loops, duplicates and edges with a null endpoint are ignored.
    The number of iterations is logarithmic in component size. Each is materialised to the shared folder, and none
    collects adjacency lists: minima are aggregated before the shuffle, and Spark splits skewed joins at hot nodes.
    """
    oriented_edges = edges.select(
        F.greatest("left", "right").alias("high"), F.least("left", "right").alias("low")
    )
    edges = materialize(oriented_edges.filter("high != low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
