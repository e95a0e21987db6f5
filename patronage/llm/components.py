"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.joins import summary_join
from patronage.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` holds undirected edges in the columns ``node`` and ``other``. The number of iterations is logarithmic in
    component size. To handle skew, neighbourhoods are only aggregated to their minimum, and the edges of high-degree
    nodes are salted.
    """
    oriented_edges = edges.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("root"),
    )
    current_edges = materialize(
        oriented_edges.filter(F.col("node") != F.col("root")).distinct()
    )
    while not _is_forest_of_stars(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)))
    return current_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    endpoints = edges.select(F.col("node").alias("end"), "root").union(
        edges.select("root", "root")
    )
    in_degree = F.count_if(F.col("end") == F.col("root")).alias("count")
    min_neighbours = (
        endpoints.groupBy("end")
        .agg(F.min("root").alias("lowest"), in_degree)
        .filter(F.col("count") > 0)
    )
    joined_df = summary_join(
        edges, min_neighbours.withColumnRenamed("end", "root"), ["root"]
    )
    return joined_df.select("node", F.col("lowest").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(
        F.min("root").alias("lowest"), F.count("*").alias("count")
    )
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        summary_join(edges, min_neighbours, ["node"])
        .select(source_node.alias("node"), F.col("lowest").alias("root"))
        .distinct()
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    endpoints = edges.select("node", F.lit(True).alias("points")).union(
        edges.select("root", F.lit(False))
    )
    degrees = endpoints.groupBy("node").agg(
        F.count_if("points").alias("pointing"), F.count("*").alias("degree")
    )
    return not degrees.filter((F.col("pointing") > 0) & (F.col("degree") > 1)).count()
