"""Connected components implemented with joins and aggregations.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The number of iterations grows logarithmically with the longest path, and
the number of edges never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.operators.joins import join_aggregate
from tickline.sources.workspace import IterativeMaterializer


def connected_components(links: DataFrame) -> DataFrame:
    """Return `node, root` for a two-column edge list. The root is the component's minimum node and has no row."""
    node_cols = links.columns
    edges = links.select(
        F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
    ).filter("high > low")
    materializer = IterativeMaterializer()
    edges = materializer.store(edges.distinct())
    while not _is_star_forest(edges):
        edges = materializer.store(_small_star(_large_star(edges)).distinct())
    return edges.toDF("node", "root")


def _get_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return (
        edges.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", node_col)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = join_aggregate(edges, _get_min_neighbours(edges, "low"), "low")
    return joined_df.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = join_aggregate(edges, _get_min_neighbours(edges, "high"), "high")
    return joined_df.select(high.alias("high"), F.col("lowest").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg((F.bool_or("is_high") & (F.count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )
