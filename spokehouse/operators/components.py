"""Connected components of an undirected graph.

Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). A chain of length n converges in about log(n) iterations. No step
collects a node's adjacency list, so high-degree nodes are safe.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from spokehouse.functions import explode_records
from spokehouse.runtime import checkpoint


def with_connected_component(
    nodes: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``: the minimum node id in each node's component, given ``edges`` (a, b)."""
    oriented_edges = checkpoint(
        edges.filter(col("a") != col("b"))
        .select(greatest("a", "b").alias("high"), least("a", "b").alias("low"))
        .distinct()
    )
    while not _is_star_forest(oriented_edges):
        oriented_edges = checkpoint(_small_star(_large_star(oriented_edges)))
    roots = oriented_edges.select(
        col("high").alias(node_col), col("low").alias(output_col)
    )
    return nodes.join(roots, node_col, "left").withColumn(
        output_col, coalesce(output_col, node_col)
    )


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        explode_records(dict(node="high", other="low"), dict(node="low", other="high"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    is_inner = (F.min("other") < col("node")) & (count("*") > 1)
    return (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(is_inner.alias("inner"))
        .filter("inner")
        .isEmpty()
    )


def _min_per_group(df: DataFrame, column: str, by: str) -> DataFrame:
    # Spark splits a skewed join partition only if neither side is fused with an aggregate.
    return df.groupBy(by).agg(F.min(column).alias("smallest")).hint("rebalance")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_per_group(_symmetrise_edges(edges), "other", by="node")
    return edges.join(min_neighbours, col("low") == col("node")).select(
        "high", least("low", "smallest").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    edges = edges.distinct()
    min_neighbours = _min_per_group(edges, "low", by="high")
    child = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return (
        edges.join(min_neighbours, "high")
        .select(child.alias("high"), col("smallest").alias("low"))
        .distinct()
    )
