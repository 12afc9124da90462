"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm needs
about log n iterations regardless of graph diameter, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook import storage
from rollbook.operators.joins import null_safe_join


def find_connected_components(
    pairs_df: DataFrame, node_col: str, link_col: str
) -> DataFrame:
    """Return each distinct node with `least`, the minimum node in its connected component.

    Nodes are connected if they share a non-null `link_col` value. Each node gets an edge to the
    minimum node of each of its links, so a widely shared link costs only one edge per node.
    `pairs_df` is read several times.
    """
    linked_df = pairs_df.filter(F.col(link_col).isNotNull())
    min_nodes = linked_df.groupBy(link_col).agg(F.min(node_col).alias("low"))
    edges = null_safe_join(linked_df, min_nodes, [link_col], "inner").select(
        F.col(node_col).alias("high"), "low"
    )
    roots = contract_to_stars(edges).toDF(node_col, "least")
    nodes = pairs_df.select(node_col).distinct().join(roots, node_col, "left")
    return nodes.withColumn("least", F.coalesce("least", node_col))


def contract_to_stars(
    edges: DataFrame, materialize: storage.Materializer = storage.stage
) -> DataFrame:
    """Rewire edges `high >= low` until each points directly to its component's minimum node.

    The minimum nodes themselves get no row. The result is persisted with `materialize`.
    """
    with storage.workspace(edges.sparkSession) as checkpoint:
        edges = checkpoint(
            edges.select("high", "low").filter(F.col("high") != F.col("low")).distinct()
        )
        while not _is_star_forest(edges):
            edges = checkpoint(_small_star(_large_star(edges)))
        return materialize(edges)


def relabel_with_component_ids(
    df: DataFrame, node_col: str, star_edges: DataFrame
) -> DataFrame:
    """Replace each node with its component's minimum node, given `contract_to_stars` output."""
    joined_df = null_safe_join(df, star_edges.toDF(node_col, "_least"), [node_col])
    return joined_df.withColumn(node_col, F.coalesce("_least", node_col)).drop("_least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return null_safe_join(edges, min_neighbours, ["low"]).select(
        "high", F.least("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    joined_df = null_safe_join(edges, _min_neighbours(edges), ["high"])
    return joined_df.select(high.alias("high"), F.col("least").alias("low")).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that is the higher endpoint of an edge has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    not_converged = (F.count("*") > 1) & F.some(F.col("end") == "high")
    return (
        endpoints.groupBy("node")
        .agg(not_converged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
