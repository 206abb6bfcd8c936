"""Connected components of an undirected graph.

Implements the alternating large-star and small-star contraction of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). Long paths shrink geometrically and the edge count never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from touchline.operators.key_ranges import compute_key_ranges
from touchline.session import materialize


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add ``lowest`` to each directed edge: the minimum id among its ``node`` and all that node's neighbours."""
    min_ids = edges.groupBy("node").agg(
        least(col("node"), F.min("neighbour")).alias("lowest")
    )
    return compute_key_ranges(edges, ["node"], ["neighbour"]).join(edges, min_ids)


def _large_star(edges: DataFrame) -> DataFrame:
    edges_with_min = _with_min_neighbour(edges.union(edges.select("neighbour", "node")))
    return (
        edges_with_min.filter("neighbour > node")
        .selectExpr("neighbour AS node", "lowest AS neighbour")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    edges_with_min = _with_min_neighbour(edges)
    return edges_with_min.selectExpr(
        "IF(neighbour = lowest, node, neighbour) AS node", "lowest AS neighbour"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a leaf (one outgoing edge, none incoming) or a root (incoming edges only)."""
    endpoints = edges.selectExpr(
        "inline(array(struct(node, 1 AS outgoing), struct(neighbour AS node, 0 AS outgoing)))"
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("outgoing").alias("outgoing"), count("*").alias("degree")
    )
    return degrees.filter("outgoing > 0 AND degree > 1").isEmpty()


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, the minimum id connected to it. The input must have no self-loops."""
    id_cols = input_edges.columns
    edges = materialize(
        input_edges.select(
            greatest(*id_cols).alias("node"), least(*id_cols).alias("neighbour")
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    roots = edges.select("neighbour", "neighbour").distinct()
    return edges.union(roots).toDF("node", "component")
