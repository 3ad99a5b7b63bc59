"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least

from ledgersift.llm.relations import with_group_aggregates
from ledgersift.sources.results import ResultFolder


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node of a two-column edge list. A root is its component's smallest id.

    The number of iterations is logarithmic in component size, and no step collects a node's adjacency list.
    """
    src, dst = input_edges.columns
    edges = _materialize_edges(
        input_edges.select(
            greatest(src, dst).alias("node"), least(src, dst).alias("root")
        )
    )
    while not _is_star_forest(edges):
        edges = _materialize_edges(_small_star(_large_star(edges)))
    return edges


def _materialize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicate edges, then write the result and read it back.

    Unlike a checkpoint, this also resets the optimizer's size estimate, which each join would otherwise square.
    """
    return ResultFolder(edges.sparkSession).write(
        "edges", edges.where("node != root").distinct()
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, other)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    edges_with_min = with_group_aggregates(
        _symmetrize_edges(edges), "node", "other", smallest=F.min("other")
    )
    return edges_with_min.where("other > node").selectExpr(
        "other AS node", "least(node, smallest) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = with_group_aggregates(
        edges, "node", "root", smallest=F.min("root")
    )
    return edges_with_min.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("smallest"), count("*").alias("degree"))
    )
    return nodes.where("smallest < node AND degree > 1").count() == 0
