"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbon_strata.operators.groups import join_summary
from carbon_strata.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute connected components from (``node``, ``root``) edges, returning one row per non-root node.

    The output ``root`` is the smallest node in the component. The iteration count is logarithmic in the longest
    path. Neighbours are reduced by a partial min aggregation, never collected, so high-degree nodes do not skew tasks.
    """
    edges = materialize(_orient_edges(edges).distinct())
    while not _is_star_forest(edges):
        bidirectional = edges.union(edges.select("root", "node"))
        large_star = (
            _with_min_neighbour(bidirectional)
            .where("root > node")
            .selectExpr("root AS node", "least AS root")
        )
        small_star = _with_min_neighbour(large_star).selectExpr(
            "explode(array(node, root)) AS node", "least AS root"
        )
        edges = materialize(_orient_edges(small_star).distinct())
    return edges


def _orient_edges(edges: DataFrame) -> DataFrame:
    return edges.where("node != root").selectExpr(
        "greatest(node, root) AS node", "least(node, root) AS root"
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add a ``least`` column with the minimum id among each node and its neighbours."""
    return join_summary(
        edges,
        edges.groupBy("node").agg(F.least("node", F.min("root")).alias("least")),
        ["node"],
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple roots and no node is both a child and a root."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (id, follows, leads)"
    )
    return (
        endpoints.groupBy("id")
        .agg((F.sum("follows") + F.max("leads")).alias("roles"))
        .where("roles > 1")
        .count()
        == 0
    )
