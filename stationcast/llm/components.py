"""Connected components using combined connect, shortcut and alter steps (Liu and Tarjan, 2019)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.operators.lookup import Lookup
from stationcast.runtime.scratch import materialize


def _find_unconverged_parents(edges_df: DataFrame) -> Lookup:
    """Return the ``parent`` (smallest neighbour) of each unconverged node.

    A node is unconverged if it has several smaller neighbours, or both a smaller and a larger one.
    """
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, root, root, null) AS (at, smaller)"
    )
    is_unconverged = F.expr(
        "min(smaller) < max(smaller) OR count(smaller) BETWEEN 1 AND count(*) - 1"
    )
    return Lookup.computed(
        endpoints_df.groupBy("at")
        .agg(F.when(is_unconverged, F.min("smaller")).alias("parent"))
        .dropna()
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges (``node``, ``root``) with ``node > root``.

    The smallest node itself has no output row. In each iteration, the edge from a node to its parent is redirected
    to its grandparent, and every other edge is replaced by one between the parents of its endpoints. The number of
    iterations is roughly logarithmic in the component size. Each iteration is materialized, never increases the
    edge count, and never collects a node's neighbours in a single task.
    """
    edges_df = initial_edges_df = materialize(edges_df.distinct(), "links")
    while not (parents := _find_unconverged_parents(edges_df)).table.isEmpty():
        for endpoint, other_endpoint in ("node", "root"), ("root", "node"):
            parent_lookup = parents.select(
                F.col("at").alias(endpoint), F.col("parent").alias(f"{endpoint}_parent")
            )
            edges_df = parent_lookup.join(
                edges_df, [endpoint], spread_by=[other_endpoint]
            )
        new_endpoints = F.expr("if(node_parent < root, node_parent, node)"), F.coalesce(
            "root_parent", "root"
        )
        rewired_df = edges_df.select(
            F.greatest(*new_endpoints).alias("node"),
            F.least(*new_endpoints).alias("root"),
        )
        edges_df = materialize(rewired_df.filter("node > root"), "links")
    return (
        initial_edges_df
        if edges_df is initial_edges_df
        else materialize(edges_df.distinct(), "components")
    )
