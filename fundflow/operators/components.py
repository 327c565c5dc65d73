"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It converges in
few iterations even for long chains. A node's neighbours are aggregated to their minimum and never
collected, so high-degree nodes do not become a bottleneck.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from fundflow.operators.skew import join_lookup
from fundflow.sources.scratch import materialize


def _with_min_parent(edges: DataFrame, join_key: str) -> DataFrame:
    min_parents = edges.groupBy(col("node").alias(join_key)).agg(
        F.min("parent").alias("least")
    )
    return join_lookup(edges, min_parents, join_key)


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's minimum parent, if it has one."""
    return _with_min_parent(edges, "parent").selectExpr(
        "node", "ifnull(least, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its other parents to its minimum parent."""
    joined = _with_min_parent(edges, "node")
    return joined.selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    return (
        edges.selectExpr("stack(2, node, true, parent, false) AS (id, has_parent)")
        .groupBy("id")
        .agg(expr("bool_or(has_parent) AND count(*) > 1 AS is_unsettled"))
        .agg(count_if("is_unsettled"))
        .first()[0]
    ) == 0


def connected_components(id_pairs: DataFrame) -> DataFrame:
    """Map each ``id`` to the minimum id of its component, given (``id``, ``other_id``) edges.

    The minimum ids themselves and isolated nodes are omitted.
    """
    edges = id_pairs.filter("id != other_id").selectExpr(
        "greatest(id, other_id) AS node", "least(id, other_id) AS parent"
    )
    while True:
        edges = materialize(edges.distinct(), "edges")
        if _is_star_forest(edges):
            return edges.selectExpr("node AS id", "parent AS component")
        edges = _small_star(_large_star(edges))
