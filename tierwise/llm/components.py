"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Neither step increases the edge count, and the number of steps is logarithmic in component size.
Each step is materialized to shared storage, and its joins are salted to handle high-degree nodes.
"""

from itertools import cycle

from pyspark.sql import DataFrame

from tierwise.llm.skew import lookup, with_group_aggregates
from tierwise.operators.frames import aggregate, project, explode_records, union
from tierwise.sources.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map ``id`` to ``component_id``, the minimum id reachable over the edges (``id``, ``other``).

    The minimum id of each component and ids without edges are omitted. The edges are read several
    times, so they should be materialized first.
    """
    oriented = project(edges, child="greatest(id, other)", parent="least(id, other)")
    edges = oriented.filter("child > parent")
    for step in cycle((_large_star, _small_star)):
        edges = materialize(step(edges).distinct())
        if _is_star_forest(edges):
            return project(edges, id="child", component_id="parent")


def summarize_components(edges: DataFrame) -> DataFrame:
    """Return ``n_links`` (the sum of ``links``) and ``component_id`` per ``id`` in the edges."""
    return aggregate(
        union([edges, connected_components(edges)]),
        "id",
        n_links="coalesce(sum(links), 0)",
        component_id="coalesce(min(component_id), id)",
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its minimum parent."""
    min_parents = aggregate(edges, "child", least="min(parent)").toDF(
        "parent", "grandparent"
    )
    with_grandparent = lookup(
        edges, min_parents, ["parent"], spread_by="child", how="left"
    )
    return project(with_grandparent, "child", parent="coalesce(grandparent, parent)")


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its minimum parent."""
    with_min = with_group_aggregates(
        edges, ["child"], "parent", least=("min", "parent")
    )
    return with_min.selectExpr("IF(parent = least, child, parent)", "least").toDF(
        "child", "parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints = explode_records(
        edges, [{"id": "child", "below": "true"}, {"id": "parent", "below": "false"}]
    )
    return (
        aggregate(endpoints, "id", open="bool_or(below) AND count(1) > 1")
        .filter("open")
        .isEmpty()
    )
