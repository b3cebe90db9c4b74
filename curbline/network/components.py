"""Connected components of an undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.scratch import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges`` (node, other) with its ``component``, labelled by the smallest node ID.

    Every node has a parent pointer. Each iteration points a node and its parent at the minimum grandparent
    among the node's neighbours. This halves path lengths, so the iteration count is logarithmic in the
    component's diameter (FastSV: Zhang, Azad and Hu, 2020). All joins are plain shuffle joins, so
    adaptive query execution can split partitions skewed by nodes with many edges or children.
    """
    # Self-loops let each node shortcut to its own grandparent in the same step.
    symmetric_sql = (
        "stack(4, node, other, other, node, node, node, other, other) as (node, other)"
    )
    edges = materialize(edges.selectExpr(symmetric_sql).distinct())
    parents = materialize(edges.groupBy("node").agg(F.min("other").alias("parent")))
    changed = True
    while changed:
        parents, changed = _update_parents(edges, parents)
    return parents.withColumnRenamed("parent", "component")


def _update_parents(edges: DataFrame, parents: DataFrame) -> tuple[DataFrame, bool]:
    """Run one iteration and return the updated parents and whether any changed."""
    grandparents = parents.selectExpr("node as other", "parent as node").join(
        parents, "node"
    )
    candidates = edges.join(
        grandparents.selectExpr("other", "parent as offer"), "other"
    ).join(parents, "node")
    updated = (
        candidates.selectExpr(
            "stack(2, node, parent, parent, null) as (node, old_parent)", "offer"
        )
        .groupBy("node")
        .agg(F.min("offer").alias("parent"), F.min("old_parent").alias("old_parent"))
    )
    updated, metrics = materialize_with_metrics(
        updated, moved=F.expr("count_if(parent != old_parent)")
    )
    return updated.select("node", "parent"), metrics["moved"] > 0
