"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sobremesa.sources.scratch import materialize, materialize_with_metrics


def _find_min_neighbours(edges: DataFrame) -> tuple[DataFrame, int]:
    """Return each node's minimum lower-id neighbour, and the number of nodes with multiple lower-id neighbours."""
    min_neighbours = edges.groupBy("high").agg(
        F.min("low").alias("least"), (F.min("low") < F.max("low")).alias("torn")
    )
    materialized, metrics = materialize_with_metrics(
        min_neighbours, torn=F.count_if("torn")
    )
    return materialized.drop("torn"), metrics["torn"]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for each non-root node. The root is the minimum id and labels the component.

    Input edges must satisfy ``high > low``. No step increases the edge count or collects adjacency lists, and even
    long chains converge in a few iterations. Each intermediate state is materialized.
    """
    min_neighbours, _ = _find_min_neighbours(edges)
    while True:
        relinked = edges.join(
            min_neighbours.withColumnRenamed("high", "low"), "low", "left"
        )
        relinked = relinked.select(
            "high",
            F.coalesce("least", "low").alias("low"),
            F.isnotnull("least").alias("moved"),
        )
        edges, metrics = materialize_with_metrics(relinked, moved=F.count_if("moved"))
        min_neighbours, num_conflicts = _find_min_neighbours(edges)
        if not num_conflicts and not metrics["moved"]:
            return min_neighbours.toDF("doc_id", "component_id")
        if num_conflicts:
            small_star_edges = (
                edges.join(min_neighbours, "high")
                .where("low > least")
                .select("low", "least")
            )
            edges = materialize(
                min_neighbours.union(small_star_edges).toDF("high", "low").distinct()
            )
            min_neighbours, _ = _find_min_neighbours(edges)
