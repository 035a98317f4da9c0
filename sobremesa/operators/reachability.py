"""Reachability in a directed graph that is mostly a forest.

The transitive closure is quadratic in the length of a chain, and traversing one edge at a time
takes as many iterations as the chain has edges. To avoid both, the graph is contracted:

* A *head* is a node with zero or multiple parents, or the lowest node id in a closed cycle.
* Every other node has one parent and belongs to the tree rooted at exactly one head. Pointer jumping
  finds that head in O(log depth) iterations.
* A tree can be entered only through its head, which leaves a small graph between heads. It is searched
  in memory, at any depth, if it has at most ``MAX_BROADCAST_EDGES`` edges, and with joins otherwise.

Edges are distinct ``(src, dst)`` rows.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sobremesa.operators import union_all
from sobremesa.operators.head_graph import HeadGraph
from sobremesa.operators.paths import MAX_BROADCAST_EDGES
from sobremesa.operators.ranking import top_k
from sobremesa.sources.scratch import (
    materialize,
    materialize_with_metrics,
    drop_materialized,
)

# Pointer jumps per iteration. Three jumps quadruple each pointer's distance, halving the iteration count.
_JUMPS = 3


class _PointerJumpResult(NamedTuple):
    """The result of pointer jumping.

    ``placed`` has ``(node, head, depth, trail)``, where ``trail`` is a prefix of the path from the head
    to the node. ``circling`` has ``(node, is_lowest)`` for nodes that have no head as an ancestor, or is
    None if there are none. ``is_lowest`` flags the lowest node id in each cycle.
    """

    placed: DataFrame
    circling: DataFrame | None


def _find_unique_parents(edges: DataFrame) -> DataFrame:
    """Return every node with its unique ``parent``, or null if it has zero or multiple parents."""
    endpoints = edges.selectExpr("stack(2, dst, src, src, NULL) AS (node, parent)")
    return endpoints.groupBy("node").agg(
        F.expr("if(count(parent) = 1, min(parent), NULL) AS parent")
    )


def _join_pointer_targets(pointers: DataFrame, targets: DataFrame) -> DataFrame:
    """Join each pointer to the target row referenced by ``up``, adding that row as the struct ``above``."""
    return pointers.join(
        targets.select(F.col("node").alias("up"), F.struct("*").alias("above")), "up"
    )


def _run_pointer_jumping(parents: DataFrame, trail_length: int) -> _PointerJumpResult:
    """Advance each node's pointer until it reaches the node's head or a cycle is detected.

    ``low`` tracks the lowest node id a pointer has visited. Once no pointer reaches a head or finds a lower
    id, all nodes in a cycle agree on its minimum, and only that node has ``low`` equal to its own id.
    """
    pointers = parents.selectExpr(
        "node",
        "coalesce(parent, node) AS up",
        "if(parent IS NULL, 0L, 1L) AS depth",
        f"slice(array(node), 1, {trail_length}) AS trail",
        "parent AS low",
        "parent IS NULL AS arrived",
    )
    previous = pointers
    while True:
        active = pointers.where("NOT arrived").withColumn("changed", F.lit(False))
        for _ in range(_JUMPS):
            active = _join_pointer_targets(active, pointers).selectExpr(
                "node",
                "above.up",
                "depth + above.depth AS depth",
                f"if(arrived, trail, slice(concat(above.trail, trail), 1, {trail_length})) AS trail",
                "least(low, above.low) AS low",
                "above.arrived",
                "changed OR above.arrived OR above.low < low AS changed",
            )
        updated, metrics = materialize_with_metrics(
            union_all([pointers.where("arrived"), active]),
            left=F.count_if(~F.col("arrived")),
            changed=F.count_if("changed"),
        )
        drop_materialized(previous)
        previous = updated
        pointers = updated.drop("changed")
        if not (metrics["left"] and metrics["changed"]):
            assignments = pointers.where("arrived").selectExpr(
                "node", "up AS head", "depth", "trail"
            )
            unresolved = pointers.where("NOT arrived").selectExpr(
                "node", "low = node AS is_lowest"
            )
            return _PointerJumpResult(
                assignments, unresolved if metrics["left"] else None
            )


def _assign_heads(parents: DataFrame, trail_length: int) -> tuple[DataFrame, DataFrame]:
    """Assign every node to a head, breaking closed cycles. Return the assignments and the updated parents."""
    assignments, unresolved = _run_pointer_jumping(parents, trail_length)
    if unresolved is None:
        return assignments, parents

    def break_cycles(join_type: str) -> DataFrame:
        return parents.join(unresolved, "node", join_type).selectExpr(
            "node", "if(is_lowest, NULL, parent) AS parent"
        )

    cycle_assignments = _run_pointer_jumping(
        materialize(break_cycles("inner")), trail_length
    ).placed
    return assignments.unionByName(cycle_assignments), break_cycles("left")


def _find_edges_to_heads(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the edges whose ``dst`` is a head, joined to the head assignment of their source ``node``."""
    heads = assignments.where("node = head").selectExpr("node AS dst")
    return (
        edges.join(heads, "dst", "left_semi")
        .withColumnRenamed("src", "node")
        .join(assignments, "node")
    )


def _links(edges_to_heads: DataFrame) -> DataFrame:
    return edges_to_heads.selectExpr("head AS src", "dst", "depth + 1 AS length")


def _with_ancestors(nodes: DataFrame, parents: DataFrame, depth: int) -> DataFrame:
    """Return the nodes and their ancestors, covering at least ``depth`` levels."""
    pointers = parents.where("parent IS NOT NULL").toDF("node", "up")
    for iteration in range(depth.bit_length()):
        if iteration:
            pointers = materialize(
                _join_pointer_targets(pointers, pointers).select("node", "above.up")
            )
        nodes = materialize(
            nodes.union(
                pointers.join(nodes, "node", "left_semi").select("up")
            ).distinct()
        )
    return nodes


def find_nearest_roots(
    edges: DataFrame, broadcast_limit: int = MAX_BROADCAST_EDGES
) -> DataFrame:
    """Return ``(node, root, depth)`` for every root and every node reachable from a root.

    A root has no incoming edges. Each node is assigned to the root with the fewest hops to it, with
    ties broken by lowest root id.
    """
    edges = materialize(edges)
    assignments = _run_pointer_jumping(
        materialize(_find_unique_parents(edges)), trail_length=0
    ).placed
    roots = (
        assignments.where("node = head")
        .join(edges.selectExpr("dst AS node"), "node", "left_anti")
        .select("node")
    )
    head_roots = HeadGraph(
        _links(_find_edges_to_heads(edges, assignments)), broadcast_limit
    ).nearest(roots)
    return assignments.join(
        head_roots.toDF("head", "distance", "root"), "head"
    ).selectExpr("node", "root", "depth + distance AS depth")


def _find_downstream_trees(
    edges_to_heads: DataFrame, graph: HeadGraph
) -> tuple[DataFrame, DataFrame]:
    """Return each edge paired with every ``tree`` reachable through it, and the trees reachable from the hub.

    The hub is the head with the highest in-degree. Traversal stops there and sets ``is_hub``, which
    avoids a Cartesian product of everything upstream and downstream of the hub.
    """
    hub_id = (
        edges_to_heads.groupBy("dst")
        .count()
        .agg(F.max_by("dst", F.struct("count", "dst")))
        .first()[0]
    )

    def is_hub(column: str) -> Column:
        return F.col(column).eqNullSafe(hub_id)

    reachable = materialize(
        graph.reachable(
            edges_to_heads.selectExpr("dst AS entry").distinct(), barrier=hub_id
        )
    )
    reachable = reachable.select(
        F.col("entry").alias("dst"),
        F.col("node").alias("tree"),
        is_hub("node").alias("is_hub"),
    )
    hub_trees = reachable.where(is_hub("dst")).selectExpr(
        "tree AS head", "true AS behind_hub"
    )
    return (
        edges_to_heads.join(reachable.where(~is_hub("dst") | F.col("is_hub")), "dst"),
        hub_trees,
    )


def _compute_trail_reach(
    assignments: DataFrame, downstream: DataFrame, hub_trees: DataFrame
) -> DataFrame:
    """Return ``(node, reach)`` for each node in a ``trail``, counting its descendants and downstream trees' nodes."""
    subtrees = (
        assignments.select(F.explode("trail").alias("node"), "head")
        .groupBy("node", "head")
        .count()
    )
    subtrees, metrics = materialize_with_metrics(
        subtrees.join(hub_trees, "head", "left"),
        behind_hub=F.expr("coalesce(sum(if(node = head AND behind_hub, count, 0)), 0)"),
    )
    tree_sizes = subtrees.where("node = head").selectExpr(
        "head AS tree", "count AS beyond", "behind_hub"
    )
    reachable_trees = (
        downstream.select(F.explode("trail").alias("node"), "head", "tree", "is_hub")
        .distinct()
        .join(tree_sizes, "tree")
    )

    def build_reach_expr(condition: str) -> str:
        # Avoid double counting: if a node reaches its own head, that tree's size already includes its subtree.
        descendants_expr = f"if(bool_or(tree = head), 0, coalesce(sum(count - 1) FILTER (WHERE {condition}), 0))"
        return (
            f"{descendants_expr} + coalesce(sum(beyond) FILTER (WHERE {condition}), 0)"
        )

    reach_expr = f"if(bool_or(is_hub), {metrics['behind_hub']} + {build_reach_expr('behind_hub IS NULL')}, {build_reach_expr('true')})"
    return (
        union_all([subtrees, reachable_trees])
        .groupBy("node")
        .agg(F.expr(reach_expr).alias("reach"))
    )


def top_k_by_reach(
    edges: DataFrame, k: int, broadcast_limit: int = MAX_BROADCAST_EDGES
) -> DataFrame:
    """Return ``(rank, node, reach)`` for the ``k`` nodes that reach the most nodes, breaking ties by lowest id.

    A node in a cycle reaches itself. Outside cycles, a node with one parent reaches fewer nodes than
    that parent, so the only candidates are the top ``k`` levels of each tree and the nodes in cycles.
    Likewise, trees outranked by ``k`` heads are pruned before traversal.
    """
    edges = materialize(edges)
    assignments, parents = _assign_heads(
        materialize(_find_unique_parents(edges)), trail_length=k
    )
    edges_to_heads, metrics = materialize_with_metrics(
        _find_edges_to_heads(edges, assignments), deepest=F.max("depth")
    )
    graph = HeadGraph(_links(edges_to_heads), broadcast_limit)
    # Pruning underestimates reach in outranked trees, which is safe because their nodes cannot be in the top k.
    downstream, hub_trees = _find_downstream_trees(
        edges_to_heads.join(graph.outranked(k), "head", "left_anti"), graph
    )
    candidates = _compute_trail_reach(assignments, downstream, hub_trees).where(
        "reach > 0"
    )

    deep_cycle_edges = (
        downstream.where(f"depth >= {k}")
        .join(hub_trees, "head", "left")
        .where("tree = head OR (is_hub AND behind_hub)")
    )
    if (metrics["deepest"] or 0) >= k and not deep_cycle_edges.isEmpty():
        cycle_nodes = _with_ancestors(
            deep_cycle_edges.select("node"), parents, metrics["deepest"]
        )
        # A node in the same cycle as a head has the same reach as that head.
        candidates = candidates.unionByName(
            assignments.where(f"depth >= {k}")
            .join(cycle_nodes, "node", "left_semi")
            .join(materialize(candidates).toDF("head", "reach"), "head")
            .select("node", "reach")
        )
    return top_k(candidates, [F.desc("reach"), "node"], k)
