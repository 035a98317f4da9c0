"""Traverse the graph that remains after contracting each tree to its head node.

The remaining edges are usually few, but can form long chains that would need one join per hop. They are therefore
traversed in memory up to a size limit, and with iterative joins above it. Both strategies give the same results.
"""

from __future__ import annotations

import heapq
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sobremesa.operators.paths import propagate_min_labels
from sobremesa.sources.schemas import create_small_dataframe
from sobremesa.sources.scratch import materialize_with_metrics

# Serialize this module with the task closure, so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _dfs_postorder(
    adjacency: Mapping[int, Iterable[int]], start: int, visited: set[int]
) -> Iterator[int]:
    """Yield nodes reachable from ``start`` in depth-first postorder, skipping and updating ``visited``."""
    stack = [] if start in visited else [(start, iter(adjacency.get(start, ())))]
    visited.add(start)
    while stack:
        node = next((node for node in stack[-1][1] if node not in visited), None)
        if node is None:
            yield stack.pop()[0]
        else:
            visited.add(node)
            stack.append((node, iter(adjacency.get(node, ()))))


class HeadGraph:
    """Directed graph of weighted edges ``(src, dst, length)`` between head nodes."""

    def __init__(self, links: DataFrame, broadcast_limit: int) -> None:
        shortest_edges = links.groupBy("src", "dst").agg(
            F.min("length").alias("length")
        )
        self._spark = links.sparkSession
        self._exits = None
        self._links, metrics = materialize_with_metrics(
            shortest_edges, links=F.count("*")
        )
        if metrics["links"] <= broadcast_limit:
            self._exits = {}
            for src, dst, length in self._links.collect():
                self._exits.setdefault(src, {})[dst] = length

    def nearest(self, roots: DataFrame) -> DataFrame:
        """Return ``(node, distance, root)`` for the ``roots`` and every node reachable from them.

        Each node is assigned its nearest root, with ties broken by the lowest root id.
        """
        root_distances = roots.selectExpr("node", "0L AS distance", "node AS root")
        if self._exits is None:
            seeds = root_distances.selectExpr("node", "struct(distance, root) AS label")
            next_label = F.expr(
                "struct(label.distance + length AS distance, label.root AS root)"
            )
            return propagate_min_labels(seeds, self._links, next_label).select(
                "node", "label.*"
            )
        roots_with_edges = roots.join(
            self._links.selectExpr("src AS node"), "node", "left_semi"
        )
        heap = sorted((0, root, root) for (root,) in roots_with_edges.collect())
        settled = {}
        while heap:
            distance, root, node = heapq.heappop(heap)
            if node not in settled:
                settled[node] = (node, distance, root)
                for dst, length in self._exits.get(node, {}).items():
                    heapq.heappush(heap, (distance + length, root, dst))
        distances = create_small_dataframe(
            self._spark, settled.values(), "node bigint, distance bigint, root bigint"
        )
        return root_distances.union(distances.where("distance > 0"))

    def reachable(self, entries: DataFrame, barrier: int | None) -> DataFrame:
        """Return ``(entry, node)`` for each ``entry`` and every node reachable from it.

        Traversal stops at ``barrier`` unless it starts there.
        """
        if self._exits is None:
            is_from_barrier = F.col("src").eqNullSafe(barrier)
            initial_pairs = entries.select("entry", "entry").union(
                self._links.where(is_from_barrier).select("src", "dst")
            )
            seeds = (
                initial_pairs.toDF("entry", "node")
                .distinct()
                .withColumn("label", F.lit(0))
            )
            return propagate_min_labels(
                seeds, self._links.where(~is_from_barrier), F.col("label"), ["entry"]
            ).drop("label")
        broadcast_adjacency = self._spark.sparkContext.broadcast(self._exits)

        def find_reachable(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            pruned_adjacency = broadcast_adjacency.value | {barrier: {}}
            for entry in (
                entry for batch in batches for entry in batch["entry"].to_pylist()
            ):
                nodes = list(
                    _dfs_postorder(
                        (
                            broadcast_adjacency.value
                            if entry == barrier
                            else pruned_adjacency
                        ),
                        entry,
                        set(),
                    )
                )
                yield pa.record_batch({"entry": [entry] * len(nodes), "node": nodes})

        num_partitions = self._spark.sparkContext.defaultParallelism
        return entries.repartition(num_partitions, "entry").mapInArrow(
            find_reachable, "entry bigint, node bigint"
        )

    def outranked(self, k: int) -> DataFrame:
        """Return each ``head`` known to reach strictly fewer nodes than at least ``k`` other heads.

        Strongly connected components are condensed with Kosaraju's algorithm. A head outranks all downstream
        components, except possibly a direct successor, where a cycle may reach exactly the same nodes as the head.
        The result is empty under the join-based strategy.
        """
        successors = self._exits or {}
        predecessors = defaultdict(list)
        visited = set()
        assigned = set()
        for src, targets in successors.items():
            for dst in targets:
                predecessors[dst].append(src)
        postorder = [
            node
            for start in successors
            for node in _dfs_postorder(successors, start, visited)
        ]
        ancestors, outranked_heads = {}, []
        for start in reversed(postorder):
            component = set(_dfs_postorder(predecessors, start, assigned))
            parents = {
                src for node in component for src in predecessors.get(node, ())
            } - component
            outranking_heads = set().union(*(ancestors[src] for src in parents))
            ancestors |= dict.fromkeys(
                component, set(islice(outranking_heads | parents, k))
            )
            outranked_heads += component if len(outranking_heads) >= k else ()
        return create_small_dataframe(
            self._spark, ([head] for head in outranked_heads), "head bigint"
        )
