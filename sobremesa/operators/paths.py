"""Shortest paths over a table of directed edges ``(src, dst, ...)``."""

from __future__ import annotations

import heapq
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import count

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from sobremesa.operators import union_all
from sobremesa.sources.schemas import parse_schema
from sobremesa.sources.scratch import (
    materialize,
    materialize_with_metrics,
    drop_materialized,
)

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_BROADCAST_EDGES = 200_000
_PATH_SCHEMA = "origin bigint, destination bigint, hops int, km bigint"


def propagate_min_labels(
    seeds: DataFrame, edges: DataFrame, next_label: Column, group_by: Sequence[str] = ()
) -> DataFrame:
    """Propagate labels along the edges until every node in each group converges to its minimum label.

    ``seeds`` has ``(*group_by, node, label)``. ``next_label`` computes the label at an edge's ``dst`` from
    ``label`` and the edge's columns, and must never decrease it. There is no iteration limit. Each iteration
    expands and writes only the labels that just improved. These frontiers are compacted like carries in a
    binary counter, which keeps the table count low and rewrites each label only O(log n) times.
    """
    key_columns = [*group_by, "node"]

    def merge_min_labels(tables: Iterable[DataFrame]) -> DataFrame:
        return (
            union_all(tables).groupBy(*key_columns).agg(F.min("label").alias("label"))
        )

    label_tables = [materialize(seeds.select(*key_columns, "label"))]
    for iteration in count(1):
        expanded = label_tables[-1].join(edges, F.col("node") == F.col("src"))
        candidates = merge_min_labels(
            [
                expanded.select(
                    *group_by, F.col("dst").alias("node"), next_label.alias("label")
                )
            ]
        )
        current_best = merge_min_labels(
            [union_all(label_tables).join(candidates, key_columns, "left_semi")]
        ).withColumnRenamed("label", "rival")
        improved = (
            candidates.join(current_best, key_columns, "left")
            .where("rival IS NULL OR label < rival")
            .drop("rival")
        )
        frontier, metrics = materialize_with_metrics(improved, improved=F.count("*"))
        if not metrics["improved"]:
            return merge_min_labels(label_tables)
        if (num_to_merge := (iteration & -iteration).bit_length()) > 1:
            stale_tables, label_tables[-num_to_merge:] = label_tables[-num_to_merge:], [
                materialize(merge_min_labels(label_tables[-num_to_merge:]))
            ]
            drop_materialized(*stale_tables)
        label_tables.append(frontier)


class Network:
    """A graph of nodes ``(id, nombre)`` and edges ``(src, dst, km)`` with positive km, for all-pairs shortest paths.

    The result has one row per node pair and is far larger than the graph. A graph with at most
    ``broadcast_limit`` edges is therefore broadcast and the origins are partitioned across tasks.
    Larger graphs are searched with iterative joins.
    """

    def __init__(
        self,
        nodes: DataFrame,
        edges: DataFrame,
        broadcast_limit: int = MAX_BROADCAST_EDGES,
    ) -> None:
        self.nodes = nodes.select("id", "nombre")
        named_edges = edges.join(self.nodes.toDF("dst", "dst_name"), "dst").select(
            "src", "dst", "km", "dst_name"
        )
        collected_edges = named_edges.limit(broadcast_limit + 1).collect()
        if len(collected_edges) > broadcast_limit:
            self._edges = materialize(named_edges)
            self._exits = None
            return
        adjacency = defaultdict(list)
        for src, *edge in collected_edges:
            adjacency[src].append(tuple(edge))
        self._edges = named_edges
        self._exits = nodes.sparkSession.sparkContext.broadcast(dict(adjacency))

    def best_paths(
        self,
        *,
        km_first: bool = False,
        with_route: bool = False,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Return ``(origin, destination, hops, km)`` for the shortest path of each connected pair of distinct nodes.

        ``among`` restricts both endpoints to the given ids. Paths are compared by hops and then km, or the
        reverse with ``km_first``. ``with_route`` adds the node names along the path, breaking ties by lowest ids.
        """
        search = self._search_by_joins if self._exits is None else self._search_in_tasks
        if among is None:
            return search(self.nodes, km_first, with_route).where(
                "origin <> destination"
            )
        paths = search(self.nodes.join(among, "id", "left_semi"), km_first, with_route)
        return paths.where("origin <> destination").join(
            among, F.col("destination") == F.col("id"), "left_semi"
        )

    def _search_in_tasks(
        self, origins: DataFrame, km_first: bool, with_route: bool
    ) -> DataFrame:
        schema = parse_schema(
            f"{_PATH_SCHEMA}, route array<string>" if with_route else _PATH_SCHEMA
        )
        arrow_schema = to_arrow_schema(schema)
        adjacency = self._exits

        def search_partition(batches):
            for batch in batches:
                for origin in batch.to_pylist():
                    columns = list(
                        zip(
                            *_dijkstra(
                                adjacency.value,
                                origin["id"],
                                origin["nombre"],
                                km_first,
                                with_route,
                            )
                        )
                    )
                    yield pa.record_batch(
                        columns[: len(arrow_schema)], schema=arrow_schema
                    )

        num_partitions = self.nodes.sparkSession.sparkContext.defaultParallelism
        return origins.repartition(num_partitions, "id").mapInArrow(
            search_partition, schema
        )

    def _search_by_joins(
        self, origins: DataFrame, km_first: bool, with_route: bool
    ) -> DataFrame:
        # Label fields in comparison order, each as (initial value, value after traversing an edge).
        label_fields = {"hops": ("0", "label.hops + 1"), "km": ("0L", "label.km + km")}
        if km_first:
            label_fields = dict(reversed(label_fields.items()))
        if with_route:
            label_fields["ids"] = ("array(id)", "array_append(label.ids, dst)")
            label_fields["route"] = (
                "array(nombre)",
                "array_append(label.route, dst_name)",
            )
        initial_label = F.struct(
            *(
                F.expr(initial_expr).alias(name)
                for name, (initial_expr, _) in label_fields.items()
            )
        )
        next_label = F.struct(
            *(
                F.expr(next_expr).alias(name)
                for name, (_, next_expr) in label_fields.items()
            )
        )
        seeds = origins.select(
            F.col("id").alias("origin"),
            F.col("id").alias("node"),
            initial_label.alias("label"),
        )
        paths = propagate_min_labels(seeds, self._edges, next_label, ["origin"])
        route_columns = ["label.route"] if with_route else []
        return paths.selectExpr(
            "origin", "node AS destination", "label.hops", "label.km", *route_columns
        )


def _dijkstra(
    adjacency: dict, origin: int, origin_name: str, km_first: bool, with_route: bool
) -> Iterator[tuple]:
    visited = set()
    heap = [((0, 0), (), origin, 0, 0, (origin_name,))]
    while heap:
        _, ids, node, hops, km, route = heapq.heappop(heap)
        if node in visited:
            continue
        visited.add(node)
        yield origin, node, hops, km, route
        for dst, edge_km, dst_name in adjacency.get(node, ()):
            if dst not in visited:
                cost = (
                    (km + edge_km, hops + 1) if km_first else (hops + 1, km + edge_km)
                )
                next_ids, next_route = (
                    ((*ids, dst), (*route, dst_name)) if with_route else (ids, route)
                )
                heapq.heappush(
                    heap, (cost, next_ids, dst, hops + 1, km + edge_km, next_route)
                )
