"""Routing heuristics that determine the visit order for a set of zones.

Stops in the same zone are 0 km apart, so routes are optimized at the zone level. Tour size is therefore
bounded by the number of zones, regardless of how many stops a restaurant has.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from sobremesa.delivery.roads import UNREACHABLE_KM
from sobremesa.sources.schemas import parse_schema
from sobremesa.sources.scratch import materialize, materialize_with_metrics

# Pickle this module by value with task closures so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_BROADCAST_PAIRS = 2_000_000
_TOUR_SCHEMA = "visit_order array<int>, legs array<bigint>, greedy_km bigint"


def nearest_neighbour(km: np.ndarray) -> np.ndarray:
    """Build a greedy nearest-neighbour path from node 0, breaking ties by lowest index."""
    path, unvisited = [0], np.arange(1, len(km))
    while len(unvisited):
        nearest = km[path[-1], unvisited].argmin()
        path.append(unvisited[nearest])
        unvisited = np.delete(unvisited, nearest)
    return np.array(path)


def two_opt(km: np.ndarray, path: np.ndarray) -> np.ndarray:
    """Apply the best 2-opt segment reversal until none shortens the path, keeping the start node fixed."""
    # Append a dummy node 0 km from all others so the path can end at any real node.
    km = np.pad(km, (0, 1))
    path = np.append(path, len(path))
    while len(path) > 3:
        tails, heads = path[:-1], path[1:]
        leg_km = km[tails, heads]
        savings = np.triu(
            leg_km[:, None]
            + leg_km
            - km[np.ix_(tails, tails)]
            - km[np.ix_(heads, heads)],
            2,
        )
        first, last = np.unravel_index(savings.argmax(), savings.shape)
        if savings[first, last] <= 0:
            break
        path[first + 1 : last + 1] = path[last:first:-1].copy()
    return path[:-1]


def _solve_tour(km: np.ndarray, improve: bool) -> tuple:
    path = nearest_neighbour(km)
    greedy_km = km[path[:-1], path[1:]].sum()
    if improve:
        path = two_opt(km, path)
    return path[1:] - 1, km[path[:-1], path[1:]], greedy_km


def _lookup(zone_a: np.ndarray, zone_b: np.ndarray, km: np.ndarray) -> tuple:
    """Build a distance lookup for pairs ``zone_a < zone_b`` as three arrays: zone ids, sorted pair keys and km."""
    # End each array with a sentinel to keep searchsorted results in bounds.
    sentinel = np.iinfo(np.int64).max
    zone_ids = np.append(np.union1d(zone_a, zone_b).astype(np.int64), sentinel)
    pair_keys = zone_ids.searchsorted(zone_a) * len(zone_ids) + zone_ids.searchsorted(
        zone_b
    )
    sort_order = pair_keys.argsort()
    return (
        zone_ids,
        np.append(pair_keys[sort_order], sentinel),
        np.append(km[sort_order].astype(np.int64), 0),
    )


def _build_distance_matrix(zones: np.ndarray, lookup: tuple) -> np.ndarray:
    """Build the pairwise distance matrix for ``zones``, in km, from a distance lookup."""
    zone_ids, pair_keys, km = lookup
    zone_idx = zone_ids.searchsorted(zones)
    zone_idx[zone_ids[zone_idx] != zones] = len(zone_ids) - 1
    query_keys = np.minimum.outer(zone_idx, zone_idx) * len(
        zone_ids
    ) + np.maximum.outer(zone_idx, zone_idx)
    pair_idx = pair_keys.searchsorted(query_keys)
    return np.where(
        pair_keys[pair_idx] == query_keys, km[pair_idx], UNREACHABLE_KM
    ) * np.not_equal.outer(zones, zones)


class ZoneDistances:
    """Pairwise zone distances, built from ``(zone_a, zone_b, km)`` rows with ``zone_a < zone_b``.

    The lookup is broadcast if it has at most ``broadcast_limit`` pairs. Otherwise, a join streams
    each tour only the distances between its own zones.
    """

    def __init__(
        self, pairs: DataFrame, broadcast_limit: int = MAX_BROADCAST_PAIRS
    ) -> None:
        self._pairs, metrics = materialize_with_metrics(
            pairs.select("zone_a", "zone_b", "km"), rows=F.count("*")
        )
        self._lookup = None
        if metrics["rows"] <= broadcast_limit:
            columns = (column.to_numpy() for column in self._pairs.toArrow().columns)
            self._lookup = pairs.sparkSession.sparkContext.broadcast(_lookup(*columns))

    def with_km(
        self, df: DataFrame, src_col: str, dst_col: str, output_col: str
    ) -> DataFrame:
        """Add the distance in km between the zones in ``src_col`` and ``dst_col`` as ``output_col``."""
        join_condition = (F.col("zone_a") == F.least(src_col, dst_col)) & (
            F.col("zone_b") == F.greatest(src_col, dst_col)
        )
        km = F.when(F.col(src_col).eqNullSafe(F.col(dst_col)), 0).otherwise(
            F.coalesce("_km", F.lit(UNREACHABLE_KM))
        )
        return df.join(
            self._pairs.withColumnRenamed("km", "_km"), join_condition, "left"
        ).select(*df.columns, km.alias(output_col))

    def with_tour(
        self, df: DataFrame, key_col: str, *, improve: bool = False
    ) -> DataFrame:
        """Add a ``tour`` through the ``zones`` array that starts at the first zone and doesn't return to it.

        The struct holds the zero-based ``visit_order`` of the remaining zones, the km of its ``legs``,
        and ``greedy_km``, the length of the nearest-neighbour tour that ``improve`` refines with 2-opt.
        """
        lookup = self._lookup
        if lookup is None:
            df = materialize(df)
            return df.join(self._joined_tours(df, key_col, improve), key_col)

        @F.pandas_udf(_TOUR_SCHEMA)
        def solve_tours(zones: pd.Series) -> pd.DataFrame:
            tours = [
                _solve_tour(_build_distance_matrix(tour_zones, lookup.value), improve)
                for tour_zones in zones
            ]
            return pd.DataFrame(tours, columns=["visit_order", "legs", "greedy_km"])

        # Mark the UDF as nondeterministic so the optimizer doesn't duplicate it into filters.
        return df.withColumn("tour", solve_tours.asNondeterministic()("zones"))

    def _joined_tours(self, df: DataFrame, key_col: str, improve: bool) -> DataFrame:
        schema = parse_schema(f"{key_col} bigint, tour struct<{_TOUR_SCHEMA}>")
        arrow_schema = to_arrow_schema(schema)

        def solve_group(
            group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            tour_id, num_zones = (value.as_py() for value in group_key)
            km = np.zeros((num_zones, num_zones), np.int64)
            for batch in batches:
                km[batch["i"].to_numpy(), batch["j"].to_numpy()] = batch[
                    "km"
                ].to_numpy()
            yield pa.record_batch(
                [[tour_id], [_solve_tour(km + km.T, improve)]], schema=arrow_schema
            )

        zone_pairs = df.selectExpr(
            key_col, "zones", "posexplode(zones) AS (i, start)"
        ).selectExpr(
            key_col,
            "size(zones) AS size",
            "i",
            "start",
            "posexplode(slice(zones, 1, i + 1)) AS (j, end)",
        )
        return (
            self.with_km(zone_pairs, "start", "end", "km")
            .groupBy(key_col, "size")
            .applyInArrow(solve_group, schema)
        )
