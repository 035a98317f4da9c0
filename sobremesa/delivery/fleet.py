"""Fleet sizing and workload balancing across couriers."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sobremesa.delivery.chaining import CHAIN_ORDER, chain_routes
from sobremesa.delivery.roads import UNREACHABLE_KM
from sobremesa.delivery.routes import (
    LARGEST_FLEET,
    RoutePlanner,
    assign_courier_round_robin,
)
from sobremesa.delivery.tours import ZoneDistances
from sobremesa.operators.ranking import with_row_number, with_running_total
from sobremesa.sources import Source, open_source
from sobremesa.sources.scratch import materialize

# Sort key for stops, both globally and per courier.
_STOP_ORDER = ("comes_last", *CHAIN_ORDER, "stop_rank")


def courier_workload(
    spark: SparkSession, source: str | Source, output: str | None = None
) -> DataFrame:
    """Compute restaurants, stops and km per courier for fleet sizes 1 to 10, with zeros for idle couriers."""
    tours = RoutePlanner(open_source(spark, source), output).tours(ranked=True)
    workloads = (
        tours.selectExpr("restaurant_rank", "stops", "tour.greedy_km AS km")
        .withColumn("fleet_size", F.explode(F.sequence(F.lit(1), F.lit(LARGEST_FLEET))))
        .groupBy("fleet_size", assign_courier_round_robin(F.col("fleet_size")))
        .agg(
            F.expr(
                "struct(count(*) AS restaurants, sum(stops) AS stops, sum(km) AS km) AS work"
            )
        )
    )
    fleets = workloads.groupBy("fleet_size").agg(
        F.expr("map_from_entries(collect_list(struct(courier, work))) AS work")
    )
    couriers = fleets.selectExpr("*", "explode(sequence(1, fleet_size)) AS courier")
    totals = (
        f"coalesce(work[courier].{name}, 0) AS {name}"
        for name in ("restaurants", "stops", "km")
    )
    return couriers.selectExpr("fleet_size", "courier", *totals)


def _add_stop_order(stops: DataFrame, distances: ZoneDistances) -> DataFrame:
    """Add the global sort columns and ``to_origin``, the distance in km from the hub to the stop's restaurant.

    The hub is the zone with the most restaurants. ``is_remote`` is true if a stop or its restaurant is
    unreachable from the hub. A restaurant's remote stops are treated as a separate route.
    """
    endpoints = stops.selectExpr(
        "stack(2, origin, restaurante_id, place, NULL) AS (zone, restaurant)"
    )
    active_zones = endpoints.groupBy("zone").agg(
        F.count_distinct("restaurant").alias("restaurants")
    )
    tour_input = active_zones.groupBy(F.lit(0).alias("way")).agg(
        F.expr("sort_array(collect_list(struct(-restaurants, zone))).zone AS zones")
    )
    zone_positions = distances.with_tour(tour_input, "way", improve=True).selectExpr(
        "zones[0] AS centre",
        "posexplode(transform(array_prepend(tour.visit_order, -1), n -> zones[n + 1])) AS (turn, zone)",
    )
    zones = materialize(
        distances.with_km(zone_positions, "centre", "zone", "km").select(
            "zone", "turn", "km"
        )
    )
    stops = materialize(
        stops.join(zones.toDF("origin", "start", "to_origin"), "origin")
        .join(zones.toDF("place", "turn", "to_place"), "place")
        .withColumn("is_remote", F.greatest("to_origin", "to_place") >= UNREACHABLE_KM)
        .withColumn("comes_last", F.col("is_remote"))
    )
    routes = stops.groupBy("is_remote", "restaurante_id", "start").agg(
        F.max_by("turn", "stop_rank").alias("finish")
    )
    return stops.join(
        chain_routes(routes, "restaurante_id", "is_remote"),
        ["is_remote", "restaurante_id"],
    )


def _add_route_legs(
    stops: DataFrame, group_col: str, distances: ZoneDistances
) -> DataFrame:
    """Add ``position``, ``is_pickup``, ``transfer_km`` and ``km``, assuming one courier per ``group_col`` value."""
    numbered = with_row_number(stops, _STOP_ORDER, [group_col])
    previous_stops = numbered.selectExpr(
        group_col,
        "position + 1 AS position",
        "place AS last_place",
        "restaurante_id AS last",
    )
    legs = numbered.join(previous_stops, [group_col, "position"], "left").selectExpr(
        "*",
        "last IS DISTINCT FROM restaurante_id AS is_pickup",
        "coalesce(last_place, origin) AS here",
        "if(last = restaurante_id, last_place, origin) AS via",
    )
    legs = distances.with_km(
        distances.with_km(legs, "here", "via", "transfer_km"), "via", "place", "km"
    )
    return legs.select(*numbered.columns, "is_pickup", "transfer_km", "km")


def _split_stops_among_couriers(
    stops: DataFrame, offset: int, shares: Sequence[float]
) -> DataFrame:
    """Assign contiguous ranges of stops to couriers by splitting cumulative work after ``offset`` into ``shares``."""
    boundaries = F.lit([float(offset + end) for end in accumulate(shares[:-1])]).cast(
        "array<double>"
    )
    return stops.withColumn(
        "courier",
        F.size(F.filter(boundaries, lambda end: end < F.col("work_done"))) + 1,
    )


def _compute_balanced_shares(loads: Sequence[int], work: int) -> list[float]:
    """Distribute ``work`` by water-filling, so that the least-loaded couriers end up with equal loads."""
    target_load = min(
        (work + prefix_sum) / count
        for count, prefix_sum in enumerate(accumulate(sorted(loads)), start=1)
    )
    return [max(0, target_load - load) for load in loads]


def fleet_route_optimization(
    spark: SparkSession,
    source: str | Source,
    output: str | None = None,
    *,
    couriers: int = LARGEST_FLEET,
    km_per_stop: int = 2,
) -> DataFrame:
    """Assign all open deliveries to couriers, keeping total distance low and workloads balanced.

    Uses a route-first, split-second heuristic: the improved routes are chained into one tour, which is split
    by workload, defined as km driven plus ``km_per_stop`` per delivery. Unreachable stops cost far more than
    any other, so they are assigned first and the remaining stops are used to balance the loads. A split
    may fall inside a route, so a very busy restaurant is served by several couriers.

    Returns one row per stop, numbered per courier by ``stop_rank``. ``is_pickup`` marks a stop preceded by a
    restaurant pickup. ``transfer_km`` is the distance from the previous stop to that restaurant, and ``km``
    is the distance to the stop from the restaurant, or from the previous stop if there is no pickup.
    """
    if couriers < 1 or km_per_stop < 1:
        raise ValueError("couriers and km_per_stop must be at least 1")
    planner = RoutePlanner(open_source(spark, source), output)
    routes = planner.routes(improve=True).select(
        "pedido_id", "restaurante_id", "zone_id", "stop_rank", "origin"
    )
    routes = materialize(
        routes.fillna({"origin": 0}).withColumn(
            "place", F.coalesce("zone_id", "origin")
        )
    )
    stops = materialize(_add_stop_order(routes, planner.distances))
    work = F.expr(f"transfer_km + km + {km_per_stop}")
    weighted_stops = materialize(
        _add_route_legs(stops, "is_remote", planner.distances).select(
            *stops.columns, work.alias("work")
        )
    )
    work_totals = {False: 0, True: 0} | dict(
        weighted_stops.groupBy("is_remote").sum("work").collect()
    )
    weighted_stops = materialize(
        with_running_total(weighted_stops, _STOP_ORDER, "work", "work_done").drop(
            "position"
        )
    )

    remote_stops = _split_stops_among_couriers(
        weighted_stops.where("is_remote"),
        work_totals[False],
        [work_totals[True] / couriers] * couriers,
    )
    # Schedule each courier's remote stops before or after the rest, whichever gives the shorter connecting leg.
    remote_stats = _add_route_legs(remote_stops, "courier", planner.distances).groupBy(
        "courier"
    )
    remote_stats = remote_stats.agg(
        F.sum(work), F.min_by("to_origin", "position"), F.max_by("to_place", "position")
    ).collect()
    loads = {
        courier: remote_work + min(outbound_km, return_km)
        for courier, remote_work, outbound_km, return_km in remote_stats
    }
    remote_first = F.col("courier").isin(
        [
            courier
            for courier, _, outbound_km, return_km in remote_stats
            if return_km < outbound_km
        ]
    )
    shares = _compute_balanced_shares(
        [loads.get(courier + 1, 0) for courier in range(couriers)], work_totals[False]
    )
    assigned = _split_stops_among_couriers(
        weighted_stops.where("NOT is_remote"), 0, shares
    ).unionByName(remote_stops)
    assigned = assigned.withColumn("comes_last", F.col("is_remote") != remote_first)
    return _add_route_legs(assigned, "courier", planner.distances).selectExpr(
        "pedido_id",
        "courier",
        "position AS stop_rank",
        "restaurante_id",
        "zone_id",
        "is_pickup",
        "transfer_km",
        "km",
    )
