"""The open home delivery queue and per-restaurant route planning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sobremesa.delivery.roads import load_or_compute_distances
from sobremesa.delivery.tours import ZoneDistances
from sobremesa.delivery.zones import ZoneLookup
from sobremesa.functions.states import is_open_delivery
from sobremesa.operators.ranking import with_row_number
from sobremesa.session import run_concurrently
from sobremesa.sources import Source, Store, open_source
from sobremesa.sources.scratch import materialize

LARGEST_FLEET = 10
QUEUE_ORDER = ("fecha_creacion", "pedido_id")
STOPS_PER_PART = 500
RESTAURANTS_PER_PAGE = 50


def get_open_deliveries(tables: Source, zones: ZoneLookup) -> DataFrame:
    """Return open home deliveries that have a matching user and restaurant.

    ``origin`` is the restaurant's zone. ``zone_id`` is the delivery address's zone, or null if unmatched.
    """
    restaurants = zones.place_restaurants(tables["restaurants"]).selectExpr(
        "id AS restaurante_id", "nombre AS restaurant_name", "zone_id AS origin"
    )
    return (
        zones.with_zone(
            tables["food_orders"].where(is_open_delivery()), "direccion_entrega"
        )
        .withColumnRenamed("id", "pedido_id")
        .join(
            tables["users"].selectExpr("id AS usuario_id", "nombre AS customer_name"),
            "usuario_id",
        )
        .join(restaurants, "restaurante_id")
    )


class RoutePlanner:
    """Plans routes from the open stops and the distances between zones.

    A *visit* groups all stops of one restaurant in one zone. Routes are planned over visits, and stops
    within a visit are served in queue order. Only distances between zones with a stop or an origin are
    needed. They are read from the distance matrix in ``output`` if it exists and the roads are unchanged.
    """

    def __init__(self, tables: Source, output: str | None = None) -> None:
        deliveries = get_open_deliveries(tables, ZoneLookup(tables["zones"]))
        self.spark = tables.spark
        self.stops = materialize(
            deliveries.selectExpr(
                *QUEUE_ORDER,
                "restaurante_id",
                "origin",
                "coalesce(zone_id, origin) AS zone_id",
            )
        )
        active_zones = self.stops.selectExpr(
            "explode(array(origin, zone_id)) AS id"
        ).distinct()
        self.distances = ZoneDistances(
            load_or_compute_distances(
                tables, Store(self.spark, output) if output else None, active_zones
            )
        )

    def tours(self, *, improve: bool = False, ranked: bool = False) -> DataFrame:
        """Return one row per restaurant, with its ``visits`` in queue order and the ``tour`` through them.

        ``ranked`` adds ``restaurant_rank``, which ranks restaurants by the queue position of their first stop.
        """
        restaurants = (
            self.stops.groupBy("restaurante_id", "origin", "zone_id")
            .agg(
                F.min(F.struct(*QUEUE_ORDER)).alias("first_stop"),
                F.count("*").alias("stops"),
            )
            .groupBy("restaurante_id", "origin")
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("first_stop", "zone_id", "stops"))
                ).alias("visits"),
                F.min("first_stop").alias("first_stop"),
                F.sum("stops").alias("stops"),
            )
        )
        if ranked:
            restaurants = with_row_number(
                restaurants, ["first_stop"], name="restaurant_rank"
            )
        # If the zones table is empty, every zone is null, so all stops default to placeholder zone 0.
        zones = F.expr(
            "transform(array_prepend(visits.zone_id, origin), zone -> coalesce(zone, 0))"
        )
        return self.distances.with_tour(
            restaurants.withColumn("zones", zones), "restaurante_id", improve=improve
        )

    def routes(self, *, improve: bool = False, ranked: bool = False) -> DataFrame:
        """Return one row per stop, with its ``stop_rank`` in the restaurant's route and its inbound leg's ``km``."""

        def build_visits() -> DataFrame:
            legs = (
                self.tours(improve=improve, ranked=ranked)
                .selectExpr("*", "posexplode(tour.visit_order) AS (leg, visit)")
                .selectExpr(
                    "restaurante_id",
                    *(["restaurant_rank"] if ranked else []),
                    "zones[visit + 1] AS place",
                    "visits[visit].stops AS stops",
                    "leg",
                    "tour.legs[leg] AS leg_km",
                    "tour.greedy_km",
                )
            )
            cumulative_stops = F.sum("stops").over(
                Window.partitionBy("restaurante_id").orderBy("leg")
            )
            return legs.withColumn("stops_before", cumulative_stops - F.col("stops"))

        def rank_stops_within_visit() -> DataFrame:
            stops = self.stops.withColumn("place", F.coalesce("zone_id", F.lit(0)))
            return with_row_number(
                stops, QUEUE_ORDER, ["restaurante_id", "place"], "turn"
            )

        results = run_concurrently(
            self.spark, {"visits": build_visits, "turns": rank_stops_within_visit}
        )
        return (
            results["turns"]
            .join(results["visits"], ["restaurante_id", "place"])
            .withColumns(
                {
                    "stop_rank": F.expr("int(stops_before + turn)"),
                    "km": F.expr("if(turn = 1, leg_km, 0)"),
                }
            )
            .drop("place", "turn", "stops", "leg", "leg_km", "stops_before")
        )


def assign_courier_round_robin(fleet_size: Column | int) -> Column:
    """Assign restaurants to couriers round-robin by ``restaurant_rank``."""
    return (
        ((F.col("restaurant_rank") - 1) % fleet_size + 1).cast("int").alias("courier")
    )


def build_route_documents(routes: DataFrame, couriers: int) -> DataFrame:
    """Nest routes by courier, restaurant and stop, with totals per courier and per restaurant.

    A courier's plan is unbounded in size, so it is split into documents: ``page`` paginates the
    restaurants, and ``part`` paginates the stops of high-volume restaurants. Each total appears only
    in the first document for its courier or restaurant.
    """

    def totals_only_if(condition: str) -> dict[str, Column]:
        return {
            name: F.when(F.expr(condition), F.col(name))
            for name in ("km", "stop_count")
        }

    restaurant_totals = routes.groupBy("courier", "restaurant_rank").agg(
        F.sum("km").alias("km"), F.count("*").alias("stop_count")
    )
    courier_totals = restaurant_totals.groupBy("courier").agg(
        *(F.sum(name).alias(name) for name in ("km", "stop_count"))
    )
    stop_struct = F.struct("stop_rank", "pedido_id", "zone_id", "km")
    restaurant_struct = F.struct(
        "restaurant_rank", "restaurante_id", "km", "stop_count", "stops"
    )
    pages = (
        routes.groupBy(
            "restaurant_rank",
            "restaurante_id",
            F.expr(f"(stop_rank - 1) div {STOPS_PER_PART} + 1 AS part"),
        )
        .agg(F.sort_array(F.collect_list(stop_struct)).alias("stops"))
        .join(restaurant_totals, "restaurant_rank")
        .withColumns(totals_only_if("part = 1"))
        .groupBy(
            "courier",
            F.expr(
                f"(restaurant_rank - 1) div {RESTAURANTS_PER_PAGE * couriers} + 1 AS page"
            ),
            "part",
        )
        .agg(F.sort_array(F.collect_list(restaurant_struct)).alias("restaurants"))
    )
    # Safe to broadcast: there are at most ten couriers.
    documents = pages.join(F.broadcast(courier_totals), "courier").withColumns(
        totals_only_if("page = 1 AND part = 1")
    )
    return documents.select(
        "courier", "km", "stop_count", "page", "part", "restaurants"
    )


def open_delivery_queue(spark: SparkSession, source: str | Source) -> DataFrame:
    """Return open home deliveries, ranked oldest first, with their origin and delivery zones."""
    tables = open_source(spark, source)
    zones = ZoneLookup(tables["zones"])
    deliveries = get_open_deliveries(tables, zones).select(
        *QUEUE_ORDER, "customer_name", "restaurant_name", "origin", "zone_id", "total"
    )
    queue = zones.with_name(
        with_row_number(deliveries, QUEUE_ORDER), "origin", "origin_zone"
    )
    return zones.with_name(queue, "zone_id", "delivery_zone").select(
        "position",
        "pedido_id",
        "customer_name",
        "restaurant_name",
        "origin_zone",
        "delivery_zone",
        "total",
    )


def delivery_routes(
    spark: SparkSession,
    source: str | Source,
    output: str | None = None,
    *,
    couriers: int = 2,
) -> DataFrame:
    """Assign restaurants with open deliveries to couriers round-robin and route each by nearest neighbour.

    Publishes the routes and exports them as JSON to ``delivery_plan``.
    """
    if not 1 <= couriers <= LARGEST_FLEET:
        raise ValueError(f"couriers must be from 1 to {LARGEST_FLEET}, not {couriers}")
    tables = open_source(spark, source)
    store = Store(spark, output)
    planned_routes = (
        RoutePlanner(tables, output)
        .routes(ranked=True)
        .withColumn("restaurant_rank", F.expr("int(restaurant_rank)"))
    )
    routes = store.publish(
        "delivery_routes",
        planned_routes.select(
            "pedido_id",
            assign_courier_round_robin(couriers),
            "restaurant_rank",
            "restaurante_id",
            "stop_rank",
            "zone_id",
            "km",
        ),
    )
    build_route_documents(routes, couriers).write.mode("overwrite").json(
        (store.root / "delivery_plan").path
    )
    return routes


def delivery_route_improvement(
    spark: SparkSession, source: str | Source, output: str | None = None
) -> DataFrame:
    """Improve each restaurant's nearest-neighbour route with 2-opt until no segment reversal shortens it."""
    routes = RoutePlanner(open_source(spark, source), output).routes(improve=True)
    return routes.select(
        "pedido_id", "restaurante_id", "zone_id", "stop_rank", "km", "greedy_km"
    )
