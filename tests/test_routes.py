"""Test the routing heuristics against invariants, since no reference SQL query defines their results."""

from __future__ import annotations

from collections import Counter
from itertools import combinations, groupby, pairwise
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sobremesa import delivery
from sobremesa.delivery import roads, sql
from sobremesa.delivery import routes as routes_module
from sobremesa.delivery.roads import find_connected_pairs, road_network
from sobremesa.delivery.tours import ZoneDistances
from sobremesa.sources import open_source
from tests.outages import inject_failure
from tests.tables import assert_tables_equal, run_query, rows


class ReferenceRouter:
    """Distances, restaurant zones and nearest-neighbour routes computed by the reference SQL queries."""

    def __init__(self, folder: str) -> None:
        self.folder = folder
        self._km = {
            (a, b): km
            for a, b, _, km in rows(run_query(folder, sql.ZONE_DISTANCE_MATRIX))
        }
        self.origins = dict(
            rows(run_query(folder, sql.RESTAURANT_ZONES), "restaurante_id", "zone_id")
        )
        self.greedy = run_query(folder, sql.DELIVERY_ROUTES)

    def legs(self, zones: list[int]) -> list[int]:
        return [
            0 if a == b else self._km[min(a, b), max(a, b)] for a, b in pairwise(zones)
        ]


@pytest.fixture(scope="module", params=["sample", "awkward"])
def city(request):
    return ReferenceRouter(request.getfixturevalue(request.param))


def group_by_first_column(table, *columns):
    """Group rows by the first column, mapping each key to one list of values per remaining column."""
    groups = groupby(rows(table, *columns), itemgetter(0))
    return {
        key: [list(column) for column in zip(*group, strict=True)][1:]
        for key, group in groups
    }


def test_improved_routes_are_two_opt_optimal(spark, city):
    columns = ("restaurante_id", "stop_rank", "pedido_id", "zone_id", "km")
    greedy = group_by_first_column(city.greedy, *columns)
    improved = group_by_first_column(
        delivery.delivery_route_improvement(spark, city.folder), *columns, "greedy_km"
    )
    assert improved.keys() == greedy.keys()
    for restaurant, (ranks, orders, zones, km, greedy_km) in improved.items():
        _, baseline_orders, baseline_zones, baseline_km = greedy[restaurant]
        origin, visits = city.origins[restaurant], [zone for zone, _ in groupby(zones)]
        assert ranks == list(range(1, len(orders) + 1))
        assert sorted(visits) == sorted(set(baseline_zones))
        assert orders == [
            order
            for visit in visits
            for order, zone in zip(baseline_orders, baseline_zones)
            if zone == visit
        ]
        assert km == city.legs([origin, *zones])
        assert set(greedy_km) == {sum(baseline_km)} and sum(km) <= sum(baseline_km)
        for start, end in combinations(range(len(visits) + 1), 2):
            assert sum(
                city.legs(
                    [origin, *visits[:start], *visits[start:end][::-1], *visits[end:]]
                )
            ) >= sum(km)


def test_fleet_plan_covers_all_stops_and_beats_round_robin(spark, city):
    plan = delivery.fleet_route_optimization(spark, city.folder, couriers=2).toArrow()
    stop_columns = ("pedido_id", "restaurante_id", "zone_id")
    assert rows(plan, *stop_columns) == rows(city.greedy, *stop_columns)

    def iter_workloads(table, *order_by):
        """Yield each courier's total km, including travel between restaurants, and number of stops."""
        for *_, restaurants, zones in group_by_first_column(
            table, "courier", *order_by, "restaurante_id", "zone_id"
        ).values():
            restaurant_stops = groupby(
                zip(restaurants, zones, strict=True), itemgetter(0)
            )
            path = [
                zone
                for r, stops in restaurant_stops
                for zone in (city.origins[r], *map(itemgetter(1), stops))
            ]
            yield sum(city.legs(path)), len(zones)

    optimized = list(iter_workloads(plan, "stop_rank"))
    round_robin = list(iter_workloads(city.greedy, "restaurant_rank", "stop_rank"))
    assert sum(km for km, _ in optimized) == sum(
        map(sum, rows(plan, "transfer_km", "km"))
    )
    assert sum(km for km, _ in optimized) < sum(km for km, _ in round_robin)
    assert all(
        ranks == list(range(1, len(ranks) + 1))
        for (ranks,) in group_by_first_column(plan, "courier", "stop_rank").values()
    )


@pytest.mark.parametrize("extract", ["sf0.01", "sf0.1"])
def test_courier_workloads_are_balanced_within_ten_percent(spark, sample, extract):
    plan_df = delivery.fleet_route_optimization(
        spark, str(Path(sample).with_name(extract))
    )
    workloads = [
        row[1]
        for row in plan_df.groupBy("courier")
        .agg(F.expr("sum(transfer_km + km + 2)"))
        .collect()
    ]
    assert len(workloads) == 10 and max(workloads) <= 1.1 * min(workloads)


def test_stored_distance_matrix_is_reused_until_roads_change(spark, source, output):
    base_tables = {
        "users": [{}],
        "zones": [{"nombre": "Norte"}, {"nombre": "Sur"}],
        "restaurants": [{"direccion": "Sur"}],
        "food_orders": [
            {
                "estado": "LISTO",
                "tipo_entrega": "DOMICILIO",
                "direccion_entrega": "Norte",
            }
        ],
    }
    delivery.zone_distance_matrix(spark, source(**base_tables), output)
    with inject_failure(roads, "road_network"):
        assert rows(
            delivery.delivery_routes(spark, source(**base_tables), output), "km"
        ) == [(999,)]
    connected_dir = source(
        **base_tables, zone_links=[{"zona_a_id": 1, "zona_b_id": 2, "km": 3}]
    )
    assert rows(delivery.delivery_routes(spark, connected_dir, output), "km") == [(3,)]


def test_tours_match_with_and_without_broadcast_distances(spark, awkward):
    tables = open_source(spark, awkward)
    planner = routes_module.RoutePlanner(tables)
    expected = rows(planner.tours(improve=True), "restaurante_id", "tour")
    planner.distances = ZoneDistances(
        find_connected_pairs(road_network(tables)), broadcast_limit=0
    )
    assert (
        expected
        and rows(planner.tours(improve=True), "restaurante_id", "tour") == expected
    )


def test_exported_plan_contains_all_stops_and_totals(
    spark, awkward, output, monkeypatch
):
    monkeypatch.setattr(routes_module, "STOPS_PER_PART", 4)
    monkeypatch.setattr(routes_module, "RESTAURANTS_PER_PAGE", 2)
    delivery.zone_distance_matrix(spark, awkward, output)
    routes = delivery.delivery_routes(spark, awkward, output).toArrow()
    assert_tables_equal(routes, run_query(awkward, sql.DELIVERY_ROUTES))
    km_by_courier = Counter()
    for courier, leg_km in rows(routes, "courier", "km"):
        km_by_courier[courier] += leg_km
    pages = spark.read.json(f"{output}/delivery_plan").collect()
    assert len(pages) > 2
    assert sorted(
        (page.courier, page.km) for page in pages if page.km is not None
    ) == sorted(km_by_courier.items())
    assert (
        sum(restaurant.km or 0 for page in pages for restaurant in page.restaurants)
        == km_by_courier.total()
    )
    stops = [
        (page.courier, r.restaurante_id, s.pedido_id)
        for page in pages
        for r in page.restaurants
        for s in r.stops
    ]
    assert sorted(stops) == rows(routes, "courier", "restaurante_id", "pedido_id")


@pytest.mark.parametrize(
    "job", [delivery.delivery_route_improvement, delivery.fleet_route_optimization]
)
def test_plan_is_empty_without_deliveries(spark, empty, job):
    assert job(spark, empty).collect() == []


def test_rejects_out_of_range_courier_count(spark, empty):
    with pytest.raises(ValueError, match="from 1 to 10"):
        delivery.delivery_routes(spark, empty, couriers=11)
