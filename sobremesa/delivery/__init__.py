"""Delivery zones, the road network and courier routing."""

from sobremesa.delivery.fleet import courier_workload, fleet_route_optimization
from sobremesa.delivery.roads import (
    zone_bounded_paths,
    zone_distance_matrix,
    zone_least_km_matrix,
    zone_shortest_routes,
)
from sobremesa.delivery.routes import (
    delivery_route_improvement,
    delivery_routes,
    open_delivery_queue,
)
from sobremesa.delivery.zones import delivery_zone_demand, restaurant_zones

__all__ = [
    "courier_workload",
    "delivery_route_improvement",
    "delivery_routes",
    "delivery_zone_demand",
    "fleet_route_optimization",
    "open_delivery_queue",
    "restaurant_zones",
    "zone_bounded_paths",
    "zone_distance_matrix",
    "zone_least_km_matrix",
    "zone_shortest_routes",
]
