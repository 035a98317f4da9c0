"""DuckDB reference queries over the source tables for the deterministic zone and routing jobs."""

from sobremesa.operators.sql import (
    IS_OPEN_DELIVERY,
    LINKED_ORDERS,
    YEAR_MONTH,
    money_sum,
)


def _zone_lookup_sql(address_col: str) -> str:
    return f"(SELECT min(z.id) FROM zones z WHERE contains(lower({address_col}), lower(z.nombre)))"


ROADS = """(
    SELECT src, dst, min(km)::BIGINT AS km
    FROM (
        SELECT zona_a_id AS src, zona_b_id AS dst, km FROM zone_links
        UNION ALL SELECT zona_b_id, zona_a_id, km FROM zone_links
    )
    WHERE km > 0 AND src <> dst AND src IN (SELECT id FROM zones) AND dst IN (SELECT id FROM zones)
    GROUP BY ALL)"""

RESTAURANTS_WITH_ZONE = f"""(
    SELECT *, coalesce({_zone_lookup_sql("direccion")}, (SELECT max(id) FROM zones)) AS zone_id FROM restaurants)"""


def _shortest_paths_sql(cost: str) -> str:
    """Build SQL for the shortest path between each connected pair. ``cost`` is a sort key template over hops and km."""
    return f"""(
    WITH RECURSIVE paths (origin, destination, hops, km, ids, route) USING KEY (origin, destination) AS (
        SELECT id, id, 0, 0::BIGINT, [id], [nombre] FROM zones
        UNION ALL (
            SELECT offer.* FROM (
                SELECT origin, dst AS destination, hops + 1 AS hops, p.km + r.km AS km, list_append(ids, dst) AS ids,
                    list_append(route, nombre) AS route
                FROM paths p JOIN {ROADS} r ON src = p.destination JOIN zones ON id = dst
            ) offer LEFT JOIN recurring.paths best USING (origin, destination)
            WHERE best.km IS NULL OR {cost.format("offer")} || offer.ids < {cost.format("best")} || best.ids
            QUALIFY row_number() OVER (
                PARTITION BY offer.origin, offer.destination ORDER BY {cost.format("offer")}, offer.ids) = 1
        )
    )
    SELECT * FROM paths WHERE origin <> destination)"""


_MIN_HOP_PATHS = _shortest_paths_sql("[{0}.hops, {0}.km]")
_MIN_KM_PATHS = _shortest_paths_sql("[{0}.km, {0}.hops]")
_QUEUE = f"""(
    SELECT row_number() OVER (ORDER BY o.fecha_creacion, o.id) AS position, o.id AS pedido_id, usuario_id,
        restaurante_id, r.nombre AS restaurant_name, r.zone_id AS origin, {_zone_lookup_sql("direccion_entrega")} AS target,
        total
    FROM {LINKED_ORDERS} o JOIN {RESTAURANTS_WITH_ZONE} r ON r.id = restaurante_id
    WHERE {IS_OPEN_DELIVERY})"""

RESTAURANT_ZONES = f"""
SELECT r.id AS restaurante_id, zone_id, zones.nombre AS zone_name,
    (SELECT count(*) FROM zones z WHERE contains(lower(direccion), lower(z.nombre)))::INT AS matches
FROM {RESTAURANTS_WITH_ZONE} r LEFT JOIN zones ON zones.id = zone_id
"""

DELIVERY_ZONE_DEMAND = f"""
WITH deliveries AS (
    SELECT *, {_zone_lookup_sql("direccion_entrega")} AS zone_id, lower(estado) <> 'cancelado' AS kept
    FROM food_orders WHERE lower(tipo_entrega) = 'domicilio'
)
SELECT zone_id, {YEAR_MONTH}, nombre AS zone_name, count(*) AS orders, count(*) FILTER (NOT kept) AS cancelled,
    count(DISTINCT usuario_id) FILTER (kept) AS customers, {money_sum("if(kept, total, 0)")} AS revenue
FROM deliveries LEFT JOIN zones ON zones.id = zone_id
GROUP BY ALL
"""

OPEN_DELIVERY_QUEUE = f"""
SELECT position, pedido_id, u.nombre AS customer_name, restaurant_name, a.nombre AS origin_zone,
    b.nombre AS delivery_zone, total
FROM {_QUEUE} JOIN users u ON u.id = usuario_id LEFT JOIN zones a ON a.id = origin LEFT JOIN zones b ON b.id = target
"""

ZONE_DISTANCE_MATRIX = f"""
SELECT a.id AS zone_a, b.id AS zone_b, hops, coalesce(km, 999) AS km
FROM zones a JOIN zones b ON a.id < b.id LEFT JOIN {_MIN_HOP_PATHS} ON origin = a.id AND destination = b.id
"""

ZONE_SHORTEST_ROUTES = f"""
SELECT origin AS origin_id, destination AS destination_id, route, hops, km FROM {_MIN_HOP_PATHS}
"""

ZONE_LEAST_KM_MATRIX = f"""
SELECT origin AS zone_a, destination AS zone_b, short.km, short.hops, direct.km - short.km AS km_saved
FROM {_MIN_KM_PATHS} short JOIN {_MIN_HOP_PATHS} direct USING (origin, destination)
WHERE origin < destination
"""

ZONE_BOUNDED_PATHS = f"""
WITH RECURSIVE trips AS (
    SELECT id AS origin_id, id AS destination_id, [id] AS ids, [nombre] AS route, []::BIGINT[][] AS legs,
        0::BIGINT AS km
    FROM zones
    UNION ALL
    SELECT origin_id, dst, list_append(ids, dst), list_append(route, nombre), list_append(legs, [src, dst]), t.km + r.km
    FROM trips t JOIN {ROADS} r ON src = destination_id JOIN zones ON id = dst
    WHERE len(legs) < 4 AND NOT list_contains(legs, [src, dst])
)
SELECT origin_id, row_number() OVER (PARTITION BY origin_id ORDER BY km, len(ids), ids)::INT AS rank,
    destination_id, route, km
FROM trips
WHERE origin_id <> destination_id
QUALIFY rank <= 20
"""

DELIVERY_ROUTES = f"""
WITH RECURSIVE stops AS MATERIALIZED (SELECT *, coalesce(target, origin) AS zone_id FROM {_QUEUE}),
distances AS MATERIALIZED (SELECT origin, destination, km FROM {_MIN_HOP_PATHS}),
walk AS (
    SELECT NULL::BIGINT AS pedido_id, row_number() OVER (ORDER BY min(position))::INT AS restaurant_rank,
        restaurante_id, 0 AS stop_rank, origin AS zone_id, 0::BIGINT AS km, []::BIGINT[] AS served
    FROM stops GROUP BY restaurante_id, origin
    UNION ALL
    SELECT s.pedido_id, restaurant_rank, s.restaurante_id, stop_rank + 1, s.zone_id,
        if(s.zone_id IS NOT DISTINCT FROM w.zone_id, 0, coalesce(d.km, 999)) AS leg, list_append(served, s.pedido_id)
    FROM walk w JOIN stops s USING (restaurante_id)
        LEFT JOIN distances d ON d.origin = w.zone_id AND d.destination = s.zone_id
    WHERE NOT list_contains(served, s.pedido_id)
    QUALIFY row_number() OVER (PARTITION BY s.restaurante_id ORDER BY leg, position) = 1
)
SELECT pedido_id, (restaurant_rank - 1) % 2 + 1 AS courier, restaurant_rank, restaurante_id, stop_rank, zone_id, km
FROM walk
WHERE stop_rank > 0
"""

COURIER_WORKLOAD = f"""
WITH routes AS MATERIALIZED ({DELIVERY_ROUTES}),
couriers AS (SELECT size::INT AS fleet_size, unnest(range(1, size + 1))::INT AS courier FROM range(1, 11) t (size))
SELECT fleet_size, c.courier, count(DISTINCT restaurante_id) AS restaurants, count(pedido_id) AS stops,
    coalesce(sum(km), 0)::BIGINT AS km
FROM couriers c LEFT JOIN routes ON (restaurant_rank - 1) % fleet_size + 1 = c.courier
WHERE EXISTS (FROM routes)
GROUP BY ALL
"""
