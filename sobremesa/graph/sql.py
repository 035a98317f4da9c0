"""DuckDB reference queries that compute each graph job's expected output from the source tables."""

from sobremesa.delivery.sql import RESTAURANTS_WITH_ZONE, ROADS
from sobremesa.operators.sql import (
    ORDER_LINES,
    LINKED_ORDERS,
    SALES,
    SOLD_DISHES,
    to_decimal,
    money_sum,
)

_REFERRAL_EDGES = """(
    SELECT DISTINCT referrer_id AS src, referred_id AS dst FROM referrals
    WHERE referrer_id IN (SELECT id FROM users) AND referred_id IN (SELECT id FROM users))"""

DISH_PAIRS = f"""(
    WITH dishes AS {SOLD_DISHES}
    SELECT a.menu_id AS low, b.menu_id AS high, count(*) AS together
    FROM dishes a JOIN dishes b ON a.id = b.id AND a.menu_id < b.menu_id
    GROUP BY ALL)"""

GRAPH_LOAD = f"""
SELECT 'CONTIENE' AS edge_type, id AS src, menu_id AS dst, sum(cantidad)::BIGINT AS weight FROM {ORDER_LINES} GROUP BY ALL
UNION ALL SELECT 'REALIZO', usuario_id, id, NULL FROM {LINKED_ORDERS}
UNION ALL SELECT 'EN', id, restaurante_id, NULL FROM {LINKED_ORDERS}
UNION ALL SELECT 'PERTENECE_A', id, restaurante_id, NULL FROM menus WHERE restaurante_id IN (SELECT id FROM restaurants)
UNION ALL SELECT 'UBICADO_EN', id, zone_id, NULL FROM {RESTAURANTS_WITH_ZONE} WHERE zone_id IS NOT NULL
UNION ALL SELECT 'DISTANCIA_A', src, dst, km FROM {ROADS}
UNION ALL SELECT 'RECOMENDO', src, dst, NULL FROM {_REFERRAL_EDGES}
"""

GRAPH_CENSUS = f"""
SELECT kind, label, count(*) AS n
FROM (
    SELECT 'edge' AS kind, edge_type AS label FROM ({GRAPH_LOAD})
    UNION ALL SELECT 'node', 'Usuario' FROM users
    UNION ALL SELECT 'node', 'Restaurante' FROM restaurants
    UNION ALL SELECT 'node', 'Producto' FROM menus
    UNION ALL SELECT 'node', 'Pedido' FROM food_orders
    UNION ALL SELECT 'node', 'Zona' FROM zones
)
GROUP BY ALL
"""

CO_PURCHASE_TOP = f"""
SELECT row_number() OVER (ORDER BY times DESC, name_1, name_2)::INT AS rank, *
FROM (
    SELECT a.nombre AS name_1, b.nombre AS name_2, sum(together)::BIGINT AS times
    FROM {DISH_PAIRS} JOIN menus a ON a.id = low JOIN menus b ON b.id = high GROUP BY ALL
)
QUALIFY rank <= 5
"""

CO_PURCHASE_NEIGHBORS = f"""
WITH dishes AS (SELECT *, count(*) OVER (PARTITION BY menu_id) AS orders FROM {SOLD_DISHES})
SELECT a.menu_id, row_number() OVER (PARTITION BY a.menu_id ORDER BY count(*) DESC, b.menu_id)::INT AS rank,
    b.menu_id AS partner_id, count(*) AS together, count(*) / a.orders AS share
FROM dishes a JOIN dishes b ON a.id = b.id AND a.menu_id <> b.menu_id
GROUP BY a.menu_id, a.orders, b.menu_id
QUALIFY rank <= 5
"""

BASKET_RULES = f"""
WITH dishes AS (
    SELECT *, count(DISTINCT id) OVER (PARTITION BY restaurante_id) AS n,
        count(*) OVER (PARTITION BY restaurante_id, menu_id) AS dish_orders
    FROM {SOLD_DISHES}
),
givens AS (
    SELECT *, count(*) OVER (PARTITION BY restaurante_id, given_1, given_2) AS given_orders
    FROM (
        SELECT a.restaurante_id, a.id, a.menu_id AS given_1, nullif(b.menu_id, a.menu_id) AS given_2
        FROM dishes a JOIN dishes b ON a.id = b.id AND a.menu_id <= b.menu_id
    )
)
SELECT g.restaurante_id, given_1, given_2, menu_id AS then_id, count(*) AS support,
    count(*) / given_orders AS confidence, count(*) / given_orders / (dish_orders / n) AS lift
FROM givens g JOIN dishes d ON d.id = g.id AND menu_id <> given_1 AND menu_id IS DISTINCT FROM given_2
GROUP BY g.restaurante_id, given_1, given_2, menu_id, given_orders, dish_orders, n
HAVING count(*) >= 3 AND count(*) * 100 >= n AND count(*) * 10 >= given_orders * 3
"""

USER_ACTIVITY_RANKING = f"""
SELECT usuario_id, nombre, email, count(*) AS orders, round(sum({to_decimal("total")}))::BIGINT AS spend,
    rank() OVER (ORDER BY count(*) DESC) AS rank
FROM {LINKED_ORDERS} o JOIN users u ON u.id = usuario_id
GROUP BY usuario_id, nombre, email
"""

BEST_SELLERS_BY_RESTAURANT = f"""
SELECT *, rank() OVER (PARTITION BY restaurant_name ORDER BY times_ordered DESC)::INT AS rank
FROM (
    SELECT r.nombre AS restaurant_name, m.nombre AS dish_name, coalesce(nullif(categoria, ''), 'general') AS categoria,
        count(*) AS times_ordered
    FROM {SOLD_DISHES} d JOIN menus m ON m.id = menu_id JOIN restaurants r ON r.id = d.restaurante_id
    WHERE usuario_id IN (SELECT id FROM users)
    GROUP BY 1, 2, 3
)
"""

RESTAURANT_REVENUE = f"""
SELECT r.nombre AS restaurant_name, z.nombre AS zone_name, count(*) AS orders,
    round(sum({to_decimal("total")}))::BIGINT AS revenue
FROM {LINKED_ORDERS} o JOIN {RESTAURANTS_WITH_ZONE} r ON r.id = restaurante_id LEFT JOIN zones z ON z.id = zone_id
WHERE lower(estado) = 'entregado'
GROUP BY ALL
"""

TOP_REFERRERS = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, a.id)::INT AS rank, a.id AS usuario_id, a.nombre, a.email,
    count(*) AS referred, list(b.nombre ORDER BY b.nombre)[:5] AS sample_names
FROM {_REFERRAL_EDGES} JOIN users a ON a.id = src JOIN users b ON b.id = dst
GROUP BY a.id, a.nombre, a.email
QUALIFY rank <= 10
"""

REFERRAL_REACH = f"""
WITH RECURSIVE edges AS {_REFERRAL_EDGES},
reached AS (FROM edges UNION SELECT r.src, e.dst FROM reached r JOIN edges e ON e.src = r.dst)
SELECT row_number() OVER (ORDER BY count(*) DESC, id)::INT AS rank, id AS usuario_id, nombre, count(*) AS reach
FROM reached JOIN users ON id = src
GROUP BY id, nombre
QUALIFY rank <= 10
"""

REFERRAL_TREES = f"""
WITH RECURSIVE edges AS {_REFERRAL_EDGES},
members (node, root_id, depth) USING KEY (node) AS (
    SELECT DISTINCT src, src, 0 FROM edges WHERE src NOT IN (SELECT dst FROM edges)
    UNION ALL
    SELECT dst, min(root_id), min(depth) + 1 FROM members JOIN edges ON src = node
    WHERE dst NOT IN (SELECT node FROM recurring.members)
    GROUP BY dst
)
SELECT root_id, count(DISTINCT node) - 1 AS members, max(depth) AS max_depth, count(total) AS orders,
    {money_sum("total")} AS revenue
FROM members LEFT JOIN {SALES} ON usuario_id = if(depth > 0, node, NULL)
GROUP BY root_id
"""
