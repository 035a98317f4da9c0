"""DuckDB reference queries that compute the warehouse jobs' results from the source tables."""

from sobremesa.analyses.sql import CONSUMPTION_TRENDS, activity_by_slot_sql
from sobremesa.operators.sql import (
    ORDER_LINES,
    SALES,
    SOLD_LINES,
    VISIT_TIMESTAMP,
    to_decimal,
    money_sum,
    rounded_quotient,
    valid_time,
)
from sobremesa.sources.schemas import OPERATIONAL_TABLES

_LOADED_ORDERS = f"""(
    SELECT id, usuario_id, restaurante_id, lower(estado) AS estado, total, fecha_creacion, year, month,
        monthname(fecha_creacion) AS month_name, sum(cantidad) AS units, sum(amount) AS amount
    FROM {ORDER_LINES} GROUP BY ALL)"""
_MEAN_TOTAL = rounded_quotient(f"sum({to_decimal('total')})", "count(total)")

SOURCE_EXTRACT = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id,
        max(fecha_actualizacion) AS last_update,
        coalesce(sum(len([1 FOR cell IN json_type(to_json(t), '$.*') IF cell = 'NULL'])), 0)::BIGINT AS null_cells
    FROM {table} t""" for table in OPERATIONAL_TABLES)

DIM_TIME_LOAD = f"""
SELECT DISTINCT strftime(t, '%Y%m%d%H')::INT AS time_id, strftime(t, '%Y-%m-%d') AS date_text, year(t)::INT AS year,
    quarter(t)::INT AS quarter, month(t)::INT AS month, monthname(t) AS month_name, weekofyear(t)::INT AS iso_week,
    day(t)::INT AS day, isodow(t)::INT AS iso_weekday, dayname(t) AS weekday_name, hour(t)::INT AS hour,
    (isodow(t) >= 6)::INT AS is_weekend, (isodow(t) < 6)::INT AS is_workday
FROM (SELECT fecha_creacion AS t FROM food_orders UNION ALL SELECT {VISIT_TIMESTAMP} FROM reservations)
"""

DIM_USER_LOAD = """
SELECT id AS usuario_id, nombre, email, lower(rol) AS rol, activo::INT AS is_active,
    strftime(fecha_creacion, '%Y-%m-%d') AS registered_on
FROM users
"""

DIM_RESTAURANT_LOAD = f"""
SELECT r.id AS restaurante_id, r.nombre, descripcion, direccion, telefono,
    left({valid_time("hora_apertura")}, 5) AS opens, left({valid_time("hora_cierre")}, 5) AS closes,
    total_mesas, admin_id, u.nombre AS admin_name
FROM restaurants r LEFT JOIN users u ON u.id = admin_id
"""

DIM_PRODUCT_LOAD = """
SELECT m.id AS menu_id, m.nombre, m.descripcion, categoria, precio, tiempo_preparacion,
    disponible::INT AS is_available, restaurante_id, r.nombre AS restaurant_name
FROM menus m LEFT JOIN restaurants r ON r.id = restaurante_id
"""

DIM_LOCATION_LOAD = """
SELECT id AS location_id, id AS restaurante_id, nombre AS restaurant_name, direccion,
    NULL::DOUBLE AS latitude, NULL::DOUBLE AS longitude
FROM restaurants
"""

FACT_RESERVATIONS_LOAD = f"""
SELECT id AS reserva_id, strftime(t, '%Y%m%d%H')::INT AS time_id, usuario_id, restaurante_id,
    restaurante_id AS location_id, strftime(t, '%H:%M') AS time_of_day, hour(t)::INT AS hour, cantidad_personas,
    numero_mesa, estado, (lower(estado) = 'cancelada')::INT AS is_cancelled, year(t)::INT AS year,
    month(t)::INT AS month
FROM (SELECT *, {VISIT_TIMESTAMP} AS t FROM reservations)
"""

FACT_ORDER_LINES_LOAD = f"""
SELECT id AS pedido_id, line_no, strftime(fecha_creacion, '%Y%m%d%H')::INT AS time_id, usuario_id, restaurante_id,
    menu_id, restaurante_id AS location_id, lower(tipo_entrega) AS tipo_entrega, cantidad, precio,
    cantidad * precio AS line_amount, subtotal, impuesto, total, lower(estado) AS estado,
    (lower(estado) = 'cancelado')::INT AS is_cancelled, (lower(estado) = 'entregado')::INT AS is_delivered,
    (row_number() OVER (PARTITION BY id ORDER BY menu_id, line_no) = 1)::INT AS is_first_line, year, month
FROM {ORDER_LINES}
"""

WAREHOUSE_LOAD = f"""
SELECT 'dim_time' AS table_name, NULL::INT AS year, NULL::INT AS month, count(*) AS row_count FROM ({DIM_TIME_LOAD})
UNION ALL SELECT 'dim_user', NULL, NULL, count(*) FROM users
UNION ALL SELECT 'dim_restaurant', NULL, NULL, count(*) FROM restaurants
UNION ALL SELECT 'dim_product', NULL, NULL, count(*) FROM menus
UNION ALL SELECT 'dim_location', NULL, NULL, count(*) FROM restaurants
UNION ALL SELECT 'fact_reservations', year(fecha)::INT, month(fecha)::INT, count(*) FROM reservations GROUP BY ALL
UNION ALL SELECT 'fact_order_lines', year, month, count(*) FROM {ORDER_LINES} GROUP BY ALL
"""

REVENUE_BY_MONTH_CATEGORY = f"""
SELECT year, month, monthname(make_date(2000, month, 1)) AS month_name, categoria, orders, units, revenue, avg_price
FROM ({CONSUMPTION_TRENDS})
"""

ACTIVITY_BY_LOCATION = f"""
SELECT r.id AS location_id, nombre AS restaurant_name, direccion, NULL::DOUBLE AS latitude, NULL::DOUBLE AS longitude,
    count(DISTINCT usuario_id) AS customers, count(*) AS orders, {_MEAN_TOTAL} AS avg_ticket,
    round(sum(amount), 2)::DOUBLE AS revenue
FROM {_LOADED_ORDERS} o JOIN restaurants r ON r.id = restaurante_id
WHERE estado <> 'cancelado'
GROUP BY ALL
"""

COMPLETED_VS_CANCELLED = f"""
SELECT *, {rounded_quotient("100 * cancelled", "orders")} AS cancel_pct
FROM (
    SELECT year, month, month_name, nombre AS restaurant_name, count(*) AS orders,
        count(*) FILTER (estado = 'entregado') AS completed, count(*) FILTER (estado = 'cancelado') AS cancelled
    FROM {_LOADED_ORDERS} o JOIN restaurants r ON r.id = restaurante_id GROUP BY ALL
)
"""

WAREHOUSE_PEAK_HOURS = f"""
SELECT * EXCLUDE (weekday) FROM ({activity_by_slot_sql(f"(FROM {SALES} WHERE id IN (SELECT id FROM {ORDER_LINES}))")})
"""

CUSTOMER_FREQUENCY = f"""
WITH booked AS (SELECT usuario_id, count(*) AS n FROM reservations GROUP BY ALL)
SELECT u.id AS usuario_id, nombre, email, count(total) AS orders, coalesce(max(n), 0) AS reservations,
    count(total) + coalesce(max(n), 0) AS interactions, {money_sum("total")} AS spend, {_MEAN_TOTAL} AS avg_spend,
    strftime(min(o.fecha_creacion), '%Y-%m-%d') AS first_order,
    strftime(max(o.fecha_creacion), '%Y-%m-%d') AS last_order
FROM users u LEFT JOIN {_LOADED_ORDERS} o ON o.usuario_id = u.id LEFT JOIN booked b ON b.usuario_id = u.id
WHERE lower(rol) = 'cliente'
GROUP BY u.id, nombre, email
"""

TRENDS_BY_RESTAURANT = f"""
SELECT year, month, monthname(l.fecha_creacion) AS month_name, l.categoria, r.nombre AS restaurant_name,
    sum(cantidad)::BIGINT AS units, round(sum(amount), 2)::DOUBLE AS revenue, count(DISTINCT l.id) AS orders,
    count(DISTINCT usuario_id) AS customers
FROM {SOLD_LINES} l JOIN menus m ON m.id = menu_id LEFT JOIN restaurants r ON r.id = m.restaurante_id
GROUP BY ALL
"""

MONTHLY_TOTALS = f"""
SELECT year, month, month_name, {money_sum("total")} AS revenue, count(*) AS orders,
    count(DISTINCT usuario_id) AS customers, sum(units)::BIGINT AS units
FROM {_LOADED_ORDERS}
WHERE estado <> 'cancelado'
GROUP BY ALL
"""


def _column_profile_sql(table: str, query: str, schema: str) -> str:
    profile_structs = ", ".join(
        f"""{{table_name: '{table}', column_name: '{name}', position: {position}, stored_type: '{data_type}',
        row_count: count(*), null_count: count(*) - count({name})}}"""
        for position, (name, data_type) in enumerate(
            map(str.split, schema.split(",")), start=1
        )
    )
    return f"SELECT unnest([{profile_structs}], recursive := true) FROM ({query})"


DASHBOARD_TABLES_PUBLISH = " UNION ALL ".join(
    [
        _column_profile_sql(
            "revenue_by_month_category",
            REVENUE_BY_MONTH_CATEGORY,
            """year bigint, month bigint, month_name string, categoria string, orders bigint, units bigint,
            revenue double, avg_price double""",
        ),
        _column_profile_sql(
            "activity_by_location",
            ACTIVITY_BY_LOCATION,
            """location_id bigint, restaurant_name string, direccion string, latitude double, longitude double,
            customers bigint, orders bigint, avg_ticket double, revenue double""",
        ),
        _column_profile_sql(
            "completed_vs_cancelled",
            COMPLETED_VS_CANCELLED,
            """year bigint, month bigint, month_name string, restaurant_name string, orders bigint,
            completed bigint, cancelled bigint, cancel_pct double""",
        ),
    ]
)
