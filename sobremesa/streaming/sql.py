"""DuckDB queries over the source tables that give each stream's expected output once all rows have arrived."""

from sobremesa.operators.sql import (
    IS_OPEN_DELIVERY,
    LATEST_CHANGES,
    order_lines_sql,
    money_sum,
    tokens,
)
from sobremesa.service.sql import ACTIVE_RESERVATIONS, requests_sql

_LIVING_ORDERS = f"(SELECT * FROM {LATEST_CHANGES} WHERE op <> 'delete')"

STREAM_FACT_ORDER_LINES = f"""
SELECT id AS pedido_id, line_no, menu_id, cantidad, cantidad * precio AS line_amount, restaurante_id, total,
    lower(estado) AS estado, (row_number() OVER (PARTITION BY id ORDER BY menu_id, line_no) = 1)::INT AS is_first_line,
    year, month
FROM {order_lines_sql(_LIVING_ORDERS)}
"""

STREAM_CATEGORY_REVENUE = f"""
SELECT fecha_creacion::DATE AS day, categoria, count(DISTINCT id) AS orders,
    coalesce(sum(cantidad), 0)::BIGINT AS units, {money_sum("amount")} AS revenue
FROM {order_lines_sql(_LIVING_ORDERS)}
WHERE lower(estado) <> 'cancelado'
GROUP BY ALL
"""

STREAM_HOURLY_ORDERS = f"""
SELECT restaurante_id, date_trunc('hour', fecha_creacion) AS hour_start, count(*) FILTER (NOT late) AS orders,
    count(*) FILTER (NOT late AND lower(tipo_entrega) = 'domicilio') AS deliveries,
    {money_sum("if(late, 0, total)")} AS revenue, count(*) FILTER (late) AS late_orders
FROM (SELECT DISTINCT *, arrived_at > fecha_creacion + INTERVAL 24 HOURS AS late FROM order_changes WHERE op = 'insert')
GROUP BY ALL
"""

STREAM_OPEN_DELIVERIES = f"""
SELECT id AS pedido_id, restaurante_id,
    row_number() OVER (PARTITION BY restaurante_id ORDER BY fecha_creacion, id)::INT AS position,
    lower(estado) AS estado, direccion_entrega, total, fecha_creacion AS placed_at, fecha_actualizacion AS changed_at
FROM {_LIVING_ORDERS}
WHERE {IS_OPEN_DELIVERY}
"""

STREAM_FULFILMENT_TIMES = """
WITH placements AS (
    SELECT pedido_id, restaurante_id, fecha_creacion AS placed_at FROM order_changes WHERE op = 'insert'
    QUALIFY row_number() OVER (PARTITION BY pedido_id ORDER BY fecha_actualizacion, change_id) = 1
),
deliveries AS (
    SELECT pedido_id, min(fecha_actualizacion) AS delivered_at FROM order_changes
    WHERE lower(estado) = 'entregado' AND op <> 'delete' GROUP BY pedido_id
)
SELECT *, floor((epoch_us(delivered_at) - epoch_us(placed_at)) / 1e6)::BIGINT AS seconds, seconds > 3600 AS is_slow
FROM placements LEFT JOIN deliveries USING (pedido_id)
"""

STREAM_BOOKING_PRESSURE = f"""
WITH booked AS (SELECT restaurante_id, fecha, count(*) AS n FROM {ACTIVE_RESERVATIONS} GROUP BY ALL),
demand AS (
    SELECT restaurante_id, fecha, list(received_at ORDER BY received_at) AS times
    FROM {requests_sql("create_reservation")} WHERE fecha IS NOT NULL GROUP BY ALL
)
SELECT restaurante_id, fecha, len(times) AS requests, greatest(total_mesas - coalesce(n, 0), 0) AS free_tables,
    greatest(requests - free_tables, 0) AS excess, times[free_tables + 1] AS overflow_at
FROM demand LEFT JOIN booked USING (restaurante_id, fecha) JOIN restaurants ON id = restaurante_id
"""

STREAM_TRENDING_SEARCHES = f"""
WITH searches AS (
    SELECT array_to_string({tokens("q")}, ' ') AS phrase,
        time_bucket(INTERVAL 6 HOURS, received_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM (SELECT DISTINCT * FROM search_requests)
)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, phrase)::INT AS rank, phrase,
    count(*) AS searches
FROM searches
WHERE phrase <> ''
GROUP BY window_start, phrase
QUALIFY rank <= 10
"""
