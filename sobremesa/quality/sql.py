"""DuckDB queries over the source tables that reproduce the results of the audits and validation dry runs."""

from sobremesa.analyses.sql import CONSUMPTION_TRENDS, MONTHLY_GROWTH, PEAK_HOURS
from sobremesa.graph.sql import GRAPH_CENSUS
from sobremesa.operators.sql import (
    ORDER_LINES,
    LINKED_ORDERS,
    SOLD_DISHES,
    to_decimal,
    order_items_sql,
    valid_time,
)
from sobremesa.service.sql import ACTIVE_RESERVATIONS
from sobremesa.sources.schemas import OPERATIONAL_TABLES
from sobremesa.warehouse.sql import (
    ACTIVITY_BY_LOCATION,
    COMPLETED_VS_CANCELLED,
    DIM_TIME_LOAD,
)

_ITEMS = order_items_sql("food_orders")
_STATUS_EXPR = "if(observed >= minimum, 'OK', 'FAIL') AS status"

_VIOLATION_PREDICATES = {
    "users.nombre": "length(nombre) NOT BETWEEN 1 AND 255",
    "users.email": "length(email) > 255",
    "restaurants.nombre": "length(nombre) NOT BETWEEN 1 AND 255",
    "restaurants.descripcion": "length(descripcion) > 1000",
    "restaurants.direccion": "length(direccion) NOT BETWEEN 1 AND 500",
    "restaurants.telefono": "length(telefono) NOT BETWEEN 8 AND 20",
    "restaurants.email": "length(email) > 255",
    "restaurants.total_mesas": "total_mesas <= 0",
    "restaurants.hora_cierre": f"coalesce({valid_time('hora_cierre')} <= {valid_time('hora_apertura')}, true)",
    "menus.nombre": "length(nombre) NOT BETWEEN 1 AND 255",
    "menus.descripcion": "length(descripcion) > 500",
    "menus.categoria": "length(categoria) > 100",
    "menus.precio": "precio <= 0",
    "menus.tiempo_preparacion": "tiempo_preparacion <= 0",
    "reservations.cantidad_personas": "cantidad_personas NOT BETWEEN 1 AND 20",
    "reservations.numero_mesa": "numero_mesa <= 0",
    "reservations.notas": "length(notas) > 500",
    "food_orders.items": f"""id NOT IN (
        SELECT id FROM {_ITEMS} GROUP BY id
        HAVING bool_and(json_type(items) = 'ARRAY' AND menu_id IS NOT NULL AND coalesce(cantidad, 0) > 0))""",
    "food_orders.notas": "length(notas) > 500",
    "food_orders.direccion_entrega": """length(direccion_entrega) > 500
        OR (lower(tipo_entrega) = 'domicilio' AND coalesce(direccion_entrega, '') = '')""",
}

FIELD_RULE_AUDIT = " UNION ALL ".join(
    "SELECT '{0}' AS table_name, id, '{1}' AS column_name FROM {0} WHERE ".format(
        *field.split(".")
    )
    + condition
    for field, condition in _VIOLATION_PREDICATES.items()
)

ORPHAN_ROWS_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{foreign_key}' AS link, count(r.{column}) AS reference_count, count(r.{column}) - count(t.id) AS broken,
        count(DISTINCT r.{column}) - count(DISTINCT t.id) AS missing_ids,
        count(DISTINCT r.id) FILTER (r.{column} IS NOT NULL AND t.id IS NULL) AS rows_affected
    FROM {child_table} r LEFT JOIN {parent_table} t ON t.id = r.{column}"""
    for foreign_key, child_table, column, parent_table in (
        ("restaurants.admin_id", "restaurants", "admin_id", "users"),
        ("menus.restaurante_id", "menus", "restaurante_id", "restaurants"),
        ("reservations.usuario_id", "reservations", "usuario_id", "users"),
        (
            "reservations.restaurante_id",
            "reservations",
            "restaurante_id",
            "restaurants",
        ),
        ("food_orders.usuario_id", "food_orders", "usuario_id", "users"),
        ("food_orders.restaurante_id", "food_orders", "restaurante_id", "restaurants"),
        ("food_orders.items", _ITEMS, "menu_id", "menus"),
    )
)

ORDER_TOTALS_AUDIT = f"""
WITH priced AS (
    SELECT id, round(sum(amount), 2)::DECIMAL(30, 2) AS net, round(net * 0.08, 2) AS tax FROM {ORDER_LINES} GROUP BY id
),
stored AS (SELECT id, round({to_decimal("COLUMNS(['subtotal', 'impuesto', 'total'])")}, 2) FROM food_orders)
SELECT id AS pedido_id, net::DOUBLE AS expected_subtotal, tax::DOUBLE AS expected_tax,
    (net + tax)::DOUBLE AS expected_total, CASE
        WHEN net IS NULL THEN 'unpriceable'
        WHEN total <> subtotal + impuesto THEN 'bad_sum'
        WHEN subtotal <> net THEN 'subtotal_differs'
        WHEN impuesto <> tax THEN 'tax_differs'
        ELSE 'ok' END AS verdict
FROM stored LEFT JOIN priced USING (id)
"""

RESERVATION_CONFLICTS = f"""
WITH checked AS (
    SELECT a.id AS reserva_id, restaurante_id, fecha,
        hora_cierre > hora_apertura AND (hora < hora_apertura OR hora > hora_cierre) AS outside_hours,
        numero_mesa < 1 OR numero_mesa > total_mesas AS no_such_table,
        count(numero_mesa) OVER (PARTITION BY restaurante_id, fecha, numero_mesa ORDER BY a.fecha_creacion, a.id) > 1
            AS table_shared,
        row_number() OVER (PARTITION BY restaurante_id, fecha ORDER BY a.fecha_creacion, a.id) > total_mesas
            AS over_capacity
    FROM {ACTIVE_RESERVATIONS} a JOIN restaurants r ON r.id = restaurante_id
)
SELECT reserva_id, problem, restaurante_id, fecha
FROM checked UNPIVOT (applies FOR problem IN (outside_hours, no_such_table, table_shared, over_capacity))
WHERE applies
"""

GRAPH_VALIDATION = f"""
WITH minimums (check_name, minimum) AS (
    VALUES ('Usuario', 5::BIGINT), ('Restaurante', 3), ('Producto', 5), ('Pedido', 10), ('Zona', 3), ('REALIZO', 1),
        ('EN', 1), ('CONTIENE', 1), ('PERTENECE_A', 1), ('UBICADO_EN', 1), ('DISTANCIA_A', 1),
        ('co_purchase_orders', 1), ('ordering_users', 1), ('home_deliveries', 1)
),
found AS (
    SELECT label, n FROM ({GRAPH_CENSUS})
    UNION ALL SELECT 'co_purchase_orders', count(*) FROM (SELECT id FROM {SOLD_DISHES} GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'ordering_users', count(DISTINCT usuario_id) FROM {LINKED_ORDERS}
    UNION ALL SELECT 'home_deliveries', count(*) FROM {LINKED_ORDERS} WHERE lower(tipo_entrega) = 'domicilio'
)
SELECT check_name, coalesce(n, 0) AS observed, minimum, {_STATUS_EXPR} FROM minimums LEFT JOIN found ON label = check_name
"""

ANALYSIS_VALIDATION = f"""
WITH trends AS ({CONSUMPTION_TRENDS}), peaks AS ({PEAK_HOURS}), growth AS ({MONTHLY_GROWTH})
SELECT *, {_STATUS_EXPR}
FROM (
    SELECT 'trends_rows' AS check_name, count(*) AS observed, 1::BIGINT AS minimum FROM trends
    UNION ALL SELECT 'trends_categories', count(DISTINCT categoria), 2 FROM trends
    UNION ALL SELECT 'peak_rows', count(*), 1 FROM peaks
    UNION ALL SELECT 'peak_distinct_hours', count(DISTINCT hour), 2 FROM peaks
    UNION ALL SELECT 'growth_rows', count(*), 1 FROM growth
    UNION ALL SELECT 'growth_values', count(orders_growth_pct), 1 FROM growth
)
"""

_LAYERS = {
    "source": {table: table for table in OPERATIONAL_TABLES},
    "star": {
        "dim_time": f"({DIM_TIME_LOAD})",
        "dim_user": "users",
        "dim_restaurant": "restaurants",
        "dim_product": "menus",
        "dim_location": "restaurants",
        "fact_reservations": "reservations",
        "fact_order_lines": ORDER_LINES,
    },
    "result": {
        "consumption_trends": f"({CONSUMPTION_TRENDS})",
        "peak_hours": f"({PEAK_HOURS})",
        "monthly_growth": f"({MONTHLY_GROWTH})",
        "revenue_by_month_category": f"({CONSUMPTION_TRENDS})",
        "activity_by_location": f"({ACTIVITY_BY_LOCATION})",
        "completed_vs_cancelled": f"({COMPLETED_VS_CANCELLED})",
    },
}

WAREHOUSE_VALIDATION = " UNION ALL ".join(
    f"""
    SELECT '{layer}' AS layer, '{table}' AS table_name, count(*) AS row_count, if(count(*) > 0, 'OK', 'FAIL') AS status
    FROM {relation}"""
    for layer, tables in _LAYERS.items()
    for table, relation in tables.items()
)

VALIDATION_SUMMARY = f"""
SELECT coalesce(name, 'all') AS suite, count(*) AS checks, count(*) FILTER (status = 'OK') AS ok,
    count(*) FILTER (status = 'FAIL') AS failed, bool_and(status = 'OK') AS passed
FROM (
    SELECT 'graph_validation' AS name, status FROM ({GRAPH_VALIDATION})
    UNION ALL SELECT 'analysis_validation', status FROM ({ANALYSIS_VALIDATION})
    UNION ALL SELECT 'warehouse_validation', status FROM ({WAREHOUSE_VALIDATION})
)
GROUP BY ROLLUP (name)
"""
