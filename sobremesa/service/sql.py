"""DuckDB queries over the source tables that reproduce the first-run output of the request jobs."""

from sobremesa.operators.sql import (
    LATEST_CHANGES,
    VISIT_TIMESTAMP,
    to_decimal,
    valid_time,
)
from sobremesa.sources.schemas import request_log_table


def requests_sql(kind: str) -> str:
    """Build a subquery that deduplicates requests of one kind and flattens the body into columns."""
    return f"(SELECT * EXCLUDE (body), body.* FROM (SELECT DISTINCT * FROM {request_log_table(kind)} WHERE kind = '{kind}'))"


def _caller_lacks_role(role: str) -> str:
    return f"NOT EXISTS (FROM users u WHERE u.id = q.usuario_id AND lower(u.rol) = '{role}')"


def _new_id_expr(table: str) -> str:
    row_number_expr = (
        "row_number() OVER (PARTITION BY verdict ORDER BY received_at, request_id)"
    )
    return _if_accepted(
        f"(SELECT coalesce(max(id), 0) FROM {table}) + {row_number_expr}"
    )


def _if_accepted(value: str) -> str:
    return f"if(verdict = 'accepted', {value}, NULL)"


def _apply_patches_sql(table: str, join_key: str, *fields: str) -> str:
    latest_value_template = (
        "(last(p.{0} ORDER BY received_at, request_id) FILTER ('{0}' IN sent))"
    )
    select_list = ", ".join(
        f"if(bool_or('{name}' IN sent), {latest_value_template.format(name)}, first(t.{name})) AS {name}"
        for name in fields
    )
    return f"""
SELECT t.id, {select_list}, count(request_id) AS patches,
    coalesce(max(received_at), first(t.fecha_actualizacion)) AS fecha_actualizacion
FROM {table} t LEFT JOIN accepted p ON p.{join_key} = t.id
GROUP BY t.id
"""


def _enforce_unique_emails_sql(table: str) -> str:
    return f"""(
    SELECT *, coalesce(refusal, if(
        email IN (SELECT email FROM {table})
            OR row_number() OVER (PARTITION BY refusal, email ORDER BY received_at, request_id) > 1,
        'email_taken', 'accepted')) AS verdict
    FROM checked)"""


def _validate_email_changes_sql(table: str, id_column: str) -> str:
    return f"""(
    WITH RECURSIVE claims AS MATERIALIZED (
        SELECT request_id, {id_column} AS id, email, row_number() OVER (ORDER BY received_at, request_id) AS turn
        FROM allowed WHERE 'email' IN sent
    ),
    replay AS (
        SELECT 0::BIGINT AS turn, list(struct_pack(id, email)) AS holders, NULL::BIGINT AS refused
        FROM {table} WHERE id IN (SELECT id FROM claims) OR email IN (SELECT email FROM claims)
        UNION ALL
        SELECT turn, [if(h.id = id AND NOT taken, struct_pack(id, email), h) FOR h IN holders],
            if(taken, request_id, NULL)
        FROM (
            SELECT c.*, holders, list_bool_and([h.id <> c.id FOR h IN holders IF h.email = c.email]) IS TRUE AS taken
            FROM replay r JOIN claims c ON c.turn = r.turn + 1
        )
    )
    SELECT * FROM allowed ANTI JOIN replay ON request_id = refused)"""


def _page_requests_sql(kind: str) -> str:
    return f"""(
    SELECT request_id, kind, usuario_id AS caller, restaurante_id AS restaurant, lower(u.rol) AS role,
        coalesce(page_skip, 0)::BIGINT AS skip, coalesce(page_limit, 10) AS size
    FROM {requests_sql(kind)} LEFT JOIN users u ON u.id = usuario_id)"""


def _paginate_sql(query: str) -> str:
    return f"""(
    SELECT *, place::INT AS position
    FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY id) - skip AS place FROM ({query}))
    WHERE skip >= 0 AND size <= 100 AND place BETWEEN 1 AND size)"""


def _history_pages_sql(kind: str, table: str, own_history_condition: str) -> str:
    return _paginate_sql(f"""
    SELECT q.*, t.* FROM {_page_requests_sql(kind)} q JOIN {table} t ON usuario_id = caller
    WHERE restaurant IS NULL AND role IS NOT NULL AND {own_history_condition}
    UNION ALL
    SELECT q.*, t.* FROM {_page_requests_sql(kind)} q JOIN {table} t ON restaurante_id = restaurant
        JOIN restaurants r ON r.id = restaurant
    WHERE role = 'admin' AND admin_id = caller""")


ACTIVE_RESERVATIONS = "(SELECT * FROM reservations WHERE lower(estado) = 'reservada')"

ORDER_INTAKE = f"""
WITH requests AS {requests_sql("create_order")},
priced AS (
    SELECT request_id, bool_or(item.menu_id IS NULL OR coalesce(item.cantidad, 0) < 1) AS bad_item,
        bool_or(m.id IS NULL) AS no_dish, bool_or(m.restaurante_id <> i.restaurante_id) AS foreign_dish,
        bool_or(NOT m.disponible) AS sold_out, round(sum(item.cantidad * {to_decimal("m.precio")}), 2) AS amount
    FROM (SELECT request_id, restaurante_id, unnest(items) AS item FROM requests) i
        LEFT JOIN menus m ON m.id = item.menu_id
    GROUP BY request_id
),
judged AS (
    SELECT request_id, received_at, amount, round(amount::DECIMAL(30, 2) * 0.08, 2) AS tax, CASE
        WHEN coalesce(bad_item, true) OR tipo_entrega NOT IN ('domicilio', 'recogida', 'en_restaurante')
            OR length(notas) > 500 OR length(direccion_entrega) > 500 THEN 'invalid'
        WHEN {_caller_lacks_role("cliente")} THEN 'not_customer'
        WHEN NOT EXISTS (FROM restaurants WHERE id = restaurante_id) THEN 'no_restaurant'
        WHEN no_dish THEN 'no_dish'
        WHEN foreign_dish THEN 'wrong_restaurant'
        WHEN sold_out THEN 'unavailable'
        WHEN tipo_entrega = 'domicilio' AND coalesce(direccion_entrega, '') = '' THEN 'no_address'
        ELSE 'accepted' END AS verdict
    FROM requests q LEFT JOIN priced USING (request_id)
)
SELECT request_id, verdict, {_new_id_expr("food_orders")} AS pedido_id, {_if_accepted("amount")}::DOUBLE AS subtotal,
    {_if_accepted("tax")}::DOUBLE AS impuesto, {_if_accepted("amount + tax")}::DOUBLE AS total
FROM judged
"""

ORDER_HISTORY_PAGES = f"""
SELECT request_id, position, id AS pedido_id, estado, total FROM {_history_pages_sql("list_orders", "food_orders", "true")}
"""

RESERVATION_HISTORY_PAGES = f"""
SELECT request_id, position, id AS reserva_id, fecha, hora, estado
FROM {_history_pages_sql("list_reservations", "reservations", "role = 'cliente'")}
"""

_DIRECTORIES = f"""
    SELECT q.*, id, nombre FROM {_page_requests_sql("list_restaurants")} q, restaurants
    UNION ALL SELECT q.*, id, nombre FROM {_page_requests_sql("list_users")} q, users WHERE role IS NOT NULL"""

DIRECTORY_PAGES = (
    f"SELECT request_id, kind, position, id, nombre FROM {_paginate_sql(_DIRECTORIES)}"
)

MENU_LOOKUPS = """
WITH lookups AS (
    SELECT kind, if(kind = 'get_menu', menu_id, nullif(restaurante_id, 0)) AS lookup_id,
        count(DISTINCT request_id) AS requests
    FROM service_calls WHERE kind IN ('get_menu', 'list_menus') GROUP BY ALL
)
SELECT kind, lookup_id, (count(id) OVER (PARTITION BY kind, lookup_id ORDER BY id))::INT AS position,
    if(id IS NOT NULL, 'found', if(kind = 'get_menu', 'not_found', 'empty')) AS status, requests, id AS menu_id,
    restaurante_id, nombre, descripcion, precio, disponible, tiempo_preparacion, categoria
FROM lookups LEFT JOIN menus ON if(kind = 'get_menu', id = lookup_id, lookup_id IS NULL OR restaurante_id = lookup_id)
"""

USER_LOOKUPS = f"""
SELECT request_id, q.email, if(id IS NULL, 'not_found', 'found') AS status, id AS usuario_id, u.nombre, u.rol, u.activo
FROM {requests_sql("find_user")} q LEFT JOIN users u USING (email)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY id) = 1
"""

ORDERS_UPSERT = f"""
WITH applied AS (
    SELECT c.* REPLACE (coalesce(o.fecha_creacion, c.fecha_creacion) AS fecha_creacion),
        if(o.id IS NULL, 'inserted', 'updated') AS outcome
    FROM {LATEST_CHANGES} c LEFT JOIN food_orders o ON o.id = c.id
    WHERE o.id IS NULL OR c.fecha_actualizacion > o.fecha_actualizacion
)
SELECT *, 'kept' AS outcome FROM food_orders WHERE id NOT IN (SELECT id FROM applied)
UNION ALL BY NAME SELECT * EXCLUDE (change_id, op, arrived_at) FROM applied WHERE op <> 'delete'
"""

TABLE_AVAILABILITY = f"""
SELECT restaurante_id, fecha, active, occupied_tables, active < total_mesas AS has_room,
    list_min([n FOR n IN range(1, total_mesas + 1) IF n NOT IN occupied_tables])::INT AS lowest_free_table
FROM (
    SELECT restaurante_id, fecha, total_mesas, count(*) AS active,
        list_sort(list_distinct(list(numero_mesa))) AS occupied_tables
    FROM {ACTIVE_RESERVATIONS} JOIN restaurants r ON r.id = restaurante_id GROUP BY ALL
)
"""

RESERVATION_INTAKE = f"""
WITH checked AS (
    SELECT request_id, received_at, restaurante_id, fecha, total_mesas, CASE
        WHEN fecha IS NULL OR {valid_time("hora")} IS NULL OR coalesce(cantidad_personas, 0) NOT BETWEEN 1 AND 20
            OR length(notas) > 500 THEN 'invalid'
        WHEN {VISIT_TIMESTAMP} <= received_at THEN 'past'
        WHEN {_caller_lacks_role("cliente")} THEN 'not_customer'
        WHEN r.id IS NULL THEN 'no_restaurant' END AS refusal
    FROM (SELECT * EXCLUDE (total_mesas) FROM {requests_sql("create_reservation")}) q
        LEFT JOIN restaurants r ON r.id = restaurante_id
),
queued AS (
    SELECT *, row_number() OVER (PARTITION BY refusal, restaurante_id, fecha ORDER BY received_at, request_id) AS turn
    FROM checked LEFT JOIN ({TABLE_AVAILABILITY}) USING (restaurante_id, fecha)
),
judged AS (
    SELECT *, coalesce(refusal, if(coalesce(active, 0) + turn > total_mesas, 'full', 'accepted')) AS verdict,
        [n FOR n IN range(1, total_mesas + 1) IF NOT list_contains(coalesce(occupied_tables, []), n)] AS free
    FROM queued
)
SELECT request_id, verdict, {_if_accepted("free[turn]")}::INT AS numero_mesa, {_new_id_expr("reservations")} AS reserva_id
FROM judged
"""

RESERVATION_CANCELLATIONS = f"""
SELECT request_id, reserva_id, verdict, if(verdict = 'cancelled', numero_mesa, NULL) AS freed_table
FROM (
    SELECT request_id, reserva_id, r.numero_mesa, CASE
        WHEN r.id IS NULL THEN 'not_found'
        WHEN u.id IS NULL THEN 'no_user'
        WHEN u.id <> r.usuario_id THEN 'not_owner'
        WHEN lower(r.estado) <> 'reservada'
            OR row_number() OVER (PARTITION BY r.id, u.id ORDER BY received_at, request_id) > 1 THEN 'not_active'
        ELSE 'cancelled' END AS verdict
    FROM {requests_sql("cancel_reservation")} q
        LEFT JOIN reservations r ON r.id = reserva_id LEFT JOIN users u ON u.id = q.usuario_id
)
"""

RESERVATION_PATCHES = f"""
WITH accepted AS (
    SELECT q.* FROM {requests_sql("update_reservation")} q
        JOIN reservations r ON r.id = reserva_id JOIN users u ON u.id = q.usuario_id
    WHERE list_has_any(sent, ['estado', 'numero_mesa', 'notas'])
        AND if('estado' IN sent, q.estado IN ('reservada', 'cancelada') AND u.id = r.usuario_id, true)
        AND if('numero_mesa' IN sent, q.numero_mesa IS NULL OR (q.numero_mesa >= 1 AND u.id = r.usuario_id), true)
        AND if('notas' IN sent, coalesce(length(q.notas), 0) <= 500, true)
)
{_apply_patches_sql("reservations", "reserva_id", "estado", "numero_mesa", "notas")}
"""

MENU_INTAKE = f"""
WITH judged AS (
    SELECT q.*, CASE
        WHEN coalesce(length(q.nombre), 0) NOT BETWEEN 1 AND 255 OR coalesce(precio, 0) <= 0
            OR length(q.descripcion) > 500 OR length(categoria) > 100 OR tiempo_preparacion < 1 THEN 'invalid'
        WHEN {_caller_lacks_role("admin")} THEN 'not_admin'
        WHEN r.id IS NULL THEN 'no_restaurant'
        WHEN admin_id <> usuario_id THEN 'not_owner'
        ELSE 'accepted' END AS verdict
    FROM {requests_sql("create_menu")} q LEFT JOIN restaurants r ON r.id = restaurante_id
)
SELECT request_id, verdict, {_new_id_expr("menus")} AS menu_id, {_if_accepted("nombre")} AS nombre,
    {_if_accepted("precio")} AS precio, {_if_accepted("coalesce(disponible, true)")} AS disponible
FROM judged
"""

MENU_PATCHES = f"""
WITH accepted AS (
    SELECT q.* FROM {requests_sql("update_menu")} q
        JOIN menus m ON m.id = menu_id JOIN restaurants r ON r.id = m.restaurante_id AND admin_id = usuario_id
        JOIN users u ON u.id = usuario_id AND lower(u.rol) = 'admin'
    WHERE list_has_any(sent, ['nombre', 'descripcion', 'precio', 'disponible', 'tiempo_preparacion', 'categoria'])
        AND if('nombre' IN sent, length(q.nombre) BETWEEN 1 AND 255, true)
        AND if('descripcion' IN sent, coalesce(length(q.descripcion), 0) <= 500, true)
        AND if('precio' IN sent, q.precio > 0, true)
        AND if('disponible' IN sent, q.disponible IS NOT NULL, true)
        AND if('tiempo_preparacion' IN sent, coalesce(q.tiempo_preparacion, 1) > 0, true)
        AND if('categoria' IN sent, coalesce(length(q.categoria), 0) <= 100, true)
)
{_apply_patches_sql("menus", "menu_id", "nombre", "descripcion", "precio", "disponible", "tiempo_preparacion", "categoria")}
"""

MENU_DELETIONS = f"""
SELECT request_id, menu_id, CASE
    WHEN m.id IS NULL THEN 'not_found'
    WHEN {_caller_lacks_role("admin")} THEN 'not_admin'
    WHEN r.id IS NULL THEN 'no_restaurant'
    WHEN admin_id <> usuario_id THEN 'not_owner'
    WHEN turn > 1 THEN 'not_found'
    ELSE 'accepted' END AS verdict
FROM (
    SELECT *, row_number() OVER (PARTITION BY menu_id, usuario_id ORDER BY received_at, request_id) AS turn
    FROM {requests_sql("delete_menu")}
) q LEFT JOIN menus m ON m.id = menu_id LEFT JOIN restaurants r ON r.id = m.restaurante_id
"""

USER_SIGNUPS = f"""
WITH checked AS (
    SELECT *, if(coalesce(length(email), 256) > 255 OR coalesce(length(nombre), 0) NOT BETWEEN 1 AND 255
        OR rol NOT IN ('cliente', 'admin'), 'invalid', NULL) AS refusal
    FROM {requests_sql("create_user")}
),
numbered AS (SELECT *, {_new_id_expr("users")} AS new_id FROM {_enforce_unique_emails_sql("users")}),
holders AS (SELECT email, min(id) AS stored_id FROM users GROUP BY email)
SELECT request_id, verdict,
    if(refusal IS NULL, coalesce(stored_id, max(new_id) OVER (PARTITION BY email)), NULL) AS usuario_id,
    {_if_accepted("if(rol = 'admin', 'ADMIN', 'CLIENTE')")} AS rol
FROM numbered LEFT JOIN holders USING (email)
"""

USER_PATCHES = f"""
WITH allowed AS (
    SELECT q.* REPLACE ([name FOR name IN sent IF name <> 'activo' OR lower(caller.rol) = 'admin'] AS sent)
    FROM {requests_sql("update_user")} q
        JOIN users target ON target.id = target_user_id JOIN users caller ON caller.id = usuario_id
    WHERE (lower(caller.email) = lower(target.email) OR lower(caller.rol) = 'admin')
        AND list_has_any(sent, ['email', 'nombre', 'activo'])
        AND if('activo' IN sent, q.activo = target.activo OR (q.activo NOTNULL AND lower(caller.rol) = 'admin'), true)
        AND if('email' IN sent, length(q.email) <= 255, true)
        AND if('nombre' IN sent, length(q.nombre) BETWEEN 1 AND 255, true)
),
accepted AS {_validate_email_changes_sql("users", "target_user_id")}
{_apply_patches_sql("users", "target_user_id", "email", "nombre", "activo")}
"""

USER_DEACTIVATIONS = f"""
WITH allowed AS (
    SELECT target.id, received_at FROM {requests_sql("deactivate_user")}
        JOIN users target ON target.id = target_user_id JOIN users caller ON caller.id = usuario_id
    WHERE lower(caller.email) = lower(target.email) OR lower(caller.rol) = 'admin'
)
SELECT id, u.activo AND count(received_at) = 0 AS activo, count(received_at) AS requests,
    if(u.activo, min(received_at), NULL) AS deactivated_at
FROM users u LEFT JOIN allowed USING (id)
GROUP BY id, u.activo
"""

RESTAURANT_REGISTRATIONS = f"""
WITH checked AS (
    SELECT *, CASE
        WHEN coalesce(length(nombre), 0) NOT BETWEEN 1 AND 255 OR coalesce(length(direccion), 0) NOT BETWEEN 1 AND 500
            OR coalesce(length(telefono), 0) NOT BETWEEN 8 AND 20 OR coalesce(length(email), 256) > 255
            OR length(descripcion) > 1000 OR total_mesas < 1
            OR coalesce({valid_time("hora_cierre")} <= {valid_time("hora_apertura")}, true) THEN 'invalid'
        WHEN {_caller_lacks_role("admin")} THEN 'not_admin' END AS refusal
    FROM {requests_sql("create_restaurant")} q
)
SELECT request_id, verdict, {_new_id_expr("restaurants")} AS restaurante_id, {_if_accepted("usuario_id")} AS admin_id,
    {_if_accepted("coalesce(total_mesas, 10)")} AS total_mesas
FROM {_enforce_unique_emails_sql("restaurants")}
"""

_RESTAURANT_RULES = {
    "nombre": "length(q.nombre) BETWEEN 1 AND 255",
    "direccion": "length(q.direccion) BETWEEN 1 AND 500",
    "telefono": "length(q.telefono) BETWEEN 8 AND 20",
    "email": "length(q.email) <= 255",
    "hora_apertura": f"{valid_time('q.hora_apertura')} IS NOT NULL",
    "hora_cierre": f"{valid_time('q.hora_cierre')} IS NOT NULL",
    "descripcion": "coalesce(length(q.descripcion), 0) <= 1000",
    "total_mesas": "q.total_mesas > 0",
}

RESTAURANT_PATCHES = f"""
WITH allowed AS (
    SELECT q.* FROM {requests_sql("update_restaurant")} q
        JOIN restaurants r ON r.id = restaurante_id AND admin_id = usuario_id
        JOIN users u ON u.id = usuario_id AND lower(u.rol) = 'admin'
    WHERE list_has_any(sent, {list(_RESTAURANT_RULES)})
        AND {" AND ".join(f"if('{name}' IN sent, {rule}, true)" for name, rule in _RESTAURANT_RULES.items())}
),
accepted AS {_validate_email_changes_sql("restaurants", "restaurante_id")}
{_apply_patches_sql("restaurants", "restaurante_id", *_RESTAURANT_RULES)}
"""

RESTAURANT_CASCADE_DELETE = """
WITH doomed AS (
    SELECT DISTINCT restaurante_id FROM api_requests
        JOIN restaurants r ON r.id = restaurante_id AND admin_id = usuario_id JOIN users u ON u.id = usuario_id
    WHERE kind = 'delete_restaurant' AND lower(rol) = 'admin'
)
SELECT 'restaurants' AS table_name, restaurante_id AS id, restaurante_id FROM doomed
UNION ALL SELECT 'menus', id, restaurante_id FROM menus JOIN doomed USING (restaurante_id)
UNION ALL SELECT 'reservations', id, restaurante_id FROM reservations JOIN doomed USING (restaurante_id)
UNION ALL SELECT 'food_orders', id, restaurante_id FROM food_orders JOIN doomed USING (restaurante_id)
"""
