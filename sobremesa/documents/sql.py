"""DuckDB reference queries over the source tables for the document jobs."""

from sobremesa.operators.sql import (
    ORDER_LINES,
    YEAR_MONTH,
    json_elements,
    json_integer,
    money_sum,
)

_RUN_TIME = "TIMESTAMP '2026-01-01 00:00:00'"


def _deduplicated_documents_sql(collection: str, sort_order: str = "DESC") -> str:
    return f"""(
    SELECT {json_integer("doc", "id")} AS id, doc
    FROM (
        SELECT object_id, if(json_valid(doc), doc, NULL)::JSON AS doc
        FROM store_documents WHERE collection_name = '{collection}'
    )
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY object_id {sort_order}) = 1)"""


def _json_field(name: str, json_types: str, column_type: str) -> str:
    type_matches = f"json_type(doc, '$.{name}') IN ({json_types})"
    return (
        f"if({type_matches}, json_extract_string(doc, '$.{name}'), NULL)::{column_type}"
    )


def _text(name: str) -> str:
    return _json_field(name, "'VARCHAR'", "VARCHAR")


def _number_field(name: str) -> str:
    return _json_field(name, "'BIGINT', 'UBIGINT', 'DOUBLE'", "DOUBLE")


def _boolean_field(name: str) -> str:
    return "coalesce({}, true)".format(_json_field(name, "'BOOLEAN'", "BOOLEAN"))


def _integer_field(name: str, column_type: str = "BIGINT") -> str:
    return f"{json_integer('doc', name, column_type)} AS {name}"


def _enum_field(name: str, allowed_values: str) -> str:
    return f"if(lower({_text(name)}) IN {tuple(allowed_values.split())}, lower({_text(name)}), 'unknown') AS {name}"


def _timestamp_field(name: str) -> str:
    text = _text(f'{name}."$date"')
    is_timestamp = rf"regexp_full_match({text}, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')"
    return f"make_timestamp(epoch_us(try_cast(if({is_timestamp}, {text}, NULL) AS TIMESTAMPTZ)))"


def _time_field(name: str) -> str:
    is_time = f"regexp_full_match({_text(name)}, '([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')"
    return f"if({is_time}, {_text(name)}, NULL)::TIME::VARCHAR AS {name}"


def _upsert_sql(table: str, *target_only_cols: str) -> str:
    return f"""
SELECT *, 'kept' AS outcome FROM {table} WHERE id NOT IN (SELECT id FROM accepted)
UNION ALL BY NAME
SELECT a.*, {"".join(f"t.{name}, " for name in target_only_cols)}
    coalesce(t.fecha_creacion, {_RUN_TIME}) AS fecha_creacion, {_RUN_TIME} AS fecha_actualizacion,
    if(t.id IS NULL, 'inserted', 'updated') AS outcome
FROM accepted a LEFT JOIN {table} t ON t.id = a.id
"""


DOCUMENT_ORDERS_LOAD = f"""
SELECT id, {_integer_field("usuario_id")}, {_integer_field("restaurante_id")},
    [
        {{menu_id: {json_integer("item", "menu_id")}, cantidad: {json_integer("item", "cantidad", "INT")}}}
        FOR item IN {json_elements("json_extract(doc, '$.items')")} IF json_type(item) = 'OBJECT'
    ] AS items,
    {_number_field("subtotal")} AS subtotal, {_number_field("impuesto")} AS impuesto, {_number_field("total")} AS total,
    {_enum_field("estado", "pendiente confirmado en_preparacion listo entregado cancelado")},
    {_enum_field("tipo_entrega", "domicilio recogida en_restaurante")},
    {_text("direccion_entrega")} AS direccion_entrega, {_text("notas")} AS notas,
    {_timestamp_field("fecha_creacion")} AS fecha_creacion
FROM {_deduplicated_documents_sql("orders")}
"""

DOCUMENT_RESERVATIONS_LOAD = rf"""
SELECT id, {_integer_field("usuario_id")}, {_integer_field("restaurante_id")},
    coalesce(try_cast(regexp_extract({_text("fecha")}, '^\d{{4}}-\d\d-\d\d$') AS DATE), {_timestamp_field("fecha")}::DATE)
        AS fecha,
    {_time_field("hora")}, {_integer_field("cantidad_personas", "INT")}, {_enum_field("estado", "reservada cancelada")},
    {_text("notas")} AS notas, {_integer_field("numero_mesa", "INT")}
FROM {_deduplicated_documents_sql("reservations")}
"""

TWO_STORE_MONTHLY_REVENUE = f"""
SELECT store, {YEAR_MONTH}, count(*) AS orders, count(DISTINCT usuario_id) AS customers, {money_sum("total")} AS revenue
FROM (
    SELECT 'relational' AS store, usuario_id, estado, total, fecha_creacion FROM food_orders
    UNION ALL
    SELECT 'document', usuario_id, estado, total, fecha_creacion
    FROM ({DOCUMENT_ORDERS_LOAD}) WHERE id NOT IN (SELECT id FROM food_orders)
)
WHERE lower(estado) <> 'cancelado'
GROUP BY ALL
"""

RESTAURANTS_UPSERT = f"""
WITH typed AS (
    SELECT id, {_text("nombre")} AS nombre, {_text("descripcion")} AS descripcion, {_text("direccion")} AS direccion,
        {_text("telefono")} AS telefono, {_text("email")} AS email, {_integer_field("admin_id")},
        {_time_field("hora_apertura")}, {_time_field("hora_cierre")}, {_integer_field("total_mesas", "INT")}
    FROM {_deduplicated_documents_sql("restaurants")}
),
accepted AS (SELECT * FROM typed WHERE COLUMNS(* EXCLUDE (descripcion)) IS NOT NULL)
{_upsert_sql("restaurants", "rating")}
"""

MENUS_UPSERT = f"""
WITH accepted AS (
    SELECT id, {_text("nombre")} AS nombre, {_text("descripcion")} AS descripcion, {_number_field("precio")} AS precio,
        {_boolean_field("disponible")} AS disponible, {_integer_field("restaurante_id")}, {_integer_field("tiempo_preparacion", "INT")},
        {_text("categoria")} AS categoria
    FROM {_deduplicated_documents_sql("menus")}
    WHERE nombre IS NOT NULL AND precio IS NOT NULL AND restaurante_id IS NOT NULL
)
{_upsert_sql("menus")}
"""

USERS_INSERT_MISSING = f"""
WITH candidates AS (
    SELECT id, {_text("email")} AS email, {_text("nombre")} AS nombre, upper({_text("rol")}) AS rol,
        {_boolean_field("activo")} AS activo
    FROM {_deduplicated_documents_sql("users", "ASC")}
    WHERE id NOT IN (SELECT id FROM users) AND email IS NOT NULL AND nombre IS NOT NULL AND rol IN ('CLIENTE', 'ADMIN')
)
SELECT id, email, nombre, rol, activo, fecha_creacion, false AS inserted FROM users
UNION ALL
SELECT *, {_RUN_TIME}, true FROM candidates
WHERE email NOT IN (SELECT email FROM users)
QUALIFY id = min(id) OVER (PARTITION BY email)
"""

ORDERS_DOCUMENT_EXPORT = f"""
WITH dishes AS (SELECT id, menu_id, sum(cantidad)::INT AS cantidad FROM {ORDER_LINES} GROUP BY ALL),
nested AS (SELECT id, list({{menu_id: menu_id, cantidad: cantidad}} ORDER BY menu_id) AS items FROM dishes GROUP BY id)
SELECT id, usuario_id, restaurante_id, nested.items, total, lower(estado) AS estado,
    lower(tipo_entrega) AS tipo_entrega, notas, fecha_creacion
FROM food_orders JOIN nested USING (id)
"""
