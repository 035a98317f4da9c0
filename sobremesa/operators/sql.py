"""Shared SQL fragments for the DuckDB reference queries in each package's ``sql`` module.

The reference queries define each job's expected output in plain SQL and are not designed to scale.
They are used only by the tests, which compare them against the jobs' results.
"""


def to_decimal(amount: str) -> str:
    """Build SQL that casts a stored amount to an exact decimal."""
    return f"({amount})::DECIMAL(24, 6)"


def money_sum(amount: str) -> str:
    """Build SQL for the exact sum of stored amounts rounded to cents, or 0 if there are none."""
    return f"coalesce(round(sum({to_decimal(amount)}), 2), 0)::DOUBLE"


def rounded_quotient(dividend: str, divisor: str) -> str:
    """Build SQL for exact decimal division, rounded half away from zero to two places."""
    numerator = f"(({dividend}) * 1000000)::HUGEINT"
    denominator = f"nullif((({divisor}) * 1000000)::HUGEINT, 0)"
    return f"(sign({numerator}) * sign({denominator}) * ((abs({numerator}) * 200 + abs({denominator})) // (2 * abs({denominator}))) / 100)"


def json_integer(json_expr: str, field: str, column_type: str = "BIGINT") -> str:
    """Build SQL that extracts a JSON field if it is an unquoted integer, or NULL otherwise."""
    is_integer = f"json_type({json_expr}, '$.{field}') IN ('BIGINT', 'UBIGINT')"
    return f"if({is_integer}, try_cast(json_extract_string({json_expr}, '$.{field}') AS {column_type}), NULL)"


def json_elements(json_expr: str) -> str:
    """Build SQL that extracts the elements of a JSON array, treating an object as a single-element list."""
    return f"""CASE json_type({json_expr})
        WHEN 'ARRAY' THEN json_extract({json_expr}, '$[*]') WHEN 'OBJECT' THEN [{json_expr}] ELSE []::JSON[] END"""


def valid_time(text: str) -> str:
    """Build SQL that returns the text if it is a valid HH:mm:ss time, or NULL otherwise."""
    return f"if(regexp_full_match({text}, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), {text}, NULL)"


def tokens(text: str) -> str:
    """Build SQL that splits text into lowercase alphanumeric tokens."""
    return (
        rf"[lower(token) FOR token IN regexp_extract_all({text}, '[\p{{L}}\p{{Nd}}]+')]"
    )


def order_items_sql(orders: str) -> str:
    """Build a subquery that explodes orders into one row per item, adding line_no, menu_id and cantidad."""
    return f"""(
    SELECT * EXCLUDE (elements, element), {json_integer("element", "menu_id")} AS menu_id,
        {json_integer("element", "cantidad", "INT")} AS cantidad
    FROM (
        SELECT *, unnest(elements) AS element, generate_subscripts(elements, 1)::INT AS line_no
        FROM (SELECT *, {json_elements("if(json_valid(items), items, NULL)::JSON")} AS elements FROM {orders})
    ))"""


def order_lines_sql(orders: str) -> str:
    """Build a subquery of the items that match a catalog dish, with category, price and exact amount."""
    return f"""(
    SELECT i.*, m.categoria, m.precio, i.cantidad * {to_decimal("m.precio")} AS amount,
        year(i.fecha_creacion)::INT AS year, month(i.fecha_creacion)::INT AS month
    FROM {order_items_sql(orders)} i JOIN menus m ON m.id = i.menu_id)"""


YEAR_MONTH = "year(fecha_creacion)::INT AS year, month(fecha_creacion)::INT AS month"
VISIT_TIMESTAMP = f"(fecha + coalesce({valid_time('hora')}, '00:00:00')::TIME)"
SALES = "(SELECT * FROM food_orders WHERE lower(estado) <> 'cancelado')"
ORDER_LINES = order_lines_sql("food_orders")
SOLD_LINES = order_lines_sql(SALES)
SOLD_DISHES = f"(SELECT DISTINCT id, usuario_id, restaurante_id, fecha_creacion, menu_id FROM {SOLD_LINES})"
LINKED_ORDERS = """(
    SELECT * FROM food_orders
    WHERE usuario_id IN (SELECT id FROM users) AND restaurante_id IN (SELECT id FROM restaurants))"""
LATEST_CHANGES = """(
    SELECT pedido_id AS id, * EXCLUDE (pedido_id) FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY pedido_id ORDER BY fecha_actualizacion DESC, change_id DESC) = 1)"""
IS_OPEN_DELIVERY = """
    lower(tipo_entrega) = 'domicilio' AND lower(estado) IN ('pendiente', 'confirmado', 'en_preparacion', 'listo')"""
