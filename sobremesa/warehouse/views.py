"""The seven reporting views over the star schema, written in Spark SQL so they can be persisted in a catalog.

Table names are placeholders in braces. The views group by the fact tables' ``year`` and ``month`` to enable
partition pruning, and join dimensions after aggregating wherever the grouping allows. Monetary calculations
follow the rules in :mod:`sobremesa.functions.money`.
"""

from __future__ import annotations

from sobremesa.functions.money import DECIMAL_TYPE


def _to_decimal(amount: str) -> str:
    return f"CAST({amount} AS {DECIMAL_TYPE})"


def _round_money(amount: str) -> str:
    return f"double(round({amount}, 2))"


def _rounded_quotient(dividend: str, divisor: str) -> str:
    return _round_money(
        f"({dividend} * 1000L DIV CASE WHEN {divisor} <> 0 THEN {divisor} END) * 0.001"
    )


def _date_text(time_id: str) -> str:
    return f"string(make_date({time_id} DIV 1000000, {time_id} DIV 10000 % 100, {time_id} DIV 100 % 100))"


_SOLD_LINES = "(SELECT * FROM {fact_order_lines} WHERE is_cancelled = 0)"
_ORDERS = "(SELECT * FROM {fact_order_lines} WHERE is_first_line = 1)"
_MONTH_COLUMNS = (
    "year, month, date_format(make_date(2000, month, 1), 'MMMM') AS month_name"
)
_LINE_VALUES = f"sum(cantidad * {_to_decimal('precio')})"
_ORDER_TOTALS = f"sum(if(is_first_line = 1, {_to_decimal('total')}, NULL))"

REVENUE_BY_MONTH_CATEGORY = f"""
SELECT {_MONTH_COLUMNS}, categoria, count(DISTINCT pedido_id) AS orders, sum(cantidad) AS units,
    {_round_money(_LINE_VALUES)} AS revenue, {_rounded_quotient(f"sum({_to_decimal('precio')})", "count(*)")} AS avg_price
FROM {_SOLD_LINES} JOIN (SELECT menu_id, categoria FROM {{dim_product}}) USING (menu_id)
GROUP BY year, month, categoria
"""

ACTIVITY_BY_LOCATION = f"""
SELECT location_id, restaurant_name, direccion, latitude, longitude, customers, orders, avg_ticket, revenue
FROM {{dim_location}} JOIN (
    SELECT location_id, count(DISTINCT usuario_id) AS customers, sum(is_first_line) AS orders,
        {_rounded_quotient(_ORDER_TOTALS, "sum(is_first_line)")} AS avg_ticket, {_round_money(_LINE_VALUES)} AS revenue
    FROM {_SOLD_LINES}
    GROUP BY location_id
) USING (location_id)
"""

COMPLETED_VS_CANCELLED = f"""
SELECT {_MONTH_COLUMNS}, nombre AS restaurant_name, sum(placed) AS orders, sum(delivered) AS completed,
    sum(withdrawn) AS cancelled, {_rounded_quotient("sum(withdrawn) * 100", "sum(placed)")} AS cancel_pct
FROM (
    SELECT year, month, restaurante_id, count(*) AS placed, sum(is_delivered) AS delivered,
        sum(is_cancelled) AS withdrawn
    FROM {_ORDERS}
    GROUP BY year, month, restaurante_id
) JOIN {{dim_restaurant}} USING (restaurante_id)
GROUP BY year, month, nombre
"""

# Union the fact tables instead of joining them to avoid row fan-out.
WAREHOUSE_PEAK_HOURS = f"""
SELECT hour, weekday_name, is_weekend, sum(booked) AS reservations, coalesce(sum(seated), 0) AS guests,
    sum(placed) AS orders, coalesce({_round_money("sum(charged)")}, 0D) AS revenue
FROM (
    SELECT time_id, count(*) AS booked, sum(cantidad_personas) AS seated, 0L AS placed, NULL AS charged
    FROM {{fact_reservations}}
    GROUP BY time_id
    UNION ALL
    SELECT time_id, 0L, NULL, count(*), sum({_to_decimal("total")}) FROM {_ORDERS} WHERE is_cancelled = 0 GROUP BY time_id
) JOIN {{dim_time}} USING (time_id)
GROUP BY hour, weekday_name, is_weekend
"""

CUSTOMER_FREQUENCY = f"""
SELECT usuario_id, nombre, email, coalesce(placed, 0) AS orders, coalesce(events - placed, 0) AS reservations,
    coalesce(events, 0) AS interactions, coalesce({_round_money("charged")}, 0D) AS spend,
    {_rounded_quotient("charged", "placed")} AS avg_spend, {_date_text("earliest")} AS first_order,
    {_date_text("latest")} AS last_order
FROM {{dim_user}} LEFT JOIN (
    SELECT usuario_id, count(*) AS events, count(time_id) AS placed, sum({_to_decimal("total")}) AS charged,
        min(time_id) AS earliest, max(time_id) AS latest
    FROM (
        SELECT usuario_id, time_id, total FROM {_ORDERS}
        UNION ALL SELECT usuario_id, NULL, NULL FROM {{fact_reservations}}
    )
    GROUP BY usuario_id
) USING (usuario_id)
WHERE rol = 'cliente'
"""

# Each order has one customer, so pre-aggregating by customer avoids a second distinct count,
# which would make Spark duplicate every order line in an Expand step.
TRENDS_BY_RESTAURANT = f"""
SELECT {_MONTH_COLUMNS}, categoria, restaurant_name, sum(bought) AS units, {_round_money("sum(worth)")} AS revenue,
    sum(placed) AS orders, count(*) AS customers
FROM (
    SELECT year, month, categoria, restaurant_name, sum(cantidad) AS bought, {_LINE_VALUES} AS worth,
        count(DISTINCT pedido_id) AS placed
    FROM {_SOLD_LINES} JOIN (SELECT menu_id, categoria, restaurant_name FROM {{dim_product}}) USING (menu_id)
    GROUP BY year, month, categoria, restaurant_name, usuario_id
)
GROUP BY year, month, categoria, restaurant_name
"""

MONTHLY_TOTALS = f"""
SELECT {_MONTH_COLUMNS}, {_round_money(_ORDER_TOTALS)} AS revenue, sum(is_first_line) AS orders,
    count(DISTINCT usuario_id) AS customers, sum(cantidad) AS units
FROM {_SOLD_LINES}
GROUP BY year, month
"""

VIEWS = {
    "revenue_by_month_category": REVENUE_BY_MONTH_CATEGORY,
    "activity_by_location": ACTIVITY_BY_LOCATION,
    "completed_vs_cancelled": COMPLETED_VS_CANCELLED,
    "warehouse_peak_hours": WAREHOUSE_PEAK_HOURS,
    "customer_frequency": CUSTOMER_FREQUENCY,
    "trends_by_restaurant": TRENDS_BY_RESTAURANT,
    "monthly_totals": MONTHLY_TOTALS,
}
