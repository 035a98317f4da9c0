"""DuckDB reference queries that reproduce the exact analyses from the source tables."""

from sobremesa.operators.sql import (
    SALES,
    SOLD_LINES,
    VISIT_TIMESTAMP,
    YEAR_MONTH,
    to_decimal,
    money_sum,
    rounded_quotient,
)


def _growth_pct_sql(current: str, previous: str) -> str:
    return rounded_quotient(
        f"100 * ({to_decimal(current)} - {to_decimal(previous)})", to_decimal(previous)
    )


def activity_by_slot_sql(orders: str) -> str:
    """Build a query that aggregates all reservations and the given orders by hour and weekday."""
    return f"""
SELECT hour(moment)::INT AS hour, dayofweek(moment)::INT + 1 AS weekday, dayname(moment) AS weekday_name,
    (isodow(moment) >= 6)::INT AS is_weekend, count(party) AS reservations, coalesce(sum(party), 0)::BIGINT AS guests,
    count(total) AS orders, {money_sum("total")} AS revenue
FROM (
    SELECT fecha_creacion AS moment, total FROM {orders}
    UNION ALL BY NAME SELECT {VISIT_TIMESTAMP} AS moment, cantidad_personas AS party FROM reservations
)
GROUP BY ALL
"""


def _monthly_revenue_growth_sql(group_by: str) -> str:
    return f"""
WITH sold AS (SELECT {group_by}, year * 12 + month - 1 AS month_no, amount FROM {SOLD_LINES}),
calendar AS (SELECT {group_by}, unnest(range(min(month_no), max(month_no) + 1)) AS month_no FROM sold GROUP BY {group_by}),
months AS (
    SELECT {group_by}, month_no, {money_sum("amount")} AS revenue
    FROM (FROM sold UNION ALL BY NAME FROM calendar) GROUP BY ALL
),
compared AS (SELECT *, lag(revenue) OVER (PARTITION BY {group_by} ORDER BY month_no) AS previous_revenue FROM months)
SELECT {group_by}, (month_no // 12)::INT AS year, (month_no % 12 + 1)::INT AS month, revenue, previous_revenue,
    {_growth_pct_sql("revenue", "previous_revenue")} AS growth_pct
FROM compared
"""


CONSUMPTION_TRENDS = f"""
SELECT year, month, categoria, count(DISTINCT id) AS orders, sum(cantidad)::BIGINT AS units,
    round(sum(amount), 2)::DOUBLE AS revenue, {rounded_quotient(f"sum({to_decimal('precio')})", "count(*)")} AS avg_price
FROM {SOLD_LINES}
GROUP BY ALL
"""

PEAK_HOURS = f"""
SELECT *, rank() OVER (ORDER BY orders + reservations DESC)::INT AS activity_rank FROM ({activity_by_slot_sql(SALES)})
"""

MONTHLY_GROWTH = f"""
WITH months AS (
    SELECT {YEAR_MONTH}, count(*) AS orders, count(DISTINCT usuario_id) AS customers, {money_sum("total")} AS revenue,
        {rounded_quotient(f"sum({to_decimal('total')})", "count(*)")} AS avg_ticket
    FROM {SALES} GROUP BY ALL
),
compared AS (
    SELECT *, lag(revenue) OVER in_time AS previous_revenue, lag(orders) OVER in_time AS previous_orders
    FROM months WINDOW in_time AS (ORDER BY year, month)
)
SELECT *, {_growth_pct_sql("revenue", "previous_revenue")} AS revenue_growth_pct,
    {_growth_pct_sql("orders", "previous_orders")} AS orders_growth_pct
FROM compared
"""

CATEGORY_GROWTH = _monthly_revenue_growth_sql("categoria")

RESTAURANT_CATEGORY_GROWTH = _monthly_revenue_growth_sql("restaurante_id, categoria")

REVENUE_RECONCILIATION = f"""
WITH priced AS (SELECT id, true AS loaded, coalesce(sum(amount), 0) AS amount FROM {SOLD_LINES} GROUP BY id)
SELECT {YEAR_MONTH}, {money_sum("total")} AS source_revenue, {money_sum("if(loaded, total, 0)")} AS warehouse_revenue,
    count(*) - count(loaded) AS lost_orders, {money_sum("if(loaded, 0, total)")} AS lost_revenue,
    {money_sum("if(loaded, subtotal, 0)")} AS charged_subtotal, {money_sum("amount")} AS catalog_revenue,
    {money_sum(f"amount - {to_decimal('subtotal')}")} AS price_drift
FROM {SALES} LEFT JOIN priced USING (id)
GROUP BY ALL
"""
