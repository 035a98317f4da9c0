"""The star schema: landing the source, loading dimensions and facts, and reporting from them."""

from sobremesa.warehouse.jobs import (
    activity_by_location,
    completed_vs_cancelled,
    customer_frequency,
    dashboard_tables_publish,
    dim_location_load,
    dim_product_load,
    dim_restaurant_load,
    dim_time_load,
    dim_user_load,
    fact_order_lines_load,
    fact_reservations_load,
    monthly_totals,
    revenue_by_month_category,
    trends_by_restaurant,
    warehouse_load,
    warehouse_peak_hours,
)
from sobremesa.warehouse.landing import source_extract
from sobremesa.warehouse.reload import recent_months_reload

__all__ = [
    "activity_by_location",
    "completed_vs_cancelled",
    "customer_frequency",
    "dashboard_tables_publish",
    "dim_location_load",
    "dim_product_load",
    "dim_restaurant_load",
    "dim_time_load",
    "dim_user_load",
    "fact_order_lines_load",
    "fact_reservations_load",
    "monthly_totals",
    "recent_months_reload",
    "revenue_by_month_category",
    "source_extract",
    "trends_by_restaurant",
    "warehouse_load",
    "warehouse_peak_hours",
]
