"""Warehouse job entry points.

Load jobs always write. Report jobs query the warehouse in ``output``, first loading only the
required tables that are missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sobremesa.operators import union_all
from sobremesa.sources import Database, Source, Store, open_source
from sobremesa.warehouse.dashboard import (
    DASHBOARD_VIEWS,
    profile_columns,
    publish_dashboards,
)
from sobremesa.warehouse.star import TABLES, Warehouse


def _load(
    spark: SparkSession, source: str | Source, output: str | None, table: str
) -> DataFrame:
    warehouse = Warehouse(Store(spark, output))
    warehouse.load(open_source(spark, source), [table])
    return warehouse.table(table)


def _run_report(
    spark: SparkSession, source: str | Source, output: str | None, view: str
) -> DataFrame:
    warehouse = Warehouse(Store(spark, output))
    warehouse.load_missing(open_source(spark, source), [view])
    return warehouse.view(view)


def warehouse_load(
    spark: SparkSession,
    source: str | Source,
    output: str | None = None,
    *,
    catalog_schema: str | None = None,
) -> DataFrame:
    """Load the full star schema, register its views, and return row counts per table and month.

    If ``catalog_schema`` is set, the tables and views are also registered in that Spark catalog schema,
    and subsequent loads into the same ``output`` refresh them.
    """
    warehouse = Warehouse(Store(spark, output))
    warehouse.load(open_source(spark, source))
    warehouse.define_views()
    if catalog_schema:
        warehouse.publish(catalog_schema)
    counts = union_all(
        warehouse.table(name)
        .groupBy(*spec.partition_by)
        .count()
        .withColumn("table_name", F.lit(name))
        for name, spec in TABLES.items()
    )
    return counts.selectExpr("table_name", "year", "month", "count AS row_count")


def dim_time_load(
    spark: SparkSession, source: str | Source, output: str | None = None
) -> DataFrame:
    """Overwrite the hourly time dimension, built from all order and reservation timestamps."""
    return _load(spark, source, output, "dim_time")


def dim_user_load(
    spark: SparkSession, source: str | Source, output: str | None = None
) -> DataFrame:
    """Overwrite the user dimension, which excludes password data."""
    return _load(spark, source, output, "dim_user")


def dim_restaurant_load(
    spark: SparkSession, source: str | Source, output: str | None = None
) -> DataFrame:
    """Overwrite the restaurant dimension, including opening hours and owner names."""
    return _load(spark, source, output, "dim_restaurant")


def dim_product_load(
    spark: SparkSession, source: str | Source, output: str | None = None
) -> DataFrame:
    """Overwrite the product dimension, including current prices and restaurant names."""
    return _load(spark, source, output, "dim_product")


def dim_location_load(
    spark: SparkSession, source: str | Source, output: str | None = None
) -> DataFrame:
    """Overwrite the location dimension, which has one row per restaurant."""
    return _load(spark, source, output, "dim_location")


def fact_reservations_load(
    spark: SparkSession, source: str | Source, output: str | None = None
) -> DataFrame:
    """Load the reservation fact table, preserving month partitions absent from the source."""
    return _load(spark, source, output, "fact_reservations")


def fact_order_lines_load(
    spark: SparkSession, source: str | Source, output: str | None = None
) -> DataFrame:
    """Load the order-line fact table, preserving month partitions absent from the source."""
    return _load(spark, source, output, "fact_order_lines")


def revenue_by_month_category(
    spark: SparkSession, source: str | Source, output: str | None = None
) -> DataFrame:
    """Return orders, units, revenue and average price per month and category, excluding cancelled orders."""
    return _run_report(spark, source, output, "revenue_by_month_category")


def activity_by_location(
    spark: SparkSession, source: str | Source, output: str | None = None
) -> DataFrame:
    """Return customers, orders, average order value and revenue per location, excluding cancelled orders."""
    return _run_report(spark, source, output, "activity_by_location")


def completed_vs_cancelled(
    spark: SparkSession, source: str | Source, output: str | None = None
) -> DataFrame:
    """Count delivered and cancelled orders per month and restaurant name, grouping a chain's branches together."""
    return _run_report(spark, source, output, "completed_vs_cancelled")


def warehouse_peak_hours(
    spark: SparkSession, source: str | Source, output: str | None = None
) -> DataFrame:
    """Aggregate all reservations and non-cancelled orders by weekday and hour, using both fact tables."""
    return _run_report(spark, source, output, "warehouse_peak_hours")


def customer_frequency(
    spark: SparkSession, source: str | Source, output: str | None = None
) -> DataFrame:
    """Return order count, reservation count and spend per customer, including cancellations."""
    return _run_report(spark, source, output, "customer_frequency")


def trends_by_restaurant(
    spark: SparkSession, source: str | Source, output: str | None = None
) -> DataFrame:
    """Return units, revenue, orders and customers by month, category and the product's restaurant name."""
    return _run_report(spark, source, output, "trends_by_restaurant")


def monthly_totals(
    spark: SparkSession, source: str | Source, output: str | None = None
) -> DataFrame:
    """Return monthly billed revenue, orders, customers and units for non-cancelled orders with line items."""
    return _run_report(spark, source, output, "monthly_totals")


def dashboard_tables_publish(
    spark: SparkSession,
    source: str | Source,
    output: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Materialise the three dashboard views as tables and profile the stored columns.

    The tables are written to ``database`` if provided, otherwise to the warehouse's store.
    """
    store = Store(spark, output)
    warehouse = Warehouse(store)
    target = database or store
    warehouse.load_missing(open_source(spark, source), DASHBOARD_VIEWS)
    warehouse.define_views(DASHBOARD_VIEWS)
    store.report("dashboard_tables", publish_dashboards(spark, target))
    return union_all(
        profile_columns(name, target.read(name)) for name in DASHBOARD_VIEWS
    )
