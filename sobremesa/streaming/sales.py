"""Streaming order lines and revenue from the change feed, accounting for cancellations and deletions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sobremesa.analyses.sales import monthly_sales
from sobremesa.functions.money import line_amount, money_sum
from sobremesa.functions.times import MONTH_COLUMNS
from sobremesa.operators.order_lines import order_lines
from sobremesa.sources import Source, Store, open_source
from sobremesa.streaming.sinks import MonthlyTable, foreach_batch_writer, run_streams
from sobremesa.streaming.state import (
    candidate_order_partitions,
    exclude_deleted_orders,
    latest_order_versions,
)
from sobremesa.warehouse.facts import fact_order_lines

_ORDER_LINE_SCHEMA = """
    pedido_id bigint, line_no int, menu_id bigint, cantidad int, line_amount double, restaurante_id bigint,
    total double, estado string, is_first_line int"""
_ORDER_CONTRIBUTION_SCHEMA = (
    "pedido_id bigint, day date, categoria string, units bigint, revenue decimal(38,6)"
)
_DAILY_REVENUE_SCHEMA = (
    "day date, categoria string, orders bigint, units bigint, revenue double"
)


def stream_fact_order_lines(
    spark: SparkSession,
    source: str | Source,
    output: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``live_order_lines``: the lines of each order's latest version, partitioned by year and month."""
    tables = open_source(spark, source)
    store = Store(spark, output)
    fact_table = MonthlyTable(
        store, "live_order_lines", _ORDER_LINE_SCHEMA, ["pedido_id"]
    )

    def process_batch(versions: DataFrame) -> None:
        fact_table.upsert(
            fact_order_lines(exclude_deleted_orders(versions), tables["menus"]),
            candidate_order_partitions(versions),
        )

    columns = ("items", "restaurante_id", "total", "estado", "tipo_entrega")
    versions = latest_order_versions(tables.stream("order_changes"), *columns)
    run_streams(
        store,
        {"live_order_lines": foreach_batch_writer(versions, process_batch)},
        every,
    )
    return fact_table.read()


def stream_category_revenue(
    spark: SparkSession,
    source: str | Source,
    output: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``live_category_revenue``: orders, units and revenue per day and dish category.

    Each order's contribution is stored in a separate table, so it can be retracted if the order is cancelled,
    updated or deleted. Only the days affected by a micro-batch are re-aggregated.
    """
    tables = open_source(spark, source)
    store = Store(spark, output)
    contributions_table = MonthlyTable(
        store, "live_category_shares", _ORDER_CONTRIBUTION_SCHEMA, ["pedido_id"]
    )
    revenue_table = MonthlyTable(
        store, "live_category_revenue", _DAILY_REVENUE_SCHEMA, ["day"]
    )

    def process_batch(versions: DataFrame) -> None:
        order_partitions = candidate_order_partitions(versions)
        contributions = (
            order_lines(
                monthly_sales(exclude_deleted_orders(versions)),
                tables["menus"],
                "categoria",
                "precio",
            )
            .groupBy(
                "pedido_id",
                *MONTH_COLUMNS,
                F.to_date("fecha_creacion").alias("day"),
                "categoria",
            )
            .agg(
                F.sum("cantidad").alias("units"), F.sum(line_amount()).alias("revenue")
            )
        )
        contributions_table.upsert(contributions, order_partitions)
        affected_days = order_partitions.drop("pedido_id").distinct()
        daily_revenue = (
            contributions_table.read_months_of(affected_days)
            .where(
                F.col("day").isin(affected_days.agg(F.collect_set("day")).first()[0])
            )
            .groupBy(*MONTH_COLUMNS, "day", "categoria")
            .agg(
                F.count("*").alias("orders"),
                F.sum("units").alias("units"),
                money_sum("revenue").alias("revenue"),
            )
            .fillna({"units": 0})
        )
        revenue_table.upsert(daily_revenue, affected_days)

    versions = latest_order_versions(tables.stream("order_changes"), "items", "estado")
    run_streams(
        store,
        {"live_category_revenue": foreach_batch_writer(versions, process_batch)},
        every,
    )
    return revenue_table.read().drop(*MONTH_COLUMNS)
