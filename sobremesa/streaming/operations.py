"""Streaming metrics for kitchens and dispatchers: hourly orders, open deliveries and fulfilment times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sobremesa.functions.money import to_decimal, money_sum
from sobremesa.functions.states import is_delivered, is_home_delivery, is_open_delivery
from sobremesa.functions.times import MONTH_COLUMNS, year_month
from sobremesa.operators.ranking import with_row_number
from sobremesa.sources import Source, Store, open_source
from sobremesa.sources.schemas import CHANGE_ORDER, conform_to_schema
from sobremesa.sources.scratch import materialize
from sobremesa.streaming.sinks import MonthlyTable, foreach_batch_writer, run_streams
from sobremesa.streaming.state import (
    candidate_order_partitions,
    exclude_deleted_orders,
    latest_order_versions,
)

LATE_AFTER_HOURS = 24
SLOW_AFTER_SECONDS = 3600

_HOURLY_SCHEMA = """
    restaurante_id bigint, hour_start timestamp, orders bigint, deliveries bigint, revenue double, late_orders bigint"""
_QUEUE_ENTRY_SCHEMA = """
    pedido_id bigint, restaurante_id bigint, position int, estado string, direccion_entrega string, total double,
    placed_at timestamp, changed_at timestamp"""
_FULFILMENT_SCHEMA = """
    pedido_id bigint, restaurante_id bigint, placed_at timestamp, delivered_at timestamp, seconds bigint,
    is_slow boolean"""


def stream_hourly_orders(
    spark: SparkSession,
    source: str | Source,
    output: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``live_hourly_orders``: new orders and their revenue per restaurant and hour.

    Orders that arrive over a day after they were placed only add to the late count and are written to ``late_orders``.
    """
    tables = open_source(spark, source)
    store = Store(spark, output)
    hourly_table = MonthlyTable(
        store, "live_hourly_orders", _HOURLY_SCHEMA, ["restaurante_id", "hour_start"]
    )
    inserts = tables.stream("order_changes").where("op = 'insert'")
    is_late = F.expr(f"arrived_at > fecha_creacion + INTERVAL {LATE_AFTER_HOURS} HOURS")
    new_orders = inserts.select(
        "change_id",
        "restaurante_id",
        "fecha_creacion",
        "arrived_at",
        "tipo_entrega",
        "total",
    )
    hourly_metrics = (
        new_orders.dropDuplicates(["change_id"])
        .groupBy(
            "restaurante_id", F.date_trunc("hour", "fecha_creacion").alias("hour_start")
        )
        .agg(
            F.count_if(~is_late).alias("orders"),
            F.count_if(~is_late & is_home_delivery()).alias("deliveries"),
            money_sum(F.when(~is_late, to_decimal("total"))).alias("revenue"),
            F.count_if(is_late).alias("late_orders"),
        )
        .select("*", *year_month("hour_start"))
    )
    late_orders = inserts.where(is_late).dropDuplicates(["change_id"])
    writers = {
        "live_hourly_orders": foreach_batch_writer(hourly_metrics, hourly_table.upsert),
        "late_orders": late_orders.writeStream.format("parquet").option(
            "path", store.location("late_orders").path
        ),
    }
    run_streams(store, writers, every)
    return hourly_table.read().drop(*MONTH_COLUMNS)


def stream_open_deliveries(
    spark: SparkSession,
    source: str | Source,
    output: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``live_open_deliveries``: each restaurant's queue of open home deliveries, oldest first.

    Only the queues affected by a micro-batch are renumbered, and only changed entries are written.
    """
    tables = open_source(spark, source)
    store = Store(spark, output)
    queue_table = MonthlyTable(
        store, "live_open_deliveries", _QUEUE_ENTRY_SCHEMA, ["pedido_id"]
    )

    def process_batch(versions: DataFrame) -> None:
        stored_entries = queue_table.read().drop(*MONTH_COLUMNS)
        incoming_entries = (
            exclude_deleted_orders(versions)
            .where(is_open_delivery())
            .withColumns({"estado": F.lower("estado"), "position": F.lit(0)})
            .withColumnsRenamed(
                {
                    "id": "pedido_id",
                    "fecha_creacion": "placed_at",
                    "fecha_actualizacion": "changed_at",
                }
            )
            .select(*stored_entries.columns)
        )
        affected_restaurants = (
            stored_entries.join(versions, "pedido_id", "left_semi")
            .unionByName(incoming_entries)
            .select("restaurante_id")
        )
        old_queues = materialize(
            conform_to_schema(
                stored_entries.join(affected_restaurants.distinct(), "restaurante_id"),
                _QUEUE_ENTRY_SCHEMA,
            )
        )
        open_deliveries = (
            old_queues.join(versions, "pedido_id", "left_anti")
            .unionByName(incoming_entries)
            .drop("position")
        )
        new_queues = conform_to_schema(
            with_row_number(
                open_deliveries, ["placed_at", "pedido_id"], ["restaurante_id"]
            ),
            _QUEUE_ENTRY_SCHEMA,
        )
        changed_entries = new_queues.subtract(old_queues)
        stale_entries = old_queues.subtract(new_queues)
        queue_table.upsert(
            changed_entries.select("*", *year_month("placed_at")),
            stale_entries.select("*", *year_month("placed_at")),
        )

    columns = ("restaurante_id", "estado", "tipo_entrega", "direccion_entrega", "total")
    versions = latest_order_versions(tables.stream("order_changes"), *columns)
    run_streams(
        store,
        {"live_open_deliveries": foreach_batch_writer(versions, process_batch)},
        every,
    )
    return queue_table.read().drop(*MONTH_COLUMNS)


def stream_fulfilment_times(
    spark: SparkSession,
    source: str | Source,
    output: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``live_fulfilment_times``: the time from placement to first delivery for each new order.

    Placement and delivery events are aggregated into one state row per order, so either may arrive first.
    """
    tables = open_source(spark, source)
    store = Store(spark, output)
    fulfilment_table = MonthlyTable(
        store, "live_fulfilment_times", _FULFILMENT_SCHEMA, ["pedido_id"]
    )

    def process_batch(orders: DataFrame) -> None:
        durations = orders.where("placement IS NOT NULL").selectExpr(
            "pedido_id",
            "placement.restaurante_id",
            "placement.fecha_creacion AS placed_at",
            "delivered_at",
            "floor((unix_micros(delivered_at) - unix_micros(placement.fecha_creacion)) / 1e6) AS seconds",
        )
        is_slow = (F.col("seconds") > SLOW_AFTER_SECONDS).alias("is_slow")
        fulfilment_table.upsert(
            durations.select("*", is_slow, *year_month("placed_at")),
            candidate_order_partitions(orders),
        )

    is_placement_event = F.col("op") == "insert"
    is_delivery_event = is_delivered() & (F.col("op") != "delete")
    milestones = (
        tables.stream("order_changes")
        .where(is_placement_event | is_delivery_event)
        .groupBy("pedido_id")
        .agg(
            F.min(
                F.when(
                    is_placement_event,
                    F.struct(*CHANGE_ORDER, "restaurante_id", "fecha_creacion"),
                )
            ).alias("placement"),
            F.min(F.when(is_delivery_event, F.col("fecha_actualizacion"))).alias(
                "delivered_at"
            ),
            F.collect_set(
                F.when(is_placement_event, F.to_date("fecha_creacion"))
            ).alias("days"),
        )
    )
    run_streams(
        store,
        {"live_fulfilment_times": foreach_batch_writer(milestones, process_batch)},
        every,
    )
    return fulfilment_table.read().drop(*MONTH_COLUMNS)
