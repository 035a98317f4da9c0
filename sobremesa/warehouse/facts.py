"""The two fact tables of the star schema. Both are partitioned by year and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sobremesa.functions import flag
from sobremesa.functions.states import is_cancelled, is_delivered
from sobremesa.functions.times import (
    MONTH_COLUMNS,
    time_id,
    reservation_timestamp,
    year_month,
)
from sobremesa.operators.order_lines import order_lines

_ORDER_BLOCK_BITS = 20


def fact_reservations(reservations: DataFrame) -> DataFrame:
    """Build one fact row per reservation, dated by visit time rather than booking time."""
    visits = reservations.withColumn("moment", reservation_timestamp()).select(
        F.col("id").alias("reserva_id"),
        time_id("moment").alias("time_id"),
        "usuario_id",
        "restaurante_id",
        F.col("restaurante_id").alias("location_id"),
        F.date_format("moment", "HH:mm").alias("time_of_day"),
        F.hour("moment").alias("hour"),
        "cantidad_personas",
        "numero_mesa",
        "estado",
        flag(F.lower("estado") == "cancelada").alias("is_cancelled"),
        *year_month("moment"),
    )
    # Rebalancing splits skewed partitions and coalesces small ones, which evens out file sizes.
    return visits.hint("rebalance", *MONTH_COLUMNS)


def fact_order_lines(orders: DataFrame, menus: DataFrame) -> DataFrame:
    """Build one fact row per order line, with the order-level columns repeated on each.

    ``is_first_line`` flags one line per order, so that order-level amounts can be summed without double counting.
    """
    dated_orders = orders.select("*", *year_month()).withColumns(
        {
            "time_id": time_id("fecha_creacion"),
            "estado": F.lower("estado"),
            "tipo_entrega": F.lower("tipo_entrega"),
        }
    )
    # One shuffle serves both the window and the file layout. Partitioning by month and a block of about
    # a million order ids keeps files clustered by order id and spreads large months across tasks.
    partition_columns = (*MONTH_COLUMNS, "order_block")
    lines = (
        order_lines(dated_orders, menus, "precio")
        .withColumn("order_block", F.shiftright("pedido_id", _ORDER_BLOCK_BITS))
        .repartition(*partition_columns)
    )
    line_rank = F.row_number().over(
        Window.partitionBy(*partition_columns, "pedido_id").orderBy(
            "menu_id", "line_no"
        )
    )
    return lines.withColumns(
        {
            "location_id": F.col("restaurante_id"),
            "line_amount": F.col("cantidad") * F.col("precio"),
            "is_cancelled": flag(is_cancelled()),
            "is_delivered": flag(is_delivered()),
            "is_first_line": flag(line_rank == 1),
        }
    ).drop("order_block")
