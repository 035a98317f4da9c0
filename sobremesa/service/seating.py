"""Dining table allocation and availability per restaurant and day. A reservation holds its table for the whole day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sobremesa.functions.states import is_active_reservation
from sobremesa.operators.ranking import with_row_number
from sobremesa.service.requests import ARRIVAL_ORDER
from sobremesa.sources import Source, open_source

RESTAURANT_DAY_KEYS = ["restaurante_id", "fecha"]


def get_daily_occupancy(reservations: DataFrame) -> DataFrame:
    """Return the ``active`` reservation count and the distinct ``occupied_tables`` per restaurant and day."""
    return (
        reservations.where(is_active_reservation())
        .groupBy(*RESTAURANT_DAY_KEYS)
        .agg(
            F.count("*").alias("active"),
            F.sort_array(F.collect_set("numero_mesa")).alias("occupied_tables"),
        )
    )


def allocate_tables(requests: DataFrame, reservations: DataFrame) -> DataFrame:
    """Return ``(request_id, numero_mesa)`` for the requests that fit within their restaurant's ``capacity``.

    Sequentially assigning the lowest-numbered free table gives a day's n-th request the n-th free table, so both
    sides are ranked and joined on rank. The number of candidate tables per day never exceeds the restaurant's capacity.
    """
    ranked_requests = with_row_number(
        requests.select(*RESTAURANT_DAY_KEYS, *ARRIVAL_ORDER, "capacity"),
        ARRIVAL_ORDER,
        RESTAURANT_DAY_KEYS,
        "turn",
    )
    upcoming_reservations = reservations.where(
        F.col("fecha") >= requests.agg(F.min("fecha")).scalar()
    )
    free_tables_expr = "array_except(sequence(1, int(active + seated)), coalesce(occupied_tables, array()))"
    available_tables = (
        requests.groupBy(*RESTAURANT_DAY_KEYS, "capacity")
        .agg(F.count("*").alias("waiting"))
        .join(get_daily_occupancy(upcoming_reservations), RESTAURANT_DAY_KEYS, "left")
        .fillna({"active": 0})
        .withColumn("seated", F.expr("least(waiting, capacity - active)"))
        .where("seated > 0")
        .selectExpr(
            *RESTAURANT_DAY_KEYS,
            f"posexplode(slice({free_tables_expr}, 1, int(seated))) AS (place, numero_mesa)",
        )
        .withColumn("turn", F.col("place") + 1)
    )
    return ranked_requests.join(
        available_tables, [*RESTAURANT_DAY_KEYS, "turn"]
    ).select("request_id", "numero_mesa")


def table_availability(spark: SparkSession, source: str | Source) -> DataFrame:
    """Return the occupied tables, whether capacity remains, and the next free table per restaurant and booked day.

    A reservation without an assigned table still counts toward capacity.
    """
    tables = open_source(spark, source)
    capacities = tables["restaurants"].selectExpr("id AS restaurante_id", "total_mesas")
    return (
        get_daily_occupancy(tables["reservations"])
        .join(capacities, "restaurante_id")
        .selectExpr(
            "*",
            "array_except(sequence(1, size(occupied_tables) + 1), occupied_tables)[0] AS first_gap",
        )
        .selectExpr(
            *RESTAURANT_DAY_KEYS,
            "active",
            "occupied_tables",
            "active < total_mesas AS has_room",
            "if(first_gap <= total_mesas, first_gap, NULL) AS lowest_free_table",
        )
    )
