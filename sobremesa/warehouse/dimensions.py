"""The five dimensions of the star schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sobremesa.functions import flag
from sobremesa.functions.times import (
    MONTH_COLUMNS,
    time_key_to_date_string,
    is_weekend,
    time_id,
    valid_time_or_null,
    reservation_timestamp,
    year_month,
)
from sobremesa.operators import union_all


def dim_time(orders: DataFrame, reservations: DataFrame) -> DataFrame:
    """Build the time dimension: one row per calendar hour in which an order was placed or a reservation was due."""
    timestamps = orders.select("fecha_creacion").union(
        reservations.select(reservation_timestamp())
    )
    return _build_calendar(
        timestamps.select(
            F.date_trunc("hour", "fecha_creacion").alias("start")
        ).distinct()
    )


def _build_calendar(hours: DataFrame) -> DataFrame:
    return hours.select(
        time_id("start").alias("time_id"),
        F.date_format("start", "yyyy-MM-dd").alias("date_text"),
        *year_month("start"),
        F.quarter("start").alias("quarter"),
        F.date_format("start", "MMMM").alias("month_name"),
        F.weekofyear("start").alias("iso_week"),
        F.dayofmonth("start").alias("day"),
        (F.weekday("start") + 1).alias("iso_weekday"),
        F.date_format("start", "EEEE").alias("weekday_name"),
        F.hour("start").alias("hour"),
        is_weekend("start").alias("is_weekend"),
        (1 - is_weekend("start")).alias("is_workday"),
    )


def merge_stored_hours(
    new_hours: DataFrame, stored_hours: DataFrame, facts: Sequence[DataFrame]
) -> DataFrame:
    """Merge ``new_hours`` with the hours referenced by ``facts`` and the ``stored_hours`` of months not in this load."""
    retained_hours = stored_hours.join(
        new_hours.select(*MONTH_COLUMNS).distinct(), list(MONTH_COLUMNS), "left_anti"
    )
    time_keys = union_all(
        df.select("time_id") for df in (new_hours, retained_hours, *facts)
    ).distinct()
    hour_start = F.timestamp_add(
        "hour",
        F.col("time_id") % 100,
        time_key_to_date_string("time_id").cast("timestamp"),
    )
    return _build_calendar(time_keys.select(hour_start.alias("start")))


def dim_user(users: DataFrame) -> DataFrame:
    """Build the user dimension, excluding the password hash."""
    return users.select(
        F.col("id").alias("usuario_id"),
        "nombre",
        "email",
        F.lower("rol").alias("rol"),
        flag("activo").alias("is_active"),
        F.date_format("fecha_creacion", "yyyy-MM-dd").alias("registered_on"),
    )


def dim_restaurant(restaurants: DataFrame, users: DataFrame) -> DataFrame:
    """Build the restaurant dimension, with opening hours and the owner's name where available."""
    owners = users.selectExpr("id AS admin_id", "nombre AS admin_name")
    return restaurants.join(owners, "admin_id", "left").withColumns(
        {
            "restaurante_id": F.col("id"),
            "opens": valid_time_or_null("hora_apertura").substr(1, 5),
            "closes": valid_time_or_null("hora_cierre").substr(1, 5),
        }
    )


def dim_product(menus: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Build the product dimension: each dish at its current price, with its restaurant's name where available."""
    restaurant_names = restaurants.selectExpr(
        "id AS restaurante_id", "nombre AS restaurant_name"
    )
    return menus.join(restaurant_names, "restaurante_id", "left").withColumns(
        {"menu_id": F.col("id"), "is_available": flag("disponible")}
    )


def dim_location(restaurants: DataFrame) -> DataFrame:
    """Build one location row per restaurant. The service has no coordinates, so they are null until geocoded."""
    return restaurants.selectExpr(
        "id AS location_id",
        "id AS restaurante_id",
        "nombre AS restaurant_name",
        "direccion",
        "double(NULL) AS latitude",
        "double(NULL) AS longitude",
    )
