"""User activity rankings, best-selling dishes and restaurant revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sobremesa.delivery.zones import ZoneLookup
from sobremesa.functions.money import to_decimal, rounded_sum
from sobremesa.functions.states import is_delivered
from sobremesa.graph.model import build_dish_nodes
from sobremesa.operators.order_lines import (
    explode_basket,
    filter_valid_references,
    exclude_cancelled,
)
from sobremesa.operators.ranking import with_count_rank
from sobremesa.sources import Source, open_source


def user_activity_ranking(spark: SparkSession, source: str | Source) -> DataFrame:
    """Rank users by order count and report their rounded total spend, including cancelled orders."""
    tables = open_source(spark, source)
    activity = (
        filter_valid_references(
            tables["food_orders"], restaurante_id=tables["restaurants"]
        )
        .groupBy("usuario_id")
        .agg(
            F.count("*").alias("orders"),
            rounded_sum(to_decimal("total")).alias("spend"),
        )
    )
    users = tables["users"].selectExpr("id AS usuario_id", "nombre", "email")
    return with_count_rank(users.join(activity, "usuario_id"), "orders")


def best_sellers_by_restaurant(spark: SparkSession, source: str | Source) -> DataFrame:
    """Rank dishes per restaurant name by the number of non-cancelled orders that contain them.

    Results are grouped by name rather than id, which combines branches of a chain and same-named dishes in a category.
    """
    tables = open_source(spark, source)
    counts_by_dish = (
        filter_valid_references(
            explode_basket(exclude_cancelled(tables["food_orders"])),
            usuario_id=tables["users"],
        )
        .groupBy("restaurante_id", "menu_id")
        .count()
    )
    dishes = build_dish_nodes(tables["menus"]).selectExpr(
        "id AS menu_id", "nombre AS dish_name", "categoria"
    )
    counts_by_name = (
        counts_by_dish.join(dishes, "menu_id")
        .join(
            tables["restaurants"].selectExpr(
                "id AS restaurante_id", "nombre AS restaurant_name"
            ),
            "restaurante_id",
        )
        .groupBy("restaurant_name", "dish_name", "categoria")
        .agg(F.sum("count").alias("times_ordered"))
    )
    return with_count_rank(
        counts_by_name, "times_ordered", ["restaurant_name"]
    ).withColumn("rank", F.expr("int(rank)"))


def restaurant_revenue(spark: SparkSession, source: str | Source) -> DataFrame:
    """Return the count and rounded revenue of delivered orders per restaurant name and zone."""
    tables = open_source(spark, source)
    zones = ZoneLookup(tables["zones"])
    branch_totals = (
        filter_valid_references(
            tables["food_orders"].where(is_delivered()), usuario_id=tables["users"]
        )
        .groupBy(F.col("restaurante_id").alias("id"))
        .agg(F.count("*").alias("orders"), F.sum(to_decimal("total")).alias("revenue"))
    )
    return (
        zones.with_name(zones.place_restaurants(tables["restaurants"]))
        .join(branch_totals, "id")
        .groupBy(F.col("nombre").alias("restaurant_name"), "zone_name")
        .agg(F.sum("orders").alias("orders"), rounded_sum("revenue").alias("revenue"))
    )
