"""Exact-match searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sobremesa.operators.ranking import top_k_per_group
from sobremesa.sources import Source, open_source


def menu_category_search(
    spark: SparkSession, source: str | Source, *, limit: int = 10
) -> DataFrame:
    """Return the first ``limit`` dishes by id that exactly match each category in the search log."""
    tables = open_source(spark, source)
    menus = tables["menus"]
    categories = tables["search_requests"].select("categoria").distinct()
    # Both the count and the top-k reduce rows before the shuffle, so a skewed category cannot overload a task.
    match_counts = (
        menus.groupBy("categoria")
        .agg(F.count("*").alias("total_matches"))
        .join(categories, "categoria")
    )
    return (
        top_k_per_group(menus, ["categoria"], ["id"], limit)
        .join(match_counts, "categoria")
        .selectExpr(
            "categoria", "rank", "id AS menu_id", "nombre", "precio", "total_matches"
        )
    )


def restaurant_finder(
    spark: SparkSession,
    source: str | Source,
    *,
    open_at: str = "19:30:00",
    min_rating: float = 4.5,
) -> DataFrame:
    """Return the restaurants offering each category that are open at ``open_at`` and rated at least ``min_rating``.

    Opening hours are compared within a single day, so restaurants that close after midnight are excluded.
    """
    tables = open_source(spark, source)
    restaurants = (
        tables["restaurants"]
        .where(F.lit(open_at).between(F.col("hora_apertura"), F.col("hora_cierre")))
        .where(F.coalesce("rating", F.lit(0)) >= min_rating)
        .selectExpr("id AS restaurante_id", "nombre", "rating")
    )
    return (
        tables["menus"]
        .where("disponible AND categoria IS NOT NULL")
        .groupBy("categoria", "restaurante_id")
        .agg(F.count("*").alias("dishes"), F.min("precio").alias("min_price"))
        .join(restaurants, "restaurante_id")
        .select(
            "categoria", "restaurante_id", "nombre", "rating", "dishes", "min_price"
        )
    )
