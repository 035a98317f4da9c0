"""Transform the JSON items of orders into order lines and baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sobremesa.functions.json_values import parse_items
from sobremesa.functions.money import line_amount
from sobremesa.functions.states import is_cancelled
from sobremesa.operators import repartition_small_scan


def exclude_cancelled(orders: DataFrame) -> DataFrame:
    """Filter out cancelled orders, leaving those that count as sales."""
    return orders.where(~is_cancelled())


def explode_order_items(orders: DataFrame) -> DataFrame:
    """Explode ``items`` into one row per element, with ``line_no``, ``menu_id`` and ``cantidad``.

    The order's ``id`` is renamed to ``pedido_id``. An order without items keeps one row with null item columns.
    """
    exploded = repartition_small_scan(orders, "id").select(
        "*", F.posexplode_outer(parse_items()).alias("_index", "_item")
    )
    return (
        exploded.selectExpr(
            "*", "_index + 1 AS line_no", "_item.menu_id", "_item.cantidad"
        )
        .drop("items", "_index", "_item")
        .withColumnRenamed("id", "pedido_id")
    )


def order_lines(orders: DataFrame, menus: DataFrame, *dish_columns: str) -> DataFrame:
    """Return the order items that match a catalog dish, with the given dish columns."""
    return explode_order_items(orders).join(
        menus.selectExpr("id AS menu_id", *dish_columns), "menu_id"
    )


def reprice_orders(
    orders: DataFrame, menus: DataFrame, *order_columns: str
) -> DataFrame:
    """Return every order with its count of catalog ``lines`` and their ``catalog_value`` at current prices."""
    prices = menus.selectExpr("id AS menu_id", "precio", "true AS is_listed")
    return (
        explode_order_items(orders)
        .join(prices, "menu_id", "left")
        .groupBy("pedido_id", *order_columns)
        .agg(
            F.count("is_listed").alias("lines"),
            F.sum(line_amount()).alias("catalog_value"),
        )
    )


def with_basket(orders: DataFrame) -> DataFrame:
    """Replace ``items`` with ``basket``: the sorted distinct dish ids, including any not in the catalog."""
    basket = F.sort_array(
        F.array_except(parse_items()["menu_id"], F.array(F.lit(None).cast("bigint")))
    )
    return (
        repartition_small_scan(orders, "id")
        .withColumn("basket", basket)
        .drop("items")
        .withColumnRenamed("id", "pedido_id")
    )


def explode_basket(orders: DataFrame) -> DataFrame:
    """Return one row per order and ``menu_id`` in its basket. An empty basket yields one null ``menu_id``."""
    # An inner explode would add a filter that makes Spark parse the items two more times.
    return (
        with_basket(orders)
        .withColumn("menu_id", F.explode_outer("basket"))
        .drop("basket")
    )


def order_dishes(orders: DataFrame, menus: DataFrame, *dish_columns: str) -> DataFrame:
    """Return one row per order and distinct catalog dish, with the given dish columns."""
    return explode_basket(orders).join(
        menus.selectExpr("id AS menu_id", *dish_columns), "menu_id"
    )


def filter_valid_references(df: DataFrame, **references: DataFrame) -> DataFrame:
    """Keep rows where every given foreign key column matches an ``id`` in its referenced table."""
    columns = df.columns
    for foreign_key, referenced_table in references.items():
        df = df.join(
            referenced_table.select(F.col("id").alias(foreign_key)),
            foreign_key,
            "left_semi",
        )
    return df.select(*columns)
