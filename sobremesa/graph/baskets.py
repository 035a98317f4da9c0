"""Market basket analysis. A basket is the set of distinct dishes in a non-cancelled order."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sobremesa.operators import dealt_by, union_all
from sobremesa.operators.cooccurrence import cooccurrences, pair_counts
from sobremesa.operators.order_lines import (
    order_dishes,
    filter_valid_references,
    exclude_cancelled,
    with_basket,
)
from sobremesa.operators.ranking import top_k, top_k_per_group
from sobremesa.sources import Source, Store, open_source
from sobremesa.sources.scratch import materialize


def _build_raw_baskets(orders: DataFrame) -> DataFrame:
    """Build baskets without validating dish ids, since deleted dishes are cheaper to filter after aggregation."""
    return with_basket(exclude_cancelled(orders)).select(
        "basket", F.lit(1).alias("weight")
    )


def _collect_basket(item_col: str) -> Column:
    return F.sort_array(F.collect_list(item_col)).alias("basket")


def co_purchase_top(
    spark: SparkSession, source: str | Source, *, limit: int = 5
) -> DataFrame:
    """Return the most frequently co-purchased pairs of dish names across all restaurants."""
    tables = open_source(spark, source)
    dish_names = tables["menus"].select("id", "nombre")
    name_pair_counts = (
        pair_counts(_build_raw_baskets(tables["food_orders"]))
        .join(dish_names.toDF("low", "name_1"), "low")
        .join(dish_names.toDF("high", "name_2"), "high")
        .groupBy("name_1", "name_2")
        .agg(F.sum("together").alias("times"))
    )
    return top_k(name_pair_counts, [F.desc("times"), "name_1", "name_2"], limit)


def co_purchase_neighbors(
    spark: SparkSession,
    source: str | Source,
    output: str | None = None,
    *,
    limit: int = 5,
) -> DataFrame:
    """Publish each dish's top co-purchased dishes, with the share of its orders that contain each one."""
    tables = open_source(spark, source)
    baskets = materialize(_build_raw_baskets(tables["food_orders"]))
    pairs = filter_valid_references(
        pair_counts(baskets), low=tables["menus"], high=tables["menus"]
    )
    directed_pairs = pairs.selectExpr(
        "stack(2, low, high, high, low) AS (menu_id, partner_id)", "together"
    )
    neighbors = (
        top_k_per_group(
            directed_pairs, ["menu_id"], [F.desc("together"), "partner_id"], limit
        )
        .join(
            baskets.select(F.explode("basket").alias("menu_id"))
            .groupBy("menu_id")
            .count(),
            "menu_id",
        )
        .selectExpr(
            "menu_id", "rank", "partner_id", "together", "together / count AS share"
        )
    )
    return Store(spark, output).publish("co_purchase_neighbors", neighbors)


def _find_frequent_dishes(
    dishes: DataFrame, min_orders: int, min_share: float
) -> DataFrame:
    """Return dishes that meet their restaurant's minimum support (``needed``), with its order count (``all_orders``)."""
    min_support = F.greatest(
        F.lit(min_orders),
        F.ceil(F.col("all_orders") * Decimal(str(min_share))).cast("bigint"),
    )
    order_counts = (
        dealt_by(dishes, "pedido_id")
        .groupBy("restaurante_id")
        .agg(F.count_distinct("pedido_id").alias("all_orders"))
    )
    thresholds = materialize(order_counts.withColumn("needed", min_support))
    support_counts = dishes.groupBy("restaurante_id", "menu_id").agg(
        F.count("*").alias("support")
    )
    return support_counts.join(thresholds, "restaurante_id").where("support >= needed")


def _find_frequent_itemsets(
    dishes: DataFrame, frequent_dishes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the frequent pairs ``(low, high)`` and triples ``(first, low, high)`` for each restaurant.

    Uses Apriori pruning: candidate pairs come only from frequent dishes, and triples only from frequent pairs.
    """
    group_cols = ["restaurante_id", "needed"]
    baskets = materialize(
        dealt_by(
            dishes.join(frequent_dishes, ["restaurante_id", "menu_id"]), "pedido_id"
        )
        .groupBy(*group_cols, "pedido_id")
        .agg(_collect_basket("menu_id"))
        .where("size(basket) > 1")
        .groupBy(*group_cols, "basket")
        .agg(F.count("*").alias("weight"), F.min("pedido_id").alias("basket_id"))
    )
    pairs = materialize(pair_counts(baskets, group_cols).where("together >= needed"))
    # For each basket and prefix dish, collect the higher-id dishes that form a frequent pair with it.
    conditional_baskets = (
        cooccurrences(baskets.where("size(basket) > 2"), [*group_cols, "basket_id"])
        .join(pairs, ["restaurante_id", "low", "high"], "left_semi")
        .transform(dealt_by, "basket_id", "low")
        .groupBy(*group_cols, "basket_id", "weight", F.col("low").alias("first"))
        .agg(_collect_basket("high"))
    )
    return pairs, pair_counts(conditional_baskets, [*group_cols, "first"]).where(
        "together >= needed"
    )


def basket_rules(
    spark: SparkSession,
    source: str | Source,
    *,
    min_orders: int = 3,
    min_share: float = 0.01,
    min_confidence: float = 0.3,
) -> DataFrame:
    """Mine association rules per restaurant, with one or two antecedent dishes and one consequent.

    A rule must be supported by at least ``min_orders`` orders and ``min_share`` of the restaurant's orders.
    """
    tables = open_source(spark, source)
    dishes = order_dishes(exclude_cancelled(tables["food_orders"]), tables["menus"])
    dishes = materialize(dishes.select("restaurante_id", "pedido_id", "menu_id"))
    frequent_dishes = materialize(_find_frequent_dishes(dishes, min_orders, min_share))
    pairs, triples = _find_frequent_itemsets(dishes, frequent_dishes)

    # Repeat a single-dish antecedent in both columns so that both rule sizes can use the same join.
    rule_aliases = "AS (given_1, given_2, then_id)"
    rules = pairs.selectExpr(
        "restaurante_id",
        "together",
        f"stack(2, low, low, high, high, high, low) {rule_aliases}",
    ).union(
        triples.selectExpr(
            "restaurante_id",
            "together",
            f"stack(3, first, low, high, first, high, low, low, high, first) {rule_aliases}",
        )
    )
    antecedents = union_all(
        df.toDF("restaurante_id", "given_1", "given_2", "given_orders")
        for df in (
            frequent_dishes.select("restaurante_id", "menu_id", "menu_id", "support"),
            pairs.select("restaurante_id", "low", "high", "together"),
        )
    )
    consequents = frequent_dishes.selectExpr(
        "restaurante_id", "menu_id AS then_id", "support / all_orders AS then_share"
    )
    return (
        rules.join(antecedents, ["restaurante_id", "given_1", "given_2"])
        .where(
            F.col("together") >= F.col("given_orders") * Decimal(str(min_confidence))
        )
        .join(consequents, ["restaurante_id", "then_id"])
        .selectExpr(
            "restaurante_id",
            "given_1",
            "nullif(given_2, given_1) AS given_2",
            "then_id",
            "together AS support",
            "together / given_orders AS confidence",
            "together / given_orders / then_share AS lift",
        )
    )
