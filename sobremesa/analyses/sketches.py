"""Approximate aggregations using fixed-size sketches, which are built before the shuffle and then merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sobremesa.analyses.sales import monthly_sales
from sobremesa.operators import union_all
from sobremesa.operators.cooccurrence import pair_occurrences
from sobremesa.operators.heavy_hitters import approx_frequent_pairs
from sobremesa.operators.order_lines import order_dishes, exclude_cancelled
from sobremesa.sources import Source, Store, open_source

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The percentile rank error is at most 1/2000 of the group size.
_PERCENTILE_ACCURACY = 2000


def build_customer_sketches(orders: DataFrame) -> DataFrame:
    """Return the order count and a mergeable HyperLogLog sketch of customers per restaurant and month."""
    return (
        monthly_sales(orders)
        .groupBy("restaurante_id", "year", "month")
        .agg(
            F.count("*").alias("orders"),
            F.hll_sketch_agg("usuario_id", _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Roll up monthly sketches into monthly, quarterly, yearly and all-time estimates, per restaurant and overall."""
    merge_aggs = (
        F.sum("orders").alias("orders"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    periods = F.array(
        F.format_string("%04d-%02d", "year", "month"),
        F.format_string("%04d-Q%d", "year", F.expr("(month + 2) div 3")),
        F.format_string("%04d", "year"),
        F.lit("all"),
    )
    estimate = F.least(F.greatest(F.hll_sketch_estimate("sketch"), F.lit(1)), "orders")
    return (
        union_all([sketches, sketches.groupBy("year", "month").agg(*merge_aggs)])
        .withColumn("period", F.explode(periods))
        .groupBy("restaurante_id", "period")
        .agg(*merge_aggs)
        .select("restaurante_id", "period", "orders", estimate.alias("customers"))
    )


def approx_active_customers(
    spark: SparkSession, source: str | Source, output: str | None = None
) -> DataFrame:
    """Estimate distinct customers per restaurant and period from stored monthly sketches.

    Rows with a null ``restaurante_id`` cover all restaurants. The orders are scanned once.
    """
    sketches = build_customer_sketches(open_source(spark, source)["food_orders"])
    return estimate_active_customers(
        Store(spark, output).publish("monthly_customer_summaries", sketches)
    )


def approx_ticket_percentiles(spark: SparkSession, source: str | Source) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentile of order totals per restaurant and delivery type.

    Rows with a null ``restaurante_id`` cover all restaurants.
    """
    orders = exclude_cancelled(open_source(spark, source)["food_orders"]).withColumn(
        "tipo_entrega", F.lower("tipo_entrega")
    )
    group_by = ["restaurante_id", "tipo_entrega"]
    summary = orders.groupingSets([group_by, ["tipo_entrega"]], *group_by).agg(
        F.count("*").alias("orders"),
        F.max("total").alias("max_total"),
        F.percentile_approx("total", [0.5, 0.9, 0.99], _PERCENTILE_ACCURACY).alias("p"),
    )
    return summary.selectExpr(
        *group_by, "orders", "max_total", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99"
    )


def approx_frequent_dish_pairs(
    spark: SparkSession, source: str | Source, *, share: float = 0.0002
) -> DataFrame:
    """Find frequently co-purchased dish pairs (heavy hitters) without keeping a counter for every pair.

    Every pair with at least ``share`` of all occurrences is reported, and none with less than ``share / 2``.
    ``times`` never overcounts, and undercounts by less than ``share / 2`` of all occurrences.
    """
    tables = open_source(spark, source)
    dishes = order_dishes(exclude_cancelled(tables["food_orders"]), tables["menus"])
    baskets = dishes.groupBy("pedido_id").agg(
        F.sort_array(F.collect_list("menu_id")).alias("basket")
    )
    estimates, total = approx_frequent_pairs(
        pair_occurrences(baskets.withColumn("weight", F.lit(1))), error=share / 2
    )
    return estimates.where(F.col("weight") >= total * share / 2).selectExpr(
        "low AS menu_id_1",
        "high AS menu_id_2",
        "weight AS times",
        f"bigint({total}) AS all_pairs",
    )
