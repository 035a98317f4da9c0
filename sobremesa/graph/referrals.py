"""Referral analytics: direct referrals, transitive reach and revenue attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sobremesa.functions.money import to_decimal, money_sum
from sobremesa.graph.model import build_referral_edges
from sobremesa.operators.order_lines import exclude_cancelled
from sobremesa.operators.ranking import top_k, top_k_per_group
from sobremesa.operators.reachability import find_nearest_roots, top_k_by_reach
from sobremesa.sources import Source, Store, open_source

MAX_SAMPLE_NAMES = 5


def top_referrers(
    spark: SparkSession, source: str | Source, *, limit: int = 10
) -> DataFrame:
    """Return the users with the most direct referrals, with the first five referred names in sorted order."""
    tables = open_source(spark, source)
    edges = build_referral_edges(tables).toDF("usuario_id", "id")
    users = tables["users"]
    referral_counts = edges.groupBy("usuario_id").agg(F.count("*").alias("referred"))
    top_users = top_k(referral_counts, [F.desc("referred"), "usuario_id"], limit)
    referred_users = edges.join(top_users, "usuario_id").join(
        users.selectExpr("id", "nombre AS name"), "id"
    )
    name_samples = (
        top_k_per_group(
            referred_users.withColumnRenamed("rank", "place"),
            ["usuario_id"],
            ["name"],
            MAX_SAMPLE_NAMES,
        )
        .groupBy("place", "usuario_id", "referred")
        .agg(F.sort_array(F.collect_list("name")).alias("sample_names"))
    )
    return name_samples.join(
        users.withColumnRenamed("id", "usuario_id"), "usuario_id"
    ).selectExpr(
        "place AS rank", "usuario_id", "nombre", "email", "referred", "sample_names"
    )


def referral_reach(
    spark: SparkSession, source: str | Source, *, limit: int = 10
) -> DataFrame:
    """Return the top users by number of distinct users reachable through referral chains of any length."""
    tables = open_source(spark, source)
    top_users = top_k_by_reach(build_referral_edges(tables), limit).withColumnRenamed(
        "node", "id"
    )
    return top_users.join(tables["users"], "id").selectExpr(
        "rank", "id AS usuario_id", "nombre", "reach"
    )


def referral_trees(
    spark: SparkSession, source: str | Source, output: str | None = None
) -> DataFrame:
    """Attribute referred users and their non-cancelled orders to the nearest root (a user with no referrer).

    Publishes ``referral_members`` with each user's root and depth. Roots are included at depth 0.
    """
    tables = open_source(spark, source)
    nearest_roots = find_nearest_roots(build_referral_edges(tables))
    members = Store(spark, output).publish(
        "referral_members",
        nearest_roots.selectExpr(
            "node AS usuario_id", "root AS root_id", "int(depth) AS depth"
        ),
    )
    user_totals = (
        exclude_cancelled(tables["food_orders"])
        .groupBy("usuario_id")
        .agg(F.count("*").alias("orders"), F.sum(to_decimal("total")).alias("revenue"))
    )
    is_referred = F.col("depth") > 0
    return (
        members.join(user_totals, "usuario_id", "left")
        .groupBy("root_id")
        .agg(
            F.count_if(is_referred).alias("members"),
            F.max("depth").alias("max_depth"),
            F.coalesce(F.sum(F.when(is_referred, F.col("orders"))), F.lit(0)).alias(
                "orders"
            ),
            money_sum(F.when(is_referred, F.col("revenue"))).alias("revenue"),
        )
    )
