"""Recommend dishes a customer hasn't ordered yet, favouring the restaurants they order from most.

A candidate list (the ``shelf`` column) ranks available dishes by popularity. There is one per restaurant
and a global one for the whole catalog. A dish's score is the customer's affinity to a list times the
dish's share of that list's buyers. The top ``k`` new dishes are therefore within the first ``k + n`` ranks,
where ``n`` is the number already purchased, which avoids a cross join of customers and the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sobremesa.functions.times import timestamp_literal
from sobremesa.operators import dealt_by, union_all
from sobremesa.operators.order_lines import order_dishes, exclude_cancelled
from sobremesa.operators.ranking import top_k_per_group, with_row_number
from sobremesa.sources import Source, Store, open_source
from sobremesa.sources.scratch import materialize

_CANDIDATE_LIST_KEYS = ["is_common", "shelf"]
_PURCHASE_HISTORY_TABLE = (
    "models/dish_recommendations/tried",
    "usuario_id bigint, menu_id bigint, restaurante_id bigint, times bigint",
)
_CANDIDATE_LISTS_TABLE = (
    "models/dish_recommendations/shelves",
    "is_common boolean, shelf bigint, place bigint, menu_id bigint, share double",
)
# Fixed affinity to the global list. Affinity to a restaurant is the number of dishes ordered there.
_GLOBAL_AFFINITY = 1.0
# Pseudocount added to every dish's buyer count, so unsold dishes can still fill a list.
_PRIOR_BUYERS = 0.1
_BLOCK_SIZE = 1000


def _expand_to_candidate_lists(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", "stack(2, false, restaurante_id, true, 0L) AS (is_common, shelf)"
    )


def fit(orders: DataFrame, menus: DataFrame, store: Store) -> None:
    """Build and save the purchase history and ranked candidate lists from the given orders."""
    purchases = dealt_by(
        order_dishes(orders.drop("restaurante_id"), menus, "restaurante_id"),
        "usuario_id",
        "menu_id",
    )
    purchase_history = purchases.groupBy("usuario_id", "menu_id", "restaurante_id").agg(
        F.count("*").alias("times")
    )
    store.write(_PURCHASE_HISTORY_TABLE[0], purchase_history)
    dishes = (
        menus.where("disponible")
        .selectExpr("id AS menu_id", "restaurante_id")
        .join(
            store.read(*_PURCHASE_HISTORY_TABLE).groupBy("menu_id").count(),
            "menu_id",
            "left",
        )
        .withColumn("buyers", F.expr(f"coalesce(count, 0) + {_PRIOR_BUYERS}"))
    )
    ranked = with_row_number(
        _expand_to_candidate_lists(dishes),
        [F.desc("buyers"), "menu_id"],
        _CANDIDATE_LIST_KEYS,
        "place",
    )
    totals = materialize(
        ranked.groupBy(*_CANDIDATE_LIST_KEYS).agg(F.sum("buyers").alias("all_buyers"))
    )
    share = "double(buyers) / all_buyers AS share"
    store.write(
        _CANDIDATE_LISTS_TABLE[0],
        ranked.join(totals, _CANDIDATE_LIST_KEYS).selectExpr(
            *_CANDIDATE_LIST_KEYS, "place", "menu_id", share
        ),
    )


def recommend(store: Store, k: int, *, personal: bool = True) -> DataFrame:
    """Return the top ``k`` new dishes per known customer using the saved model.

    If ``personal`` is false, rank by global popularity only.
    """
    purchase_history = store.read(*_PURCHASE_HISTORY_TABLE)
    affinities = (
        _expand_to_candidate_lists(purchase_history)
        .where(F.col("is_common") | personal)
        .groupBy("usuario_id", *_CANDIDATE_LIST_KEYS)
        .agg(
            F.expr(f"if(is_common, {_GLOBAL_AFFINITY}D, sum(times)) AS affinity"),
            F.count("*").alias("tried"),
        )
    )
    scores = (
        # Generate ranks in blocks, so a customer who has ordered most of the catalog is spread across tasks.
        affinities.selectExpr(
            "*", f"explode(sequence(1, tried + {k}, {_BLOCK_SIZE})) AS start"
        )
        .transform(dealt_by, "usuario_id", "shelf", "start")
        .selectExpr(
            "*",
            f"explode(sequence(start, least(tried + {k}, start + {_BLOCK_SIZE - 1}))) AS place",
        )
        .join(store.read(*_CANDIDATE_LISTS_TABLE), [*_CANDIDATE_LIST_KEYS, "place"])
        .selectExpr("usuario_id", "menu_id", "affinity * share AS score")
        .transform(dealt_by, "usuario_id", "menu_id")
        .groupBy("usuario_id", "menu_id")
        .agg(F.max("score").alias("score"))
        .join(purchase_history, ["usuario_id", "menu_id"], "left_anti")
    )
    top_dishes = top_k_per_group(
        scores, ["usuario_id"], [F.desc("score"), "menu_id"], k
    )
    return top_dishes.select("usuario_id", "rank", "menu_id", "score")


def quality(
    recommendations: DataFrame, baseline: DataFrame, holdout_purchases: DataFrame
) -> dict:
    """Compute hit counts and rates for the model and baseline. A hit is a customer who later ordered a listed dish."""
    join_keys = ["usuario_id", "menu_id"]
    combined = union_all(
        [
            recommendations.withColumn("is_own", F.lit(True)),
            baseline.withColumn("is_own", F.lit(False)),
        ]
    )
    customer_hits = (
        combined.join(
            holdout_purchases.select(
                *join_keys, F.lit(True).alias("bought")
            ).distinct(),
            join_keys,
            "left",
        )
        .groupBy("usuario_id")
        .agg(
            F.expr("count_if(bought AND is_own) > 0 AS hit"),
            F.expr("count_if(bought AND NOT is_own) > 0 AS baseline_hit"),
        )
    )
    totals = (
        f"count_if({hit_col}) AS {hit_col}s" for hit_col in ("hit", "baseline_hit")
    )
    rates = (
        f"avg(int({hit_col})) AS {hit_col}_rate" for hit_col in ("hit", "baseline_hit")
    )
    return (
        customer_hits.selectExpr("count(*) AS customers", *totals, *rates)
        .first()
        .asDict()
    )


def dish_recommendations(
    spark: SparkSession,
    source: str | Source,
    output: str | None = None,
    *,
    cut: str = "2025-10-01",
    limit: int = 10,
    train: bool = True,
) -> DataFrame:
    """Recommend available dishes that each customer hasn't ordered, training on orders before ``cut``.

    The report compares the hit rate (the share of customers who later ordered one) with a popularity baseline.
    """
    tables = open_source(spark, source)
    store = Store(spark, output)
    orders = exclude_cancelled(tables["food_orders"])
    is_before_cutoff = F.col("fecha_creacion") < timestamp_literal(cut)
    if train:
        fit(orders.where(is_before_cutoff), tables["menus"], store)
    store.write("dish_recommendations", recommend(store, limit))
    stored = store.read("dish_recommendations")
    holdout = order_dishes(orders.where(~is_before_cutoff), tables["menus"])
    store.report(
        "dish_recommendations",
        quality(stored, recommend(store, limit, personal=False), holdout),
    )
    return stored
