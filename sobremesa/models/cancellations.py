"""Predict an order's cancellation probability from features available when it is placed.

A logistic regression models the order-level features. These have low cardinality, so it trains on
counts per feature combination and scans the orders only once. Restaurant and customer ids have too
high a cardinality for a coefficient vector, so their effects are stored as tables of log-odds offsets.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sobremesa.functions.states import DELIVERY_TYPES, is_cancelled, is_delivered
from sobremesa.functions.times import timestamp_literal
from sobremesa.sources import Source, Store, open_source
from sobremesa.sources.locations import Journal
from sobremesa.sources.scratch import materialize_with_metrics

FEATURES = {
    **{
        delivery_type: f"double(lower(tipo_entrega) = '{delivery_type}')"
        for delivery_type in DELIVERY_TYPES
    },
    **{
        f"from_{hour}h": f"double(hour(fecha_creacion) BETWEEN {hour} AND {hour + 2})"
        for hour in range(0, 24, 3)
    },
    "log_total": "rint(log1p(greatest(total, 0)) * 10) / 10",
}
ENTITY_KEYS = ("restaurante_id", "usuario_id")

_MODEL_PATH = "models/cancellation_risk"
# Prior precision (inverse variance) of an entity's offset, equivalent to about 20 orders.
_OFFSET_PRECISION = 2.5
_RISK_EXPR = "1 / (1 + exp(-log_odds))"
_ROC_DECIMALS = 4


def _log_odds_expr(weights: dict[str, float]) -> str:
    return " + ".join(
        f"{weight!r}D * {FEATURES.get(name, '1')}" for name, weight in weights.items()
    )


def _fit_logistic_regression(feature_counts: DataFrame) -> dict[str, float]:
    vectors = feature_counts.withColumn("features", array_to_vector(F.array(*FEATURES)))
    model = LogisticRegression(weightCol="count", regParam=0.001, tol=1e-5).fit(vectors)
    weights = {
        "intercept": model.intercept,
        **dict(zip(FEATURES, model.coefficients, strict=True)),
    }
    # Round for reproducibility: the trailing digits depend on task completion order.
    return {name: round(float(weight), 6) for name, weight in weights.items()}


def _with_entity_offset(orders: DataFrame, store: Store, entity_key: str) -> DataFrame:
    offsets = store.read(
        f"{_MODEL_PATH}/{entity_key}", f"{entity_key} bigint, offset double"
    )
    adjusted_log_odds = F.expr("log_odds + coalesce(offset, 0)")
    return (
        orders.join(offsets, entity_key, "left")
        .withColumn("log_odds", adjusted_log_odds)
        .drop("offset")
    )


def fit(orders: DataFrame, store: Store) -> None:
    """Train on orders with a ``label`` (1 for cancelled, 0 for delivered) and save the model."""
    examples = orders.dropna(subset="label")
    feature_counts, metrics = materialize_with_metrics(
        examples.groupBy(
            "label", *(F.expr(expr).alias(name) for name, expr in FEATURES.items())
        ).count(),
        cancelled=F.expr("coalesce(sum(label * count), 0)"),
        delivered=F.expr("coalesce(sum((1 - label) * count), 0)"),
    )
    if metrics["cancelled"] and metrics["delivered"]:
        weights = _fit_logistic_regression(feature_counts)
        entity_keys = ENTITY_KEYS
    else:
        weights = {
            "intercept": math.log(
                (metrics["cancelled"] + 1) / (metrics["delivered"] + 1)
            )
        }
        entity_keys = ()
    examples = examples.withColumn("log_odds", F.expr(_log_odds_expr(weights)))
    for entity_key in entity_keys:
        # Fit the offsets with one Newton step on the current model's residuals.
        offset = F.expr(
            f"round(sum(label - risk) / (sum(risk * (1 - risk)) + {_OFFSET_PRECISION}), 9) AS offset"
        )
        store.write(
            f"{_MODEL_PATH}/{entity_key}",
            examples.withColumn("risk", F.expr(_RISK_EXPR))
            .groupBy(entity_key)
            .agg(offset),
        )
        examples = _with_entity_offset(examples, store, entity_key)
    Journal(store.root / _MODEL_PATH / "weights").append(
        {"weights": weights, "parties": entity_keys}
    )


def score(orders: DataFrame, store: Store) -> DataFrame:
    """Add each order's cancellation ``risk`` using the saved model."""
    model = Journal(store.root / _MODEL_PATH / "weights").last()
    if model is None:
        raise FileNotFoundError(
            f"no model has been saved in {store.root / _MODEL_PATH}"
        )
    scored = orders.withColumn("log_odds", F.expr(_log_odds_expr(model["weights"])))
    for entity_key in model["parties"]:
        scored = _with_entity_offset(scored, store, entity_key)
    return scored.withColumn("risk", F.expr(_RISK_EXPR)).drop("log_odds")


def quality(scored: DataFrame) -> dict:
    """Compute ROC AUC and calibration of ``risk`` against ``label``, using at most 10,001 ROC thresholds."""
    risk_bins = (
        scored.dropna(subset="label")
        .groupBy(F.round("risk", _ROC_DECIMALS).alias("risk"))
        .agg(
            F.count("*").alias("orders"),
            F.sum("label").alias("positive"),
            F.expr("sum(1 - label) AS negative"),
        )
        .withColumn(
            "outranked",
            F.sum("negative").over(Window.orderBy("risk")) - F.col("negative") / 2,
        )
    )
    metrics = risk_bins.selectExpr(
        "coalesce(sum(orders), 0) AS closed_orders",
        "try_divide(sum(positive * outranked), double(sum(positive)) * sum(negative)) AS area_under_roc",
        "sum(risk * orders) / sum(orders) AS mean_risk",
        "sum(positive) / sum(orders) AS share_cancelled",
    )
    return metrics.first().asDict()


def cancellation_risk(
    spark: SparkSession,
    source: str | Source,
    output: str | None = None,
    *,
    cut: str = "2025-10-01",
    train: bool = True,
) -> DataFrame:
    """Predict the cancellation probability of orders placed on or after ``cut``, training on earlier orders."""
    store = Store(spark, output)
    is_before_cutoff = F.col("fecha_creacion") < timestamp_literal(cut)
    label = F.when(is_cancelled(), 1).when(is_delivered(), 0)
    orders = open_source(spark, source)["food_orders"].withColumn("label", label)
    if train:
        fit(orders.where(is_before_cutoff), store)
    scored = score(orders.where(~is_before_cutoff), store)
    store.write(
        "cancellation_risk", scored.selectExpr("id AS pedido_id", "risk", "label")
    )
    risks = store.read("cancellation_risk")
    store.report("cancellation_risk", quality(risks))
    return risks.drop("label")
