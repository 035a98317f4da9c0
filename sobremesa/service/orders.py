"""Validate, price and store new orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sobremesa.functions.money import round_to_cents, line_amount, to_money, tax
from sobremesa.functions.rules import (
    any_of,
    first_matching_label,
    has_invalid_items,
    is_invalid,
    is_missing_delivery_address,
)
from sobremesa.functions.states import DELIVERY_TYPES
from sobremesa.service.ledger import process_new_requests
from sobremesa.service.requests import (
    ACCEPTED,
    ARRIVAL_ORDER,
    with_audit_timestamps,
    caller_lacks_role,
    with_caller,
    with_new_ids,
    with_owner,
)
from sobremesa.sources import Source
from sobremesa.sources.scratch import materialize
from sobremesa.sources.working import WorkingTables

_FIELDS = (
    "usuario_id",
    "restaurante_id",
    "items",
    "tipo_entrega",
    "direccion_entrega",
    "notas",
)


def _price_items(requests: DataFrame, menus: DataFrame) -> DataFrame:
    """Join order items to the catalog and compute each request's subtotal and validation flags."""
    dishes = menus.selectExpr(
        "id AS menu_id", "restaurante_id AS kitchen", "disponible", "precio"
    )
    return (
        requests.select("request_id", "restaurante_id", F.inline("items"))
        .join(dishes, "menu_id", "left")
        .groupBy("request_id")
        .agg(
            F.expr("bool_or(kitchen IS NULL) AS no_dish"),
            F.expr("bool_or(kitchen <> restaurante_id) AS wrong_restaurant"),
            F.expr("bool_or(NOT disponible) AS unavailable"),
            round_to_cents(F.sum(line_amount())).alias("value"),
        )
    )


def _validate_orders(tables: WorkingTables, requests: DataFrame) -> DataFrame:
    # Pricing and validation both use the requests, so materialize them to scan the log only once.
    requests = materialize(requests.select(*ARRIVAL_ORDER, *_FIELDS))
    rejection_rules = {
        "invalid": any_of(
            has_invalid_items(F.col("items")),
            ~F.col("tipo_entrega").isin(*DELIVERY_TYPES),
            is_invalid("food_orders", _FIELDS),
        ),
        "not_customer": caller_lacks_role("cliente"),
        "no_restaurant": F.isnull("owner_id"),
        **{
            name: F.col(name) for name in ("no_dish", "wrong_restaurant", "unavailable")
        },
        "no_address": is_missing_delivery_address(),
    }
    subtotal = F.when(F.col("verdict") == ACCEPTED, F.col("value"))
    validated = (
        with_owner(with_caller(requests, tables["users"]), tables["restaurants"])
        .join(_price_items(requests, tables["menus"]), "request_id", "left")
        .withColumn("verdict", first_matching_label(rejection_rules, ACCEPTED))
        .select(
            *ARRIVAL_ORDER,
            "verdict",
            *_FIELDS,
            to_money(subtotal).alias("subtotal"),
            to_money(tax(subtotal)).alias("impuesto"),
            to_money(subtotal + tax(subtotal)).alias("total"),
        )
    )
    return with_new_ids(validated, tables["food_orders"])


def _add_orders(tables: WorkingTables, accepted: DataFrame) -> None:
    storage_columns = {
        "items": F.to_json("items"),
        "estado": F.lit("PENDIENTE"),
        "tipo_entrega": F.coalesce(F.upper("tipo_entrega"), F.lit("RECOGIDA")),
    }
    tables.append(
        "food_orders", with_audit_timestamps(accepted).withColumns(storage_columns)
    )


def order_intake(
    spark: SparkSession, source: str | Source, output: str | None = None
) -> DataFrame:
    """Validate and price the order requests, and append the accepted ones as pending orders.

    Only customers may order, all dishes must be available and belong to the requested restaurant, and
    deliveries require an address. The verdict identifies the first rule that a request violates.
    """
    verdicts = process_new_requests(
        WorkingTables(spark, source, output),
        "create_order",
        _validate_orders,
        _add_orders,
    )
    return verdicts.selectExpr(
        "request_id", "verdict", "id AS pedido_id", "subtotal", "impuesto", "total"
    )
