"""Create, update and delete dishes. All operations are restricted to the admin who owns the restaurant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sobremesa.functions.rules import (
    get_violation_conditions,
    first_matching_label,
    is_invalid,
)
from sobremesa.service.ledger import process_new_requests, process_new_patches
from sobremesa.service.requests import (
    ACCEPTED,
    ARRIVAL_ORDER,
    with_audit_timestamps,
    accept_first_per_target,
    ownership_rejection_rules,
    patch_rejection_rules,
    with_caller,
    with_new_ids,
    with_owner,
)
from sobremesa.sources import Source
from sobremesa.sources.working import WorkingTables

_FIELDS = (
    "nombre",
    "descripcion",
    "precio",
    "disponible",
    "tiempo_preparacion",
    "categoria",
)


def _with_verdict(
    tables: WorkingTables, requests: DataFrame, rejection_rules: dict[str, Column]
) -> DataFrame:
    """Add a ``verdict`` column, checking ``rejection_rules`` first and then the caller's permissions."""
    enriched = with_owner(with_caller(requests, tables["users"]), tables["restaurants"])
    return enriched.withColumn(
        "verdict",
        first_matching_label(rejection_rules | ownership_rejection_rules(), ACCEPTED),
    )


def _validate_new_dishes(tables: WorkingTables, requests: DataFrame) -> DataFrame:
    validated = _with_verdict(
        tables,
        requests,
        {"invalid": is_invalid("menus", _FIELDS, ["nombre", "precio"])},
    )
    dishes = validated.select(
        *ARRIVAL_ORDER, "verdict", "usuario_id", "restaurante_id", *_FIELDS
    ).fillna({"disponible": True})
    return with_new_ids(dishes, tables["menus"])


def _insert_dishes(tables: WorkingTables, accepted: DataFrame) -> None:
    tables.append("menus", with_audit_timestamps(accepted))


def menu_intake(
    spark: SparkSession, source: str | Source, output: str | None = None
) -> DataFrame:
    """Validate requests for new dishes and append the accepted ones. Dishes are available by default."""
    verdicts = process_new_requests(
        WorkingTables(spark, source, output),
        "create_menu",
        _validate_new_dishes,
        _insert_dishes,
    )
    dish_exprs = (
        f"if(id IS NULL, NULL, {name}) AS {name}"
        for name in ("nombre", "precio", "disponible")
    )
    return verdicts.selectExpr("request_id", "verdict", "id AS menu_id", *dish_exprs)


def _validate_dish_requests(
    tables: WorkingTables,
    requests: DataFrame,
    rejection_rules: dict[str, Column],
    *fields: str,
) -> DataFrame:
    dish_requests = requests.selectExpr(
        *ARRIVAL_ORDER, "usuario_id", "menu_id AS id", *fields
    )
    enriched = dish_requests.join(
        tables["menus"].select("id", "restaurante_id"), "id", "left"
    )
    validated = _with_verdict(
        tables, enriched, rejection_rules | {"not_found": F.isnull("restaurante_id")}
    )
    return validated.select(*dish_requests.columns, "verdict")


def _judge_patches(tables: WorkingTables, requests: DataFrame) -> DataFrame:
    rejection_rules = patch_rejection_rules(
        get_violation_conditions("menus"),
        _FIELDS,
        required=["nombre", "precio", "disponible"],
    )
    return _validate_dish_requests(tables, requests, rejection_rules, "sent", *_FIELDS)


def menu_patches(
    spark: SparkSession, source: str | Source, output: str | None = None
) -> DataFrame:
    """Apply partial updates, such as new prices, and return the whole catalog. Each patch is all-or-nothing."""
    tables = WorkingTables(spark, source, output)
    return process_new_patches(tables, "update_menu", _judge_patches, "menus", _FIELDS)


def _validate_deletions(tables: WorkingTables, requests: DataFrame) -> DataFrame:
    return accept_first_per_target(
        _validate_dish_requests(tables, requests, {}), "id", otherwise="not_found"
    )


def _delete_dishes(tables: WorkingTables, accepted: DataFrame) -> None:
    tables.replace("menus", tables["menus"].join(accepted, "id", "left_anti"))


def menu_deletions(
    spark: SparkSession, source: str | Source, output: str | None = None
) -> DataFrame:
    """Delete dishes from the catalog. Orders still reference them, but those items no longer count as order lines."""
    verdicts = process_new_requests(
        WorkingTables(spark, source, output),
        "delete_menu",
        _validate_deletions,
        _delete_dishes,
    )
    return verdicts.selectExpr("request_id", "id AS menu_id", "verdict")
