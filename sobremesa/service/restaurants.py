"""Register, update and cascade-delete restaurants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sobremesa.functions.rules import (
    get_violation_conditions,
    first_matching_label,
    is_invalid,
)
from sobremesa.functions.times import valid_time_or_null
from sobremesa.operators import union_all
from sobremesa.service.ledger import process_new_requests, process_new_patches
from sobremesa.service.requests import (
    ACCEPTED,
    ARRIVAL_ORDER,
    with_audit_timestamps,
    caller_lacks_role,
    ownership_rejection_rules,
    patch_rejection_rules,
    with_caller,
    validate_email_changes,
    with_owner,
    enforce_unique_emails,
)
from sobremesa.sources import Source
from sobremesa.sources.scratch import materialize
from sobremesa.sources.working import WorkingTables

DEFAULT_TABLE_COUNT = 10

_REQUIRED_FIELDS = (
    "nombre",
    "direccion",
    "telefono",
    "email",
    "hora_apertura",
    "hora_cierre",
)
_FIELDS = (*_REQUIRED_FIELDS, "descripcion", "total_mesas")
# The column that holds the restaurant id in each table.
_CASCADE_KEYS = {
    "food_orders": "restaurante_id",
    "reservations": "restaurante_id",
    "menus": "restaurante_id",
    "restaurants": "id",
}
_REMOVED_ROWS_TABLE = (
    "removed_rows",
    "table_name string, id bigint, restaurante_id bigint",
)


def _validate_registrations(tables: WorkingTables, requests: DataFrame) -> DataFrame:
    rejection_rules = {
        "invalid": is_invalid("restaurants", _FIELDS, _REQUIRED_FIELDS),
        "not_admin": caller_lacks_role("admin"),
    }
    validated = (
        with_caller(requests, tables["users"])
        .select(
            *ARRIVAL_ORDER,
            first_matching_label(rejection_rules, ACCEPTED).alias("verdict"),
            "usuario_id",
            *_FIELDS,
        )
        .fillna({"total_mesas": DEFAULT_TABLE_COUNT})
    )
    return enforce_unique_emails(validated, tables["restaurants"])


def _insert_restaurants(tables: WorkingTables, accepted: DataFrame) -> None:
    tables.append(
        "restaurants",
        with_audit_timestamps(accepted).selectExpr(
            "*", "usuario_id AS admin_id", "NULL AS rating"
        ),
    )


def restaurant_registrations(
    spark: SparkSession, source: str | Source, output: str | None = None
) -> DataFrame:
    """Validate admins' restaurant registrations, reject duplicate e-mails, and append the rest with the caller as owner."""
    tables = WorkingTables(spark, source, output)
    verdicts = process_new_requests(
        tables, "create_restaurant", _validate_registrations, _insert_restaurants
    )
    column_mapping = {
        "restaurante_id": "id",
        "admin_id": "usuario_id",
        "total_mesas": "total_mesas",
    }
    output_exprs = (
        f"if(verdict = '{ACCEPTED}', {column}, NULL) AS {alias}"
        for alias, column in column_mapping.items()
    )
    return verdicts.selectExpr("request_id", "verdict", *output_exprs)


def _validate_owner_requests(
    tables: WorkingTables,
    requests: DataFrame,
    rejection_rules: dict[str, Column],
    *fields: str,
) -> DataFrame:
    verdict = first_matching_label(
        rejection_rules | ownership_rejection_rules(), ACCEPTED
    ).alias("verdict")
    enriched = with_owner(with_caller(requests, tables["users"]), tables["restaurants"])
    return enriched.select(
        *ARRIVAL_ORDER,
        verdict,
        "usuario_id",
        F.col("restaurante_id").alias("id"),
        *fields,
    )


def _judge_patches(tables: WorkingTables, requests: DataFrame) -> DataFrame:
    # A patch may supply only the opening or only the closing time, so the two aren't compared.
    field_rules = get_violation_conditions("restaurants") | {
        name: valid_time_or_null(name).isNull()
        for name in ("hora_apertura", "hora_cierre")
    }
    rejection_rules = patch_rejection_rules(
        field_rules, _FIELDS, required=[*_REQUIRED_FIELDS, "total_mesas"]
    )
    validated = _validate_owner_requests(
        tables, requests, rejection_rules, "sent", *_FIELDS
    )
    return validate_email_changes(validated, tables["restaurants"])


def restaurant_patches(
    spark: SparkSession, source: str | Source, output: str | None = None
) -> DataFrame:
    """Apply owners' partial updates and return all restaurants. Changing to an e-mail already in use is rejected."""
    tables = WorkingTables(spark, source, output)
    return process_new_patches(
        tables, "update_restaurant", _judge_patches, "restaurants", _FIELDS
    )


def _validate_deletions(tables: WorkingTables, requests: DataFrame) -> DataFrame:
    return _validate_owner_requests(tables, requests, {})


def _cascade_delete(tables: WorkingTables, accepted: DataFrame) -> None:
    ids_to_delete = materialize(accepted.selectExpr("id AS doomed_id").distinct())

    def filter_by_restaurant(table: str, join_type: str) -> DataFrame:
        return tables[table].join(
            ids_to_delete, F.col(_CASCADE_KEYS[table]) == F.col("doomed_id"), join_type
        )

    removed_rows = union_all(
        filter_by_restaurant(table, "left_semi").selectExpr(
            f"'{table}' AS table_name", "id", f"{column} AS restaurante_id"
        )
        for table, column in _CASCADE_KEYS.items()
    )
    logged_rows = tables.store.read_or_empty(*_REMOVED_ROWS_TABLE)
    tables.store.append(
        _REMOVED_ROWS_TABLE[0],
        removed_rows.join(logged_rows, ["table_name", "id"], "left_anti"),
    )
    tables.replace_all(
        {table: filter_by_restaurant(table, "left_anti") for table in _CASCADE_KEYS}
    )


def restaurant_cascade_delete(
    spark: SparkSession, source: str | Source, output: str | None = None
) -> DataFrame:
    """Delete restaurants at their owner's request, cascading to their dishes, reservations and orders.

    Returns the log of removed rows. Users are kept, as are other restaurants' orders that reference a deleted dish.
    """
    tables = WorkingTables(spark, source, output)
    process_new_requests(
        tables, "delete_restaurant", _validate_deletions, _cascade_delete
    )
    return tables.store.read(*_REMOVED_ROWS_TABLE)
