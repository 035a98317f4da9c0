"""Process user signups, account updates and deactivations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sobremesa.functions.rules import (
    any_of,
    get_violation_conditions,
    first_matching_label,
    is_invalid,
)
from sobremesa.functions.states import ROLES
from sobremesa.operators.merging import supplies
from sobremesa.service.ledger import process_new_requests, process_new_patches
from sobremesa.service.requests import (
    ACCEPTED,
    ARRIVAL_ORDER,
    with_audit_timestamps,
    caller_lacks_role,
    patch_rejection_rules,
    with_caller,
    validate_email_changes,
    enforce_unique_emails,
)
from sobremesa.sources import Source
from sobremesa.sources.schemas import NO_PASSWORD
from sobremesa.sources.working import WorkingTables

_FIELDS = ("email", "nombre")
_PATCHABLE = (*_FIELDS, "activo")


def _judge_signups(tables: WorkingTables, requests: DataFrame) -> DataFrame:
    has_invalid_field = any_of(
        is_invalid("users", _FIELDS, required=_FIELDS), ~F.col("rol").isin(*ROLES)
    )
    validated = requests.select(
        *ARRIVAL_ORDER,
        first_matching_label({"invalid": has_invalid_field}, ACCEPTED).alias("verdict"),
        *_FIELDS,
        F.coalesce(F.upper("rol"), F.lit("CLIENTE")).alias("rol"),
    )
    return enforce_unique_emails(validated, tables["users"])


def _insert_users(tables: WorkingTables, accepted: DataFrame) -> None:
    defaults = {"activo": F.lit(True), "password_hash": F.lit(NO_PASSWORD)}
    tables.append("users", with_audit_timestamps(accepted).withColumns(defaults))


def user_signups(
    spark: SparkSession, source: str | Source, output: str | None = None
) -> DataFrame:
    """Register new users. A request with a duplicate email is rejected and reports the existing user's id."""
    verdicts = process_new_requests(
        WorkingTables(spark, source, output),
        "create_user",
        _judge_signups,
        _insert_users,
    )
    return verdicts.selectExpr(
        "request_id",
        "verdict",
        "id AS usuario_id",
        f"if(verdict = '{ACCEPTED}', rol, NULL) AS rol",
    )


def _validate_account_requests(
    tables: WorkingTables,
    requests: DataFrame,
    extra_rules: dict[str, Column],
    *fields: str,
) -> DataFrame:
    """Validate account changes. The caller must be an admin or have the account's email (case-insensitive)."""
    target_users = tables["users"].selectExpr(
        "id", "lower(email) AS target_email", "activo AS was_active"
    )
    rejection_rules = extra_rules | {
        "not_found": F.isnull("target_email"),
        "no_user": F.isnull("caller_role"),
        "not_allowed": caller_lacks_role("admin")
        & (F.col("caller_email") != F.col("target_email")),
    }
    return (
        with_caller(requests.withColumnRenamed("target_user_id", "id"), tables["users"])
        .join(target_users, "id", "left")
        .select(
            *ARRIVAL_ORDER,
            first_matching_label(rejection_rules, ACCEPTED).alias("verdict"),
            "usuario_id",
            "id",
            *fields,
        )
    )


def _judge_patches(tables: WorkingTables, requests: DataFrame) -> DataFrame:
    rejection_rules = patch_rejection_rules(
        get_violation_conditions("users"), _PATCHABLE, required=_PATCHABLE
    )
    validated = _validate_account_requests(
        tables,
        requests,
        rejection_rules,
        "sent",
        *_PATCHABLE,
        "caller_role",
        "was_active",
    )
    toggles_active = (
        (F.col("verdict") == ACCEPTED)
        & supplies("activo")
        & (F.col("activo") != F.col("was_active"))
    )
    non_admin_overrides = {
        "verdict": F.when(
            caller_lacks_role("admin") & toggles_active, "not_admin"
        ).otherwise(F.col("verdict")),
        # A non-admin resending the old active flag must not overwrite a more recent change by an admin.
        "sent": F.when(
            caller_lacks_role("admin"), F.array_remove("sent", "activo")
        ).otherwise(F.col("sent")),
    }
    return validate_email_changes(
        validated.withColumns(non_admin_overrides).drop("caller_role", "was_active"),
        tables["users"],
    )


def user_patches(
    spark: SparkSession, source: str | Source, output: str | None = None
) -> DataFrame:
    """Apply updates to the name, email and active flag, and return all users.

    Emails must remain unique, and only an admin can deactivate or reactivate an account through a patch.
    """
    return process_new_patches(
        WorkingTables(spark, source, output),
        "update_user",
        _judge_patches,
        "users",
        _PATCHABLE,
    )


def _validate_deactivations(tables: WorkingTables, requests: DataFrame) -> DataFrame:
    return _validate_account_requests(tables, requests, {}, "was_active")


def _with_deactivations(users: DataFrame, allowed: DataFrame) -> DataFrame:
    deactivations = allowed.groupBy("id").agg(
        F.count("*").alias("requests"),
        F.expr("min(if(was_active, received_at, NULL)) AS deactivated_at"),
    )
    return users.join(deactivations, "id", "left").fillna({"requests": 0})


def _deactivate_users(tables: WorkingTables, allowed: DataFrame) -> None:
    updates = {
        "activo": F.expr("activo AND requests = 0"),
        "fecha_actualizacion": F.coalesce("deactivated_at", "fecha_actualizacion"),
    }
    tables.replace(
        "users", _with_deactivations(tables["users"], allowed).withColumns(updates)
    )


def user_deactivations(
    spark: SparkSession, source: str | Source, output: str | None = None
) -> DataFrame:
    """Soft-delete accounts at the request of their owner or an admin, preserving history, and return all users."""
    tables = WorkingTables(spark, source, output)
    verdicts = process_new_requests(
        tables, "deactivate_user", _validate_deactivations, _deactivate_users
    )
    users = _with_deactivations(
        tables["users"], verdicts.where(F.col("verdict") == ACCEPTED)
    )
    return users.select("id", "activo", "requests", "deactivated_at")
