"""Merge document store collections into the relational tables.

Each merge replaces its table atomically, so an interrupted run leaves either the old or the new version.
Audit timestamps use ``run_time`` rather than the system clock, which makes merges idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sobremesa.documents.reader import (
    deduplicate_by_id,
    parse_documents,
    get_quarantined_documents,
)
from sobremesa.functions.rules import violates, first_matching_label
from sobremesa.functions.states import ROLES
from sobremesa.functions.times import audit_timestamps
from sobremesa.operators.merging import classify_upserts, upsert, with_merge_outcome
from sobremesa.operators.ranking import top_k_per_group
from sobremesa.session import run_concurrently
from sobremesa.sources import Source
from sobremesa.sources.schemas import NO_PASSWORD
from sobremesa.sources.scratch import materialize
from sobremesa.sources.working import WorkingTables

RUN_TIME = "2026-01-01 00:00:00"


def _missing_field_checks(*fields: str) -> dict[str, Column]:
    return {f"missing_{name}": F.isnull(name) for name in fields}


def _store(
    tables: WorkingTables, table: str, merged: DataFrame, quarantined: DataFrame
) -> DataFrame:
    writes = {
        "merged": lambda: tables.replace(table, merged),
        "unused": lambda: tables.store.write(
            f"quarantine/documents/{table}", quarantined
        ),
    }
    return run_concurrently(tables.spark, writes)["merged"]


def _upsert(
    tables: WorkingTables,
    table: str,
    run_time: str,
    required: Sequence[str],
    only_stored: Sequence[str] = (),
) -> DataFrame:
    """Upsert the latest document for each id. ``only_stored`` lists columns that exist only in the target table."""
    target = tables[table]
    documents = materialize(parse_documents(tables.source["store_documents"], table))
    validated = deduplicate_by_id(documents).withColumn(
        "reason", first_matching_label(_missing_field_checks(*required))
    )
    accepted = validated.where("reason IS NULL").withColumns(
        audit_timestamps(F.lit(run_time)) | {name: F.lit(None) for name in only_stored}
    )
    changes = materialize(
        classify_upserts(accepted, target, ["fecha_creacion", *only_stored])
    )
    return with_merge_outcome(
        _store(
            tables,
            table,
            upsert(target, changes),
            get_quarantined_documents(documents, validated),
        ),
        changes,
    )


def restaurants_upsert(
    spark: SparkSession,
    source: str | Source,
    output: str | None = None,
    *,
    run_time: str = RUN_TIME,
) -> DataFrame:
    """Upsert restaurants from the document store by id, preserving ratings and creation timestamps."""
    required = (
        "nombre",
        "direccion",
        "telefono",
        "email",
        "admin_id",
        "hora_apertura",
        "hora_cierre",
        "total_mesas",
    )
    return _upsert(
        WorkingTables(spark, source, output),
        "restaurants",
        run_time,
        required,
        only_stored=["rating"],
    )


def menus_upsert(
    spark: SparkSession,
    source: str | Source,
    output: str | None = None,
    *,
    run_time: str = RUN_TIME,
) -> DataFrame:
    """Upsert dishes from the document store into ``menus`` by id, preserving creation timestamps."""
    return _upsert(
        WorkingTables(spark, source, output),
        "menus",
        run_time,
        ("nombre", "precio", "restaurante_id"),
    )


def _validate_users(documents: DataFrame, users: DataFrame) -> DataFrame:
    rejection_rules = {
        "id_exists": F.col("is_stored"),
        **_missing_field_checks("email", "nombre"),
        "unknown_role": violates(F.lower("rol").isin(*ROLES)),
    }
    validated = (
        deduplicate_by_id(documents, oldest=True)
        .join(users.selectExpr("id", "true AS is_stored"), "id", "left")
        .withColumn("reason", first_matching_label(rejection_rules))
    )
    first_per_email = top_k_per_group(
        validated.where("reason IS NULL"), ["email"], ["id"], 1
    )
    accepted_ids = first_per_email.join(users, "email", "left_anti").selectExpr(
        "id", "true AS has_email"
    )
    return validated.join(accepted_ids, "id", "left").withColumn(
        "reason", F.expr("coalesce(reason, if(has_email, NULL, 'email_taken'))")
    )


def users_insert_missing(
    spark: SparkSession,
    source: str | Source,
    output: str | None = None,
    *,
    run_time: str = RUN_TIME,
) -> DataFrame:
    """Insert new users from the document store, keeping emails unique and existing users unchanged."""
    tables = WorkingTables(spark, source, output)
    users = tables["users"]
    documents = materialize(parse_documents(tables.source["store_documents"], "users"))
    validated = materialize(_validate_users(documents, users))
    new_users = (
        validated.where("reason IS NULL")
        .withColumns({"rol": F.upper("rol"), **audit_timestamps(F.lit(run_time))})
        .fillna({"password_hash": NO_PASSWORD})
    )
    merged = _store(
        tables,
        "users",
        users.unionByName(new_users.select(*users.columns)),
        get_quarantined_documents(documents, validated),
    )
    return merged.join(
        new_users.selectExpr("id", "true AS is_new"), "id", "left"
    ).selectExpr(
        "id",
        "email",
        "nombre",
        "rol",
        "activo",
        "fecha_creacion",
        "is_new IS NOT NULL AS inserted",
    )
