"""Create, cancel and update reservations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sobremesa.functions.rules import (
    get_violation_conditions,
    first_matching_label,
    is_invalid,
)
from sobremesa.functions.states import RESERVATION_STATES, is_active_reservation
from sobremesa.functions.times import valid_time_or_null, reservation_timestamp
from sobremesa.operators.merging import apply_patches, supplies
from sobremesa.service.ledger import process_new_requests, process_new_patches
from sobremesa.service.requests import (
    ACCEPTED,
    ARRIVAL_ORDER,
    with_audit_timestamps,
    caller_lacks_role,
    caller_is_not_owner,
    accept_first_per_target,
    patch_rejection_rules,
    with_caller,
    with_new_ids,
    with_owner,
)
from sobremesa.service.seating import allocate_tables
from sobremesa.sources import Source
from sobremesa.sources.scratch import materialize
from sobremesa.sources.working import WorkingTables

_FIELDS = (
    "usuario_id",
    "restaurante_id",
    "fecha",
    "hora",
    "cantidad_personas",
    "notas",
)
_PATCHABLE_FIELDS = ("estado", "numero_mesa", "notas")
CANCELLED = "cancelled"


def _validate_bookings(tables: WorkingTables, requests: DataFrame) -> DataFrame:
    rejection_rules = {
        "invalid": is_invalid("reservations", _FIELDS, ["fecha", "cantidad_personas"])
        | valid_time_or_null("hora").isNull(),
        "past": reservation_timestamp() <= F.col("received_at"),
        "not_customer": caller_lacks_role("cliente"),
        "no_restaurant": F.isnull("owner_id"),
    }
    enriched = with_owner(with_caller(requests, tables["users"]), tables["restaurants"])
    prevalidated = materialize(
        enriched.select(
            *ARRIVAL_ORDER,
            *_FIELDS,
            "capacity",
            first_matching_label(rejection_rules).alias("refusal"),
        )
    )
    allocations = allocate_tables(
        prevalidated.where("refusal IS NULL"), tables["reservations"]
    )
    verdict = F.coalesce(
        "refusal", F.when(F.isnull("numero_mesa"), "full").otherwise(ACCEPTED)
    ).alias("verdict")
    validated = prevalidated.join(allocations, "request_id", "left").select(
        *ARRIVAL_ORDER, verdict, *_FIELDS, "numero_mesa"
    )
    return with_new_ids(validated, tables["reservations"])


def _insert_bookings(tables: WorkingTables, accepted: DataFrame) -> None:
    tables.append(
        "reservations",
        with_audit_timestamps(accepted).withColumn("estado", F.lit("reservada")),
    )


def reservation_intake(
    spark: SparkSession, source: str | Source, output: str | None = None
) -> DataFrame:
    """Validate reservation requests and, in arrival order, assign each the lowest-numbered free table for its date."""
    verdicts = process_new_requests(
        WorkingTables(spark, source, output),
        "create_reservation",
        _validate_bookings,
        _insert_bookings,
    )
    return verdicts.selectExpr(
        "request_id", "verdict", "numero_mesa", "id AS reserva_id"
    )


def _with_reservation(tables: WorkingTables, requests: DataFrame) -> DataFrame:
    reservations = tables["reservations"].select(
        F.col("id").alias("reserva_id"),
        F.col("usuario_id").alias("owner_id"),
        F.col("numero_mesa").alias("held_table"),
        is_active_reservation().alias("is_active"),
    )
    return with_caller(requests, tables["users"]).join(
        reservations, "reserva_id", "left"
    )


def _validate_cancellations(tables: WorkingTables, requests: DataFrame) -> DataFrame:
    rejection_rules = {
        "not_found": F.isnull("owner_id"),
        "no_user": F.isnull("caller_role"),
        "not_owner": caller_is_not_owner(),
        "not_active": ~F.col("is_active"),
    }
    verdict = first_matching_label(rejection_rules, CANCELLED).alias("verdict")
    validated = _with_reservation(tables, requests).select(
        *ARRIVAL_ORDER, verdict, "usuario_id", "reserva_id", "held_table"
    )
    return accept_first_per_target(
        validated, "reserva_id", otherwise="not_active", success=CANCELLED
    )


def _cancel_reservations(tables: WorkingTables, accepted: DataFrame) -> None:
    patches = accepted.selectExpr(
        *ARRIVAL_ORDER,
        "reserva_id AS id",
        "array('estado') AS sent",
        "'cancelada' AS estado",
    )
    tables.replace(
        "reservations", apply_patches(tables["reservations"], patches, ["estado"])
    )


def reservation_cancellations(
    spark: SparkSession, source: str | Source, output: str | None = None
) -> DataFrame:
    """Apply cancellation requests. A reservation can be cancelled only once, by its owner; the row is not deleted."""
    tables = WorkingTables(spark, source, output)
    verdicts = process_new_requests(
        tables,
        "cancel_reservation",
        _validate_cancellations,
        _cancel_reservations,
        success=CANCELLED,
    )
    freed_table = F.when(F.col("verdict") == CANCELLED, F.col("held_table")).alias(
        "freed_table"
    )
    return verdicts.select("request_id", "reserva_id", "verdict", freed_table)


def _judge_patches(tables: WorkingTables, requests: DataFrame) -> DataFrame:
    sets_state_or_table = supplies("estado") | (
        supplies("numero_mesa") & F.isnotnull("numero_mesa")
    )
    rejection_rules = {
        **patch_rejection_rules(
            get_violation_conditions("reservations"),
            _PATCHABLE_FIELDS,
            required=["estado"],
        ),
        "unknown_state": supplies("estado")
        & ~F.col("estado").isin(*RESERVATION_STATES),
        "not_found": F.isnull("owner_id"),
        "no_user": F.isnull("caller_role"),
        "not_owner": caller_is_not_owner() & sets_state_or_table,
    }
    verdict = first_matching_label(rejection_rules, ACCEPTED).alias("verdict")
    return _with_reservation(tables, requests).select(
        *ARRIVAL_ORDER,
        verdict,
        "usuario_id",
        F.col("reserva_id").alias("id"),
        "sent",
        *_PATCHABLE_FIELDS,
    )


def reservation_patches(
    spark: SparkSession, source: str | Source, output: str | None = None
) -> DataFrame:
    """Apply partial updates and return all reservations. An explicit null clears the field.

    Any user may change the notes, but only the owner may set the state or assign a table.
    """
    tables = WorkingTables(spark, source, output)
    return process_new_patches(
        tables, "update_reservation", _judge_patches, "reservations", _PATCHABLE_FIELDS
    )
