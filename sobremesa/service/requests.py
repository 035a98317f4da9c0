"""Shared helpers for reading the request log, identifying callers and resolving conflicting requests."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sobremesa.functions.rules import any_of
from sobremesa.functions.times import audit_timestamps
from sobremesa.operators.merging import last_id, supplies
from sobremesa.operators.ranking import top_k_per_group, with_row_number
from sobremesa.service.email_claims import find_rejected_claims
from sobremesa.sources import Source
from sobremesa.sources.schemas import request_log_table
from sobremesa.sources.scratch import materialize

ACCEPTED = "accepted"
ARRIVAL_ORDER = ("received_at", "request_id")


def read_requests(tables: Source, kind: str) -> DataFrame:
    """Read the requests of one kind, deduplicated by ``request_id``, with the body flattened into columns."""
    request_log = tables[request_log_table(kind)]
    return (
        request_log.where(F.col("kind") == kind)
        .select("*", "body.*")
        .drop("body")
        .dropDuplicates(["request_id"])
    )


def with_caller(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Add the lower-cased ``caller_role`` and ``caller_email``, which are null for an unknown caller."""
    callers = users.selectExpr(
        "id AS usuario_id", "lower(rol) AS caller_role", "lower(email) AS caller_email"
    )
    return requests.join(callers, "usuario_id", "left")


def with_owner(requests: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Add the restaurant's ``owner_id`` and ``capacity`` (table count), which are null for an unknown restaurant."""
    owners = restaurants.selectExpr(
        "id AS restaurante_id", "admin_id AS owner_id", "total_mesas AS capacity"
    )
    return requests.join(owners, "restaurante_id", "left")


def caller_lacks_role(role: str) -> Column:
    return ~F.col("caller_role").eqNullSafe(role)


def caller_is_not_owner() -> Column:
    return F.col("usuario_id") != F.col("owner_id")


def ownership_rejection_rules() -> dict[str, Column]:
    """Return rules that reject every caller except the admin who owns the restaurant."""
    return {
        "not_admin": caller_lacks_role("admin"),
        "no_restaurant": F.isnull("owner_id"),
        "not_owner": caller_is_not_owner(),
    }


def patch_rejection_rules(
    field_rules: Mapping[str, Column], fields: Sequence[str], required: Sequence[str]
) -> dict[str, Column]:
    """Return rules that reject empty or invalid partial updates. Only the supplied fields are validated."""
    rule_violations = [
        supplies(name) & field_rules[name] for name in fields if name in field_rules
    ]
    null_violations = [supplies(name) & F.isnull(name) for name in required]
    return {
        "empty": ~any_of(*map(supplies, fields)),
        "invalid": any_of(*rule_violations, *null_violations),
    }


def accept_first_per_target(
    validated: DataFrame, target_key: str, otherwise: str, success: str = ACCEPTED
) -> DataFrame:
    """Accept only the first successful request per ``target_key``; later successes get the ``otherwise`` verdict."""
    validated = materialize(validated)
    is_accepted = F.col("verdict") == success
    first_requests = top_k_per_group(
        validated.where(is_accepted), [target_key], ARRIVAL_ORDER, 1
    ).select("request_id", "rank")
    verdict = F.when(is_accepted & F.isnull("rank"), otherwise).otherwise(
        F.col("verdict")
    )
    return (
        validated.join(first_requests, "request_id", "left")
        .withColumn("verdict", verdict)
        .drop("rank")
    )


def with_new_ids(validated: DataFrame, existing: DataFrame) -> DataFrame:
    """Assign each accepted request a sequential ``id`` in arrival order, starting after the last existing id."""
    numbered = with_row_number(validated, ARRIVAL_ORDER, ["verdict"], "id")
    return numbered.withColumn(
        "id", F.when(F.col("verdict") == ACCEPTED, last_id(existing) + F.col("id"))
    )


def enforce_unique_emails(validated: DataFrame, existing: DataFrame) -> DataFrame:
    """Reject otherwise valid requests whose e-mail is already in use, and assign new ids to those still accepted.

    The first request for an unused e-mail is accepted. ``id`` identifies the new or existing row with that e-mail.
    """
    validated = materialize(validated)
    existing_holders = existing.groupBy("email").agg(F.min("id").alias("id"))
    first_claims = top_k_per_group(
        validated.where(F.col("verdict") == ACCEPTED), ["email"], ARRIVAL_ORDER, 1
    )
    new_holders = first_claims.join(existing_holders, "email", "left_anti").select(
        "email", "verdict", *ARRIVAL_ORDER
    )
    email_holders = (
        with_new_ids(new_holders, existing)
        .selectExpr("email", "id", "request_id AS winner")
        .unionByName(existing_holders, allowMissingColumns=True)
        .withColumn("verdict", F.lit(ACCEPTED))
    )
    is_taken = F.expr("id IS NOT NULL AND winner IS DISTINCT FROM request_id")
    return (
        validated.join(email_holders, ["email", "verdict"], "left")
        .withColumn(
            "verdict", F.when(is_taken, "email_taken").otherwise(F.col("verdict"))
        )
        .drop("winner")
    )


def validate_email_changes(patches: DataFrame, existing: DataFrame) -> DataFrame:
    """Reject otherwise valid patches that would change a row's e-mail to one used by another row.

    Unused e-mails are assigned in arrival order. An e-mail released by one row is available to any later patch.
    """
    patches = materialize(patches)
    claims = patches.where((F.col("verdict") == ACCEPTED) & supplies("email"))
    rejected = find_rejected_claims(claims, existing, ARRIVAL_ORDER).withColumn(
        "denial", F.lit("email_taken")
    )
    validated = patches.join(rejected, "request_id", "left")
    return validated.withColumn("verdict", F.coalesce("denial", "verdict")).drop(
        "denial"
    )


def with_audit_timestamps(accepted: DataFrame) -> DataFrame:
    """Add audit timestamp columns to accepted requests, using ``received_at`` as the creation time."""
    return accepted.withColumns(audit_timestamps("received_at"))
