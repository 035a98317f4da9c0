"""Merge operations for tables keyed by ``id``: upserts, partial updates and id generation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def classify_upserts(
    changes: DataFrame, target: DataFrame, preserved_columns: Sequence[str]
) -> DataFrame:
    """Classify each change as an insert or an update of the target. Expects one change per id.

    Adds ``outcome`` (inserted or updated) and ``stored_at``, the existing row's last update time.
    For updates, ``preserved_columns`` keep the values of the existing row.
    """
    existing = target.select(
        "id",
        F.struct(*preserved_columns).alias("_stored"),
        F.col("fecha_actualizacion").alias("stored_at"),
    )
    is_new = F.isnull("_stored")
    return (
        changes.join(existing, "id", "left")
        .withColumns(
            {
                name: F.when(is_new, F.col(name)).otherwise(F.col("_stored")[name])
                for name in preserved_columns
            }
        )
        .withColumn("outcome", F.when(is_new, "inserted").otherwise("updated"))
        .drop("_stored")
    )


def upsert(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge one change per id into the target. A change whose ``outcome`` is deleted removes the row.

    The target is joined only to the changed ids, so a small batch does not shuffle it.
    """
    unchanged = target.join(changes.select("id"), "id", "left_anti")
    return unchanged.unionByName(
        changes.where("outcome <> 'deleted'").select(*target.columns)
    )


def with_merge_outcome(merged: DataFrame, changes: DataFrame) -> DataFrame:
    """Add each row's merge ``outcome``, defaulting to ``kept`` for rows without a change."""
    return merged.join(changes.select("id", "outcome"), "id", "left").fillna(
        {"outcome": "kept"}
    )


def supplies(field: str) -> Column:
    """Return whether a patch's ``sent`` array contains the field. The result is never null."""
    return F.array_contains("sent", field).eqNullSafe(True)


def apply_patches(
    target: DataFrame, patches: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Set each field to the latest value supplied by a patch, including explicit nulls.

    Patches have the row's ``id``, ``sent``, ``received_at``, ``request_id`` and the fields. They are
    partially aggregated by id before the shuffle, so a row can have any number of patches.
    """
    arrival_order = F.struct("received_at", "request_id")
    latest_values = patches.groupBy("id").agg(
        F.max("received_at").alias("_patched_at"),
        *(
            F.max_by(F.struct(name), F.when(supplies(name), arrival_order)).alias(
                f"_{name}"
            )
            for name in fields
        ),
    )
    update_exprs = {
        name: F.expr(f"if(_{name} IS NULL, {name}, _{name}.{name})") for name in fields
    }
    update_exprs["fecha_actualizacion"] = F.coalesce(
        "_patched_at", "fecha_actualizacion"
    )
    return (
        target.join(latest_values, "id", "left")
        .withColumns(update_exprs)
        .select(*target.columns)
    )


def last_id(df: DataFrame) -> Column:
    """Return the maximum id, or 0 for an empty table, as the offset for generating new ids."""
    return df.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
