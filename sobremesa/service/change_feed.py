"""Apply the change data capture (CDC) feed to the stored orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sobremesa.functions.rules import first_matching_label
from sobremesa.operators.merging import classify_upserts, upsert, with_merge_outcome
from sobremesa.operators.ranking import latest
from sobremesa.sources import Source
from sobremesa.sources.schemas import CHANGE_ORDER
from sobremesa.sources.scratch import materialize_with_metrics
from sobremesa.sources.working import WorkingTables

_OUTCOMES = ("inserted", "updated", "deleted", "stale", "absent")


def orders_upsert(
    spark: SparkSession, source: str | Source, output: str | None = None
) -> DataFrame:
    """Apply the latest change for each order, regardless of arrival order, and return the merged table.

    A change that is no newer than the stored row is skipped as ``stale``, so replaying the feed is idempotent.
    The report counts each outcome; ``absent`` counts deletes of orders that are not in the target table.
    """
    tables = WorkingTables(spark, source, output)
    target = tables["food_orders"]
    latest_changes = latest(
        tables.source["order_changes"], "pedido_id", CHANGE_ORDER
    ).withColumnRenamed("pedido_id", "id")
    outcome_overrides = {
        "stale": F.expr("fecha_actualizacion <= stored_at"),
        "absent": F.expr("op = 'delete' AND stored_at IS NULL"),
        "deleted": F.expr("op = 'delete'"),
    }
    outcome = F.coalesce(first_matching_label(outcome_overrides), "outcome")
    changes, outcome_counts = materialize_with_metrics(
        classify_upserts(latest_changes, target, ["fecha_creacion"]).withColumn(
            "outcome", outcome
        ),
        **{name: F.count_if(F.col("outcome") == name) for name in _OUTCOMES},
    )
    applied_changes = changes.where("outcome NOT IN ('stale', 'absent')")
    merged = tables.replace("food_orders", upsert(target, applied_changes))
    tables.store.report("orders_upsert", outcome_counts)
    return with_merge_outcome(merged, applied_changes)
