"""Streaming state derived from the change feed: the latest version of each order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sobremesa.functions.times import year_month
from sobremesa.sources.schemas import CHANGE_ORDER


def latest_order_versions(changes: DataFrame, *columns: str) -> DataFrame:
    """Return each order's latest change (``newest``) and all creation dates seen in its changes (``days``).

    ``max`` is unaffected by ordering or duplicates and is partially aggregated before the shuffle. Deletes stay
    in the state as tombstones, so a late-arriving older change cannot restore the order.
    """
    return changes.groupBy("pedido_id").agg(
        F.max(F.struct(*CHANGE_ORDER, "op", "fecha_creacion", *columns)).alias(
            "newest"
        ),
        F.collect_set(F.to_date("fecha_creacion")).alias("days"),
    )


def exclude_deleted_orders(versions: DataFrame) -> DataFrame:
    """Filter out deleted orders and flatten the remaining versions into order rows."""
    return versions.selectExpr("pedido_id AS id", "newest.*").where("op <> 'delete'")


def candidate_order_partitions(versions: DataFrame) -> DataFrame:
    """Return ``(pedido_id, day, year, month)`` for every date under which each order may be stored."""
    return versions.select("pedido_id", F.explode("days").alias("day")).select(
        "*", *year_month("day")
    )
