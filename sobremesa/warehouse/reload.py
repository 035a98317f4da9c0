"""Incremental reload of monthly order-line fact partitions, for when a full load would take too long."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sobremesa.functions.money import line_amount, money_sum
from sobremesa.functions.times import MONTH_COLUMNS, timestamp_literal
from sobremesa.sources import Source, Store, open_source
from sobremesa.sources.locations import Journal
from sobremesa.sources.schemas import conform_to_schema
from sobremesa.warehouse.facts import fact_order_lines
from sobremesa.warehouse.star import DIMENSIONS, TABLES, Warehouse

_TABLE = "fact_order_lines"
_RELOADED_LINE_SCHEMA = f"{TABLES[_TABLE].schema}, load_no int"


def reload_months(
    store: Store, orders: DataFrame, menus: DataFrame, load_no: int
) -> int:
    """Overwrite each month partition with lines in ``orders``, tagging the rows with ``load_no``.

    Other partitions are untouched, and an interrupted reload is safe to rerun.
    """
    order_lines = fact_order_lines(orders, menus).withColumn("load_no", F.lit(load_no))
    return store.write_partitions(
        _TABLE, conform_to_schema(order_lines, _RELOADED_LINE_SCHEMA), MONTH_COLUMNS
    )


def summarise_stored_months(store: Store) -> DataFrame:
    """Return totals per month partition and the ``load_no`` that wrote it (null after a full load)."""
    return (
        store.read(_TABLE, _RELOADED_LINE_SCHEMA)
        .groupBy(*MONTH_COLUMNS)
        .agg(
            F.max("load_no").alias("load_no"),
            F.count("*").alias("lines"),
            F.sum("is_first_line").alias("orders"),
            money_sum(line_amount()).alias("revenue"),
        )
    )


def recent_months_reload(
    spark: SparkSession, source: str | Source, output: str | None = None, *, since: str
) -> DataFrame:
    """Reload order-line facts starting at the month containing ``since``, and summarise all stored months.

    Dimensions are also loaded so that the new facts' time, user, product and restaurant keys resolve.
    """
    tables = open_source(spark, source)
    store = Store(spark, output)
    journal = Journal(store.root / "runs/recent_months_reload")
    orders = tables["food_orders"].where(
        F.col("fecha_creacion") >= F.date_trunc("month", timestamp_literal(since))
    )
    journal.append(
        {
            "since": since,
            "lines": reload_months(
                store, orders, tables["menus"], journal.last_number() + 1
            ),
        }
    )
    Warehouse(store).load(tables, DIMENSIONS)
    return summarise_stored_months(store)
