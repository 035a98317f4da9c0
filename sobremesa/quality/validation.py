"""Validation suites for stored job outputs. Each suite writes a JSON report under ``reports``.

A suite checks the tables in ``output`` without modifying them. If ``output`` is omitted, it performs
a dry run: the jobs first build their tables from the source in a scratch directory.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sobremesa.functions.states import is_home_delivery
from sobremesa.graph.model import graph_load, table_name
from sobremesa.operators import dealt_by
from sobremesa.operators.order_lines import exclude_cancelled
from sobremesa.plans.daily import ANALYSES, TASKS, get_daily_run_log, daily_refresh
from sobremesa.quality.checks import READ_ERRORS, Check, run_checks, totals
from sobremesa.session import run_concurrently
from sobremesa.sources import Source, Store, open_source
from sobremesa.sources.schemas import OPERATIONAL_TABLES, create_small_dataframe
from sobremesa.warehouse.dashboard import DASHBOARD_VIEWS
from sobremesa.warehouse.star import TABLES as STAR_TABLES

log = logging.getLogger(__name__)

# Minimum node counts for meaningful graph analysis and routing.
MINIMUM_NODES = {"Usuario": 5, "Restaurante": 3, "Producto": 5, "Pedido": 10, "Zona": 3}
REQUIRED_EDGES = (
    "REALIZO",
    "EN",
    "CONTIENE",
    "PERTENECE_A",
    "UBICADO_EN",
    "DISTANCIA_A",
)


def _source_count_check(table: str) -> Check:
    return Check(lambda source, _: source[table].count())


def _stored_count_check(table: str, minimum: int = 1) -> Check:
    return Check(lambda _, store: store.count(table), minimum)


def _stored_aggregate_check(table: str, agg_expr: str, minimum: int = 1) -> Check:
    return Check(
        lambda _, store: store.read(table).selectExpr(agg_expr).first()[0], minimum
    )


def _co_purchase_orders(_: Source, store: Store) -> int:
    lines = dealt_by(store.read(table_name("CONTIENE")).selectExpr("src AS id"), "id")
    multi_item_orders = lines.groupBy("id").count().where("count > 1")
    return multi_item_orders.join(
        exclude_cancelled(store.read(table_name("Pedido"))), "id", "left_semi"
    ).count()


def _home_deliveries(_: Source, store: Store) -> int:
    deliveries = store.read(table_name("Pedido")).where(is_home_delivery())
    return deliveries.join(
        store.read(table_name("EN")).selectExpr("src AS id"), "id", "left_semi"
    ).count()


def _task_finished_check(task: str) -> Check:
    return Check(
        lambda _, store: int(task in get_daily_run_log(store).last_run().finished)
    )


GRAPH_CHECKS = {
    **{
        label: _stored_count_check(table_name(label), minimum)
        for label, minimum in MINIMUM_NODES.items()
    },
    **{
        edge_type: _stored_count_check(table_name(edge_type))
        for edge_type in REQUIRED_EDGES
    },
    "co_purchase_orders": Check(_co_purchase_orders),
    "ordering_users": _stored_aggregate_check(
        table_name("REALIZO"), "count(DISTINCT src)"
    ),
    "home_deliveries": Check(_home_deliveries),
}
ANALYSIS_CHECKS = {
    "trends_rows": _stored_count_check("consumption_trends"),
    "trends_categories": _stored_aggregate_check(
        "consumption_trends", "count(DISTINCT categoria)", minimum=2
    ),
    "peak_rows": _stored_count_check("peak_hours"),
    "peak_distinct_hours": _stored_aggregate_check(
        "peak_hours", "count(DISTINCT hour)", minimum=2
    ),
    "growth_rows": _stored_count_check("monthly_growth"),
    "growth_values": _stored_aggregate_check(
        "monthly_growth", "count(orders_growth_pct)"
    ),
}
ANALYSIS_SAMPLES = {
    "top_trends": lambda store: store.read("consumption_trends")
    .orderBy(F.desc("revenue"), "year", "month")
    .limit(5),
    "top_peaks": lambda store: store.read("peak_hours")
    .orderBy("activity_rank", "weekday", "hour")
    .limit(5),
    "months": lambda store: store.read("monthly_growth").orderBy("year", "month"),
}
WAREHOUSE_CHECKS = {
    **{f"source.{table}": _source_count_check(table) for table in OPERATIONAL_TABLES},
    **{f"star.{table}": _stored_count_check(table) for table in STAR_TABLES},
    **{
        f"result.{table}": _stored_count_check(table)
        for table in (*ANALYSES, *DASHBOARD_VIEWS)
    },
}
REFRESH_CHECKS = {task: _task_finished_check(task) for task in TASKS}


def _prepare_storage(
    spark: SparkSession, source: str | Source, output: str | None, *jobs: Callable
) -> tuple[Source, Store]:
    """Return the source and the store to validate. In a dry run, run ``jobs`` first to populate the store."""
    tables = open_source(spark, source)
    store = Store(spark, output)
    if output is None:
        run_concurrently(
            spark, {job: partial(job, spark, tables, store.root.path) for job in jobs}
        )
    return tables, store


def graph_validation(
    spark: SparkSession, source: str | Source, output: str | None = None
) -> DataFrame:
    """Check that the stored graph has enough nodes and edges for its analyses and for routing."""
    results = run_checks(
        "graph_validation",
        GRAPH_CHECKS,
        *_prepare_storage(spark, source, output, graph_load),
    )
    return results.fillna({"observed": 0})


def analysis_validation(
    spark: SparkSession, source: str | Source, output: str | None = None
) -> DataFrame:
    """Check that the three stored analyses have enough rows and distinct values to be plausible."""
    storage = _prepare_storage(spark, source, output, *ANALYSES.values())
    return run_checks(
        "analysis_validation", ANALYSIS_CHECKS, *storage, ANALYSIS_SAMPLES
    ).fillna({"observed": 0})


def warehouse_validation(
    spark: SparkSession, source: str | Source, output: str | None = None
) -> DataFrame:
    """Check that the daily run's source, star and result tables are non-empty. Missing tables get a null count."""
    results = run_checks(
        "warehouse_validation",
        WAREHOUSE_CHECKS,
        *_prepare_storage(spark, source, output, daily_refresh),
    )
    return results.selectExpr(
        "split_part(check_name, '.', 1) AS layer",
        "split_part(check_name, '.', 2) AS table_name",
        "observed AS row_count",
        "status",
    )


def refresh_validation(
    spark: SparkSession, source: str | Source, output: str | None = None
) -> DataFrame:
    """Check in the run log that the latest daily run has finished each of its tasks."""
    return run_checks(
        "refresh_validation",
        REFRESH_CHECKS,
        *_prepare_storage(spark, source, output, daily_refresh),
    )


def validation_summary(
    spark: SparkSession, source: str | Source, output: str | None = None
) -> DataFrame:
    """Run the graph, analysis and warehouse suites sequentially and aggregate their reports into an overall result.

    If a suite produces no readable report, all of its checks count as failed.
    """
    tables, store = _prepare_storage(spark, source, output, daily_refresh, graph_load)
    suites = {
        graph_validation: GRAPH_CHECKS,
        analysis_validation: ANALYSIS_CHECKS,
        warehouse_validation: WAREHOUSE_CHECKS,
    }
    summary = {}
    for suite, checks in suites.items():
        try:
            suite(spark, tables, store.root.path)
            passed_count = store.read_report(suite.__name__)["totals"]["ok"]
        except READ_ERRORS:
            log.exception("%s left no readable report", suite.__name__)
            passed_count = 0
        summary[suite.__name__] = totals(len(checks), passed_count)
    summary["all"] = totals(
        *(
            sum(counts[metric] for counts in summary.values())
            for metric in ("checks", "ok")
        )
    )
    store.report("validation_summary", summary)
    rows = ((suite, *counts.values()) for suite, counts in summary.items())
    return create_small_dataframe(
        spark,
        rows,
        "suite string, checks bigint, ok bigint, failed bigint, passed boolean",
    )
