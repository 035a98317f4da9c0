"""Daily pipeline that refreshes the warehouse, analyses, dashboards and search index from the source tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sobremesa.analyses import consumption_trends, monthly_growth, peak_hours
from sobremesa.plans.lock import exclusive
from sobremesa.plans.runs import RunLog
from sobremesa.search.gate import CatalogWatermark
from sobremesa.search.index import SearchIndex
from sobremesa.session import run_concurrently
from sobremesa.sources import Source, Store, open_source
from sobremesa.sources.schemas import create_small_dataframe
from sobremesa.warehouse.dashboard import DASHBOARD_VIEWS, publish_dashboards
from sobremesa.warehouse.star import TABLES, Warehouse

ANALYSES = {
    "consumption_trends": consumption_trends,
    "peak_hours": peak_hours,
    "monthly_growth": monthly_growth,
}

_RUN_DIR = "runs/daily_refresh"


def _load_warehouse(tables: Source, store: Store, _: Mapping) -> dict:
    warehouse = Warehouse(store)
    warehouse.load(tables)
    warehouse.define_views()
    row_counts = run_concurrently(
        store.spark, {name: partial(store.count, name) for name in TABLES}
    )
    return {"rows_written": sum(row_counts.values())}


def _run_analysis(name: str, tables: Source, store: Store, _: Mapping) -> dict:
    ANALYSES[name](store.spark, tables, store.root.path)
    return store.read_report(name)


def _publish_dashboards(_tables: Source, store: Store, _: Mapping) -> dict:
    Warehouse(store).define_views(DASHBOARD_VIEWS)
    return {"rows_written": sum(publish_dashboards(store.spark, store).values())}


def _check_catalog(tables: Source, store: Store, _: Mapping) -> dict:
    return {
        "rows_written": 0,
        **CatalogWatermark(store).check(tables["menus"])._asdict(),
    }


def _reindex(tables: Source, store: Store, earlier: Mapping) -> dict:
    catalog_check = earlier["catalog_change_gate"]
    index = SearchIndex(store)
    if not catalog_check["refresh"]:
        return {"status": "skipped", "rows_written": 0}
    indexed_count = index.rebuild(tables["menus"])
    index.gate.advance(catalog_check["latest_update"])
    return {"rows_written": indexed_count}


TASKS = {
    "warehouse_load": _load_warehouse,
    **{name: partial(_run_analysis, name) for name in ANALYSES},
    "dashboard_tables_publish": _publish_dashboards,
    "catalog_change_gate": _check_catalog,
    "search_reindex": _reindex,
}


def get_daily_run_log(store: Store) -> RunLog:
    return RunLog(store.root / _RUN_DIR / "log")


def daily_refresh(
    spark: SparkSession,
    source: str | Source,
    output: str | None = None,
    *,
    retries: int = 3,
    retry_seconds: float = 5.0,
    lease_seconds: float = 120.0,
) -> DataFrame:
    """Refresh the warehouse, the analyses, the dashboard tables and, if the catalog changed, the search index.

    Tasks run sequentially and are idempotent, so failed tasks are retried and an interrupted run
    resumes at its first unfinished task. Another run on the same ``output`` is rejected while one is
    active, or for ``lease_seconds`` after one was killed.
    """
    tables = open_source(spark, source)
    store = Store(spark, output)
    tasks = {name: partial(task, tables, store) for name, task in TASKS.items()}
    with exclusive(store.root / _RUN_DIR / "lock", lease_seconds):
        records = get_daily_run_log(store).complete(tasks, retries, retry_seconds)
    rows = (
        (step_number, record["task"], record["status"], record["rows_written"])
        for step_number, record in enumerate(records, start=1)
    )
    return create_small_dataframe(
        spark, rows, "step int, task string, status string, rows_written bigint"
    )
