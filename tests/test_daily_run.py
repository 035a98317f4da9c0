from __future__ import annotations

import time

import pytest

from sobremesa import plans, quality
from sobremesa.plans.lock import AlreadyRunning, exclusive
from sobremesa.plans.runs import RunLog
from sobremesa.plans.sql import DAILY_REFRESH
from sobremesa.search.gate import CatalogWatermark
from sobremesa.search.index import SearchIndex
from sobremesa.sources import Store
from sobremesa.sources.locations import Location
from sobremesa.warehouse.star import Warehouse
from tests.outages import Outage, inject_failure
from tests.tables import assert_tables_equal, run_query, rows


def test_failed_run_resumes_and_next_run_skips_reindex(spark, source, output):
    folder = source(
        users=[{}], restaurants=[{}], menus=[{}], reservations=[{}], food_orders=[{}]
    )
    with inject_failure(SearchIndex, "rebuild"), pytest.raises(Outage):
        plans.daily_refresh(spark, folder, output, retry_seconds=0)
    assert CatalogWatermark(Store(spark, output)).mark() is None
    failed_checks_df = quality.refresh_validation(spark, folder, output).where(
        "status = 'FAIL'"
    )
    assert rows(failed_checks_df, "check_name") == [("search_reindex",)]

    with inject_failure(Warehouse, "load"):
        assert_tables_equal(
            plans.daily_refresh(spark, folder, output, retries=0),
            run_query(folder, DAILY_REFRESH),
        )

    first_run = rows(run_query(folder, DAILY_REFRESH))
    second_run = rows(plans.daily_refresh(spark, folder, output))
    assert second_run == [*first_run[:6], (7, "search_reindex", "skipped", 0)]


@pytest.mark.parametrize("failures", [3, 4])
def test_failing_task_retries_three_times_then_blocks_downstream_task(
    spark, output, failures
):
    calls = []

    def flaky_task(_):
        calls.append("flaky")
        if len(calls) <= failures:
            raise Outage
        return {}

    log = RunLog(Location(spark, output))
    tasks = {"flaky": flaky_task, "next": lambda _: calls.append("next") or {}}
    if failures == 3:
        assert [record["attempt"] for record in log.complete(tasks, 3, 0)] == [4, 1]
    else:
        with pytest.raises(Outage):
            log.complete(tasks, 3, 0)
        assert calls == ["flaky"] * 4


def test_rejects_concurrent_run(spark, empty, output):
    with exclusive(
        Location(spark, output) / "runs/daily_refresh/lock", 60
    ), pytest.raises(AlreadyRunning):
        plans.daily_refresh(spark, empty, output)


def test_stale_lock_expires_and_active_lock_is_renewed(spark, output):
    lock_dir = Location(spark, output)
    (lock_dir / 1).write_text()
    with pytest.raises(AlreadyRunning), exclusive(lock_dir, 60):
        pass
    time.sleep(1.1)
    with exclusive(lock_dir, 0.1):
        acquired_at = (lock_dir / 2).modified_at()
        time.sleep(1.5)
        assert (lock_dir / 2).modified_at() > acquired_at
