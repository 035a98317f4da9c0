"""Run a suite of data quality checks and report the results."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from sobremesa.session import run_concurrently
from sobremesa.sources import Source, Store
from sobremesa.sources.schemas import create_small_dataframe

# Exceptions raised when a table or report is missing or corrupt.
READ_ERRORS = (PySparkException, Py4JJavaError, OSError, ValueError, KeyError)


class Check(NamedTuple):
    """A check that passes if ``measure(source, store)`` returns at least ``minimum``."""

    measure: Callable[[Source, Store], int]
    minimum: int = 1


def _run_check(name: str, check: Check, source: Source, store: Store) -> dict:
    try:
        observed, error = check.measure(source, store), None
    except READ_ERRORS as exc:
        observed, error = None, str(exc).partition("\n")[0]
    status = "OK" if error is None and observed >= check.minimum else "FAIL"
    return {
        "check_name": name,
        "observed": observed,
        "minimum": check.minimum,
        "status": status,
        "error": error,
    }


def _collect_sample(
    rows: Callable[[Store], DataFrame], store: Store
) -> list[dict] | None:
    try:
        return [row.asDict() for row in rows(store).collect()]
    except READ_ERRORS:
        return None


def totals(num_checks: int, num_passed: int) -> dict:
    return {
        "checks": num_checks,
        "ok": num_passed,
        "failed": num_checks - num_passed,
        "passed": num_passed == num_checks,
    }


def run_checks(
    suite: str,
    checks: Mapping[str, Check],
    source: Source,
    store: Store,
    samples: Mapping[str, Callable[[Store], DataFrame]] | None = None,
) -> DataFrame:
    """Run all checks and write the suite's report, including sample rows from ``samples``.

    An unreadable table fails its check with a null ``observed`` value and does not stop the other checks.
    """
    check_tasks = {
        name: partial(_run_check, name, check, source, store)
        for name, check in checks.items()
    }
    sample_tasks = {
        name: partial(_collect_sample, read_sample, store)
        for name, read_sample in (samples or {}).items()
    }
    results = run_concurrently(store.spark, check_tasks | sample_tasks)
    check_results = [results.pop(name) for name in checks]
    num_passed = sum(result["status"] == "OK" for result in check_results)
    store.report(
        suite,
        {
            "totals": totals(len(check_results), num_passed),
            "checks": check_results,
            "samples": results,
        },
    )
    schema = "check_name string, observed bigint, minimum bigint, status string, error string"
    return create_small_dataframe(
        store.spark, (result.values() for result in check_results), schema
    ).drop("error")
