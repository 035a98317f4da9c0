"""Apply the backlog of logged write requests, one kind at a time, to one working copy of the operational tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from sobremesa import service
from sobremesa.operators import union_all
from sobremesa.plans.lock import exclusive
from sobremesa.plans.runs import RunLog
from sobremesa.service.ledger import ledger_table_name
from sobremesa.service.requests import ACCEPTED
from sobremesa.service.reservations import CANCELLED
from sobremesa.sources import Source, Store, open_source

_RUN_DIR = "runs/request_backlog_apply"
# Ledger columns needed for the outcomes. An explicit schema avoids a schema inference job per ledger.
_VERDICT_SCHEMA = (
    "request_id bigint, verdict string, id bigint, total double, numero_mesa int"
)
_NEW_ID_EXPR = f"if(verdict = '{ACCEPTED}', id, NULL) AS new_id"


class Step(NamedTuple):
    """A pipeline step: its job, request kind, select expressions describing created rows, and success verdict."""

    job: Callable[..., DataFrame]
    kind: str
    created: tuple[str, ...] = ()
    success: str = ACCEPTED


# Dependency order: accounts precede the entities they own, and price changes and cancellations precede
# the orders and reservations that depend on them.
STEPS = (
    Step(service.user_signups, "create_user", (_NEW_ID_EXPR,)),
    Step(service.user_patches, "update_user"),
    Step(service.user_deactivations, "deactivate_user"),
    Step(service.restaurant_registrations, "create_restaurant", (_NEW_ID_EXPR,)),
    Step(service.restaurant_patches, "update_restaurant"),
    Step(service.menu_intake, "create_menu", (_NEW_ID_EXPR,)),
    Step(service.menu_patches, "update_menu"),
    Step(service.reservation_cancellations, "cancel_reservation", success=CANCELLED),
    Step(service.reservation_patches, "update_reservation"),
    Step(
        service.reservation_intake, "create_reservation", (_NEW_ID_EXPR, "numero_mesa")
    ),
    Step(service.order_intake, "create_order", (_NEW_ID_EXPR, "total")),
    Step(service.restaurant_cascade_delete, "delete_restaurant"),
)


def _run(step: Step, tables: Source, store: Store, _: Mapping) -> dict:
    step.job(store.spark, tables, store.root.path)
    return {"requests": store.count(ledger_table_name(step.kind))}


def _read_step_outcomes(store: Store, step_number: int, step: Step) -> DataFrame:
    return store.read(ledger_table_name(step.kind), _VERDICT_SCHEMA).selectExpr(
        f"{step_number} AS step",
        f"'{step.job.__name__}' AS task",
        "request_id",
        "verdict",
        f"verdict = '{step.success}' AS applied",
        *step.created,
    )


def request_backlog_apply(
    spark: SparkSession,
    source: str | Source,
    output: str | None = None,
    *,
    retries: int = 3,
    retry_seconds: float = 5.0,
    lease_seconds: float = 120.0,
) -> DataFrame:
    """Apply the logged write requests in twelve steps and return whether each was applied and what it created.

    Each step reads the tables as the previous step left them, regardless of request timestamps. An interrupted
    run resumes at its first unfinished step, and no request is applied twice. The five tables are stored in
    ``output``, along with ``rejected_backlog``, which lists the task and reason for each rejected request.
    """
    tables = open_source(spark, source)
    store = Store(spark, output)
    tasks = {step.job.__name__: partial(_run, step, tables, store) for step in STEPS}
    with exclusive(store.root / _RUN_DIR / "lock", lease_seconds):
        RunLog(store.root / _RUN_DIR / "log").complete(tasks, retries, retry_seconds)
        outcomes = union_all(
            _read_step_outcomes(store, step_number, step)
            for step_number, step in enumerate(STEPS, start=1)
        )
        rejected = outcomes.where("NOT applied").selectExpr(
            "step", "task", "request_id", "verdict AS reason"
        )
        store.publish("rejected_backlog", rejected)
    return outcomes.select(
        "step", "task", "request_id", "applied", "new_id", "total", "numero_mesa"
    )
