"""Persistent ledger of verdicts that provides exactly-once request processing across runs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sobremesa.operators.merging import apply_patches
from sobremesa.service.requests import ACCEPTED, read_requests
from sobremesa.session import run_concurrently
from sobremesa.sources.locations import Journal
from sobremesa.sources.working import WorkingTables

# Returns each request with its verdict and all columns needed to apply it.
ValidateFn = Callable[[WorkingTables, DataFrame], DataFrame]
# Applies the accepted requests to the working tables.
ApplyFn = Callable[[WorkingTables, DataFrame], None]


def ledger_table_name(kind: str) -> str:
    """Return the name of the table that stores the verdicts for a request kind."""
    return f"verdicts/{kind}"


def process_new_requests(
    tables: WorkingTables,
    kind: str,
    validate_fn: ValidateFn,
    apply_fn: ApplyFn,
    success: str = ACCEPTED,
) -> DataFrame:
    """Validate and apply the unprocessed requests of one kind, and return the verdicts from all runs.

    Each run writes its verdicts as a numbered batch before modifying any table, then marks the batch as
    applied. If it fails in between, the next run first replays that batch with the
    same verdicts and ids, so ``apply_fn`` must be idempotent.
    """
    store = tables.store
    ledger = ledger_table_name(kind)
    commit_log = Journal(store.root / ledger / "_applied")

    def commit_batch(batch_id: int) -> None:
        verdicts = store.read(f"{ledger}/batch={batch_id}")
        is_accepted = F.col("verdict") == success
        accepted = verdicts.where(is_accepted)
        rejected = verdicts.where(~is_accepted)
        writes = {
            "rejected": partial(
                store.write, f"rejected_requests/{kind}/batch={batch_id}", rejected
            )
        }
        # The first run always creates its tables. Later runs skip the rewrite if nothing was accepted.
        if batch_id == 1 or not accepted.isEmpty():
            writes["granted"] = partial(apply_fn, tables, accepted)
        commit_log.append(
            {
                "batch": batch_id,
                "rejected": run_concurrently(tables.spark, writes)["rejected"],
            }
        )

    batch_id = commit_log.last_number() + 1
    if store.exists(f"{ledger}/batch={batch_id}"):
        commit_batch(batch_id)
        batch_id += 1
    requests = read_requests(tables.source, kind)
    if batch_id > 1:
        processed = store.read(ledger, "request_id bigint, batch int").where(
            F.col("batch") < batch_id
        )
        requests = requests.join(processed, "request_id", "left_anti")
    validated = validate_fn(tables, requests)
    store.write(f"{ledger}/batch={batch_id}", validated)
    commit_batch(batch_id)
    return store.read(ledger, validated.schema.toNullable().toDDL()).drop("batch")


def process_new_patches(
    tables: WorkingTables,
    kind: str,
    validate_fn: ValidateFn,
    table: str,
    fields: Sequence[str],
) -> DataFrame:
    """Apply partial updates to a table, and return each row's fields and its count of accepted ``patches``."""

    def patch_table(_: WorkingTables, accepted: DataFrame) -> None:
        tables.replace(table, apply_patches(tables[table], accepted, fields))

    verdicts = process_new_requests(tables, kind, validate_fn, patch_table)
    patch_counts = (
        verdicts.where(F.col("verdict") == ACCEPTED)
        .groupBy("id")
        .agg(F.count("*").alias("patches"))
    )
    patched = tables[table].join(patch_counts, "id", "left").fillna({"patches": 0})
    return patched.select("id", *fields, "patches", "fecha_actualizacion")
