"""Helpers for running streaming queries and writing their micro-batches idempotently."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from sobremesa.functions.times import MONTH_COLUMNS
from sobremesa.sources import Store
from sobremesa.sources.locations import Journal
from sobremesa.sources.schemas import conform_to_schema, create_small_dataframe
from sobremesa.sources.scratch import materialize, scratch_scope

# Compaction threshold: readers merge the changes of at most this many batches.
FOLD_AFTER_BATCHES = 100


def foreach_batch_writer(
    updates: DataFrame, process_batch: Callable[[DataFrame], object]
) -> DataStreamWriter:
    """Pass each micro-batch of new or updated rows to ``process_batch``. A batch may be replayed after a restart.

    The batch is materialized once and passed on in the job's own session, because the streaming session
    disables adaptive query execution and therefore skew join handling.
    """
    spark = updates.sparkSession

    def on_batch(batch_df: DataFrame, _: int) -> None:
        with scratch_scope(spark):
            process_batch(materialize(batch_df, spark))

    return updates.writeStream.outputMode("update").foreachBatch(on_batch)


def run_streams(
    store: Store, writers: Mapping[str, DataStreamWriter], every: str | None
) -> None:
    """Run streaming queries concurrently, each from its checkpoint, until all finish or one fails."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    active_queries = []
    try:
        for name, writer in writers.items():
            checkpoint = store.root / "checkpoints" / name
            active_queries.append(
                writer.option("checkpointLocation", checkpoint.path)
                .trigger(**trigger)
                .start()
            )
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


class MonthlyTable:
    """A merge-on-read Parquet table, partitioned by year and month, that supports upserts by ``key``.

    Each batch writes only its own rows and tombstones for stale keys to ``<name>_changes``, and :meth:`read`
    merges them with the base table. Changes are periodically compacted into the affected partitions. A journal
    tracks the number of committed batches, so each batch becomes visible atomically and is safe to replay.
    """

    def __init__(self, store: Store, name: str, ddl: str, key: Sequence[str]) -> None:
        self._store = store
        self._name = name
        self._key = list(key)
        self._columns = ddl
        self._ddl = f"{ddl}, year int, month int"
        self._changes = f"{name}_changes"
        self._aside = f"checkpoints/{name}_folded"
        self._journal = _get_journal(store, name)

    @classmethod
    def open(cls, store: Store, name: str) -> MonthlyTable:
        """Open an existing table using the schema and key recorded in its journal."""
        state = _get_journal(store, name).last()
        if state is None:
            raise FileNotFoundError(f"there is no table {name} in {store.root}")
        return cls(store, name, state["columns"], state["key"])

    def read(self) -> DataFrame:
        """Return the current rows, with pending changes applied."""
        state = self._journal.last()
        if state is None:
            return create_small_dataframe(self._store.spark, [], self._ddl)
        base_df = self._store.read(self._name, self._ddl)
        if state["folding"]:
            return base_df.where(~_month_key().isin(state["folding"])).union(
                self._store.read(self._aside, self._ddl)
            )
        if not state["pending"]:
            return base_df
        changes = self._pending(state["pending"])
        latest_batches = changes.groupBy(*self._key).agg(F.max("batch").alias("newest"))
        versions = base_df.withColumn("batch", F.lit(0)).unionByName(
            changes.where("is_row").drop("is_row")
        )
        return (
            versions.join(latest_batches, self._key, "left")
            .where("batch = coalesce(newest, 0)")
            .select(*base_df.columns)
        )

    def read_months_of(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions matching the ``year`` and ``month`` values in ``rows``."""
        return self.read().where(_month_key().isin(_collect_months(rows)))

    def upsert(self, rows: DataFrame, stale_keys: DataFrame | None = None) -> None:
        """Write ``rows``, removing all existing rows whose key appears in ``rows`` or ``stale_keys``.

        ``stale_keys`` lists each key with every month partition that may hold its old rows. It can be omitted if
        keys never move to another month and never have all their rows deleted.
        """
        rows = conform_to_schema(rows, self._ddl)
        state = self._settled()
        if state is None:
            self._write(rows)
            self._note(pending=0, allowance=self._store.count(self._name))
            return
        changes = rows.withColumn("is_row", F.lit(True))
        batch_number = state["pending"] + 1
        if stale_keys is not None:
            tombstones = stale_keys.selectExpr(
                *self._key, *MONTH_COLUMNS, "false AS is_row"
            )
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        rows_written = self._store.write(
            f"{self._changes}/batch={batch_number}", changes.hint("rebalance")
        )
        self._note(pending=batch_number, allowance=state["allowance"] - rows_written)
        if batch_number >= FOLD_AFTER_BATCHES or rows_written > state["allowance"]:
            self.fold()

    def fold(self) -> None:
        """Compact pending changes into the affected month partitions, staging the merged rows first."""
        state = self._settled()
        if state and state["pending"]:
            months = _collect_months(self._pending(state["pending"]))
            self._store.write(self._aside, self.read().where(_month_key().isin(months)))
            self._note(pending=0, folding=months)
            self._settled()

    def _settled(self) -> dict | None:
        """Finish any in-progress compaction and return the table's state."""
        state = self._journal.last()
        if state and state["folding"]:
            compacted_df = self._store.read(self._aside, self._ddl)
            for empty_month in set(state["folding"]) - self._write(compacted_df):
                partition = (
                    f"{self._name}/year={empty_month // 100}/month={empty_month % 100}"
                )
                self._store.write(partition, compacted_df.drop(*MONTH_COLUMNS).limit(0))
            self._note(pending=0, allowance=self._store.count(self._name))
        return self._journal.last()

    def _pending(self, num_batches: int) -> DataFrame:
        return self._store.read(
            self._changes, f"{self._ddl}, is_row boolean, batch int"
        ).where(f"batch <= {num_batches}")

    def _note(
        self, pending: int, allowance: int = 0, folding: Sequence[int] = ()
    ) -> None:
        """Record the committed batch count and how many more changes are allowed before they outnumber the base rows."""
        progress = {
            "pending": pending,
            "allowance": allowance,
            "folding": list(folding),
        }
        self._journal.append({"columns": self._columns, "key": self._key, **progress})

    def _write(self, rows: DataFrame) -> set[int]:
        """Overwrite the month partitions present in ``rows`` and return their month keys."""
        observation = Observation()
        rows = rows.hint("rebalance", *MONTH_COLUMNS).observe(
            observation, F.collect_set(_month_key()).alias("months")
        )
        return (
            set(observation.get["months"])
            if self._store.write_partitions(self._name, rows, MONTH_COLUMNS)
            else set()
        )


def _get_journal(store: Store, name: str) -> Journal:
    return Journal(store.root / f"checkpoints/{name}_journal")


def _collect_months(rows: DataFrame) -> list[int]:
    """Return the distinct months as ``yyyyMM``. Their low cardinality makes them safe to collect to the driver."""
    return sorted(rows.agg(F.collect_set(_month_key())).first()[0])


def _month_key() -> Column:
    return F.col("year") * 100 + F.col("month")
