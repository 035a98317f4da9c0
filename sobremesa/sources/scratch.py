"""Working tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A result written there survives the loss of any executor, cuts the lineage of loops, and has a true
size, which Spark checks before it broadcasts the table. Spark also splits a hot join key only if it
shuffles both sides for that join, so an aggregate is written down before it is joined to its own rows.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from sobremesa.session import is_local
from sobremesa.sources.locations import Location

_scope: ContextVar[Location | None] = ContextVar("scratch_scope", default=None)
_folders: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()


def _get_scratch_root(spark: SparkSession) -> Location:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Location(spark, checkpoint_dir or tempfile.gettempdir())


def create_scratch_dir(spark: SparkSession) -> Location:
    """Create a scratch directory that is deleted when the application exits."""
    scratch_dir = _get_scratch_root(spark) / f"sobremesa-{uuid4().hex}"
    scratch_dir.file_system.mkdirs(scratch_dir.hadoop_path)
    scratch_dir.file_system.deleteOnExit(scratch_dir.hadoop_path)
    return scratch_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so that long-running streams don't accumulate them."""
    scope_dir = _get_scratch_root(spark) / f"sobremesa-{uuid4().hex}"
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        scope_dir.file_system.delete(scope_dir.hadoop_path, True)


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, using the ``reader`` session if given."""
    spark = reader or rows.sparkSession
    scope_dir = _scope.get()
    table_dir = scope_dir / uuid4().hex if scope_dir else create_scratch_dir(spark)
    rows.write.mode("append").parquet(table_dir.path)
    df = spark.read.schema(rows.schema).parquet(table_dir.path)
    _folders[df] = table_dir
    return df


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate scratch tables it created."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(materialize, compute())


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete tables returned by :func:`materialize`, e.g. from earlier iterations. Other DataFrames are ignored."""
    for df in dfs:
        if table_dir := _folders.pop(df, None):
            table_dir.file_system.delete(table_dir.hadoop_path, True)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and collect the given aggregate metrics in the same pass."""
    observation = Observation()
    df = materialize(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return df, observation.get
