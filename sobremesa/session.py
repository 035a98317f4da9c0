"""Spark session creation and the configuration that the jobs rely on."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Name = TypeVar("Name")
Result = TypeVar("Result")

# Applied only to keys that are not already set on the session.
SQL_DEFAULTS = {
    # Split skewed join partitions across tasks even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when runtime statistics show the build side fits.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Unlike INT96, this type has column statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # JSON objects may contain duplicate keys; keep the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Streaming queries keep one state row per order or request, far more than fits on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Target on-disk input bytes per shuffle partition. The decoded data is several times larger.
BYTES_PER_PARTITION = 32 << 20
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Static settings that can only be set at application startup.
STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Share the codegen cache across all jobs and streaming queries in the application.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("sobremesa").config(
        map={**STARTUP_DEFAULTS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC to match the service, and apply defaults for unset keys."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for key, value in (SQL_DEFAULTS | _partition_size_settings(spark)).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def _partition_size_settings(spark: SparkSession) -> dict[str, str]:
    """Return shuffle settings that use every core locally, or over-partition and coalesce on a cluster.

    Coalescing to the target partition size avoids small output files.
    """
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        return {
            "spark.sql.shuffle.partitions": str(cores),
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        }
    return {
        "spark.sql.shuffle.partitions": str(max(200, 3 * cores)),
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    }


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(
        spark.conf.get(_INITIAL_PARTITIONS, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Increase the initial shuffle partition count if the input size requires it. AQE coalesces small partitions."""
    required_partitions = input_bytes // BYTES_PER_PARTITION
    if required_partitions > get_shuffle_partitions(spark):
        spark.conf.set(_INITIAL_PARTITIONS, str(required_partitions))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def run_concurrently(
    spark: SparkSession, actions: Mapping[Name, Callable[[], Result]]
) -> dict[Name, Result]:
    """Run independent Spark actions concurrently, so that small ones don't leave the cluster idle.

    Waits for all actions to finish before returning their results or raising the first failure.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = {
            name: pool.submit(copy_context().run, inherit_properties(fn))
            for name, fn in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}
