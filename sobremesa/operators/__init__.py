"""DataFrame operators that keep partitions balanced under key skew."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame

from sobremesa.session import get_shuffle_partitions


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan with few partitions by a unique key, so expensive text processing can use idle cores.

    A table that is already large enough to keep the cluster busy is not shuffled.
    """
    num_partitions = df.rdd.getNumPartitions()
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(min(num_cores, 8 * num_partitions), key)
        if 0 < 4 * num_partitions <= num_cores
        else df
    )


def dealt_by(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by high-cardinality keys, using an explicit partition count that scales with the input.

    Without an explicit count, AQE coalesces partitions by compressed size. That leaves a few tasks with millions of
    rows each, too many for a step that explodes rows, is expensive per row, or keeps nearly all rows in a hash table.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)
