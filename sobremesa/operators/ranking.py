"""Row numbers, running totals, ranks and top-k selection.

A plain window function shuffles each group to a single task, or the whole table if the window is
unpartitioned. These operators produce the same results without that bottleneck.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sobremesa.sources.scratch import materialize


def _range_partition(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort the rows. ``_slice`` is the partition id and ``_serial`` increments within it.

    Range boundaries come from sampling, so the result is materialized to keep them the same for every reader.
    """
    sorted_df = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return materialize(
        sorted_df.withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )


def _partition_offset(value_column: str, group_by: Sequence[str]) -> Column:
    return F.sum(value_column).over(
        Window.partitionBy(*group_by).orderBy("_slice")
    ) - F.col(value_column)


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add consecutive row numbers within each group, starting at 1.

    A large group spans many partitions, each of which needs only the group's row count in the
    preceding partitions. ``order_by`` must be a total order, and group keys must not be null.
    """
    partitioned = _range_partition(df, [*group_by, *order_by])
    join_keys = ["_slice", *group_by]
    offsets = (
        partitioned.groupBy(*join_keys)
        .agg(F.count("*").alias("_rows"), F.min("_serial").alias("_first"))
        .select(
            *join_keys,
            (_partition_offset("_rows", group_by) - F.col("_first") + 1).alias(
                "_shift"
            ),
        )
    )
    if not group_by:
        offsets = F.broadcast(offsets)  # Only one row per shuffle partition.
    return partitioned.join(offsets, join_keys).select(
        *df.columns, F.expr("_serial + _shift").alias(name)
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], value_column: str, name: str
) -> DataFrame:
    """Add each row's ``position`` in a total order and the inclusive cumulative sum of ``value_column``."""
    partitioned = _range_partition(df, order_by)
    offsets = (
        partitioned.groupBy("_slice")
        .agg(F.count("*").alias("_rows"), F.sum(value_column).alias("_sum"))
        .select(
            "_slice",
            *(
                _partition_offset(column, ()).alias(column)
                for column in ("_rows", "_sum")
            ),
        )
    )
    partition_window = Window.partitionBy("_slice").orderBy("_serial")
    # The offsets are safe to broadcast: one row per shuffle partition.
    return partitioned.join(F.broadcast(offsets), "_slice").select(
        *df.columns,
        (F.col("_rows") + F.row_number().over(partition_window)).alias("position"),
        (F.col("_sum") + F.sum(value_column).over(partition_window)).alias(name),
    )


def with_count_rank(
    df: DataFrame, count_column: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``rank`` by descending count within each group. Ties share a rank and leave gaps, as in SQL ``RANK``.

    Only the distinct counts are ranked. Counts that sum to n have fewer than sqrt(2n) + 1 distinct
    values, so the window stays small even for large groups.
    """
    df = materialize(df)
    join_keys = [*group_by, count_column]
    cumulative_rows = F.sum("_tied").over(
        Window.partitionBy(*group_by).orderBy(F.desc(count_column))
    )
    ranks = (
        df.groupBy(*join_keys)
        .agg(F.count("*").alias("_tied"))
        .select(*join_keys, (cumulative_rows - F.col("_tied") + 1).alias("rank"))
    )
    return df.join(ranks, join_keys).select(*df.columns, "rank")


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows with their ``rank``. Each task emits only its local top ``k``."""
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("rank"), "*"
    )


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``rank``.

    Spark applies the limit before the shuffle (for ``k`` up to 1,000 by default), so even the
    largest group shuffles only ``k`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


def latest(df: DataFrame, key: str, version_columns: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key``, keeping the latest row according to ``version_columns``."""
    return top_k_per_group(
        df, [key], [F.desc(name) for name in version_columns], 1
    ).drop("rank")
