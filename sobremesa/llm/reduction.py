"""Reduce a DataFrame to one fixed-size array, such as a table of hashed counts or a matrix product."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sobremesa.llm.corpus import get_target_parallelism

STRIPE_CELLS = 1 << 13
_STRIPE_SCHEMA = "start long, cells binary"


def _serialize_stripe(start: int, cells: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array([start], pa.int64()), pa.array([cells.tobytes()])], ["start", "cells"]
    )


def reduce_to_array(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
    dtype: type,
    merge: np.ufunc = np.add,
) -> np.ndarray:
    """Aggregate each partition into a zero-initialized array with ``accumulate``, then ``merge`` the partial arrays.

    The arrays are merged stripe by stripe on the executors, so only one array is collected to the driver. The
    number of partial arrays scales with the cluster size, not the input size.
    """

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        acc = np.zeros(shape, dtype)
        for batch in batches:
            accumulate(acc, batch)
        for start in range(0, acc.size, STRIPE_CELLS):
            if (cells := acc.ravel()[start : start + STRIPE_CELLS]).any():
                yield _serialize_stripe(start, cells)

    def deserialize_stripes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            for start, cells in zip(batch["start"].to_pylist(), batch["cells"]):
                yield start, np.frombuffer(cells.as_py(), dtype)

    def merge_stripes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, np.ndarray] = {}
        for start, cells in deserialize_stripes(batches):
            merged[start] = merge(merged[start], cells) if start in merged else cells
        return (_serialize_stripe(start, cells) for start, cells in merged.items())

    partial_stripes = df.coalesce(get_target_parallelism(df)).mapInArrow(
        aggregate_partition, _STRIPE_SCHEMA
    )
    merged_stripes = partial_stripes.repartition("start").mapInArrow(
        merge_stripes, _STRIPE_SCHEMA
    )
    result = np.zeros(math.prod(shape), dtype)
    for start, cells in deserialize_stripes(merged_stripes.toArrow().to_batches()):
        result[start : start + len(cells)] = cells
    return result.reshape(shape)
