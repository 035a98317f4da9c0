"""Find the most frequent pairs in bounded memory (Misra and Gries, 1982; Agarwal et al., 2012)."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sobremesa.sources.scratch import materialize_with_metrics


def approx_frequent_pairs(pairs: DataFrame, error: float) -> tuple[DataFrame, int]:
    """Return the approximate ``weight`` sum per ``(low, high)`` pair and the exact total weight.

    Each sum is underestimated by less than ``error`` times the total. Each task keeps about ``1 / error``
    counters and, on overflow, decrements all of them by the largest evicted count. Only these counters
    are shuffled, and infrequent pairs may be missing.
    """
    max_counters = math.ceil(1 / error)

    def build_sketch(batches):
        schema = pa.schema(dict.fromkeys(["low", "high", "weight"], pa.int64()))
        sketch, total_weight = [], 0
        for batch in batches:
            total_weight += batch["weight"].to_numpy().sum()
            sums = pa.Table.from_batches([*sketch, batch.cast(schema)]).group_by(
                ["low", "high"], use_threads=False
            )
            sums = sums.aggregate([("weight", "sum")])
            low, high, weight = (
                sums[name].to_numpy() for name in ("low", "high", "weight_sum")
            )
            if len(weight) > max_counters:
                weight = (
                    weight - np.partition(weight, -max_counters - 1)[-max_counters - 1]
                )
            sketch = [
                pa.record_batch([low, high, weight], schema=schema).filter(weight > 0)
            ]
        yield from sketch
        # Emit the task's total weight as a sentinel row with null pair keys.
        yield pa.RecordBatch.from_pylist([{"weight": total_weight}], schema)

    sketches = pairs.select("low", "high", "weight").mapInArrow(
        build_sketch, "low bigint, high bigint, weight bigint"
    )
    merged, metrics = materialize_with_metrics(
        sketches.groupBy("low", "high").agg(F.sum("weight").alias("weight")),
        total=F.expr("coalesce(sum(if(low IS NULL, weight, 0)), 0)"),
    )
    return merged.where("low IS NOT NULL"), metrics["total"]
