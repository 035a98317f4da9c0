"""Helpers for recording a job's table writes and counting the table scans in their plans."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from unittest.mock import patch

from pyspark.sql import DataFrameWriter


class WriteRecord(NamedTuple):
    """The output directory and physical plan of a DataFrame write."""

    folder: str
    plan: str


@contextmanager
def recorded_writes() -> Iterator[list[WriteRecord]]:
    """Record every Parquet write made inside the context, including writes to scratch tables."""
    writes = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer: DataFrameWriter, path: str) -> None:
        execution = writer._df._jdf.queryExecution()
        writes.append(
            WriteRecord(
                path,
                writer._spark._jvm.PythonSQLUtils.explainString(execution, "formatted"),
            )
        )
        original_parquet(writer, path)

    with patch.object(DataFrameWriter, "parquet", record_write):
        yield writes


def count_scans(writes: list[WriteRecord], table_name: str) -> int:
    """Count the scans of ``table_name`` across the physical plans in ``writes``."""
    return sum(
        len(re.findall(rf"Location: .*/{table_name}\b", write.plan)) for write in writes
    )
