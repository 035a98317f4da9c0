"""Column expressions shared by the jobs. All of them run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Return a Column given either a Column or a column name, as Spark's built-in functions accept."""
    return F.col(value) if isinstance(value, str) else value


def flag(condition: Column | str) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(as_column(condition), 1).otherwise(0)
