"""Load and truncate the working copies of the five operational tables. The source is never modified."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from sobremesa.sources import Source
from sobremesa.sources.schemas import OPERATIONAL_TABLES, TABLES, create_small_dataframe
from sobremesa.sources.working import WorkingTables


def _replace(
    tables: WorkingTables, job_name: str, replacements: Mapping[str, DataFrame]
) -> DataFrame:
    row_counts = tables.replace_all(replacements)
    tables.store.report(job_name, row_counts)
    return create_small_dataframe(
        tables.spark, row_counts.items(), "table_name string, row_count bigint"
    )


def working_tables_load(
    spark: SparkSession, source: str | Source, output: str | None = None
) -> DataFrame:
    """Overwrite all five working tables with the source data and return their row counts."""
    tables = WorkingTables(spark, source, output)
    return _replace(
        tables,
        "working_tables_load",
        {name: tables.source[name] for name in OPERATIONAL_TABLES},
    )


def working_tables_empty(
    spark: SparkSession, source: str | Source, output: str | None = None
) -> DataFrame:
    """Truncate all five working tables together and return their row counts. Schemas are kept, and ids restart at 1.

    An output with no working tables is skipped. Requests that already have a verdict are not reapplied.
    """
    tables = WorkingTables(spark, source, output)
    table_names = (
        OPERATIONAL_TABLES if any(map(tables.is_stored, OPERATIONAL_TABLES)) else ()
    )
    return _replace(
        tables,
        "working_tables_empty",
        {name: create_small_dataframe(spark, [], TABLES[name]) for name in table_names},
    )
