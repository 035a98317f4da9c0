"""Extract a validated copy of the operational tables to keep downstream jobs off the live data store."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sobremesa.operators import union_all
from sobremesa.session import run_concurrently
from sobremesa.sources import Source, Store, open_source
from sobremesa.sources.schemas import OPERATIONAL_TABLES, check_schema


class IncompleteCopy(RuntimeError):
    """Raised when a staged table's row count does not match its source."""


def _stage(tables: Source, store: Store, table: str) -> DataFrame:
    staged_df = store.stage(table, tables[table])
    source_count = tables[table].count()
    staged_count = staged_df.count()
    if staged_count != source_count:
        raise IncompleteCopy(f"{table}: landed {staged_count} of {source_count} rows")
    return staged_df


def _profile_table(table: str, df: DataFrame) -> DataFrame:
    null_count_expr = " + ".join(f"count_if({column} IS NULL)" for column in df.columns)
    return df.selectExpr(
        f"'{table}' AS table_name",
        "count(*) AS row_count",
        "min(id) AS min_id",
        "max(id) AS max_id",
        "max(fecha_actualizacion) AS last_update",
        f"{null_count_expr} AS null_cells",
    )


def source_extract(
    spark: SparkSession, source: str | Source, output: str | None = None
) -> DataFrame:
    """Copy the five operational tables to a landing zone and profile the copies.

    Existing copies are replaced only after all schema and row count checks pass.
    """
    tables = open_source(spark, source)
    store = Store(spark, output)
    schemas = run_concurrently(
        spark,
        {table: partial(tables.found_schema, table) for table in OPERATIONAL_TABLES},
    )
    for table, schema in schemas.items():
        check_schema(table, schema)
    staged_dfs = run_concurrently(
        spark,
        {table: partial(_stage, tables, store, table) for table in OPERATIONAL_TABLES},
    )
    store.commit(*staged_dfs)
    return union_all(_profile_table(table, df) for table, df in staged_dfs.items())
