"""Flat tables that dashboard tools can query without Spark or the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType

from sobremesa.sources import Database, Store

DASHBOARD_VIEWS = (
    "revenue_by_month_category",
    "activity_by_location",
    "completed_vs_cancelled",
)


def _simple_type(column_type: DataType) -> str:
    if isinstance(column_type, IntegralType):
        return "bigint"
    return "double" if isinstance(column_type, FractionalType) else "string"


def cast_to_simple_types(df: DataFrame) -> DataFrame:
    """Cast every column to bigint, double or string, which any dashboard tool can read."""
    return df.select(
        *(F.col(field.name).cast(_simple_type(field.dataType)) for field in df.schema)
    )


def publish_dashboards(spark: SparkSession, target: Store | Database) -> dict[str, int]:
    """Overwrite the dashboard tables from the session's views of the same names and return their row counts."""
    return target.write_all(
        {name: cast_to_simple_types(spark.table(name)) for name in DASHBOARD_VIEWS}
    )


def profile_columns(table: str, df: DataFrame) -> DataFrame:
    """Return one row per column of a table, with its position, data type, row count and null count."""
    column_structs = ", ".join(
        f"struct('{table}', '{name}', {position}, '{dtype}', count(*), count_if({name} IS NULL))"
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    )
    profile = df.selectExpr(f"array({column_structs}) AS columns").select(
        F.inline("columns")
    )
    return profile.toDF(
        "table_name",
        "column_name",
        "position",
        "stored_type",
        "row_count",
        "null_count",
    )
