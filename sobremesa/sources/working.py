"""A writable overlay of the operational tables for jobs that modify them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sobremesa.sources.extract import Source, open_source
from sobremesa.sources.schemas import TABLES, conform_to_schema
from sobremesa.sources.store import Store


class WorkingTables(Source):
    """Source tables overlaid with the changes stored in ``output``; the source itself is never modified.

    A replaced table is read from the output. Until it is replaced, new rows are appended to
    ``<table>_added``, so that appending to a large table doesn't copy it. Jobs that share an output
    therefore see each other's changes, and any job can use these tables as its source.
    """

    def __init__(
        self, spark: SparkSession, source: str | Source, output: str | None = None
    ) -> None:
        self.spark = spark
        self.source = open_source(spark, source)
        self.store = Store(spark, output)

    def __getitem__(self, table: str) -> DataFrame:
        if self.store.exists(table):
            return self.store.read(table, TABLES[table])
        df = self.source[table]
        added_table = f"{table}_added"
        return (
            df.unionByName(self.store.read(added_table, TABLES[table]))
            if self.store.exists(added_table)
            else df
        )

    def found_schema(self, table: str) -> StructType:
        return self.source.found_schema(table)

    def stream(self, table: str) -> DataFrame:
        return self.source.stream(table)

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Atomically replace the whole table and return the stored version."""
        return self.store.swap(table, conform_to_schema(df, TABLES[table]))

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, int]:
        """Replace several tables in one atomic commit and return their row counts."""
        return self.store.write_all(
            {name: conform_to_schema(df, TABLES[name]) for name, df in tables.items()}
        )

    def is_stored(self, table: str) -> bool:
        """Return whether the output contains the table or rows appended to it."""
        return self.store.exists(table) or self.store.exists(f"{table}_added")

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows whose id is not yet in the output, so that an interrupted append is safe to retry."""
        target_table = table if self.store.exists(table) else f"{table}_added"
        if self.store.location(target_table).exists():
            # Ids increase monotonically, so this filter lets Parquet statistics skip the older rows.
            existing_ids = self.store.read(target_table, "id bigint").where(
                F.col("id") >= df.agg(F.min("id")).scalar()
            )
            df = df.join(existing_ids, "id", "left_anti")
        self.store.append(target_table, conform_to_schema(df, TABLES[table]))
