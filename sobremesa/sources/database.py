"""JDBC source for the service's tables and sink for the dashboard tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sobremesa.sources.extract import Source
from sobremesa.sources.schemas import TABLES, conform_to_schema, parse_schema


class Database(Source):
    """Reads and writes tables over JDBC. The caller supplies credentials in ``properties``.

    ``names`` maps this library's table names to the database's where they differ, and
    ``max_connections`` limits the number of concurrent JDBC connections per table.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        names: Mapping[str, str] | None = None,
        max_connections: int = 32,
    ) -> None:
        self.spark = spark
        self.url = url
        self.properties = {"fetchsize": "10000", **(properties or {})}
        self.names = dict(names or {})
        self.connections = max_connections

    def __getitem__(self, table: str) -> DataFrame:
        df = self._read(self.names.get(table, table), **self._id_ranges(table))
        return conform_to_schema(cast_to_service_types(df, table), TABLES[table])

    def found_schema(self, table: str) -> StructType:
        return cast_to_service_types(self.read(table), table).schema

    def read(self, name: str) -> DataFrame:
        """Read any database table without applying a declared schema."""
        return self._read(self.names.get(name, name))

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, int]:
        """Drop and recreate each table, and return the row count per table."""
        properties = {**self.properties, "numPartitions": str(self.connections)}
        for name, df in tables.items():
            df.write.jdbc(self.url, self.names.get(name, name), "overwrite", properties)
        return {name: self.read(name).count() for name in tables}

    def _id_ranges(self, table: str) -> dict:
        """Return JDBC options that range-partition the read on the table's leading ID column, if any."""
        id_field = parse_schema(TABLES[table])[0]
        if id_field.dataType.simpleString() != "bigint":
            return {}
        bounds_query = f"(SELECT min({id_field.name}) AS low, max({id_field.name}) AS high FROM {self.names.get(table, table)}) b"
        min_id, max_id = self._read(bounds_query).first()
        if min_id is None:
            return {}
        return {
            "column": id_field.name,
            "lowerBound": min_id,
            "upperBound": max_id,
            "numPartitions": self.connections,
        }

    def _read(self, relation: str, **partition_options: object) -> DataFrame:
        return self.spark.read.jdbc(
            self.url, relation, properties=self.properties, **partition_options
        )


def cast_to_service_types(df: DataFrame, table: str) -> DataFrame:
    """Apply lossless type conversions: 32-bit IDs to bigint, and TIME columns read as timestamps to strings."""
    actual_types = dict(df.dtypes)
    for field in parse_schema(TABLES[table]):
        actual_type = actual_types.get(field.name, "")
        expected_type = field.dataType.simpleString()
        if (actual_type, expected_type) == ("int", "bigint"):
            df = df.withColumn(field.name, F.col(field.name).cast(expected_type))
        elif actual_type.startswith("timestamp") and field.name.startswith("hora"):
            df = df.withColumn(field.name, F.date_format(field.name, "HH:mm:ss"))
    return df
