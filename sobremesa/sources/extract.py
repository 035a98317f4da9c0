"""Batch and streaming readers for file extracts of the service's tables."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sobremesa.session import configure, tune_shuffle_partitions
from sobremesa.sources.locations import Location
from sobremesa.sources.schemas import TABLES
from sobremesa.sources.store import Store


class Source(ABC):
    """Base class for reading the service's tables by name: ``source["menus"]``."""

    spark: SparkSession

    @abstractmethod
    def __getitem__(self, table: str) -> DataFrame:
        """Read the table with its declared schema."""

    @abstractmethod
    def found_schema(self, table: str) -> StructType:
        """Return the table's actual schema in the source."""

    def stream(self, table: str) -> DataFrame:
        """Read the table as a streaming DataFrame."""
        raise TypeError(f"{type(self).__name__} cannot be read as a stream")


class FileSource(Source):
    """Reads each table from ``<table>.<format>`` (a file or directory) or ``<table>`` under ``folder``.

    The jobs write the second layout, so landed tables can be the source for downstream jobs.
    ``files_per_batch`` limits how many files a stream reads per micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        file_format: str = "parquet",
        files_per_batch: int | None = None,
    ) -> None:
        self.spark = spark
        self.folder = Location(spark, folder)
        self.file_format = file_format
        self.files_per_batch = files_per_batch

    def __getitem__(self, table: str) -> DataFrame:
        location = self._location(table)
        df = self.spark.read.load(location.path, self.file_format, TABLES[table])
        tune_shuffle_partitions(self.spark, location.size())
        return df

    def found_schema(self, table: str) -> StructType:
        return self.spark.read.load(self._location(table).path, self.file_format).schema

    def stream(self, table: str) -> DataFrame:
        reader = self.spark.readStream
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # The streaming file source rejects a single file unless the path is a glob, so wrap the name in braces.
        parent, name = self._location(table).path.rsplit("/", 1)
        return reader.load(f"{parent}/{{{name}}}", self.file_format, TABLES[table])

    def _location(self, table: str) -> Location:
        extract_path = self.folder / f"{table}.{self.file_format}"
        return (
            extract_path
            if extract_path.exists()
            else Store(self.spark, self.folder).location(table)
        )


def open_source(spark: SparkSession, source: str | Source) -> Source:
    """Configure the session and open ``source``, treating a path as a directory of Parquet tables."""
    configure(spark)
    return source if isinstance(source, Source) else FileSource(spark, source)
