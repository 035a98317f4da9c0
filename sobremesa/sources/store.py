"""The jobs' output directory: one Parquet directory per table, plus JSON reports."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sobremesa.session import run_concurrently
from sobremesa.sources.locations import Journal, Location
from sobremesa.sources.schemas import parse_schema, create_small_dataframe
from sobremesa.sources.scratch import create_scratch_dir

log = logging.getLogger(__name__)


class Store:
    """Parquet tables stored under ``root``, or under a scratch directory if no root is given.

    Tables with downstream readers (:meth:`swap`, :meth:`write_all`, :meth:`publish`) are replaced atomically:
    writes alternate between the ``blue`` and ``green`` subdirectories, and the last committed record in ``_current``
    points to the active one. Other tables are plain directories (:meth:`write`). Assumes a single writer per table.
    """

    def __init__(self, spark: SparkSession, root: str | Location | None = None) -> None:
        self.spark = spark
        self.root = create_scratch_dir(spark) if root is None else Location(spark, root)
        self._written_schemas: dict[str, StructType] = {}

    def location(self, name: str) -> Location:
        """Return the directory containing the table's current version."""
        current = self._current_folder(name)
        return self.root / name / current if current else self.root / name

    def exists(self, name: str) -> bool:
        return self.location(name).is_complete()

    def read(self, name: str, ddl: str | None = None) -> DataFrame:
        """Read a table with the ``ddl`` schema, falling back to the schema it was written with."""
        table_dir = self.location(name)
        schema = parse_schema(ddl) if ddl else self._written_schemas.get(name)
        if not table_dir.exists():
            raise FileNotFoundError(f"there is no table {name} in {self.root}")
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(table_dir.path)

    def read_or_empty(self, name: str, ddl: str) -> DataFrame:
        """Read the data written so far, or return an empty DataFrame if the table's directory is missing."""
        return (
            self.read(name, ddl)
            if self.location(name).exists()
            else create_small_dataframe(self.spark, [], ddl)
        )

    def count(self, name: str) -> int:
        """Return the table's row count from the Parquet footers, without reading any columns."""
        return self.read(name, "no_column int").count()

    def write(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> int:
        """Overwrite a table's schema and data, and return the row count."""
        self._written_schemas[name] = df.schema
        return _write_and_count(
            df,
            self.root / name,
            "overwrite",
            partition_by,
            partitionOverwriteMode="static",
        )

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, int]:
        """Stage several tables concurrently, replace them in one atomic commit, and return their row counts."""
        row_counts = run_concurrently(
            self.spark,
            {name: partial(self._stage, name, df) for name, df in tables.items()},
        )
        self.commit(*tables)
        self._written_schemas |= {name: df.schema for name, df in tables.items()}
        return row_counts

    def write_partitions(
        self, name: str, df: DataFrame, partition_by: Sequence[str]
    ) -> int:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._written_schemas[name] = df.schema
        table_dir = self.location(name)
        rows_written = _write_and_count(
            df, table_dir, "overwrite", partition_by, partitionOverwriteMode="dynamic"
        )
        (table_dir / "_SUCCESS").write_text()
        return rows_written

    def append(self, name: str, df: DataFrame) -> int:
        """Append rows to a table, creating it if it is missing."""
        return _write_and_count(df, self.location(name), "append")

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a result table, report its row count, and return the stored table."""
        self.report(name, {"rows_written": self.write_all({name: df})[name]})
        return self.read(name)

    def stage(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write the table's next version, which readers see only after :meth:`commit`."""
        self._stage(name, df, partition_by)
        return self.spark.read.schema(df.schema).parquet(
            (self.root / name / self._spare_folder(name)).path
        )

    def commit(self, *names: str) -> None:
        """Make the staged versions current. A multi-table commit takes effect once its shared marker file exists."""
        commit_marker = {"seal": f"_seals/{uuid4().hex}"} if len(names) > 1 else {}
        for name in names:
            self._pointer(name).append(
                {"folder": self._spare_folder(name), **commit_marker}
            )
        if commit_marker:
            (self.root / commit_marker["seal"]).write_text()

    def swap(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace a table atomically; ``df`` may read from the version being replaced."""
        staged_df = self.stage(name, df, partition_by)
        self.commit(name)
        return staged_df

    def report(self, name: str, content: dict) -> None:
        """Log a job's outcome and save it as ``reports/<name>.json``."""
        log.info("%s: %s", name, content)
        self._report_file(name).write_text(
            json.dumps(content, indent=2, ensure_ascii=False, default=str)
        )

    def read_report(self, name: str) -> dict:
        return json.loads(self._report_file(name).read_text())

    def _report_file(self, name: str) -> Location:
        return self.root / "reports" / f"{name}.json"

    def _pointer(self, name: str) -> Journal:
        return Journal(self.root / name / "_current")

    def _current_folder(self, name: str) -> str | None:
        pointer = self._pointer(name)
        for record in map(pointer.record, range(pointer.last_number(), 0, -1)):
            if "seal" not in record or (self.root / record["seal"]).exists():
                return record["folder"]
        return None

    def _spare_folder(self, name: str) -> str:
        return "green" if self._current_folder(name) == "blue" else "blue"

    def _stage(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> int:
        staging_dir = self.root / name / self._spare_folder(name)
        return _write_and_count(
            df, staging_dir, "overwrite", partition_by, partitionOverwriteMode="static"
        )


def _write_and_count(
    df: DataFrame,
    target: Location,
    mode: str,
    partition_by: Sequence[str] = (),
    **options: str,
) -> int:
    observation = Observation()
    writer = df.observe(observation, F.count("*").alias("rows")).write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    # Store.exists relies on the _SUCCESS marker, which some clusters disable.
    options["mapreduce.fileoutputcommitter.marksuccessfuljobs"] = "true"
    writer.mode(mode).options(**options).parquet(target.path)
    return observation.get["rows"]
