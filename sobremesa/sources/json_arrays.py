"""Read and write files containing one JSON array of records each, the format that document stores import."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sobremesa.sources.locations import Location
from sobremesa.sources.schemas import create_small_dataframe

_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": "false",
}


def write_json_arrays(df: DataFrame, output_dir: Location) -> None:
    """Overwrite ``output_dir`` with UTF-8 files containing one JSON array each.

    Each Arrow batch becomes one file. This avoids a shuffle and keeps each file small enough to be
    parsed in memory; ``spark.sql.execution.arrow.maxRecordsPerBatch`` sets the records per file.
    """

    def to_json_arrays(batches):
        for batch in batches:
            yield pa.record_batch(
                {"text": ["[" + ",\n".join(batch.column(0).to_pylist()) + "]"]}
            )

    json_df = df.select(
        F.to_json(F.struct("*"), _JSON_OPTIONS).alias("record")
    ).mapInArrow(to_json_arrays, "text string")
    json_df.write.mode("overwrite").option("maxRecordsPerFile", 1).text(output_dir.path)


def read_json_arrays(location: Location, ddl: str) -> DataFrame:
    """Read a JSON array file or directory with the given schema. Return an empty DataFrame if the path is missing."""
    if not location.exists():
        return create_small_dataframe(location.spark, [], ddl)
    return location.spark.read.json(
        location.path, ddl, multiLine=True, encoding="UTF-8", mode="FAILFAST"
    )
