from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sobremesa import analyses, warehouse
from sobremesa.analyses.sql import MONTHLY_GROWTH
from sobremesa.sources import Database, FileSource, Store, open_source, scratch
from sobremesa.sources.json_arrays import read_json_arrays, write_json_arrays
from sobremesa.sources.locations import Journal, Location
from sobremesa.sources.schemas import SchemaMismatch
from tests.tables import assert_tables_equal, run_query, rows


def test_journal_returns_latest_record(spark, output):
    journal = Journal(Location(spark, output))
    assert (journal.last_number(), journal.last()) == (0, None)
    for number in range(1, 10):
        journal.append({"n": number})
        assert (journal.last_number(), journal.last()) == (number, {"n": number})


def test_failed_swap_preserves_existing_table(spark, output):
    store = Store(spark, output)
    store.swap("t", spark.range(3))
    with pytest.raises(PySparkException):
        store.swap("t", spark.range(9).where(F.assert_true(F.col("id") < 5).isNull()))
    assert rows(Store(spark, output).read("t")) == [(0,), (1,), (2,)]
    for _ in range(2):
        store.swap("t", store.read("t").selectExpr("id + 10 AS id"))
    assert rows(Store(spark, output).read("t")) == [(20,), (21,), (22,)]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_scope_drops_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_files = scratch.materialize(spark.range(3)).inputFiles()
    assert outer_df.count() == 3
    assert not any(Location(spark, file).exists() for file in scoped_files)


def test_materialize_result_keeps_result_and_drops_intermediates(spark):
    def compute():
        intermediate_df = scratch.materialize(spark.range(3))
        files.extend(intermediate_df.inputFiles())
        return intermediate_df.where("id > 0")

    files = []
    assert scratch.materialize_result(spark, compute).count() == 2
    assert files and not any(Location(spark, file).exists() for file in files)


def test_drop_materialized_ignores_derived_dataframes(spark):
    retained_df = scratch.materialize(spark.range(3))
    dropped_df = scratch.materialize(spark.range(3))
    scratch.drop_materialized(retained_df.where("id > 0"), dropped_df)
    assert retained_df.count() == 3
    assert not any(Location(spark, file).exists() for file in dropped_df.inputFiles())


def test_json_arrays_overwrite_export_and_read_missing_as_empty(spark, output):
    location = Location(spark, output)
    assert read_json_arrays(location, "id bigint").collect() == []
    write_json_arrays(spark.range(50), location)
    write_json_arrays(spark.range(5, numPartitions=2), location)
    arrays = [json.loads(file.read_text()) for file in Path(output).glob("part-*")]
    assert sorted(record["id"] for array in arrays for record in array) == list(
        range(5)
    )
    assert read_json_arrays(location, "id bigint").count() == 5


def test_extract_output_can_be_used_as_source(spark, awkward, output):
    for _ in range(2):
        warehouse.source_extract(spark, awkward, output)
    assert_tables_equal(
        analyses.monthly_growth(spark, output), run_query(awkward, MONTHLY_GROWTH)
    )


def test_schema_mismatch_fails_before_any_table_is_overwritten(spark, source, output):
    warehouse.source_extract(spark, source(users=[{}]), output)
    invalid_source_dir = source(users=[{}, {}], menus=[{}])
    file = Path(invalid_source_dir, "menus.parquet/0.parquet")
    pq.write_table(
        pq.read_table(file).drop_columns("precio").rename_columns({"nombre": "precio"}),
        file,
    )
    with pytest.raises(
        SchemaMismatch,
        match="nombre should be string but is missing; precio should be double",
    ):
        warehouse.source_extract(spark, invalid_source_dir, output)
    assert Store(spark, output).count("users") == 1


@pytest.mark.parametrize("file_format", ["orc", "json"])
def test_file_source_reads_non_parquet_formats(spark, awkward, output, file_format):
    open_source(spark, awkward)["food_orders"].write.save(
        f"{output}/food_orders.{file_format}", file_format
    )
    actual_df = analyses.monthly_growth(spark, FileSource(spark, output, file_format))
    assert_tables_equal(actual_df, run_query(awkward, MONTHLY_GROWTH))


@pytest.fixture
def database(spark, tmp_path):
    """Return an embedded Derby database. Derby ships with Spark, runs in the driver JVM and opens no port."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return Database(
        spark,
        f"jdbc:derby:memory:{tmp_path.name};create=true",
        names={"food_orders": "orders"},
    )


def test_jdbc_read_is_partitioned_by_id(spark, awkward, database):
    orders_df = open_source(spark, awkward)["food_orders"]
    database.write_all(
        {"food_orders": orders_df.withColumn("ID", F.col("id").cast("int"))}
    )
    assert database["food_orders"].rdd.getNumPartitions() == database.connections
    assert_tables_equal(
        analyses.monthly_growth(spark, database), run_query(awkward, MONTHLY_GROWTH)
    )


def test_dashboard_tables_can_be_published_to_database(spark, source, database):
    source_dir = source(
        restaurants=[{}], menus=[{}], food_orders=[{}, {"estado": "CANCELADO"}]
    )
    warehouse.dashboard_tables_publish(spark, source_dir, database=database)
    assert rows(database.read("completed_vs_cancelled")) == [
        (2025, 3, "March", "Fonda", 2, 1, 1, 50.0)
    ]
