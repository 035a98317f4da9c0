"""Load orders and reservations from the document store into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sobremesa.documents.reader import (
    COLLECTION_SCHEMAS,
    deduplicate_by_id,
    parse_documents,
    get_quarantined_documents,
)
from sobremesa.functions.money import to_decimal, money_sum
from sobremesa.functions.times import year_month
from sobremesa.operators import union_all
from sobremesa.operators.order_lines import exclude_cancelled
from sobremesa.sources import Source, Store, open_source
from sobremesa.sources.schemas import conform_to_schema
from sobremesa.sources.scratch import materialize


def _load(
    spark: SparkSession, source: str | Source, output: str | None, collection: str
) -> DataFrame:
    documents = materialize(
        parse_documents(open_source(spark, source)["store_documents"], collection)
    )
    latest = deduplicate_by_id(documents)
    store = Store(spark, output)
    table = f"document_{collection}"
    outputs = {
        table: conform_to_schema(latest, COLLECTION_SCHEMAS[collection]),
        f"quarantine/documents/{collection}": get_quarantined_documents(
            documents, latest.withColumn("reason", F.lit(None))
        ),
    }
    store.report(table, store.write_all(outputs))
    return store.read(table)


def document_orders_load(
    spark: SparkSession, source: str | Source, output: str | None = None
) -> DataFrame:
    """Load the latest document for each order as a typed row, and quarantine the rest."""
    return _load(spark, source, output, "orders")


def document_reservations_load(
    spark: SparkSession, source: str | Source, output: str | None = None
) -> DataFrame:
    """Load the latest document for each reservation as a typed row, normalizing dates and times."""
    return _load(spark, source, output, "reservations")


def two_store_monthly_revenue(spark: SparkSession, source: str | Source) -> DataFrame:
    """Aggregate non-cancelled orders and revenue by back end and month. Orders in both stores count as relational.

    Documents without a valid timestamp are grouped under a null year and month.
    """
    tables = open_source(spark, source)
    columns = ["id", "usuario_id", "estado", "total", "fecha_creacion"]
    relational = tables["food_orders"]
    documents = materialize(
        parse_documents(tables["store_documents"], "orders").select(
            "object_id", *columns
        )
    )
    orders_by_store = {
        "relational": relational,
        "document": deduplicate_by_id(documents).join(relational, "id", "left_anti"),
    }
    orders = union_all(
        df.select(F.lit(name).alias("store"), *columns)
        for name, df in orders_by_store.items()
    )
    return (
        exclude_cancelled(orders)
        .groupBy("store", *year_month())
        .agg(
            F.count("*").alias("orders"),
            F.count_distinct("usuario_id").alias("customers"),
            money_sum(to_decimal("total")).alias("revenue"),
        )
    )
