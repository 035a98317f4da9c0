"""Export orders as nested JSON for import into a document store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sobremesa.operators.order_lines import order_lines
from sobremesa.sources import Source, Store, open_source
from sobremesa.sources.json_arrays import read_json_arrays, write_json_arrays
from sobremesa.sources.schemas import ITEMS_SCHEMA, conform_to_schema

ORDER_DOCUMENT_SCHEMA = f"""
    id bigint, usuario_id bigint, restaurante_id bigint, items {ITEMS_SCHEMA}, total double, estado string,
    tipo_entrega string, notas string, fecha_creacion timestamp"""


def build_order_documents(orders: DataFrame, menus: DataFrame) -> DataFrame:
    """Build a document for each order that has lines, summing quantities per dish and sorting items by ``menu_id``."""
    items = (
        order_lines(orders, menus)
        .repartition(
            "pedido_id"
        )  # Share one shuffle across both aggregations and the join
        .groupBy("pedido_id", "menu_id")
        .agg(F.sum("cantidad").alias("cantidad"))
        .groupBy("pedido_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("menu_id", "cantidad"))).alias("items")
        )
    )
    documents = orders.drop("items").join(items, F.col("id") == F.col("pedido_id"))
    return conform_to_schema(
        documents.withColumns(
            {name: F.lower(name) for name in ("estado", "tipo_entrega")}
        ),
        ORDER_DOCUMENT_SCHEMA,
    )


def orders_document_export(
    spark: SparkSession, source: str | Source, output: str | None = None
) -> DataFrame:
    """Overwrite ``orders_export`` with one JSON array of orders per file, and read the result back."""
    tables = open_source(spark, source)
    export_dir = Store(spark, output).root / "orders_export"
    write_json_arrays(
        build_order_documents(tables["food_orders"], tables["menus"]), export_dir
    )
    return read_json_arrays(export_dir, ORDER_DOCUMENT_SCHEMA)
