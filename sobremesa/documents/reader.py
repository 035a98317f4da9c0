"""Parse raw JSON from the document store into rows modelled on the relational tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from sobremesa.functions import json_values
from sobremesa.functions.states import (
    DELIVERY_TYPES,
    ORDER_STATES,
    RESERVATION_STATES,
    normalize_enum,
)
from sobremesa.functions.times import normalize_time
from sobremesa.operators import repartition_small_scan
from sobremesa.operators.ranking import top_k_per_group
from sobremesa.sources.schemas import ITEMS_SCHEMA, parse_schema

COLLECTION_SCHEMAS = {
    "users": "id bigint, email string, nombre string, password_hash string, rol string, activo boolean",
    "restaurants": """
        id bigint, nombre string, descripcion string, direccion string, telefono string, email string,
        admin_id bigint, hora_apertura string, hora_cierre string, total_mesas int""",
    "menus": """
        id bigint, nombre string, descripcion string, precio double, disponible boolean,
        restaurante_id bigint, tiempo_preparacion int, categoria string""",
    "reservations": """
        id bigint, usuario_id bigint, restaurante_id bigint, fecha date, hora string, cantidad_personas int,
        estado string, notas string, numero_mesa int""",
    "orders": f"""
        id bigint, usuario_id bigint, restaurante_id bigint, items {ITEMS_SCHEMA}, subtotal double, impuesto double,
        total double, estado string, tipo_entrega string, direccion_entrega string, notas string,
        fecha_creacion timestamp""",
}
_ENUM_VALUES = {
    "reservations": {"estado": RESERVATION_STATES},
    "orders": {"estado": ORDER_STATES, "tipo_entrega": DELIVERY_TYPES},
}
_TYPE_PARSERS = {
    "array": json_values.nested_items,
    "date": json_values.date,
    "timestamp": json_values.timestamp,
}


def _parse_field(field: StructField) -> Column:
    value = json_values.get_field("_json", field.name)
    type_name = field.dataType.typeName()
    if type_name in _TYPE_PARSERS:
        return _TYPE_PARSERS[type_name](value)
    scalar_value = json_values.scalar(value, field.dataType.simpleString())
    if type_name == "boolean":
        return F.coalesce(
            scalar_value, F.lit(True)
        )  # The document store omits boolean fields that are true
    return (
        normalize_time(scalar_value) if field.name.startswith("hora") else scalar_value
    )


def parse_documents(raw_documents: DataFrame, collection: str) -> DataFrame:
    """Parse a collection's documents against its schema, setting missing or mistyped fields to null.

    ``id`` is therefore null if a document is truncated, is not a JSON object or has no integer id.
    """
    fields = (
        _parse_field(field).alias(field.name)
        for field in parse_schema(COLLECTION_SCHEMAS[collection])
    )
    return (
        repartition_small_scan(
            raw_documents.where(F.col("collection_name") == collection), "object_id"
        )
        .withColumn("_json", json_values.parse("doc"))
        .select("object_id", "doc", *fields)
        .withColumns(
            {
                name: normalize_enum(name, allowed)
                for name, allowed in _ENUM_VALUES.get(collection, {}).items()
            }
        )
    )


def deduplicate_by_id(documents: DataFrame, *, oldest: bool = False) -> DataFrame:
    """Return the latest document for each non-null id, or the earliest if ``oldest`` is set."""
    sort_order = F.asc("object_id") if oldest else F.desc("object_id")
    return (
        top_k_per_group(documents.drop("doc"), ["id"], [sort_order], 1)
        .where("id IS NOT NULL")
        .drop("rank")
    )


def get_quarantined_documents(documents: DataFrame, validated: DataFrame) -> DataFrame:
    """Return unreadable, superseded and rejected documents with their raw JSON and a ``reason``.

    ``validated`` holds the deduplicated documents, with a non-null ``reason`` for those that were rejected.
    """
    validation_results = validated.selectExpr("object_id", "reason", "true AS counts")
    reason_sql = "CASE WHEN id IS NULL THEN 'unreadable' WHEN counts THEN reason ELSE 'superseded' END"
    return (
        documents.join(validation_results, "object_id", "left")
        .selectExpr("object_id", "id", f"{reason_sql} AS reason", "doc")
        .where("reason IS NOT NULL")
    )
