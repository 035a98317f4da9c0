"""Declared schemas of the service's tables. Columns keep the service's Spanish names."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

OPERATIONAL_TABLES = ("users", "restaurants", "menus", "reservations", "food_orders")

# Placeholder password hash for users who authenticate through the identity provider.
NO_PASSWORD = "external"

# Sort keys for an order's change events, oldest first. Events may arrive out of order.
CHANGE_ORDER = ("fecha_actualizacion", "change_id")

ITEMS_SCHEMA = "array<struct<menu_id: bigint, cantidad: int>>"

_AUDIT_FIELDS = "fecha_creacion timestamp, fecha_actualizacion timestamp"
_ORDER_FIELDS = f"""
    usuario_id bigint, restaurante_id bigint, items string, subtotal double, impuesto double, total double,
    estado string, tipo_entrega string, direccion_entrega string, notas string, {_AUDIT_FIELDS}"""

TABLES = {
    "users": f"""
        id bigint, email string, nombre string, password_hash string, rol string, activo boolean,
        {_AUDIT_FIELDS}""",
    "restaurants": f"""
        id bigint, nombre string, descripcion string, direccion string, telefono string, email string,
        admin_id bigint, hora_apertura string, hora_cierre string, total_mesas int, rating double,
        {_AUDIT_FIELDS}""",
    "menus": f"""
        id bigint, nombre string, descripcion string, precio double, disponible boolean,
        restaurante_id bigint, tiempo_preparacion int, categoria string, {_AUDIT_FIELDS}""",
    "reservations": f"""
        id bigint, usuario_id bigint, restaurante_id bigint, fecha date, hora string, cantidad_personas int,
        estado string, notas string, numero_mesa int, {_AUDIT_FIELDS}""",
    "food_orders": f"id bigint, {_ORDER_FIELDS}",
    "zones": "id bigint, nombre string",
    "zone_links": "zona_a_id bigint, zona_b_id bigint, km int",
    "referrals": "referrer_id bigint, referred_id bigint",
    "order_changes": f"change_id bigint, op string, arrived_at timestamp, pedido_id bigint, {_ORDER_FIELDS}",
    "store_documents": "object_id string, collection_name string, doc string",
    "api_requests": f"""
        request_id bigint, received_at timestamp, kind string, usuario_id bigint, restaurante_id bigint,
        menu_id bigint, reserva_id bigint, target_user_id bigint, sent array<string>,
        body struct<
            items: {ITEMS_SCHEMA}, tipo_entrega: string, direccion_entrega: string, notas: string, fecha: date,
            hora: string, cantidad_personas: int, estado: string, numero_mesa: int, nombre: string,
            descripcion: string, precio: double, disponible: boolean, tiempo_preparacion: int,
            categoria: string, email: string, rol: string, direccion: string, telefono: string,
            hora_apertura: string, hora_cierre: string, total_mesas: int, page_skip: int, page_limit: int
        >""",
    "service_calls": """
        request_id bigint, received_at timestamp, kind string, usuario_id bigint, restaurante_id bigint,
        menu_id bigint, target_user_id bigint, sent array<string>,
        body struct<
            nombre: string, descripcion: string, direccion: string, telefono: string, email: string,
            hora_apertura: string, hora_cierre: string, total_mesas: int, activo: boolean, rol: string,
            page_skip: int, page_limit: int
        >""",
    "search_requests": "request_id bigint, received_at timestamp, q string, categoria string",
}

# Request kinds logged in service_calls. All others are logged in api_requests.
SERVICE_CALLS = (
    "delete_menu",
    "find_user",
    "get_menu",
    "list_menus",
    "list_reservations",
    "list_restaurants",
    "list_users",
    "update_restaurant",
    "update_user",
)


def request_log_table(kind: str) -> str:
    """Return the name of the log table for the given request kind."""
    return "service_calls" if kind in SERVICE_CALLS else "api_requests"


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


@cache
def parse_schema(ddl: str) -> StructType:
    """Parse a DDL column list into a schema."""
    return StructType.fromDDL(ddl)


def conform_to_schema(df: DataFrame, ddl: str) -> DataFrame:
    """Select the declared columns in schema order and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in parse_schema(ddl)
        )
    )


def check_schema(table: str, schema: StructType) -> None:
    """Raise :class:`SchemaMismatch` unless ``schema`` has every declared column of ``table`` with the right type.

    Timestamps are accepted with or without a time zone, since both represent UTC. Extra columns are ignored.
    """
    actual_types = {
        field.name: field.dataType.simpleString().replace("timestamp_ntz", "timestamp")
        for field in schema
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in parse_schema(TABLES[table])
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatch(f"{table}: {'; '.join(mismatches)}")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    schema = parse_schema(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
