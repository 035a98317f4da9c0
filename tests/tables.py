"""Helpers for building small source tables and comparing results. All people, emails and hashes are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from sobremesa.sources.schemas import TABLES

NOON = datetime(2025, 3, 3, 12)

_DEFAULT_TIMESTAMPS = {"fecha_creacion": NOON, "fecha_actualizacion": NOON}
_ORDER_DEFAULTS = {
    "usuario_id": 1,
    "restaurante_id": 1,
    "items": '[{"menu_id": 1, "cantidad": 1}]',
    "subtotal": 10.0,
    "impuesto": 0.8,
    "total": 10.8,
    "estado": "ENTREGADO",
    "tipo_entrega": "RECOGIDA",
    **_DEFAULT_TIMESTAMPS,
}
DEFAULTS = {
    "users": {
        "email": "a@x.invalid",
        "nombre": "Ana",
        "password_hash": "-",
        "rol": "CLIENTE",
        "activo": True,
        **_DEFAULT_TIMESTAMPS,
    },
    "restaurants": {
        "nombre": "Fonda",
        "direccion": "Calle 1",
        "telefono": "00000000",
        "email": "fonda@x.invalid",
        "admin_id": 1,
        "hora_apertura": "09:00:00",
        "hora_cierre": "22:00:00",
        "total_mesas": 3,
        **_DEFAULT_TIMESTAMPS,
    },
    "menus": {
        "nombre": "Sopa",
        "precio": 10.0,
        "disponible": True,
        "restaurante_id": 1,
        **_DEFAULT_TIMESTAMPS,
    },
    "reservations": {
        "usuario_id": 1,
        "restaurante_id": 1,
        "fecha": date(2025, 3, 10),
        "hora": "20:00:00",
        "cantidad_personas": 2,
        "estado": "reservada",
        **_DEFAULT_TIMESTAMPS,
    },
    "food_orders": _ORDER_DEFAULTS,
    "order_changes": {"op": "insert", "arrived_at": NOON, **_ORDER_DEFAULTS},
    "api_requests": {"received_at": NOON},
    "service_calls": {"received_at": NOON},
    "search_requests": {"received_at": NOON},
}


def at(**delta: float) -> datetime:
    """Return a timestamp offset by ``delta`` from noon on Monday, 3 March 2025."""
    return NOON + timedelta(**delta)


def items(*menu_ids: int) -> str:
    return json.dumps([{"menu_id": menu_id, "cantidad": 1} for menu_id in menu_ids])


@cache
def _arrow_schema(table: str) -> pa.Schema:
    columns = (
        TABLES[table]
        .replace("array<string>", "string[]")
        .replace("array<struct<", "struct(")
    )
    columns = (
        columns.replace("int>>", "int)[]")
        .replace("<", "(")
        .replace(">", ")")
        .replace(":", "")
    )
    return (
        duckdb.connect()
        .sql(f"SELECT unnest(NULL::struct({columns}))")
        .to_arrow_table()
        .schema
    )


def write_rows(path: Path, table: str, records: list[dict]) -> None:
    """Write records to Parquet with defaults for missing columns. The leading ID defaults to the row number."""
    schema = _arrow_schema(table)
    filled_rows = [
        {schema.names[0]: n, **DEFAULTS.get(table, {}), **row}
        for n, row in enumerate(records, start=1)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(filled_rows, schema), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    for table in TABLES:
        write_rows(
            folder / f"{table}.parquet" / "0.parquet", table, tables.get(table, [])
        )
    return str(folder)


def run_query(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in a source folder."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in TABLES:
            path = Path(folder, f"{table}.parquet")
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def _normalize_value(value: object) -> object:
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> list:
    return [
        (
            (0, 0)
            if v is None
            else (1, round(v, 6)) if isinstance(v, int | float) else (2, str(v))
        )
        for v in row
    ]


def rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of row tuples."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    selected = table.select(columns or table.column_names)
    return sorted(
        (tuple(map(_normalize_value, row.values())) for row in selected.to_pylist()),
        key=_sort_key,
    )


def max_partition_fraction(table: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_ids = table.selectExpr("*", "spark_partition_id() AS task").toArrow()[
        "task"
    ]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def assert_tables_equal(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same schema (column names, order and types) and rows, ignoring row order."""
    actual = actual if isinstance(actual, pa.Table) else actual.toArrow()
    assert (
        from_arrow_schema(actual.schema).simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    for actual_row, expected_row in zip(rows(actual), rows(expected), strict=False):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-11) if isinstance(v, float) else v
                for v in expected_row
            )
    assert actual.num_rows == expected.num_rows
