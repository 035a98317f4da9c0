"""Table definitions, loading and view registration for the star schema."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from sobremesa.functions.times import MONTH_COLUMNS
from sobremesa.session import run_concurrently
from sobremesa.sources import Source, Store
from sobremesa.sources.locations import Journal
from sobremesa.sources.schemas import conform_to_schema
from sobremesa.warehouse import dimensions, facts
from sobremesa.warehouse.views import VIEWS


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table definition. ``build`` derives the table from the source tables listed in ``reads``."""

    build: Callable[..., DataFrame]
    reads: tuple[str, ...]
    schema: str
    partition_by: tuple[str, ...] = ()


TABLES = {
    "dim_time": TableSpec(
        dimensions.dim_time,
        ("food_orders", "reservations"),
        """time_id int, date_text string, year int, quarter int, month int, month_name string, iso_week int,
        day int, iso_weekday int, weekday_name string, hour int, is_weekend int, is_workday int""",
    ),
    "dim_user": TableSpec(
        dimensions.dim_user,
        ("users",),
        "usuario_id bigint, nombre string, email string, rol string, is_active int, registered_on string",
    ),
    "dim_restaurant": TableSpec(
        dimensions.dim_restaurant,
        ("restaurants", "users"),
        """restaurante_id bigint, nombre string, descripcion string, direccion string, telefono string,
        opens string, closes string, total_mesas int, admin_id bigint, admin_name string""",
    ),
    "dim_product": TableSpec(
        dimensions.dim_product,
        ("menus", "restaurants"),
        """menu_id bigint, nombre string, descripcion string, categoria string, precio double,
        tiempo_preparacion int, is_available int, restaurante_id bigint, restaurant_name string""",
    ),
    "dim_location": TableSpec(
        dimensions.dim_location,
        ("restaurants",),
        """location_id bigint, restaurante_id bigint, restaurant_name string, direccion string,
        latitude double, longitude double""",
    ),
    "fact_reservations": TableSpec(
        facts.fact_reservations,
        ("reservations",),
        """reserva_id bigint, time_id int, usuario_id bigint, restaurante_id bigint, location_id bigint,
        time_of_day string, hour int, cantidad_personas int, numero_mesa int, estado string,
        is_cancelled int, year int, month int""",
        MONTH_COLUMNS,
    ),
    "fact_order_lines": TableSpec(
        facts.fact_order_lines,
        ("food_orders", "menus"),
        """pedido_id bigint, line_no int, time_id int, usuario_id bigint, restaurante_id bigint,
        menu_id bigint, location_id bigint, tipo_entrega string, cantidad int, precio double,
        line_amount double, subtotal double, impuesto double, total double, estado string,
        is_cancelled int, is_delivered int, is_first_line int, year int, month int""",
        MONTH_COLUMNS,
    ),
}

FACTS = tuple(name for name, spec in TABLES.items() if spec.partition_by)
DIMENSIONS = tuple(name for name in TABLES if name not in FACTS)


def _referenced_tables(view_names: Iterable[str]) -> list[str]:
    statements = " ".join(VIEWS[name] for name in view_names)
    return [table for table in TABLES if f"{{{table}}}" in statements]


class Warehouse:
    """Loads, queries and publishes the star schema persisted in a ``Store``."""

    def __init__(self, store: Store) -> None:
        self.store = store
        self._published_as = Journal(store.root / "catalog_schema")

    def load(self, source: Source, names: Collection[str] = TABLES) -> None:
        """Load tables concurrently, overwriting dimensions in full and only the fact partitions in the source.

        ``dim_time`` retains the hours referenced by previously loaded facts. A published warehouse is republished.
        """
        has_history = "dim_time" in names and any(map(self.store.exists, FACTS))
        concurrent_tables = [
            name for name in names if name != "dim_time" or not has_history
        ]
        run_concurrently(
            self.store.spark,
            {name: partial(self._load, source, name) for name in concurrent_tables},
        )
        if has_history:
            time_df, *fact_dfs = (
                self.store.read_or_empty(name, TABLES[name].schema)
                for name in ("dim_time", *FACTS)
            )
            self._write(
                "dim_time",
                dimensions.merge_stored_hours(
                    self._build(source, "dim_time"), time_df, fact_dfs
                ),
            )
        if names and (last_publish := self._published_as.last()):
            self.publish(last_publish["schema"])

    def load_missing(self, source: Source, view_names: Iterable[str]) -> None:
        """Load any tables required by the given views that are missing from the store."""
        self.load(
            source,
            [
                table
                for table in _referenced_tables(view_names)
                if not self.store.exists(table)
            ],
        )

    def table(self, name: str) -> DataFrame:
        return self.store.read(name, TABLES[name].schema)

    def view(self, name: str) -> DataFrame:
        return self.store.spark.sql(
            VIEWS[name],
            **{table: self.table(table) for table in _referenced_tables([name])},
        )

    def define_views(self, names: Collection[str] = VIEWS) -> None:
        """Register the views and their underlying tables as temporary views in the session."""
        tables = {table: table for table in _referenced_tables(names)}
        for table in tables:
            self.table(table).createOrReplaceTempView(table)
        for name in names:
            self.store.spark.sql(
                VIEWS[name].format_map(tables)
            ).createOrReplaceTempView(name)

    def publish(self, schema: str) -> None:
        """Register the tables and views in a Spark catalog schema so other sessions can query them by name."""
        if not schema.isidentifier():
            raise ValueError(f"{schema!r} is no plain name for a schema")
        spark = self.store.spark
        tables = {name: f"`{schema}`.{name}" for name in TABLES}
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION {(self.store.root / 'catalog').qualified()!r}"
        )
        for name, spec in TABLES.items():
            partitioning = (
                f"PARTITIONED BY ({', '.join(spec.partition_by)})"
                if spec.partition_by
                else ""
            )
            location = f"LOCATION {self.store.location(name).qualified()!r}"
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {tables[name]} ({spec.schema}) USING parquet {partitioning} {location}"
            )
            spark.sql(f"ALTER TABLE {tables[name]} SET {location}")
            if spec.partition_by:
                spark.catalog.recoverPartitions(tables[name])
            spark.catalog.refreshTable(tables[name])
        for name, statement in VIEWS.items():
            spark.sql(
                f"CREATE OR REPLACE VIEW `{schema}`.{name} AS {statement.format_map(tables)}"
            )
        if self._published_as.last() != {"schema": schema}:
            self._published_as.append({"schema": schema})

    def _build(self, source: Source, name: str) -> DataFrame:
        return TABLES[name].build(
            *(source[source_table] for source_table in TABLES[name].reads)
        )

    def _load(self, source: Source, name: str) -> None:
        self._write(name, self._build(source, name))

    def _write(self, name: str, df: DataFrame) -> None:
        spec = TABLES[name]
        if spec.partition_by:
            self.store.write_partitions(
                name, conform_to_schema(df, spec.schema), spec.partition_by
            )
        else:
            self.store.swap(name, conform_to_schema(df, spec.schema))
