"""Property graph model, stored as one table per node label and one per edge type.

::

    Usuario -REALIZO-> Pedido -EN-> Restaurante -UBICADO_EN-> Zona -DISTANCIA_A-> Zona
    Pedido -CONTIENE-> Producto -PERTENECE_A-> Restaurante
    Usuario -RECOMENDO-> Usuario
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sobremesa.delivery.roads import build_road_edges
from sobremesa.delivery.zones import ZoneLookup
from sobremesa.functions.text import or_default
from sobremesa.operators import dealt_by, union_all
from sobremesa.operators.order_lines import order_lines, filter_valid_references
from sobremesa.sources import Source, Store, open_source
from sobremesa.sources.scratch import materialize

NODE_LABELS = ("Usuario", "Restaurante", "Producto", "Pedido", "Zona")


def table_name(label: str) -> str:
    """Return the table name for a node label or edge type."""
    return f"graph/{'nodes' if label in NODE_LABELS else 'edges'}/{label}"


def build_dish_nodes(menus: DataFrame) -> DataFrame:
    """Build the dish nodes, defaulting missing categories to ``general``."""
    return menus.select(
        "id", "nombre", "precio", or_default("categoria", "general").alias("categoria")
    )


def get_linked_orders(tables: Source) -> DataFrame:
    """Return orders whose user and restaurant both exist. Only these get user and restaurant edges."""
    orders = tables["food_orders"].select("id", "usuario_id", "restaurante_id")
    return filter_valid_references(
        orders, restaurante_id=tables["restaurants"], usuario_id=tables["users"]
    )


def build_referral_edges(tables: Source) -> DataFrame:
    """Build distinct referral edges ``(src, dst)`` between existing users, including self-referrals."""
    referrals = tables["referrals"].selectExpr(
        "referrer_id AS src", "referred_id AS dst"
    )
    return dealt_by(
        filter_valid_references(referrals, src=tables["users"], dst=tables["users"]),
        "src",
        "dst",
    ).distinct()


def build_node_tables(tables: Source, zones: ZoneLookup) -> dict[str, DataFrame]:
    """Build the node tables with their properties, keyed by label."""
    orders = zones.with_zone(tables["food_orders"], "direccion_entrega")
    return {
        "Usuario": tables["users"].select("id", "nombre", "email", "rol"),
        "Restaurante": zones.place_restaurants(tables["restaurants"]).select(
            "id", "nombre", "direccion", "zone_id"
        ),
        "Producto": build_dish_nodes(tables["menus"]),
        "Pedido": orders.selectExpr(
            "id",
            "total",
            "lower(estado) AS estado",
            "lower(tipo_entrega) AS tipo_entrega",
            "zone_id",
            "fecha_creacion",
        ),
        "Zona": tables["zones"],
    }


def build_edge_tables(tables: Source, zones: ZoneLookup) -> dict[str, DataFrame]:
    """Build ``(src, dst, weight)`` tables keyed by edge type. Both endpoints exist, and pairs are unique per type."""

    def to_edges(df: DataFrame, src: str, dst: str, weight: str = "NULL") -> DataFrame:
        return df.selectExpr(
            f"{src} AS src", f"{dst} AS dst", f"bigint({weight}) AS weight"
        )

    orders = materialize(get_linked_orders(tables))
    restaurants = tables["restaurants"]
    quantities = (
        dealt_by(order_lines(tables["food_orders"], tables["menus"]), "pedido_id")
        .groupBy("pedido_id", "menu_id")
        .agg(F.sum("cantidad").alias("units"))
    )
    return {
        "CONTIENE": to_edges(quantities, "pedido_id", "menu_id", "units"),
        "REALIZO": to_edges(orders, "usuario_id", "id"),
        "EN": to_edges(orders, "id", "restaurante_id"),
        "PERTENECE_A": to_edges(
            filter_valid_references(tables["menus"], restaurante_id=restaurants),
            "id",
            "restaurante_id",
        ),
        "UBICADO_EN": to_edges(
            zones.place_restaurants(restaurants), "id", "zone_id"
        ).where("dst IS NOT NULL"),
        "DISTANCIA_A": to_edges(build_road_edges(tables), "src", "dst", "km"),
        "RECOMENDO": to_edges(build_referral_edges(tables), "src", "dst"),
    }


def graph_load(
    spark: SparkSession, source: str | Source, output: str | None = None
) -> DataFrame:
    """Overwrite the graph tables, report row counts per node label and edge type, and return all edges."""
    tables = open_source(spark, source)
    store = Store(spark, output)
    zones = ZoneLookup(tables["zones"])
    nodes = build_node_tables(tables, zones)
    edges = build_edge_tables(tables, zones)
    store.report(
        "graph_load",
        store.write_all(
            {table_name(label): df for label, df in (nodes | edges).items()}
        ),
    )
    return union_all(
        store.read(table_name(edge_type)).select(
            F.lit(edge_type).alias("edge_type"), "*"
        )
        for edge_type in edges
    )


def graph_census(spark: SparkSession, source: str | Source) -> DataFrame:
    """Count nodes per label and edges per type, omitting labels and types with no rows."""
    tables = open_source(spark, source)
    zones = ZoneLookup(tables["zones"])
    graph_tables = {
        "node": build_node_tables(tables, zones),
        "edge": build_edge_tables(tables, zones),
    }
    elements = union_all(
        df.selectExpr(f"'{kind}' AS kind", f"'{label}' AS label")
        for kind, tables_by_label in graph_tables.items()
        for label, df in tables_by_label.items()
    )
    return elements.groupBy("kind", "label").agg(F.count("*").alias("n"))
