"""Resolve all logged dish and account lookups in one batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sobremesa.operators.ranking import top_k_per_group, with_row_number
from sobremesa.service.requests import read_requests
from sobremesa.sources import Source, open_source
from sobremesa.sources.scratch import materialize

_DISH_COLUMNS = (
    "restaurante_id",
    "nombre",
    "descripcion",
    "precio",
    "disponible",
    "tiempo_preparacion",
    "categoria",
)


def _lookup(kind: str, id_expr: str) -> str:
    """Build the SQL for a struct join key, so that lookups with a null id also match each other."""
    return f"struct('{kind}' AS kind, bigint({id_expr}) AS lookup_id)"


def menu_lookups(spark: SparkSession, source: str | Source) -> DataFrame:
    """Resolve dish lookups by id or by restaurant. A null or 0 restaurant id returns the whole catalog.

    Identical requests are deduplicated and counted. Lists are ordered by dish id and never truncated. A lookup
    with no match returns one row at position 0.
    """
    tables = open_source(spark, source)
    id_lookups = read_requests(tables, "get_menu").selectExpr(
        f"{_lookup('get_menu', 'menu_id')} AS lookup"
    )
    list_lookups = read_requests(tables, "list_menus").selectExpr(
        _lookup("list_menus", "nullif(restaurante_id, 0)")
    )
    lookups = materialize(
        id_lookups.union(list_lookups)
        .groupBy("lookup")
        .agg(F.count("*").alias("requests"))
    )

    key_exprs = (
        _lookup("get_menu", "id"),
        _lookup("list_menus", "restaurante_id"),
        _lookup("list_menus", "NULL"),
    )
    dishes = tables["menus"].selectExpr(
        f"explode(array({', '.join(key_exprs)})) AS lookup",
        "id AS menu_id",
        *_DISH_COLUMNS,
    )
    # Use an inner join: Spark cannot split the skewed whole-catalog key on the nullable side of an outer join.
    matched = with_row_number(dishes.join(lookups, "lookup"), ["menu_id"], ["lookup"])
    unmatched = lookups.join(matched.where("position = 1"), "lookup", "left_anti")
    return matched.unionByName(unmatched, allowMissingColumns=True).selectExpr(
        "lookup.*",
        "int(coalesce(position, 0)) AS position",
        "if(menu_id IS NOT NULL, 'found', if(lookup.kind = 'get_menu', 'not_found', 'empty')) AS status",
        "requests",
        "menu_id",
        *_DISH_COLUMNS,
    )


def user_lookups(spark: SparkSession, source: str | Source) -> DataFrame:
    """Resolve each e-mail lookup by exact match, choosing the account with the lowest id if several match."""
    tables = open_source(spark, source)
    accounts = tables["users"].selectExpr(
        "email", "id AS usuario_id", "nombre", "rol", "activo"
    )
    deduplicated_accounts = materialize(
        top_k_per_group(accounts, ["email"], ["usuario_id"], 1)
    )
    results = (
        read_requests(tables, "find_user")
        .select("request_id", "email")
        .join(deduplicated_accounts, "email", "left")
    )
    status_expr = "if(usuario_id IS NULL, 'not_found', 'found') AS status"
    return results.selectExpr(
        "request_id", "email", status_expr, "usuario_id", "nombre", "rol", "activo"
    )
