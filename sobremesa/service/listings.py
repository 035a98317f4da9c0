"""Serve logged pagination requests. Results are ordered by id, and rejected requests return no rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sobremesa.operators import union_all
from sobremesa.operators.paging import pages
from sobremesa.service.requests import read_requests, with_caller, with_owner
from sobremesa.sources import Source, open_source
from sobremesa.sources.scratch import materialize

DEFAULT_PAGE_SIZE = 10
MAX_PAGE_SIZE = 100


def _read_page_requests(tables: Source, kind: str) -> DataFrame:
    return (
        with_caller(read_requests(tables, kind), tables["users"])
        .selectExpr(
            "*",
            "coalesce(page_skip, 0) AS skip",
            f"coalesce(page_limit, {DEFAULT_PAGE_SIZE}) AS size",
        )
        .where(f"skip >= 0 AND size BETWEEN 1 AND {MAX_PAGE_SIZE}")
    )


def _paginate_history(
    requests: DataFrame, restaurants: DataFrame, history: DataFrame, *columns: str
) -> DataFrame:
    """Paginate the caller's own rows, or a restaurant's rows if the request specifies one that the caller owns."""
    authorized = materialize(
        with_owner(requests, restaurants)
        .where(
            "if(restaurante_id IS NULL, caller_role IS NOT NULL, caller_role = 'admin' AND usuario_id = owner_id)"
        )
        .selectExpr(
            "request_id",
            "coalesce(restaurante_id, usuario_id) AS party",
            "restaurante_id IS NOT NULL AS is_restaurant",
            "skip",
            "size",
        )
    )
    join_keys = ["party", "is_restaurant"]
    keyed_history = history.selectExpr(
        "*",
        "stack(2, usuario_id, false, restaurante_id, true) AS (party, is_restaurant)",
    )
    requested_history = keyed_history.join(
        materialize(authorized.select(join_keys).distinct()), join_keys, "left_semi"
    )
    page_rows = pages(
        requested_history.select(*join_keys, "id", *columns),
        authorized,
        join_keys,
        ["id"],
    )
    return page_rows.select("request_id", "position", "id", *columns)


def order_history_pages(spark: SparkSession, source: str | Source) -> DataFrame:
    """Return the requested pages of orders: the caller's own, or those of a restaurant that they own."""
    tables = open_source(spark, source)
    requests = _read_page_requests(tables, "list_orders")
    page_rows = _paginate_history(
        requests, tables["restaurants"], tables["food_orders"], "estado", "total"
    )
    return page_rows.withColumnRenamed("id", "pedido_id")


def reservation_history_pages(spark: SparkSession, source: str | Source) -> DataFrame:
    """Return the requested pages of reservations: a customer's own, or those of an admin's restaurant."""
    tables = open_source(spark, source)
    requests = _read_page_requests(tables, "list_reservations")
    allowed = requests.where("restaurante_id IS NOT NULL OR caller_role = 'cliente'")
    page_rows = _paginate_history(
        allowed,
        tables["restaurants"],
        tables["reservations"],
        "fecha",
        "hora",
        "estado",
    )
    return page_rows.withColumnRenamed("id", "reserva_id")


def directory_pages(spark: SparkSession, source: str | Source) -> DataFrame:
    """Return the requested pages of the restaurant list (public) and the user list (registered users only)."""
    tables = open_source(spark, source)
    requests = union_all(
        [
            _read_page_requests(tables, "list_restaurants"),
            _read_page_requests(tables, "list_users").dropna(subset="caller_role"),
        ]
    )
    entries = union_all(
        tables[name].selectExpr(f"'list_{name}' AS kind", "id", "nombre")
        for name in ("restaurants", "users")
    )
    page_rows = pages(
        entries,
        materialize(requests.select("request_id", "kind", "skip", "size")),
        ["kind"],
        ["id"],
    )
    return page_rows.select("request_id", "kind", "position", "id", "nombre")
