"""Small cases with hand-computed results, to catch logic errors shared by a job and its reference SQL."""

from __future__ import annotations

from datetime import date

import pytest

from sobremesa import analyses, graph, service, warehouse
from sobremesa.sources import Store
from tests.tables import NOON, at, items, rows, write_tables


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    """Write a dataset with two branches sharing a name: the first sells soup at 10.00, the second flan at 2.50."""
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        users=[
            {},
            {"nombre": "Beto", "rol": "cliente", "activo": False},
            {"rol": "ADMIN"},
            {"nombre": "Dora"},
        ],
        restaurants=[{}, {}],
        menus=[
            {"categoria": "sopa"},
            {"nombre": "Flan", "precio": 2.5, "restaurante_id": 2, "categoria": ""},
        ],
        food_orders=[
            {
                "items": '[{"menu_id": 1, "cantidad": 2}, {"menu_id": 2, "cantidad": 1}]',
                "total": 24.3,
            },
            {"items": '{"menu_id": 1}', "total": 10.05, "usuario_id": 9},
            {"estado": "Cancelado", "total": 5.01, "fecha_creacion": at(days=1)},
            {"items": items(99), "total": 100.0},
            {
                "items": items(2, 2),
                "total": 5.4,
                "restaurante_id": 2,
                "usuario_id": 3,
                "fecha_creacion": at(days=5),
            },
        ],
        reservations=[
            {"hora": "12:30:00", "estado": "cancelada"},
            {
                "hora": "noon",
                "cantidad_personas": 5,
                "usuario_id": 2,
                "fecha": date(2025, 3, 9),
            },
        ],
    )


def test_activity_counts_each_order_total_once(spark, shop):
    assert rows(warehouse.activity_by_location(spark, shop)) == [
        (1, "Fonda", "Calle 1", None, None, 2, 2, 17.18, 22.5),
        (2, "Fonda", "Calle 1", None, None, 1, 1, 5.4, 5.0),
    ]


def test_customer_frequency_includes_cancellations_and_customers_without_activity(
    spark, shop
):
    assert rows(warehouse.customer_frequency(spark, shop).drop("email")) == [
        (1, "Ana", 2, 1, 3, 29.31, 14.66, "2025-03-03", "2025-03-04"),
        (2, "Beto", 0, 1, 1, 0.0, None, None, None),
        (4, "Dora", 0, 0, 0, 0.0, None, None, None),
    ]


def test_trends_group_branches_by_name(spark, shop):
    assert rows(warehouse.trends_by_restaurant(spark, shop)) == [
        (2025, 3, "March", "", "Fonda", 3, 7.5, 2, 2),
        (2025, 3, "March", "sopa", "Fonda", 2, 20.0, 2, 2),
    ]


def test_peak_hours_default_unparseable_time_to_midnight(spark, shop):
    assert rows(warehouse.warehouse_peak_hours(spark, shop)) == [
        (0, "Sunday", 1, 1, 5, 0, 0.0),
        (12, "Monday", 0, 1, 2, 2, 34.35),
        (12, "Saturday", 1, 0, 0, 1, 5.4),
    ]


def test_stored_nodes_have_lowercase_statuses_and_default_category(spark, shop, output):
    graph.graph_load(spark, shop, output)
    store = Store(spark, output)
    assert rows(store.read("graph/nodes/Producto"), "id", "categoria") == [
        (1, "sopa"),
        (2, "general"),
    ]
    statuses = set(rows(store.read("graph/nodes/Pedido"), "estado", "tipo_entrega"))
    assert statuses == {("entregado", "recogida"), ("cancelado", "recogida")}


def test_basket_rules_require_min_support_and_confidence(spark, source):
    baskets = (
        [items(1, 2, 3)] * 3 + [items(1)] * 5 + [items(1, 4)] * 2 + [items(3)] * 10
    )
    orders = [
        *({"items": basket} for basket in baskets),
        {"items": items(1, 4), "estado": "CANCELADO"},
    ]
    rules = rows(graph.basket_rules(spark, source(menus=[{}] * 4, food_orders=orders)))
    # Of 20 orders, 10 have dish 1, 3 have dish 2 and 13 have dish 3.
    assert [(*row[1:5], round(row[5], 3), round(row[6], 3)) for row in rules] == [
        (1, None, 2, 3, 0.3, 2.0),
        (1, None, 3, 3, 0.3, 0.462),
        (1, 2, 3, 3, 1.0, 1.538),
        (1, 3, 2, 3, 1.0, 6.667),
        (2, None, 1, 3, 1.0, 2.0),
        (2, None, 3, 3, 1.0, 1.538),
        (2, 3, 1, 3, 1.0, 2.0),
    ]


def test_menu_patch_is_atomic(spark, source):
    def make_patch(minute, caller_id=1, **body):
        call = {
            "kind": "update_menu",
            "usuario_id": caller_id,
            "menu_id": 1,
            "received_at": at(minutes=minute),
        }
        return call | {"sent": list(body), "body": body}

    requests = [
        make_patch(2, precio=7.0),
        make_patch(1, precio=6.0, categoria=None),
        make_patch(3, nombre="Caldo", precio=0.0),
        make_patch(4, nombre="Caldo", disponible=None),
        make_patch(5, nombre="Caldo", caller_id=2),
        make_patch(6, nombre="Caldo") | {"sent": None},
    ]
    menus = [{"categoria": "sopa", "descripcion": "de ajo"}, {}]
    source_dir = source(
        users=[{"rol": "admin"}] * 2,
        restaurants=[{}],
        menus=menus,
        api_requests=requests,
    )
    assert rows(service.menu_patches(spark, source_dir)) == [
        (1, "Sopa", "de ajo", 7.0, True, None, None, 2, at(minutes=2)),
        (2, "Sopa", None, 10.0, True, None, None, 0, NOON),
    ]


def test_growth_zero_fills_months_without_sales(spark, source):
    sales = {0: items(1, 1, 1), 31: items(1, 1, 1, 1), 92: items(1)}
    orders = [
        *(
            {"items": basket, "fecha_creacion": at(days=day)}
            for day, basket in sales.items()
        ),
        {"restaurante_id": 2},
    ]
    growth_df = analyses.restaurant_category_growth(
        spark, source(menus=[{"categoria": "sopa"}], food_orders=orders)
    )
    assert rows(growth_df.drop("categoria", "year")) == [
        (1, 3, 30.0, None, None),
        (1, 4, 40.0, 30.0, 33.33),
        (1, 5, 0.0, 40.0, -100.0),
        (1, 6, 10.0, 0.0, None),
        (2, 3, 10.0, None, None),
    ]
