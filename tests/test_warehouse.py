from __future__ import annotations

from pathlib import Path

import pytest

from sobremesa import warehouse
from sobremesa.sources import Store
from sobremesa.warehouse.views import VIEWS
from tests.tables import at, items, rows


def test_warehouse_load_is_idempotent_and_creates_views(spark, source, output):
    orders = [
        {"items": items(2, 1, 1, 99), "total": 30.0},
        {"items": items(99)},
        {"fecha_creacion": at(days=31)},
    ]
    source_dir = source(
        users=[{}],
        restaurants=[{}],
        menus=[{}, {}],
        reservations=[{}],
        food_orders=orders,
    )
    first_run = rows(warehouse.warehouse_load(spark, source_dir, output))
    assert rows(warehouse.warehouse_load(spark, source_dir, output)) == first_run
    assert all(spark.catalog.tableExists(view) for view in VIEWS)
    assert "password_hash" not in Store(spark, output).read("dim_user").columns
    assert rows(
        spark.sql(
            "SELECT line_no, is_first_line FROM fact_order_lines WHERE pedido_id = 1"
        )
    ) == [
        (1, 0),
        (2, 1),
        (3, 0),
    ]

    march_df = spark.sql(
        "SELECT revenue, orders, units FROM monthly_totals WHERE month = 3"
    )
    assert rows(march_df) == [(30.0, 1, 3)]
    assert (
        "PartitionFilters: [isnotnull(month"
        in march_df._jdf.queryExecution().executedPlan().toString()
    )


def test_reload_overwrites_whole_recent_partitions_and_preserves_older_files(
    spark, source, output
):
    def get_march_mtimes():
        return {
            file: file.stat().st_mtime_ns
            for file in Path(output, "fact_order_lines/year=2025/month=3").iterdir()
        }

    march, april = {}, {"fecha_creacion": at(days=31)}
    warehouse.fact_order_lines_load(
        spark, source(menus=[{}], food_orders=[march, april, april]), output
    )
    mtimes_before = get_march_mtimes()
    repriced_source_dir = source(menus=[{"precio": 7.0}], food_orders=[march, april])
    months_df = warehouse.recent_months_reload(
        spark, repriced_source_dir, output, since="2025-04-20"
    )
    assert rows(months_df) == [(2025, 3, None, 1, 1, 10.0), (2025, 4, 1, 1, 1, 7.0)]
    assert get_march_mtimes() == mtimes_before


def test_reports_read_from_stored_warehouse_tables(spark, source, empty, output):
    warehouse.fact_order_lines_load(spark, source(menus=[{}], food_orders=[{}]), output)
    assert rows(warehouse.monthly_totals(spark, empty, output)) == [
        (2025, 3, "March", 10.8, 1, 1, 1)
    ]


def test_loads_are_visible_across_sessions_and_all_facts_join_to_dim_time(
    spark, source, output
):
    def make_month_source(offset):
        dish = {"id": offset}
        order = {
            "id": offset,
            "items": items(offset),
            "fecha_creacion": at(days=31 * offset),
        }
        return source(menus=[dish], food_orders=[order])

    warehouse.warehouse_load(spark, make_month_source(0), output, catalog_schema="dw")
    warehouse.warehouse_load(spark, make_month_source(1), output)
    assert rows(
        spark.newSession().sql("SELECT sum(orders) FROM dw.warehouse_peak_hours")
    ) == [(2,)]
    warehouse.recent_months_reload(
        spark, make_month_source(2), output, since="2025-05-01"
    )

    other_session = spark.newSession()
    months_df = other_session.sql(
        "SELECT month_name FROM dw.fact_order_lines JOIN dw.dim_time USING (time_id)"
    )
    assert rows(months_df) == [("April",), ("March",), ("May",)]
    assert rows(
        other_session.sql("SELECT month_name FROM dw.revenue_by_month_category")
    ) == [("May",)]
    assert [other_session.table(f"dw.{view}").count() for view in VIEWS] == [
        1,
        0,
        0,
        3,
        0,
        1,
        3,
    ]


@pytest.mark.parametrize(
    ("job", "table", "damaged"),
    [
        (warehouse.dim_product_load, "dim_product", "{folder}/menus.parquet"),
        (
            warehouse.dashboard_tables_publish,
            "revenue_by_month_category",
            "{output}/fact_order_lines",
        ),
    ],
)
def test_failed_write_preserves_existing_table(
    spark, source, output, job, table, damaged
):
    source_dir = source(menus=[{}], food_orders=[{}])
    job(spark, source_dir, output)
    for file in Path(damaged.format(folder=source_dir, output=output)).rglob(
        "*.parquet"
    ):
        file.write_text("damaged on purpose")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        job(spark, source_dir, output)
    assert Store(spark, output).count(table) == 1
