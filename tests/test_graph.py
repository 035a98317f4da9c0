from __future__ import annotations

from sobremesa import graph
from sobremesa.graph.model import table_name
from sobremesa.session import get_shuffle_partitions
from sobremesa.sources import Store
from tests.tables import items, rows


def test_aggregated_order_lines_are_written_across_all_partitions(
    spark, source, output, nothing_is_small
):
    orders = [{"id": n, "items": items(1, 1, 9)} for n in [*range(400), 0]]
    graph.graph_load(spark, source(menus=[{}], food_orders=orders), output)
    edges_df = Store(spark, output).read(table_name("CONTIENE"))
    assert rows(edges_df) == [(0, 1, 4), *((n, 1, 2) for n in range(1, 400))]
    assert len(edges_df.inputFiles()) == get_shuffle_partitions(spark)


def test_skewed_referrals_are_written_across_all_partitions(
    spark, source, output, nothing_is_small
):
    referrals = [
        {"referrer_id": 1, "referred_id": n} for n in [*range(402), 1, 2, None]
    ]
    graph.graph_load(spark, source(users=[{}] * 400, referrals=referrals), output)
    edges_df = Store(spark, output).read(table_name("RECOMENDO"))
    assert rows(edges_df) == [(1, n, None) for n in range(1, 401)]
    assert len(edges_df.inputFiles()) == get_shuffle_partitions(spark)
