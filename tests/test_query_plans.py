"""Test the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import re

import pytest

from sobremesa import analyses, delivery, graph, search
from sobremesa.delivery.zones import ZoneLookup
from sobremesa.graph.model import build_edge_tables
from sobremesa.operators import repartition_small_scan
from sobremesa.operators.order_lines import order_dishes
from sobremesa.operators.ranking import latest, with_row_number
from sobremesa.service.requests import with_owner
from sobremesa.session import (
    BYTES_PER_PARTITION,
    configure,
    get_shuffle_partitions,
    tune_shuffle_partitions,
)
from sobremesa.sources import open_source
from tests.tables import items, max_partition_fraction


@pytest.fixture
def plan(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample, plan):
    plan_text = plan(search.restaurant_finder(spark, sample), "formatted")
    assert (
        "EqualTo(disponible,true)" in plan_text
        and "LessThanOrEqual(hora_apertura,19:30:00)" in plan_text
    )
    assert "descripcion" not in plan_text
    assert "items" not in plan(
        analyses.approx_ticket_percentiles(spark, sample), "formatted"
    )


def test_items_are_parsed_once(spark, sample, plan):
    tables = open_source(spark, sample)
    dishes_df = order_dishes(tables["food_orders"], tables["menus"])
    for df in (
        dishes_df,
        analyses.category_growth(spark, sample),
        graph.co_purchase_top(spark, sample),
    ):
        assert plan(df, "formatted").count("from_json(") == 1


def test_latest_applies_partial_window_limit_before_shuffle(spark, sample, plan):
    latest_df = latest(
        open_source(spark, sample)["order_changes"], "pedido_id", ["change_id"]
    )
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit .* Partial", plan(latest_df)
    )


def test_row_numbering_splits_skewed_group_across_tasks(spark, many_slices):
    numbered_df = with_row_number(
        spark.range(400_000).selectExpr("id", "id div 399000 AS g"), ["id"], ["g"]
    )
    assert len(numbered_df.inputFiles()) > 3


def test_skew_join_splits_hot_restaurant_key_across_tasks(spark):
    # Scale Spark's thresholds down to the size of the test data.
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.shuffle.partitions": "32",
    }
    session = configure(spark.newSession())
    for key, value in settings.items():
        session.conf.set(key, value)
    requests_df = session.range(300_000, numPartitions=8).selectExpr(
        "uuid()", "if(id % 3 = 0, 0, id) AS restaurante_id"
    )
    restaurants_df = session.range(300_000).selectExpr(
        "id", "id AS admin_id", "4 AS total_mesas"
    )
    partition_ids = (
        with_owner(requests_df, restaurants_df)
        .selectExpr("*", "spark_partition_id() AS task")
        .toArrow()["task"]
    )
    assert max(partition_ids.value_counts().field("counts").to_pylist()) < 30_000


def test_order_line_aggregation_stays_parallel_on_highly_compressible_data(
    spark, source, nothing_is_small
):
    tables = open_source(
        spark, source(menus=[{}, {}], food_orders=[{"items": items(1, 2, 1)}] * 400)
    )
    assert (
        max_partition_fraction(
            build_edge_tables(tables, ZoneLookup(tables["zones"]))["CONTIENE"]
        )
        < 0.25
    )


def test_shuffle_partitions_scale_up_with_input_size(spark):
    session = configure(spark.newSession())
    partition_counts = []
    for num_partitions in (2, 5000, 100):
        tune_shuffle_partitions(session, num_partitions * BYTES_PER_PARTITION)
        partition_counts.append(get_shuffle_partitions(session))
    assert partition_counts == [8, 5000, 5000]


def test_scan_with_enough_splits_is_not_repartitioned(spark, plan):
    assert "Exchange" not in plan(repartition_small_scan(spark.range(100), "id"))


@pytest.mark.parametrize(
    "job", [graph.co_purchase_top, graph.graph_census, delivery.delivery_zone_demand]
)
def test_large_tables_avoid_broadcast_cross_join_and_single_partition(
    spark, awkward, plan, nothing_is_small, job
):
    assert not re.search(
        "Broadcast|CartesianProduct|SinglePartition", plan(job(spark, awkward))
    )
