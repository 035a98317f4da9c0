"""Test that streaming results are independent of micro-batch boundaries and restarts."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sobremesa import streaming
from sobremesa.sources import FileSource, Store
from sobremesa.sources.schemas import create_small_dataframe
from sobremesa.streaming import sinks, sql
from tests.awkward import generate_edge_case_tables
from tests.outages import Outage
from tests.tables import assert_tables_equal, at, run_query, rows, write_rows

STREAM_SOURCES = {
    "stream_booking_pressure": "api_requests",
    "stream_trending_searches": "search_requests",
}


@contextmanager
def stop_after_writing(_spark):
    """Stub a micro-batch's scratch scope to fail the stream just before the batch is committed."""
    yield
    raise Outage


@pytest.mark.parametrize("name", streaming.__all__)
def test_batching_and_replay_do_not_change_result(spark, source, output, name):
    job = getattr(streaming, name)
    feed = STREAM_SOURCES.get(name, "order_changes")
    tables = generate_edge_case_tables(seed=2)
    source_dir = source(**tables | {feed: tables[feed][::2]})
    job(spark, source_dir, output)
    write_rows(Path(source_dir, f"{feed}.parquet/1.parquet"), feed, tables[feed][1::2])
    failure_patch = patch.object(sinks, "scratch_scope", stop_after_writing)
    with failure_patch, pytest.raises(StreamingQueryException, match="Outage"):
        job(spark, source_dir, output)
    assert_tables_equal(
        job(spark, source_dir, output),
        run_query(source_dir, getattr(sql, name.upper())),
    )


def test_late_orders_are_written_to_side_table_once(spark, source, output):
    late_order = {"change_id": 2, "pedido_id": 2, "arrived_at": at(hours=24, seconds=1)}
    source_dir = source(
        order_changes=[{"pedido_id": 1, "arrived_at": at(hours=24)}, late_order]
    )
    write_rows(
        Path(source_dir, "order_changes.parquet/1.parquet"),
        "order_changes",
        [late_order],
    )
    hourly_df = streaming.stream_hourly_orders(
        spark, FileSource(spark, source_dir, files_per_batch=1), output
    )
    assert rows(hourly_df, "orders", "revenue", "late_orders") == [(1, 10.8, 1)]
    assert rows(Store(spark, output).read("late_orders"), "pedido_id") == [(2,)]


def test_running_stream_picks_up_new_files(spark, source, output):
    def read_top_searches():
        with suppress(FileNotFoundError):
            trends = sinks.MonthlyTable.open(
                Store(spark, output), "live_trending_searches"
            )
            return rows(trends.read().select("phrase", "searches").distinct())

    def wait_for_top_searches(expected):
        deadline = time.monotonic() + 120
        while read_top_searches() != expected:
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.2)

    source_dir = source(search_requests=[{"request_id": 1, "q": "Flan"}] * 500)
    with ThreadPoolExecutor() as pool:
        stream_future = pool.submit(
            streaming.stream_trending_searches,
            spark,
            source_dir,
            output,
            every="1 second",
        )
        try:
            wait_for_top_searches([("flan", 1)])
            staging_path = Path(source_dir, "search_requests.parquet/_arriving")
            write_rows(
                staging_path, "search_requests", [{"q": "Flan"}, {"q": "¡flan!"}]
            )
            staging_path.rename(staging_path.with_name("1.parquet"))
            wait_for_top_searches([("flan", 2)])
        finally:
            for query in spark.streams.active:
                query.stop()


@pytest.fixture
def monthly(spark, output):
    """Return a month-partitioned table with keys 1 and 2 in January, 3 in February and 4 in March."""
    table = open_monthly_table(spark, output)
    table.upsert(
        make_monthly_df(
            spark, (1, "old", 1), (2, "old", 1), (3, "old", 2), (4, "old", 3)
        )
    )
    return table


def open_monthly_table(spark, output):
    return sinks.MonthlyTable(Store(spark, output), "t", "k int, v string", ["k"])


def make_monthly_df(spark, *records):
    return create_small_dataframe(
        spark, records, "k int, v string, month int"
    ).selectExpr("*", "2025 AS year")


def test_upsert_can_move_key_and_leave_old_partition_empty(spark, monthly, output):
    march_files = list(Path(output, "t/year=2025/month=3").iterdir())
    expected = [(2, "old", 1), (3, "new", 1), (4, "old", 3)]
    monthly.upsert(
        make_monthly_df(spark, (3, "new", 1)), make_monthly_df(spark, (3, None, 2))
    )
    monthly.upsert(make_monthly_df(spark), make_monthly_df(spark, (1, None, 1)))
    assert (
        rows(
            sinks.MonthlyTable.open(Store(spark, output), "t").read(), "k", "v", "month"
        )
        == expected
    )
    monthly.fold()
    assert rows(Store(spark, output).read("t"), "k", "v", "month") == expected
    assert list(Path(output, "t/year=2025/month=3").iterdir()) == march_files
    monthly.upsert(make_monthly_df(spark, (1, "back", 1)))
    assert rows(monthly.read(), "k", "v", "month") == [(1, "back", 1), *expected]


def test_partition_lost_during_compaction_is_recovered(
    spark, monthly, output, monkeypatch
):
    def truncate_january_and_fail(store, name, *_):
        store.write(
            f"{name}/year=2025/month=1",
            create_small_dataframe(spark, [], "k int, v string"),
        )
        raise Outage

    monkeypatch.setattr(sinks, "FOLD_AFTER_BATCHES", 1)
    with patch.object(
        Store, "write_partitions", truncate_january_and_fail
    ), pytest.raises(Outage):
        monthly.upsert(make_monthly_df(spark, (1, "new", 1)))
    reopened = open_monthly_table(spark, output)
    assert rows(reopened.read(), "k", "v") == [
        (1, "new"),
        (2, "old"),
        (3, "old"),
        (4, "old"),
    ]
    reopened.upsert(make_monthly_df(spark, (4, "new", 3)))
    assert rows(Store(spark, output).read("t"), "k", "v") == [
        (1, "new"),
        (2, "old"),
        (3, "old"),
        (4, "new"),
    ]


@pytest.mark.parametrize(
    "name", [name for name in streaming.__all__ if name not in STREAM_SOURCES]
)
def test_single_change_does_not_rewrite_large_partition(spark, source, output, name):
    def make_order(order_id):
        delivery = {
            "estado": "LISTO",
            "tipo_entrega": "DOMICILIO",
            "fecha_creacion": at(minutes=10 * order_id),
        }
        return {"change_id": order_id, "pedido_id": order_id, **delivery}

    job = getattr(streaming, name)
    source_dir = source(menus=[{}], order_changes=[make_order(n) for n in range(3000)])
    job(spark, source_dir, output)
    old_files = set(Path(output).rglob("*.parquet"))
    write_rows(
        Path(source_dir, "order_changes.parquet/1.parquet"),
        "order_changes",
        [make_order(3000)],
    )
    assert_tables_equal(
        job(spark, source_dir, output),
        run_query(source_dir, getattr(sql, name.upper())),
    )
    assert (
        1
        <= sum(
            pq.read_metadata(file).num_rows
            for file in set(Path(output).rglob("*.parquet")) - old_files
        )
        <= 4
    )
