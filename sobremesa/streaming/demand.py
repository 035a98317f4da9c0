"""Streaming demand metrics from reservation and search requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sobremesa.functions.states import is_active_reservation
from sobremesa.functions.text import tokens
from sobremesa.functions.times import MONTH_COLUMNS, year_month
from sobremesa.operators import union_all
from sobremesa.operators.ranking import top_k_per_group, with_row_number
from sobremesa.service.requests import ARRIVAL_ORDER
from sobremesa.service.seating import RESTAURANT_DAY_KEYS
from sobremesa.sources import Source, Store, open_source
from sobremesa.streaming.sinks import MonthlyTable, foreach_batch_writer, run_streams

MAX_TRENDING_PHRASES = 10

_BOOKING_PRESSURE_SCHEMA = """
    restaurante_id bigint, fecha date, requests bigint, free_tables bigint, excess bigint, overflow_at timestamp,
    earliest array<struct<received_at: timestamp, request_id: bigint>>"""
_TREND_SCHEMA = "window_start timestamp, rank int, phrase string, searches bigint"


def compute_booking_pressure(
    counts: DataFrame, arrivals: DataFrame, tables: Source
) -> DataFrame:
    """Compare ``requests`` with free tables per restaurant and day, and find the first request over capacity.

    That request is always among the day's first ``capacity + 1`` arrivals, which are stored in ``earliest``.
    """
    capacities = tables["restaurants"].selectExpr(
        "id AS restaurante_id", "greatest(total_mesas, 0) AS capacity"
    )
    date_filter = F.col("fecha").isin(counts.agg(F.collect_set("fecha")).first()[0])
    active_reservations = (
        tables["reservations"]
        .where(date_filter & is_active_reservation())
        .join(counts, RESTAURANT_DAY_KEYS, "left_semi")
    )
    booked_counts = active_reservations.groupBy(*RESTAURANT_DAY_KEYS).agg(
        F.count("*").alias("booked")
    )
    return (
        with_row_number(arrivals.distinct(), ARRIVAL_ORDER, RESTAURANT_DAY_KEYS)
        .join(capacities, "restaurante_id")
        .where("position - 1 <= capacity")
        .groupBy(*RESTAURANT_DAY_KEYS)
        .agg(
            F.max("capacity").alias("capacity"),
            F.sort_array(F.collect_list(F.struct(*ARRIVAL_ORDER))).alias("earliest"),
        )
        .join(counts, RESTAURANT_DAY_KEYS)
        .join(booked_counts, RESTAURANT_DAY_KEYS, "left")
        .select(
            "*",
            *year_month("fecha"),
            F.expr("int(greatest(capacity - coalesce(booked, 0), 0)) AS free_tables"),
        )
        .withColumn("excess", F.expr("greatest(requests - free_tables, 0)"))
        .withColumn("overflow_at", F.expr("get(earliest, free_tables).received_at"))
    )


def stream_booking_pressure(
    spark: SparkSession,
    source: str | Source,
    output: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``live_booking_pressure``: daily requests in excess of free tables, and when the overflow began."""
    tables = open_source(spark, source)
    store = Store(spark, output)
    pressure_table = MonthlyTable(
        store, "live_booking_pressure", _BOOKING_PRESSURE_SCHEMA, RESTAURANT_DAY_KEYS
    )

    def process_batch(batch_df: DataFrame) -> None:
        counts = batch_df.select(*RESTAURANT_DAY_KEYS, "requests").dropna()
        affected_days = counts.select(*RESTAURANT_DAY_KEYS, *year_month("fecha"))
        stored_arrivals = (
            pressure_table.read_months_of(affected_days)
            .join(affected_days, RESTAURANT_DAY_KEYS, "left_semi")
            .select(*RESTAURANT_DAY_KEYS, F.inline("earliest"))
        )
        arrivals = stored_arrivals.unionByName(
            batch_df.select(*RESTAURANT_DAY_KEYS, *ARRIVAL_ORDER).dropna()
        )
        pressure_table.upsert(
            compute_booking_pressure(counts, arrivals, tables), affected_days
        )

    bookings = tables.stream("api_requests").where("kind = 'create_reservation'")
    requests = bookings.select(*ARRIVAL_ORDER, "restaurante_id", "body.fecha").dropna()
    totals = (
        requests.dropDuplicates(["request_id"])
        .groupBy(*RESTAURANT_DAY_KEYS)
        .agg(F.count("*").alias("requests"))
    )
    # Each micro-batch has two kinds of row: incoming requests and the updated totals for their days.
    run_streams(
        store,
        {
            "live_booking_pressure": foreach_batch_writer(
                union_all([requests, totals]), process_batch
            )
        },
        every,
    )
    return pressure_table.read().drop("earliest", *MONTH_COLUMNS)


def stream_trending_searches(
    spark: SparkSession,
    source: str | Source,
    output: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``live_trending_searches``: the top ten search phrases per 24-hour window, sliding every six hours.

    Counts only increase, so it is enough to rank a window's previous top phrases and those updated in the batch.
    """
    tables = open_source(spark, source)
    store = Store(spark, output)
    trends_table = MonthlyTable(
        store, "live_trending_searches", _TREND_SCHEMA, ["window_start"]
    )

    def process_batch(counts: DataFrame) -> None:
        counts = counts.select("*", *year_month("window_start"))
        previous_top = trends_table.read_months_of(counts).join(
            counts.select("window_start").distinct(), "window_start"
        )
        candidates = (
            counts.unionByName(previous_top.drop("rank"))
            .groupBy(*MONTH_COLUMNS, "window_start", "phrase")
            .agg(F.max("searches").alias("searches"))
        )
        trends_table.upsert(
            top_k_per_group(
                candidates,
                ["window_start"],
                [F.desc("searches"), "phrase"],
                MAX_TRENDING_PHRASES,
            )
        )

    counts = (
        tables.stream("search_requests")
        .select(*ARRIVAL_ORDER, "q")
        .dropna()
        .dropDuplicates(["request_id"])
        .withColumn("phrase", F.array_join(tokens("q"), " "))
        .where("phrase <> ''")
        .groupBy(F.window("received_at", "24 hours", "6 hours"), "phrase")
        .agg(F.count("*").alias("searches"))
        .selectExpr("window.start AS window_start", "phrase", "searches")
    )
    run_streams(
        store,
        {"live_trending_searches": foreach_batch_writer(counts, process_batch)},
        every,
    )
    return trends_table.read().drop(*MONTH_COLUMNS)
