"""Forecast hourly demand from a linear trend in weekly totals and an hour-of-week seasonal profile.

Orders are first aggregated by hour, so later steps scale with the time range, not the order volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sobremesa.functions.times import timestamp_literal
from sobremesa.operators.order_lines import exclude_cancelled
from sobremesa.sources import Source, Store, open_source
from sobremesa.sources.scratch import materialize

HOURS_PER_WEEK = 168


def _fit_trends(history: DataFrame, half_life: float) -> DataFrame:
    """Fit a weighted least-squares line per delivery type over all complete weeks, filling empty weeks with 0.

    The latest week has index -1. The line passes through ``mean`` at the weighted mean week index, ``middle``.
    """
    first_full_week = F.least(
        F.ceil(F.min("hour_no") / HOURS_PER_WEEK), F.lit(-1)
    ).alias("first")
    weeks = (
        history.groupBy("tipo_entrega")
        .agg(first_full_week)
        .selectExpr("*", "explode(sequence(first, -1)) AS week_no")
    )
    weekly_totals = history.groupBy("tipo_entrega", "week_no").agg(
        F.sum("orders").alias("orders")
    )
    moments = {
        "middle": "week_no",
        "mean": "orders",
        "square": "week_no * week_no",
        "product": "week_no * orders",
    }
    return (
        weeks.join(weekly_totals, ["tipo_entrega", "week_no"], "left")
        .fillna({"orders": 0})
        .withColumn("weight", F.pow(2.0, (F.col("week_no") + 1) / half_life))
        .groupBy("tipo_entrega")
        .agg(
            *(
                F.expr(f"sum(weight * {expr}) / sum(weight) AS {name}")
                for name, expr in moments.items()
            )
        )
        .withColumn(
            "slope",
            F.expr(
                "coalesce(try_divide(product - middle * mean, square - middle * middle), 0)"
            ),
        )
    )


def _fit_weekly_profiles(history: DataFrame, half_life: float) -> DataFrame:
    """Compute the weighted order ``share`` and last week's count per delivery type and hour-of-week ``slot``."""
    slots = history.groupBy("tipo_entrega", "slot").agg(
        F.expr(f"sum(orders * pow(2, week_no / {half_life}D)) AS weight"),
        F.expr("sum(if(week_no = -1, orders, 0)) AS baseline"),
    )
    return slots.withColumn(
        "share",
        F.try_divide(
            "weight", F.sum("weight").over(Window.partitionBy("tipo_entrega"))
        ),
    )


def _with_week_and_slot(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        f"floor(hour_no / {HOURS_PER_WEEK}) AS week_no",
        f"pmod(hour_no, {HOURS_PER_WEEK}) AS slot",
    )


def demand_forecast(
    spark: SparkSession,
    source: str | Source,
    output: str | None = None,
    *,
    cut: str = "2025-12-04",
    weeks: int = 4,
    trend_half_life: float = 8.0,
    profile_half_life: float = 26.0,
) -> DataFrame:
    """Forecast non-cancelled orders per delivery type and hour starting at ``cut``, alongside the actual counts.

    Uses the full history with exponentially decaying weights; the half-lives are in weeks.
    The report compares the squared error with a seasonal naive baseline that repeats the last week.
    """
    orders = exclude_cancelled(open_source(spark, source)["food_orders"])
    start = F.unix_seconds(timestamp_literal(cut))
    hour_offset = F.floor((F.unix_seconds("fecha_creacion") - start) / 3600).alias(
        "hour_no"
    )
    hourly_counts = materialize(
        orders.groupBy(
            F.lower("tipo_entrega").alias("tipo_entrega"), hour_offset
        ).count()
    )
    history = _with_week_and_slot(
        hourly_counts.where("hour_no < 0").withColumnRenamed("count", "orders")
    )
    trends = _fit_trends(history, trend_half_life)
    forecast = (
        _with_week_and_slot(
            trends.selectExpr(
                "*", f"explode(sequence(0, {weeks * HOURS_PER_WEEK - 1})) AS hour_no"
            )
        )
        .join(
            _fit_weekly_profiles(history, profile_half_life),
            ["tipo_entrega", "slot"],
            "left",
        )
        .join(
            hourly_counts.withColumnRenamed("count", "actual"),
            ["tipo_entrega", "hour_no"],
            "left",
        )
        .fillna(0, ["share", "baseline", "actual"])
        .select(
            "tipo_entrega",
            F.timestamp_seconds(start + F.col("hour_no") * 3600).alias("hour_start"),
            F.expr(
                "share * greatest(mean + slope * (week_no - middle), 0) AS forecast"
            ),
            "actual",
            "baseline",
        )
    )
    store = Store(spark, output)
    store.write("demand_forecast", forecast)
    stored = store.read("demand_forecast")
    error_exprs = (
        f"sum(pow({name} - actual, 2)) AS {name}_squared_error"
        for name in ("forecast", "baseline")
    )
    store.report("demand_forecast", stored.selectExpr(*error_exprs).first().asDict())
    return stored.drop("baseline")
