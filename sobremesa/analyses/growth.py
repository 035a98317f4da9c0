"""Month-over-month growth. Every window partition in this module has at most one row per month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sobremesa.analyses.sales import monthly_sales
from sobremesa.functions.money import (
    to_decimal,
    growth_pct,
    line_amount,
    money_sum,
    safe_divide,
)
from sobremesa.operators.order_lines import order_lines
from sobremesa.sources import Source, Store, open_source


def monthly_growth(
    spark: SparkSession, source: str | Source, output: str | None = None
) -> DataFrame:
    """Publish monthly orders, customers and revenue, with growth over the previous month that had orders."""
    monthly = (
        monthly_sales(open_source(spark, source)["food_orders"])
        .groupBy("year", "month")
        .agg(
            F.count("*").alias("orders"),
            F.count_distinct("usuario_id").alias("customers"),
            money_sum(to_decimal("total")).alias("revenue"),
            safe_divide(F.sum(to_decimal("total")), F.count("*")).alias("avg_ticket"),
        )
    )
    measures = ("revenue", "orders")
    window = Window.orderBy("year", "month")
    monthly = monthly.withColumns(
        {f"previous_{name}": F.lag(name).over(window) for name in measures}
    )
    monthly = monthly.withColumns(
        {
            f"{name}_growth_pct": growth_pct(name, f"previous_{name}")
            for name in measures
        }
    )
    return Store(spark, output).publish("monthly_growth", monthly)


def compute_monthly_revenue_growth(
    lines: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Compute revenue and month-over-month growth per group and calendar month from priced order lines.

    Missing months between a group's first and last sale are filled with zero revenue.
    """
    window = Window.partitionBy(*group_by).orderBy("month_no")
    monthly_revenue = lines.groupBy(
        *group_by, F.expr("year * 12 + month - 1 AS month_no")
    ).agg(money_sum(line_amount()).alias("revenue"))
    # Fill gaps by exploding each row into one row per month, stopping before the next month with sales.
    gap_filled = (
        monthly_revenue.withColumn(
            "until", F.coalesce(F.lead("month_no").over(window) - 1, "month_no")
        )
        .selectExpr(
            *group_by,
            "revenue",
            "posexplode(sequence(month_no, until)) AS (months_silent, month_no)",
        )
        .withColumn("revenue", F.expr("if(months_silent = 0, revenue, 0)"))
    )
    return gap_filled.select(
        *group_by,
        F.expr("int(month_no div 12) AS year"),
        F.expr("month_no % 12 + 1 AS month"),
        "revenue",
        F.lag("revenue").over(window).alias("previous_revenue"),
    ).withColumn("growth_pct", growth_pct("revenue", "previous_revenue"))


def category_growth(spark: SparkSession, source: str | Source) -> DataFrame:
    """Compute month-over-month revenue growth per dish category."""
    tables = open_source(spark, source)
    lines = order_lines(
        monthly_sales(tables["food_orders"]), tables["menus"], "categoria", "precio"
    )
    return compute_monthly_revenue_growth(lines, ["categoria"])


def restaurant_category_growth(spark: SparkSession, source: str | Source) -> DataFrame:
    """Compute month-over-month revenue growth per restaurant and dish category."""
    tables = open_source(spark, source)
    lines = order_lines(
        monthly_sales(tables["food_orders"]), tables["menus"], "categoria", "precio"
    )
    return compute_monthly_revenue_growth(lines, ["restaurante_id", "categoria"])
