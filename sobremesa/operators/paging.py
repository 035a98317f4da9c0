"""Batch pagination: serve many page requests over many lists in one pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sobremesa.operators.ranking import with_row_number


def pages(
    df: DataFrame, requests: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Join each request to rows ``skip + 1`` through ``skip + size`` of its group, with a 1-based ``position``.

    Row numbers are computed once per group, regardless of its size or the number of requests. Each
    request then joins only on the row numbers it needs.
    """
    page_positions = requests.selectExpr("*", "explode(sequence(1, size)) AS position")
    return (
        page_positions.selectExpr("*", "bigint(skip) + position AS _place")
        .join(with_row_number(df, order_by, group_by, "_place"), [*group_by, "_place"])
        .drop("_place")
    )
