"""Compare approximate aggregations with exact results."""

from __future__ import annotations

import math

import pytest

from sobremesa import analyses
from sobremesa.graph.sql import DISH_PAIRS
from sobremesa.operators.sql import SALES
from tests.tables import run_query, rows


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_active_customers(spark, folder):
    exact_sql = f"""
        SELECT restaurante_id, period, count(*), count(DISTINCT usuario_id)
        FROM (
            SELECT *, fecha_creacion AS t,
                unnest([strftime(t, '%Y-%m'), year(t) || '-Q' || quarter(t), year(t)::VARCHAR, 'all']) AS period
            FROM {SALES}
        )
        GROUP BY period, ROLLUP (restaurante_id)"""
    actual = rows(analyses.approx_active_customers(spark, folder))
    for (*group, estimate), (*expected, exact_count) in zip(
        actual, rows(run_query(folder, exact_sql)), strict=True
    ):
        assert group == expected
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_ticket_percentiles(spark, folder):
    exact_sql = f"""
        SELECT restaurante_id, lower(tipo_entrega) AS kind, count(*), max(total), list(total ORDER BY total)
        FROM {SALES} GROUP BY kind, ROLLUP (restaurante_id)"""
    actual = rows(analyses.approx_ticket_percentiles(spark, folder))
    for row, (*expected, totals) in zip(
        actual, rows(run_query(folder, exact_sql)), strict=True
    ):
        assert list(row[:4]) == expected
        for estimate, p in zip(row[4:], (0.5, 0.9, 0.99), strict=True):
            min_rank = math.floor((p - 0.005) * len(totals))
            max_rank = math.ceil((p + 0.005) * len(totals))
            assert estimate in totals[max(min_rank - 1, 0) : max_rank]


def test_frequent_dish_pairs(spark, folder):
    exact_counts = {
        (low_id, high_id): count
        for low_id, high_id, count in rows(run_query(folder, f"FROM {DISH_PAIRS}"))
    }
    total = sum(exact_counts.values())
    actual = rows(analyses.approx_frequent_dish_pairs(spark, folder))
    assert {
        pair for pair, count in exact_counts.items() if count >= 0.0002 * total
    } <= {row[:2] for row in actual}
    for low_id, high_id, estimate, reported_total in actual:
        assert reported_total == total
        assert (
            abs(estimate - exact_counts[low_id, high_id])
            <= 0.0001 * total
            <= exact_counts[low_id, high_id]
        )
