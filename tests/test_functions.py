from __future__ import annotations

from pyspark.sql import functions as F

from sobremesa.functions.json_values import parse_items
from sobremesa.functions.money import to_decimal, growth_pct, to_money, safe_divide, tax
from sobremesa.functions.text import tokens
from sobremesa.functions.times import normalize_time, time_id, valid_time_or_null
from sobremesa.sources.schemas import create_small_dataframe


def assert_expression_results(spark, data_type, expression, expected):
    """Assert that ``expression``, evaluated on column ``x``, maps each key of ``expected`` to its value."""
    df = create_small_dataframe(spark, ([x] for x in expected), f"x {data_type}")
    assert dict(df.select("x", expression).collect()) == expected


def test_parse_items_preserves_positions_and_accepts_only_integers(spark):
    # The malformed JSON strings are synthetic test inputs.
    expected = {
        '[{"menu_id": 7, "cantidad": 2}]': [(7, 2)],
        ' {"cantidad":1,"menu_id":7,"extra":[]}': [(7, 1)],
        '[3, {"menu_id": "7", "cantidad": 2.0}, {"menu_id": 8}]': [
            (None, None),
            (None, None),
            (8, None),
        ],
        '[{"menu_id": 7, "cantidad": "2"}, {"menu_id": 8, "cantidad": 0}]': [
            (7, None),
            (8, 0),
        ],
        '[{"menu_id": 7, "cantidad": 3000000000}]': [(7, None)],
        "[]": [],
        "null": None,
        '"[{\\"menu_id\\": 7}]"': None,
        '[{"menu_id": 7}, {"menu_id"': None,
        '[{"menu_id": 7}]}': None,
        '[{"menu_id":1}],"a":1': None,
        '[{"menu_id":1}],[{"menu_id":2}]': None,
        '[{"menu_id":1}],[{"menu_id":2}]] junk': None,
        '{"menu_id":1}}] junk': None,
        '{"menu_id":1}] junk': None,
        "[{'menu_id': 7}]": None,
    }
    assert_expression_results(spark, "string", parse_items("x"), expected)


def test_money_rounds_half_away_from_zero(spark):
    assert_expression_results(
        spark,
        "double",
        to_money(to_decimal("x")),
        {1.005: 1.01, 2.675: 2.68, -1.005: -1.01, 0.004999: 0.0},
    )
    assert_expression_results(
        spark, "double", to_money(tax("x")), {0.0625: 0.01, 10.0: 0.8, 0.06: 0.0}
    )


def test_division_avoids_double_rounding(spark):
    assert_expression_results(
        spark,
        "bigint",
        safe_divide(F.lit(10**7), F.col("x")),
        {2 * 10**9: 0.01, 2 * 10**9 + 1: 0.0, 0: None},
    )
    assert_expression_results(
        spark,
        "double",
        growth_pct(F.lit(7.0), "x"),
        {8.0: -12.5, 3.0: 133.33, 0.0: None, None: None},
    )


def test_time_normalization_validation_and_id(spark):
    expected = {
        "9:05": "09:05:00",
        "09:05": "09:05:00",
        "9:05:07": "09:05:07",
        "24:00": None,
        "9:5": None,
        "": None,
    }
    assert_expression_results(spark, "string", normalize_time("x"), expected)
    assert_expression_results(
        spark,
        "string",
        valid_time_or_null("x"),
        {"23:59:59": "23:59:59", "23:59": None, "23:59:59\n": None},
    )
    assert_expression_results(
        spark, "string", time_id("x"), {"2024-02-29 23:59:59": 2024022923}
    )


def test_tokenization_preserves_accents_and_splits_on_non_alphanumerics(spark):
    assert_expression_results(
        spark,
        "string",
        tokens("x"),
        {"¡PIÑA_2x1, nº7!": ["piña", "2x1", "nº7"], "🌶 ": [], None: None},
    )
