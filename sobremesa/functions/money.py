"""Exact money arithmetic.

Amounts are stored as doubles, whose sums depend on row order. They are therefore summed as
decimals and rounded once (half away from zero) when cast back to double.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from sobremesa.functions import as_column

TAX_RATE = Decimal("0.08")
DECIMAL_TYPE = "decimal(24,6)"


def to_decimal(amount: Column | str) -> Column:
    """Cast an amount to decimal. A scale of six preserves fractional cents until the final rounding."""
    return as_column(amount).cast(DECIMAL_TYPE)


def round_to_cents(amount: Column | str) -> Column:
    """Round a decimal amount to whole cents."""
    return F.round(amount, 2)


def to_money(amount: Column | str) -> Column:
    """Round a decimal amount to cents and cast it to double for reporting."""
    return round_to_cents(amount).cast("double")


def money_sum(amount: Column | str) -> Column:
    """Return the sum of decimal amounts as a double rounded to cents, or 0 if there are none."""
    return F.coalesce(to_money(F.sum(amount)), F.lit(0.0))


def rounded_sum(amount: Column | str) -> Column:
    """Sum decimal amounts and round the total to the nearest integer."""
    return F.round(F.sum(amount)).cast("bigint")


def line_amount() -> Column:
    """Return ``cantidad * precio`` as a decimal, or null if the quantity is missing."""
    return F.col("cantidad") * to_decimal("precio")


def tax(subtotal: Column | str, rate: Decimal = TAX_RATE) -> Column:
    """Compute the tax on a decimal subtotal, rounded to cents."""
    return round_to_cents(to_decimal(subtotal) * F.lit(rate))


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Return the exact quotient rounded to two decimal places as a double, or null if the divisor is 0.

    Decimal division rounds implicitly, and double rounding can be off by a cent. Truncating the
    quotient to three decimal places does not affect the final rounding.
    """
    thousandths = F.call_function(
        "div", dividend * F.expr("1000L"), F.when(divisor != 0, divisor)
    )
    return to_money(thousandths * F.lit(Decimal("0.001")))


def growth_pct(current: Column | str, previous: Column | str) -> Column:
    """Return the percentage change from ``previous``, or null if ``previous`` is null or 0."""
    return safe_divide(
        (to_decimal(current) - to_decimal(previous)) * 100, to_decimal(previous)
    )
