"""Date and time column helpers. Times of day are strings in ``HH:mm:ss`` format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sobremesa.functions import as_column, flag

MONTH_COLUMNS = ("year", "month")

_STRICT_TIME_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
_LENIENT_TIME_PATTERN = r"\A([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?\z"


def valid_time_or_null(col: Column | str) -> Column:
    """Return the value if it is a valid ``HH:mm:ss`` time, otherwise null."""
    col = as_column(col)
    return F.when(col.rlike(_STRICT_TIME_PATTERN), col)


def normalize_time(col: Column | str) -> Column:
    """Normalize ``H:mm`` or ``HH:mm``, with optional seconds, to ``HH:mm:ss``. Invalid values become null."""
    col = as_column(col)
    zero_padded = F.when(col.substr(2, 1) == ":", F.concat(F.lit("0"), col)).otherwise(
        col
    )
    return F.when(col.rlike(_LENIENT_TIME_PATTERN), F.rpad(zero_padded, 8, ":00"))


def reservation_timestamp() -> Column:
    """Combine ``fecha`` and ``hora`` into a timestamp, defaulting to midnight if ``hora`` is null or invalid."""
    return F.concat_ws(
        " ", F.col("fecha").cast("string"), valid_time_or_null("hora")
    ).cast("timestamp")


def timestamp_literal(value: str) -> Column:
    """Return a UTC timestamp literal from a ``yyyy-MM-dd`` string with an optional time of day."""
    return F.lit(value).cast("timestamp")


def audit_timestamps(created_at: Column | str) -> dict[str, Column]:
    """Return the creation and update audit columns for a new row, both set to ``created_at``."""
    return dict.fromkeys(
        ("fecha_creacion", "fecha_actualizacion"),
        as_column(created_at).cast("timestamp"),
    )


def year_month(timestamp: Column | str = "fecha_creacion") -> tuple[Column, Column]:
    """Extract the ``year`` and ``month`` columns from a timestamp."""
    return F.year(timestamp).alias("year"), F.month(timestamp).alias("month")


def is_weekend(timestamp: Column | str) -> Column:
    """Return 1 for Saturdays and Sundays, otherwise 0."""
    return flag(F.weekday(timestamp) >= 5)


def time_id(timestamp: Column | str) -> Column:
    """Return the hourly time dimension key as a ``yyyyMMddHH`` integer."""
    return (
        (F.year(timestamp) * 100 + F.month(timestamp)) * 100 + F.dayofmonth(timestamp)
    ) * 100 + F.hour(timestamp)


def time_key_to_date_string(time_key: str) -> Column:
    """Convert a time dimension key column to a ``yyyy-MM-dd`` string."""
    date_expr = f"make_date({time_key} div 1000000, {time_key} div 10000 % 100, {time_key} div 100 % 100)"
    return F.expr(date_expr).cast("string")
