"""Tokenization and default values for free-text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sobremesa.functions import as_column


def tokens(text: Column | str) -> Column:
    """Split text into lowercase tokens of Unicode letters and digits, preserving accents."""
    return F.transform(
        F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), 0),
        lambda token: F.lower(token),
    )


def or_default(text: Column | str, default: str) -> Column:
    """Return the text, or ``default`` if it is null or empty."""
    text = as_column(text)
    return F.when(text != "", text).otherwise(default)
