"""Count item co-occurrences within baskets without a self-join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sobremesa.operators import dealt_by

TILE_SIDE = 32


def _build_pair_tiles(baskets: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Split each basket's pair matrix into ``(lows, highs)`` tiles of at most 32 by 32 items.

    Diagonal tiles have null ``highs``.
    """
    last_block = f"(size(basket) - 1) div {TILE_SIDE}"
    return (
        # Drop single-item baskets with a generator; a filter would make Spark compute each basket twice.
        baskets.selectExpr(
            *group_by,
            "weight",
            "explode(filter(array(basket), b -> size(b) > 1)) AS basket",
        )
        .selectExpr("*", f"explode(sequence(0, {last_block})) AS i")
        .selectExpr("*", f"explode(sequence(i, {last_block})) AS j")
        .selectExpr(
            *group_by,
            f"slice(basket, int(i * {TILE_SIDE} + 1), {TILE_SIDE}) AS lows",
            f"if(i < j, slice(basket, int(j * {TILE_SIDE} + 1), {TILE_SIDE}), NULL) AS highs",
            "bigint(weight) AS weight",
        )
    )


def _pairs(tiles: DataFrame, group_by: Sequence[str]) -> DataFrame:
    highs_expr = f"coalesce(highs, slice(lows, place + 2, {TILE_SIDE}))"
    return tiles.selectExpr("*", "posexplode(lows) AS (place, low)").selectExpr(
        *group_by, "low", f"explode({highs_expr}) AS high", "weight"
    )


def pair_occurrences(baskets: DataFrame) -> DataFrame:
    """Return a ``(low, high, weight)`` row for each item pair in each basket, without a shuffle."""
    return _pairs(_build_pair_tiles(baskets, ()), ())


def cooccurrences(baskets: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return ``(*group_by, low, high, weight)`` rows whose weights sum to each pair's basket count.

    ``baskets`` has an ascending array ``basket`` of distinct items and a ``weight``, the number of
    baskets the row represents. Identical tiles are aggregated before pairs are generated, so a frequent
    combination is exploded only once. A basket with thousands of items is spread across many tasks
    without being truncated.
    """
    tiles = (
        _build_pair_tiles(baskets, group_by)
        .groupBy(*group_by, "lows", "highs")
        .agg(F.sum("weight").alias("weight"))
    )
    # The key order must differ from the groupBy above, or Spark would remove this shuffle as redundant.
    return _pairs(dealt_by(tiles, "highs", "lows", *group_by), group_by)


def pair_counts(baskets: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group and pair ``low < high``, with the count of baskets containing both as ``together``."""
    pairs = cooccurrences(baskets, group_by)
    return pairs.groupBy(*group_by, "low", "high").agg(
        F.sum("weight").alias("together")
    )
