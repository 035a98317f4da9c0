"""Order routes so that each starts near the end of the previous one, without collecting the routes.

Only the route count per (start, finish) zone pair matters. Each count is decomposed into powers of two.
Zone pairs that share a power form one chain, which is repeated for that many laps with different routes on
each lap. A task therefore holds at most one row per zone pair, regardless of the number of routes.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame

from sobremesa.operators.ranking import with_row_number

CHAIN_ORDER = ("laps", "lap", "link")


def chain_routes(routes: DataFrame, key_col: str, group_col: str) -> DataFrame:
    """Compute the ``CHAIN_ORDER`` sort columns for each route (``key_col``) within its group (``group_col``).

    ``start`` and ``finish`` are positions along a tour of all zones, so close values indicate nearby zones.
    """

    def build_greedy_chain(pairs: pd.DataFrame) -> pd.DataFrame:
        pairs = pairs.sort_values("finish", ignore_index=True)
        pending_by_start = defaultdict(list)
        for row_idx, (start, finish) in enumerate(
            zip(pairs["start"], pairs["finish"], strict=True)
        ):
            pending_by_start[start].append((row_idx, finish))
        starts, current, order = sorted(pending_by_start), 0, []
        while starts:
            right_idx = bisect_left(starts, current)
            nearest = min(
                (abs(start - current), start)
                for start in starts[max(right_idx - 1, 0) : right_idx + 1]
            )[1]
            row_idx, current = pending_by_start[nearest].pop()
            order.append(row_idx)
            if not pending_by_start[nearest]:
                starts.remove(nearest)
        return pairs.loc[order].assign(link=range(len(order)))

    pair_keys = [group_col, "start", "finish"]
    powers_expr = "filter(transform(sequence(0, 62), bit -> shiftleft(1L, bit)), power -> count & power > 0)"
    pair_laps = (
        routes.groupBy(*pair_keys)
        .count()
        .selectExpr("*", f"explode({powers_expr}) AS laps")
    )
    links = pair_laps.groupBy(group_col, "laps").applyInPandas(
        build_greedy_chain, f"{pair_laps.schema.toNullable().toDDL()}, link int"
    )
    return (
        with_row_number(routes, [key_col], pair_keys)
        .join(links, pair_keys)
        .selectExpr(
            group_col, key_col, "laps", "position - 1 - count % laps AS lap", "link"
        )
        .where("lap >= 0 AND lap < laps")
    )
