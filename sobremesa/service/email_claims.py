"""Resolve uniqueness conflicts between e-mail change requests (claims).

Each verdict depends on the earlier ones, so claims are partitioned into slices by arrival order, and each task
replays one slice. Slices run in parallel, each from the initial state implied by the previous iteration's verdicts.
Once an iteration changes no verdict, the result matches sequential processing. Convergence takes roughly one iteration
per slice spanned by the longest chain of e-mail reassignments, and never more iterations than there are slices.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sobremesa.operators import union_all
from sobremesa.operators.ranking import with_row_number
from sobremesa.sources.scratch import materialize_with_metrics, drop_materialized


def _preceding_slices_window(key: str) -> WindowSpec:
    """Return a window over a key's earlier slices. The input has one row per key and slice, regardless of claim count."""
    return (
        Window.partitionBy(key)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_initial_state(claims: DataFrame, existing: DataFrame) -> DataFrame:
    """Add the row's current e-mail (``own``) and the claimed e-mail's ``holders`` count, as of the start of the slice."""
    row_states = (
        claims.groupBy("id", "slice")
        .agg(
            F.max_by("email", F.when(F.col("granted"), F.col("position"))).alias(
                "gained"
            )
        )
        .join(existing.select("id", "email"), "id")
        .withColumn(
            "own",
            F.coalesce(
                F.last("gained", ignorenulls=True).over(_preceding_slices_window("id")),
                "email",
            ),
        )
    )
    updated_rows = row_states.where("gained IS NOT NULL")
    deltas = [
        claims.selectExpr("email", "slice", "0 AS change"),
        existing.join(claims, "email", "left_semi").selectExpr(
            "email", "-1L AS slice", "1 AS change"
        ),
        updated_rows.selectExpr(
            "slice", "stack(2, own, -1, gained, 1) AS (email, change)"
        ),
    ]
    net_deltas = (
        union_all(deltas).groupBy("email", "slice").agg(F.sum("change").alias("change"))
    )
    holder_count = F.zeroifnull(
        F.sum("change").over(_preceding_slices_window("email"))
    ).alias("holders")
    enriched_claims = claims.join(
        row_states.select("id", "slice", "own"), ["id", "slice"]
    )
    return enriched_claims.join(
        net_deltas.select("email", "slice", holder_count), ["email", "slice"]
    )


def find_rejected_claims(
    claims: DataFrame,
    existing: DataFrame,
    order_by: Sequence[str],
    *,
    slice_size: int = 250_000,
) -> DataFrame:
    """Return the ``request_id`` of each claim whose ``email``, on arrival, belongs to other rows and not to its ``id``.

    Any other claim is granted and immediately releases the row's previous e-mail. Two rows therefore cannot swap
    e-mails directly. Every ``id`` must be in ``existing``. ``slice_size`` limits task size and does not affect the result.
    """
    sliced_claims = with_row_number(
        claims.select("id", "email", *order_by), order_by
    ).selectExpr(
        "request_id",
        "id",
        "email",
        "position",
        f"(position - 1) DIV {slice_size} AS slice",
        "false AS granted",
    )
    schema = sliced_claims.withColumn("changed", F.lit(False)).schema

    def replay_slice(slice_pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = slice_pdf.sort_values("position")
        granted = []
        email_by_id = dict(zip(pdf["id"], pdf["own"]))
        holder_counts = Counter(dict(zip(pdf["email"], pdf["holders"])))
        for row_id, email in zip(pdf["id"], pdf["email"]):
            granted.append(email_by_id[row_id] == email or not holder_counts[email])
            if granted[-1]:
                holder_counts[email_by_id[row_id]] -= 1
                holder_counts[email] += 1
                email_by_id[row_id] = email
        return pdf.assign(granted=granted, changed=pdf["granted"] != granted)[
            schema.names
        ]

    verdicts, metrics = materialize_with_metrics(
        sliced_claims, slices=F.coalesce(F.max("slice") + 1, F.lit(0))
    )
    for _ in range(metrics["slices"]):
        replayed = (
            _with_initial_state(verdicts, existing)
            .groupBy("slice")
            .applyInPandas(replay_slice, schema)
        )
        previous_verdicts = verdicts
        verdicts, metrics = materialize_with_metrics(
            replayed, changed=F.count_if("changed")
        )
        drop_materialized(previous_verdicts)
        if not metrics["changed"]:
            break
    return verdicts.where("NOT granted").select("request_id")
