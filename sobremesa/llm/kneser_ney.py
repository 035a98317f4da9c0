"""Train and apply an interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) with DataFrames.

The model stores one weight per word n-gram: its log probability gain over the lower-order estimate, plus the
back-off weight it applies to the next word. A text's log probability is then a sum over its n-grams, so
scoring takes a single join and does not need to group the different n-gram orders by token.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sobremesa.llm.batches import Ragged, iter_chunks, concat_ranges
from sobremesa.llm.corpus import select_texts
from sobremesa.llm.unigrams import tokens_of
from sobremesa.llm.weight_join import sum_weights
from sobremesa.operators import union_all
from sobremesa.sources.scratch import materialize, materialize_with_metrics

# Arbitrary start-of-sequence sentinel that pads the context before a text's first token.
START = 0x510E527FADE682D1
# Fallback discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)
_FIXED_POINT_SCALE = 1 << 20
_HASH_ROTATION_BITS = 7


@dataclass(frozen=True)
class KneserNeyModel:
    order: int
    weights: DataFrame
    per_token: float
    per_text: float


def _get_lagged_tokens(tokens: Ragged, order: int) -> list[np.ndarray]:
    """Return one token array per lag from 0 to ``order - 1``, padding the start of each text with ``START``."""
    positions = concat_ranges(0, tokens.lengths)
    return [
        np.where(positions >= lag, np.roll(tokens.values, lag), START)
        for lag in range(order)
    ]


def _compute_ngram_keys(texts: pa.Array, order: int) -> Ragged:
    """Return the hash keys of the n-grams of length 1 to ``order`` that end at each token."""
    tokens = tokens_of(texts)
    keys = np.empty((len(tokens.values), order), np.uint64)
    key = np.uint64(0)
    for lag, lagged_tokens in enumerate(_get_lagged_tokens(tokens, order)):
        bits = lagged_tokens.view(np.uint64)
        shift = np.uint64(_HASH_ROTATION_BITS * lag % 64)
        keys[:, lag] = key = key ^ (
            bits << shift | bits >> (np.uint64(64) - shift) % np.uint64(64)
        )
    return Ragged(keys.ravel().view(np.int64), tokens.offsets * order)


def _key(token_cols: Sequence[str]) -> Column:
    """Build the same key as ``_compute_ngram_keys`` from columns ordered by lag, rotating each hash by its lag."""
    shifts = [
        (F.col(name), _HASH_ROTATION_BITS * lag % 64)
        for lag, name in enumerate(token_cols)
    ]
    rotated = (
        F.shiftleft(bits, shift).bitwiseOR(F.shiftrightunsigned(bits, 64 - shift))
        for bits, shift in shifts
    )
    return reduce(
        lambda key, bits: key.bitwiseXOR(bits), rotated, F.lit(0).cast("long")
    )


def discounts(counts_of_counts: Sequence[int]) -> tuple[float, ...]:
    """Estimate the three discounts from the number of n-grams with each count from 1 to 4."""
    if not all(counts_of_counts):
        return DEFAULT_DISCOUNTS
    ratio = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    estimates = tuple(
        k - (k + 1) * ratio * counts_of_counts[k] / counts_of_counts[k - 1]
        for k in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else DEFAULT_DISCOUNTS


def _count_ngrams_by_order(
    texts: DataFrame, token_cols: Sequence[str]
) -> list[DataFrame]:
    """Return one DataFrame per n-gram order, unigrams first, with ``uses``, ``count`` and ``discount``.

    ``count`` is the raw frequency at the highest order, and the number of distinct preceding words at lower orders.
    """

    def extract_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield pa.record_batch(
                _get_lagged_tokens(tokens_of(chunk["text"]), len(token_cols)),
                token_cols,
            )

    ngrams_df = texts.select("text").mapInArrow(
        extract_ngrams, ", ".join(f"{name} long" for name in token_cols)
    )
    ngrams_df = ngrams_df.withColumn("uses", F.lit(1))
    count_dfs = []
    count = F.col("count")
    for length in range(len(token_cols), 0, -1):
        ngrams_df, metrics = materialize_with_metrics(
            ngrams_df.groupBy(*token_cols[:length]).agg(
                F.sum("uses").alias("uses"), F.count("*").alias("count")
            ),
            **{f"seen_{k}": F.count_if(count == k) for k in (1, 2, 3, 4)},
        )
        d1, d2, d3_plus = discounts([metrics[name] for name in sorted(metrics)])
        count_dfs.append(
            ngrams_df.withColumn(
                "discount",
                F.when(count == 1, d1).when(count == 2, d2).otherwise(d3_plus),
            )
        )
    return count_dfs[::-1]


def train_kneser_ney(training_df: DataFrame, *, order: int = 3) -> KneserNeyModel:
    """Train the model on all of ``training_df``. A model trained on no text gives every document probability 1."""
    if order < 1:
        raise ValueError("order must be at least 1")
    token_cols = [f"back_{lag}" for lag in range(order)]
    unigrams_df, *higher_order_dfs = _count_ngrams_by_order(
        select_texts(training_df), token_cols
    )
    vocab_size, total_count, total_discount = unigrams_df.agg(
        F.count("*"), F.sum("count"), F.sum("discount")
    ).first()
    oov_probability = (
        total_discount / total_count / (vocab_size + 1) if vocab_size else 1.0
    )

    probability = (F.col("count") - F.col("discount")) / (
        total_count or 1
    ) + oov_probability
    probabilities_df = unigrams_df.select(
        _key(token_cols[:1]).alias("key"), "uses", probability.alias("probability")
    )
    factor_dfs = [
        probabilities_df.select(
            "key", "uses", (F.col("probability") / oov_probability).alias("factor")
        )
    ]
    for length, ngrams_df in enumerate(higher_order_dfs, start=2):
        ngrams_df = ngrams_df.withColumn("context", _key(token_cols[1:length]))
        contexts_df = ngrams_df.groupBy("context").agg(
            F.sum("count").alias("total"), F.sum("discount").alias("spare")
        )
        contexts_df = materialize(contexts_df)
        lower_order_df = probabilities_df.select(
            F.col("key").alias("suffix"), F.col("probability").alias("lower")
        )
        probabilities_df = (
            ngrams_df.select(
                _key(token_cols[:length]).alias("key"),
                _key(token_cols[: length - 1]).alias("suffix"),
                "context",
                "uses",
                F.expr("count - discount").alias("own"),
            )
            .join(contexts_df, "context")
            .join(lower_order_df, "suffix")
            .withColumn("backed_off", F.expr("spare * lower"))
            .selectExpr(
                "key",
                "uses",
                "(own + backed_off) / total AS probability",
                "1 + own / backed_off AS factor",
            )
        )
        if length < order:
            probabilities_df = materialize(probabilities_df)
        factor_dfs += [
            probabilities_df.drop("probability"),
            contexts_df.selectExpr("context AS key", "spare / total AS factor"),
        ]

    weight = F.rint(F.log10("factor") * _FIXED_POINT_SCALE).cast("long")
    weights_df = (
        union_all(factor_dfs)
        .groupBy("key")
        .agg(F.sum(weight).alias("weight"), F.sum("uses").alias("uses"))
    )
    # Only start-of-sequence contexts are not n-grams themselves. Their back-off weight applies once per text.
    weights_df, metrics = materialize_with_metrics(
        weights_df, opening=F.sum(F.when(F.isnull("uses"), F.col("weight")))
    )
    return KneserNeyModel(
        order,
        weights_df.where("uses > 0"),
        math.log10(oov_probability),
        (metrics["opening"] or 0) / _FIXED_POINT_SCALE,
    )


def compute_perplexities(docs_df: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Return ``n_tokens`` (words plus an end token), ``log10_probability`` and ``perplexity`` for each ``doc_id``."""
    sums_df = sum_weights(
        select_texts(docs_df),
        partial(_compute_ngram_keys, order=model.order),
        model.weights,
    )
    n_tokens = F.expr(f"n_keys DIV {model.order}")
    log10_probability = (
        F.col("total") / _FIXED_POINT_SCALE
        + n_tokens * model.per_token
        + model.per_text
    )
    return sums_df.select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        log10_probability.alias("log10_probability"),
        F.pow(10.0, -log10_probability / n_tokens).alias("perplexity"),
    )
