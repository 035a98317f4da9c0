"""A unigram model with add-one (Laplace) smoothing, used as the baseline for other language models."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sobremesa.llm.batches import Ragged, iter_chunks, to_normalized_bytes, hash_words
from sobremesa.llm.corpus import select_texts
from sobremesa.llm.weight_join import sum_weights
from sobremesa.sources.scratch import materialize_with_metrics

# Arbitrary sentinel that marks the end of a text in its sequence of word hashes.
END = 0x3C6EF372FE94F82B
_FIXED_POINT_SCALE = 1 << 32


def tokens_of(texts: pa.Array) -> Ragged:
    """Return the hashes of each text's ASCII-lowercased words, followed by ``END``."""
    return hash_words(to_normalized_bytes(texts)).closed_by(END)


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = np.concatenate(
            [tokens_of(chunk["text"]).values for chunk in iter_chunks([batch])]
        )
        yield pa.record_batch(
            list(np.unique(tokens, return_counts=True)), ["key", "uses"]
        )


def compute_unigram_scores(docs: DataFrame, train_docs: DataFrame) -> DataFrame:
    """Sum ``log10((c + 1) / (N + V + 1))`` over each document's tokens.

    ``c`` is the token's count among the ``N`` tokens of ``train_docs``, of which ``V`` are distinct. Returns
    ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``. A null or blank text contains only
    the ``END`` token. Rows with a null id are dropped, and ids are deduplicated.
    """
    counts = (
        select_texts(train_docs)
        .select("text")
        .mapInArrow(_count_tokens, "key long, uses long")
    )
    counts = counts.groupBy("key").agg(F.sum("uses").alias("uses"))
    weights, metrics = materialize_with_metrics(
        counts.withColumn(
            "weight",
            F.rint(F.log10(F.col("uses") + 1) * _FIXED_POINT_SCALE).cast("long"),
        ),
        tokens=F.coalesce(F.sum("uses"), F.lit(0)),
        distinct=F.count("*"),
    )
    log_denominator = math.log10(metrics["tokens"] + metrics["distinct"] + 1)
    return sum_weights(select_texts(docs), tokens_of, weights).select(
        "doc_id",
        F.col("n_keys").alias("n_tokens"),
        F.col("n_found").alias("n_known"),
        F.lit(metrics["tokens"]).cast("long").alias("train_tokens"),
        (F.col("total") / _FIXED_POINT_SCALE - F.col("n_keys") * log_denominator).alias(
            "base_score"
        ),
    )
