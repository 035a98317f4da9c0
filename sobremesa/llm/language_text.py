"""Text-only language classification using naive Bayes over the distinct byte trigrams of a text's words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sobremesa.llm.batches import SPACE_BYTE, Ragged, iter_chunks, to_letter_bytes
from sobremesa.llm.corpus import filter_by_ids, sample_ids, select_texts
from sobremesa.llm.reduction import reduce_to_array

UNDETERMINED = "und"
MAX_LANGUAGES = 256
HASH_BUCKETS = 1 << 16
# Interpolation weights for the per-language, pooled and uniform trigram distributions.
OWN_SHARE = 0.89
POOLED_SHARE = 0.1
EVEN_SHARE = 0.01


@dataclass(frozen=True)
class TextModel:
    """Trigram model with one row of ``log_probabilities`` per language. The last row, "und", is uniform."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def parse_language_code(tag: Column) -> Column:
    """Extract the language code from a tag such as "en-GB", or null if it is missing or undetermined."""
    code = F.lower(F.regexp_extract(tag.cast("string"), r"^\s*([A-Za-z]+)", 1))
    return F.when(~code.isin("", UNDETERMINED), code)


def _extract_distinct_trigrams(texts: pa.Array) -> Ragged:
    """Return hashed trigrams, deduplicated per text so that repeated words do not dominate the score."""
    letter_bytes = to_letter_bytes(texts, digits=False)
    middle = letter_bytes.values.astype(np.uint32)
    packed = np.roll(middle, 1) << 16 | middle << 8 | np.roll(middle, -1)
    return (
        Ragged(packed * np.uint32(0x9E3779B1) >> 16, letter_bytes.offsets)
        .where(middle != SPACE_BYTE)
        .distinct()
    )


def train_text_model(
    labelled_df: DataFrame, *, examples_per_language: int | None = None
) -> TextModel:
    """Train on the labels in ``lang``, using all documents or a sample of ``examples_per_language`` per label."""
    texts_df = select_texts(
        labelled_df, parse_language_code(F.col("lang")).alias("lang")
    ).where("lang IS NOT NULL")
    languages = sorted(
        row.lang
        for row in texts_df.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")

    def update_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for chunk in iter_chunks([batch]):
            trigrams = _extract_distinct_trigrams(chunk["text"])
            lang_indices = pc.index_in(chunk["lang"], pa.array(languages)).to_numpy()
            np.add.at(
                counts.ravel(),
                lang_indices[trigrams.owners] * HASH_BUCKETS + trigrams.values,
                1,
            )

    if examples_per_language is not None:
        texts_df = filter_by_ids(
            texts_df, sample_ids(texts_df, examples_per_language, per="lang")
        )
    counts = reduce_to_array(
        texts_df, update_counts, (len(languages), HASH_BUCKETS), np.int64
    )
    freqs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    smoothed = (
        OWN_SHARE * freqs
        + POOLED_SHARE * freqs.sum(axis=0) / max(len(freqs), 1)
        + EVEN_SHARE / HASH_BUCKETS
    )
    log_probs = np.log(
        np.vstack([smoothed, np.full(HASH_BUCKETS, 1 / HASH_BUCKETS)])
    ).astype(np.float32)
    return TextModel((*languages, UNDETERMINED), log_probs)


def with_text_evidence(df: DataFrame, model: TextModel) -> DataFrame:
    """Replace ``text`` with ``has_letters`` and ``text_evidence`` (per-language log likelihood minus the maximum)."""
    log_probs_bc = df.sparkSession.sparkContext.broadcast(model.log_probabilities)

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            trigrams = _extract_distinct_trigrams(chunk["text"])
            scores = np.stack(
                [
                    trigrams.sums(row.take(trigrams.values).astype(float))
                    for row in log_probs_bc.value
                ],
                axis=1,
            )
            # Each byte appears in three trigrams, so divide by 3 to avoid overcounting.
            evidence = (scores - scores.max(axis=1, keepdims=True)) / 3
            evidence_array = Ragged.of_lengths(
                evidence.ravel(), np.full(len(scores), len(log_probs_bc.value))
            ).to_arrow()
            output_batch = chunk.drop_columns("text").append_column(
                "has_letters", pa.array(trigrams.lengths > 0)
            )
            yield output_batch.append_column("text_evidence", evidence_array)

    passthrough_schema = df.drop("text").schema.toDDL()
    return df.mapInArrow(
        score_batches,
        f"{passthrough_schema}, has_letters boolean, text_evidence array<double>",
    )
