"""Latent semantic analysis of TF-IDF passages using randomised SVD (Halko, Martinsson and Tropp, 2011)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sobremesa.llm.batches import (
    Ragged,
    iter_chunks,
    to_letter_bytes,
    concat_ranges,
    hash_words,
)
from sobremesa.llm.reduction import reduce_to_array

IDF_BUCKETS = 1 << 19
# Sliding window stride in words. A passage is twice this long, so consecutive passages overlap by half.
HALF_PASSAGE_WORDS = 16
OVERSAMPLING, POWER_STEPS = 8, 2
_INDEX_ROWS_PER_BATCH = 32


def tokenize_and_hash(texts: pa.Array) -> Ragged:
    """Return the word hashes of each text, ignoring case and punctuation."""
    return hash_words(to_letter_bytes(texts, digits=True))


def _update_document_frequencies(counts: np.ndarray, word_hashes: Ragged) -> None:
    """Update each hash bucket's document frequency in place. The last element holds the total document count."""
    buckets = Ragged(
        (word_hashes.values & (IDF_BUCKETS - 1)).astype(np.int32), word_hashes.offsets
    )
    np.add.at(counts, buckets.distinct().values, 1)
    counts[-1] += len(word_hashes)


def _idf_from_counts(counts: np.ndarray) -> np.ndarray:
    return np.log1p((counts[-1] + 1) / (counts[:-1] + 1)).astype(np.float32)


def compute_corpus_idf(texts_df: DataFrame) -> np.ndarray:
    """Compute the inverse document frequency of each word hash bucket over all documents."""

    def update_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for chunk in iter_chunks([batch]):
            _update_document_frequencies(counts, tokenize_and_hash(chunk["text"]))

    return _idf_from_counts(
        reduce_to_array(
            texts_df.select("text"), update_counts, (IDF_BUCKETS + 1,), np.int64
        )
    )


def compute_passage_idf(passages: Ragged) -> np.ndarray:
    """Compute the inverse document frequency of each word hash bucket over a small in-memory set of passages."""
    counts = np.zeros(IDF_BUCKETS + 1, np.int64)
    _update_document_frequencies(counts, passages)
    return _idf_from_counts(counts)


@dataclass(frozen=True)
class HalfPassages:
    """Texts split into rows of ``HALF_PASSAGE_WORDS`` words. An empty row ends each text, so no passage spans texts."""

    text: np.ndarray
    first_word: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls, word_hashes: Ragged, vocabulary: np.ndarray, idf: np.ndarray
    ) -> HalfPassages:
        """Build rows of 1-based ``vocabulary`` indices, with 0 for unknown words. Words are deduplicated per row."""
        row_counts = -(-word_hashes.lengths // HALF_PASSAGE_WORDS) + 1
        padded = np.zeros((row_counts.sum(), HALF_PASSAGE_WORDS), np.int64)
        padded.ravel()[
            concat_ranges(
                HALF_PASSAGE_WORDS * (np.cumsum(row_counts) - row_counts),
                word_hashes.lengths,
            )
        ] = word_hashes.values
        padded.sort(axis=1)
        padded[:, 1:] *= padded[:, 1:] != padded[:, :-1]
        term_ids = (
            pc.index_in(padded.ravel(), pa.array(vocabulary))
            .fill_null(-1)
            .to_numpy()
            .reshape(padded.shape)
            + 1
        )
        weights = idf[padded & (IDF_BUCKETS - 1)] * (padded != 0)
        return cls(
            np.repeat(np.arange(len(word_hashes)), row_counts),
            HALF_PASSAGE_WORDS * concat_ranges(0, row_counts),
            term_ids,
            weights,
        )


def _gather_sum(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """For each row of ``indices``, sum the rows of ``matrix`` that it selects."""
    sums = np.empty((len(indices), matrix.shape[1]), matrix.dtype)
    for start in range(0, len(indices), _INDEX_ROWS_PER_BATCH):
        batch_slice = slice(start, start + _INDEX_ROWS_PER_BATCH)
        matrix.take(indices[batch_slice].T, axis=0).sum(axis=0, out=sums[batch_slice])
    return sums


def _scatter_add_terms(
    totals: np.ndarray, term_ids: np.ndarray, updates: np.ndarray
) -> None:
    """Add each half-passage's row of ``updates`` to the ``totals`` of its in-vocabulary terms.

    The last row of ``updates`` must be zero. It pads each term's half-passages to fixed-width blocks, which are
    much faster to sum than variable-length segments.
    """
    positions = np.flatnonzero(term_ids)
    known_ids = term_ids.ravel()[positions].astype(np.int64)
    counts = np.bincount(known_ids)
    distinct_ids = np.flatnonzero(counts)
    block_counts = -(-counts[distinct_ids] // HALF_PASSAGE_WORDS)
    offsets = np.cumsum(block_counts) - block_counts
    indices = np.full((block_counts.sum(), HALF_PASSAGE_WORDS), len(updates) - 1)
    indices.ravel()[
        concat_ranges(HALF_PASSAGE_WORDS * offsets, counts[distinct_ids])
    ] = (np.sort(known_ids << 32 | positions // HALF_PASSAGE_WORDS) & 0xFFFFFFFF)
    totals[distinct_ids] += np.add.reduceat(_gather_sum(updates, indices), offsets)


def _multiply_gram_matrix(
    texts_df: DataFrame, vocabulary: np.ndarray, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ basis`` in one pass by summing per-task results, without materialising ``A``.

    The rows of ``A`` are the passages' TF-IDF vectors, scaled to equal norms whose squares sum to 1.
    """
    weights = np.append(np.float32(0), idf[vocabulary & (IDF_BUCKETS - 1)])[:, None]
    arrays_bc = texts_df.sparkSession.sparkContext.broadcast(
        (vocabulary, idf, np.ascontiguousarray(basis * weights))
    )

    def accumulate_product(product: np.ndarray, batch: pa.RecordBatch) -> None:
        *vocab_and_idf, weighted_basis = arrays_bc.value
        for chunk in iter_chunks([batch]):
            halves = HalfPassages.of(tokenize_and_hash(chunk["text"]), *vocab_and_idf)
            squared_norms = np.square(halves.weights).sum(axis=1)
            half_vectors = _gather_sum(weighted_basis, halves.terms)
            passage_vectors = half_vectors[:-1] + half_vectors[1:]
            passage_vectors /= np.where(
                squared_norms[:-1] > 0, squared_norms[:-1] + squared_norms[1:], np.inf
            )[:, None]
            # Each half-passage belongs to both the passage it starts and the previous one.
            half_vectors[:-1], half_vectors[-1] = passage_vectors, 0
            half_vectors[1:-1] += passage_vectors[:-1]
            _scatter_add_terms(product, halves.terms, half_vectors)
            # The out-of-vocabulary row has zero weight, so reuse it to hold the passage count.
            product[0, 0] += np.count_nonzero(squared_norms)

    product = reduce_to_array(
        texts_df.select("text"), accumulate_product, basis.shape, np.float32
    )
    arrays_bc.unpersist()
    return product * weights / max(product[0, 0], 1)


def term_vectors(
    collections: Sequence[DataFrame],
    vocabulary: np.ndarray,
    idf: np.ndarray,
    rank: int,
    damping: float = 0.0,
) -> np.ndarray:
    """Compute each term's latent vector from all passages in ``collections``, weighting each collection equally.

    Returns the top ``rank`` right singular vectors divided by their singular values, which downweights components
    common to all passages. ``damping`` is added to the squared singular values so weak components do not dominate.
    The executors multiply a random basis by the passages; only the vocabulary-by-rank product is orthogonalised
    on the driver. Row 0, for out-of-vocabulary words, is zero.
    """
    product = np.random.default_rng(0).standard_normal(
        (len(vocabulary) + 1, rank + OVERSAMPLING), np.float32
    )
    for _ in range(POWER_STEPS):
        basis = np.linalg.qr(product).Q
        product = sum(
            _multiply_gram_matrix(texts_df, vocabulary, idf, basis)
            for texts_df in collections
        )
    components, eigenvalues, _ = np.linalg.svd(product, full_matrices=False)
    rank = min(rank, np.count_nonzero(eigenvalues > 1e-5 * eigenvalues[0]))
    components[0] = 0
    return components[:, :rank] / np.sqrt(eigenvalues[:rank] + damping)
