"""Detect verbatim and paraphrased benchmark contamination in a corpus.

Every document passage is embedded in a latent space and compared with the benchmark passages by cosine
similarity. The few resulting candidates are then verified word by word. Verbatim matches are also found by exact
lookup, regardless of cosine similarity. Texts are processed within their partitions and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from sobremesa.llm.batches import Ragged, iter_chunks, concat_ranges
from sobremesa.llm.corpus import select_texts
from sobremesa.llm.latent import (
    HALF_PASSAGE_WORDS,
    IDF_BUCKETS,
    HalfPassages,
    compute_corpus_idf,
    compute_passage_idf,
    term_vectors,
    tokenize_and_hash,
)
from sobremesa.llm.quotations import find_common_runs, index_windows
from sobremesa.llm.subsequences import find_best_lcs_window, contains_phrase
from sobremesa.operators import union_all
from sobremesa.operators.ranking import with_running_total
from sobremesa.sources.schemas import parse_schema, create_small_dataframe
from sobremesa.sources.scratch import materialize

# Longer items are split evenly into passages of at most this many words.
ITEM_PASSAGE = 4 * HALF_PASSAGE_WORDS
# An item without an answer is treated as a completion task, with this many trailing words as its answer.
CLOSING_WORDS = 5
_CELLS_AT_ONCE = 1 << 18
_LEAKS = """
    doc_id long, item_id long, first_word long, end_word long, cosine double, overlap double, answer_found boolean"""


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for flagging a document passage as a leak of a benchmark item.

    A passage is a candidate if its latent cosine similarity to an item passage reaches ``min_cosine`` and the two
    share ``min_coverage`` of the TF-IDF weight of a verbatim match. A candidate is a leak if a window of up to
    ``stretch`` times the item passage's length contains ``min_overlap`` of its words in order, or
    ``min_overlap_with_answer`` of them with the item's answer nearby. At least ``min_words`` words must match.

    A verbatim match of ``min_run`` consecutive words, or of an entire shorter item, is always a leak.
    """

    min_cosine: float = 0.2
    min_coverage: float = 0.3
    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.4
    min_words: int = 7
    stretch: float = 1.5
    min_run: int = 13


@dataclass(frozen=True)
class _BenchmarkBlock:
    """Tokenized items split into ``passages``; ``item`` maps each passage to its index in ``ids`` and ``answers``."""

    ids: list[int | None]
    answers: list[list[int]]
    words: Ragged
    passages: Ragged
    item: np.ndarray

    @classmethod
    def of(cls, items: pa.Table) -> _BenchmarkBlock:
        words, answers = (
            tokenize_and_hash(items[name].combine_chunks())
            for name in ("text", "answer")
        )
        passage_counts = -(-words.lengths // ITEM_PASSAGE)
        item_idx = np.repeat(np.arange(len(words)), passage_counts)
        starts = (
            words.offsets[item_idx]
            + concat_ranges(0, passage_counts)
            * words.lengths[item_idx]
            // passage_counts[item_idx]
        )
        resolved_answers = [
            answers[row].tolist() or words[row][-CLOSING_WORDS:].tolist()
            for row in range(len(words))
        ]
        passages = Ragged(words.values, np.append(starts, len(words.values)))
        return cls(
            items["item_id"].to_pylist(), resolved_answers, words, passages, item_idx
        )


@dataclass(frozen=True)
class _PassageEmbeddings:
    """Latent embeddings of the item passages.

    ``vectors`` are scaled so that a dot product with one approximates that of the full TF-IDF vectors. ``squares``
    holds the squared TF-IDF norms, and ``quoted`` is the portion of each that fits in one document passage.
    ``postings`` is a sorted inverted index with entries encoded as ``term * passages + passage``.
    """

    vectors: np.ndarray
    squares: np.ndarray
    quoted: np.ndarray
    postings: np.ndarray

    @classmethod
    def of(
        cls, passages: Ragged, term_embeddings: np.ndarray, weights: np.ndarray
    ) -> _PassageEmbeddings:
        terms = passages.distinct()
        embeddings = np.add.reduceat(term_embeddings[terms.values], terms.offsets[:-1])
        squared_norms = terms.sums(np.square(weights[terms.values]))
        scale = squared_norms / np.maximum(np.square(embeddings).sum(axis=1), 1e-12)
        verbatim_weights = squared_norms * np.minimum(
            1, 2 * HALF_PASSAGE_WORDS / passages.lengths
        )
        return cls(
            embeddings * scale[:, None],
            squared_norms,
            verbatim_weights,
            np.sort(terms.values * len(terms) + terms.owners),
        )

    def shared(
        self, halves: HalfPassages, half_idx: np.ndarray, passage_idx: np.ndarray
    ) -> np.ndarray:
        """Compute the exact TF-IDF dot product for each (half passage, item passage) pair."""
        lookup_keys = (
            halves.terms[half_idx].astype(np.int64) * len(self.squares)
            + passage_idx[:, None]
        )
        found = (
            self.postings.take(np.searchsorted(self.postings, lookup_keys), mode="clip")
            == lookup_keys
        )
        return np.square(halves.weights[half_idx] * found).sum(axis=1)


def _find_candidates(
    halves: HalfPassages,
    term_embeddings: np.ndarray,
    targets: _PassageEmbeddings,
    rule: LeakCriteria,
) -> Iterator[tuple]:
    """Yield (first half index, item passage index, cosine similarity) for each candidate document passage."""
    squared_norms = np.square(halves.weights).sum(axis=1)
    min_products = (rule.min_coverage * targets.quoted).astype(np.float32)
    batch_size = max(64, _CELLS_AT_ONCE // max(targets.vectors.shape))
    for start in range(0, len(squared_norms) - 1, batch_size):
        first_column, *other_columns = halves.terms[start : start + batch_size + 1].T
        embeddings = term_embeddings.take(first_column, axis=0)
        for column in other_columns:
            embeddings += term_embeddings.take(column, axis=0)
        products = (embeddings[:-1] + embeddings[1:]) @ targets.vectors.T
        meets_coverage = products >= min_products
        meets_coverage[squared_norms[start : start + len(products)] == 0] = False
        row, passage_idx = divmod(np.flatnonzero(meets_coverage), len(min_products))
        half_idx = start + row
        cosine = products[row, passage_idx] / np.sqrt(
            (squared_norms[half_idx] + squared_norms[half_idx + 1])
            * targets.squares[passage_idx]
        )
        # A low rank causes false positives with many items. Filtering here is far cheaper than verifying word by word.
        exact_products = targets.shared(halves, half_idx, passage_idx) + targets.shared(
            halves, half_idx + 1, passage_idx
        )
        is_candidate = (cosine >= rule.min_cosine) & (
            exact_products >= min_products[passage_idx]
        )
        yield from zip(
            half_idx[is_candidate].tolist(),
            passage_idx[is_candidate].tolist(),
            np.minimum(cosine[is_candidate], 1).tolist(),
        )


def _has_answer_nearby(
    words: np.ndarray, start: int, end: int, margin: int, answer: list[int]
) -> bool:
    return contains_phrase(
        words[max(0, start - margin) : end + margin + len(answer)].tolist(), answer
    )


def _verify_candidate(
    words: np.ndarray,
    position: int,
    passage: list[int],
    answer: list[int],
    rule: LeakCriteria,
) -> dict | None:
    """Return the best matching window near word index ``position``, or None if it is not a leak of ``passage``."""
    window_size = int(rule.stretch * len(passage))
    min_matches = max(
        rule.min_words,
        min(rule.min_overlap, rule.min_overlap_with_answer) * len(passage),
    )
    offset = max(0, position - window_size)
    match_count, start, end = find_best_lcs_window(
        passage,
        words[offset : position + 2 * HALF_PASSAGE_WORDS + window_size].tolist(),
        window_size,
    )
    if match_count < min_matches:
        return None
    start = offset + start
    end = offset + end
    overlap = match_count / len(passage)
    answer_found = _has_answer_nearby(words, start, end, window_size, answer)
    if overlap < rule.min_overlap and not answer_found:
        return None
    return {
        "first_word": start,
        "end_word": end,
        "overlap": overlap,
        "answer_found": answer_found,
    }


def _find_verbatim_matches(
    words: Ragged,
    block: _BenchmarkBlock,
    window_index: dict,
    weights: np.ndarray,
    rule: LeakCriteria,
) -> Iterator[tuple]:
    """Yield (text index, item index, details) for each verbatim match. ``weights`` holds the IDF of every item word.

    Overlap and cosine compare the item passage that has the highest matched fraction with its matched part.
    """
    for row, start, item_idx, item_offset, length in find_common_runs(
        words, block.words, window_index
    ):
        first, last = np.searchsorted(block.item, [item_idx, item_idx + 1])
        passage_bounds = block.passages.offsets[first : last + 1]
        match_bounds = passage_bounds.clip(
            passage_bounds[0] + item_offset, passage_bounds[0] + item_offset + length
        )
        overlaps = np.diff(match_bounds) / np.diff(passage_bounds)
        best = overlaps.argmax()
        match_norm, passage_norm = (
            np.linalg.norm(
                weights[
                    low + np.unique(block.words.values[low:high], return_index=True)[1]
                ]
            )
            for low, high in (
                match_bounds[best : best + 2],
                passage_bounds[best : best + 2],
            )
        )
        window_size = int(
            rule.stretch * (passage_bounds[best + 1] - passage_bounds[best])
        )
        end = start + length
        answer_found = _has_answer_nearby(
            words[row], start, end, window_size, block.answers[item_idx]
        )
        leak = {
            "first_word": start,
            "end_word": end,
            "overlap": float(overlaps[best]),
            "answer_found": answer_found,
        }
        yield row, item_idx, {
            "cosine": round(float(match_norm / passage_norm), 2),
            **leak,
        }


def _find_block_leaks(
    texts: DataFrame, items: DataFrame, idf: np.ndarray, rank: int, rule: LeakCriteria
) -> DataFrame:
    """Search the corpus for leaks of one block of benchmark items."""
    block = _BenchmarkBlock.of(items.toArrow())
    vocabulary, term_ids = np.unique(block.passages.values, return_inverse=True)
    if not len(vocabulary):
        return create_small_dataframe(texts.sparkSession, [], _LEAKS)
    # Floor the IDF so that an item leaked into many documents does not down-weight its own terms.
    idf = np.maximum(idf, compute_passage_idf(block.passages))
    weights = np.append(np.float32(0), idf[vocabulary & (IDF_BUCKETS - 1)])
    vectors = term_vectors(
        [items, texts], vocabulary, idf, rank, damping=1 / len(block.passages)
    )
    term_embeddings = np.ascontiguousarray(vectors * weights[:, None])
    targets = _PassageEmbeddings.of(
        Ragged(term_ids + 1, block.passages.offsets), term_embeddings, weights
    )
    latent_broadcast = texts.sparkSession.sparkContext.broadcast(
        (vocabulary, idf, term_embeddings)
    )
    verbatim_broadcast = texts.sparkSession.sparkContext.broadcast(
        (index_windows(block.words, rule.min_run), weights[term_ids + 1])
    )
    schema = to_arrow_schema(parse_schema(_LEAKS))

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *vocabulary_and_idf, embeddings = latent_broadcast.value
        for chunk in iter_chunks(batches):
            words = tokenize_and_hash(chunk["text"])
            doc_ids = chunk["doc_id"].to_pylist()
            leaks = []
            halves = HalfPassages.of(words, *vocabulary_and_idf)
            best_overlaps = {}
            for half_idx, passage_idx, cosine in _find_candidates(
                halves, embeddings, targets, rule
            ):
                row = halves.text[half_idx]
                item_idx = block.item[passage_idx]
                position = int(halves.first_word[half_idx])
                if leak := _verify_candidate(
                    words[row],
                    position,
                    block.passages[passage_idx].tolist(),
                    block.answers[item_idx],
                    rule,
                ):
                    leaks.append(
                        {
                            "doc_id": doc_ids[row],
                            "item_id": block.ids[item_idx],
                            "cosine": round(cosine, 2),
                            **leak,
                        }
                    )
                    best_overlaps[row, item_idx] = max(
                        leak["overlap"], best_overlaps.get((row, item_idx), 0)
                    )
            for row, item_idx, leak in _find_verbatim_matches(
                words, block, *verbatim_broadcast.value, rule
            ):
                if leak["overlap"] > best_overlaps.get((row, item_idx), 0):
                    leaks.append(
                        {"doc_id": doc_ids[row], "item_id": block.ids[item_idx], **leak}
                    )
            yield pa.RecordBatch.from_pylist(leaks, schema)

    return materialize(texts.mapInArrow(search_partition, _LEAKS))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    answer_column: str | None = None,
    rule: LeakCriteria = LeakCriteria(),
    rank: int = 128,
    block_characters: int = 1 << 18,
) -> DataFrame:
    """Return one row per document and leaked item of ``benchmark`` (``item_id``, ``text``).

    Each row describes the best matching span: ``first_word``, ``end_word``, ``cosine``, ``overlap`` (the fraction
    of the item passage's words matched in order) and ``answer_found``. Ties go to the earliest span.

    IDF is computed over all documents. The ``rank`` latent dimensions are fitted on the items and on every
    document passage, and all documents are then searched. To bound the broadcast size, the benchmark is split
    into blocks of at most ``block_characters`` plus one item, each with its own passes over the corpus.

    Null or empty texts never match. Items with a null id are still searched for, and items that share an id are
    reported as one. Documents with a null id are dropped, and duplicate document ids count once.
    """
    texts = select_texts(docs)
    answer = F.col(answer_column).cast("string") if answer_column else F.lit(None)
    items = benchmark.select(
        F.col("item_id").cast("long").alias("item_id"),
        F.col("text").cast("string").alias("text"),
        F.coalesce(answer, F.lit("")).alias("answer"),
    )
    items = materialize(
        items.where("text != ''")
        .distinct()
        .withColumn("size", F.length(F.concat("text", "answer")))
    )
    items = with_running_total(items, ["item_id", "text", "answer"], "size", "filled")
    items = materialize(
        items.withColumn("block", F.expr(f"(filled - size) DIV {block_characters}"))
    )

    idf = compute_corpus_idf(texts)
    block_leaks = [
        _find_block_leaks(
            texts, items.where(F.col("block") == row.block), idf, rank, rule
        )
        for row in items.select("block").distinct().collect()
    ]
    details = F.struct("first_word", "end_word", "cosine", "overlap", "answer_found")
    ranking_key = F.struct(
        "overlap", "answer_found", -F.col("first_word"), -F.col("end_word"), "cosine"
    )
    leaks = union_all(
        [create_small_dataframe(docs.sparkSession, [], _LEAKS), *block_leaks]
    )
    best_matches = leaks.groupBy("doc_id", "item_id").agg(
        F.max_by(details, ranking_key).alias("best")
    )
    return best_matches.select("doc_id", "item_id", "best.*")
