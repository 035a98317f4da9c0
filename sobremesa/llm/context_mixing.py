"""Score texts by how well a context-mixing compressor (Mahoney, 2005) predicts them.

Each byte is encoded as a few binary decisions, using a Huffman code selected by the two preceding bytes. For each
decision, several predictors look up how often each bit followed the same context in the full training text, and a
memory predictor uses the history of the text being scored. The online mixer in :mod:`~sobremesa.llm.mixer` combines
their predictions. Texts are normalized first: A-Z is lowercased, each word is followed by one space, and an
end-of-text marker is appended.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise, starmap

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sobremesa.llm.batches import (
    SPACE_BYTE,
    Ragged,
    iter_chunks,
    sliding_uint64,
    mix64,
    to_normalized_bytes,
)
from sobremesa.llm.context_counts import (
    PACKED_COUNTS_SCHEMA,
    BitCounts,
    answer,
    context_keys,
    count_contexts,
    explode_followers,
    reconstruct_grams,
    unpack_counts,
)
from sobremesa.llm.corpus import (
    get_target_parallelism,
    filter_by_ids,
    sample_ids,
    select_texts,
)
from sobremesa.llm.mixer import (
    build_decision_table,
    init_uniform_weights,
    mix,
    set_votes,
    iter_text_chunks,
)
from sobremesa.sources.schemas import create_small_dataframe

END_BYTE = 0xFF  # never occurs in valid UTF-8
TREES = 512
MEMORY_ORDER = 3
PRIOR_COUNT = np.float32(0.25)
CONFIDENT_FROM = (1, 4, 32)
TUNING_CHARACTERS, TUNING_PASSES = 400, 12
# Larger batches shuffle fewer rows and mix more lanes in parallel, but use more memory.
COUNTING_BYTES = 8_000_000
SCORING_BYTES = 6_000_000
# Each task merges counts across text chunks and flushes them once it reaches this many distinct grams.
COUNTING_GRAMS = 1 << 20
# Batches with more distinct grams than this are split for scoring, since each gram's votes are held in memory.
SCORING_GRAMS = 1 << 20
# Approximate fixed memory overhead of a text's mixer lanes, expressed in equivalent bytes of text.
_LANE_BYTES = 48
_GRAMS_AT_ONCE = 1 << 14
_SLOT_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Contexts:
    """Encodes bytes as hashed binary decisions.

    ``tree`` maps the two preceding bytes to a Huffman tree; rare pairs share tree 0. ``code`` has one row per
    tree and byte, with each step encoded as ``2 * tree node + bit``.
    """

    orders: tuple[int, ...]
    tree: np.ndarray
    code: Ragged

    @classmethod
    def fitted(cls, orders: Sequence[int], sample: pa.Array) -> Contexts:
        prefix, byte = _split_prefix_and_byte(_extract_grams(sample, 2).values)
        unique_prefixes, prefix_counts = np.unique(prefix, return_counts=True)
        top_prefixes = unique_prefixes[
            np.argsort(-prefix_counts, kind="stable")[:TREES]
        ]
        tree_ids = np.zeros(1 << 16, np.int32)
        tree_ids[top_prefixes] = np.arange(len(top_prefixes)) + 1
        prior = (np.bincount(byte, minlength=256) + 1) / (len(byte) + 256)
        byte_counts = np.bincount(
            256 * tree_ids[prefix] + byte, minlength=256 * (len(top_prefixes) + 1)
        ).reshape(-1, 256)
        paths = [
            path
            for counts in byte_counts
            for path in _build_huffman_code(counts + prior)
        ]
        return cls(
            tuple(sorted(orders)),
            tree_ids,
            Ragged.from_arrow(pa.array(paths, pa.list_(pa.uint16()))),
        )

    def steps(self, grams: np.ndarray) -> Ragged:
        prefix, byte = _split_prefix_and_byte(grams)
        row_indices = 256 * self.tree.take(prefix) + byte
        starts = self.code.offsets.take(row_indices)
        lengths = self.code.offsets[1:].take(row_indices) - starts
        return Ragged.of_lengths(
            self.code.values.take(_concat_short_ranges(starts, lengths)), lengths
        )

    @staticmethod
    def hashes(grams: np.ndarray, steps: Ragged, order: int) -> np.ndarray:
        """Return a 64-bit hash of each step's tree node and its ``order``-byte context."""
        return np.repeat(mix64(context_keys(grams, order)), steps.lengths) + (
            steps.values >> 1
        )

    def bit_counts(self, followers: pa.Table) -> BitCounts:
        """Aggregate follower counts into bit counts per tree node. Rows with the same ``key`` must be contiguous."""
        keys, remainders, counts = (
            followers[name].to_numpy() for name in ("key", "rest", "uses")
        )
        starts = np.flatnonzero(is_run_start := _find_run_starts(keys))
        chunk_starts = starts[_find_run_starts(starts // _GRAMS_AT_ONCE)].tolist()
        chunks = (
            (
                np.cumsum(is_run_start[chunk]) - 1,
                self.steps(reconstruct_grams(keys[chunk], remainders[chunk])),
                counts[chunk],
            )
            for chunk in starmap(slice, pairwise([*chunk_starts, len(keys)]))
        )
        return BitCounts.of(keys[starts], chunks)

    def keys_beyond(self, texts: pa.Array, known_keys: pd.Index) -> np.ndarray:
        """Return the distinct context keys in ``texts`` that are missing from ``known_keys``."""
        grams = _extract_grams(texts, max(self.orders)).values
        grams &= np.uint64((1 << 56) - 1)
        grams.sort()
        grams = grams[_find_run_starts(grams)]
        keys = np.concatenate(
            [context_keys(grams, order) for order in set(self.orders)]
        )
        keys = keys[_find_run_starts(keys)]
        return keys[known_keys.get_indexer(keys) < 0]


@dataclass(frozen=True)
class ContextMixingModel:
    """A trained model, with the counts for ``hot_keys`` in ``hot`` and any others in the ``cold`` DataFrame.

    ``weights`` holds the initial weights for every mixer.
    """

    contexts: Contexts
    hot_keys: pd.Index
    hot: BitCounts
    cold: DataFrame | None
    weights: np.ndarray


def _read(texts: pa.Array) -> Ragged:
    """Normalize each text into the bytes to predict: its words, each followed by one space, then ``END_BYTE``."""
    normalized = to_normalized_bytes(texts)
    is_space = normalized.values == SPACE_BYTE
    is_extra_space = is_space & np.roll(is_space, 1)
    offsets = normalized.offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), normalized.offsets
    )
    return Ragged(normalized.values[~is_extra_space], offsets).closed_by(END_BYTE)


def _extract_grams(texts: pa.Array, order: int) -> Ragged:
    """Pack each target byte into the top of a uint64, above the ``order`` preceding bytes of the same text."""
    normalized = _read(texts)
    grams = sliding_uint64(np.concatenate([np.zeros(7, np.uint8), normalized.values]))[
        :-7
    ].copy()
    for position in range(order):
        grams[
            normalized.offsets[:-1][normalized.lengths > position] + position
        ] |= np.uint64((1 << 8 * (7 - position)) - 1)
    grams &= ~np.uint64((1 << 8 * (7 - order)) - 1)
    return Ragged(grams, normalized.offsets)


def _split_prefix_and_byte(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each gram's two-byte prefix, as a single integer, and its target byte."""
    trigrams = (grams >> np.uint64(40)).view(np.int64)
    return trigrams & 0xFFFF, trigrams >> 16


def _build_huffman_code(frequencies: np.ndarray) -> list[list[int]]:
    """Return each byte's path through the Huffman tree.

    Frequent bytes get short paths, so prose needs about three decisions per byte instead of eight.
    """
    paths: list[list[int]] = [[] for _ in frequencies]
    heap = sorted(
        (frequency, [byte]) for byte, frequency in enumerate(frequencies.tolist())
    )
    for node in range(len(paths) - 1):
        children = heapq.heappop(heap), heapq.heappop(heap)
        for bit, (_, leaves) in enumerate(children):
            for byte in leaves:
                paths[byte].insert(0, 2 * node + bit)
        heapq.heappush(
            heap, (children[0][0] + children[1][0], children[0][1] + children[1][1])
        )
    return paths


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], is_run_start[1:])
    return is_run_start


def _concat_short_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)``, which must all be non-empty.

    Uses a cumulative sum, which is fastest for very short ranges.
    """
    ends = np.cumsum(lengths, dtype=np.intp)
    deltas = np.ones(ends[-1:].sum(), starts.dtype)
    deltas[:1], deltas[ends[:-1]] = (
        starts[:1],
        starts[1:] - starts[:-1] - lengths[:-1] + 1,
    )
    return np.cumsum(deltas, dtype=deltas.dtype)


def _count_unique_grams(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct grams and their counts. Sorts ``grams`` in place."""
    grams.sort()
    starts = np.flatnonzero(_find_run_starts(grams))
    return grams[starts], np.diff(starts, append=len(grams))


def _iter_slices(length: int) -> Iterator[slice]:
    return (
        slice(start, start + _GRAMS_AT_ONCE)
        for start in range(0, length, _GRAMS_AT_ONCE)
    )


def _dictionary_encode(grams: Ragged, room: float) -> tuple[Ragged, np.ndarray] | None:
    """Encode ``grams`` as (indices, dictionary), or return None if the dictionary would exceed ``room`` entries.

    Entries are stored in first-seen order, which gives the grams of a word good CPU cache locality. The hash table
    keeps only the latest gram per slot. An evicted gram is added again if it recurs, at a small cost in space.
    """
    values = grams.values
    hash_bits = (len(grams.values) // 3 | 0xFFFF).bit_length()
    hash_table = np.zeros(1 << hash_bits, np.int32)
    indices = np.empty(len(values), np.int32)
    dictionary = np.empty(min(room, len(values)), np.uint64)
    size = min(len(values), 1)
    dictionary[:size] = values[:size]
    for chunk in _iter_slices(len(values)):
        chunk_grams = values[chunk]
        chunk_indices = indices[chunk]
        slots = (
            (chunk_grams ^ chunk_grams >> 29) * _SLOT_FACTOR >> 64 - hash_bits
        ).view(np.int64)
        hash_table.take(slots, out=chunk_indices, mode="clip")
        misses = np.flatnonzero(
            dictionary.take(chunk_indices, mode="clip") != chunk_grams
        )
        codes, new_grams = pd.factorize(chunk_grams[misses])
        if size + len(new_grams) > room:
            return None
        hash_table[slots[misses]] = chunk_indices[misses] = (size + codes).astype(
            np.int32
        )
        dictionary[size : size + len(new_grams)] = new_grams
        size += len(new_grams)
    return Ragged(indices, grams.offsets), dictionary[:size].copy()


def _compute_votes(
    keys: np.ndarray, steps: Ragged, counts: BitCounts, leave_out: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a predictor's vote (smoothed log-odds) and confidence level for each step, given the context ``keys``."""
    true_counts, opposite_counts = counts.look_up(keys, steps)
    if leave_out:
        true_counts = np.maximum(true_counts - leave_out, 0)
    total_counts = true_counts + opposite_counts
    confidence = sum(
        (total_counts >= threshold).view(np.uint8) for threshold in CONFIDENT_FROM
    )
    return (
        np.log((true_counts + PRIOR_COUNT) / (opposite_counts + PRIOR_COUNT)),
        confidence,
    )


def _build_decisions(
    grams: np.ndarray, contexts: Contexts, counts: BitCounts, leave_out: int
) -> Ragged:
    """Build the decision table rows for each gram, in chunks to limit memory use.

    Values that depend on at most ``MEMORY_ORDER`` context bytes are computed once per suffix and copied to
    all grams that share it.
    """

    def fill_votes(
        rows: np.ndarray, chunk_grams: np.ndarray, steps: Ragged, orders: range
    ) -> None:
        for predictor, order in enumerate(contexts.orders):
            if order in orders:
                set_votes(
                    rows,
                    predictor,
                    *_compute_votes(
                        context_keys(chunk_grams, order), steps, counts, leave_out
                    ),
                )

    shift = 8 * (7 - MEMORY_ORDER)
    suffix_ids, suffixes = pd.factorize(grams >> shift, sort=True)
    suffixes <<= shift
    steps = contexts.steps(suffixes)
    memory_keys = pd.factorize(
        contexts.hashes(suffixes, steps, MEMORY_ORDER), size_hint=len(suffixes)
    )[0]
    zeros = np.zeros(len(memory_keys), np.uint8)
    suffix_rows = build_decision_table(
        [zeros] * len(contexts.orders),
        zeros,
        memory_keys.astype(np.uint32),
        steps.values & 1,
    )
    del memory_keys
    for chunk in _iter_slices(len(suffixes)):
        offsets = steps.offsets[chunk.start : chunk.stop + 1]
        span = slice(offsets[0], offsets[-1])
        fill_votes(
            suffix_rows[span],
            suffixes[chunk],
            Ragged(steps.values[span], offsets - offsets[0]),
            range(MEMORY_ORDER + 1),
        )

    starts = steps.offsets[suffix_ids]
    lengths = steps.lengths[suffix_ids]
    table = Ragged.of_lengths(
        np.empty((lengths.sum(), suffix_rows.shape[1]), np.float32), lengths
    )
    for chunk in _iter_slices(len(grams)):
        indices = _concat_short_ranges(starts[chunk], lengths[chunk])
        rows = suffix_rows.take(
            indices,
            axis=0,
            out=table.values[table.offsets[chunk.start] :][: len(indices)],
            mode="clip",
        )
        fill_votes(
            rows,
            grams[chunk],
            Ragged.of_lengths(steps.values.take(indices), lengths[chunk]),
            range(MEMORY_ORDER + 1, 8),
        )
    return table


def _encode_as_decisions(
    grams: Ragged,
    contexts: Contexts,
    hot: BitCounts,
    cold: BitCounts,
    leave_out: int = 0,
    room: float = math.inf,
) -> tuple[Ragged, np.ndarray] | None:
    """Encode texts as sequences of decisions, running the predictors per dictionary entry, not per occurrence.

    ``leave_out`` is subtracted from the count of the true bit, so that training text behaves like unseen text.
    Returns None if the gram dictionary would exceed ``room`` entries.
    """
    if not (encoded := _dictionary_encode(grams, room)):
        return None
    grams, dictionary = encoded
    decisions = _build_decisions(dictionary, contexts, hot | cold, leave_out)
    code_offsets = decisions.offsets.astype(np.int32)
    code_lengths = decisions.lengths.astype(np.uint8)
    steps_per_gram = np.empty(len(grams.values), np.uint8)
    steps_per_text = np.empty(len(grams), np.int64)
    for chunk in _iter_slices(len(steps_per_gram)):
        code_lengths.take(grams.values[chunk], out=steps_per_gram[chunk], mode="clip")
    decision_indices = np.empty(steps_per_gram.sum(), np.int32)
    write_offset = 0
    for text_indices, chunk, offsets in iter_text_chunks(grams.offsets, _GRAMS_AT_ONCE):
        starts = code_offsets.take(grams.values[chunk], mode="clip")
        lengths = steps_per_gram[chunk].astype(np.int32)
        rows, steps_per_text[text_indices] = _concat_short_ranges(
            starts, lengths
        ), np.add.reduceat(lengths, offsets[:-1])
        decision_indices[write_offset : write_offset + len(rows)] = rows
        write_offset += len(rows)
    return Ragged.of_lengths(decision_indices, steps_per_text), decisions.values


def _compute_log_losses(
    texts: pa.Array,
    contexts: Contexts,
    hot: BitCounts,
    cold: BitCounts,
    weights: np.ndarray,
) -> np.ndarray:
    """Return each text's log loss in nats, recursively halving batches that have too many distinct grams."""
    max_grams = SCORING_GRAMS if len(texts) > 1 else math.inf
    mid = len(texts) // 2
    if encoded := _encode_as_decisions(
        _extract_grams(texts, max(contexts.orders)), contexts, hot, cold, room=max_grams
    ):
        return mix(*encoded, weights)[0]
    return np.concatenate(
        [
            _compute_log_losses(half, contexts, hot, cold, weights)
            for half in (texts[:mid], texts[mid:])
        ]
    )


def _added(
    *partial_counts: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Sum results of :func:`_count_unique_grams` by gram. They are presorted, so the stable sort only merges them."""
    grams, counts = map(np.concatenate, zip(*partial_counts))
    sort_indices = grams.argsort(kind="stable")
    starts = np.flatnonzero(_find_run_starts(grams := grams[sort_indices]))
    return grams[starts], np.add.reduceat(counts[sort_indices], starts)


def _count_grams(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial (``gram``, ``uses``) counts. Each chunk's grams are held in one buffer and sorted in place."""

    def count_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        grams = np.empty(batch["text"].nbytes + 2 * len(batch), np.int64)
        write_offset = 0
        for chunk in iter_chunks([batch]):
            chunk_grams = _extract_grams(chunk["text"], order).values.view(np.int64)
            grams[write_offset : write_offset + len(chunk_grams)] = chunk_grams
            write_offset += len(chunk_grams)
        return _count_unique_grams(grams[:write_offset])

    buffered_counts = None
    for gram_counts in map(count_batch, iter_chunks(batches, COUNTING_BYTES)):
        if buffered_counts and len(gram_counts[0]) < COUNTING_GRAMS:
            buffered_counts, gram_counts = None, _added(buffered_counts, gram_counts)
        if len(gram_counts[0]) < COUNTING_GRAMS:
            buffered_counts = gram_counts
        else:
            yield pa.record_batch(list(gram_counts), ["gram", "uses"])
    if buffered_counts:
        yield pa.record_batch(list(buffered_counts), ["gram", "uses"])


def _sample_tuning_passages(texts_df: DataFrame, sample_size: int) -> pa.Array:
    passages = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{TUNING_CHARACTERS}}}"), 0)
    passages_df = filter_by_ids(texts_df, sample_ids(texts_df, sample_size)).select(
        F.explode(passages).alias("text")
    )
    return (
        passages_df.orderBy(F.xxhash64("text"), "text")
        .limit(sample_size)
        .toArrow()["text"]
        .combine_chunks()
    )


def train_context_mixer(
    training_df: DataFrame,
    *,
    orders: Sequence[int] = (2, 3, 5),
    tuning_passages: int = 1000,
) -> ContextMixingModel:
    """Count every byte of ``training_df`` in its context, and tune the initial mixer weights.

    ``orders`` are the predictors' context lengths, from 1 to 7 bytes. Counts are exact, regardless of the number
    of contexts. Only the initial weights and the Huffman codes are fitted on a sample, of at most
    ``tuning_passages`` short passages. With no training text, the model learns only from the text being scored.
    """
    if not orders or not 1 <= min(orders) <= max(orders) <= 7:
        raise ValueError("orders must lie between 1 and 7")
    texts_df = select_texts(training_df)
    max_order = max(orders)
    sample = _sample_tuning_passages(texts_df, tuning_passages)
    contexts = Contexts.fitted(orders, sample)

    partial_counts_df = texts_df.select("text").mapInArrow(
        lambda batches: _count_grams(batches, max_order), "gram long, uses long"
    )
    # Counts are already pre-aggregated per task, so another map-side aggregation before the shuffle would gain little.
    hot_df, cold_df = count_contexts(
        partial_counts_df.repartition("gram")
        .groupBy("gram")
        .agg(F.sum("uses").alias("uses")),
        orders,
    )
    hot_followers = explode_followers(hot_df.toArrow())
    hot_keys = pd.Index(hot_followers["key"].unique().to_numpy())
    hot_counts = contexts.bit_counts(hot_followers)

    cold_followers = hot_followers.slice(0, 0)
    if cold_df is not None:
        lookup_keys_df = texts_df.sparkSession.createDataFrame(
            pa.table({"key": contexts.keys_beyond(sample, hot_keys)})
        )
        cold_followers = explode_followers(
            cold_df.join(F.broadcast(lookup_keys_df), "key", "left_semi").toArrow()
        )
    encoded = _encode_as_decisions(
        _extract_grams(sample, max_order),
        contexts,
        hot_counts,
        contexts.bit_counts(cold_followers),
        leave_out=1,
    )
    weights = init_uniform_weights(len(orders))
    for _ in range(TUNING_PASSES):
        _, weights = mix(*encoded, weights)
    return ContextMixingModel(contexts, hot_keys, hot_counts, cold_df, weights)


def _assign_batches(texts_df: DataFrame) -> DataFrame:
    """Deterministically assign texts to numbered batches of about ``SCORING_BYTES``.

    A batch takes as many steps as its longest text, so texts are ordered by narrow size buckets, then by hash
    within each bucket, and split into contiguous ranges. Batches shrink to as little as a quarter of the target
    size if tasks would otherwise be idle.
    """
    size = F.octet_length("text").cast("long") + _LANE_BYTES
    size_bucket = F.floor(8 * F.log2(size)).cast("int")
    bucket_bytes = [0] * (8 * 32)
    for bucket_id, total_bytes in (
        texts_df.groupBy(size_bucket).agg(F.sum(size)).collect()
    ):
        bucket_bytes[bucket_id] = total_bytes
    starts = F.expr(
        f"array({', '.join(f'{start}L' for start in accumulate(bucket_bytes, initial=0))})"
    )
    byte_offset = starts[size_bucket] + F.pmod(
        F.xxhash64("doc_id"), starts[size_bucket + 1] - starts[size_bucket]
    )
    batch_bytes = min(
        SCORING_BYTES,
        max(SCORING_BYTES / 4, sum(bucket_bytes) / get_target_parallelism(texts_df)),
    )
    return texts_df.withColumn("batch", F.floor(byte_offset / batch_bytes))


def score_with_context_mixer(
    docs_df: DataFrame, model: ContextMixingModel
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (after normalization), ``score`` (log10 probability) and ``bits_per_byte``.

    Identical texts get identical scores. A null or blank text is scored as just the end-of-text marker. Rows with
    a null id are dropped, and the rest are deduplicated by id.

    Texts are shuffled once, into batches. Each batch looks up each non-broadcast context once in the cold table.
    """
    contexts = model.contexts
    weights = model.weights
    broadcast = docs_df.sparkSession.sparkContext.broadcast
    # This library may not be installed on the executors, so broadcast values must not reference its classes.
    hot_keys_bc, hot_counts_bc = broadcast(model.hot_keys), broadcast(vars(model.hot))

    def build_lookup_requests(batch: pa.Table) -> pa.Table:
        keys = contexts.keys_beyond(batch["text"].combine_chunks(), hot_keys_bc.value)
        return pa.table({"asker": pa.repeat(batch["batch"][0], len(keys)), "key": keys})

    def score_batch(batch: pa.Table, packed_counts: pa.Table) -> pa.Table:
        texts = batch["text"].combine_chunks()
        losses = _compute_log_losses(
            texts,
            contexts,
            BitCounts(**hot_counts_bc.value),
            contexts.bit_counts(unpack_counts(packed_counts)),
            weights,
        )
        return pa.table(
            {"doc_id": batch["doc_id"], "n_bytes": _read(texts).lengths, "nats": losses}
        )

    batches = _assign_batches(select_texts(docs_df)).groupBy("batch")
    if model.cold is None:
        packed_counts_df = create_small_dataframe(
            docs_df.sparkSession, [], PACKED_COUNTS_SCHEMA
        )
    else:
        packed_counts_df = answer(
            batches.applyInArrow(build_lookup_requests, "asker long, key long"),
            model.cold,
        )
    return (
        batches.cogroup(packed_counts_df.groupBy("asker"))
        .applyInArrow(score_batch, "doc_id long, n_bytes long, nats double")
        .select(
            "doc_id",
            "n_bytes",
            (-F.col("nats") / math.log(10)).alias("score"),
            (F.col("nats") / math.log(2) / F.col("n_bytes")).alias("bits_per_byte"),
        )
    )
