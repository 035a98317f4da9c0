"""Score documents against a weight table that may be far too large for one machine."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sobremesa.llm.batches import Ragged, iter_chunks
from sobremesa.llm.reduction import reduce_to_array

HOT_KEYS = 1 << 21
FILTER_WORDS = 1 << 21


def _next_power_of_two(minimum: int) -> int:
    return 1 << max(minimum - 1, 1).bit_length()


def _build_hot_key_table(weights: DataFrame, total_uses: int) -> np.ndarray:
    """Build a hash table of hot keys and their weights, indexed by the key's low bits.

    A hot key accounts for more than ``1 / HOT_KEYS`` of all uses, so there are at most ``HOT_KEYS`` of them.
    On a slot collision, the less frequent key falls back to the join.
    """
    hot_weights = (
        weights.where(F.col("uses") > max(1, total_uses / HOT_KEYS))
        .toArrow()
        .sort_by([("uses", "descending")])
    )
    keys = hot_weights["key"].to_numpy()
    table = np.zeros((min(HOT_KEYS, _next_power_of_two(16 * len(keys))), 2), np.int64)
    table[0, 0] = 1  # Mark slot 0 as empty with a key that cannot map to it
    slots, first_indices = np.unique(keys & (len(table) - 1), return_index=True)
    table[slots] = np.stack(
        [keys[first_indices], hot_weights["weight"].to_numpy()[first_indices]], axis=1
    )
    return table


def _bloom_filter_bits(keys: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's Bloom filter word index and its three-bit mask within that word."""
    return (keys >> 18) & (words - 1), (1 << (keys & 63)) | (1 << (keys >> 6 & 63)) | (
        1 << (keys >> 12 & 63)
    )


def _build_bloom_filter(weights: DataFrame, num_keys: int) -> np.ndarray:
    num_words = min(FILTER_WORDS, _next_power_of_two(num_keys // 2))

    def add_batch(bloom_filter: np.ndarray, batch: pa.RecordBatch) -> None:
        np.bitwise_or.at(
            bloom_filter, *_bloom_filter_bits(batch["key"].to_numpy(), num_words)
        )

    return reduce_to_array(
        weights.select("key"), add_batch, (num_words,), np.int64, np.bitwise_or
    )


def sum_weights(
    documents: DataFrame, extract_keys: Callable[[pa.Array], Ragged], weights: DataFrame
) -> DataFrame:
    """Return the key count (``n_keys``), matched key count (``n_found``) and weight sum (``total``) per ``doc_id``.

    ``weights`` is a stored table with a hashed ``key``, its number of ``uses``, and an integer ``weight``, which
    keeps sums independent of summation order. Document keys are looked up with a shuffle join.
    Two bounded-size broadcast structures avoid most of that shuffle without changing the result: a hash table
    resolves hot keys map-side, which also prevents skew, and a Bloom filter drops keys absent from ``weights``.
    """
    num_keys, total_uses = weights.agg(F.count("*"), F.sum("uses")).first()
    broadcast = documents.sparkSession.sparkContext.broadcast
    broadcast_lookups = broadcast(
        (
            _build_hot_key_table(weights, total_uses or 0),
            _build_bloom_filter(weights, num_keys),
        )
    )

    def look_up_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot_key_table, bloom_filter = broadcast_lookups.value
        for chunk in iter_chunks(batches):
            doc_keys = extract_keys(chunk["text"])
            doc_ids = chunk["doc_id"]
            entries = hot_key_table.take(
                doc_keys.values & (len(hot_key_table) - 1), axis=0
            )
            is_hot = entries[:, 0] == doc_keys.values
            cold_keys = doc_keys.where(~is_hot)
            fields = [
                doc_keys.lengths,
                doc_keys.lengths - cold_keys.lengths,
                doc_keys.sums(entries[:, 1] * is_hot),
            ]
            partial_sums = pa.StructArray.from_arrays(
                fields, ["n_keys", "n_found", "total"]
            )
            # Map-side results pass through the join as one row per document, keyed by its id to avoid skew.
            yield pa.record_batch(
                {"key": doc_ids, "doc_id": doc_ids, "local": partial_sums}
            )
            word_indices, masks = _bloom_filter_bits(
                cold_keys.values, len(bloom_filter)
            )
            join_keys = cold_keys.where(bloom_filter[word_indices] & masks == masks)
            nulls = pa.nulls(len(join_keys.values), partial_sums.type)
            yield pa.record_batch(
                {
                    "key": join_keys.values,
                    "doc_id": doc_ids.take(join_keys.owners),
                    "local": nulls,
                }
            )

    lookup_rows = documents.select("doc_id", "text").mapInArrow(
        look_up_keys,
        "key long, doc_id long, local struct<n_keys: long, n_found: long, total: long>",
    )
    return (
        lookup_rows.join(weights.select("key", "weight"), "key", "left")
        .groupBy("doc_id")
        .agg(
            F.sum(F.coalesce("local.total", "weight")).alias("total"),
            F.sum(
                F.coalesce("local.n_found", F.isnotnull("weight").cast("long"))
            ).alias("n_found"),
            F.sum("local.n_keys").alias("n_keys"),
        )
    )
