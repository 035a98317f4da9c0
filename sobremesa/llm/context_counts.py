"""Exact next-byte counts for each context, stored in a table that grows with the training text.

A gram is an integer with the target byte in the most significant position and the preceding bytes below it.
A context key encodes both the context bytes and their length, so keys never collide. A follower is a continuation
observed after a context; its ``rest`` holds the part of the gram's top three bytes that is not in the key.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sobremesa.llm.batches import Ragged
from sobremesa.sources.scratch import materialize

# Maximum number of counts to broadcast. The rest are fetched with a join, which gives the same result.
HOT_COUNTS = 1 << 19
PACKED_COUNTS_SCHEMA = "asker long, contexts long, followers long, data binary"
# A context's follower records are packed into one binary value to avoid per-record overhead in Spark.
_FOLLOWER_DTYPE = np.dtype([("rest", ">i4"), ("uses", ">i8")])


@dataclass(frozen=True)
class BitCounts:
    """Sparse counts of 0 and 1 bits per context and tree node. A step is encoded as ``2 * tree node + bit``.

    ``nodes`` is a bitmap with eight words per entry in ``keys`` and a bit set for every visited node. ``counts``
    starts with a row of zeros, followed by one row per visited node in bitmap order. ``before`` holds the number
    of set bits preceding each word. Eight trailing zero words act as a sentinel for unknown contexts.
    """

    keys: pd.Index
    nodes: np.ndarray
    before: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, keys: np.ndarray, chunks: Iterable[tuple[np.ndarray, Ragged, np.ndarray]]
    ) -> BitCounts:
        """Build the counts from chunks that cover consecutive ranges of ``keys``.

        A chunk holds each follower's context index (zero-based within the chunk), steps and frequency.
        """
        nodes, counts = [], [np.zeros(2, np.float32)]
        for context_ids, steps, frequencies in chunks:
            visited = np.zeros(256 * (context_ids[-1] + 1), bool)
            visited[
                np.repeat(256 * context_ids, steps.lengths) + (steps.values >> 1)
            ] = True
            nodes.append(np.packbits(visited, bitorder="little").view("<u4"))
            indices = _get_count_indices(
                nodes[-1], _prefix_popcount(nodes[-1]), context_ids, steps
            )
            sums = np.bincount(
                indices,
                np.repeat(frequencies, steps.lengths),
                2 * np.count_nonzero(visited) + 2,
            )
            counts.append(sums[2:].astype(np.float32))
        nodes = np.concatenate([*nodes, np.zeros(8, np.uint32)])
        return cls(
            pd.Index(keys),
            nodes,
            _prefix_popcount(nodes),
            np.concatenate(counts).reshape(-1, 2),
        )

    def __or__(self, other: BitCounts) -> BitCounts:
        """Merge two sets of counts. Their contexts must be disjoint."""
        nodes = np.concatenate([self.nodes[:-8], other.nodes])
        counts = np.vstack([self.counts, other.counts[1:]])
        return BitCounts(
            self.keys.append(other.keys), nodes, _prefix_popcount(nodes), counts
        )

    def look_up(self, keys: np.ndarray, steps: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the counts of each step's bit and of the opposite bit. ``steps`` has one row per key."""
        indices = _get_count_indices(
            self.nodes, self.before, self.keys.get_indexer(keys), steps
        )
        return self.counts.take(indices), self.counts.take(indices ^ 1)


def _prefix_popcount(words: np.ndarray) -> np.ndarray:
    popcounts = np.bitwise_count(words)
    return np.cumsum(popcounts, dtype=np.uint32) - popcounts


def _get_count_indices(
    nodes: np.ndarray, word_ranks: np.ndarray, context_ids: np.ndarray, steps: Ragged
) -> np.ndarray:
    """Return the flat index of each step's count. Nodes not visited in the context map to the row of zeros."""
    word_indices = np.repeat(8 * context_ids, steps.lengths) + (steps.values >> 6)
    prefix_bits = nodes.take(word_indices) << (31 - (steps.values >> 1 & 31))
    row_indices = (word_ranks.take(word_indices) + np.bitwise_count(prefix_bits)) * (
        prefix_bits >> 31
    )
    return (row_indices << 1 | steps.values & 1).astype(np.intp)


def context_keys(grams: np.ndarray, order: int) -> np.ndarray:
    """Return the context key for the ``order`` bytes preceding each gram's target byte."""
    return (
        (grams << np.uint64(8)) >> np.uint64(64 - 8 * order) << np.uint64(3)
        | np.uint64(order)
    ).view(np.int64)


def gram_mask(order: int) -> int:
    """Return a bitmask for a gram's target byte, its context, and the two bytes that select its Huffman code."""
    return -1 << 8 * (7 - max(order, 2))


def reconstruct_grams(keys: np.ndarray, remainders: np.ndarray) -> np.ndarray:
    """Rebuild grams from context keys and their followers' ``rest`` values."""
    return (remainders << 40 | keys >> 3 << 56 - 8 * (keys & 7)).view(np.uint64)


def count_contexts(
    gram_counts_df: DataFrame, orders: Sequence[int]
) -> tuple[DataFrame, DataFrame | None]:
    """Aggregate (``gram``, ``uses``) rows into one row per context, with its ``key`` and packed ``followers``.

    Returns the hot (most frequent) contexts, with at most ``HOT_COUNTS`` followers in total, and the remaining
    cold contexts, or None if there are none.
    """

    def split_gram(order: int) -> Column:
        context = F.shiftrightunsigned(F.shiftleft("gram", 8), 64 - 8 * order)
        remainder_mask = gram_mask(order) & ~((1 << 56) - (1 << 56 - 8 * order))
        remainder = F.shiftrightunsigned(F.col("gram").bitwiseAND(remainder_mask), 40)
        return F.struct(
            F.shiftleft(context, 3).bitwiseOR(order).alias("key"),
            remainder.alias("rest"),
        )

    hex_record = F.concat(
        *(
            F.lpad(F.hex(name), 2 * _FOLLOWER_DTYPE[name].itemsize, "0")
            for name in _FOLLOWER_DTYPE.names
        )
    )
    contexts_df = materialize(
        gram_counts_df.select(F.inline(F.array(*map(split_gram, set(orders)))), "uses")
        .groupBy("key", "rest")
        .agg(F.sum("uses").alias("uses"))
        .groupBy("key")
        .agg(
            F.unhex(F.array_join(F.sort_array(F.collect_list(hex_record)), "")).alias(
                "followers"
            ),
            F.floor(4 * F.log2(F.sum("uses"))).alias("heat"),
        )
    )
    remaining_bytes = HOT_COUNTS * _FOLLOWER_DTYPE.itemsize
    for freq_bucket, size in sorted(
        contexts_df.groupBy("heat").agg(F.sum(F.length("followers"))).collect(),
        reverse=True,
    ):
        if (remaining_bytes := remaining_bytes - size) < 0:
            return contexts_df.where(F.col("heat") > freq_bucket), contexts_df.where(
                F.col("heat") <= freq_bucket
            )
    return contexts_df, None


def _decode_followers(followers: pa.Array) -> Ragged:
    """Decode each context's packed ``followers`` into records."""
    followers = followers.cast(pa.large_binary())
    _, offsets, data = followers.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(followers) + 1, 8 * followers.offset)
    records = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(
        _FOLLOWER_DTYPE
    )
    return Ragged(records, (offsets - offsets[0]) // _FOLLOWER_DTYPE.itemsize)


def _build_follower_table(
    keys: np.ndarray, lengths: np.ndarray, records: np.ndarray
) -> pa.Table:
    return pa.table(
        {"key": np.repeat(keys, lengths)}
        | {name: records[name].astype("i8") for name in _FOLLOWER_DTYPE.names}
    )


def explode_followers(contexts: pa.Table) -> pa.Table:
    """Explode rows from :func:`count_contexts` into one (``key``, ``rest``, ``uses``) row per follower."""
    records = _decode_followers(contexts["followers"].combine_chunks())
    return _build_follower_table(
        contexts["key"].to_numpy(), records.lengths, records.values
    )


def _to_byte_planes(values: np.ndarray) -> bytes:
    """Group bytes by significance, so the high-order bytes form long runs of zeros that compress well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _from_byte_planes(data: np.ndarray, dtype: np.dtype) -> np.ndarray:
    return data.reshape(dtype.itemsize, -1).T.ravel().view(dtype)


def answer(requests_df: DataFrame, contexts_df: DataFrame) -> DataFrame:
    """Look up the followers of each requested ``key``, compressed per ``asker`` to reduce shuffle size."""

    def pack_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            requester_ids = batch["asker"].to_numpy()
            packed_rows = []
            for start, stop in pairwise(
                [
                    *np.flatnonzero(np.diff(requester_ids, prepend=-1)).tolist(),
                    len(requester_ids),
                ]
            ):
                group = batch.slice(start, stop - start)
                group = group.take(group["key"].to_numpy().argsort())
                key_deltas = np.diff(group["key"].to_numpy(), prepend=0)
                records = _decode_followers(group["followers"])
                data = _to_byte_planes(
                    np.concatenate([key_deltas, records.lengths])
                ) + _to_byte_planes(records.values)
                sizes = {"contexts": len(group), "followers": len(records.values)}
                packed_rows.append(
                    {
                        "asker": requester_ids[start],
                        **sizes,
                        "data": pa.compress(data, "zstd", asbytes=True),
                    }
                )
            if packed_rows:
                yield pa.RecordBatch.from_pylist(packed_rows)

    # Spark can sort on a single numeric column without comparing rows, so keys are sorted later, per packed row.
    matched_df = (
        requests_df.join(contexts_df, "key")
        .select("asker", "key", "followers")
        .sortWithinPartitions("asker")
    )
    return matched_df.mapInArrow(pack_counts, PACKED_COUNTS_SCHEMA)


def unpack_counts(packed_counts: pa.Table) -> pa.Table:
    """Decompress packed counts into one (``key``, ``rest``, ``uses``) row per follower."""
    tables = [
        _build_follower_table(*np.zeros((2, 0), np.int64), np.zeros(0, _FOLLOWER_DTYPE))
    ]
    for row in packed_counts.to_pylist():
        header_size = 16 * row["contexts"]
        data = pa.decompress(
            row["data"],
            header_size + _FOLLOWER_DTYPE.itemsize * row["followers"],
            "zstd",
        )
        context_bytes, follower_bytes = np.split(
            np.frombuffer(data, np.uint8), [header_size]
        )
        key_deltas, lengths = _from_byte_planes(
            context_bytes, np.dtype(np.int64)
        ).reshape(2, -1)
        tables.append(
            _build_follower_table(
                np.cumsum(key_deltas),
                lengths,
                _from_byte_planes(follower_bytes, _FOLLOWER_DTYPE),
            )
        )
    return pa.concat_tables(tables)
