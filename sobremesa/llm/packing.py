"""Pack documents into training sequences by minimum bin slack (Gupta and Ho, 1999).

Documents are split only if they exceed the sequence capacity. The plan is built from a histogram of piece
lengths, whose size is bounded by that capacity, and is then joined to the pieces to assign their positions.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sobremesa.llm.batches import concat_ranges
from sobremesa.llm.corpus import select_texts
from sobremesa.llm.tokenizing import Tokenizer, encode_texts, encode_words
from sobremesa.operators.ranking import with_row_number
from sobremesa.sources.schemas import create_small_dataframe
from sobremesa.sources.scratch import materialize

BROADCAST_SLOTS = 500_000
_SLOTS = "length long, first_rank long, pieces long, per_sequence long, first_sequence long, first_offset long"


def tokenize_and_split(
    docs: DataFrame,
    tokenizer: Tokenizer,
    *,
    capacity: int,
    end_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the ids into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit).
    A null or empty text yields one piece containing ``end_id``. Rows with a null id are dropped, and ids are
    deduplicated. ``by_word`` is several times faster, but requires an uncased tokenizer that drops whitespace.
    """
    if by_word and not tokenizer.works_by_word():
        raise ValueError(
            "this tokenizer heeds case or white space, so it cannot encode words one by one"
        )
    encode = encode_words if by_word else encode_texts

    def split_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids in encode(tokenizer.load(), batches):
            ids = ids.closed_by(end_id)
            piece_counts = -(-ids.lengths // capacity)
            rows, starts = np.repeat(
                np.arange(len(ids)), piece_counts
            ), capacity * concat_ranges(0, piece_counts)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "start": starts,
                    "length": np.minimum(ids.lengths[rows] - starts, capacity),
                    "doc_tokens": ids.lengths[rows],
                    "ids": [
                        ids[row][start : start + capacity].tobytes()
                        for row, start in zip(rows, starts)
                    ],
                }
            )

    return select_texts(docs).mapInArrow(
        split_documents,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def solve_subset_sum(
    room: int, lengths: Sequence[int], available: Mapping[int, int]
) -> Counter[int]:
    """Return the piece counts per length that come closest to filling ``room``. ``lengths`` must be ascending.

    Bit ``s`` of ``reachable`` is set if some subset sums to ``s``. Lengths are added longest first, in groups of
    1, 2, 4 and so on, stopping once an exact fit exists, which saves short pieces for later gaps.
    """
    reachable = 1
    capacity_mask = (2 << room) - 1
    history = []
    for length in reversed(lengths[: bisect_right(lengths, room)]):
        n_usable = min(available[length], room // length)
        group_size = 1
        while n_usable:
            group_size = min(group_size, n_usable)
            history.append((reachable, length, group_size))
            reachable |= (reachable << length * group_size) & capacity_mask
            n_usable = n_usable - group_size
            group_size = 2 * group_size
        if reachable >> room:
            break
    selected = Counter()
    remaining = reachable.bit_length() - 1
    for prev_reachable, length, group_size in reversed(history):
        if not prev_reachable >> remaining & 1:
            selected[length] += group_size
            remaining -= length * group_size
    return selected


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield ``(pattern, repeats)`` pairs covering a length histogram. A pattern is one sequence's counts per length.

    Each pattern starts from the longest remaining piece and is repeated while enough pieces remain, so the number
    of patterns depends on ``capacity`` and not on the number of pieces.
    """
    available = dict(histogram)
    lengths = sorted(histogram)
    while lengths:
        longest = lengths[-1]
        available[longest] -= 1
        pattern = solve_subset_sum(capacity - longest, lengths, available)
        available[longest] += 1
        pattern[longest] += 1
        repeats = min(available[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            available[length] -= repeats * count
            if not available[length]:
                lengths.remove(length)
        yield pattern, repeats


def _plan_slots(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield one ``_SLOTS`` row per pattern and length, mapping a range of piece ranks to sequences and offsets."""
    assigned_counts, sequence_id = Counter(), 0
    for pattern, repeats in plan_sequences(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            yield length, assigned_counts[
                length
            ] + 1, repeats * count, count, sequence_id, offset
            assigned_counts[length] += repeats * count
            offset += length * count
        sequence_id += repeats


def pack_pieces(pieces: DataFrame, *, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, packing contiguously from 0 and as tightly as the heuristic can.

    ``doc_id`` and ``start`` identify a piece and break ties on ``length``. Other columns are passed through.
    """
    materialized = materialize(pieces.select("length", F.struct("*").alias("piece")))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    plan = list(_plan_slots(histogram, capacity))
    slots = create_small_dataframe(pieces.sparkSession, plan, _SLOTS)
    ranked = with_row_number(
        materialized, ["piece.doc_id", "piece.start"], ["length"], "rank"
    )
    return (
        ranked.join(
            F.broadcast(slots) if len(plan) <= BROADCAST_SLOTS else slots, "length"
        )
        .withColumn("turn", F.expr("rank - first_rank"))
        .where("turn >= 0 AND turn < pieces")
        .select(
            F.col("piece")
            .withField("sequence_id", F.expr("first_sequence + turn DIV per_sequence"))
            .withField("offset", F.expr("first_offset + turn % per_sequence * length"))
            .alias("piece")
        )
        .select("piece.*")
    )


def assemble_sequences(
    packed_pieces: DataFrame, *, capacity: int, pad_id: int = 0
) -> DataFrame:
    """Aggregate packed pieces into ``sequence_id``, ``n_tokens``, ``doc_ids``, their ``offsets``, and padded ``ids``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    n_tokens = F.col("n_tokens")
    pad_length = (
        F.when(F.bit_count(n_tokens) == 1, 0).otherwise(capacity - n_tokens).cast("int")
    )
    padding = F.unhex(F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
                "pieces"
            ),
        )
        .select(
            "sequence_id",
            "n_tokens",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            F.concat(
                F.aggregate(
                    "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
                ),
                padding,
            ).alias("ids"),
        )
    )
