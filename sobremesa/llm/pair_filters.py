"""Per-task logic of the Jaccard join: prune pairs from two blocks with four filters, then verify exact overlap."""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from sobremesa.llm.batches import Ragged, concat_ranges

SUFFIX_PARTS = 4
_WORDS_PER_BATCH = 1 << 20


def _count_overlaps(sets: Ragged, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the intersection size of each pair of rows, computed with bitmaps."""
    distinct, bit_idx = np.unique(sets.values, return_inverse=True)
    bitmaps = np.zeros((len(sets), len(distinct) // 64 + 1), np.uint64)
    np.add.at(
        bitmaps,
        (sets.owners, bit_idx >> 6),
        np.uint64(1) << (bit_idx & 63).astype(np.uint64),
    )
    overlaps = np.empty(len(left), np.int64)
    batch_size = max(1, _WORDS_PER_BATCH // bitmaps.shape[1])
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        overlaps[batch] = np.bitwise_count(
            bitmaps[left[batch]] & bitmaps[right[batch]]
        ).sum(axis=1)
    return overlaps


def _apply_mask(mask: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    return [column[mask] for column in columns]


def find_similar_pairs(
    sets: Ragged,
    sizes: np.ndarray,
    prefix_lens: np.ndarray,
    split: int,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Return row pairs whose Jaccard similarity reaches ``threshold``, across ``split`` or among all rows if it is 0.

    ``sets`` holds each row's potentially shared shingles in ascending order, of which the first ``prefix_lens``
    form its prefix. ``sizes`` also counts the shingles that are unique to the row.
    """
    numer, denom = threshold.as_integer_ratio()
    distinct, rank = np.unique(sets.values, return_inverse=True)
    index = sets.owners * len(distinct) + rank
    starts = sets.offsets[:-1]
    ends = sets.offsets[1:]

    def count_after(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Count the shingles in each row that come after its pivot."""
        return ends[rows] - np.searchsorted(
            index, rows * len(distinct) + pivots, side="right"
        )

    # Length filter: the required overlap cannot exceed the size of the smaller set.
    length_ok = denom * np.minimum.outer(
        sizes, sizes[split:]
    ) >= numer * np.maximum.outer(sizes, sizes[split:])
    left, right = np.nonzero(length_ok[:split] if split else np.triu(length_ok, 1))
    right = right + split
    required = -(-numer * (sizes[left] + sizes[right]) // (numer + denom))

    # Prefix filter: the two prefixes must intersect.
    overlap = _count_overlaps(
        Ragged.of_lengths(rank[concat_ranges(starts, prefix_lens)], prefix_lens),
        left,
        right,
    )
    left, right, required, overlap = _apply_mask(
        overlap > 0, left, right, required, overlap
    )

    # Positional filter: the overlap is exact up to the earlier prefix end, and the shorter tail bounds the rest.
    last_prefix_rank = rank[starts + prefix_lens - 1]
    cutoff = np.minimum(last_prefix_rank[left], last_prefix_rank[right])
    left_tail = count_after(left, cutoff)
    right_tail = count_after(right, cutoff)
    position_ok = overlap + np.minimum(left_tail, right_tail) >= required
    left, right, required, overlap, left_tail, right_tail = _apply_mask(
        position_ok, left, right, required, overlap, left_tail, right_tail
    )

    # Suffix filter: split both tails at the same pivots and bound each part's overlap by its shorter side.
    upper_bound, suffix_len = overlap, left_tail
    for part in reversed(range(SUFFIX_PARTS)):
        next_left_tail = suffix_len * part // SUFFIX_PARTS
        next_right_tail = np.minimum(
            right_tail, count_after(right, rank[ends[left] - next_left_tail - 1])
        )
        upper_bound = upper_bound + np.minimum(
            left_tail - next_left_tail, right_tail - next_right_tail
        )
        left_tail = next_left_tail
        right_tail = next_right_tail
    left, right, required = _apply_mask(upper_bound >= required, left, right, required)

    is_similar = _count_overlaps(sets, left, right) >= required
    return left[is_similar], right[is_similar]


def find_component_min_ids(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum id in each row's connected component, treating the given pairs as edges."""
    min_ids = ids.copy()
    while (differs := min_ids[left] != min_ids[right]).any():
        edge_min_ids = np.minimum(min_ids[left], min_ids[right])[differs]
        np.minimum.at(min_ids, left[differs], edge_min_ids)
        np.minimum.at(min_ids, right[differs], edge_min_ids)
    return min_ids
