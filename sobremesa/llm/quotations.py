"""Find contiguous word runs shared by texts and reference items that meet a minimum length or cover a whole item."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from sobremesa.llm.batches import Ragged, concat_ranges

_PREFILTER_SIZE = 1 << 20

# Index for one window width: a prefilter on the low hash bits, the sorted hashes, and each window's item and position.
WindowIndex = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _prefix_sums(words: Ragged) -> np.ndarray:
    """Return prefix sums of the word hashes. A window's rolling hash is the difference of two prefix sums."""
    return np.concatenate([[0], np.cumsum(words.values)])


def index_windows(items: Ragged, min_run: int) -> dict[int, WindowIndex]:
    """Index the items' windows of ``min_run`` words, keyed by width. A shorter item is indexed as a single window."""
    widths = np.minimum(items.lengths, min_run)
    index = {}
    sums = _prefix_sums(items)
    for width in np.unique(widths[widths > 0]).tolist():
        counts = (items.lengths - width + 1) * (widths == width)
        item_indices = np.repeat(np.arange(len(items)), counts)
        positions = concat_ranges(0, counts)
        starts = items.offsets[item_indices] + positions
        hashes = sums[starts + width] - sums[starts]
        prefilter = np.zeros(_PREFILTER_SIZE, bool)
        prefilter[hashes & (_PREFILTER_SIZE - 1)] = True
        order = np.argsort(hashes, kind="stable")
        index[width] = (prefilter, hashes[order], item_indices[order], positions[order])
    return index


def find_common_runs(
    texts: Ragged, items: Ragged, index: dict[int, WindowIndex]
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield ``(text, text start, item, item start, length)`` for each maximal run containing an indexed window."""
    sums = _prefix_sums(texts)
    for width, (prefilter, item_hashes, item_indices, positions) in index.items():
        hashes = sums[width:] - sums[:-width]
        starts = np.flatnonzero(prefilter[hashes & (len(prefilter) - 1)])
        lower, upper = (
            np.searchsorted(item_hashes, hashes[starts], side)
            for side in ("left", "right")
        )
        rows = np.searchsorted(texts.offsets, starts, "right") - 1
        hits = np.stack([rows, starts - texts.offsets[rows], lower, upper], axis=1)[
            lower < upper
        ]
        for row, start, low, high in hits.tolist():
            text = texts[row]
            for item_idx, pos in zip(
                item_indices[low:high].tolist(), positions[low:high].tolist()
            ):
                item = items[item_idx]
                if start and pos and text[start - 1] == item[pos - 1]:
                    continue
                max_len = min(len(text) - start, len(item) - pos)
                length = int(
                    np.append(
                        text[start : start + max_len] == item[pos : pos + max_len],
                        False,
                    ).argmin()
                )
                if length >= width:
                    yield row, start, item_idx, pos, length
