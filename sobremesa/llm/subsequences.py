"""Verify suspected data leakage with word-level subsequence matching."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Sequence


def _lcs_length(masks: Iterable[int], width: int) -> tuple[int, int]:
    """Return the longest common subsequence (LCS) length and the number of masks consumed to reach it.

    Uses the bit-parallel algorithm (Hyyrö, 2004). Each mask marks where a word of one sequence occurs in the other.
    """
    row = all_ones = (1 << width) - 1
    length = n_consumed = 0
    for n_seen, mask in enumerate(masks, start=1):
        row_sum = row + (row & mask)
        if row_sum > all_ones:
            length, n_consumed = length + 1, n_seen
        row = (row_sum | row & ~mask) & all_ones
    return length, n_consumed


def find_best_lcs_window(
    passage: Sequence[int], words: Sequence[int], window_size: int
) -> tuple[int, int, int]:
    """Return ``(length, start, end)`` of the best LCS of ``passage`` with any ``window_size`` consecutive ``words``."""
    masks_by_word: dict[int, int] = {}
    for passage_pos, word in enumerate(passage):
        masks_by_word[word] = masks_by_word.get(word, 0) | 1 << passage_pos
    hits = [pos for pos, word in enumerate(words) if word in masks_by_word]
    masks = [masks_by_word[words[pos]] for pos in hits]
    best = (0, 0, 0)
    for low, start in enumerate(hits):
        high = bisect_left(hits, start + window_size)
        if high - low >= best[0]:
            length, n_consumed = _lcs_length(masks[low:high], len(passage))
            end = hits[low + n_consumed - 1] + 1
            if (length, start - end) > (best[0], best[1] - best[2]):
                best = (length, start, end)
    return best


def contains_phrase(words: Sequence[int], phrase: Sequence[int]) -> bool:
    """Return whether ``phrase`` is non-empty and occurs contiguously in ``words``."""
    return bool(phrase) and any(
        words[pos : pos + len(phrase)] == phrase for pos in range(len(words))
    )
