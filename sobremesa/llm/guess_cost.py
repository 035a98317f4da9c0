"""Estimate a password's guess count from its minimum-cost segmentation into known patterns (Wheeler, 2016)."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import chain, pairwise
from math import comb, inf, log10

# Passwords and placeholders that are guessed first, in descending order of likelihood.
COMMON_PASSWORDS = """
    password admin secret changeme test example default root user pass letmein welcome login guest your my
    here token key api null none true false dummy sample placeholder redacted todo master hello iloveyou
    dragon monkey shadow sunshine princess football baseball superman summer winter spring autumn love
    """.split()

# US keyboard rows as (unshifted keys, shifted keys, indent in key widths).
KEYBOARD = (
    ("`1234567890-=", "~!@#$%^&*()_+", 0.0),
    ("qwertyuiop[]\\", "QWERTYUIOP{}|", 1.5),
    ("asdfghjkl;'", 'ASDFGHJKL:"', 1.75),
    ("zxcvbnm,./", "ZXCVBNM<>?", 2.25),
)

# Costs are log10(guesses). Each unmatched character multiplies the guesses by 10, and each additional pattern by 5.
BRUTE_FORCE_COST, JOIN_COST = 1.0, log10(5)
LONGEST_WORD, LONGEST_UNIT, YEARS = 24, 16, 150

_KEY_POSITIONS = {
    key: (row, indent + column)
    for row, (plain, shifted, indent) in enumerate(KEYBOARD)
    for keys in (plain, shifted)
    for column, key in enumerate(keys)
}
_LEET_TABLE = str.maketrans("4@31!05$7", "aaeiiosst")
_DAY = r"(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = r"(?:0[1-9]|1[0-2])"
_YEAR = r"(?:19[0-9]|20[0-4])[0-9]"
_DATE_PATTERNS = [(re.compile(f"(?=({_YEAR}))"), log10(YEARS))] + [
    (re.compile(rf"(?=({first}([-./_]?){second}\2{third}))"), log10(365 * YEARS))
    for year in (_YEAR, "[0-9]{2}")
    for first, second, third in (
        (_DAY, _MONTH, year),
        (_MONTH, _DAY, year),
        (year, _MONTH, _DAY),
    )
]
_REPEAT_PATTERN = re.compile(rf"(.{{1,{LONGEST_UNIT}}}?)\1++", re.DOTALL)

Match = tuple[str, int, int, float]


def _match_dictionary_words(password: str, ranks: Mapping[str, int]) -> Iterator[Match]:
    """Yield dictionary matches. Guesses are the word's rank times its capitalization variants, doubled for leetspeak."""
    for start in range(len(password)):
        for end in range(start + 2, min(start + LONGEST_WORD, len(password)) + 1):
            lowercase = (word := password[start:end]).lower()
            if rank := ranks.get(lowercase) or 2 * ranks.get(
                lowercase.translate(_LEET_TABLE), 0
            ):
                has_common_casing = word.isupper() or word.istitle()
                yield "word", start, end, log10(
                    rank
                    * (
                        2
                        if has_common_casing
                        else comb(len(word), sum(map(str.isupper, word)))
                    )
                )


def _match_dates(password: str) -> Iterator[Match]:
    for pattern, cost in _DATE_PATTERNS:
        yield from (
            ("date", *match.span(1), cost) for match in pattern.finditer(password)
        )


def _match_repeats(password: str, ranks: Mapping[str, int]) -> Iterator[Match]:
    for match in _REPEAT_PATTERN.finditer(password):
        yield "repeat", *match.span(), estimate_guess_cost(match[1], ranks)[0] + log10(
            len(match[0]) / len(match[1])
        )


def _get_adjacent_key_offset(from_key: str, to_key: str) -> tuple[float, float] | None:
    if from_key not in _KEY_POSITIONS or to_key not in _KEY_POSITIONS:
        return None
    offset = (
        _KEY_POSITIONS[to_key][0] - _KEY_POSITIONS[from_key][0],
        _KEY_POSITIONS[to_key][1] - _KEY_POSITIONS[from_key][1],
    )
    return offset if 0 < max(map(abs, offset)) <= 1 else None


def _match_keyboard_walks(password: str) -> Iterator[Match]:
    """Yield runs of three or more adjacent keys, scored by start key, length and six possible directions per turn."""
    offsets = [_get_adjacent_key_offset(*pair) for pair in pairwise(password)]
    for start in range(len(offsets)):
        turns = 0
        for last in range(start, min(start + LONGEST_WORD, len(offsets))):
            if offsets[last] is None:
                break
            turns += last == start or offsets[last] != offsets[last - 1]
            if last > start:
                yield "walk", start, last + 2, log10(
                    len(_KEY_POSITIONS) / 2 * (last + 1 - start) * 6**turns
                )


def find_pattern_matches(password: str, ranks: Mapping[str, int]) -> Iterator[Match]:
    """Return every pattern match in ``password`` as (kind, start, end, cost)."""
    return chain(
        _match_dictionary_words(password, ranks),
        _match_dates(password),
        _match_repeats(password, ranks),
        _match_keyboard_walks(password),
    )


def estimate_guess_cost(
    password: str, ranks: Mapping[str, int]
) -> tuple[float, list[str]]:
    """Return log10(guesses) for the minimum-cost segmentation of ``password``, and the kind of each segment.

    ``best[i]`` is the optimal segmentation of the first ``i`` characters. Brute force has a constant cost per
    character, so only its best start so far is tracked, which keeps the runtime linear in the password length.
    """
    matches_by_end = defaultdict(list)
    for kind, start, end, cost in find_pattern_matches(password, ranks):
        matches_by_end[end].append((kind, start, cost))
    best = [(-JOIN_COST, 0, "")]
    brute_force = (inf, 0)
    for end in range(1, len(password) + 1):
        prefix_cost, brute_force_start = min(
            brute_force, (best[-1][0] + JOIN_COST, end - 1)
        )
        brute_force = prefix_cost + BRUTE_FORCE_COST, brute_force_start
        pattern_candidates = (
            (best[start][0] + JOIN_COST + cost, start, kind)
            for kind, start, cost in matches_by_end.pop(end, ())
        )
        best.append(min([(*brute_force, "brute_force"), *pattern_candidates]))
    kinds, end = [], len(password)
    while end:
        _, end, kind = best[end]
        kinds.append(kind)
    return max(best[-1][0], 0.0), kinds[::-1]
