"""Tests for secret scanning. All credentials are synthetic."""

from __future__ import annotations

import hashlib
import re
from itertools import combinations, pairwise
from random import Random

import pytest

from sobremesa.llm import jobs
from sobremesa.llm.guess_cost import (
    BRUTE_FORCE_COST,
    JOIN_COST,
    estimate_guess_cost,
    find_pattern_matches,
)
from tests.llm.corpora import documents, odd_tables, get_edge_case_texts, write_corpus
from tests.tables import rows

WORD_RANKS = {"password": 1, "horse": 300, "ab": 9}


@pytest.mark.parametrize(
    ("value", "segments"),
    [
        ("", []),
        ("P@ssw0rd", ["word"]),
        ("Horse24.12.1999", ["word", "date"]),
        ("qwertyu!horse", ["walk", "brute_force", "word"]),
        ("k7k7k7k7k7", ["repeat"]),
        ("x9!Kq2#vLp7z", ["brute_force"]),
    ],
)
def test_guess_cost_returns_patterns_of_optimal_segmentation(value, segments):
    assert estimate_guess_cost(value, WORD_RANKS)[1] == segments


def test_guess_cost_is_minimum_over_all_segmentations():
    rng = Random(1)
    for _ in range(60):
        value = "".join(
            rng.choices(["horse", "ab", "1999", "asd", "zz", "Q", "7", "!"], k=4)
        )[:10]
        segments = combinations(range(len(value) + 1), 2)
        costs = {
            (start, end): BRUTE_FORCE_COST * (end - start) for start, end in segments
        }
        for _, start, end, cost in find_pattern_matches(value, WORD_RANKS):
            costs[start, end] = min(costs[start, end], cost)
        min_cost = min(
            JOIN_COST * len(splits)
            + sum(costs[segment] for segment in pairwise([0, *splits, len(value)]))
            for num_splits in range(len(value))
            for splits in combinations(range(1, len(value)), num_splits)
        )
        assert estimate_guess_cost(value, WORD_RANKS)[0] == pytest.approx(min_cost)


def find_pattern_spans(text: str) -> list[str]:
    assign_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = {
        "assign": (assign_pattern, 2, 12),
        "access": ("AKIA[A-Z0-9]+", 0, 18),
        "hex": ("[0-9a-f]+", 0, 16),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in rules.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [
        ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
    ]


def test_secret_scan_preserves_all_regex_matched_spans(spark, tmp_path):
    rng = Random(2)
    parts = [
        "token=",
        "ApiKey' : '",
        "ſecret=",
        "AKIA",
        "ABCDEFG",
        "abcdef01",
        "😀",
        " ",
        "\n",
        "x!",
    ]
    texts = {n: "".join(rng.choices(parts, k=25)) for n in range(1000, 1300)} | {
        1300: "token=" + "0f" * 5000
    }
    extra_docs = [(doc_id, text, None, None) for doc_id, text in texts.items()]
    texts |= get_edge_case_texts()
    actual = rows(
        jobs.secret_scan(
            spark,
            write_corpus(tmp_path, documents=odd_tables()["documents"] + extra_docs),
        )
    )
    assert [row[0] for row in actual] == sorted(texts)
    for doc_id, *counts, digest, spans, _ in actual:
        expected = find_pattern_spans(texts[doc_id])
        assert counts == [
            sum(span.startswith(kind) for span in expected)
            for kind in ("assign", "access", "hex")
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [
            span
            for span in spans.split(",")
            if span and not span.startswith("password")
        ] == expected
