from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from sobremesa.llm import jobs, latent
from sobremesa.llm.decontamination import find_leaks
from sobremesa.llm.subsequences import find_best_lcs_window
from sobremesa.sources.schemas import create_small_dataframe
from tests.llm.corpora import (
    documents,
    replace_random_words,
    odd_tables,
    get_edge_case_texts,
    generate_text,
)
from tests.tables import rows


def lcs_length(left, right) -> int:
    row = [0] * (len(right) + 1)
    for left_word in left:
        prev_row = row.copy()
        for i, right_word in enumerate(right):
            row[i + 1] = (
                prev_row[i] + 1
                if left_word == right_word
                else max(row[i], prev_row[i + 1])
            )
    return row[-1]


def test_best_window_has_longest_common_subsequence():
    random = Random(1)
    for _ in range(200):
        passage, words = random.choices(
            range(6), k=random.randint(1, 9)
        ), random.choices(range(9), k=30)
        matched, start, end = find_best_lcs_window(passage, words, 12)
        assert matched == max(lcs_length(passage, words[i : i + 12]) for i in range(30))
        assert end - start <= 12 and lcs_length(passage, words[start:end]) == matched


def test_randomized_svd_is_exact_for_low_rank_matrix(spark):
    random = Random(2)
    texts = [
        " ".join(f"w{n}" for n in random.sample(range(40), 9)) for _ in range(6)
    ] * 3
    word_hashes = latent.tokenize_and_hash(pa.array(texts))
    vocabulary, term_indices = np.unique(word_hashes.values, return_inverse=True)
    matrix = np.zeros((len(texts), len(vocabulary) + 1))
    matrix[word_hashes.owners, term_indices + 1] = (9 * len(texts)) ** -0.5
    vectors = latent.term_vectors(
        [documents(spark, texts)],
        vocabulary,
        np.ones(latent.IDF_BUCKETS, np.float32),
        10,
    )
    assert vectors.shape[1] == 6
    assert vectors @ vectors.T == pytest.approx(
        np.linalg.pinv(matrix.T @ matrix, 1e-9), abs=1e-3
    )


def test_latent_space_is_fitted_on_all_overlapping_passages(spark):
    random = Random(7)
    texts = [
        " ".join(f"w{n}" for n in random.choices(range(40), k=size))
        for size in range(0, 150, 3)
    ]
    word_hashes = latent.tokenize_and_hash(pa.array(texts))
    idf = np.linspace(1, 3, latent.IDF_BUCKETS, dtype=np.float32)
    vocabulary = np.unique(word_hashes.values)[:25]
    passages = []
    for row, size in enumerate(word_hashes.lengths):
        for start in range(0, size, latent.HALF_PASSAGE_WORDS):
            terms = np.concatenate(
                [
                    np.unique(word_hashes[row][i : i + latent.HALF_PASSAGE_WORDS])
                    for i in (start, start + latent.HALF_PASSAGE_WORDS)
                ]
            )
            weights = idf[terms & (latent.IDF_BUCKETS - 1)]
            passages.append(
                (vocabulary[:, None] == terms) @ weights / np.linalg.norm(weights)
            )
    matrix = np.array(passages, np.float64) / len(passages) ** 0.5
    vectors = latent.term_vectors([documents(spark, texts)], vocabulary, idf, 25)[1:]
    assert vectors @ vectors.T @ matrix.T @ matrix == pytest.approx(
        np.eye(25), abs=1e-3
    )


def test_latent_space_is_fitted_on_all_documents(spark, fitted_texts):
    random = Random(8)
    texts = [generate_text(random, 30) for _ in range(1500)]
    leaks = find_leaks(
        documents(spark, texts),
        create_small_dataframe(spark, [(0, texts[7])], "item_id long, text string"),
    )
    assert rows(leaks, "doc_id", "item_id") == [(7, 0)]
    assert fitted_texts == [1, 1500]


def test_retrieval_has_high_recall_against_brute_force(spark):
    random = Random(3)
    items = [generate_text(random, random.randint(12, 60)) for _ in range(150)]
    texts = []
    for item in [*items, *[""] * 60]:
        quote = replace_random_words(random, item, random.choice([0, 0.15, 0.3]))
        texts.append(
            f"{generate_text(random, random.randint(0, 60))} {quote} {generate_text(random, random.randint(0, 60))}"
        )
    expected = {}
    for doc_id, text in enumerate(map(str.split, texts)):
        for item_id, item in enumerate(map(str.split, items)):
            if sum(word in text for word in item) >= 0.6 * len(item):
                matched = find_best_lcs_window(item, text, int(1.5 * len(item)))[0]
                expected |= (
                    {(doc_id, item_id): matched / len(item)}
                    if matched / len(item) >= 0.6
                    else {}
                )

    benchmark = create_small_dataframe(
        spark, enumerate(items), "item_id long, text string"
    )
    leaks = find_leaks(
        documents(spark, texts), benchmark, rank=48, block_characters=20_000
    )
    actual = {row[:2]: row[2] for row in rows(leaks, "doc_id", "item_id", "overlap")}
    assert all(doc_id == item_id for doc_id, item_id in actual)
    assert all(
        actual.get(pair) == 1 for pair, overlap in expected.items() if overlap == 1
    )
    assert len(expected) > 130 and len(actual.keys() & expected.keys()) >= 0.97 * len(
        expected
    )


def test_loose_paraphrase_is_flagged_only_when_answer_is_present(spark):
    random = Random(4)
    question = [f"term{n}" for n in range(20)]
    paraphrase = " ".join(word if n % 2 else "other" for n, word in enumerate(question))
    texts = [
        f"{paraphrase}? It is “Forty-Two”.",
        f"{paraphrase}? Nobody knows.",
        "forty two",
    ]
    texts += [generate_text(random, 40) for _ in range(200)]
    benchmark = create_small_dataframe(
        spark,
        [(5, " ".join(question), "forty two")],
        "item_id long, text string, solution string",
    )
    leaks = find_leaks(documents(spark, texts), benchmark, answer_column="solution")
    assert rows(leaks.drop("cosine")) == [(0, 5, 1, 20, 0.5, True)]


def test_long_exact_matches_and_complete_short_items_are_flagged_regardless_of_overlap(
    spark,
):
    random = Random(6)
    long_item, split_item, short_item = (
        [f"{prefix}{n}" for n in range(size)]
        for prefix, size in (("a", 59), ("b", 100), ("c", 4))
    )
    contaminated = [long_item[:35], long_item[20:33], split_item[44:57], short_item]
    clean = [long_item[20:32], short_item[:3], short_item[::-1]]
    texts = [
        f"{generate_text(random, 30)} {' '.join(quote)} {generate_text(random, 30)}"
        for quote in [*contaminated, *clean, *[[]] * 40]
    ]
    texts += [" ".join(short_item[:2]), " ".join(short_item[2:])]
    benchmark = create_small_dataframe(
        spark,
        enumerate(map(" ".join, [long_item, split_item, short_item])),
        "item_id long, text string",
    )
    assert rows(find_leaks(documents(spark, texts), benchmark).drop("cosine")) == [
        (0, 0, 30, 65, 35 / 59, False),
        (1, 0, 30, 43, 13 / 59, False),
        (2, 1, 30, 43, 7 / 50, False),
        (3, 2, 30, 34, 1.0, True),
    ]


def test_frequent_item_is_detected_in_every_matching_document(spark):
    random = Random(5)
    items = [generate_text(random, 12 + n % 40) for n in range(200)]
    texts = [
        f"{generate_text(random, 40 + n % 16)} {'' if n % 3 else items[0]} {generate_text(random, 40)}"
        for n in range(900)
    ]
    leaks = find_leaks(
        documents(spark, texts),
        create_small_dataframe(spark, enumerate(items), "item_id long, text string"),
    )
    assert rows(leaks, "doc_id", "item_id") == [(n, 0) for n in range(0, 900, 3)]


def test_edge_cases_produce_one_result_per_document(spark, odd_corpus):
    items = dict(odd_tables()["benchmark"][:3])
    item_ids_by_doc = {
        doc_id: [n for n, item in items.items() if item in text.lower()]
        for doc_id, text in get_edge_case_texts().items()
    }
    expected = [
        (doc_id, bool(item_ids), len(item_ids), min(item_ids, default=None))
        for doc_id, item_ids in item_ids_by_doc.items()
    ]
    result = jobs.benchmark_decontamination(spark, odd_corpus)
    assert sum(map(len, item_ids_by_doc.values())) == 2
    assert rows(result, "doc_id", "contaminated", "n_items", "item_id") == expected
