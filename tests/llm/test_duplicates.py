from __future__ import annotations

from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sobremesa.llm import jaccard_join, jobs, sql
from sobremesa.llm.batches import Ragged
from sobremesa.llm.components import connected_components
from sobremesa.llm.exact_dedup import find_exact_duplicates
from sobremesa.llm.pair_filters import find_similar_pairs
from sobremesa.sources.schemas import create_small_dataframe
from tests.llm.corpora import (
    documents,
    replace_random_words,
    generate_text,
    run_query,
    words_of,
)
from tests.tables import assert_tables_equal, rows


@pytest.mark.parametrize("tables", ["sample", "odd_corpus"])
@pytest.mark.parametrize("job", ["exact_dedup", "ngram_jaccard_join"])
def test_job_matches_reference_sql(request, spark, job, tables):
    folder = request.getfixturevalue(tables)
    assert_tables_equal(
        getattr(jobs, job)(spark, folder), run_query(folder, getattr(sql, job.upper()))
    )


def test_hash_collisions_do_not_merge_different_texts(spark):
    docs = documents(spark, ["b", "a", None, "b", "", "a ", "b"])
    result = find_exact_duplicates(
        docs, content_hash=lambda _: F.lit(b"always the same")
    )
    assert [row[1:3] for row in rows(result)] == [
        (0, 3),
        (1, 1),
        (2, 2),
        (0, 3),
        (2, 2),
        (5, 1),
        (0, 3),
    ]


def find_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def compare_all_pairs(
    texts: list[str], shingle_size: int, threshold: Fraction
) -> list[tuple]:
    tokenized = map(words_of, texts)
    shingle_sets = [
        (
            {
                tuple(w[i : i + shingle_size])
                for i in range(max(len(w) - shingle_size + 1, 1))
            }
            if w
            else set()
        )
        for w in tokenized
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and len(a & b) >= threshold * len(a | b)
    ]
    component_ids = find_connected_components(range(len(shingle_sets)), edges)
    return [
        (n, len(shingles), component_ids[n], sum(n in edge for edge in edges))
        for n, shingles in enumerate(shingle_sets)
    ]


@pytest.mark.parametrize(
    ("words", "similarity", "block_size"), [(5, "0.8", 4), (1, "0.5", 256)]
)
def test_jaccard_join_matches_brute_force(spark, words, similarity, block_size):
    random = Random(words)
    shared = generate_text(random, 60)
    texts = [generate_text(random, random.randint(1, 120)) for _ in range(25)] + [
        shared,
        "",
    ]
    texts += [f"{shared} {generate_text(random, length)}" for length in range(1, 40)]
    texts += [
        f"{shared} " + " ".join(f"own{n}x{word}" for word in range(n // 3 * 5))
        for n in range(24)
    ]
    for _ in range(120):
        texts.append(
            replace_random_words(
                random, random.choice(texts), random.choice([0, 0.01, 0.03, 0.1])
            )
        )
    random.shuffle(texts)
    result = jaccard_join.jaccard_self_join(
        documents(spark, texts),
        words=words,
        similarity=float(similarity),
        block_size=block_size,
    )
    assert rows(result) == compare_all_pairs(texts, words, Fraction(similarity))


@pytest.mark.parametrize(
    "ending", ["own{0}", "a{1} b{2} x b{2}"], ids=["twins", "no twins"]
)
def test_counts_links_in_large_cluster_without_materializing_all_pairs(
    spark, monkeypatch, ending
):
    def spy_connected_components(edges):
        edge_counts.append(edges.count())
        return connected_components(edges)

    edge_counts = []
    base = generate_text(Random(3), 100)
    monkeypatch.setattr(jaccard_join, "connected_components", spy_connected_components)
    texts = (f"{base} {ending.format(n, *divmod(n, 40))}" for n in range(1500))
    result = jaccard_join.jaccard_self_join(documents(spark, texts), words=2)
    assert set(rows(result, "component_id", "n_links")) == {(0, 1499)}
    assert (
        edge_counts[0] == 0
        if ending.startswith("own")
        else 1499 <= edge_counts[0] < 10 * 1500
    )


def test_components_are_exact_when_intra_cluster_pairs_are_skipped(spark, monkeypatch):
    def spy_assign_clusters(home_blocks, edges):
        clustered = assign_clusters(home_blocks, edges)
        cluster_ids.update(rows(clustered, "clan"))
        return clustered

    random = Random(9)
    cluster_ids = set()
    assign_clusters = jaccard_join._with_clans
    monkeypatch.setattr(jaccard_join, "_with_clans", spy_assign_clusters)
    texts = [None, ""]
    # Overlapping but dissimilar groups, whose members range from near-duplicates to documents with no matches.
    for start in (0, 6, 12, 100):
        base, pool = {f"w{n}" for n in range(start, start + 30)}, [
            f"w{n}" for n in range(start, start + 40)
        ]
        texts += [
            " ".join(sorted(base ^ set(random.sample(pool, random.randint(1, 8)))))
            for _ in range(150)
        ]
    random.shuffle(texts)
    result = jaccard_join.jaccard_self_join(
        documents(spark, texts), words=1, block_size=4, count_links=False
    )
    assert rows(result) == [
        row[:3]
        for row in compare_all_pairs([text or "" for text in texts], 1, Fraction(4, 5))
    ]
    assert (None,) in cluster_ids and len(cluster_ids) > 2


def test_large_cluster_needs_about_one_comparison_per_block(spark, monkeypatch):
    def spy_find_edges(block_pairs, threshold):
        comparison_counts.append(block_pairs.count())
        return find_edges(block_pairs, threshold)

    comparison_counts = []
    find_edges = jaccard_join._links
    base = generate_text(Random(3), 100)
    monkeypatch.setattr(jaccard_join, "_links", spy_find_edges)
    texts = (f"{base} a{n // 40} b{n % 40} x b{n % 40}" for n in range(1600))
    result = jaccard_join.jaccard_self_join(
        documents(spark, texts), words=2, block_size=16, count_links=False
    )
    assert rows(result, "component_id") == [(0,)] * 1600
    assert sum(comparison_counts) < 2 * 1600 / 16


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(4, 5), Fraction(1)])
def test_filters_keep_all_pairs_at_or_above_threshold(threshold):
    random = Random(8)
    for _ in range(60):
        base = set(random.sample(range(40), random.randint(1, 30)))
        shingle_sets = [
            base ^ set(random.sample(range(40), random.randint(0, 6))) or {0}
            for _ in range(14)
        ]
        sizes, split = np.array(
            [len(shingles) for shingles in shingle_sets]
        ), random.choice([0, 5])
        prefix_lengths = np.array(
            [int(len(shingles) * (1 - threshold)) + 1 for shingles in shingle_sets]
        )
        actual = find_similar_pairs(
            Ragged.from_arrow(pa.array(map(sorted, shingle_sets))),
            sizes,
            prefix_lengths,
            split,
            threshold,
        )
        assert sorted(zip(*actual, strict=True)) == [
            (i, j)
            for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
            if (not split or i < split <= j) and len(a & b) >= threshold * len(a | b)
        ]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    random = Random(4)
    edges = [
        *pairwise(random.sample(range(200), 200)),
        *((999, n) for n in range(300, 500)),
    ]
    edges += [tuple(random.sample(range(500, 600), 2)) for _ in range(60)]
    result = connected_components(
        create_small_dataframe(
            spark, ((max(edge), min(edge)) for edge in edges), "high long, low long"
        )
    )
    component_ids = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert rows(result) == sorted(
        (node, root) for node, root in component_ids.items() if node != root
    )
