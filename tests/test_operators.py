"""Test the distributed operators against brute-force implementations on skewed data."""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from itertools import accumulate, combinations, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from sobremesa.delivery.roads import build_road_edges
from sobremesa.operators.cooccurrence import cooccurrences, pair_counts
from sobremesa.operators.gazetteer import Gazetteer
from sobremesa.operators.heavy_hitters import approx_frequent_pairs
from sobremesa.operators.paging import pages
from sobremesa.operators.paths import Network
from sobremesa.operators.ranking import (
    with_count_rank,
    with_row_number,
    with_running_total,
)
from sobremesa.operators.reachability import find_nearest_roots, top_k_by_reach
from sobremesa.sources import open_source, scratch
from sobremesa.sources.schemas import create_small_dataframe
from tests.awkward import ADDRESSES, ZONES
from tests.tables import max_partition_fraction, rows


@pytest.fixture
def skewed(many_slices):
    rng = Random(5)
    return [
        (n, rng.choice([0, rng.randint(1, 40)]), rng.randint(1, 9)) for n in range(900)
    ]


def test_row_numbers_are_consecutive_within_each_group(spark, skewed):
    group_counts, expected = Counter(), []
    for n, group, _ in sorted(skewed, key=lambda row: (-row[2], row[0])):
        group_counts[group] += 1
        expected.append((n, group_counts[group]))
    df = create_small_dataframe(spark, skewed, "n int, g int, v int")
    assert rows(
        with_row_number(df, [F.desc("v"), "n"], ["g"]), "n", "position"
    ) == sorted(expected)


def test_running_totals_accumulate_across_partitions(spark, skewed):
    totals_df = with_running_total(
        create_small_dataframe(spark, skewed, "n int, g int, v int"),
        ["n"],
        "v",
        "total",
    )
    assert rows(totals_df, "position", "total") == list(
        enumerate(accumulate(v for _, _, v in skewed), start=1)
    )


def test_equal_counts_share_a_rank(spark, skewed):
    expected = [
        (n, 1 + sum(other_g == g and other_v > v for _, other_g, other_v in skewed))
        for n, g, v in skewed
    ]
    assert (
        rows(
            with_count_rank(
                create_small_dataframe(spark, skewed, "n int, g int, v int"), "v", ["g"]
            ),
            "n",
            "rank",
        )
        == expected
    )


def test_pagination_across_partitions(spark, many_slices):
    requests_df = create_small_dataframe(
        spark, [(0, 0, 2), (0, 98, 5), (0, 100, 1)], "list bigint, skip int, size int"
    )
    pages_df = pages(
        spark.range(150).selectExpr("id", "id div 100 AS list"),
        requests_df,
        ["list"],
        ["id"],
    )
    assert rows(pages_df, "skip", "position", "id") == [
        (0, 1, 0),
        (0, 2, 1),
        (98, 1, 98),
        (98, 2, 99),
    ]


def test_pair_counts_are_exact_for_large_baskets(spark):
    rng = Random(1)
    baskets = [
        (sorted(rng.sample(range(150), size)), 2)
        for size in (0, 1, 2, 3, 31, 32, 33, 64, 65, 140)
    ]
    baskets += [([1, 2, 3], 1)] * 50
    expected = Counter()
    for basket, weight in baskets:
        expected.update(dict.fromkeys(combinations(basket, 2), weight))
    counts_df = pair_counts(
        create_small_dataframe(spark, baskets, "basket array<bigint>, weight bigint")
    )
    assert rows(counts_df) == sorted((*pair, n) for pair, n in expected.items())


def test_approx_frequent_pairs_stay_within_error_bound(spark):
    rng = Random(2)
    pairs = [(int(rng.paretovariate(0.6)), 0, rng.randint(1, 3)) for _ in range(30_000)]
    exact_counts = Counter()
    for low, _, weight in pairs:
        exact_counts[low] += weight
    pairs_df = create_small_dataframe(
        spark, pairs, "low bigint, high bigint, weight bigint"
    ).repartition(2)
    estimates, total = approx_frequent_pairs(pairs_df, error=0.02)
    approx_counts = Counter(dict(rows(estimates, "low", "weight")))
    assert (
        len(approx_counts) <= 100 < len(exact_counts) and total == exact_counts.total()
    )
    assert all(
        0 <= weight - approx_counts[low] < 0.02 * exact_counts.total()
        for low, weight in exact_counts.items()
    )


@pytest.mark.parametrize("inline_limit", [1000, 0], ids=["pattern", "join"])
def test_gazetteer_finds_every_name(spark, inline_limit):
    names = [*ZONES, "SUR", "\\E[", "Una zona de nombre largo"]
    texts = [
        *ADDRESSES,
        None,
        "x\\e[y",
        "una zona de nombre largo al sur",
        "otra zona de nombre largo",
    ]
    gazetteer = Gazetteer(
        create_small_dataframe(spark, enumerate(names), "id bigint, nombre string"),
        inline_limit,
    )
    matches_df = gazetteer.with_matches(
        create_small_dataframe(spark, enumerate(texts), "id bigint, text string"),
        "text",
    )
    assert [sorted(matched) for _, matched in rows(matches_df, "id", "matched")] == [
        [
            place_id
            for place_id, name in enumerate(names)
            if text is not None and name.lower() in text.lower()
        ]
        for text in texts
    ]


@pytest.mark.parametrize("km_first", [False, True])
def test_best_paths_match_with_and_without_broadcast(spark, awkward, km_first):
    tables = open_source(spark, awkward)
    broadcast_network, distributed_network = (
        Network(tables["zones"], build_road_edges(tables), limit) for limit in (1000, 0)
    )
    expected = rows(broadcast_network.best_paths(km_first=km_first, with_route=True))
    assert (
        expected
        and rows(distributed_network.best_paths(km_first=km_first, with_route=True))
        == expected
    )


def tangle(seed: int, hub: int | None = None) -> list[tuple[int, int]]:
    """Generate a random forest plus a few extra edges. If given, `hub` is an endpoint of about a third of all edges."""
    rng = Random(seed)
    forest = [
        (rng.choice([0, n - 1, n - 1, rng.randrange(n)]), n)
        for n in range(1, 150)
        if n % 13
    ]
    edges = forest + [(rng.randrange(150), rng.randrange(1, 150)) for _ in range(12)]
    return (
        [rng.choice([(hub, dst), (src, hub), *[(src, dst)] * 4]) for src, dst in edges]
        if hub
        else edges
    )


GRAPHS = {
    "tangle": tangle(3),
    "tangle around a hub": tangle(4, hub=77),
    "long chain beside a star": [
        *pairwise(range(300, 0, -1)),
        *((500, n) for n in range(501, 797)),
        (900, 900),
    ],
    "closed cycle with a tail": [
        *pairwise([99, *Random(4).sample(range(10, 40), 30), 99, 5, 4]),
        (1, 2),
    ],
    "cycle entered from a root": [
        (100, 60),
        *pairwise(range(60, 30, -1)),
        (31, 60),
        (45, 200),
        (101, 200),
    ],
    "deep return through a hub": [
        *pairwise([90, *range(30, 0, -1), 90]),
        (70, 30),
        (91, 90),
        (92, 90),
        (93, 90),
    ],
    "many roots tie with the cycle they enter": [
        *((n, 2) for n in range(10, 30)),
        (1, 2),
        (2, 1),
        (9, 1),
    ],
}
# Each user refers the next two, so users have multiple parents and the graph does not reduce to trees.
LADDER_EDGES = [(n, n + step) for n in range(4998) for step in (1, 2)]
JOIN_SEARCH_GRAPHS = ["tangle around a hub", "deep return through a hub"]
SEARCH_CASES = [
    *((shape, 1000) for shape in GRAPHS),
    *((shape, 0) for shape in JOIN_SEARCH_GRAPHS),
]


def _shortest_path_lengths(edges, start) -> dict[int, int]:
    """Return the minimum hop count to each node reachable from `start` through at least one edge."""
    adjacency = defaultdict(list)
    distances = {}
    queue = deque([(start, 0)])
    for src, dst in edges:
        adjacency[src].append(dst)
    while queue:
        node, depth = queue.popleft()
        for dst in adjacency[node]:
            if dst not in distances:
                distances[dst] = depth + 1
                queue.append((dst, depth + 1))
    return distances


@pytest.mark.parametrize(("shape", "broadcast_limit"), SEARCH_CASES)
def test_top_k_by_reach_matches_bfs(spark, shape, broadcast_limit):
    edges = set(GRAPHS[shape])
    top_nodes = sorted(
        (-len(_shortest_path_lengths(edges, node)), node)
        for node in {src for src, _ in edges}
    )[:10]
    ranked_df = top_k_by_reach(
        create_small_dataframe(spark, edges, "src bigint, dst bigint"),
        10,
        broadcast_limit,
    )
    assert rows(ranked_df, "rank", "node", "reach") == [
        (rank, node, -n) for rank, (n, node) in enumerate(top_nodes, start=1)
    ]


@pytest.mark.parametrize(("shape", "broadcast_limit"), SEARCH_CASES)
def test_nearest_roots_match_bfs(spark, shape, broadcast_limit):
    edges = set(GRAPHS[shape])
    candidates_by_node = defaultdict(list)
    for root in {src for src, _ in edges} - {dst for _, dst in edges}:
        for node, depth in ({root: 0} | _shortest_path_lengths(edges, root)).items():
            candidates_by_node[node].append((depth, root))
    roots_df = find_nearest_roots(
        create_small_dataframe(spark, edges, "src bigint, dst bigint"), broadcast_limit
    )
    assert rows(roots_df, "node", "depth", "root") == sorted(
        (node, *min(candidates)) for node, candidates in candidates_by_node.items()
    )


def test_ladder_graph_needs_few_materializations_and_linear_row_count(
    spark, monkeypatch
):
    class RowCountRecorder(dict):
        def __setitem__(self, df, _):
            row_counts.append(df.count())

    row_counts = []
    edges_df = create_small_dataframe(spark, LADDER_EDGES, "src bigint, dst bigint")
    monkeypatch.setattr(scratch, "_folders", RowCountRecorder())
    assert rows(top_k_by_reach(edges_df, 10), "node", "reach") == [
        (n, len(_shortest_path_lengths(LADDER_EDGES, n))) for n in range(10)
    ]
    assert dict(rows(find_nearest_roots(edges_df), "node", "depth")) == {
        0: 0
    } | _shortest_path_lengths(LADDER_EDGES, 0)
    assert len(row_counts) <= 15 and sum(row_counts) <= 30 * 5000


def test_pair_expansion_of_small_tiles_is_spread_across_partitions(spark):
    baskets_df = spark.range(400).selectExpr(
        "id % 3 AS shop", "sequence(id, id + 9) AS basket", "1 AS weight"
    )
    assert max_partition_fraction(cooccurrences(baskets_df)) < 0.25
    assert max_partition_fraction(cooccurrences(baskets_df, ["shop"])) < 0.25
