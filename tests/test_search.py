from __future__ import annotations

from collections import Counter
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from sobremesa import plans, search
from sobremesa.search import relevance
from sobremesa.search.gate import CatalogWatermark
from sobremesa.search.index import SearchIndex
from sobremesa.search.sql import MENU_SEARCH, SEARCH_REINDEX
from sobremesa.sources import Store, open_source
from tests.outages import Outage, inject_failure
from tests.tables import (
    NOON,
    assert_tables_equal,
    at,
    max_partition_fraction,
    run_query,
    rows,
)
from tests.writes import recorded_writes, count_scans


def test_reindex_runs_once_per_change_and_retries_after_failure(
    spark, source, empty, output
):
    def reindex_if_changed(source_dir):
        return rows(search.search_reindex_if_changed(spark, source_dir, output))[0]

    updated_at = at(microseconds=1)
    old_dir = source(menus=[{}])
    new_dir = source(menus=[{"fecha_actualizacion": updated_at}])
    assert reindex_if_changed(empty) == (None, None, False)
    assert reindex_if_changed(old_dir) == (None, NOON, True)
    assert reindex_if_changed(old_dir) == (NOON, NOON, False)
    with inject_failure(SearchIndex, "rebuild"), pytest.raises(Outage):
        reindex_if_changed(new_dir)
    assert reindex_if_changed(new_dir) == (NOON, updated_at, True)
    assert reindex_if_changed(old_dir) == (updated_at, NOON, False)


def test_index_update_is_incremental_and_recovers_from_failure(spark, source, output):
    search.search_index_update(spark, source(menus=[{}, {}, {}]), output)
    updated_dish = {"precio": 5.0, "fecha_actualizacion": at(days=1)}
    source_dir = source(menus=[{}, updated_dish, {}, updated_dish])
    with inject_failure(CatalogWatermark, "advance"), pytest.raises(Outage):
        search.search_index_update(spark, source_dir, output)
    index_df = search.search_index_update(spark, source_dir, output)
    assert rows(index_df, "id", "run_no") == [("1", 1), ("2", 2), ("3", 1), ("4", 2)]
    assert_tables_equal(index_df.drop("run_no"), run_query(source_dir, SEARCH_REINDEX))
    assert Store(spark, output).count("search_documents") == 5

    assert rows(
        search.search_reindex(spark, source(menus=[{}, {}]), output), "id", "precio"
    ) == [("1", 10), ("2", 10)]


def test_existing_index_is_preserved_when_catalog_is_missing(
    spark, source, output, tmp_path
):
    search.search_reindex(spark, source(menus=[{}]), output)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        search.search_reindex(spark, str(tmp_path / "nowhere"), output)
    assert SearchIndex(Store(spark, output)).documents().count() == 1


def test_pruning_preserves_ranking(spark, source):
    rng = Random(7)
    words = [f"w{n}" for n in range(40)]

    def generate_text(max_words):
        return " ".join(
            rng.choices(
                words, [1 / (n + 1) for n in range(40)], k=rng.randint(1, max_words)
            )
        )

    duplicates = [{"nombre": "w0 w1", "descripcion": None, "categoria": "w0"}] * 500
    menus = duplicates + [
        {
            "nombre": generate_text(4),
            "descripcion": generate_text(15),
            "categoria": generate_text(1),
        }
        for _ in range(1000)
    ]
    queries = [
        *(generate_text(5) for _ in range(250)),
        " ".join(words * 3),
        "producto sin",
        "descripción w0",
    ]
    source_dir = source(
        menus=rng.sample(menus, len(menus)), search_requests=[{"q": q} for q in queries]
    )
    assert_tables_equal(
        search.menu_search(spark, source_dir), run_query(source_dir, MENU_SEARCH)
    )


def test_scored_row_count_grows_at_most_linearly(spark, sample, monkeypatch):
    def count_and_score(pairs_df, *args):
        scored_counts[extract] += pairs_df.count()
        return original_scorer(pairs_df, *args)

    scored_counts = Counter()
    original_scorer = relevance._scored
    monkeypatch.setattr(relevance, "_scored", count_and_score)
    for extract in ("sf0.01", "sf0.1"):
        search.menu_search(spark, str(Path(sample).with_name(extract)))
    assert scored_counts["sf0.1"] <= 10 * scored_counts["sf0.01"]


def test_long_documents_matching_all_terms_are_pruned_before_scoring(
    spark, source, monkeypatch
):
    def count_and_score(pairs_df, *args):
        scored_counts.append(pairs_df.count())
        return original_scorer(pairs_df, *args)

    scored_counts = []
    original_scorer = relevance._scored
    monkeypatch.setattr(relevance, "_scored", count_and_score)
    names = ["sopa ajo " * 9, *(f"sopa ajo{' y' * (n // 5)}" for n in range(200))]
    source_dir = source(
        menus=[{"nombre": name} for name in names], search_requests=[{"q": "sopa ajo"}]
    )
    assert_tables_equal(
        search.menu_search(spark, source_dir), run_query(source_dir, MENU_SEARCH)
    )
    assert scored_counts[-1] <= 2


def test_updated_index_is_read_and_scored_in_parallel(
    spark, source, output, monkeypatch
):
    def score_and_record_skew(*args):
        partition_fractions.append(
            max_partition_fraction(scores_df := original_scorer(*args))
        )
        return scores_df

    menus = [{"nombre": f"a{n % 20} b{n // 20}"} for n in range(400)]
    tables = open_source(
        spark,
        source(menus=menus, search_requests=[{"q": dish["nombre"]} for dish in menus]),
    )
    index = SearchIndex(Store(spark, output))
    index.rebuild(tables["menus"])
    index.upsert(tables["menus"].where("id = 1"))
    partition_fractions = [max_partition_fraction(index.documents())]
    original_scorer = relevance._scored
    monkeypatch.setattr(relevance, "_scored", score_and_record_skew)
    hits_df = relevance.search_hits(
        index, relevance.parse_searches(tables["search_requests"])
    )
    assert rows(hits_df.where("rank = 1"), "menu_id", "q") == [
        (n, dish["nombre"]) for n, dish in enumerate(menus, 1)
    ]
    assert len(partition_fractions) == 3 and max(partition_fractions) < 0.25


def test_search_scans_queries_once_and_does_not_materialize_postings(
    spark, source, output
):
    words = " ".join(f"w{n}" for n in range(20))
    menus = [{"nombre": f"n{n}", "descripcion": words} for n in range(100)]
    tables = open_source(spark, source(menus=menus, search_requests=[{"q": "w1 w2"}]))
    index = SearchIndex(Store(spark, output))
    searches_df = relevance.parse_searches(tables["search_requests"])
    assert index.rebuild(tables["menus"]) == 100
    with recorded_writes() as writes:
        hits_df = relevance.search_hits(index, searches_df)
    assert rows(hits_df, "rank", "menu_id") == [(n, n) for n in range(1, 11)]
    # The largest intermediate table has one row per distinct term.
    assert max(spark.read.parquet(write.folder).count() for write in writes) == 120
    assert count_scans(writes, Path(searches_df.inputFiles()[0]).parent.name) == 1


def test_upsert_evaluates_input_once(spark, source, output):
    def record_evaluation(dish_id):
        evaluation_count.add(1)
        return dish_id

    evaluation_count = spark.sparkContext.accumulator(0)
    menus_df = open_source(spark, source(menus=[{}] * 5))["menus"]
    instrumented_df = menus_df.withColumn(
        "id", F.udf(record_evaluation, "long")("id")
    ).repartition("id")
    assert (
        SearchIndex(Store(spark, output)).upsert(instrumented_df)
        == evaluation_count.value
        == 5
    )


def test_scores_account_for_null_text_and_null_or_duplicate_ids(spark, source, output):
    def get_hits():
        hits_df = relevance.search_hits(
            index, relevance.parse_searches(tables["search_requests"])
        )
        return rows(hits_df.selectExpr("rank", "menu_id", "round(score, 4)"))

    names = [
        (1, "ajo"),
        (1, "ajo"),
        (2, "ajo ajo sopa"),
        (None, "ajo"),
        (3, None),
        (4, "¡!"),
    ]
    menus = [{"id": dish_id, "nombre": name} for dish_id, name in names]
    tables = open_source(
        spark,
        source(menus=menus, search_requests=[{"q": q} for q in ("ajo", "", None)]),
    )
    index = SearchIndex(Store(spark, output))
    assert index.rebuild(tables["menus"].where("id < 0")) == 0
    assert index.rebuild(tables["menus"]) == 6
    # Four names have six tokens in total. Both rows for dish 1 contribute to its score, and both are returned.
    assert get_hits() == [(1, 1, 0.244), (1, 1, 0.244), (2, 2, 0.1131)]
    assert index.upsert(tables["menus"].where("id < 0")) == 0
    assert index.upsert(tables["menus"].where("id = 3")) == 1
    # After an upsert, documents are deduplicated by id, leaving three names with five tokens in total.
    assert get_hits() == [(1, 1, 0.1597), (2, 2, 0.1499)]


@pytest.mark.parametrize(
    "refresh",
    [
        plans.daily_refresh,
        search.search_reindex,
        search.search_term_index,
        search.search_index_update,
    ],
)
def test_search_reflects_changes_after_each_refresh_job(spark, source, output, refresh):
    def get_hits():
        return rows(search.menu_search(spark, updated_dir, output), "q", "menu_id")

    refresh(
        spark,
        source(menus=[{"nombre": "pizza"}, {"descripcion": "agua " * 5000 + "ajo"}]),
        output,
    )
    dishes = [
        {"id": n, "nombre": name, "fecha_actualizacion": at(days=1)}
        for n, name in ((2, "flan"), (3, "sushi"))
    ]
    updated_dir = source(
        menus=dishes,
        search_requests=[{"q": q} for q in ("pizza", "¡AJO!", "flan", "sushi")],
    )
    if refresh is search.search_reindex:
        assert get_hits() == [("pizza", 1), ("¡AJO!", 2)]
    refresh(spark, updated_dir, output)
    # Only a full rebuild detects deleted dishes.
    stale_hits = [("pizza", 1)] if refresh is search.search_index_update else []
    assert get_hits() == [("flan", 2), *stale_hits, ("sushi", 3)]
