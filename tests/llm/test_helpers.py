from __future__ import annotations

import zlib
from collections import Counter
from itertools import count

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sobremesa.llm import corpus, jobs
from sobremesa.llm.__main__ import main
from sobremesa.llm.batches import iter_chunks, to_normalized_bytes, hash_words
from tests.llm.corpora import get_edge_case_texts, words_of, write_corpus
from tests.tables import rows


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("aAb\x00é \n\x0b ", max_size=60), max_size=8))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes = hash_words(to_normalized_bytes(pa.array(texts, pa.string())))
    pairs = {
        pair
        for row, text in enumerate(texts)
        for pair in zip(words_of(text), hashes[row], strict=True)
    }
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_chunking_preserves_rows_and_order():
    texts = ["", "x" * 50, "", "abc", "d" * 9, "e", ""]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([pa.record_batch({"text": texts})], 10)
    ]
    assert len(chunks) > 2 and sum(chunks, []) == texts


@pytest.fixture(
    params=[(10_000, 10_000), (0, 10_000), (0, 0)],
    ids=["broadcast", "screen", "shuffle"],
)
def each_way_to_pick_ids(request, monkeypatch):
    monkeypatch.setattr(corpus, "BROADCAST_IDS", request.param[0])
    monkeypatch.setattr(corpus, "SCREENED_IDS", request.param[1])


def test_select_texts_deduplicates_edge_case_rows_by_id(
    spark, odd_corpus, each_way_to_pick_ids
):
    assert rows(
        corpus.select_texts(corpus.read_table(spark, odd_corpus, "documents"))
    ) == list(get_edge_case_texts().items())


def test_id_filters_are_exact_with_saturated_bloom_filter(
    spark, monkeypatch, each_way_to_pick_ids
):
    monkeypatch.setattr(corpus, "SCREEN_ROWS", 2)
    docs = spark.range(-500, 500).selectExpr(
        "id AS row", "int(nullif(id, 3)) AS doc_id", "'a' AS words"
    )
    ids = spark.range(-498, 500, 3).selectExpr("nullif(id, 3) AS doc_id")
    expected = {row for row in rows(docs) if row[1] is not None and row[1] % 3 == 0}
    assert rows(corpus.filter_by_ids(docs, ids)) == sorted(expected)
    assert rows(corpus.without(docs, ids)) == [
        row for row in rows(docs) if row not in expected
    ]


def test_bloom_filter_prunes_most_non_matching_rows_before_join(spark):
    docs, ids = (spark.range(0, 100_000, step).toDF("doc_id") for step in (1, 20))
    candidate_count, pruned_count = (
        df.count() for df in corpus._split_by_bloom_filter(docs, ids, 5000)
    )
    assert 5000 <= candidate_count < 5500 and candidate_count + pruned_count == 100_000


def test_leader_assignment_spreads_skewed_group_across_partitions(
    spark, many_slices, nothing_is_small
):
    result = corpus.with_group_leader(
        spark.range(5, 3005).selectExpr("id AS doc_id", "id div 3000 AS k"), ["k"]
    )
    actual = rows(
        result.withColumn("task", F.spark_partition_id()),
        "leader",
        "group_size",
        "task",
    )
    assert Counter(row[:2] for row in actual) == {(5, 2995): 2995, (3000, 5): 5}
    assert max(Counter(row[2] for row in actual).values()) < 1600


def test_sampling_caps_size_and_keeps_all_rows_of_small_groups(spark):
    docs = spark.range(5003).selectExpr("id AS doc_id", "id div 5000 AS lang")
    assert corpus.sample_ids(docs, 40).count() == 40
    assert Counter(
        doc_id // 5000 for (doc_id,) in rows(corpus.sample_ids(docs, 40, per="lang"))
    ) == {0: 40, 1: 3}


@pytest.mark.parametrize("job", jobs.__all__)
def test_empty_corpus_returns_empty_result(spark, empty_corpus, job):
    result = getattr(jobs, job)(spark, empty_corpus)
    assert result.collect() == [] and {"doc_id", "doc_ids"} & set(result.columns)


@pytest.mark.parametrize(
    ("job", "column", "expected"),
    [
        (jobs.quality_classifier, "kept", True),
        (jobs.language_model_scores, "train_tokens", 0),
        (jobs.benchmark_decontamination, "contaminated", False),
    ],
)
def test_job_returns_result_without_training_data(
    spark, tmp_path, job, column, expected
):
    held_out_id = next(
        doc_id for doc_id in count() if zlib.crc32(str(doc_id).encode()) % 7 == 2
    )
    folder = write_corpus(
        tmp_path,
        documents=[(held_out_id, "all alone", None, None)],
        benchmark=[(1, "?")],
    )
    assert rows(job(spark, folder), "doc_id", column) == [(held_out_id, expected)]


@pytest.mark.parametrize("job", [jobs.exact_dedup, jobs.license_scan])
def test_dedup_and_license_scan_do_not_use_python_workers(
    spark, odd_corpus, monkeypatch, job
):
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "no-such-python")
    assert job(spark, odd_corpus).toArrow().num_rows == len(get_edge_case_texts())


def test_job_runs_from_command_line(spark, odd_corpus, output):
    main(
        [
            "token_counts",
            "--source",
            odd_corpus,
            "--output",
            output,
            "--result",
            f"{output}/counts",
            "--limit",
            "0",
        ]
    )
    assert spark.read.parquet(f"{output}/counts").where("over_limit").count() == sum(
        map(bool, get_edge_case_texts().values())
    )
