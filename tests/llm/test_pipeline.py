from __future__ import annotations

from pathlib import Path
from random import Random
from string import ascii_lowercase

import pytest

import corpus_pipeline
from sobremesa.llm.corpus import read_table
from sobremesa.sources.scratch import materialize
from tests.llm.corpora import get_edge_case_texts, generate_text, write_corpus
from tests.tables import rows


def test_each_stage_drops_only_its_target_documents(spark, tmp_path):
    rng = Random(1)
    clean_texts = [generate_text(rng, 150) for _ in range(20)]
    benchmark_text = generate_text(rng, 30)
    dropped_by_stage = {
        "language_id": "1 2 3",
        "exact_dedup": clean_texts[0].replace(" ", "", 9),
        "ngram_jaccard_join": f"{clean_texts[1]} {generate_text(rng, 25)}",
        "benchmark_decontamination": f"{generate_text(rng, 90)} {benchmark_text} {generate_text(rng, 90)}",
    }
    texts = [*clean_texts, *dropped_by_stage.values()]
    docs = [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    folder = write_corpus(tmp_path, documents=docs, benchmark=[(1, benchmark_text)])
    filtered_df = original_df = read_table(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, filtered_df, folder))
        texts.remove(dropped_by_stage[name])
        assert (
            filtered_df.schema == original_df.schema
            and [text for _, text in rows(filtered_df, "doc_id", "text")] == texts
        )


def test_language_stage_trains_on_all_labeled_documents(spark, tmp_path, monkeypatch):
    models = []
    original_identify = corpus_pipeline.identify_languages

    def identify_spy(features, model):
        models.append(model)
        return original_identify(features, model)

    monkeypatch.setattr(corpus_pipeline, "identify_languages", identify_spy)
    # Each letter is a single-trigram word in 100 documents. The letters are equally likely only if all are counted.
    docs = [
        (doc_id, letter, "en", "web")
        for doc_id, letter in enumerate(ascii_lowercase * 100)
    ]
    folder = write_corpus(tmp_path, documents=docs)
    assert (
        corpus_pipeline.keep_known_languages(
            spark, read_table(spark, folder, "documents"), folder
        ).count()
        == 2600
    )
    english_log_probs = models[0].log_probabilities[0]
    assert (english_log_probs == english_log_probs.max()).sum() == 26


def test_decontamination_stage_trains_on_all_input_documents(
    spark, tmp_path, fitted_texts
):
    rng = Random(2)
    docs = [(doc_id, generate_text(rng, 30), "en", "web") for doc_id in range(1200)]
    folder = write_corpus(tmp_path, documents=docs, benchmark=[(1, docs[0][1])])
    filtered_df = corpus_pipeline.drop_benchmark_leaks(
        spark, read_table(spark, folder, "documents"), folder
    )
    assert rows(filtered_df, "doc_id") == [(doc_id,) for doc_id in range(1, 1200)]
    assert fitted_texts == [1, 1200]


@pytest.mark.parametrize(
    ("name", "blank_texts_kept"),
    [
        ("language_id", 0),
        ("exact_dedup", 1),
        ("ngram_jaccard_join", 4),
        ("benchmark_decontamination", 4),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(
    spark, odd_corpus, name, blank_texts_kept
):
    docs_df = read_table(spark, odd_corpus, "documents")
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, odd_corpus)
    texts = [
        (doc_id, text or "") for doc_id, text in rows(filtered_df, "doc_id", "text")
    ]
    assert filtered_df.dtypes == docs_df.dtypes and len(set(texts)) == len(texts) >= 40
    assert set(texts) <= get_edge_case_texts().items()
    assert sum(not text.strip() for _, text in texts) == blank_texts_kept


def test_pipeline_packs_deduplicated_texts_from_edge_case_corpus(spark, odd_corpus):
    first_chunks_df = corpus_pipeline.run(spark, odd_corpus).where("start = 0")
    packed_texts = [
        get_edge_case_texts()[doc_id] for (doc_id,) in rows(first_chunks_df, "doc_id")
    ]
    assert (
        len({"".join(text.lower().split()) for text in packed_texts})
        == len(packed_texts)
        >= 36
    )
    assert all(text.strip() and "MIT" not in text for text in packed_texts)


def test_empty_corpus_returns_no_rows_and_keeps_only_final_checkpoint(
    spark, empty_corpus
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
