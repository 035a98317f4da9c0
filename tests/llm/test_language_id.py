from __future__ import annotations

from random import Random

import pytest

from sobremesa.llm import jobs
from sobremesa.llm.corpus import read_table
from sobremesa.llm.language_id import (
    extract_document_evidence,
    identify_languages,
    extract_page_evidence,
)
from sobremesa.llm.language_text import train_text_model
from sobremesa.sources.schemas import create_small_dataframe
from tests.llm.corpora import SYLLABLES, get_edge_case_texts, generate_text
from tests.tables import rows

EVIDENCE_SCHEMA = "doc_id long, text string, address string, declared string"
# A word that is equally frequent in all the synthetic languages.
SHARED_WORD = "okay"


@pytest.fixture(scope="module")
def model(spark):
    random = Random(1)
    examples = [
        (n, f"{SHARED_WORD} {generate_text(random, 60, lang)}", lang)
        for n, lang in enumerate([*SYLLABLES] * 20)
    ]
    return train_text_model(
        create_small_dataframe(spark, examples, "doc_id long, text string, lang string")
    )


def test_identifies_language_of_held_out_documents(spark, sample):
    docs = read_table(spark, sample, "documents")
    model = train_text_model(docs.where("doc_id % 2 = 0"), examples_per_language=30)
    predictions = identify_languages(
        extract_document_evidence(docs.where("doc_id % 2 = 1")), model
    ).join(docs, "doc_id")
    accuracy, keep_rate = predictions.selectExpr(
        "avg(int(language = lang))", "avg(int(kept))"
    ).first()
    assert accuracy > 0.99 and keep_rate > 0.99


def test_metadata_determines_language_only_for_ambiguous_text(spark, model):
    random = Random(2)
    cases = {
        (SHARED_WORD, None, "es-MX"): "es",
        (SHARED_WORD, "http://new.example.de/", None): "de",
        (SHARED_WORD, "https://user@ES.big.example:8080/x.de", None): "es",
        (SHARED_WORD, "http://www.big.example/", None): "en",
        (SHARED_WORD, "http://new.klein.example/", None): "de",
        (generate_text(random, 60, "es"), "http://www.klein.example/", "de"): "es",
        (
            "это совсем другой язык и другие буквы",
            "http://www.big.example/",
            "en",
        ): "und",
        ("12 345", "http://www.big.example/", "en"): "und",
    }
    host_profiles = {
        "es.big.example": ("es", 30),
        "www.big.example": ("en", 200),
        "www.klein.example": ("de", 30),
    }
    host_pages = [
        (generate_text(random, 30, lang), host, lang)
        for host, (lang, num_pages) in host_profiles.items()
        for _ in range(num_pages)
    ]
    evidence = create_small_dataframe(
        spark,
        ((n, *row) for n, row in enumerate([*cases, *host_pages])),
        EVIDENCE_SCHEMA,
    )
    actual = rows(
        identify_languages(evidence, model, wanted=["de", "es"]),
        "doc_id",
        "language",
        "kept",
    )
    assert actual[: len(cases)] == [
        (n, lang, lang in ("de", "es")) for n, lang in enumerate(cases.values())
    ]


def test_extracts_visible_text_and_declared_language_from_pages(spark):
    pages = [
        (
            1,
            "u",
            "<HTML class=x xml:lang='de-AT'><script>var a='</p>'</script><nav>menu</nav><p>eins&amp;zwei<!-- x",
        ),
        (
            2,
            None,
            '<meta content="es" http-equiv="Content-Language"><p lang="fr">uno</p>',
        ),
        (3, None, None),
    ]
    actual = rows(
        extract_page_evidence(
            create_small_dataframe(
                spark, pages, "page_id long, url string, html string"
            )
        )
    )
    expected = [(["eins", "zwei"], "de-AT"), (["uno"], "es"), ([], None)]
    assert [(text.split(), declared) for _, text, _, declared in actual] == expected


def test_edge_cases_produce_one_result_per_document_or_page(spark, odd_corpus):
    actual = {row[:2]: row[2:] for row in rows(jobs.language_id(spark, odd_corpus))}
    assert list(actual) == [
        (None, 1),
        (None, 2),
        (None, 3),
        *((doc_id, None) for doc_id in get_edge_case_texts()),
    ]
    non_alpha_keys = [
        (doc_id, None)
        for doc_id, text in get_edge_case_texts().items()
        if not any(map(str.isalpha, text))
    ]
    assert {actual[key] for key in [*non_alpha_keys, (None, 2), (None, 3)]} == {
        ("und", 0.0, "und", False)
    }
    assert actual[None, 1] == ("de", 1.0, "de", True)


def test_model_without_labels_rejects_only_text_without_letters(spark):
    docs = create_small_dataframe(
        spark, [(1, "words", None, None), (2, "", None, None)], EVIDENCE_SCHEMA
    )
    model = train_text_model(docs.withColumnRenamed("declared", "lang"))
    assert rows(identify_languages(docs, model), "doc_id", "language", "kept") == [
        (1, "und", True),
        (2, "und", False),
    ]
