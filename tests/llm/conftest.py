from __future__ import annotations

import pytest

from sobremesa.llm import decontamination
from tests.llm.corpora import odd_tables, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    """Write an edge-case corpus and return its path.

    Covers nulls in every column, empty and very long texts, duplicate rows and IDs, and column name collisions.
    """
    return write_corpus(tmp_path_factory.mktemp("odd_corpus"), **odd_tables())


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture
def fitted_texts(monkeypatch) -> list[int]:
    """Record the number of texts in each collection used to fit a latent space."""
    text_counts = []
    original_term_vectors = decontamination.term_vectors

    def spy_term_vectors(collections, *args, **kwargs):
        text_counts.extend(texts.count() for texts in collections)
        return original_term_vectors(collections, *args, **kwargs)

    monkeypatch.setattr(decontamination, "term_vectors", spy_term_vectors)
    return text_counts
