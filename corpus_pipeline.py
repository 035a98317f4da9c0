"""Build a packing manifest from raw documents: language filtering, exact and near deduplication, decontamination.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. All but the last filter
``docs`` and preserve its columns. Every stage drops rows with a null id and deduplicates by id. Empty input
produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sobremesa.llm.corpus import deduplicate_by_doc_id, read_table, without
from sobremesa.llm.decontamination import find_leaks
from sobremesa.llm.jaccard_join import jaccard_self_join
from sobremesa.llm.jobs import find_whitespace_duplicates, build_packing_manifest
from sobremesa.llm.language_id import extract_document_evidence, identify_languages
from sobremesa.llm.language_text import train_text_model
from sobremesa.session import configure
from sobremesa.sources.scratch import materialize_result, drop_materialized


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents in one of the corpus's labelled languages. Null texts and texts without letters are dropped."""
    configure(spark)
    predictions = identify_languages(
        extract_document_evidence(docs), train_text_model(docs)
    )
    return without(deduplicate_by_doc_id(docs), predictions.where("NOT kept"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by lowest id.

    Null text is treated as empty.
    """
    configure(spark)
    return without(
        deduplicate_by_doc_id(docs), find_whitespace_duplicates(docs).where("NOT kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the lowest id in each connected component.

    Documents are linked at a Jaccard similarity threshold of 0.8 on five-word shingles. Blank texts are kept.
    """
    configure(spark)
    components = jaccard_self_join(docs, words=5, similarity=0.8, count_links=False)
    return without(
        deduplicate_by_doc_id(docs), components.where("component_id != doc_id")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote or paraphrase a benchmark item in ``sf_dir``. Null and empty texts are kept."""
    return without(
        deduplicate_by_doc_id(docs),
        find_leaks(docs, read_table(spark, sf_dir, "benchmark")),
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence. Null or empty text counts as one EOS token."""
    configure(spark)
    return build_packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage.

    After each stage, its intermediate tables and the previous result are deleted, so at most two results are
    stored at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous = docs
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
        drop_materialized(previous)
    return docs
