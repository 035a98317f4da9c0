"""Jobs that run the corpus operators with production settings on the tables in a corpus directory.

The directory contains ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url, html), ``benchmark``
(item_id, text) and ``labels`` (doc_id, quality), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sobremesa.llm.context_mixing import score_with_context_mixer, train_context_mixer
from sobremesa.llm.corpus import filter_by_ids, read_table, select_texts
from sobremesa.llm.decontamination import find_leaks
from sobremesa.llm.exact_dedup import find_exact_duplicates, without_white_space
from sobremesa.llm.jaccard_join import jaccard_self_join
from sobremesa.llm.language_id import (
    extract_document_evidence,
    identify_languages,
    extract_page_evidence,
)
from sobremesa.llm.language_text import train_text_model
from sobremesa.llm.licenses import scan_licenses
from sobremesa.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from sobremesa.llm.quality import classify_quality
from sobremesa.llm.secret_scan import SHAPES, frequent_words, scan_secrets
from sobremesa.llm.token_counts import count_tokens
from sobremesa.llm.tokenizing import Tokenizer
from sobremesa.llm.unigrams import compute_unigram_scores
from sobremesa.sources import Store

__all__ = [
    "benchmark_decontamination",
    "token_counts",
    "license_scan",
    "quality_classifier",
    "language_model_scores",
    "secret_scan",
    "sequence_packing",
    "training_sequences",
    "exact_dedup",
    "ngram_jaccard_join",
    "language_id",
]

PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 2


def benchmark_decontamination(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each document quotes or paraphrases a benchmark item, along with its closest match."""
    docs = read_table(spark, source, "documents")
    leaks = find_leaks(docs, read_table(spark, source, "benchmark"))
    detail_columns = [name for name in leaks.columns if name != "doc_id"]
    closest_match = F.max_by(
        F.struct(*detail_columns), F.struct("overlap", -F.col("item_id"))
    )
    leaks_by_doc = leaks.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), closest_match.alias("closest")
    )
    report = (
        select_texts(docs).join(leaks_by_doc, "doc_id", "left").fillna({"n_items": 0})
    )
    return report.selectExpr(
        "doc_id", "n_items > 0 AS contaminated", "n_items", "closest.*"
    )


def token_counts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    tokenizer: str = "byte_bpe_50k.json",
    limit: int = 512,
) -> DataFrame:
    """Count tokens per document and flag documents over ``limit``. Counts are cached in ``output``."""
    counts = count_tokens(
        read_table(spark, source, "documents"),
        Tokenizer.from_file(tokenizer),
        Store(spark, output),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
        "cache_hit",
    )


def license_scan(spark: SparkSession, source: str) -> DataFrame:
    """Detect the licenses declared in each document and report how restrictive they are."""
    return scan_licenses(read_table(spark, source, "documents"))


def quality_classifier(spark: SparkSession, source: str) -> DataFrame:
    """Classify each document by its perplexity under a model trained on the documents labeled as high quality."""
    docs = read_table(spark, source, "documents")
    return classify_quality(
        docs,
        filter_by_ids(docs, read_table(spark, source, "labels").where("quality = 1")),
    )


def language_model_scores(
    spark: SparkSession, source: str, *, folds: int = 7, held_out_fold: int = 2
) -> DataFrame:
    """Score each document with context mixing and an add-one unigram baseline. Neither trains on the held-out fold."""
    docs = read_table(spark, source, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % folds == held_out_fold
    training_docs = docs.where(~is_held_out)
    baseline_scores = compute_unigram_scores(docs, training_docs)
    mixer_scores = score_with_context_mixer(docs, train_context_mixer(training_docs))
    return baseline_scores.join(mixer_scores, "doc_id").select(
        "doc_id",
        is_held_out.alias("held_out"),
        *baseline_scores.columns[1:],
        "score",
        "n_bytes",
        "bits_per_byte",
    )


def secret_scan(spark: SparkSession, source: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of those matching known formats."""
    docs = read_table(spark, source, "documents")
    pattern_kinds = [kind for kind, _, _ in SHAPES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    return scan_secrets(docs, words=frequent_words(docs)).select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_findings(filter_findings(*pattern_kinds)), 256).alias(
            "base_sha256"
        ),
        format_findings(F.col("findings")).alias("spans"),
        F.array_max("findings.log10_guesses").alias("max_log10_guesses"),
    )


def _tokenize_into_pieces(docs: DataFrame) -> DataFrame:
    tokenizer = Tokenizer.from_file(PACKING_TOKENIZER)
    return tokenize_and_split(
        docs, tokenizer, capacity=SEQUENCE_TOKENS, end_id=END_ID, by_word=True
    )


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return the sequence assignment for each piece of ``docs``, with a checksum in place of its token ids."""
    pieces = _tokenize_into_pieces(docs).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(pieces, capacity=SEQUENCE_TOKENS)


def sequence_packing(spark: SparkSession, source: str) -> DataFrame:
    """Plan how to pack all documents into 4,096-token sequences with little padding."""
    return build_packing_manifest(read_table(spark, source, "documents"))


def training_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Build the sequences planned by ``sequence_packing``, with their padded token ids."""
    packed_pieces = pack_pieces(
        _tokenize_into_pieces(read_table(spark, source, "documents")),
        capacity=SEQUENCE_TOKENS,
    )
    return assemble_sequences(packed_pieces, capacity=SEQUENCE_TOKENS)


def find_whitespace_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents that differ only in whitespace, marking the longest in each group as kept."""
    groups = find_exact_duplicates(
        docs,
        normalize=without_white_space,
        prefer=F.length,
        describe=lambda content: F.sha2(content, 256),
    )
    return groups.withColumnRenamed("description", "text_sha256")


def exact_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Map each document to the one kept from its group of exact duplicates, ignoring whitespace."""
    return find_whitespace_duplicates(read_table(spark, source, "documents"))


def ngram_jaccard_join(
    spark: SparkSession, source: str, *, words: int = 3, similarity: float = 0.9
) -> DataFrame:
    """Link near-duplicate documents by word n-gram similarity and label each with its connected component."""
    return jaccard_self_join(
        read_table(spark, source, "documents"), words=words, similarity=similarity
    )


def language_id(spark: SparkSession, source: str) -> DataFrame:
    """Identify the language of each document and web page. Each row has either a ``doc_id`` or a ``page_id``."""
    docs = read_table(spark, source, "documents")
    evidence = extract_document_evidence(docs).unionByName(
        extract_page_evidence(read_table(spark, source, "pages")), True
    )
    return identify_languages(
        evidence, train_text_model(docs), ids=["doc_id", "page_id"]
    )
