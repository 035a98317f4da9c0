"""Detect licences by sentence matching (German, Manabe and Inoue, 2010), using only DataFrame functions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sobremesa.llm.corpus import select_texts
from sobremesa.llm.license_rules import (
    LICENSE_KEYWORDS,
    LICENSE_CATEGORIES,
    RULES,
    SENTENCE_PATTERNS,
)

UNKNOWN = "unknown"

# Distinguishes an unrecognised legal sentence from ordinary prose that happens to contain a keyword.
_LEGAL_TERM_PATTERN = r"\b(?:licens|copyright|warrant|liabil)"
# Notices wrap across lines, so split only on terminal punctuation or a blank line, and not on the period in "v. 2.0".
_SENTENCE_END_PATTERN = r"[.!?](?<!\bv\.)\s|\n[ \t\r]*\n"


def _normalize_sentence(sentence: Column) -> Column:
    """Strip comment markers, punctuation and line breaks, and normalise "licence" to "license"."""
    without_periods = F.regexp_replace(sentence, r"(?<!\d)\.|\.(?!\d)", " ")
    return F.replace(
        F.trim(F.regexp_replace(without_periods, r"[^\p{L}\d.]+", " ")),
        F.lit("licenc"),
        F.lit("licens"),
    )


def _match_sentence_ids(sentence: Column, patterns: Mapping[str, str]) -> Column:
    """Return the matching sentence ids, ordered by position. Several can match if punctuation is missing."""
    matches = F.array(
        *(
            F.struct(
                F.regexp_instr(sentence, F.lit(rf"\b(?:{pattern})\b")).alias("at"),
                F.lit(name).alias("name"),
            )
            for name, pattern in patterns.items()
        )
    )
    matched_ids = F.sort_array(F.filter(matches, lambda match: match["at"] > 0))["name"]
    fallback = F.array_compact(
        F.array(F.when(sentence.rlike(_LEGAL_TERM_PATTERN), UNKNOWN))
    )
    return F.coalesce(
        F.get(F.filter(F.array(matched_ids), lambda ids: F.size(ids) > 0), 0), fallback
    )


def scan_licenses(
    docs_df: DataFrame,
    *,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[tuple[str, str, str]] = RULES,
    cues: Sequence[str] = LICENSE_KEYWORDS,
) -> DataFrame:
    """Detect the licences declared anywhere in each document, without shuffling the text.

    Sentences containing a keyword from ``cues`` are normalised and mapped to sentence ids, or to "unknown" if they
    use legal terms but match no pattern. The rules are then matched against the id sequence, so a licence's
    clauses must appear in order, with no unrelated clause between them.

    Returns ``doc_id``, the sorted distinct ``licenses``, their most restrictive category as ``kind``,
    ``sentence_ids``, and ``n_unknown`` for review. Null or empty text yields empty arrays and the category "none".
    Rows with a null id are dropped, and the rest are deduplicated by id.
    """

    def contains_keyword(text: Column) -> Column:
        return reduce(or_, (text.contains(keyword) for keyword in cues))

    def resolve_license(match: Column) -> Column:
        rule_results = [
            (
                pattern,
                F.struct(
                    F.lit(name).alias("name"),
                    F.lit(LICENSE_CATEGORIES.index(category)).alias("kind"),
                ),
            )
            for name, category, pattern in rules
        ]
        return F.coalesce(
            *(
                F.when(match.rlike(f"^(?:{pattern})$"), result)
                for pattern, result in rule_results
            )
        )

    text = F.col("text")
    combined_pattern = "|".join(pattern for _, _, pattern in rules)
    candidates = F.filter(
        F.split(
            F.when(contains_keyword(text), text).otherwise(""), _SENTENCE_END_PATTERN
        ),
        contains_keyword,
    )
    matched_ids = F.transform(
        F.transform(candidates, _normalize_sentence),
        lambda sentence: _match_sentence_ids(sentence, sentences),
    )
    id_sequence = F.concat(F.array_join("sentence_ids", " "), F.lit(" "))
    return (
        select_texts(docs_df)
        .withColumn("text", F.lower("text"))
        .select("doc_id", F.flatten(matched_ids).alias("sentence_ids"))
        .withColumn(
            "found",
            F.transform(
                F.regexp_extract_all(
                    id_sequence, F.lit(rf"\b(?:{combined_pattern})"), 0
                ),
                resolve_license,
            ),
        )
        .select(
            "doc_id",
            F.sort_array(F.array_distinct("found.name")).alias("licenses"),
            F.lit(list(LICENSE_CATEGORIES))[
                F.coalesce(F.array_max("found.kind"), F.lit(0))
            ].alias("kind"),
            "sentence_ids",
            F.size(F.filter("sentence_ids", lambda name: name == UNKNOWN))
            .cast("long")
            .alias("n_unknown"),
        )
    )
