"""Exact deduplication using only built-in DataFrame functions."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sobremesa.llm.corpus import filter_by_ids, select_texts, with_group_leader
from sobremesa.sources.scratch import materialize

TextTransform = Callable[[Column], Column]


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace (spaces, tabs, line breaks and form feeds) from ``text``."""
    for character in string.whitespace:
        text = F.replace(text, F.lit(character))
    return text


def md5_bytes(content: Column) -> Column:
    return F.unhex(F.md5(content))


def find_exact_duplicates(
    docs: DataFrame,
    *,
    normalize: TextTransform | None = None,
    prefer: TextTransform | None = None,
    describe: TextTransform | None = None,
    content_hash: TextTransform = md5_bytes,
) -> DataFrame:
    """Group documents with identical content and select one to keep from each group.

    The content is the text after ``normalize``. Documents are grouped by a 128-bit content hash, and only those
    that share a hash are re-read and compared byte by byte, so a hash collision never merges different texts.

    Returns ``doc_id``, ``keep_id``, ``group_size`` and ``kept``, plus ``description`` if ``describe`` derives
    one from the content. The document with the highest ``prefer(text)`` is kept, with ties going to the smallest id.
    Null and empty texts form one group. Rows with a null id are dropped, and duplicate ids count once.
    """
    text = F.col("text")
    content = F.col("content")
    normalized = select_texts(docs).select(
        "doc_id",
        (normalize(text) if normalize else text).cast("binary").alias("content"),
        (-prefer(text) if prefer else F.lit(0)).alias("precedence"),
    )
    description_columns = [describe(content).alias("description")] if describe else []
    hashed = materialize(
        normalized.select(
            "doc_id", content_hash(content).alias("hash"), *description_columns
        )
    )
    candidates = with_group_leader(hashed.select("doc_id", "hash"), ["hash"]).where(
        "group_size > 1"
    )
    candidate_contents = materialize(
        filter_by_ids(normalized, candidates).withColumn("hash", content_hash(content))
    )
    duplicate_groups = with_group_leader(
        candidate_contents, ["hash", "content"], ["precedence"]
    ).select("doc_id", "leader", "group_size")
    keep_id = F.coalesce("leader", "doc_id")
    return hashed.join(duplicate_groups, "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        *(["description"] if describe else []),
    )
