"""Cached token counts, so that no text is encoded twice by the same tokenizer."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sobremesa.llm.corpus import filter_by_ids, select_texts
from sobremesa.llm.tokenizing import Tokenizer, encode_texts
from sobremesa.sources import Store
from sobremesa.sources.scratch import materialize

_TOKEN_COUNT_SCHEMA = "digest binary, n_tokens long"


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    cache: Store,
    *,
    normalize: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Count each document's tokens, encoding only distinct uncached texts and appending their counts to the cache.

    The cache key is the tokenizer's version digest plus the SHA-256 of the normalized text: UTF-8, with null
    treated as empty and ``normalize`` applied if given. The same text is hashed and encoded, so a cache hit is
    always valid. Concurrent runs may append duplicate counts, which is harmless.

    Returns ``doc_id``, ``n_bytes``, ``n_tokens`` and ``cache_hit``. An empty text has no tokens. Rows with a
    null id are dropped, and ids are deduplicated.
    """
    texts = select_texts(docs)
    if normalize:
        texts = texts.withColumn("text", normalize(F.col("text")))
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    digests = materialize(
        texts.select(
            "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), digest
        )
    )
    distinct = digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))

    table = f"token_counts/tokenizer={tokenizer.version_digest()}"
    cached = (
        cache.read_or_empty(table, _TOKEN_COUNT_SCHEMA)
        .join(distinct, "digest", "left_semi")
        .dropDuplicates(["digest"])
    )
    lookup_results = materialize(distinct.join(cached, "digest", "left"))

    def count_batch_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, ids in encode_texts(tokenizer.load(), batches):
            yield pa.record_batch({"digest": batch["digest"], "n_tokens": ids.lengths})

    misses = filter_by_ids(texts, lookup_results.where("n_tokens IS NULL"))
    new_counts = materialize(
        misses.select(digest, "text").mapInArrow(
            count_batch_tokens, _TOKEN_COUNT_SCHEMA
        )
    )
    cache.report("token_counts", {"texts_encoded": cache.append(table, new_counts)})

    hits = lookup_results.where("n_tokens IS NOT NULL").select(
        "digest", "n_tokens", F.lit(True).alias("cache_hit")
    )
    counts = hits.unionByName(new_counts.withColumn("cache_hit", F.lit(False)))
    return digests.join(counts, "digest").select(
        "doc_id", "n_bytes", "n_tokens", "cache_hit"
    )
