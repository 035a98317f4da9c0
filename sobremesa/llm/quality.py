"""Quality filtering by perplexity under a model of trusted text, with per-language thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sobremesa.llm.corpus import filter_by_ids, sample_ids, select_texts
from sobremesa.llm.kneser_ney import compute_perplexities, train_kneser_ney
from sobremesa.sources.scratch import materialize

STEPS_PER_DECADE = 1000


def classify_quality(
    docs: DataFrame,
    trusted: DataFrame,
    *,
    order: int = 3,
    max_trusted: int | None = 2000,
    low_quantile: float = 0.0,
    high_quantile: float = 0.9,
) -> DataFrame:
    """Flag documents as ``kept`` if their perplexity lies between two quantiles for their ``lang``.

    Noise has high perplexity. Boilerplate has low perplexity, but so do the trusted texts, so by default there is
    no lower cutoff. The Kneser-Ney model is trained on the distinct texts of at most ``max_trusted`` documents from
    ``trusted``, or all of them if that is None. Quantiles come from a histogram of all documents with buckets
    0.23% wide, so a language's documents are never sorted or shuffled into a single task.

    Returns ``doc_id``, ``lang``, ``n_tokens``, ``perplexity``, ``quantile`` (the fraction of same-language documents
    with lower perplexity) and ``kept``. Ties at a threshold are all kept, as is a language's only document, and all
    documents are kept if ``trusted`` is empty. A null language forms its own group. A null or blank text
    is never kept. Rows with a null id are dropped, and ids are deduplicated.
    """
    trusted = select_texts(trusted)
    if max_trusted is not None:
        trusted = filter_by_ids(trusted, sample_ids(trusted, max_trusted))
    # Deduplicate first: duplicates would inflate the counts of rare n-grams and distort the discounts.
    model = train_kneser_ney(
        materialize(trusted.groupBy("text").agg(F.min("doc_id").alias("doc_id"))),
        order=order,
    )
    texts = select_texts(docs, F.col("lang").cast("string").alias("lang"))
    scores = compute_perplexities(texts, model).join(
        texts.select("doc_id", "lang"), "doc_id"
    )
    bucket = F.struct(
        "lang", F.floor(F.log10("perplexity") * STEPS_PER_DECADE).alias("height")
    )
    scores = materialize(scores.withColumn("step", bucket))

    lang_window = Window.partitionBy("step.lang")
    cum_count = F.sum("count").over(lang_window.orderBy("step.height"))
    lang_total = F.sum("count").over(lang_window)
    quantile = (cum_count - F.col("count")) / lang_total
    in_range = (cum_count / lang_total >= low_quantile) & (quantile < high_quantile)
    buckets = materialize(
        scores.groupBy("step")
        .count()
        .select("step", quantile.alias("quantile"), in_range.alias("within"))
    )
    return scores.join(buckets, "step").select(
        "doc_id",
        "lang",
        "n_tokens",
        "perplexity",
        "quantile",
        F.expr("within AND n_tokens > 1").alias("kept"),
    )
