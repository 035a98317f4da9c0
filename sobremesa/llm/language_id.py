"""Identify languages with Bayes' rule by combining the text, the declared language and the URL.

    P(language | evidence)  ~  P(text | language) * P(declared | language) * P(language | host)

The last two factors are estimated from the input by aggregating text-only predictions as soft votes. Priors are
smoothed hierarchically: host towards domain, domain towards suffix (TLD), and suffix towards the whole corpus.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sobremesa.llm.corpus import select_texts
from sobremesa.llm.language_text import (
    UNDETERMINED,
    TextModel,
    parse_language_code,
    with_text_evidence,
)
from sobremesa.sources.schemas import create_small_dataframe
from sobremesa.sources.scratch import materialize

# Pseudocount, in rows, given to the parent level's prior.
SMOOTHING = 10.0
# Prior probability that a declared language is correct, and prior weight of a country-code TLD's language.
DECLARED_TRUST, SUFFIX_TRUST = 0.9, 0.8

# TLDs of countries with one dominant language.
COUNTRY_SUFFIXES = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "cr", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}

_HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*?)\.?(?:[/?#:\s]|$)"
)
_DOMAIN_PATTERN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"
_BOILERPLATE_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|aside|footer)\b.*?(?:</\1\s*>|\z)|<[^<>]*>|&#?\w+;"
_LANG_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([\w-]+)""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([\w-]+)""",
)


def extract_document_evidence(docs_df: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, with ``source`` as the address and a null declared language."""
    return select_texts(
        docs_df,
        F.col("source").cast("string").alias("address"),
        F.lit(None).cast("string").alias("declared"),
    )


def extract_page_evidence(pages_df: DataFrame) -> DataFrame:
    """Extract each page's visible text without boilerplate, its ``url``, and the language declared in its HTML."""
    pages_df = select_texts(
        pages_df.selectExpr("page_id AS doc_id", "html AS text", "url"), "url"
    )
    declared = F.coalesce(
        *(
            F.nullif(F.regexp_extract("text", pattern, 1), F.lit(""))
            for pattern in _LANG_DECLARATION_PATTERNS
        )
    )
    return pages_df.select(
        F.col("doc_id").alias("page_id"),
        F.regexp_replace("text", _BOILERPLATE_PATTERN, " ").alias("text"),
        F.col("url").cast("string").alias("address"),
        declared.alias("declared"),
    )


def _softmax(log_weights_col: str) -> Column:
    """Normalise log weights to probabilities. The maximum must not be far below 0, or the weights underflow."""
    weights = F.transform(log_weights_col, lambda log_weight: F.exp(log_weight))
    return F.aggregate(
        weights,
        F.lit(0.0),
        lambda a, b: a + b,
        lambda total: F.transform(weights, lambda x: x / total),
    )


def _aggregate_votes(df: DataFrame, keys: Sequence[str], n_languages: int) -> DataFrame:
    """Sum ``rows`` and the per-language ``votes`` for each group."""
    votes = F.array(*(F.sum(F.col("votes")[index]) for index in range(n_languages)))
    return materialize(
        df.groupBy(*keys).agg(votes.alias("votes"), F.sum("rows").alias("rows"))
    )


def _smooth_votes(level: str) -> Column:
    """Smooth the leave-one-out votes of each row's group towards the parent level's prior."""
    other_votes = F.zip_with(
        f"{level}.votes",
        "votes",
        lambda total, vote: F.greatest(total - vote, F.lit(0.0)),
    )
    total_weight = F.col(f"{level}.rows") - 1 + SMOOTHING
    return F.zip_with(
        other_votes,
        "prior",
        lambda votes, prior: (votes + SMOOTHING * prior) / total_weight,
    )


def _declaration_likelihoods(
    votes_by_declared_id: dict[int, list[float]], totals: Sequence[float]
) -> list[tuple]:
    """Return P(declared | language) for each declared id: 0 for no declaration, otherwise a 1-based language index."""
    declared_ids = range(1, len(totals) + 1)
    zeros = [0.0] * len(totals)
    declared_totals = [
        total - undeclared
        for total, undeclared in zip(totals, votes_by_declared_id.get(0, zeros))
    ]

    def compute_likelihood(declared_id: int, lang_index: int) -> float:
        prior = (
            DECLARED_TRUST
            if declared_id == lang_index + 1
            else (1 - DECLARED_TRUST) / (len(totals) - 1)
        )
        return (
            votes_by_declared_id.get(declared_id, zeros)[lang_index] + SMOOTHING * prior
        ) / (declared_totals[lang_index] + SMOOTHING)

    return [
        (0, [1.0] * len(totals)),
        *(
            (
                declared_id,
                [compute_likelihood(declared_id, n - 1) for n in declared_ids],
            )
            for declared_id in declared_ids
        ),
    ]


def _compute_suffix_prior(languages: Sequence[str], totals: Sequence[float]) -> Column:
    """Return the corpus language distribution, biased towards the TLD's dominant language if it has one."""
    corpus_prior = {
        name: (total + 1) / (sum(totals) + len(totals))
        for name, total in zip(languages, totals)
    }

    def build_country_prior(language: str) -> Column:
        prior = [
            (1 - SUFFIX_TRUST) * prob + SUFFIX_TRUST * (name == language)
            for name, prob in corpus_prior.items()
        ]
        return F.when(F.col("suffix").isin(*COUNTRY_SUFFIXES[language]), F.lit(prior))

    return F.coalesce(
        *(build_country_prior(name) for name in languages if name in COUNTRY_SUFFIXES),
        F.lit([*corpus_prior.values()]),
    )


def _aggregate_host_hierarchy(votes_df: DataFrame, n_languages: int) -> DataFrame:
    """Return each ``host`` with its ``suffix`` and the vote totals ``at_host``, ``at_domain`` and ``at_suffix``."""
    with_host_df = votes_df.where("host != ''").withColumns(
        {
            "domain": F.coalesce(
                F.nullif(F.regexp_extract("host", _DOMAIN_PATTERN, 1), F.lit("")),
                "host",
            ),
            "suffix": F.regexp_extract("host", r"\.([^.]*)$", 1),
        }
    )
    hosts_df = _aggregate_votes(with_host_df, ["suffix", "domain", "host"], n_languages)
    domains_df = _aggregate_votes(hosts_df, ["suffix", "domain"], n_languages)
    suffixes_df = _aggregate_votes(domains_df, ["suffix"], n_languages)
    vote_totals = F.struct("votes", "rows")
    return materialize(
        hosts_df.select("suffix", "domain", "host", vote_totals.alias("at_host"))
        .join(domains_df.select("domain", vote_totals.alias("at_domain")), "domain")
        .join(suffixes_df.select("suffix", vote_totals.alias("at_suffix")), "suffix")
    )


def _with_posterior(df: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Add the per-language posterior as ``belief``. Requires ``text_evidence`` and its softmax, ``votes``."""
    votes_df = df.where("has_letters").withColumn("rows", F.lit(1))
    n_languages = len(languages)
    votes_by_declared_id = {
        row.claim: row.votes
        for row in _aggregate_votes(votes_df, ["claim"], n_languages).collect()
    }
    totals = [
        sum(votes[index] for votes in votes_by_declared_id.values())
        for index in range(n_languages)
    ]
    likelihoods = _declaration_likelihoods(votes_by_declared_id, totals)
    likelihoods_df = create_small_dataframe(
        df.sparkSession, likelihoods, "claim long, claim_likelihood array<double>"
    )

    df = df.join(_aggregate_host_hierarchy(votes_df, n_languages), "host", "left").join(
        F.broadcast(likelihoods_df), "claim"
    )
    df = df.withColumn("prior", _compute_suffix_prior(languages, totals))
    for level in ("at_suffix", "at_domain", "at_host"):
        df = df.withColumn("prior", F.coalesce(_smooth_votes(level), "prior"))
    metadata_evidence = F.zip_with(
        "prior", "claim_likelihood", lambda prior, likelihood: F.log(prior * likelihood)
    )
    df = df.withColumn(
        "belief",
        F.zip_with(
            "text_evidence", metadata_evidence, lambda text, metadata: text + metadata
        ),
    )
    return df.withColumn("belief", _softmax("belief"))


def identify_languages(
    evidence: DataFrame,
    model: TextModel,
    *,
    ids: Sequence[str] = ("doc_id",),
    wanted: Collection[str] | None = None,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Predict each row's ``language`` and ``confidence`` from ``text``, ``address`` and ``declared``.

    ``kept`` is true if the language is in ``wanted`` (by default, any known to the model) with a confidence of at
    least ``min_confidence``. ``text_language`` is the text-only prediction. The ``ids`` columns are passed through.

    Text that matches no known language is labelled "und". Text that is null, empty or has no letters is "und" with
    confidence 0. A null address or declaration is ignored. Ties are broken alphabetically. A model trained
    without labels predicts "und" for every text and keeps those that contain letters.
    """
    language_codes = F.lit(list(model.languages))
    declared = parse_language_code(F.col("declared"))
    declared_label = F.when(declared.isin(*model.languages), declared).when(
        declared.isNotNull(), UNDETERMINED
    )
    df = evidence.select(
        F.struct(*ids).alias("ids"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        F.regexp_extract(
            F.lower(F.coalesce(F.col("address").cast("string"), F.lit(""))),
            _HOST_PATTERN,
            1,
        ).alias("host"),
        F.zeroifnull(F.array_position(language_codes, declared_label)).alias("claim"),
    )
    df = materialize(
        with_text_evidence(df, model).withColumn("votes", _softmax("text_evidence"))
    )

    def get_top_language(probabilities_col: str) -> Column:
        position = F.array_position(
            probabilities_col, F.array_max(probabilities_col)
        ).cast("int")
        return F.when(
            F.col("has_letters"), F.element_at(language_codes, position)
        ).otherwise(UNDETERMINED)

    predictions_df = _with_posterior(df, model.languages).withColumns(
        {
            "language": get_top_language("belief"),
            "confidence": F.when(
                F.col("has_letters"), F.round(F.array_max("belief"), 9)
            ).otherwise(0.0),
            "text_language": get_top_language("votes"),
        }
    )
    allowed_languages = list(
        wanted if wanted is not None else model.languages[:-1] or model.languages
    )
    is_accepted = (
        F.col("has_letters")
        & F.col("language").isin(allowed_languages)
        & (F.col("confidence") >= min_confidence)
    )
    return predictions_df.select(
        "ids.*", "language", "confidence", "text_language", is_accepted.alias("kept")
    )
