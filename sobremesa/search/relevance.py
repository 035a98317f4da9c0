"""Ranked text search with Okapi BM25 (Robertson and Zaragoza, 2009).

Joining queries to the index on term would pair every query containing a common term with most of
the catalog. Three optimisations avoid this without changing the result:

* Queries with the same tokens are deduplicated and evaluated once, as one *probe* per field.
* Among dishes guaranteed to tie, only the ``k`` with the lowest ids are kept.
* A dish is scored only if it could reach the probe's ``k``-th best score (MaxScore; Turtle and
  Flood, 1995). Common terms then contribute to scores without generating candidates, and the
  postings of rarer terms are joined only for weight bands that are high enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sobremesa.operators import dealt_by
from sobremesa.operators.ranking import top_k_per_group
from sobremesa.search.index import SearchIndex, search_documents
from sobremesa.search.terms import field_tokens, term_counts, build_term_index
from sobremesa.session import run_concurrently
from sobremesa.sources import Source, Store, open_source
from sobremesa.sources.scratch import materialize

# Standard BM25 parameters for term frequency saturation and length normalisation.
K1, B = 1.2, 0.75
# Scores that are equal when rounded to this many decimal places are tied.
SCORE_PLACES = 6
# Number of weight bands used to bucket a term's postings, from zero to its maximum weight.
BANDS = 32

_TERM = ["field", "term"]
_PROBE = ["field", "probe"]


def _relevance_order() -> list[Column]:
    return [F.round("score", SCORE_PLACES).desc(), F.col("menu_id")]


def _term_bitmask() -> Column:
    """Return the term's two-hash mask for a 64-bit Bloom filter. A dish containing the term has both bits set."""
    return F.expr("shiftleft(1L, hash(term)) | shiftleft(1L, hash(term, 1))")


def _with_posting_weights(index: DataFrame) -> DataFrame:
    """Add each posting's BM25 ``weight`` and its ``saturation``, the dish-dependent factor of that weight."""
    idf = F.log1p((F.col("dishes") - F.col("df") + 0.5) / (F.col("df") + 0.5))
    length_norm = K1 * (
        1 - B + B * F.col("field_length") / (F.col("tokens") / F.col("dishes"))
    )
    weight = idf * (K1 + 1) * F.col("tf") / (F.col("tf") + length_norm)
    return index.withColumns(
        {"weight": weight, "saturation": F.col("tf") / (F.col("tf") + length_norm)}
    )


def _build_weight_profiles(index: DataFrame, probes: DataFrame, k: int) -> DataFrame:
    """Build a ``profile`` of query term weights per dish and field, keeping ``k`` dishes per distinct profile."""
    bloom_filter = F.bit_or(_term_bitmask()).alias("bits")
    max_saturation = F.max("saturation").alias("peak")
    profiles = (
        _with_posting_weights(index)
        .join(probes, _TERM, "left_semi")
        .transform(dealt_by, "menu_id")
        .groupBy("field", "menu_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("term", "weight"))).alias("profile"),
            bloom_filter,
            max_saturation,
        )
        .withColumn(
            "signature", F.col("profile").cast("string")
        )  # strings sort much faster than arrays
    )
    pruned_profiles = top_k_per_group(
        profiles, ["signature", "field"], ["menu_id"], k
    ).drop("signature", "rank")
    return dealt_by(pruned_profiles, "menu_id")


def _scored(pairs: DataFrame, probes: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute the full BM25 score of each distinct (probe, dish) pair."""
    query_terms = probes.groupBy(*_PROBE).agg(
        F.expr("map_from_entries(collect_list(struct(term, repeats))) AS wanted")
    )
    score_expr = "aggregate(profile, 0D, (sum, own) -> sum + own.weight * coalesce(wanted[own.term], 0))"
    pairs = dealt_by(pairs.select(*_PROBE, "menu_id"), "field", "menu_id").distinct()
    pairs = pairs.join(profiles, ["field", "menu_id"]).join(query_terms, _PROBE)
    return pairs.selectExpr(*_PROBE, "menu_id", f"{score_expr} AS score")


def _find_remaining_candidates(
    terms: DataFrame,
    initial_top_k: DataFrame,
    postings: DataFrame,
    top_per_weight: DataFrame,
    k: int,
) -> DataFrame:
    """Return the (probe, dish) pairs that could displace a match in the probe's ``initial_top_k``.

    ``bar`` is a score threshold that ``k`` dishes already reach. A dish is retrieved through its matching term with
    the highest upper bound. ``remaining_bound`` caps what the weaker terms can add, and is tightened if the dish's
    Bloom filter rules out the ``next`` term. The weakest term only needs to retrieve dishes that match no other
    term, so ``top_per_weight`` is sufficient for it.

    A term's contribution is also capped at its ``reach`` times the dish's ``peak`` saturation, which prunes long texts.
    """

    def band_expr(weight: str) -> str:
        return f"int(least(greatest({weight}, 0) / best, 1) * {BANDS})"

    thresholds = initial_top_k.where(F.col("rank") == k).selectExpr(
        *_PROBE, f"score - {2 * 10**-SCORE_PLACES} AS bar"
    )
    bound_window = Window.partitionBy(*_PROBE).orderBy("ceiling", "term")
    preceding_window = bound_window.rowsBetween(Window.unboundedPreceding, -1)
    remaining_bound, remaining_reach = (
        F.zeroifnull(F.sum(F.expr(bound)).over(preceding_window))
        for bound in ("ceiling", "repeats * reach")
    )
    next_term = F.lag(F.struct("ceiling", _term_bitmask().alias("bits"))).over(
        bound_window
    )
    essential_terms = materialize(
        terms.join(thresholds, _PROBE)
        .withColumn("ceiling", F.expr("repeats * best"))
        .withColumns(
            {
                "needed": F.col("bar") - remaining_bound,
                "rest_reach": remaining_reach,
                "next": next_term,
            }
        )
        .where("needed <= ceiling")
        .withColumn("is_weakest", F.isnull("next"))
        .withColumn(
            "band",
            F.expr(f"explode(sequence({band_expr('needed / repeats')}, {BANDS}))"),
        )
    )
    candidate_postings = postings.withColumn("is_weakest", F.lit(False)).unionByName(
        top_per_weight.withColumn("is_weakest", F.lit(True))
    )
    banded_postings = candidate_postings.join(
        terms.select(*_TERM, "best").distinct(), _TERM
    ).selectExpr(
        *_TERM,
        "menu_id",
        "bits",
        "peak",
        "copies",
        "weight",
        f"{band_expr('weight')} AS band",
        "is_weakest",
    )
    return (
        essential_terms.join(banded_postings, [*_TERM, "band", "is_weakest"])
        .where(
            "repeats * weight >= needed + if(bits & next.bits <> next.bits, next.ceiling, 0)"
        )
        .where("copies * (repeats * weight + rest_reach * peak) >= bar")
        .select(*_PROBE, "menu_id")
    )


def _top_k_per_probe(index: DataFrame, probes: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` dishes for each probe, given as ``(field, probe, term, repeats)`` rows.

    Each term's champion list is scored first. If that yields fewer than ``k`` dishes, the probe has no other matches.
    """
    profiles = materialize(_build_weight_profiles(index, probes, k))
    # Upper bound on how many times a term can count for one dish when the catalog has duplicate ids.
    max_copies = (
        F.size("profile") - F.size(F.array_distinct("profile.term")) + 1
    ).alias("copies")
    postings = (
        profiles.select("*", max_copies)
        .select("*", F.inline("profile"))
        .drop("profile")
    )
    # A term's champion list (top k postings) is a subset of its top k per weight, so postings are ranked only once.
    top_per_weight = materialize(
        top_k_per_group(postings, [*_TERM, "weight"], ["menu_id"], k).drop("rank")
    )
    champion_lists = materialize(
        top_k_per_group(top_per_weight, _TERM, [F.desc("weight"), "menu_id"], k)
    )
    initial_scores = _scored(probes.join(champion_lists, _TERM), probes, profiles)
    initial_top_k = materialize(
        top_k_per_group(initial_scores, _PROBE, _relevance_order(), k)
    )
    upper_bounds = postings.groupBy(*_TERM).agg(
        F.max("weight").alias("best"), F.expr("max(weight / peak) AS reach")
    )
    # Materialize so Spark knows the size of the query terms and can broadcast a small set without shuffling postings.
    terms = materialize(probes.join(upper_bounds, _TERM))
    candidates = _find_remaining_candidates(
        terms, initial_top_k, postings, top_per_weight, k
    ).join(initial_top_k, [*_PROBE, "menu_id"], "left_anti")
    return top_k_per_group(
        initial_top_k.drop("rank").unionByName(_scored(candidates, probes, profiles)),
        _PROBE,
        _relevance_order(),
        k,
    )


def find_top_matches(index: DataFrame, searches: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` ``(q, rank, menu_id, score)`` rows for each query from :func:`parse_searches`."""
    probes = term_counts(
        searches.select(*_PROBE, "tokens").distinct(), "probe"
    ).withColumnRenamed("tf", "repeats")
    scores = (
        _top_k_per_probe(index, materialize(probes), k)
        .join(searches.select("q", *_PROBE), _PROBE)
        .groupBy("q", "menu_id")
        .agg(F.max("score").alias("score"))
    )
    return top_k_per_group(scores, ["q"], _relevance_order(), k).select(
        "q", "rank", "menu_id", "score"
    )


def parse_searches(requests: DataFrame) -> DataFrame:
    """Tokenize each distinct query into ``(q, field, tokens, probe)`` rows, where ``probe`` hashes the tokens."""
    return materialize(
        requests.select("q")
        .distinct()
        .select("q", F.inline(field_tokens("q", "q", "q")))
        .selectExpr("*", "unhex(sha2(array_join(tokens, ' '), 256)) AS probe")
    )


def search_hits(index: SearchIndex, searches: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top matches with each dish's name, price and availability, all read from the stored index."""
    dish_details = index.documents().selectExpr(
        "bigint(id) AS menu_id", "nombre", "precio", "disponible"
    )
    matches = find_top_matches(index.terms(), searches, limit)
    return matches.join(dish_details, "menu_id").select(
        *matches.columns, *dish_details.columns[1:]
    )


def menu_search(
    spark: SparkSession,
    source: str | Source,
    output: str | None = None,
    *,
    limit: int = 10,
) -> DataFrame:
    """Return the most relevant dishes for each logged text query, scoring each dish by its best-matching field.

    Uses the index in ``output`` as of its last rebuild or update, or falls back to the catalog if there is none.
    """
    tables = open_source(spark, source)
    stored_index = SearchIndex(Store(spark, output))

    def get_term_index() -> DataFrame:
        if stored_index.exists():
            return stored_index.terms()
        return build_term_index(
            materialize(search_documents(tables["menus"]).select("id", "terms"))
        )

    inputs = run_concurrently(
        spark,
        {
            "index": get_term_index,
            "searches": lambda: parse_searches(tables["search_requests"]),
        },
    )
    return find_top_matches(inputs["index"], inputs["searches"], limit)
