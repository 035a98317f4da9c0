"""An exact self-join of documents on the Jaccard similarity of their word n-grams (PPJoin+, Xiao et al., 2008).

With n-grams sorted by ascending frequency, two sets can only reach the threshold if their short prefixes overlap.

1. Deduplicate documents with identical shingle sets, regardless of group size.
2. Prune sets whose prefix shingles occur in no other document, as they cannot match. This removes most of a corpus.
3. Sort the remaining sets' shingles by exact frequency. Equivalent sets, which differ only in shingles unique to
   them (such as instances of one template), are equally similar to every other set, so they are merged too.
4. Partition the remaining sets into blocks of bounded size.
5. Join blocks on their prefix n-grams. Each pair of sets belongs to exactly one block pair, where it is
   filtered and verified once. That task emits only link counts and a spanning forest, never all pairs.

Counting links requires visiting every similar pair. Connected components alone are cheaper: a linear first pass
merges most of a large group into a cluster (``clan``), and the join then skips its already connected pairs.

N-grams are compared by 57-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sobremesa.llm.batches import (
    Ragged,
    iter_chunks,
    mix64,
    to_normalized_bytes,
    hash_words,
)
from sobremesa.llm.components import connected_components
from sobremesa.llm.corpus import filter_by_ids, select_texts, with_group_leader
from sobremesa.llm.pair_filters import find_component_min_ids, find_similar_pairs
from sobremesa.session import get_shuffle_partitions
from sobremesa.sources.scratch import materialize

HASH_BITS = 57
BLOCK_SHINGLES = 1 << 17
# Tree fan-out in the clustering pass: the number of blocks compared with the same parent block.
TREE_FAN = 8


def build_shingle_sets(texts: pa.Array, words: int) -> Ragged:
    """Return the distinct hashes of each text's ``words``-word shingles. A shorter text is a single shingle."""
    tokens = hash_words(to_normalized_bytes(texts))
    token_hashes = tokens.values.view(np.uint64)
    remaining_tokens = np.repeat(tokens.offsets[1:], tokens.lengths) - np.arange(
        len(token_hashes)
    )
    ngram_hashes = token_hashes
    for step in range(1, words):
        ngram_hashes = mix64(ngram_hashes) + np.roll(token_hashes, -step) * (
            remaining_tokens > step
        )
    is_complete = remaining_tokens >= np.repeat(
        np.minimum(tokens.lengths, words), tokens.lengths
    )
    hashes = (mix64(ngram_hashes) >> np.uint64(64 - HASH_BITS)).view(np.int64)
    return Ragged(hashes, tokens.offsets).where(is_complete).distinct()


def _compute_fingerprints(texts: DataFrame, words: int) -> DataFrame:
    """Compute the size and a 128-bit fingerprint of each document's shingle set."""

    def fingerprint_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            sets = build_shingle_sets(chunk["text"], words)
            sums = [
                sets.sums(mix64(values)).view(np.int64)
                for values in (sets.values, ~sets.values)
            ]
            yield pa.record_batch(
                [chunk["doc_id"], sets.lengths, *sums],
                ["doc_id", "size", "sum_1", "sum_2"],
            )

    return texts.mapInArrow(
        fingerprint_partition, "doc_id long, size long, sum_1 long, sum_2 long"
    )


def _explode_shingles(
    texts: DataFrame, words: int, below: int = 1 << HASH_BITS
) -> DataFrame:
    """Return one row per document and shingle, keeping only hashes less than ``below``."""

    def explode_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            sets = build_shingle_sets(chunk["text"], words)
            sets = sets.where(sets.values < below)
            yield pa.record_batch(
                {"shingle": sets.values, "doc_id": chunk["doc_id"].take(sets.owners)}
            )

    return texts.mapInArrow(explode_partition, "shingle long, doc_id long")


def _prefix_length(threshold: Fraction) -> Column:
    """Return the prefix length: one more than the number of shingles that a matching set may be missing."""
    return F.expr(
        f"size * {threshold.denominator - threshold.numerator} DIV {threshold.denominator} + 1"
    )


def _prune_unmatchable_sets(
    texts: DataFrame, sets: DataFrame, words: int, threshold: Fraction
) -> DataFrame:
    """Drop sets known to have enough shingles unique to them to fill their entire prefix.

    Any unique shingles prove this, so only a sample of the hash range is checked, a little over twice the
    prefix fraction. Sets for which the sample is inconclusive continue to the join.
    """
    sample_fraction = min(1, 2 * (1 - threshold) + Fraction(1, 20))
    unique_counts = (
        _explode_shingles(texts, words, below=int(sample_fraction * (1 << HASH_BITS)))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("holders"))
        .where("holders = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("private"))
    )
    return sets.join(unique_counts, "doc_id", "left").where(
        F.coalesce("private", F.lit(0)) < _prefix_length(threshold)
    )


def _sort_shingles_by_frequency(
    texts: DataFrame, sets: DataFrame, words: int, threshold: Fraction
) -> DataFrame:
    """Return each set's ``shared`` shingles in global frequency order, and how many are in its ``prefix``.

    A shingle's log frequency is packed into the bits above its hash, so a numeric sort gives that order.
    Shingles unique to one set would sort first, and only their count matters.
    """
    shingles = materialize(_explode_shingles(filter_by_ids(texts, sets), words))
    frequencies = materialize(shingles.groupBy("shingle").count().where("count > 1"))
    sort_key = F.shiftleft(
        F.least(F.floor(2 * F.log2("count")), F.lit(63)), HASH_BITS
    ) + F.col("shingle")
    shared_shingles = (
        shingles.join(frequencies, "shingle")
        .groupBy("doc_id")
        .agg(F.collect_list(sort_key).alias("shared"))
    )
    shared_prefix_length = _prefix_length(threshold) - (
        F.col("size") - F.size("shared")
    )
    return (
        sets.join(shared_shingles, "doc_id")
        .select(
            "doc_id",
            "size",
            "copies",
            shared_prefix_length.cast("int").alias("prefix"),
            F.sort_array("shared").alias("shared"),
        )
        .where("prefix > 0")
    )


def _group_equivalent_sets(sorted_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Group sets that have the same size and the same shared shingles.

    Returns each set's group representative (``first_twin``), the group's document count (``twin_copies``) and
    whether the group's sets are similar enough to link to each other (``twins_link``).
    """
    numerator, denominator = threshold.as_integer_ratio()
    digests = sorted_sets.selectExpr(
        "doc_id",
        "size",
        "copies",
        "xxhash64(1, shared) AS digest_1",
        "xxhash64(2, shared) AS digest_2",
        f"{denominator}L * size(shared) >= {numerator} * (2 * size - size(shared)) AS twins_link",
    )
    grouped = with_group_leader(
        digests, ["size", "digest_1", "digest_2"], weight="copies"
    )
    return grouped.selectExpr(
        "doc_id", "leader AS first_twin", "group_size AS twin_copies", "twins_link"
    )


def _build_postings(
    sorted_sets: DataFrame, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the postings of shared prefix shingles, and each set's most frequent one as its blocking key (``home``).

    Each blocking key row also has the set's ``load`` (the fraction of a block it fills) and a null cluster id (``clan``).
    """
    load = F.greatest(F.size("shared") / BLOCK_SHINGLES, F.lit(1 / block_size)).alias(
        "load"
    )
    postings = sorted_sets.select(
        "doc_id",
        "size",
        load,
        F.explode(F.slice("shared", 1, F.col("prefix"))).alias("shingle"),
    )
    frequencies = materialize(postings.groupBy("shingle").count().where("count > 1"))
    postings = materialize(postings.join(frequencies, "shingle"))
    blocking_key = F.min_by("shingle", F.struct(-F.col("count"), "shingle")).alias(
        "home"
    )
    blocking_keys = materialize(postings.groupBy("doc_id", "load").agg(blocking_key))
    return postings, blocking_keys.withColumn("clan", F.lit(None).cast("long"))


def _assign_blocks(homes: DataFrame) -> DataFrame:
    """Assign each set a ``block`` by salting its blocking key and cluster with ``part``, one of ``parts`` buckets.

    This co-locates similar sets, so few block pairs need to be compared.
    """
    homes = homes.withColumn("home", F.xxhash64("home", "clan"))
    bucket_counts = materialize(
        homes.groupBy("home").agg(F.ceil(F.sum("load")).alias("parts"))
    )
    assignments = homes.join(bucket_counts, "home").withColumn(
        "part", F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    )
    return materialize(
        assignments.withColumn("block", F.xxhash64("home", "part")).drop("load")
    )


def _find_candidate_block_pairs(
    postings: DataFrame, assignments: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the (``block``, ``other``) pairs that pass the prefix and size filters and are not in the same cluster.

    Blocks are first joined to the clusters at each shingle, so intra-cluster pairs are never generated.
    """
    # Wrap the cluster id in a struct to make the join null-safe for unclustered sets.
    size_bounds = postings.join(assignments, "doc_id").groupBy(
        "shingle", F.struct("clan").alias("side"), "block"
    )
    size_bounds = materialize(
        size_bounds.agg(F.min("size").alias("least"), F.max("size").alias("most"))
    )
    shingle_clusters = materialize(
        size_bounds.select("shingle", F.col("side").alias("other_side")).distinct()
    )
    numerator, denominator = threshold.as_integer_ratio()
    return (
        size_bounds.join(shingle_clusters, "shingle")
        .where("side.clan IS NULL OR side != other_side")
        .join(
            size_bounds.toDF(
                "shingle", "other_side", "other", "other_least", "other_most"
            ),
            ["shingle", "other_side"],
        )
        .where(
            f"block <= other AND least * {numerator} <= other_most * {denominator} AND other_least * {numerator} <= most * {denominator}"
        )
        .select("block", "other")
        .distinct()
    )


def _collect_block_pair_members(
    sorted_sets: DataFrame, assignments: DataFrame, candidate_pairs: DataFrame
) -> DataFrame:
    """Collect the ``members`` of each candidate block pair. The second block starts at index ``split``.

    A block paired with itself lists its members once, with ``split`` set to 0.
    """
    members = F.collect_list(F.struct(*sorted_sets.columns)).alias("members")
    blocks = materialize(
        sorted_sets.join(assignments, "doc_id").groupBy("block").agg(members)
    )
    is_cross_block = F.col("block") != F.col("other")
    return (
        candidate_pairs.join(blocks, "block")
        .join(blocks.toDF("other", "others"), "other")
        .select(
            F.xxhash64("block", "other").alias("pair"),
            F.when(is_cross_block, F.concat("members", "others"))
            .otherwise(F.col("members"))
            .alias("members"),
            F.when(is_cross_block, F.size("members")).otherwise(0).alias("split"),
        )
        .repartition(get_shuffle_partitions(sorted_sets.sparkSession), "pair")
    )


def _links(block_pairs: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each linked set's number of linked documents and minimum reachable id within each block pair."""

    def verify_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members, results = batch["members"].flatten(), []
            doc_ids, sizes, doc_counts, prefix_lengths = (
                members.field(name).to_numpy()
                for name in ("doc_id", "size", "copies", "prefix")
            )
            shared_shingles = Ragged.from_arrow(members.field("shared"))
            rows_by_pair = Ragged.of_lengths(
                np.arange(len(members)), batch["members"].value_lengths().to_numpy()
            )
            for pair_idx, split in enumerate(batch["split"].to_pylist()):
                rows = rows_by_pair[pair_idx]
                left, right = find_similar_pairs(
                    shared_shingles.take(rows),
                    sizes[rows],
                    prefix_lengths[rows],
                    split,
                    threshold,
                )
                link_counts = np.zeros(len(rows), np.int64)
                np.add.at(link_counts, left, doc_counts[rows][right])
                np.add.at(link_counts, right, doc_counts[rows][left])
                results.append(
                    np.stack(
                        [
                            doc_ids[rows],
                            find_component_min_ids(doc_ids[rows], left, right),
                            link_counts,
                        ]
                    )[:, link_counts > 0]
                )
            yield pa.record_batch(
                list(np.concatenate(results, axis=1)), ["high", "low", "links"]
            )

    return materialize(
        block_pairs.mapInArrow(verify_partition, "high long, low long, links long")
    )


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(links.where("high > low").select("high", "low"))


def _with_clans(homes: DataFrame, links: DataFrame) -> DataFrame:
    """Assign a cluster id (``clan``) to each connected component of ``links`` that is larger than one block."""
    labeled_sets = homes.join(_find_components(links), "doc_id", "left")
    labeled_sets = materialize(
        labeled_sets.selectExpr(
            "doc_id", "load", "home", "coalesce(component_id, doc_id) AS least"
        )
    )
    component_loads = materialize(
        labeled_sets.groupBy(F.col("least").alias("clan")).agg(
            F.sum("load").alias("blocks")
        )
    )
    return labeled_sets.join(
        component_loads.where("blocks > 1"), F.col("least") == F.col("clan"), "left"
    ).select(*homes.columns)


def _join_similar_sets(
    sorted_sets: DataFrame, threshold: Fraction, block_size: int, count_links: bool
) -> DataFrame:
    """Find all links between sets if ``count_links`` is set, otherwise enough to produce the same components."""
    postings, blocking_keys = _build_postings(sorted_sets, block_size)

    def find_all_links(assignments: DataFrame) -> DataFrame:
        return _links(
            _collect_block_pair_members(
                sorted_sets,
                assignments,
                _find_candidate_block_pairs(postings, assignments, threshold),
            ),
            threshold,
        )

    assignments = _assign_blocks(blocking_keys)
    skewed_assignments = assignments.where(F.col("parts") > TREE_FAN)
    if count_links or skewed_assignments.isEmpty():
        return find_all_links(assignments)
    # Compare the blocks of each skewed blocking key along a tree, and the tree roots with each other.
    tree_pairs = (
        skewed_assignments.where("part > 0")
        .selectExpr("block", f"xxhash64(home, part DIV {TREE_FAN})")
        .distinct()
    )
    root_pairs = _find_candidate_block_pairs(
        postings, skewed_assignments.where("part = 0"), threshold
    )
    initial_links = _links(
        _collect_block_pair_members(
            sorted_sets, skewed_assignments, root_pairs.union(tree_pairs)
        ),
        threshold,
    )
    return initial_links.union(
        find_all_links(_assign_blocks(_with_clans(blocking_keys, initial_links)))
    )


def _expand_to_documents(
    duplicate_groups: DataFrame, equivalent_sets: DataFrame, links: DataFrame
) -> DataFrame:
    """Propagate link counts and components from the joined sets to their equivalent sets, then to their documents."""
    components = _find_components(links)
    link_counts = links.groupBy(F.col("high").alias("doc_id")).agg(
        F.sum("links").alias("links")
    )
    representative_results = materialize(
        link_counts.join(components, "doc_id", "left").withColumnRenamed(
            "doc_id", "first_twin"
        )
    )
    set_results = materialize(
        equivalent_sets.join(representative_results, "first_twin", "left")
        .where("twins_link OR links > 0")
        .selectExpr(
            "doc_id AS leader",
            "coalesce(component_id, first_twin) AS component_id",
            "if(twins_link, twin_copies, NULL) AS alike",
            "links",
        )
    )
    return duplicate_groups.join(set_results, "leader", "left").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "if(size = 0, doc_id, coalesce(component_id, leader)) AS component_id",
        "if(size = 0, 0, coalesce(alike, group_size) - 1 + coalesce(links, 0)) AS n_links",
    )


def jaccard_self_join(
    docs: DataFrame,
    *,
    words: int = 5,
    similarity: float = 0.8,
    block_size: int = 256,
    count_links: bool = True,
) -> DataFrame:
    """Link all documents whose sets of ``words``-word shingles have a Jaccard index of at least ``similarity``.

    Text is split on ASCII whitespace, with A-Z lowercased. Returns ``doc_id``, ``n_shingles``, ``component_id``
    (the minimum id in the connected component) and ``n_links`` (the number of linked documents).
    The threshold is inclusive. A text with too few words is one shingle, and a null or blank text has no
    shingles and no links. Rows with a null id are dropped, and duplicate ids count once.
    ``block_size`` is the approximate number of sets on each side of a block pair; it does not affect the result.
    Disabling ``count_links`` omits ``n_links`` and computes the same components far more cheaply for large groups.
    """
    threshold = Fraction(similarity).limit_denominator(10_000)
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "words must be at least 1, and similarity above 0 and at most 1"
        )
    texts = select_texts(docs)
    fingerprints = materialize(_compute_fingerprints(texts, words))
    duplicate_groups = materialize(
        with_group_leader(fingerprints, ["size", "sum_1", "sum_2"]).drop(
            "sum_1", "sum_2"
        )
    )
    sets = duplicate_groups.where("doc_id = leader AND size > 0").select(
        "doc_id", "size", F.col("group_size").alias("copies")
    )
    sets = materialize(_prune_unmatchable_sets(texts, sets, words, threshold))
    sorted_sets = materialize(
        _sort_shingles_by_frequency(texts, sets, words, threshold)
    )
    equivalent_sets = materialize(_group_equivalent_sets(sorted_sets, threshold))
    representatives = equivalent_sets.where("doc_id = first_twin").selectExpr(
        "doc_id", "twin_copies AS copies"
    )
    distinct_sets = materialize(
        sorted_sets.drop("copies").join(representatives, "doc_id")
    )
    linked_docs = _expand_to_documents(
        duplicate_groups,
        equivalent_sets,
        _join_similar_sets(distinct_sets, threshold, block_size, count_links),
    )
    return linked_docs if count_links else linked_docs.drop("n_links")
