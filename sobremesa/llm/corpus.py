"""DataFrame helpers shared by the corpus operators. They avoid shuffling document text wherever possible."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sobremesa.operators.ranking import top_k_per_group
from sobremesa.session import configure, tune_shuffle_partitions
from sobremesa.sources.locations import Location
from sobremesa.sources.scratch import materialize, materialize_with_metrics

BROADCAST_IDS = 1_000_000
# Bloom filter limits on 512-bit blocks and on ids. With more ids, the false positive rate would be too high.
SCREEN_ROWS, SCREENED_IDS = 1 << 19, 50_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a corpus folder."""
    location = Location(spark, folder) / f"{name}.parquet"
    df = configure(spark).read.parquet(location.path)
    tune_shuffle_partitions(spark, location.size())
    return df


def get_target_parallelism(rows: DataFrame) -> int:
    """Return a task count that keeps the cluster busy, regardless of table size."""
    spark = rows.sparkSession
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def _split_by_bloom_filter(
    docs_df: DataFrame, ids: DataFrame, num_ids: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs_df``, without shuffling it, into possible matches for ``ids`` and definite non-matches.

    Uses a split-block Bloom filter: each id hashes to one block and sets one bit in each of its eight words.
    """

    def get_block_and_bits(df: DataFrame) -> tuple[Column, list[Column]]:
        key = df["doc_id"].try_cast("long")
        bits = [
            F.shiftright(F.xxhash64(key, F.lit(1)), 6 * word).bitwiseAND(63).cast("int")
            for word in range(8)
        ]
        return F.pmod(F.xxhash64(key), F.lit(min(SCREEN_ROWS, num_ids // 32 + 1))), bits

    block, bits = get_block_and_bits(ids)
    words = F.array(
        *(
            F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
            for bit in bits
        )
    )
    bloom_df = F.broadcast(
        materialize(ids.groupBy(block.alias("row")).agg(words.alias("words")))
    )
    block, bits = get_block_and_bits(docs_df)
    conditions = [
        bloom_df["row"] == block,
        *(
            F.bit_get(bloom_df["words"][word], bit) == 1
            for word, bit in enumerate(bits)
        ),
    ]
    return docs_df.join(bloom_df, conditions, "left_semi"), docs_df.join(
        bloom_df, conditions, "left_anti"
    )


def _filter_join_by_id(docs_df: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on ``doc_id``. The number of ids determines the join strategy but never the result.

    Up to ``BROADCAST_IDS`` ids, no documents are shuffled. Up to ``SCREENED_IDS``, only those that pass a Bloom
    filter are shuffled.
    """

    def join_on_id(rows: DataFrame, ids_df: DataFrame) -> DataFrame:
        return rows.join(ids_df, "doc_id", how).select(
            *map(_quote_identifier, docs_df.columns)
        )

    ids, metrics = materialize_with_metrics(ids.select("doc_id"), rows=F.count("*"))
    if metrics["rows"] <= BROADCAST_IDS:
        return join_on_id(docs_df, F.broadcast(ids))
    if metrics["rows"] > SCREENED_IDS:
        return join_on_id(docs_df, ids)
    candidates_df, unmatched_df = _split_by_bloom_filter(docs_df, ids, metrics["rows"])
    return (
        join_on_id(candidates_df, ids).union(unmatched_df)
        if how == "left_anti"
        else join_on_id(candidates_df, ids)
    )


def filter_by_ids(docs_df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs_df`` whose ``doc_id`` is in ``ids``."""
    return _filter_join_by_id(docs_df, ids, "left_semi")


def without(docs_df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs_df`` whose ``doc_id`` is not in ``ids``."""
    return _filter_join_by_id(docs_df, ids, "left_anti")


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def deduplicate_by_doc_id(docs_df: DataFrame) -> DataFrame:
    """Drop rows with a null id and deduplicate by ``doc_id``, keeping the row whose text sorts last.

    Duplicates are detected from the id column alone, so a table without duplicates remains a plain scan.
    """
    docs_df = docs_df.where(F.col("doc_id").isNotNull())
    duplicate_ids_df = docs_df.groupBy("doc_id").count().where("count > 1")
    if not duplicate_ids_df.count():
        return docs_df
    row = F.struct(*map(_quote_identifier, docs_df.columns))
    deduped_df = (
        filter_by_ids(docs_df, duplicate_ids_df)
        .groupBy("doc_id")
        .agg(F.max_by(row, F.struct("text", F.to_json(row))).alias("row"))
    )
    return without(docs_df, duplicate_ids_df).unionByName(deduped_df.select("row.*"))


def select_texts(docs_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return one row per document, with ``doc_id``, a non-null ``text`` and ``extra_cols``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return deduplicate_by_doc_id(
        docs_df.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            text.alias("text"),
            *extra_cols,
        )
    )


def sample_ids(docs_df: DataFrame, size: int, per: str | None = None) -> DataFrame:
    """Return a deterministic uniform sample of at most ``size`` ids, overall or for each value of the column ``per``.

    A hash filter first downsamples each group to about twice that size, so no task has to sort a large group.
    """
    id_hash = F.xxhash64("doc_id")
    oversample_size = 2 * size + 100
    if per is None:
        return (
            docs_df.select("doc_id")
            .where(F.pmod(id_hash, F.lit(docs_df.count() + 1)) < oversample_size)
            .orderBy(id_hash)
            .limit(size)
        )
    downsampled_df = docs_df.join(materialize(docs_df.groupBy(per).count()), per).where(
        F.pmod(id_hash, "count") < oversample_size
    )
    return top_k_per_group(
        downsampled_df.select("doc_id", per), [per], [id_hash], size
    ).select("doc_id")


def with_group_leader(
    rows: DataFrame,
    group_keys: Sequence[str],
    order: Sequence[str] = (),
    weight: str = "1",
) -> DataFrame:
    """Add each group's ``leader`` (the first ``doc_id`` by ``order``, then by id) and ``group_size`` to its rows.

    ``group_size`` is the sum of the SQL expression ``weight``. To handle skew, each group is salted into one bucket
    per task. Only the per-bucket aggregates are combined, and they are joined back on the salted key, so no single
    task processes all of a large group.
    """
    salted_df = rows.withColumn(
        "salt", F.pmod(F.xxhash64("doc_id"), F.lit(get_target_parallelism(rows)))
    )
    group_window = Window.partitionBy(*group_keys)
    group_stats_df = (
        salted_df.groupBy(*group_keys, "salt")
        .agg(
            F.min(F.struct(*order, "doc_id")).alias("first"),
            F.sum(F.expr(weight)).alias("rows"),
        )
        .select(
            *group_keys,
            "salt",
            F.min("first").over(group_window)["doc_id"].alias("leader"),
            F.sum("rows").over(group_window).alias("group_size"),
        )
    )
    return salted_df.join(materialize(group_stats_df), [*group_keys, "salt"]).drop(
        "salt"
    )
