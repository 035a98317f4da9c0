"""Segment customers by recency, frequency and spend (RFM) with k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sobremesa.functions.money import to_decimal, money_sum
from sobremesa.functions.states import has_role
from sobremesa.operators.order_lines import filter_valid_references, exclude_cancelled
from sobremesa.sources import Source, Store, open_source
from sobremesa.sources.schemas import create_small_dataframe
from sobremesa.sources.scratch import materialize_with_metrics

MEASURES = ("orders", "spend", "recency_days")

_FEATURES = tuple(f"{name}_z" for name in MEASURES)
_MEAN_COLUMNS = (*MEASURES, *_FEATURES)


def _standardise_features(customers: DataFrame) -> DataFrame:
    """Add a log-transformed feature column per measure, scaled to mean 0 and variance 1."""
    log_cols = {f"{name}_z": F.log1p(F.greatest(name, F.lit(0))) for name in MEASURES}
    stat_exprs = {
        name: F.array(F.avg(col), F.stddev_pop(col), F.max(col) - F.min(col))
        for name, col in log_cols.items()
    }
    customers, metrics = materialize_with_metrics(customers, **stat_exprs)
    for name, col in log_cols.items():
        mean, stddev, value_range = metrics[name]
        customers = customers.withColumn(
            name, (col - mean) / stddev if value_range else F.lit(0.0)
        )
    return customers


def _fit_centroids(customers: DataFrame, k: int, grid_step: float) -> list[list[float]]:
    """Fit k-means on fine grid cells weighted by customer count, so the input doesn't grow with the customer base.

    With at most ``k`` non-empty cells, skip fitting and return a single centroid to seed the clusters.
    """
    grid = customers.groupBy(
        *(
            (F.round(F.col(name) / grid_step) * grid_step).alias(name)
            for name in _FEATURES
        )
    ).count()
    cells, metrics = materialize_with_metrics(grid, cells=F.count("*"))
    if metrics["cells"] <= k:
        return [[0.0] * len(_FEATURES)]
    vectors = cells.withColumn("features", array_to_vector(F.array(*_FEATURES)))
    model = KMeans(k=k, weightCol="count", seed=1, tol=0.02).fit(vectors)
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _assign_nearest_centroid(
    customers: DataFrame, centroids: list[list[float]]
) -> DataFrame:
    """Add the index of the nearest centroid (``centre``) and the squared ``distance`` to it."""
    distances = (
        " + ".join(
            f"pow({name} - {value!r}D, 2)"
            for name, value in zip(_FEATURES, centroid, strict=True)
        )
        for centroid in centroids
    )
    candidates = ", ".join(
        f"struct({distance} AS distance, {i} AS centre)"
        for i, distance in enumerate(distances)
    )
    return customers.selectExpr("*", f"inline(array(array_min(array({candidates}))))")


def _build_clusters(
    customers: DataFrame, centroids: list[list[float]], k: int
) -> tuple[DataFrame, list[Row]]:
    """Return the cluster assignments and per-cluster summaries sorted by ascending mean spend.

    K-means can leave a cluster empty. It is then reseeded with the customer farthest from their centroid.
    """
    while True:
        assignments = _assign_nearest_centroid(customers, centroids)
        summaries = assignments.groupBy("centre").agg(
            F.count("*").alias("customers"),
            F.max(F.struct("distance", F.array(*_FEATURES))).alias("worst"),
            *(F.avg(name).alias(name) for name in _MEAN_COLUMNS),
        )
        clusters = sorted(
            summaries.collect(), key=lambda cluster: (cluster.spend, cluster.centre)
        )
        max_distance, farthest_point = max(
            (cluster.worst for cluster in clusters), default=(0, None)
        )
        if len(clusters) == k or not max_distance:
            return assignments, clusters
        centroids = [
            *(centroids[cluster.centre] for cluster in clusters),
            farthest_point,
        ]


def customer_segments(
    spark: SparkSession,
    source: str | Source,
    output: str | None = None,
    *,
    today: str = "2026-01-01",
    k: int = 5,
    grid_step: float = 0.1,
) -> DataFrame:
    """Segment customers by order recency, frequency and spend; segment 1 has the lowest mean spend.

    Centroids are fitted to all customers, with their features rounded to ``grid_step`` standard deviations.
    Customers are then assigned using their exact features. Writes each segment's size and means to
    ``segment_profiles``.
    """
    tables = open_source(spark, source)
    rfm = (
        exclude_cancelled(tables["food_orders"])
        .groupBy("usuario_id")
        .agg(
            F.count("*").alias("orders"),
            money_sum(to_decimal("total")).alias("spend"),
            F.datediff(F.lit(today), F.max("fecha_creacion")).alias("recency_days"),
        )
    )
    customers = _standardise_features(
        filter_valid_references(
            rfm, usuario_id=tables["users"].where(has_role("cliente"))
        )
    )
    assignments, clusters = _build_clusters(
        customers, _fit_centroids(customers, k, grid_step), k
    )

    segments = list(enumerate(clusters, start=1))
    profiles = (
        (segment, cluster.customers, *(cluster[name] for name in _MEAN_COLUMNS))
        for segment, cluster in segments
    )
    schema = "segment int, customers bigint, " + ", ".join(
        f"mean_{name} double" for name in _MEAN_COLUMNS
    )
    Store(spark, output).write(
        "segment_profiles", create_small_dataframe(spark, profiles, schema)
    )
    cluster_ids_by_spend = F.lit([cluster.centre for cluster in clusters]).cast(
        "array<int>"
    )
    segment_id = F.array_position(cluster_ids_by_spend, F.col("centre")).cast("int")
    return assignments.select("usuario_id", *MEASURES, segment_id.alias("segment"))
