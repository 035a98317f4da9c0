"""Distances and routes between zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sobremesa.operators import union_all
from sobremesa.operators.order_lines import filter_valid_references
from sobremesa.operators.paths import Network
from sobremesa.operators.ranking import top_k_per_group, with_row_number
from sobremesa.sources import Source, Store, open_source
from sobremesa.sources.scratch import materialize

# Penalty distance for a leg between disconnected zones.
UNREACHABLE_KM = 999
DISTANCE_MATRIX = "zone_distance_matrix"
_ROADS_STAMP = "_roads"


def build_road_edges(tables: Source) -> DataFrame:
    """Return valid zone links as ``(src, dst, km)`` edges in both directions, keeping the minimum km per pair."""
    links = tables["zone_links"].where("km > 0 AND zona_a_id <> zona_b_id")
    return (
        filter_valid_references(
            links, zona_a_id=tables["zones"], zona_b_id=tables["zones"]
        )
        .selectExpr(
            "stack(2, zona_a_id, zona_b_id, zona_b_id, zona_a_id) AS (src, dst)", "km"
        )
        .groupBy("src", "dst")
        .agg(F.min("km").cast("bigint").alias("km"))
    )


def road_network(tables: Source) -> Network:
    return Network(tables["zones"], build_road_edges(tables))


def find_connected_pairs(
    network: Network, *, km_first: bool = False, among: DataFrame | None = None
) -> DataFrame:
    """Return ``(zone_a, zone_b, hops, km)`` for each connected pair with ``zone_a < zone_b``."""
    paths = network.best_paths(km_first=km_first, among=among)
    return paths.where("origin < destination").toDF("zone_a", "zone_b", "hops", "km")


def _compute_roads_checksum(tables: Source) -> str:
    """Return a checksum of the valid road edges, used to detect a stale distance matrix."""
    hashes = build_road_edges(tables).select(
        F.xxhash64("src", "dst", "km").cast("decimal(38,0)").alias("hash")
    )
    return str(hashes.agg(F.sum("hash")).first()[0])


def load_or_compute_distances(
    tables: Source, store: Store | None, zones: DataFrame
) -> DataFrame:
    """Return pairwise distances for the given zone ids, reusing the stored matrix if the roads are unchanged."""
    checksum_path = store and store.location(DISTANCE_MATRIX) / _ROADS_STAMP
    if (
        checksum_path
        and checksum_path.exists()
        and checksum_path.read_text() == _compute_roads_checksum(tables)
    ):
        return filter_valid_references(
            store.read(DISTANCE_MATRIX), zone_a=zones, zone_b=zones
        )
    return find_connected_pairs(road_network(tables), among=zones)


def zone_distance_matrix(
    spark: SparkSession, source: str | Source, output: str | None = None
) -> DataFrame:
    """Publish the routing distance matrix: km along the path with the fewest hops, or 999 if unreachable."""
    tables = open_source(spark, source)
    numbered = with_row_number(tables["zones"].select("id"), ["id"])
    # Pair each zone with all preceding zones so that the matrix also covers disconnected pairs.
    zone_pairs = (
        numbered.where("position > 1")
        .repartition(spark.sparkContext.defaultParallelism, "id")
        .selectExpr("id AS zone_b", "explode(sequence(1, position - 1)) AS position")
        .join(numbered.withColumnRenamed("id", "zone_a"), "position")
        .select("zone_a", "zone_b")
    )
    matrix = zone_pairs.join(
        find_connected_pairs(road_network(tables)), ["zone_a", "zone_b"], "left"
    )
    store = Store(spark, output)
    published = store.publish(DISTANCE_MATRIX, matrix.fillna({"km": UNREACHABLE_KM}))
    (store.location(DISTANCE_MATRIX) / _ROADS_STAMP).write_text(
        _compute_roads_checksum(tables)
    )
    return published


def zone_shortest_routes(spark: SparkSession, source: str | Source) -> DataFrame:
    """Find the route with the fewest hops from every zone to each reachable zone, breaking ties by lowest km."""
    paths = road_network(open_source(spark, source)).best_paths(with_route=True)
    return paths.selectExpr(
        "origin AS origin_id", "destination AS destination_id", "route", "hops", "km"
    )


def zone_least_km_matrix(spark: SparkSession, source: str | Source) -> DataFrame:
    """Compute the minimum distance between zones and the km saved over the path with the fewest hops."""
    network = road_network(open_source(spark, source))
    min_hop_distances = find_connected_pairs(network).selectExpr(
        "zone_a", "zone_b", "km AS direct_km"
    )
    return (
        find_connected_pairs(network, km_first=True)
        .join(min_hop_distances, ["zone_a", "zone_b"])
        .selectExpr("zone_a", "zone_b", "km", "hops", "direct_km - km AS km_saved")
    )


def zone_bounded_paths(
    spark: SparkSession, source: str | Source, *, max_roads: int = 4, limit: int = 20
) -> DataFrame:
    """Find the shortest hop-limited paths from each zone, to help decide where couriers should wait.

    A path never ends at its origin or repeats a directed edge.
    """
    tables = open_source(spark, source)
    zones = tables["zones"].select("id", "nombre")
    # A path is longer than any of its prefixes, so only the shortest paths need extending. At most max_roads
    # of a zone's outgoing edges are excluded, so keeping its shortest limit + max_roads edges is enough.
    out_edges = top_k_per_group(
        build_road_edges(tables), ["src"], ["km", "dst"], limit + max_roads
    )
    out_edges = materialize(
        out_edges.join(zones.toDF("dst", "name"), "dst").selectExpr(
            "src", "dst", "name", "km AS leg_km"
        )
    )
    order_by = ["km", F.size("ids"), "ids"]

    paths = zones.selectExpr(
        "id AS origin_id",
        "id AS src",
        "array(id) AS ids",
        "array(nombre) AS route",
        "0L AS km",
    )
    paths_by_depth = []
    for depth in range(max_roads):
        extended = paths.join(out_edges, "src")
        for hop in range(depth):
            extended = extended.where(
                f"NOT (ids[{hop}] = src AND ids[{hop + 1}] = dst)"
            )
        extended = extended.selectExpr(
            "origin_id",
            "dst AS src",
            "array_append(ids, dst) AS ids",
            "array_append(route, name) AS route",
            "km + leg_km AS km",
            "dst = origin_id AS is_back",
        )
        paths = top_k_per_group(
            extended, ["origin_id", "is_back"], order_by, limit
        ).drop("rank")
        paths_by_depth.append(paths)
    shortest_paths = top_k_per_group(
        union_all(paths_by_depth).where("NOT is_back"), ["origin_id"], order_by, limit
    )
    return shortest_paths.selectExpr(
        "origin_id", "rank", "src AS destination_id", "route", "km"
    )
