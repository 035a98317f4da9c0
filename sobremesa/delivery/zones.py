"""Match free-text addresses to zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sobremesa.functions.money import to_decimal, money_sum
from sobremesa.functions.states import is_cancelled, is_home_delivery
from sobremesa.functions.times import year_month
from sobremesa.operators.gazetteer import Gazetteer
from sobremesa.sources import Source, open_source


class ZoneLookup:
    """Lookup over zones ``(id, nombre)``. An address maps to the lowest-id zone whose name it contains."""

    def __init__(self, zones: DataFrame) -> None:
        self._zones = zones.select("id", "nombre")
        self._gazetteer = Gazetteer(zones)

    def with_zone(self, df: DataFrame, address_col: str) -> DataFrame:
        """Add ``zone_id`` (null if no zone matches the address) and the number of ``matches``."""
        matched = self._gazetteer.with_matches(df, address_col)
        return matched.withColumns(
            {"zone_id": F.array_min("matched"), "matches": F.size("matched")}
        ).drop("matched")

    def place_restaurants(self, restaurants: DataFrame) -> DataFrame:
        """Assign zones as in :meth:`with_zone`, falling back to the highest zone id because routes need an origin."""
        restaurants_with_zone = self.with_zone(restaurants, "direccion")
        return restaurants_with_zone.withColumn(
            "zone_id", F.coalesce("zone_id", F.lit(self._gazetteer.last_id))
        )

    def with_name(
        self, df: DataFrame, zone_id_col: str = "zone_id", output_col: str = "zone_name"
    ) -> DataFrame:
        """Add the name of the zone in ``zone_id_col`` as ``output_col``."""
        return df.join(self._zones.toDF(zone_id_col, output_col), zone_id_col, "left")


def restaurant_zones(spark: SparkSession, source: str | Source) -> DataFrame:
    """Assign each restaurant a zone by address; ``matches`` other than 1 indicates a missing or ambiguous match."""
    tables = open_source(spark, source)
    zone_lookup = ZoneLookup(tables["zones"])
    restaurants_with_zone = zone_lookup.with_name(
        zone_lookup.place_restaurants(tables["restaurants"])
    )
    return restaurants_with_zone.selectExpr(
        "id AS restaurante_id", "zone_id", "zone_name", "matches"
    )


def delivery_zone_demand(spark: SparkSession, source: str | Source) -> DataFrame:
    """Aggregate home deliveries by destination zone and month, grouping unmatched addresses under a null zone.

    ``customers`` and ``revenue`` exclude cancelled orders.
    """
    tables = open_source(spark, source)
    zone_lookup = ZoneLookup(tables["zones"])
    not_cancelled = ~is_cancelled()
    demand = (
        zone_lookup.with_zone(
            tables["food_orders"].where(is_home_delivery()), "direccion_entrega"
        )
        .groupBy("zone_id", *year_month())
        .agg(
            F.count("*").alias("orders"),
            F.count_if(is_cancelled()).alias("cancelled"),
            F.count_distinct(F.when(not_cancelled, F.col("usuario_id"))).alias(
                "customers"
            ),
            money_sum(F.when(not_cancelled, to_decimal("total"))).alias("revenue"),
        )
    )
    return zone_lookup.with_name(demand).select(
        "zone_id",
        "year",
        "month",
        "zone_name",
        "orders",
        "cancelled",
        "customers",
        "revenue",
    )
