"""Search index with one document per dish, supporting full rebuilds and incremental updates.

Terms are stored inside each document, so a single write updates both and keeps them consistent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sobremesa.functions.text import or_default
from sobremesa.operators import dealt_by, repartition_small_scan
from sobremesa.operators.ranking import latest
from sobremesa.search.gate import CatalogWatermark
from sobremesa.search.terms import field_tokens, build_term_index
from sobremesa.sources import Source, Store, open_source
from sobremesa.sources.schemas import conform_to_schema, create_small_dataframe
from sobremesa.sources.scratch import materialize

# Placeholder the service shows for a dish with no description.
NO_DESCRIPTION = "Producto sin descripción"

_TABLE = "search_documents"
_DOCUMENT_SCHEMA = """
    id string, nombre string, categoria string, descripcion string, precio double, disponible boolean,
    tiempo_preparacion int, restaurante_id string, terms array<struct<field: string, tokens: array<string>>>,
    run_no int"""


def search_documents(menus: DataFrame, run_no: int = 0) -> DataFrame:
    """Convert dishes to search documents with ``terms``, casting ids to strings and filling in defaults."""
    dishes = repartition_small_scan(menus, "id").withColumn(
        "descripcion", or_default("descripcion", NO_DESCRIPTION)
    )
    index_columns = {
        "terms": field_tokens("nombre", "descripcion", "categoria"),
        "run_no": F.lit(run_no),
    }
    return conform_to_schema(
        dishes.withColumns(index_columns).fillna({"tiempo_preparacion": 0}),
        _DOCUMENT_SCHEMA,
    )


class SearchIndex:
    """Stored search documents, partitioned by run number. Reads return the latest document for each dish.

    A full rebuild is written as run 0 and replaces all earlier runs.
    """

    def __init__(self, store: Store) -> None:
        self.store = store
        self.gate = CatalogWatermark(store)

    def exists(self) -> bool:
        return self.store.exists(_TABLE)

    def documents(self) -> DataFrame:
        return self._current().drop("terms")

    def terms(self) -> DataFrame:
        """Return the inverted index of the current documents, excluding superseded and removed ones."""
        documents = self._current().select("id", "terms")
        return build_term_index(
            materialize(documents) if self._has_several_runs() else documents
        )

    def rebuild(self, menus: DataFrame) -> int:
        """Reindex all dishes and return the document count. The old index is kept until the new one is complete."""
        indexed_count = self._replace(search_documents(menus, 0))
        self.store.report("search_reindex", {"documents_indexed": indexed_count})
        return indexed_count

    def update(self, menus: DataFrame) -> None:
        """Index only the dishes changed since the watermark, then advance it."""
        self.gate.guard(menus, self._write_changes)

    def upsert(self, dishes: DataFrame) -> int:
        """Upsert ``dishes`` regardless of update time and return their count. The watermark is unchanged."""
        # Materialize so an upstream join does not run twice: once to count input splits and once to index.
        indexed_count = self._write_run(materialize(dishes))
        self.gate.hold()
        self.store.report("search_index_update", {"documents_indexed": indexed_count})
        return indexed_count

    def _current(self) -> DataFrame:
        if not self.exists():
            return create_small_dataframe(self.store.spark, [], _DOCUMENT_SCHEMA)
        documents = self.store.read(_TABLE, _DOCUMENT_SCHEMA)
        return (
            latest(dealt_by(documents, "id"), "id", ["run_no"])
            if self._has_several_runs()
            else documents
        )

    def _has_several_runs(self) -> bool:
        return (
            sum(
                name.startswith("run_no=")
                for name in self.store.location(_TABLE).names()
            )
            > 1
        )

    def _replace(self, documents: DataFrame) -> int:
        """Overwrite the index with ``documents`` and return the row count observed during the write."""
        observation = Observation()
        self.store.swap(
            _TABLE,
            documents.observe(observation, F.count("*").alias("documents")),
            ["run_no"],
        )
        return observation.get["documents"]

    def _write_changes(self, menus: DataFrame) -> None:
        if self.exists() and (watermark := self.gate.mark()) is not None:
            menus = menus.where(
                F.col("fecha_actualizacion") > F.timestamp_micros(F.lit(watermark))
            )
        self._write_run(menus)

    def _write_run(self, dishes: DataFrame) -> int:
        # Run numbers come from the watermark journal, so a run that failed before saving its entry is overwritten.
        documents = search_documents(dishes, self.gate.refreshes() + 1)
        if not self.exists():
            return self._replace(documents)
        return self.store.write_partitions(_TABLE, documents, ["run_no"])


def search_term_index(
    spark: SparkSession, source: str | Source, output: str | None = None
) -> DataFrame:
    """Rebuild the index and return its postings for the name, description and category of all dishes."""
    menus = open_source(spark, source)["menus"]
    index = SearchIndex(Store(spark, output))
    index.rebuild(menus)
    return index.terms().drop("dishes", "tokens")


def search_reindex(
    spark: SparkSession, source: str | Source, output: str | None = None
) -> DataFrame:
    """Rebuild the search documents from the full catalog, dropping those of deleted dishes."""
    menus = open_source(spark, source)["menus"]
    index = SearchIndex(Store(spark, output))
    index.rebuild(menus)
    return index.documents().drop("run_no")


def search_reindex_if_changed(
    spark: SparkSession, source: str | Source, output: str | None = None
) -> DataFrame:
    """Rebuild the index only if a dish has changed since the last refresh, and return the watermark check result."""
    menus = open_source(spark, source)["menus"]
    index = SearchIndex(Store(spark, output))
    check = create_small_dataframe(
        spark,
        [index.gate.guard(menus, index.rebuild)],
        "mark bigint, latest bigint, refresh boolean",
    )
    return check.selectExpr(
        "timestamp_micros(mark) AS mark_before",
        "timestamp_micros(latest) AS latest_update",
        "refresh",
    )


def search_index_update(
    spark: SparkSession, source: str | Source, output: str | None = None
) -> DataFrame:
    """Upsert the dishes changed since the last refresh into the index and return all documents.

    The catalog does not track deletes, so only a full rebuild removes a deleted dish's document.
    """
    menus = open_source(spark, source)["menus"]
    index = SearchIndex(Store(spark, output))
    index.update(menus)
    return index.documents()
