"""Tests for document loads and upserts. All documents, including the truncated ones, are synthetic."""

from __future__ import annotations

import json

import pytest

from sobremesa import documents
from sobremesa.sources import Store
from tests.outages import Outage, inject_failure
from tests.tables import rows

DISH = {"id": 1, "nombre": "Flan", "precio": 3, "restaurante_id": 1}


def make_export_rows(collection: str, *docs: dict | str) -> list[dict]:
    texts = (doc if isinstance(doc, str) else json.dumps(doc) for doc in docs)
    return [
        {"object_id": str(n), "collection_name": collection, "doc": text}
        for n, text in enumerate(texts, start=1)
    ]


def test_rejects_documents_with_trailing_data(spark, source):
    orders = make_export_rows(
        "orders", '{"id":1}}] junk', '{"id":2}] junk', '{"id":3},{"id":4}', ' {"id":5} '
    )
    assert rows(
        documents.document_orders_load(spark, source(store_documents=orders)), "id"
    ) == [(5,)]


def test_quarantines_superseded_and_malformed_documents_with_raw_text(
    spark, source, output
):
    orders = make_export_rows(
        "orders", {"id": 1, "total": 1}, {"id": 1, "total": 2}, '{"id": 2', {"id": "3"}
    )
    folder = source(store_documents=orders)
    assert rows(
        documents.document_orders_load(spark, folder, output), "id", "total", "estado"
    ) == [(1, 2.0, "unknown")]
    assert rows(
        Store(spark, output).read("quarantine/documents/orders"), "reason", "doc"
    ) == [
        ("superseded", '{"id": 1, "total": 1}'),
        ("unreadable", '{"id": "3"}'),
        ("unreadable", '{"id": 2'),
    ]


def test_rejected_document_does_not_fall_back_to_older_version(spark, source, output):
    folder = source(
        menus=[{}],
        store_documents=make_export_rows(
            "menus", DISH, DISH | {"precio": "gratis"}, DISH | {"id": 2}
        ),
    )
    merged_df = documents.menus_upsert(spark, folder, output)
    assert rows(merged_df, "id", "nombre", "outcome") == [
        (1, "Sopa", "kept"),
        (2, "Flan", "inserted"),
    ]
    quarantine_df = Store(spark, output).read("quarantine/documents/menus")
    assert rows(quarantine_df, "object_id", "reason") == [
        ("1", "superseded"),
        ("2", "missing_precio"),
    ]


def test_failed_upsert_leaves_table_unchanged(spark, source, output):
    documents.menus_upsert(
        spark, source(store_documents=make_export_rows("menus", DISH)), output
    )
    with inject_failure(Store, "commit"), pytest.raises(Outage):
        documents.menus_upsert(
            spark,
            source(store_documents=make_export_rows("menus", DISH | {"precio": 9})),
            output,
        )
    assert rows(Store(spark, output).read("menus"), "precio") == [(3.0,)]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (documents.restaurants_upsert, "restaurants"),
        (documents.users_insert_missing, "users"),
    ],
)
def test_merge_is_idempotent(spark, awkward, output, job, table):
    versions = []
    for _ in range(2):
        job(spark, awkward, output)
        versions.append(rows(Store(spark, output).read(table)))
    assert versions[0] == versions[1]
