"""Load, merge and export jobs for the document store, the service's second back end."""

from sobremesa.documents.export import orders_document_export
from sobremesa.documents.loads import (
    document_orders_load,
    document_reservations_load,
    two_store_monthly_revenue,
)
from sobremesa.documents.merges import (
    menus_upsert,
    restaurants_upsert,
    users_insert_missing,
)

__all__ = [
    "document_orders_load",
    "document_reservations_load",
    "menus_upsert",
    "orders_document_export",
    "restaurants_upsert",
    "two_store_monthly_revenue",
    "users_insert_missing",
]
