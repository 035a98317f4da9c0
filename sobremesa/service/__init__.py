"""Batch jobs that apply the service's business rules to its logged requests."""

from sobremesa.service.accounts import user_deactivations, user_patches, user_signups
from sobremesa.service.change_feed import orders_upsert
from sobremesa.service.listings import (
    directory_pages,
    order_history_pages,
    reservation_history_pages,
)
from sobremesa.service.lookups import menu_lookups, user_lookups
from sobremesa.service.maintenance import working_tables_empty, working_tables_load
from sobremesa.service.menus import menu_deletions, menu_intake, menu_patches
from sobremesa.service.orders import order_intake
from sobremesa.service.reservations import (
    reservation_cancellations,
    reservation_intake,
    reservation_patches,
)
from sobremesa.service.restaurants import (
    restaurant_cascade_delete,
    restaurant_patches,
    restaurant_registrations,
)
from sobremesa.service.seating import table_availability

__all__ = [
    "directory_pages",
    "menu_deletions",
    "menu_intake",
    "menu_lookups",
    "menu_patches",
    "order_history_pages",
    "order_intake",
    "orders_upsert",
    "reservation_cancellations",
    "reservation_history_pages",
    "reservation_intake",
    "reservation_patches",
    "restaurant_cascade_delete",
    "restaurant_patches",
    "restaurant_registrations",
    "table_availability",
    "user_deactivations",
    "user_lookups",
    "user_patches",
    "user_signups",
    "working_tables_empty",
    "working_tables_load",
]
