"""States, roles and delivery types. Comparisons are case-insensitive because the two back ends differ in casing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Enum values written by the service.
OPEN_ORDER_STATES = ("pendiente", "confirmado", "en_preparacion", "listo")
ORDER_STATES = (*OPEN_ORDER_STATES, "entregado", "cancelado")
DELIVERY_TYPES = ("domicilio", "recogida", "en_restaurante")
RESERVATION_STATES = ("reservada", "cancelada")
ROLES = ("cliente", "admin")


def is_cancelled() -> Column:
    return F.lower("estado") == "cancelado"


def is_delivered() -> Column:
    return F.lower("estado") == "entregado"


def is_home_delivery() -> Column:
    return F.lower("tipo_entrega") == "domicilio"


def is_open_delivery() -> Column:
    return is_home_delivery() & F.lower("estado").isin(*OPEN_ORDER_STATES)


def is_active_reservation() -> Column:
    return F.lower("estado") == "reservada"


def has_role(role: str) -> Column:
    """Check whether ``rol`` matches the given lowercase role, returning false if ``rol`` is null."""
    return F.lower("rol").eqNullSafe(role)


def normalize_enum(column: str, allowed_values: tuple[str, ...]) -> Column:
    """Return the lowercased value if it is in ``allowed_values``, otherwise ``unknown``."""
    return F.when(F.lower(column).isin(*allowed_values), F.lower(column)).otherwise(
        "unknown"
    )
