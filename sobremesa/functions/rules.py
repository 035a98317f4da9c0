"""The service's field-level validation rules, applied to both stored rows and incoming requests.

Each rule evaluates to true when it is *violated*. Nulls count as violations only where a rule specifies it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from sobremesa.functions.states import is_home_delivery
from sobremesa.functions.times import valid_time_or_null

# Minimum and maximum string lengths, in code points.
TEXT_LENGTHS = {
    "users": {"nombre": (1, 255), "email": (0, 255)},
    "restaurants": {
        "nombre": (1, 255),
        "descripcion": (0, 1000),
        "direccion": (1, 500),
        "telefono": (8, 20),
        "email": (0, 255),
    },
    "menus": {"nombre": (1, 255), "descripcion": (0, 500), "categoria": (0, 100)},
    "reservations": {"notas": (0, 500)},
    "food_orders": {"notas": (0, 500), "direccion_entrega": (0, 500)},
}
# Numeric columns that must be greater than 0.
POSITIVE_COLUMNS = {
    "restaurants": ("total_mesas",),
    "menus": ("precio", "tiempo_preparacion"),
    "reservations": ("numero_mesa",),
}
MAX_PARTY_SIZE = 20


def get_violation_conditions(table: str) -> dict[str, Column]:
    """Map each validated column of a table to a condition that is true when its value is out of range."""
    rules = {
        name: ~F.length(name).between(*limits)
        for name, limits in TEXT_LENGTHS[table].items()
    }
    rules |= {name: F.col(name) <= 0 for name in POSITIVE_COLUMNS.get(table, ())}
    if table == "restaurants":
        rules["hora_cierre"] = violates(
            valid_time_or_null("hora_cierre") > valid_time_or_null("hora_apertura")
        )
    if table == "reservations":
        rules["cantidad_personas"] = ~F.col("cantidad_personas").between(
            1, MAX_PARTY_SIZE
        )
    return rules


def is_invalid(
    table: str, fields: Iterable[str], required: Iterable[str] = ()
) -> Column:
    """Check whether any of ``fields`` violates its validation rule or any ``required`` field is null."""
    rules = get_violation_conditions(table)
    violations = [rules[name] for name in fields if name in rules]
    return any_of(*violations, *(F.isnull(name) for name in required))


def has_invalid_items(items: Column) -> Column:
    """Check whether a parsed item array is null, empty, or has an item lacking a ``menu_id`` or positive quantity."""
    valid_flags = F.transform(
        items,
        lambda item: item["menu_id"].isNotNull()
        & (item["cantidad"] > 0).eqNullSafe(True),
    )
    return violates(F.array_min(valid_flags))


def is_missing_delivery_address() -> Column:
    """Check whether an order is a home delivery with a null or empty address."""
    return is_home_delivery() & violates(F.col("direccion_entrega") != "")


def violates(constraint: Column) -> Column:
    """Return true if the constraint evaluates to false or null."""
    return ~constraint.eqNullSafe(True)


def any_of(*conditions: Column) -> Column:
    """Return true if any condition is true, treating null as false."""
    return reduce(or_, conditions).eqNullSafe(True)


def first_matching_label(
    cases: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``default`` if none matches."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in cases.items()),
        F.lit(default),
    )


def all_matching_labels(cases: Mapping[str, Column]) -> Column:
    """Return the labels of all true conditions as an array."""
    return F.array_compact(
        F.array(*(F.when(condition, label) for label, condition in cases.items()))
    )
