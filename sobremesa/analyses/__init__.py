"""Sales analyses that read the operational tables directly and do not depend on the warehouse."""

from sobremesa.analyses.growth import (
    category_growth,
    monthly_growth,
    restaurant_category_growth,
)
from sobremesa.analyses.sketches import (
    approx_active_customers,
    approx_frequent_dish_pairs,
    approx_ticket_percentiles,
)

__all__ = [
    "approx_active_customers",
    "approx_frequent_dish_pairs",
    "approx_ticket_percentiles",
    "category_growth",
    "monthly_growth",
    "restaurant_category_growth",
]
