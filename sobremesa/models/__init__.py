"""Models trained on the orders and the catalog.

Each model is evaluated on data after its cutoff date, with a report written to ``reports``. Models are
saved under ``models`` in the output, and ``train=False`` scores with a saved model without retraining.
"""

from sobremesa.models.cancellations import cancellation_risk
from sobremesa.models.categories import category_suggestions
from sobremesa.models.forecast import demand_forecast
from sobremesa.models.recommendations import dish_recommendations
from sobremesa.models.segments import customer_segments

__all__ = [
    "cancellation_risk",
    "category_suggestions",
    "customer_segments",
    "demand_forecast",
    "dish_recommendations",
]
