"""Data quality audits of source data and validation of job outputs."""

from sobremesa.quality.validation import (
    analysis_validation,
    graph_validation,
    refresh_validation,
    validation_summary,
    warehouse_validation,
)

__all__ = [
    "analysis_validation",
    "graph_validation",
    "refresh_validation",
    "validation_summary",
    "warehouse_validation",
]
