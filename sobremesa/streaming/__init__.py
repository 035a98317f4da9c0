"""Structured Streaming jobs that maintain tables from the change feed and the request logs.

Each job processes the data that has arrived since its checkpoint in ``output`` and returns its table. If ``every``
sets a trigger interval, such as ``"1 minute"``, it keeps running instead. Results are unaffected by duplicate,
out-of-order or arbitrarily late rows. That rules out watermarks, so the state is stored in RocksDB.
"""

from sobremesa.streaming.demand import stream_booking_pressure, stream_trending_searches
from sobremesa.streaming.operations import (
    stream_fulfilment_times,
    stream_hourly_orders,
    stream_open_deliveries,
)
from sobremesa.streaming.sales import stream_category_revenue, stream_fact_order_lines

__all__ = [
    "stream_booking_pressure",
    "stream_category_revenue",
    "stream_fact_order_lines",
    "stream_fulfilment_times",
    "stream_hourly_orders",
    "stream_open_deliveries",
    "stream_trending_searches",
]
