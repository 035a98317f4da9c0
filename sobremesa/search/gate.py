"""Watermark-based detection of catalog changes since the last search index refresh.

Timestamps are epoch microseconds to avoid time zone and rounding errors.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sobremesa.sources import Store
from sobremesa.sources.locations import Journal


class WatermarkCheck(NamedTuple):
    """The watermark at check time, the catalog's latest update time, and whether a refresh is needed."""

    mark: int | None
    latest_update: int | None
    refresh: bool


class CatalogWatermark:
    """Persisted watermark: the timestamp of the latest catalog change covered by a successful refresh."""

    def __init__(self, store: Store) -> None:
        self._marks = Journal(store.root / "catalog_mark")

    def mark(self) -> int | None:
        last_entry = self._marks.last()
        return last_entry and last_entry["micros"]

    def refreshes(self) -> int:
        """Return the number of completed refreshes."""
        return self._marks.last_number()

    def check(self, menus: DataFrame) -> WatermarkCheck:
        watermark = self.mark()
        latest_update = menus.agg(F.unix_micros(F.max("fecha_actualizacion"))).first()[
            0
        ]
        return WatermarkCheck(
            watermark, latest_update, _is_after_watermark(latest_update, watermark)
        )

    def advance(self, latest_update: int | None) -> None:
        """Advance the watermark after a refresh. It never moves backwards."""
        if _is_after_watermark(latest_update, self.mark()):
            self._marks.append({"micros": latest_update})

    def hold(self) -> None:
        """Record a refresh without advancing the watermark."""
        self._marks.append({"micros": self.mark()})

    def guard(
        self,
        menus: DataFrame,
        refresh_fn: Callable[[DataFrame], object],
        check: WatermarkCheck | None = None,
    ) -> WatermarkCheck:
        """Call ``refresh_fn`` if ``check`` (or a new check) finds changes. Failure keeps the watermark for a retry."""
        check = check or self.check(menus)
        if check.refresh:
            refresh_fn(menus)
            self.advance(check.latest_update)
        return check


def _is_after_watermark(updated_at: int | None, watermark: int | None) -> bool:
    return updated_at is not None and (watermark is None or watermark < updated_at)
