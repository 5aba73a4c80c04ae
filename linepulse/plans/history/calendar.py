"""Snapshot date lookups for history tables."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, expr, get, posexplode

from linepulse.plans.lines import HAS_KEY_AND_DATE


class SnapshotCalendar:
    """Sorted snapshot dates as an array literal. Its size is bounded by the date range, regardless of row count."""

    def __init__(self, days: Iterable[date]):
        self.days = sorted(days)
        self._array = expr(
            f"array({', '.join(repr(str(day)) for day in self.days)})"
        ).cast("array<date>")

    @classmethod
    def of(cls, history_df: DataFrame) -> SnapshotCalendar:
        return cls(
            row.dt
            for row in history_df.where(HAS_KEY_AND_DATE)
            .select("dt")
            .distinct()
            .collect()
        )

    def each(self) -> Column:
        """Explode the calendar into one row per snapshot, with its 0-based index and date."""
        return posexplode(self._array)

    def number(self, date_column: str) -> Column:
        """Return the snapshot's 1-based position in the calendar."""
        return array_position(self._array, col(date_column)).cast("int")

    def previous(self, date_column: str) -> Column:
        return get(self._array, self.number(date_column) - 2)

    def next(self, date_column: str) -> Column:
        return get(self._array, self.number(date_column))
