"""As-of dates for each source of a report, derived from the report's end date."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

DEFAULT_END_DATE = date(2025, 6, 30)

# Days before the end date for the subscriber base snapshot, the churn labels and the start of the complaint window.
BASE_LAG_DAYS = 60
CHURN_LAG_DAYS = 30
COMPLAINT_WINDOW_DAYS = 30


@dataclass(frozen=True)
class ReportDates:
    """The as-of dates of the report that ends on `end`."""

    end: date = DEFAULT_END_DATE

    @property
    def base(self) -> date:
        return self.end - timedelta(days=BASE_LAG_DAYS)

    @property
    def network(self) -> date:
        return self.end

    @property
    def churn(self) -> date:
        return self.end - timedelta(days=CHURN_LAG_DAYS)

    @property
    def complaint_window(self) -> tuple[date, date]:
        """The start and end dates of the complaint window, both inclusive."""
        return self.end - timedelta(days=COMPLAINT_WINDOW_DAYS), self.end
