"""The default reporting calendar. Every function that uses one of these dates also takes it as an argument."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    first_day: date
    last_day: date

    def days(self) -> Column:
        """Return an array of every date in the period."""
        return F.sequence(F.lit(self.first_day), F.lit(self.last_day))

    def months(self) -> Column:
        """Return an array with the first day of every month that overlaps the period."""
        return F.sequence(
            F.lit(self.first_day.replace(day=1)),
            F.lit(self.last_day),
            F.expr("INTERVAL 1 MONTH"),
        )


def shift_month(day: date, months: int) -> date:
    """Shift ``day`` by ``months``, which may be negative, and return the first day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


REPORTING_PERIOD = Period(date(2024, 1, 1), date(2025, 12, 31))
AS_OF_DATE = date(2026, 1, 1)
AS_OF_TIME = datetime(2026, 1, 1, tzinfo=timezone.utc)
