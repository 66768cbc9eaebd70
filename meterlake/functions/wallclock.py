"""Calendar arithmetic on wall-clock timestamps.

Meters record local time without a time zone. Spark's ``timestamp_diff``, ``date_trunc`` and
``unix_seconds`` interpret these values in the session time zone, which shifts them around DST
transitions. The functions in this module are independent of the session time zone.
"""

import calendar
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.schemas import DROPOFF, PICKUP

WEEKEND = (6, 7)

# Hardcoded because these appear in stored labels, which must not depend on the system locale.
_MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()


@dataclass(frozen=True, order=True)
class Month:
    """A calendar month, the period covered by one trip file."""

    year: int
    number: int

    @classmethod
    def of(cls, day: date) -> "Month":
        return cls(day.year, day.month)

    @classmethod
    def parse(cls, text: str) -> "Month":
        """Parse a ``YYYY-MM`` string."""
        return cls.of(date.fromisoformat(f"{text}-01"))

    @property
    def name(self) -> str:
        return _MONTH_NAMES[self.number - 1]

    @property
    def days(self) -> int:
        return calendar.monthrange(self.year, self.number)[1]

    @property
    def hours(self) -> int:
        return 24 * self.days

    @property
    def start(self) -> date:
        return date(self.year, self.number, 1)

    @property
    def end(self) -> date:
        """The exclusive end date, i.e. the first day of the next month."""
        return self.start + timedelta(self.days)

    @property
    def last_week(self) -> date:
        """The start date of the month's last seven days."""
        return self.end - timedelta(7)

    @property
    def dates(self) -> list[date]:
        return [self.start + timedelta(offset) for offset in range(self.days)]


def midnight_literal(day: date) -> str:
    """Return a ``TIMESTAMP_NTZ`` SQL literal for the start of ``day``."""
    return f"TIMESTAMP_NTZ '{day.isoformat()} 00:00:00'"


def whole_seconds(start_col: str = PICKUP, end_col: str = DROPOFF) -> Column:
    """Return the whole seconds between two timestamp columns (trip duration by default)."""
    return F.expr(f"CAST({end_col} - {start_col} AS BIGINT)")


def exact_seconds(start_col: str = PICKUP, end_col: str = DROPOFF) -> Column:
    """Return the seconds between two timestamp columns as a decimal with microsecond precision."""
    return F.expr(f"CAST({end_col} - {start_col} AS DECIMAL(20, 6))")


def period_number(
    timestamp_col: str, period_seconds: int, origin: date = date(1970, 1, 1)
) -> Column:
    """Return the number of complete periods between ``origin`` and a timestamp column."""
    return F.expr(
        f"CAST({timestamp_col} - {midnight_literal(origin)} AS BIGINT) DIV {period_seconds}"
    )


def hour_start(day: date, hours_col: str) -> Column:
    """Return the timestamp ``hours_col`` hours after the start of ``day``."""
    return F.expr(f"{midnight_literal(day)} + INTERVAL 1 HOUR * ({hours_col})")


def iso_weekday(timestamp_col: Column | str) -> Column:
    """Return the ISO weekday number (Monday = 1, Sunday = 7)."""
    return (F.weekday(timestamp_col) + 1).cast("bigint")


def day_type(weekday: Column, weekend_days: Sequence[int] = WEEKEND) -> Column:
    """Classify an ISO weekday number as 'Weekend' or 'Weekday'."""
    return (
        F.when(weekday.isin(*weekend_days), "Weekend")
        .otherwise("Weekday")
        .alias("day_type")
    )
