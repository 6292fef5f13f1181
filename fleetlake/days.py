"""Run date parsing, UTC date ranges and date filters."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse_day(text: str) -> date:
    """Parse a ``YYYY-MM-DD`` date, rejecting other formats and invalid dates."""
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        raise ValueError(f"expected a date as YYYY-MM-DD, got {text!r}")
    return date.fromisoformat(text)


def add_days(day: date, n_days: int) -> date:
    """Add ``n_days``, which may be negative, to ``day``."""
    return day + timedelta(days=n_days)


@dataclass(frozen=True)
class DayRange:
    """An inclusive range of UTC dates from ``first`` to ``last``. Both bounds are required."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if not (isinstance(self.first, date) and isinstance(self.last, date)):
            raise ValueError("a range of days needs both a first and a last day")
        if self.first > self.last:
            raise ValueError(
                f"the range starts on {self.first}, after its end on {self.last}"
            )

    @classmethod
    def single(cls, day: date) -> DayRange:
        """Return a range containing only ``day``."""
        return cls(day, day)

    @classmethod
    def lookback(cls, end_date: date, lookback_days: int) -> DayRange:
        """Return a range covering ``end_date`` and the preceding ``lookback_days`` days."""
        return cls(add_days(end_date, -lookback_days), end_date)

    @classmethod
    def before(cls, day: date) -> DayRange:
        """Return the range of all dates strictly before ``day``."""
        return cls(date.min, add_days(day, -1))

    @classmethod
    def since(cls, day: date) -> DayRange:
        """Return the range of all dates on or after ``day``."""
        return cls(day, date.max)

    def __contains__(self, day: date) -> bool:
        return self.first <= day <= self.last

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def __iter__(self) -> Iterator[date]:
        return (add_days(self.first, offset) for offset in range(len(self)))


ALL_DAYS = DayRange(date.min, date.max)

Days = Collection[date]


def get_lookback_days(delivery_days: Days, lookback_days: int) -> list[date]:
    """Return the sorted event dates covered by the lookback windows of ``delivery_days``."""
    return sorted(
        set().union(*(DayRange.lookback(day, lookback_days) for day in delivery_days))
    )


def date_in_days(column: str, days: Days) -> Column:
    """Build a date filter for ``days`` that supports partition and row group pruning."""
    if isinstance(days, DayRange):
        return F.expr(f"`{column}` BETWEEN DATE'{days.first}' AND DATE'{days.last}'")
    date_literals = ", ".join(f"DATE'{day}'" for day in sorted(days))
    return F.expr(f"`{column}` IN ({date_literals})") if date_literals else F.lit(False)


def timestamp_in_days(column: str, days: DayRange) -> Column:
    """Build a timestamp filter for ``days``, leaving the column uncast for predicate pushdown."""
    return F.expr(
        f"`{column}` BETWEEN TIMESTAMP'{days.first} 00:00:00Z'"
        f" AND TIMESTAMP'{days.last} 23:59:59.999999Z'"
    )


def collect_distinct_days(df: DataFrame, column: str) -> list[date]:
    """Collect sorted distinct dates. The result is bounded by the date span, not the row count."""
    return sorted(day for (day,) in df.select(column).dropna().distinct().collect())
