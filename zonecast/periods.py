"""Half-open intervals of wall-clock time."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import expr

from zonecast.functions.clock import QUARTER_HOUR, timestamp_ntz_sql


@dataclass(frozen=True)
class Period:
    """A time range from ``start`` (inclusive) to ``end`` (exclusive). ``None`` leaves that side unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    def __post_init__(self) -> None:
        if self.start and self.end and self.start >= self.end:
            raise ValueError(
                f"a period must start before it ends, got {self.start} to {self.end}"
            )

    @classmethod
    def days(cls, first_day: str, last_day: str) -> Period:
        """Create a period of whole days from ``first_day`` through ``last_day``, both given as ``YYYY-MM-DD``."""
        return cls(
            datetime.fromisoformat(first_day),
            datetime.fromisoformat(last_day) + timedelta(days=1),
        )

    @classmethod
    def month(cls, year_month: str) -> Period:
        """Create a period for the calendar month given as ``YYYY-MM``."""
        start = datetime.fromisoformat(f"{year_month}-01T00:00")
        return cls(start, (start + timedelta(days=31)).replace(day=1))

    def contains(self, ts_column: str) -> Column:
        """Return a predicate for ``ts_column`` being in the period, in a form that supports predicate pushdown."""
        bounds = [(">=", self.start), ("<", self.end)]
        predicates = [
            f"`{ts_column}` {op} {timestamp_ntz_sql(bound)}"
            for op, bound in bounds
            if bound
        ]
        return expr(" AND ".join([f"`{ts_column}` IS NOT NULL", *predicates]))

    def onward(self) -> Period:
        """Return a period with the same start and no end."""
        return Period(self.start, None)

    def through(self, later: Period) -> Period:
        """Return the period from this period's start to the end of ``later``."""
        return Period(self.start, later.end)

    def with_history(self, slots: int) -> Period:
        """Return the period extended back by ``slots`` quarter-hours."""
        return Period(
            self.start - slots * QUARTER_HOUR if self.start else None, self.end
        )

    def from_month_start(self) -> Period:
        """Return the period extended back to the start of its first month."""
        return Period(
            datetime(self.start.year, self.start.month, 1) if self.start else None,
            self.end,
        )

    def precedes(self, other: Period) -> bool:
        """Return whether this period ends at or before the start of ``other``."""
        return bool(self.end and other.start and self.end <= other.start)

    def first_and_last(self) -> list[str]:
        """Return the first and last quarter-hour of a bounded period as strings."""
        return [str(self.start), str(self.end - QUARTER_HOUR)]

    def __str__(self) -> str:
        return f"[{self.start or '...'}, {self.end or '...'})"


ALL_TIME = Period()


def in_any_period(periods: Iterable[Period], ts_column: str) -> Column:
    """Return a predicate for ``ts_column`` being in at least one of the periods."""
    return reduce(or_, (period.contains(ts_column) for period in periods))
