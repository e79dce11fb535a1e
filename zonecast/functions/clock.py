"""Quarter-hour arithmetic on wall-clock timestamps.

All times are ``timestamp_ntz``, and nothing here depends on the session time zone. A *slot* is
the index of a 15-minute interval, counted from an epoch of midnight on Monday, 0001-01-01.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, date_add, expr, floor, lit, trunc, year

QUARTER_HOUR = timedelta(minutes=15)
SLOTS_PER_DAY = 96
SLOTS_PER_WEEK = 7 * SLOTS_PER_DAY
DAY_NAMES = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
SATURDAY = DAY_NAMES.index("Sat")

_FIRST_MONDAY = datetime(1, 1, 1)
_SECONDS_BEFORE_1970 = (datetime(1970, 1, 1) - _FIRST_MONDAY) // timedelta(seconds=1)


def timestamp_ntz_sql(timestamp: datetime | None) -> str:
    """Format a datetime as a SQL ``TIMESTAMP_NTZ`` literal."""
    return (
        f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'"
        if timestamp
        else "CAST(NULL AS timestamp_ntz)"
    )


def timestamp_ntz_lit(timestamp: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal column; ``F.lit`` would depend on the system time zone."""
    return expr(timestamp_ntz_sql(timestamp))


def _elapsed_units_sql(ts_col: str, unit: timedelta) -> str:
    """Build SQL for whole units since the slot epoch. Arithmetic is several times faster than calendar functions."""
    seconds = (
        f"unix_timestamp(CAST(`{ts_col}` AS timestamp_ntz)) + {_SECONDS_BEFORE_1970}"
    )
    return f"floor(({seconds}) / {unit.total_seconds()}D)"


def timestamp_to_slot(ts_col: str) -> Column:
    """Return the index of the slot containing each timestamp in ``ts_col``."""
    return expr(_elapsed_units_sql(ts_col, QUARTER_HOUR))


def year_of_slot(slot: Column) -> Column:
    """Return the calendar year of a slot."""
    return year(
        date_add(
            timestamp_ntz_lit(_FIRST_MONDAY), floor(slot / SLOTS_PER_DAY).cast("int")
        )
    )


def ceil_slot_index(timestamp: datetime) -> int:
    """Return the index of the first slot that starts at or after ``timestamp``."""
    return -((_FIRST_MONDAY - timestamp) // QUARTER_HOUR)


def slot_start(slot: Column) -> Column:
    """Return the start timestamp of a slot."""
    return timestamp_ntz_lit(_FIRST_MONDAY) + lit(QUARTER_HOUR) * slot


def ceil_to_quarter_hour(timestamp: datetime) -> datetime:
    """Return the first quarter-hour boundary at or after ``timestamp``."""
    return _FIRST_MONDAY + ceil_slot_index(timestamp) * QUARTER_HOUR


def truncate_to_day(ts_col: str) -> Column:
    """Truncate a timestamp column to its date."""
    return col(ts_col).cast("date")


def truncate_to_month(ts_col: str) -> Column:
    """Truncate a timestamp column to the first day of the month."""
    return trunc(truncate_to_day(ts_col), "month")


def parse_month_start(month_col: str) -> Column:
    """Parse a ``YYYY-MM`` string column as the first day of that month."""
    return col(month_col).try_cast("date")


def calendar_columns(ts_col: str) -> dict[str, Column]:
    """Return the calendar features of a timestamp column, keyed by name. Monday is day 0."""

    def cyclic_index_sql(unit: timedelta, period: int) -> str:
        return f"int(pmod({_elapsed_units_sql(ts_col, unit)}, {period}))"

    weekday = cyclic_index_sql(timedelta(days=1), 7)
    expressions = {
        "hour": cyclic_index_sql(timedelta(hours=1), 24),
        "minute": cyclic_index_sql(timedelta(minutes=1), 60),
        "dayofweek": weekday,
        "is_weekend": f"int({weekday} >= {SATURDAY})",
        "time_slot_of_day": cyclic_index_sql(QUARTER_HOUR, SLOTS_PER_DAY),
    }
    return {name: expr(expression) for name, expression in expressions.items()}
