"""Row-based window operations that scale to time series of any length."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lag,
    least,
    lit,
    sequence,
    to_date,
)

from zonecast.functions.clock import QUARTER_HOUR, SLOTS_PER_DAY
from zonecast.operators.skew import BLOCK, RunningAggregate, scan

# Maximum rows of a single series per task: one year of quarter-hours.
BLOCK_ROWS = 366 * SLOTS_PER_DAY

WindowColumnBuilder = Callable[[WindowSpec], Mapping[str, Column]]


@dataclass(frozen=True)
class Series:
    """Time series with at most one row per key (``by``) and quarter-hour (``time``).

    If the data covers at most a year's worth of distinct days, no series can be large, so regular windows
    are used and share one shuffle. Otherwise any series may be large, and every operation runs per block.
    """

    rows: DataFrame
    by: Sequence[str]
    time: str
    is_long: bool

    @classmethod
    def of(cls, rows: DataFrame, by: Sequence[str], time: str) -> Series:
        min_ts, max_ts = rows.agg(F.min(time), F.max(time)).first()
        if min_ts is None or max_ts - min_ts < BLOCK_ROWS * QUARTER_HOUR:
            return cls(rows, by, time, is_long=False)
        # A few outlier timestamps can widen the range without making any series long.
        distinct_days = rows.select(to_date(time)).distinct().count()
        return cls(rows, by, time, is_long=distinct_days * SLOTS_PER_DAY > BLOCK_ROWS)

    def where(self, condition: Column) -> Series:
        return replace(self, rows=self.rows.where(condition))

    def with_columns(self, columns: Mapping[str, Column]) -> Series:
        return replace(self, rows=self.rows.withColumns(dict(columns)))

    def running(self, aggregates: Mapping[str, RunningAggregate]) -> Series:
        """Add running aggregates whose frames may extend back to the first row of a series."""
        if self.is_long:
            return replace(self, rows=scan(self.rows, self.by, [self.time], aggregates))
        return self.with_columns(
            {name: agg.over(self.by, [self.time]) for name, agg in aggregates.items()}
        )

    def trailing(self, lookback: int, *builders: WindowColumnBuilder) -> Series:
        """Add a 1-based ``position`` and window columns that use at most ``lookback`` preceding rows.

        Each builder maps the series' window spec to columns and may reference those of earlier builders. The
        last rows of each block are replicated into the next as lookback context, and the copies are then dropped.
        """
        rows = self.running({"position": RunningAggregate(F.sum, lit(1))}).rows
        keys = self.by
        source_block, last_block = (
            floor((col("position") + offset) / BLOCK_ROWS) for offset in (0, lookback)
        )
        if self.is_long:
            rows = rows.withColumn(BLOCK, explode(sequence(source_block, last_block)))
            keys = [*keys, BLOCK]
        for builder in builders:
            rows = rows.withColumns(
                dict(builder(Window.partitionBy(*keys).orderBy(self.time)))
            )
        return replace(
            self,
            rows=(
                rows.where(col(BLOCK) == source_block).drop(BLOCK)
                if self.is_long
                else rows
            ),
        )

    def moving_means(
        self, columns: Mapping[str, tuple[Column, int]], *, in_stretches: bool = True
    ) -> Series:
        """Add ``position`` and a moving average for each named (non-null value, window length in rows) pair.

        Spark recomputes a sliding frame for every row. Summing short chunks and then adding those partial sums
        takes a fifth of the work, and avoids the floating-point cancellation of subtracting running totals.
        """
        chunk_lengths = {
            name: _chunk_length(length) if in_stretches else length
            for name, (_, length) in columns.items()
        }

        def build_chunk_sums(window: WindowSpec) -> dict[str, Column]:
            return {
                name: F.sum(value).over(window.rowsBetween(1 - chunk_lengths[name], 0))
                for name, (value, _) in columns.items()
            }

        def build_means(window: WindowSpec) -> dict[str, Column]:
            def build_mean(name: str, length: int) -> Column:
                lagged_sums = (
                    lag(name, offset, 0).over(window)
                    for offset in range(
                        chunk_lengths[name], length, chunk_lengths[name]
                    )
                )
                return sum(lagged_sums, col(name)) / least("position", lit(length))

            return {
                name: build_mean(name, length) for name, (_, length) in columns.items()
            }

        return self.trailing(
            max(length for _, length in columns.values()), build_chunk_sums, build_means
        )


def _chunk_length(length: int) -> int:
    """Return the smallest divisor of ``length`` that is at least its square root."""
    return min(
        size
        for size in range(1, length + 1)
        if length % size == 0 and size * size >= length
    )
