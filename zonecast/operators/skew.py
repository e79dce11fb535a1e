"""Joins and running aggregates for skewed keys.

A regular join or window sends all rows of a key to one task. These helpers split each key by salt or
block, so only one small row per split goes to that task while the data itself stays distributed.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from zonecast.session import checkpointed

SALTS = 1024
BLOCK = "_block"
_SALT = "_salt"
_BYTES_PER_NUMBER = 8
# A task should be neither trivial nor too large to sort or group in memory.
MIN_TASK_ROWS, MAX_TASK_ROWS = 25_000, 500_000

SortOrder = Sequence[str | Column]


def task_count(spark: SparkSession, rows: int, most: int) -> int:
    """Return a task count for ``rows`` with at most ``most`` per task: a multiple of the core count, or fewer for small inputs."""
    cores = spark.sparkContext.defaultParallelism
    return max(
        1,
        min(
            math.ceil(rows / min(MIN_TASK_ROWS, most)),
            cores * math.ceil(rows / (cores * most)),
        ),
    )


def repartition_by_row_count(facts: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, deriving the number of partitions from the row count ``rows``.

    By default, Spark sizes partitions by compressed bytes and never exceeds the session's shuffle partition count.
    """
    return facts.repartition(task_count(facts.sparkSession, rows, MAX_TASK_ROWS), *keys)


def never_broadcast(facts: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a table with one row per zone and quarter-hour is not broadcast.

    Spark estimates table size from file size, and these tables compress so well that millions of rows look small.
    """
    return facts.hint("merge")


def broadcast_if_small(df: DataFrame) -> DataFrame | None:
    """Add a broadcast hint to a table of fixed-width columns, or return None if its size by row count exceeds the threshold."""
    max_rows = df.sparkSession._jconf.autoBroadcastJoinThreshold() // (
        _BYTES_PER_NUMBER * len(df.columns)
    )
    return broadcast(df) if df.count() <= max_rows else None


def prefilter_by_keys(
    facts: DataFrame, filter_keys: DataFrame, on: Sequence[str] | Column
) -> DataFrame:
    """Semi-join ``facts`` to ``filter_keys`` (numeric or timestamp columns only) to reduce a downstream shuffle.

    If the keys are too large to broadcast, filtering would need its own shuffle, so ``facts`` is returned unchanged.
    Callers must therefore not rely on this filter for correctness.
    """
    broadcast_keys = broadcast_if_small(checkpointed(filter_keys))
    return (
        facts if broadcast_keys is None else facts.join(broadcast_keys, on, "left_semi")
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` with one row per key; ``how`` is ``inner`` or ``left``.

    Each join key is salted with a hash of ``spread_by``, spreading its rows over up to ``SALTS`` tasks. Lookup
    rows are replicated only for the salts that occur with their key, so they never outnumber the fact rows.
    """
    salted_facts = facts.withColumn(_SALT, pmod(xxhash64(spread_by), lit(SALTS)))
    salted_lookup = (
        salted_facts.select(*keys, _SALT).distinct().join(lookup, list(keys))
    )
    return salted_facts.join(salted_lookup, [*keys, _SALT], how).drop(_SALT)


@dataclass(frozen=True)
class WindowFrame:
    """A row-based window frame from unbounded preceding through the row at offset ``last``."""

    last: int
    backwards: bool = False

    def window(self, keys: Sequence[str], order: SortOrder) -> WindowSpec:
        window_spec = Window.partitionBy(*keys).orderBy(
            *(map(desc, order) if self.backwards else order)
        )
        return window_spec.rowsBetween(Window.unboundedPreceding, self.last)


UP_TO_HERE = WindowFrame(Window.currentRow)
BEFORE_HERE = WindowFrame(-1)
AFTER_HERE = WindowFrame(-1, backwards=True)
WHOLE_KEY = WindowFrame(Window.unboundedFollowing)


@dataclass(frozen=True)
class RunningAggregate:
    """``F.sum``, ``F.min`` or ``F.max`` of a value over a window frame within each key."""

    aggregate: Callable[[Column], Column]
    value: Column
    span: WindowFrame = UP_TO_HERE

    def over(self, keys: Sequence[str], order: SortOrder) -> Column:
        """Return the aggregate as a regular window expression."""
        return self.aggregate(self.value).over(self.span.window(keys, order))

    def from_other_blocks(self, subtotal_column: str, keys: Sequence[str]) -> Column:
        """Return the carry-over from a key's other blocks, as a window over one subtotal per key and block."""
        frame = BEFORE_HERE if self.span == UP_TO_HERE else self.span
        return RunningAggregate(self.aggregate, col(subtotal_column), frame).over(
            keys, [BLOCK]
        )

    def completed(self, carry: Column, keys: Sequence[str], order: SortOrder) -> Column:
        """Combine the block-local aggregate with the ``carry`` from other blocks; either may be null."""
        if self.span == WHOLE_KEY:
            return carry
        local_agg = self.over([*keys, BLOCK], order)
        if self.aggregate is F.sum:
            return coalesce(carry + local_agg, carry, local_agg)
        return {F.min: least, F.max: greatest}[self.aggregate](carry, local_agg)


class OrderedBlocks:
    """``rows`` range-partitioned by ``keys`` and ``order`` into evenly sized blocks, numbered in the ``BLOCK`` column.

    Spark picks the range boundaries by sampling, so they are checkpointed to give downstream reads and
    retried tasks the same blocks. Data that Spark fits into one partition forms a single block.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order: SortOrder) -> None:
        self.order = order
        self.rows = checkpointed(
            rows.repartitionByRange(*keys, *order).withColumn(
                BLOCK, spark_partition_id()
            )
        )
        self._is_split = not self.rows.where(col(BLOCK) > 0).isEmpty()

    def scan(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        aggregates: Mapping[str, RunningAggregate],
    ) -> DataFrame:
        """Add running aggregates per key to the blocks' rows, or to rows derived from them.

        Each block is aggregated independently, then combined with the other blocks using one subtotal per
        key and block. The keys may be more granular than the partitioning keys, and must not be null.
        """
        if not self._is_split:
            return rows.withColumns(
                {
                    name: agg.over([*keys, BLOCK], self.order)
                    for name, agg in aggregates.items()
                }
            )

        subtotal_exprs = []
        carry_exprs = []
        result_exprs = []
        for name, agg in aggregates.items():
            carry_column = f"_carry_{name}"
            subtotal_exprs.append(agg.aggregate(agg.value).alias(carry_column))
            carry_exprs.append(
                agg.from_other_blocks(carry_column, keys).alias(carry_column)
            )
            result_exprs.append(
                agg.completed(col(carry_column), keys, self.order).alias(name)
            )
        block_carries = (
            rows.groupBy(*keys, BLOCK)
            .agg(*subtotal_exprs)
            .select(*keys, BLOCK, *carry_exprs)
        )
        return rows.join(block_carries, [*keys, BLOCK]).select(
            *rows.columns, *result_exprs
        )


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running aggregates per key, like a window but without sending a skewed key to a single task."""
    blocks = OrderedBlocks(rows, keys, order)
    return blocks.scan(blocks.rows, keys, aggregates).drop(BLOCK)
