"""Interval expansion for finding the minimum value per step across intervals that may overlap heavily."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    explode,
    floor,
    least,
    lit,
    log2,
    sequence,
    when,
)

# Block size is capped at 2**TOP_LEVEL, which bounds the fan-out of exploding one block.
TOP_LEVEL = 18


def expand_intervals(intervals: DataFrame, key: str) -> DataFrame:
    """Expand rows of ``key``, ``start``, ``end`` (exclusive) and ``value`` to ``key``, ``step``, ``value``.

    The rows for a step include the minimum value of all intervals that cover it. Fully expanding each
    interval would be quadratic. Instead, each is decomposed into aligned power-of-two (dyadic) blocks,
    at most two per size below the cap, and identical blocks are deduplicated by keeping the minimum
    value. Each step therefore gets at most one row per block size.
    """
    start = col("start")
    end = col("end")
    level = col("level")
    max_level = least(ceil(log2(end - start)), lit(TOP_LEVEL))
    levels = intervals.withColumn("level", explode(sequence(lit(0), max_level)))

    block_size = F.pow(lit(2), level).cast("long")
    start_idx = ceil(start / block_size)
    end_idx = floor(end / block_size)
    # Skip sibling pairs, which are covered by their parent block at the next level.
    unpaired = array_compact(
        array(when(start_idx % 2 == 1, start_idx), when(end_idx % 2 == 1, end_idx - 1))
    )
    block_indices = when(
        level == TOP_LEVEL, sequence(start_idx, end_idx - 1)
    ).otherwise(unpaired)
    blocks = levels.where(start_idx < end_idx).withColumn(
        "piece", explode(block_indices)
    )

    block_mins = blocks.groupBy(key, "level", "piece").agg(
        F.min("value").alias("value")
    )
    steps = sequence(col("piece") * block_size, (col("piece") + 1) * block_size - 1)
    return block_mins.select(key, explode(steps).alias("step"), "value")
