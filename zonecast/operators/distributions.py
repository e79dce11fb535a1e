"""Exact quantiles and histograms.

Rows are first counted per distinct ``value``, which shrinks count data by orders of magnitude before
any shuffle. Cumulative counts are then computed block by block, so no task ever holds a whole sample.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    least,
    lit,
    percentile_approx,
    try_divide,
)

from zonecast.operators.skew import WHOLE_KEY, RunningAggregate, scan
from zonecast.session import checkpointed


def value_counts(df: DataFrame, value: Column, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``count`` of each distinct, non-null ``value``."""
    values = df.select(*by, value.cast("double").alias("value")).where(
        col("value").isNotNull()
    )
    return values.groupBy(*by, "value").count()


def add_cumulative_counts(
    counts: DataFrame, by: Sequence[str] = (), count_cols: Sequence[str] = ("count",)
) -> DataFrame:
    """For each count column ``s``, add the inclusive running total ``s_so_far`` and the group total ``s_rows``."""
    aggregates = {}
    for count_col in count_cols:
        aggregates[f"{count_col}_so_far"] = RunningAggregate(F.sum, col(count_col))
        aggregates[f"{count_col}_rows"] = RunningAggregate(
            F.sum, col(count_col), WHOLE_KEY
        )
    return scan(counts, by, ["value"], aggregates)


def quantile(level: Fraction, count_col: str = "count") -> Column:
    """Build an aggregate over cumulative counts that interpolates the value at position ``level * (n - 1)``.

    The position is represented as an integer multiple of ``1 / denominator``, so rounding errors
    cannot select the wrong value.
    """
    scale = level.denominator
    position = f"{level.numerator} * ({count_col}_rows - 1)"
    last_position = f"{scale} * ({count_col}_so_far - 1)"
    lower = f"min(if(`{count_col}` > 0 AND {last_position} + {scale} > {position}, value, NULL))"
    upper = f"min(if(`{count_col}` > 0 AND {last_position} >= {position}, value, NULL))"
    return expr(f"{lower} + ({upper} - {lower}) * max({position} % {scale}) / {scale}")


def approx_quantiles(
    value: Column, levels: Mapping[str, Fraction], rank_error: float
) -> list[Column]:
    """Build aggregates that estimate the named quantiles from one mergeable sketch of bounded size."""
    sketch = percentile_approx(
        value, [float(level) for level in levels.values()], round(1 / rank_error)
    )
    return [sketch[index].alias(name) for index, name in enumerate(levels)]


def equal_width_histogram(counts: DataFrame, num_bins: int) -> DataFrame:
    """Aggregate :func:`value_counts` into equal-width bins between the minimum and maximum value.

    Empty bins are included. The maximum value falls in the last bin, or in the first if it is
    the only value.
    """
    counts = checkpointed(counts)
    low, high = counts.agg(F.min("value"), F.max("value")).first()
    if low is None:
        low, high, num_output_bins = 0.0, 0.0, 0
    else:
        num_output_bins = num_bins

    bin_index = coalesce(
        floor(try_divide(num_bins * (col("value") - low), lit(high - low))), lit(0)
    )
    binned = counts.select(least(bin_index, lit(num_bins - 1)).alias("bin"), "count")
    empty_bins = counts.sparkSession.range(0, num_output_bins, numPartitions=1).select(
        "id", lit(0)
    )
    totals = binned.union(empty_bins).groupBy("bin").agg(F.sum("count").alias("count"))
    return totals.select(
        col("bin").cast("int"),
        (low + col("bin") * (high - low) / num_bins).alias("lower_edge"),
        (low + (col("bin") + 1) * (high - low) / num_bins).alias("upper_edge"),
        "count",
    )
