"""Leakage-free calendar, lag and rolling features.

Offsets are time-based, not row-based: where the grid has a gap, a lag is null and a rolling
statistic uses only the available 15-minute slots. No feature reads demand at or after its ts.
The batch, request and streaming paths each have their own history lookup and share all downstream logic.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence

from zonecast.functions.clock import calendar_columns, timestamp_to_slot, year_of_slot
from zonecast.operators.skew import repartition_by_row_count
from zonecast.periods import ALL_TIME, Period
from zonecast.settings import TREND_FEATURE, FeatureSpec

# Up to this offset, searching the preceding rows with lag() is cheaper than maintaining a range frame.
_MAX_NEAR_OFFSET = 8


def past_column(offset: int) -> str:
    """Return the name of the double column holding the demand ``offset`` slots before ``ts``."""
    return f"_past_{offset}"


def features_from_lags(df: DataFrame, spec: FeatureSpec, *, ddof: int = 1) -> DataFrame:
    """Compute features from lagged demand (one :func:`past_column` per offset) and drop those input columns.

    Models are trained on the sample standard deviation; ``ddof=0`` gives the population standard deviation.
    """
    feature_exprs = {f"lag_{lag}": past_column(lag) for lag in spec.lags}
    if spec.has_trend:
        feature_exprs[TREND_FEATURE] = f"{past_column(1)} - {past_column(2)}"

    # Summing non-nullable values generates far less code, which keeps the stage JIT-compilable.
    helper_exprs = {}
    for window_size in spec.rolling:
        lag_cols = [past_column(offset) for offset in range(1, window_size + 1)]
        count, mean = f"_count_{window_size}", f"_mean_{window_size}"
        total = _sum_expr([f"coalesce({column}, 0D)" for column in lag_cols])
        helper_exprs[count] = _sum_expr(
            [f"double({column} IS NOT NULL)" for column in lag_cols]
        )
        helper_exprs[mean] = f"coalesce(try_divide({total}, {helper_exprs[count]}), 0D)"

        sum_squares = _sum_expr(
            [f"pow(coalesce({column}, {mean}) - {mean}, 2)" for column in lag_cols]
        )
        feature_exprs[f"rolling_mean_{window_size}"] = f"if({count} > 0, {mean}, NULL)"
        feature_exprs[f"rolling_std_{window_size}"] = (
            f"if({count} > 1, sqrt({sum_squares} / ({count} - {ddof})), 0D)"
        )

    features = df.withColumns(_columns(helper_exprs)).withColumns(
        calendar_columns("ts") | _columns(feature_exprs)
    )
    return features.drop(*helper_exprs, *map(past_column, spec.offsets))


def _columns(exprs: Mapping[str, str]) -> dict[str, Column]:
    return {name: F.expr(expr) for name, expr in exprs.items()}


def _sum_expr(terms: list[str]) -> str:
    """Build a balanced SQL sum of the terms, keeping the expression tree shallow for long windows."""
    mid = len(terms) // 2
    return f"({_sum_expr(terms[:mid])} + {_sum_expr(terms[mid:])})" if mid else terms[0]


def _partition_by_year(grid: DataFrame, lookback: int) -> DataFrame:
    """Add ``_slot`` and a ``_year`` partition key that limits each window partition to one year.

    The last ``lookback`` slots of each year are replicated into the next partition, as history only.
    """
    slot = col("_slot")
    years = sequence(year_of_slot(slot), year_of_slot(slot + lookback))
    return grid.withColumn("_slot", timestamp_to_slot("ts")).withColumn(
        "_year", explode(years)
    )


def _is_original_row() -> Column:
    """Return whether a row from :func:`_partition_by_year` is the original rather than a lookback copy."""
    return col("_year") == year_of_slot(col("_slot"))


def add_features(
    grid: DataFrame,
    spec: FeatureSpec,
    period: Period = ALL_TIME,
    *,
    series: str = "zone_id",
    value: str = "demand",
    count: int | None = None,
) -> DataFrame:
    """Return the grid rows in ``period`` with their features, using one shuffle and one sort.

    Only the required history is read. Time slots must be unique within each series.
    If the grid's row ``count`` is given, the number of partitions scales with it to bound task size.
    """
    df = _partition_by_year(
        grid.where(period.with_history(spec.reach).contains("ts")), spec.reach
    )
    if count:
        df = repartition_by_row_count(df, count, series, "_year")
    window_sql = f"PARTITION BY `{series}`, _year ORDER BY _slot"

    window_exprs, near_lag_exprs = {}, {}
    for lag in range(1, min(spec.reach, _MAX_NEAR_OFFSET) + 1):
        window_exprs[f"_age_{lag}"] = (
            f"coalesce(_slot - lag(_slot, {lag}) OVER ({window_sql}), 0)"
        )
        window_exprs[f"_value_{lag}"] = (
            f"double(lag(`{value}`, {lag}) OVER ({window_sql}))"
        )
    for offset in spec.offsets:
        if offset <= _MAX_NEAR_OFFSET:
            cases = " ".join(
                f"WHEN _age_{lag} = {offset} THEN _value_{lag}"
                for lag in range(offset, 0, -1)
            )
            near_lag_exprs[past_column(offset)] = f"CASE {cases} END"
        else:
            frame = f"RANGE BETWEEN {offset} PRECEDING AND {offset} PRECEDING"
            window_exprs[past_column(offset)] = (
                f"double(max(`{value}`) OVER ({window_sql} {frame}))"
            )

    lagged = df.withColumns(_columns(window_exprs)).where(
        _is_original_row() & period.contains("ts")
    )
    lagged = lagged.withColumns(_columns(near_lag_exprs))
    return features_from_lags(
        lagged.select(*grid.columns, *map(past_column, spec.offsets)), spec
    )


def extend_grid(
    grid: DataFrame, extra_rows: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Merge ``extra_rows`` and their columns into the grid on ``(zone_id, ts)`` so they also get features.

    Keys missing from the grid are added with null demand, so they do not affect other rows' features.
    The result is partitioned by zone, so :func:`add_features` can avoid another shuffle. If the grid's
    ``row_count`` is given, the number of partitions scales with it to bound task size.
    """
    combined = grid.unionByName(extra_rows, allowMissingColumns=True)
    combined = (
        repartition_by_row_count(combined, row_count, "zone_id")
        if row_count
        else combined.repartition("zone_id")
    )
    value_cols = combined.drop("zone_id", "ts").columns
    return combined.groupBy("zone_id", "ts").agg(
        *(F.max(column).alias(column) for column in value_cols)
    )


def drop_burn_in(features: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Drop rows whose longest lag is null, leaving the examples used for training."""
    return features.where(col(f"lag_{max(spec.lags)}").isNotNull())
