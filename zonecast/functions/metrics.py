"""Forecast accuracy metrics built from additive sums, which can be pre-aggregated and rolled up to any grain."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sqrt, try_divide, when

from zonecast.functions.rounding import round_half_even

METRIC_DIGITS = 4
# Maps each metric's column name to its label in reports and the model registry.
METRIC_LABELS = {"mae": "MAE", "rmse": "RMSE", "bias": "Bias", "wape": "WAPE"}


def clip_to_non_negative(forecast: Column) -> Column:
    """Clip negative forecasts to zero, as demand cannot be negative. Nulls are preserved."""
    return when(forecast < 0, 0.0).otherwise(forecast)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is zero."""
    return try_divide(100.0 * numerator, denominator)


def error_sums(
    forecast_col: str = "predicted_demand", actual_col: str = "actual_demand"
) -> list[Column]:
    """Return the aggregates needed to derive every metric, ignoring rows where either value is null."""
    error = clip_to_non_negative(col(forecast_col)) - col(actual_col)
    return [
        count(error).alias("n"),
        F.sum(F.abs(error)).alias("abs_error_sum"),
        F.sum(error * error).alias("sq_error_sum"),
        F.sum(error).alias("error_sum"),
        F.sum(when(error.isNotNull(), col(actual_col))).alias("total_actual"),
    ]


def merge_error_sums(condition: Column | None = None) -> list[Column]:
    """Return aggregates that roll up :func:`error_sums` rows, optionally filtered by ``condition``."""

    def sum_column(name: str) -> Column:
        return F.sum(name if condition is None else when(condition, col(name)))

    sum_cols = ("abs_error_sum", "sq_error_sum", "error_sum", "total_actual")
    return [
        coalesce(sum_column("n"), lit(0)).alias("n"),
        *(sum_column(name).alias(name) for name in sum_cols),
    ]


def rounded_metrics() -> list[Column]:
    """Compute rounded MAE, RMSE, bias and WAPE from :func:`error_sums`. All are null if there are no forecasts."""
    n = col("n")
    abs_error_sum = col("abs_error_sum")
    total_actual = col("total_actual")
    metrics = {
        "mae": try_divide(abs_error_sum, n),
        "rmse": sqrt(try_divide("sq_error_sum", n)),
        "bias": try_divide("error_sum", n),
        "wape": when(total_actual > 0, abs_error_sum / total_actual).when(n > 0, 0.0),
    }
    return [
        round_half_even(value, METRIC_DIGITS).alias(name)
        for name, value in metrics.items()
    ]
