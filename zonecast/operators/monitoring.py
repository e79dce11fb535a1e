"""Rolling error metrics and alerting.

An error series has one row per logged 15-minute interval, either for a whole model (summed over its zones
before windowing) or for one zone. Windows are row-based: missing intervals neither dilute the rolling
metrics nor end a streak.
"""

from collections.abc import Mapping
from dataclasses import replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    max_by,
    sqrt,
    struct,
    when,
)

from zonecast.functions.clock import truncate_to_day
from zonecast.functions.metrics import (
    METRIC_DIGITS,
    error_sums,
    merge_error_sums,
    percent,
    rounded_metrics,
)
from zonecast.functions.rounding import (
    FLOAT_TOLERANCE,
    round_half_even,
    remove_float_noise,
    zero_if_tiny,
)
from zonecast.operators import distributions
from zonecast.operators.series import Series
from zonecast.operators.skew import WHOLE_KEY, RunningAggregate, scan
from zonecast.periods import Period
from zonecast.session import checkpointed
from zonecast.settings import AlertPolicy, Calendar

TIME_COLUMN = "prediction_timestamp"
INTERVAL_KEY = ("model_version", TIME_COLUMN)
INTERVAL_SCHEMA = (
    "model_version string, prediction_timestamp timestamp_ntz, n bigint, abs_error_sum double, "
    "sq_error_sum double, error_sum double, total_actual bigint"
)


def interval_errors(audit_df: DataFrame) -> DataFrame:
    """Aggregate error sums per model and 15-minute interval. Supports streaming DataFrames."""
    return audit_df.groupBy(*INTERVAL_KEY).agg(*error_sums())


def merge_intervals(partial_sums_df: DataFrame) -> Series:
    """Merge partial aggregates from :func:`interval_errors` into one error series per model."""
    return _checkpoint_series(
        partial_sums_df.groupBy(*INTERVAL_KEY).agg(*merge_error_sums())
    )


def model_series(audit_df: DataFrame) -> Series:
    """Build the error series for each model."""
    return _checkpoint_series(interval_errors(audit_df))


def _checkpoint_series(intervals_df: DataFrame) -> Series:
    return Series.of(checkpointed(intervals_df), ["model_version"], TIME_COLUMN)


def zone_series(audit_df: DataFrame) -> Series:
    """Build per-zone error series from one model's audit log, with the same error sums as a model series."""
    error = col("predicted_demand") - col("actual_demand")
    sum_exprs = {
        "n": lit(1),
        "abs_error_sum": F.abs(error),
        "sq_error_sum": error * error,
        "error_sum": error,
    }
    return Series.of(
        audit_df.withColumns(sum_exprs).select("zone_id", TIME_COLUMN, *sum_exprs),
        ["zone_id"],
        TIME_COLUMN,
    )


def _interval_means() -> dict[str, Column]:
    sum_cols = {
        "mean_abs_error": "abs_error_sum",
        "mean_sq_error": "sq_error_sum",
        "mean_bias": "error_sum",
    }
    return {name: col(sum_col) / col("n") for name, sum_col in sum_cols.items()}


def _with_window_metrics(
    series: Series, window_sizes: Mapping[str, int], policy: AlertPolicy
) -> Series:
    """Add rolling MAE, RMSE and bias, weighting all rows equally.

    ``window_sizes`` maps a template for the three column names to the window size in rows.
    """
    finalizers = {"mae": lambda mean: mean, "rmse": sqrt, "bias": zero_if_tiny}
    mean_specs, metrics = {}, {}
    for template, window_size in window_sizes.items():
        for (metric, finalize), value in zip(
            finalizers.items(), _interval_means().values(), strict=True
        ):
            name = template.format(metric)
            mean_specs[name] = value, window_size
            metrics[name] = when(
                col("position") >= policy.min_intervals, finalize(col(name))
            )
    # Only per-zone series have enough rows in total to justify the larger query plan.
    return series.moving_means(
        mean_specs, in_stretches="zone_id" in series.by
    ).with_columns(metrics)


def with_rolling_errors(series: Series, policy: AlertPolicy) -> Series:
    """Add each row's ``position`` in its series and its ``rolling_`` MAE, RMSE and bias."""
    return _with_window_metrics(series, {"rolling_{}": policy.window}, policy)


def performance_series(series: Series, policy: AlertPolicy) -> DataFrame:
    """Return per-interval errors with rolling metrics over the short (24h) and long (3d) windows."""
    window_sizes = {"{}_24h": policy.window, "{}_3d": policy.long_window}
    interval_cols = [mean.alias(name) for name, mean in _interval_means().items()]
    rolling_cols = [
        template.format(metric)
        for template in window_sizes
        for metric in ("mae", "rmse", "bias")
    ]
    return _with_window_metrics(series, window_sizes, policy).rows.select(
        TIME_COLUMN, *interval_cols, "total_actual", *rolling_cols
    )


def _with_limit(series: Series, baseline: Column, policy: AlertPolicy) -> Series:
    return series.with_columns(
        {"baseline_mae": baseline, "alert_limit": policy.limit_factor * baseline}
    )


def with_validation_limit(
    series: Series, validation_period: Period, policy: AlertPolicy
) -> Series:
    """Add the validation-period ``baseline_mae`` and the ``alert_limit`` threshold derived from it.

    For a model-level series, a baseline configured in the policy takes precedence.
    """
    if policy.baseline_mae is not None and "zone_id" not in series.by:
        return with_fixed_limit(series, policy.baseline_mae, policy)
    aggregates = {
        f"validation_{column}": RunningAggregate(
            F.sum, when(validation_period.contains(TIME_COLUMN), col(column)), WHOLE_KEY
        )
        for column in ("abs_error_sum", "n")
    }
    return _with_limit(
        series.running(aggregates),
        col("validation_abs_error_sum") / col("validation_n"),
        policy,
    )


def with_fixed_limit(
    series: Series, baseline_mae: float | None, policy: AlertPolicy
) -> Series:
    """Like :func:`with_validation_limit`, but use the given MAE as the baseline."""
    return _with_limit(series, lit(baseline_mae).cast("double"), policy)


def with_median_limit(series: Series, policy: AlertPolicy) -> Series:
    """Like :func:`with_validation_limit`, but use a single model's median interval MAE as the baseline."""
    counts_df = distributions.value_counts(
        series.rows, _interval_means()["mean_abs_error"]
    )
    median = (
        distributions.add_cumulative_counts(counts_df)
        .agg(distributions.quantile(Fraction(1, 2)))
        .first()[0]
    )
    return with_fixed_limit(series, median, policy)


def _exceeds(mae: Column, threshold: Column) -> Column:
    return coalesce(mae > threshold + FLOAT_TOLERANCE, lit(False))


def with_alerts(series: Series, policy: AlertPolicy) -> DataFrame:
    """Add rolling errors, the ``streak`` of ``alert_limit`` breaches, and an ``alert`` flag for sustained ones.

    Warm-up rows contribute to the rolling error but never count as breaches.
    """
    position = col("position")
    is_breach = (position > policy.warm_up) & _exceeds(
        col("rolling_mae"), col("alert_limit")
    )
    last_non_breach = RunningAggregate(F.max, when(~is_breach, position).otherwise(0))
    streak = position - col("last_calm")
    rolling_df = (
        with_rolling_errors(series, policy).running({"last_calm": last_non_breach}).rows
    )
    return rolling_df.withColumns(
        {"streak": streak, "alert": streak >= policy.consecutive}
    )


def monitor_production(
    series: Series, calendar: Calendar, policy: AlertPolicy
) -> DataFrame:
    """Return the production rows of a series with alerts, using the validation-period threshold."""
    threshold_series = with_validation_limit(series, calendar.validation, policy)
    return with_alerts(
        threshold_series.where(calendar.live.contains(TIME_COLUMN)), policy
    )


def alert_series(monitored_df: DataFrame) -> DataFrame:
    """Select the published columns of a monitored model series: rolling errors, threshold and alerts."""
    rolling_cols = "rolling_mae", "rolling_rmse", "rolling_bias"
    return monitored_df.select(
        TIME_COLUMN, *rolling_cols, "baseline_mae", "alert_limit", "streak", "alert"
    )


def filter_alerts(monitored_df: DataFrame) -> DataFrame:
    """Return the intervals in which a model has an active alert."""
    return monitored_df.where("alert").select(
        TIME_COLUMN, "rolling_mae", "alert_limit", "streak"
    )


def alert_summary(monitored_df: DataFrame) -> DataFrame:
    """Summarise a model's alerts in one row: whether any fired, in how many intervals, and the first alert time."""
    return monitored_df.agg(
        count("*").alias("intervals"),
        F.max("baseline_mae").alias("baseline_mae"),
        F.max("alert_limit").alias("control_limit"),
        count_if("alert").alias("alert_intervals"),
        (count_if("alert") > 0).alias("degraded"),
        F.min(when(col("alert"), col(TIME_COLUMN))).alias("first_alert"),
    )


def zone_alert_episodes(monitored_df: DataFrame, policy: AlertPolicy) -> DataFrame:
    """Return one row for each streak of breaches in a zone that lasted long enough to raise an alert."""
    streaks = monitored_df.where(col("streak") > 0).groupBy("zone_id", "last_calm")
    episodes_df = streaks.agg(
        F.min(TIME_COLUMN).alias("started_at"),
        F.min(when(col("alert"), col(TIME_COLUMN))).alias("alerted_at"),
        F.max(TIME_COLUMN).alias("ended_at"),
        count("*").alias("intervals"),
        F.max("rolling_mae").alias("peak_mae"),
        F.max("alert_limit").alias("alert_limit"),
    )
    return episodes_df.where(col("intervals") >= policy.consecutive).drop("last_calm")


def find_worst_window(
    series: Series, calendar: Calendar, policy: AlertPolicy
) -> DataFrame:
    """Return one row describing a model's peak rolling MAE in production, taking the earliest on ties."""
    threshold_series = with_validation_limit(series, calendar.validation, policy)
    # Keep pre-production rows as a separate series so the threshold is available even with no production rows.
    split_series = replace(
        threshold_series.with_columns({"live": calendar.live.contains(TIME_COLUMN)}),
        by=[*series.by, "live"],
    )

    mae = col("rolling_mae")
    is_eligible = col("live") & (col("position") > policy.warm_up) & mae.isNotNull()
    peak = F.min(when(is_eligible, struct(-remove_float_noise(mae), TIME_COLUMN, mae)))
    baseline = F.max("baseline_mae")
    return with_rolling_errors(split_series, policy).rows.agg(
        baseline.alias("baseline_mae"),
        F.max("alert_limit").alias("alert_limit"),
        peak["rolling_mae"].alias("peak_mae"),
        peak[TIME_COLUMN].alias("peak_at"),
        percent(peak["rolling_mae"] - baseline, baseline).alias("above_baseline_pct"),
    )


def health_summary(
    audit_df: DataFrame, calendar: Calendar, policy: AlertPolicy
) -> DataFrame:
    """Return one health record from a model's production audit rows, or from all rows if there are none yet.

    Unlike an alert, the ``DEGRADED`` status needs only a single rolling MAE above the threshold.
    """
    is_live = calendar.live.contains(TIME_COLUMN)
    series = with_validation_limit(
        model_series(audit_df), calendar.validation, policy
    ).running(
        {
            "total_predictions": RunningAggregate(F.sum, col("n"), WHOLE_KEY),
            "went_live": RunningAggregate(F.max, is_live, WHOLE_KEY),
        }
    )
    current_series = series.where(is_live | ~col("went_live")).running(
        {"intervals": RunningAggregate(F.sum, lit(1), WHOLE_KEY)}
    )
    is_eligible = (col("position") > policy.warm_up) | (
        col("intervals") <= policy.warm_up
    )
    totals_df = with_rolling_errors(current_series, policy).rows.agg(
        *merge_error_sums(),
        coalesce(F.max("total_predictions"), lit(0)).alias("total_predictions"),
        F.max(TIME_COLUMN).alias("latest_timestamp"),
        max_by("rolling_mae", TIME_COLUMN).alias("latest_rolling_mae"),
        F.max(when(is_eligible, col("rolling_mae"))).alias("peak_rolling_mae"),
        F.max("alert_limit").alias("threshold_mae"),
    )

    last_seen_df = audit_df.groupBy("zone_id").agg(
        F.max(TIME_COLUMN).alias(TIME_COLUMN)
    )
    zone_count_df = last_seen_df.agg(
        when(count_if(is_live) > 0, count_if(is_live)).otherwise(count("*"))
    )
    is_degraded = _exceeds(col("peak_rolling_mae"), col("threshold_mae"))
    mae_cols = ("latest_rolling_mae", "peak_rolling_mae", "threshold_mae")
    return totals_df.select(
        "total_predictions",
        zone_count_df.scalar().alias("zones"),
        "latest_timestamp",
        *rounded_metrics(),
        *(round_half_even(col(name), METRIC_DIGITS).alias(name) for name in mae_cols),
        when(is_degraded, "DEGRADED").otherwise("HEALTHY").alias("status"),
    )


def serving_series(
    intervals_df: DataFrame, history_df: DataFrame, policy: AlertPolicy
) -> DataFrame:
    """Filter :func:`interval_errors` to the version serving at each timestamp and add ``rolling_mae``.

    ``history_df`` records the ``model_version`` (null for none) deployed at each distinct ``served_from``.
    The result is a single series, so windows do not reset when the model changes.
    """
    deployments_df = history_df.select(
        col("served_from").alias(TIME_COLUMN),
        struct("served_from", "model_version").alias("term"),
    )
    events_df = intervals_df.unionByName(deployments_df, allowMissingColumns=True)
    filled_df = scan(
        events_df,
        [],
        [TIME_COLUMN, isnull("term")],
        {"serving": RunningAggregate(F.max, col("term"))},
    )
    served_df = filled_df.where(col("model_version") == col("serving.model_version"))
    series_df = checkpointed(
        served_df.select(
            *intervals_df.columns, "serving.served_from", lit(0).alias("whole")
        )
    )
    return with_rolling_errors(
        Series.of(series_df, ["whole"], TIME_COLUMN), policy
    ).rows.drop("whole")


def health_by_serving_period(
    series_df: DataFrame,
    history_df: DataFrame,
    baseline_mae: Column,
    policy: AlertPolicy,
) -> DataFrame:
    """Return a health record per serving period of a :func:`serving_series`. Status is null without a peak or threshold."""
    peak = col("peak_rolling_mae")
    threshold = col("threshold_mae")
    mae_after_warm_up = when(col("position") > policy.warm_up, col("rolling_mae"))
    serving_periods = history_df.unionByName(
        series_df, allowMissingColumns=True
    ).groupBy("served_from", "model_version")
    totals_df = serving_periods.agg(
        *merge_error_sums(), F.max(mae_after_warm_up).alias("peak_rolling_mae")
    )
    status = when(_exceeds(peak, threshold), "DEGRADED").when(
        peak.isNotNull() & threshold.isNotNull(), "HEALTHY"
    )
    return totals_df.withColumn(
        "threshold_mae", policy.limit_factor * baseline_mae
    ).select(
        "served_from",
        "model_version",
        "n",
        *rounded_metrics(),
        *(
            round_half_even(col(name), METRIC_DIGITS).alias(name)
            for name in ("peak_rolling_mae", "threshold_mae")
        ),
        status.alias("status"),
    )


def daily_errors(
    series: Series, validation_period: Period, policy: AlertPolicy
) -> DataFrame:
    """Compute a model's daily MAE and flag days above the validation-period threshold as ``degraded``."""
    mae = F.sum("abs_error_sum") / F.sum("n")
    daily_groups = with_validation_limit(
        series, validation_period, policy
    ).rows.groupBy(*series.by, truncate_to_day(TIME_COLUMN).alias("demand_date"))
    return daily_groups.agg(
        mae.alias("mae"), _exceeds(mae, F.max("alert_limit")).alias("degraded")
    )
