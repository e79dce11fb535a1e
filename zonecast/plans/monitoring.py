"""Jobs that monitor the champion's logged forecast error over time and detect degradation.

By default, they monitor the version configured in the settings. If ``registry_dir`` is given, they monitor
that registry's current champion and use its registered MAE as the baseline.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by

from zonecast.errors import MissingInputError
from zonecast.operators import monitoring
from zonecast.operators.audit import scored_forecasts
from zonecast.operators.registry import registered_mae
from zonecast.plans.inputs import read_champion_audit
from zonecast.session import checkpointed, create_literal_df
from zonecast.settings import DEFAULTS, Settings
from zonecast.sources.model_registry import ModelRegistry
from zonecast.sources.tables import PREDICTION_LOG
from zonecast.sources.workspace import Workspace


def _resolve_champion_settings(
    spark: SparkSession, data_dir: str, registry_dir: str | None, settings: Settings
) -> Settings:
    """Return the settings for monitoring the registry's champion.

    Raises ``MissingInputError`` if the champion has no scored forecasts, so it is not falsely reported as healthy.
    """
    if registry_dir is None:
        return settings
    champion = ModelRegistry(Workspace(spark, registry_dir)).champion()
    settings = settings.watching(champion.model_version, registered_mae(champion))
    if read_champion_audit(spark, data_dir, settings).isEmpty():
        raise MissingInputError(
            f"the champion {champion.model_version} has logged no forecasts in {data_dir}"
        )
    return settings


def _read_validation_and_production(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return read_champion_audit(
        spark, data_dir, settings, settings.calendar.validation, settings.calendar.live
    )


def rolling_performance(
    spark: SparkSession,
    data_dir: str,
    *,
    registry_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the champion's system-wide production error over rolling 24-hour and 3-day windows."""
    settings = _resolve_champion_settings(spark, data_dir, registry_dir, settings)
    series = monitoring.model_series(
        read_champion_audit(spark, data_dir, settings, settings.calendar.live)
    )
    return monitoring.performance_series(series, settings.alerts)


def zone_rolling_performance(
    spark: SparkSession,
    data_dir: str,
    *,
    registry_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the champion's rolling 24-hour production error per zone."""
    settings = _resolve_champion_settings(spark, data_dir, registry_dir, settings)
    series = monitoring.zone_series(
        read_champion_audit(spark, data_dir, settings, settings.calendar.live)
    )
    rolling_series = monitoring.with_rolling_errors(series, settings.alerts)
    return rolling_series.rows.select(
        "zone_id", "prediction_timestamp", "rolling_mae", "rolling_rmse", "rolling_bias"
    )


def sustained_degradation(
    spark: SparkSession,
    data_dir: str,
    *,
    registry_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """List the timestamps at which the rolling error has exceeded the threshold long enough to trigger retraining."""
    settings = _resolve_champion_settings(spark, data_dir, registry_dir, settings)
    series = monitoring.model_series(
        _read_validation_and_production(spark, data_dir, settings)
    )
    return monitoring.filter_alerts(
        monitoring.monitor_production(series, settings.calendar, settings.alerts)
    )


def peak_rolling_error(
    spark: SparkSession,
    data_dir: str,
    *,
    registry_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find the champion's peak rolling 24-hour error in production and compare it with the alert threshold."""
    settings = _resolve_champion_settings(spark, data_dir, registry_dir, settings)
    series = monitoring.model_series(
        _read_validation_and_production(spark, data_dir, settings)
    )
    return monitoring.find_worst_window(series, settings.calendar, settings.alerts)


def zone_degradation_episodes(
    spark: SparkSession,
    data_dir: str,
    *,
    registry_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find the periods in which each zone's error stayed above the threshold derived from its validation error."""
    settings = _resolve_champion_settings(spark, data_dir, registry_dir, settings)
    series = monitoring.zone_series(
        _read_validation_and_production(spark, data_dir, settings)
    )
    flagged_series = monitoring.monitor_production(
        series, settings.calendar, settings.alerts
    )
    return monitoring.zone_alert_episodes(flagged_series, settings.alerts)


def monitoring_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    registry_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return one health record for the champion: accuracy, latest and peak rolling error, and status."""
    settings = _resolve_champion_settings(spark, data_dir, registry_dir, settings)
    return monitoring.health_summary(
        read_champion_audit(spark, data_dir, settings),
        settings.calendar,
        settings.alerts,
    )


def performance_review(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    registry_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Check the full audit log against a threshold based on its median error, and report if retraining is needed.

    No validation period is required and no warm-up intervals are excluded. Also writes the rolling series.
    """
    settings = _resolve_champion_settings(spark, data_dir, registry_dir, settings)
    policy = replace(settings.alerts, warm_up=0)
    series = monitoring.model_series(read_champion_audit(spark, data_dir, settings))
    flagged_series = monitoring.with_alerts(
        monitoring.with_median_limit(series, policy), policy
    )
    alerts_df = Workspace(spark, output_dir).write(
        "review_series", monitoring.alert_series(flagged_series)
    )
    return monitoring.alert_summary(alerts_df)


def _read_serving_history(
    spark: SparkSession, registry_dir: str | None, settings: Settings
) -> DataFrame:
    """Return the ``model_version`` that started serving at each ``served_from``, or null if there was no champion."""
    if registry_dir is None:
        history = [
            {"served_from": start, "model_version": version}
            for start, version in settings.versions.history
        ]
        return create_literal_df(
            spark, history, "served_from timestamp_ntz, model_version string"
        )
    serving_periods = checkpointed(
        ModelRegistry(Workspace(spark, registry_dir)).past_champions()
    )
    if serving_periods.isEmpty():
        raise MissingInputError(
            f"the registry in {registry_dir} has never named a champion"
        )
    starts = serving_periods.select(
        col("started_at").alias("served_from"), "model_version", "start_event_id"
    )
    ends = serving_periods.select(col("ended_at").alias("served_from")).dropna()
    changes = starts.unionByName(ends, allowMissingColumns=True).groupBy("served_from")
    return changes.agg(max_by("model_version", "start_event_id").alias("model_version"))


def serving_model_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    registry_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return one health record per serving period, across promotions and rollbacks.

    Serving periods come from the registry if given, otherwise from the settings. All use the threshold from the
    first champion's validation period. Also writes the rolling series, with the serving version at each timestamp.
    """
    history = _read_serving_history(spark, registry_dir, settings)
    policy = settings.alerts
    intervals = checkpointed(
        monitoring.interval_errors(
            scored_forecasts(PREDICTION_LOG.read(spark, data_dir))
        )
    )
    series = Workspace(spark, output_dir).write(
        "serving_series", monitoring.serving_series(intervals, history, policy)
    )

    first_champion_errors = intervals.where(
        col("model_version") == settings.versions.champion
    )
    validation_df = first_champion_errors.where(
        settings.calendar.validation.contains(monitoring.TIME_COLUMN)
    )
    baseline = coalesce(
        lit(policy.baseline_mae),
        validation_df.agg(F.sum("abs_error_sum") / F.sum("n")).scalar(),
    )
    return monitoring.health_by_serving_period(
        series, history.dropna(), baseline, policy
    )
