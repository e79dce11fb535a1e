"""Streaming jobs that process all available input and return their output table.

Rerunning a job with the same output directory resumes it from its checkpoint. Order-independent streams
read the input table directly. Streams that need time-ordered input consume a replay of it, unless ``live``
indicates that its files arrive in order, in which case each run processes only the new files.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from zonecast.operators.audit import union_attempts_and_actuals
from zonecast.periods import Period
from zonecast.plans.development import workspace_with_champion
from zonecast.settings import DEFAULTS, Settings
from zonecast.sources.tables import (
    PREDICTION_LOG,
    RECEIVED_TRIPS,
    REGISTRY_EVENTS,
    RERUN_FORECASTS,
    ZONE_DEMAND,
)
from zonecast.sources.workspace import Workspace
from zonecast.streaming.continual import ContinualLearning
from zonecast.streaming.features import LiveFeatures, LiveForecastAudit
from zonecast.streaming.monitors import (
    DailyDriftMonitor,
    DegradationMonitor,
    DelayedActualsJob,
    ServingModelTracker,
)
from zonecast.streaming.trips import (
    FinalizedGrid,
    LiveCounts,
    MovingAverageAudit,
    SettledCounts,
)


def _delivery_boundaries(period: Period, delivery_days: int) -> list[datetime]:
    """Return the interior boundaries that split ``period`` into replay batches of ``delivery_days`` days."""
    return [
        period.start + timedelta(days=day)
        for day in range(delivery_days, (period.end - period.start).days, delivery_days)
    ]


def stream_demand_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain request counts per zone and 15-minute interval from the trip feed, updating them for late trips."""
    job = LiveCounts(Workspace(spark, output_dir), settings.calendar.all_months)
    return job.catch_up(RECEIVED_TRIPS.stream(spark, data_dir))


def _run_trip_feed(
    job: SettledCounts, data_dir: str, live: bool, boundaries: list[datetime]
) -> DataFrame:
    """Run ``job`` on the trip feed. A live feed leaves its last intervals open; a bounded replay finalizes them."""
    if live:
        return job.catch_up(RECEIVED_TRIPS.stream(job.spark, data_dir))
    job.replay(RECEIVED_TRIPS.read(job.spark, data_dir), "received_at", boundaries)
    return job.close()


def stream_settled_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    live: bool = False,
    delivery_days: int = 20,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append final request counts one hour after each 15-minute interval ends, and quarantine later arrivals."""
    months = settings.calendar.all_months
    job = SettledCounts(Workspace(spark, output_dir), months.onward())
    return _run_trip_feed(
        job, data_dir, live, _delivery_boundaries(months, delivery_days)
    )


def stream_closed_grid(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    live: bool = False,
    delivery_days: int = 20,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Emit zero-filled counts once per 15-minute interval, and quarantine trips past the allowed lateness."""
    months = settings.calendar.all_months
    return _run_trip_feed(
        FinalizedGrid(Workspace(spark, output_dir), months),
        data_dir,
        live,
        _delivery_boundaries(months, delivery_days),
    )


def stream_trips_to_forecasts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain an audited moving-average forecast per zone from the trip feed, updating it for late trips."""
    job = MovingAverageAudit(Workspace(spark, output_dir), settings.calendar.all_months)
    return job.catch_up(RECEIVED_TRIPS.stream(spark, data_dir))


def stream_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    live: bool = False,
    delivery_days: int = 20,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Retain a week of history per zone and append the model's features as each 15-minute interval arrives."""
    job = LiveFeatures(Workspace(spark, output_dir), settings.features)
    if live:
        return job.catch_up(ZONE_DEMAND.stream(spark, data_dir))
    return job.replay(
        ZONE_DEMAND.read(spark, data_dir),
        "ts",
        _delivery_boundaries(settings.calendar.all_months, delivery_days),
    )


def stream_forecast_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    live: bool = False,
    delivery_days: int = 3,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Log streaming forecasts for the test period using the champion stored in the output directory."""
    test_period = settings.calendar.test
    spec = settings.features
    job = LiveForecastAudit(
        workspace_with_champion(spark, data_dir, output_dir, settings),
        spec,
        test_period,
    )
    if live:
        return job.catch_up(ZONE_DEMAND.stream(spark, data_dir))
    history = ZONE_DEMAND.read(spark, data_dir, test_period.with_history(spec.reach))
    return job.replay(history, "ts", _delivery_boundaries(test_period, delivery_days))


def stream_delayed_actuals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join streams of forecasts and actuals into one audit table, regardless of arrival order."""
    forecasts_and_actuals = union_attempts_and_actuals(
        RERUN_FORECASTS.stream(spark, data_dir), ZONE_DEMAND.stream(spark, data_dir)
    )
    return DelayedActualsJob(Workspace(spark, output_dir)).catch_up(
        forecasts_and_actuals
    )


def stream_degradation_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Track the champion's rolling error from the prediction log and alert when it stays above the threshold."""
    return DegradationMonitor(Workspace(spark, output_dir), settings).catch_up(
        PREDICTION_LOG.stream(spark, data_dir)
    )


def stream_daily_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute daily drift scores for incoming production demand against the fixed training distribution."""
    calendar = settings.calendar
    training_demand = ZONE_DEMAND.read(spark, data_dir, calendar.fit)
    job = DailyDriftMonitor(
        Workspace(spark, output_dir), training_demand, calendar.live, settings.drift
    )
    return job.catch_up(ZONE_DEMAND.stream(spark, data_dir))


def stream_registry_champions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Consume registry events and track each deployment's current serving model."""
    return ServingModelTracker(Workspace(spark, output_dir)).catch_up(
        REGISTRY_EVENTS.stream(spark, data_dir)
    )


def continual_learning_loop(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    live: bool = False,
    delivery_days: int = 7,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run continual learning on production data: forecast, monitor, retrain on alerts, gate and promote models.

    The loop starts from the champion stored in the output directory. The returned audit table shows which
    version served each 15-minute interval; the registry and its lineage record the reasons.
    """
    job = ContinualLearning(
        workspace_with_champion(spark, data_dir, output_dir, settings), settings
    )
    if live:
        job.catch_up(ZONE_DEMAND.stream(spark, data_dir))
    else:
        job.replay(
            ZONE_DEMAND.read(spark, data_dir),
            "ts",
            _delivery_boundaries(settings.calendar.production, delivery_days),
        )
    job.models.write_lineage()
    return job.result()
