"""Jobs that measure feature drift relative to the model's training period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from zonecast.operators import drift, monitoring
from zonecast.plans.inputs import read_champion_audit, load_features
from zonecast.settings import DEFAULTS, FeatureSpec, Settings
from zonecast.sources.tables import ZONE_DEMAND
from zonecast.sources.workspace import Workspace


def drift_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute and write drift metrics between training and production for each monitored feature."""
    periods = settings.calendar.fit, settings.calendar.production
    features = load_features(spark, data_dir, settings.features, *periods)
    report = drift.report(features, settings.drift.monitored, *periods, settings.drift)
    saved_report = Workspace(spark, output_dir).write("drift_report", report)
    return saved_report.select(
        "feature", "psi", "psi_status", "ks_statistic", "ks_p_value"
    )


def drift_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the production month's overall drift status and write it alongside the per-feature report."""
    workspace = Workspace(spark, output_dir)
    drift_report(spark, data_dir, workspace.root, settings=settings)
    periods = settings.calendar.fit, settings.calendar.production
    grid = ZONE_DEMAND.read(spark, data_dir, *periods)
    summary = drift.overall_verdict(
        workspace.read("drift_report"), grid, *periods, settings.drift
    )
    return workspace.write("drift_verdict", summary).drop(
        "reference_period", "current_period"
    )


def _history_feature_values(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    periods = settings.calendar.fit, settings.calendar.production
    features = load_features(spark, data_dir, settings.features, *periods)
    return drift.unpivot_features(
        features, settings.features.history_names, *periods, drift.VALUE_DIGITS
    )


def feature_ks_tests(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run a Kolmogorov-Smirnov (KS) test between training and production for each demand history feature."""
    values = _history_feature_values(spark, data_dir, settings)
    distances = drift.ks_distances(
        values, settings.features.history_names, settings.drift
    )
    return drift.with_ks_verdict(distances, settings.drift).select(
        "feature",
        "reference_rows",
        "current_rows",
        "ks_statistic",
        "p_value",
        "is_drift",
    )


def approx_drift_report(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate drift for each demand history feature, with a KS statistic error of at most 0.005."""
    values = _history_feature_values(spark, data_dir, settings)
    return drift.screen_features(
        values, settings.features.history_names, settings.drift
    )


def psi_bins(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each bin's contribution to feature PSI between the training and test periods."""
    periods = (settings.calendar.fit, settings.calendar.test)
    feature_names = settings.drift.inspected
    features = load_features(spark, data_dir, settings.features, *periods)
    values = drift.unpivot_features(features, feature_names, *periods)
    return drift.bin_table(
        drift.compare_features(values, feature_names, settings.drift)
    )


def zone_drift(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure drift in each zone's demand distribution between training and production."""
    periods = settings.calendar.fit, settings.calendar.production
    return drift.compare_zones(
        ZONE_DEMAND.read(spark, data_dir, *periods), *periods, settings.drift
    )


def daily_drift_vs_error(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join PSI and MAE for each production day to distinguish data drift from model degradation."""
    calendar = settings.calendar
    spec = FeatureSpec(lags=(1,), rolling=())
    reference = drift.BinnedReference.fit(
        load_features(spark, data_dir, spec, calendar.fit), "lag_1", settings.drift
    )
    daily_psi = reference.daily_psi(
        load_features(spark, data_dir, spec, calendar.production), "lag_1"
    )

    audit = read_champion_audit(
        spark, data_dir, settings, calendar.validation, calendar.production
    )
    daily_errors = monitoring.daily_errors(
        monitoring.model_series(audit), calendar.validation, settings.alerts
    )
    has_drift = (col("psi") >= settings.drift.significant_psi).alias("data_drift")
    return daily_psi.join(daily_errors, "demand_date", "left").select(
        "demand_date",
        "psi",
        "mae",
        has_drift,
        coalesce("degraded", lit(False)).alias("degraded"),
    )
