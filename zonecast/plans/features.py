"""Jobs that build and validate the model's features."""

from pyspark.sql import DataFrame, SparkSession

from zonecast.operators import feature_audits
from zonecast.operators.features import add_features, drop_burn_in
from zonecast.operators.grid import split_by_time
from zonecast.operators.profiling import count_missing_values
from zonecast.periods import Period
from zonecast.plans.inputs import load_features
from zonecast.settings import DEFAULTS, Settings
from zonecast.sources.tables import ZONE_DEMAND
from zonecast.sources.workspace import Workspace


def chronological_split(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split the grid by time into the calendar's training, validation and test sets."""
    splits = settings.calendar.splits
    return split_by_time(ZONE_DEMAND.read(spark, data_dir, *splits.values()), splits)


def feature_table(
    spark: SparkSession,
    data_dir: str,
    *,
    keep_burn_in: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build features for every zone and 15-minute interval whose longest lag (one week by default) is available."""
    features = add_features(ZONE_DEMAND.read(spark, data_dir), settings.features)
    return features if keep_burn_in else drop_burn_in(features, settings.features)


def next_month_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    month: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build a new month's features using a one-week lookback, and write them with a missing-value report."""
    month = month or settings.calendar.production_month
    workspace = Workspace(spark, output_dir)
    features = load_features(spark, data_dir, settings.features, Period.month(month))
    saved_features = workspace.write(f"features/month={month}", features)
    workspace.write(
        f"missing_features/month={month}",
        count_missing_values(saved_features, settings.features.names),
    )
    return saved_features


def leakage_audit(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check for data leakage by perturbing demand from the test period onward and comparing feature values."""
    spec = settings.features
    return feature_audits.check_leakage(
        ZONE_DEMAND.read(spark, data_dir),
        lambda grid: add_features(grid, spec),
        spec.history_names,
        cutoff=settings.calendar.test.start,
    )


def lag_alignment_audit(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find where gaps would make row-based lags differ from time-based lags."""
    return feature_audits.check_lag_alignment(
        ZONE_DEMAND.read(spark, data_dir), settings.features.lags
    )
