"""Input loaders shared by multiple jobs."""

from pyspark.sql import DataFrame, SparkSession

from zonecast.operators.audit import scored_forecasts
from zonecast.operators.features import add_features
from zonecast.periods import Period, in_any_period
from zonecast.settings import FeatureSpec, Settings
from zonecast.sources.tables import PREDICTION_LOG, ZONE_DEMAND


def read_champion_audit(
    spark: SparkSession, data_dir: str, settings: Settings, *periods: Period
) -> DataFrame:
    """Read the champion's logged forecasts that have actuals, deduplicated and optionally filtered to ``periods``."""
    return scored_forecasts(
        PREDICTION_LOG.read(spark, data_dir, *periods), settings.versions.champion
    )


def load_features(
    spark: SparkSession, data_dir: str, spec: FeatureSpec, *periods: Period
) -> DataFrame:
    """Load the grid rows for ``periods`` and add features, without shuffling the data between the periods."""
    grid = ZONE_DEMAND.read(
        spark, data_dir, *(period.with_history(spec.reach) for period in periods)
    )
    return add_features(grid, spec, count=grid.count()).where(
        in_any_period(periods, "ts")
    )
