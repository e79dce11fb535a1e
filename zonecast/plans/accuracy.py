"""Jobs that measure the accuracy of logged forecasts. All of them deduplicate the log rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from zonecast.operators import accuracy
from zonecast.operators.audit import to_grid_cells, logged_forecasts, scored_forecasts
from zonecast.operators.baselines import (
    BASELINE_FEATURES,
    BASELINES,
    add_baselines,
    fit_seasonal,
)
from zonecast.operators.features import add_features, drop_burn_in, extend_grid
from zonecast.operators.ranking import high_demand_zones
from zonecast.plans.inputs import read_champion_audit
from zonecast.session import checkpointed
from zonecast.settings import DEFAULTS, Settings
from zonecast.sources.tables import PREDICTION_LOG, ZONE_DEMAND


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model version's overall accuracy and its number of forecasts with pending actuals."""
    return accuracy.audit_metrics(
        logged_forecasts(PREDICTION_LOG.read(spark, data_dir)), by=["model_version"]
    )


def subgroup_metrics(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down the champion's test accuracy by high- and low-demand zones and by peak and off-peak hours."""
    audit = read_champion_audit(spark, data_dir, settings, settings.calendar.test)
    high_zones = high_demand_zones(
        ZONE_DEMAND.read(spark, data_dir, settings.calendar.fit), settings.gate
    )
    return accuracy.subgroup_metrics(audit, high_zones, settings.gate).drop(
        "total_demand"
    )


def zone_model_comparison(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the champion's accuracy with the baselines for each zone over the test period."""
    test_period = settings.calendar.test
    grid = ZONE_DEMAND.read(
        spark, data_dir, test_period.with_history(BASELINE_FEATURES.reach)
    )
    series = extend_grid(
        grid, to_grid_cells(read_champion_audit(spark, data_dir, settings, test_period))
    )
    features = drop_burn_in(add_features(series, BASELINE_FEATURES), BASELINE_FEATURES)
    seasonal_lookup = checkpointed(
        fit_seasonal(ZONE_DEMAND.read(spark, data_dir, settings.calendar.train))
    )
    return accuracy.compare_zones(
        add_baselines(
            features.where(col("actual_demand").isNotNull()), seasonal_lookup
        ),
        BASELINES,
    )


def benchmark_vs_production(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the champion's validation accuracy with its production accuracy."""
    periods = settings.calendar.validation, settings.calendar.production
    return accuracy.compare_validation_to_production(
        read_champion_audit(spark, data_dir, settings, *periods), *periods
    )


def holdout_error_distribution(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the exact distribution of each version's absolute errors over the production holdout period."""
    prediction_log = PREDICTION_LOG.read(
        spark, data_dir, settings.calendar.production_holdout
    )
    return accuracy.error_distribution(scored_forecasts(prediction_log))


def approx_error_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily quartiles of each version's absolute errors, with a rank error of at most 0.1%."""
    return accuracy.approx_daily_error_distribution(
        scored_forecasts(PREDICTION_LOG.read(spark, data_dir))
    )
