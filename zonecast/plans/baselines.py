"""Jobs that fit, apply and compare the baseline forecasting models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from zonecast.operators.accuracy import compare_models
from zonecast.operators.baselines import (
    BASELINE_FEATURES,
    BASELINES,
    add_baselines,
    fit_seasonal,
)
from zonecast.operators.features import add_features, drop_burn_in
from zonecast.operators.grid import (
    count_requests,
    fill_grid,
    filter_requests,
    split_by_time,
)
from zonecast.periods import Period
from zonecast.plans.inputs import load_features
from zonecast.session import checkpointed
from zonecast.settings import DEFAULTS, Settings
from zonecast.sources.tables import DELIVERED_TRIPS, ZONE_DEMAND
from zonecast.sources.workspace import Workspace


def seasonal_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit and write the seasonal baseline: mean demand by zone, weekday and time of day, with fallbacks."""
    train_df = ZONE_DEMAND.read(spark, data_dir, settings.calendar.train)
    return Workspace(spark, output_dir).write("seasonal_lookup", fit_seasonal(train_df))


def baseline_forecasts(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast every 15-minute interval after the training period with the three baselines."""
    train_period = settings.calendar.train
    lookup = checkpointed(fit_seasonal(ZONE_DEMAND.read(spark, data_dir, train_period)))
    forecasts = add_baselines(
        load_features(spark, data_dir, BASELINE_FEATURES, Period(train_period.end)),
        lookup,
    )
    return forecasts.select(*ZONE_DEMAND.types, *BASELINES, "seasonal_source")


def baseline_benchmark(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the three baselines on the validation and test splits, using rows that all of them can forecast."""
    calendar = settings.calendar

    def load_examples(period: Period) -> DataFrame:
        return drop_burn_in(
            load_features(spark, data_dir, BASELINE_FEATURES, period), BASELINE_FEATURES
        )

    lookup = checkpointed(fit_seasonal(load_examples(calendar.train)))
    eval_df = split_by_time(
        load_examples(calendar.validation.through(calendar.test)),
        calendar.unseen_splits,
    )
    return compare_models(add_baselines(eval_df, lookup), BASELINES, by=["split"])


def trips_to_baseline_scores(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the end-to-end pipeline from one month of raw trips to baseline metrics for the test period."""
    calendar = settings.calendar
    trips = DELIVERED_TRIPS.read(spark, data_dir).where(
        col("source_month") == calendar.first_month
    )
    counts = checkpointed(
        count_requests(filter_requests(trips, Period.month(calendar.first_month)))
    )
    lookup = checkpointed(fit_seasonal(fill_grid(counts, calendar.fit, zones=counts)))
    grid = fill_grid(
        counts, calendar.test.with_history(BASELINE_FEATURES.reach), zones=counts
    )
    return compare_models(
        add_baselines(add_features(grid, BASELINE_FEATURES, calendar.test), lookup),
        BASELINES,
    )
