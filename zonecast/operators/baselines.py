"""Baseline forecasts for benchmarking trained models."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    sequence,
)

from zonecast.functions.clock import (
    SLOTS_PER_DAY,
    SLOTS_PER_WEEK,
    calendar_columns,
    timestamp_to_slot,
)
from zonecast.operators.skew import repartition_by_row_count
from zonecast.settings import FeatureSpec

BASELINES = ("naive", "moving_average", "seasonal")
MOVING_AVERAGE_LENGTH = 4
# Features used directly as the naive and moving-average forecasts.
BASELINE_FEATURES = FeatureSpec(lags=(1,), rolling=(MOVING_AVERAGE_LENGTH,))

_SEASONAL_KEYS = ["zone_id", "dayofweek", "time_slot_of_day"]


def fit_seasonal(training: DataFrame) -> DataFrame:
    """Compute mean demand by zone, weekday and time of day, along with the zone and global means.

    The result has at most 672 rows per zone, regardless of the length of the training period.
    """
    slot_totals = (
        training.withColumns(calendar_columns("ts"))
        .groupBy(*_SEASONAL_KEYS)
        .agg(F.count("*").alias("observations"), F.sum("demand").alias("total"))
    )
    zone_window = Window.partitionBy("zone_id")
    return slot_totals.select(
        *_SEASONAL_KEYS,
        "observations",
        (col("total") / col("observations")).alias("slot_mean"),
        (
            F.sum("total").over(zone_window) / F.sum("observations").over(zone_window)
        ).alias("zone_mean"),
        slot_totals.agg(F.sum("total") / F.sum("observations"))
        .scalar()
        .alias("global_mean"),
    )


def add_seasonal(
    df: DataFrame, lookup: DataFrame, *, count: int | None = None
) -> DataFrame:
    """Add the ``seasonal`` forecast and its ``seasonal_source`` from a :func:`fit_seasonal` lookup.

    A zone's missing week slots are first filled with the zone mean. This leaves a single join, which
    spreads each zone over 672 join keys. The lookup should be stored or checkpointed.
    If the row ``count`` is given, more rows or zones produce more partitions instead of larger ones.
    """
    week_slot = (col("dayofweek") * SLOTS_PER_DAY + col("time_slot_of_day")).alias(
        "week_slot"
    )
    slot_means = lookup.select(
        "zone_id",
        week_slot,
        col("slot_mean").alias("mean"),
        lit("slot").alias("source"),
    )
    missing_slots = array_except(
        sequence(lit(0), lit(SLOTS_PER_WEEK - 1)), collect_list(week_slot)
    )
    zone_fallbacks = lookup.groupBy("zone_id").agg(
        explode(missing_slots), F.max("zone_mean"), lit("zone")
    )
    global_mean = lookup.agg(F.max("global_mean")).scalar()

    keyed = df.withColumn(
        "week_slot", (timestamp_to_slot("ts") % SLOTS_PER_WEEK).cast("int")
    )
    means = slot_means.union(zone_fallbacks)
    join_keys = ["zone_id", "week_slot"]
    if count:
        total_rows = (
            count + lookup.select("zone_id").distinct().count() * SLOTS_PER_WEEK
        )
        keyed = repartition_by_row_count(keyed, total_rows, *join_keys)
        means = repartition_by_row_count(means, total_rows, *join_keys)
    return keyed.join(means, join_keys, "left").select(
        *df.columns,
        coalesce("mean", global_mean, lit(0.0)).alias("seasonal"),
        coalesce("source", lit("global")).alias("seasonal_source"),
    )


def add_baselines(
    features: DataFrame,
    lookup: DataFrame,
    window_size: int = MOVING_AVERAGE_LENGTH,
    *,
    count: int | None = None,
) -> DataFrame:
    """Add all three baseline forecasts. Requires ``lag_1`` and the rolling mean for ``window_size``."""
    baseline_cols = {
        "naive": col("lag_1"),
        "moving_average": col(f"rolling_mean_{window_size}"),
    }
    return add_seasonal(features.withColumns(baseline_cols), lookup, count=count)
