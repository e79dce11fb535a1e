"""Forecast accuracy: overall and subgroup metrics, model comparisons and error distributions."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    hour,
    inline,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from zonecast.functions.clock import truncate_to_day
from zonecast.functions.metrics import (
    METRIC_DIGITS,
    METRIC_LABELS,
    error_sums,
    merge_error_sums,
    percent,
    rounded_metrics,
)
from zonecast.functions.rounding import round_half_even, round_to_hundredths
from zonecast.operators import distributions
from zonecast.operators.ranking import flag_high_demand
from zonecast.periods import Period
from zonecast.session import create_literal_df
from zonecast.settings import GatePolicy

SUBGROUPS = (
    "Overall",
    "High-Demand Zones",
    "Low-Demand Zones",
    "Peak Hours",
    "Off-Peak Hours",
)
QUARTILES = {
    "q1_error": Fraction(1, 4),
    "median_error": Fraction(2, 4),
    "q3_error": Fraction(3, 4),
}
QUARTILE_RANK_ERROR = 0.001


def audit_metrics(audit: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute metrics over the ``n`` audit rows that have an actual; ``pending`` counts those without one."""
    sums = audit.groupBy(*by).agg(
        *error_sums(), count_if(isnull("actual_demand")).alias("pending")
    )
    return sums.select(*by, "n", "pending", *rounded_metrics())


def compare_models(
    df: DataFrame,
    models: Sequence[str],
    by: Sequence[str] = (),
    baseline: str = "naive",
) -> DataFrame:
    """Score several forecast columns against ``demand`` and compute their MAE gain over a baseline.

    The gain is computed from the rounded MAEs, so it can be reproduced from the output table.
    """
    forecasts = df.unpivot([*by, "demand"], list(models), "model", "forecast")
    sums = forecasts.groupBy(*by, "model").agg(*error_sums("forecast", "demand"))
    scores = sums.select(*by, struct("model", "n", *rounded_metrics()).alias("score"))
    baseline_mae = F.max(when(col("score.model") == baseline, col("score.mae")))
    comparison = scores.groupBy(*by).agg(
        inline(collect_list("score")), baseline_mae.alias("to_beat")
    )
    gain = round_half_even(percent(col("to_beat") - col("mae"), col("to_beat")), 2)
    return comparison.withColumn("gain_pct", gain).drop("to_beat")


def compare_zones(audit: DataFrame, baselines: Sequence[str]) -> DataFrame:
    """Compute each zone's model MAE, baseline MAEs, and the ratio of the model's MAE to the best baseline's."""

    def mae(forecast_col: str) -> Column:
        return avg(F.abs(col(forecast_col) - col("actual_demand")))

    best_baseline_mae = array_min(array(*map(mae, baselines)))
    return audit.groupBy("zone_id").agg(
        count("*").alias("n"),
        mae("predicted_demand").alias("model_mae"),
        *(mae(baseline).alias(f"{baseline}_mae") for baseline in baselines),
        try_divide(mae("predicted_demand"), best_baseline_mae).alias("mae_ratio"),
    )


def subgroup_metrics(
    audit: DataFrame, high_zones: DataFrame, policy: GatePolicy
) -> DataFrame:
    """Compute metrics overall, for high- and low-demand zones, and for peak and off-peak hours.

    Errors are pre-aggregated, so at most two rows per zone are joined to the high-demand zones. An empty
    subgroup is returned with no forecasts and null metrics.
    """
    overall, high, low, peak, off_peak = SUBGROUPS
    is_peak = hour("prediction_timestamp").isin(*policy.peak_hours).alias("is_peak")
    zone_sums = flag_high_demand(
        audit.groupBy("zone_id", is_peak).agg(*error_sums()), high_zones
    )
    labels = array(
        lit(overall),
        when(col("is_high_demand"), high).otherwise(low),
        when(col("is_peak"), peak).otherwise(off_peak),
    )
    subgroups = create_literal_df(
        audit.sparkSession,
        [{"subgroup": name} for name in SUBGROUPS],
        "subgroup string",
    )
    exploded = zone_sums.withColumn("subgroup", explode(labels)).unionByName(
        subgroups, allowMissingColumns=True
    )
    total_demand = coalesce("total_actual", lit(0)).alias("total_demand")
    sums = exploded.groupBy("subgroup").agg(*merge_error_sums())
    return sums.select("subgroup", "n", total_demand, *rounded_metrics())


def compare_validation_to_production(
    audit: DataFrame, validation: Period, production: Period
) -> DataFrame:
    """Return one row per metric with its validation value, production value and their difference."""
    in_validation, in_production = (
        period.contains("prediction_timestamp") for period in (validation, production)
    )
    metrics = audit_metrics(
        audit.where(in_validation | in_production).withColumn(
            "produced", in_production
        ),
        ["produced"],
    )

    def compare_metric(name: str) -> Column:
        validation_value = F.max(when(~col("produced"), col(name)))
        production_value = F.max(when(col("produced"), col(name)))
        return struct(
            lit(METRIC_LABELS[name]).alias("metric"),
            validation_value.alias("validation_value"),
            production_value.alias("production_value"),
            round_half_even(production_value - validation_value, METRIC_DIGITS).alias(
                "difference"
            ),
        )

    return metrics.agg(inline(array(*map(compare_metric, METRIC_LABELS))))


def _absolute_error() -> Column:
    """Return the absolute error rounded to two decimals, matching the precision of logged forecasts."""
    return round_to_hundredths(F.abs(col("predicted_demand") - col("actual_demand")))


def error_distribution(audit: DataFrame) -> DataFrame:
    """Compute the exact mean, range and quartiles of the absolute error per model version."""
    by = ["model_version"]
    counts = distributions.add_cumulative_counts(
        distributions.value_counts(audit, _absolute_error(), by), by
    )
    return counts.groupBy(*by).agg(
        F.sum("count").alias("n"),
        (F.sum(col("value") * col("count")) / F.sum("count")).alias("mean_error"),
        F.min("value").alias("min_error"),
        *(
            distributions.quantile(level).alias(name)
            for name, level in QUARTILES.items()
        ),
        F.max("value").alias("max_error"),
    )


def approx_daily_error_distribution(audit: DataFrame) -> DataFrame:
    """Compute the mean and approximate quartiles of the absolute error per model version and day."""
    errors = audit.withColumn("size", _absolute_error())
    return errors.groupBy(
        "model_version",
        truncate_to_day("prediction_timestamp").alias("prediction_date"),
    ).agg(
        count("size").alias("n"),
        avg("size").alias("mean_error"),
        *distributions.approx_quantiles(col("size"), QUARTILES, QUARTILE_RANK_ERROR),
    )
