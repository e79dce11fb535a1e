"""Model promotion gate: a challenger must clearly improve overall MAE without regressing in high-demand zones."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    lit,
    when,
)

from zonecast.functions.clock import QUARTER_HOUR
from zonecast.functions.metrics import METRIC_DIGITS, clip_to_non_negative, percent
from zonecast.functions.rounding import round_half_even, remove_float_noise
from zonecast.operators.ranking import (
    flag_high_demand,
    high_demand_zones,
    zone_totals_before,
)
from zonecast.operators.skew import never_broadcast, salted_join
from zonecast.periods import Period
from zonecast.session import checkpointed
from zonecast.settings import GatePolicy

PROMOTE = "PROMOTE CHALLENGER"
REJECT = "REJECT CHALLENGER"
RETAIN = "RETAIN CHAMPION"

GATE_COLUMNS = (
    "challenger_version",
    "n",
    "champion_mae",
    "challenger_mae",
    "improvement_pct",
    "champion_high_mae",
    "challenger_high_mae",
    "high_regression_pct",
    "passed_overall",
    "passed_high_zones",
    "promoted",
)
_ROLES = ("champion", "challenger")


def train_holdout_periods(
    trigger_ts: datetime, policy: GatePolicy
) -> tuple[Period, Period]:
    """Return the training period before an alert and the holdout period after it. Both exclude the alert's slot."""
    holdout_start = trigger_ts + QUARTER_HOUR
    return (
        Period(trigger_ts - timedelta(days=policy.training_days), trigger_ts),
        Period(holdout_start, holdout_start + timedelta(days=policy.holdout_days)),
    )


def pair_logged_forecasts(audit_log: DataFrame, champion_version: str) -> DataFrame:
    """Join every other version's absolute forecast errors to the champion's on zone and time slot."""
    join_keys = ["zone_id", col("prediction_timestamp").alias("ts")]
    error = F.abs(col("predicted_demand") - col("actual_demand"))
    version = col("model_version")
    challengers = audit_log.where(version != champion_version).select(
        version.alias("challenger_version"), *join_keys, error.alias("challenger_error")
    )
    # Group the champion's rows by the join keys so deduplication and the join share one shuffle.
    champion = (
        audit_log.where(version == champion_version)
        .groupBy(*join_keys)
        .agg(F.max(error).alias("champion_error"))
    )
    return challengers.join(never_broadcast(champion), ["zone_id", "ts"])


def pair_holdout_forecasts(holdout: DataFrame, challenger_version: str) -> DataFrame:
    """Equivalent of :func:`pair_logged_forecasts` for rows with ``champion`` and ``challenger`` forecast columns."""
    errors = (
        F.abs(clip_to_non_negative(col(role)) - col("demand")).alias(f"{role}_error")
        for role in _ROLES
    )
    return holdout.select(
        lit(challenger_version).alias("challenger_version"), "zone_id", "ts", *errors
    )


def errors_per_zone(pairs: DataFrame) -> DataFrame:
    """Aggregate paired errors by challenger and zone, the finest grain the gate needs."""
    return pairs.groupBy("challenger_version", "zone_id").agg(
        count("*").alias("n"),
        *(F.sum(f"{role}_error").alias(f"{role}_error") for role in _ROLES),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def holdout_maes() -> list[Column]:
    """Build the gate's rounded MAE aggregates over per-zone errors flagged with ``is_high_demand``."""
    columns = [coalesce(F.sum("n"), lit(0)).alias("n")]
    for suffix, condition in (("", lit(True)), ("_high", col("is_high_demand"))):
        for role in _ROLES:
            mae = F.sum(when(condition, col(f"{role}_error"))) / F.sum(
                when(condition, col("n"))
            )
            columns.append(
                round_half_even(mae, METRIC_DIGITS).alias(f"{role}{suffix}_mae")
            )
    return columns


def with_gate_decision(maes: DataFrame, policy: GatePolicy) -> DataFrame:
    """Add both check results, the decision and its reason to :func:`holdout_maes`. A null metric fails its check."""
    champion_mae = col("champion_mae")
    champion_high_mae = col("champion_high_mae")
    improvement = remove_float_noise(
        percent(champion_mae - col("challenger_mae"), champion_mae)
    )
    regression = remove_float_noise(
        percent(col("challenger_high_mae") - champion_high_mae, champion_high_mae)
    )
    with_checks = maes.withColumns(
        {
            "improvement_pct": round_half_even(improvement, 2),
            "high_regression_pct": round_half_even(regression, 2),
            "passed_overall": coalesce(
                improvement >= policy.min_improvement_pct, lit(False)
            ),
            "passed_high_zones": coalesce(
                regression <= policy.max_high_regression_pct, lit(False)
            ),
        }
    )
    promoted = col("passed_overall") & col("passed_high_zones")
    required = f"at least {policy.min_improvement_pct:g}"
    allowed = f"at most {policy.max_high_regression_pct:g}"
    reason = concat_ws(
        "; ",
        _format_check_result(
            "improvement_pct", "passed_overall", "overall MAE improvement", required
        ),
        _format_check_result(
            "high_regression_pct",
            "passed_high_zones",
            "MAE increase in high-demand zones",
            allowed,
        ),
    )
    return with_checks.withColumns(
        {
            "promoted": promoted,
            "decision": when(promoted, PROMOTE).otherwise(REJECT),
            "reason": reason,
        }
    )


def _format_check_result(
    metric_col: str, passed_col: str, label: str, requirement: str
) -> Column:
    value = coalesce(concat(col(metric_col).cast("string"), lit("%")), lit("undefined"))
    outcome = when(col(passed_col), "passed").otherwise("failed")
    return format_string(
        f"{label} is %s and must be {requirement}%%: %s", value, outcome
    )


def decide(pairs: DataFrame, high_zones: DataFrame, policy: GatePolicy) -> DataFrame:
    """Compute the gate metrics and decision for every challenger with paired forecasts."""
    zone_errors = flag_high_demand(errors_per_zone(pairs), high_zones)
    return with_gate_decision(
        zone_errors.groupBy("challenger_version").agg(*holdout_maes()), policy
    )


def evaluate_challenger(
    holdout: DataFrame,
    challenger_version: str,
    high_zones: DataFrame,
    policy: GatePolicy,
) -> DataFrame:
    """Return exactly one decision row based on :func:`pair_holdout_forecasts`. An empty holdout is a rejection."""
    zone_errors = flag_high_demand(
        errors_per_zone(pair_holdout_forecasts(holdout, challenger_version)), high_zones
    )
    return with_gate_decision(
        zone_errors.agg(
            lit(challenger_version).alias("challenger_version"), *holdout_maes()
        ),
        policy,
    )


def evaluate_challengers_point_in_time(
    pairs: DataFrame, grid: DataFrame, policy: GatePolicy
) -> DataFrame:
    """Like :func:`decide`, but derive each challenger's high-demand zones only from data before its holdout."""
    zone_errors = checkpointed(errors_per_zone(pairs))
    holdouts = zone_errors.groupBy("challenger_version").agg(
        F.min("first_ts").alias("holdout_start"), F.max("last_ts").alias("holdout_end")
    )
    cutoffs = holdouts.select(col("holdout_start").alias("cutoff"))
    prior_totals = zone_totals_before(grid, cutoffs).withColumnRenamed(
        "cutoff", "holdout_start"
    )
    high_zones = high_demand_zones(prior_totals, policy, ["holdout_start"])

    with_holdouts = salted_join(
        zone_errors, holdouts, ["challenger_version"], spread_by="zone_id"
    )
    maes = (
        flag_high_demand(with_holdouts, high_zones)
        .groupBy(*holdouts.columns)
        .agg(*holdout_maes())
    )
    return with_gate_decision(maes, policy)
