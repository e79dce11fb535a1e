"""Feature audits for data leakage and for lag misalignment caused by gaps."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, when

from zonecast.functions.clock import (
    timestamp_to_slot,
    timestamp_ntz_lit,
    timestamp_ntz_sql,
)
from zonecast.operators.series import Series
from zonecast.operators.skew import never_broadcast

DEMAND_PERTURBATION = 1000
CHANGE_TOLERANCE = 0.001


def check_leakage(
    grid: DataFrame,
    build_features: Callable[[DataFrame], DataFrame],
    feature_names: Sequence[str],
    cutoff: datetime,
) -> DataFrame:
    """Perturb all demand from ``cutoff`` onward and count the changed values of each feature.

    ``build_features`` is treated as a black box. A value that changes at or before the cutoff depends
    on its own or a later time slot, and is counted in ``leaked_rows``.
    """
    perturbation = when(
        col("ts") >= timestamp_ntz_lit(cutoff), DEMAND_PERTURBATION
    ).otherwise(0)
    perturbed = grid.withColumn("demand", col("demand").cast("long") + perturbation)
    before = build_features(grid).select("zone_id", "ts", *feature_names)
    after = build_features(perturbed).selectExpr(
        "zone_id", "ts", *(f"{name} AS new_{name}" for name in feature_names)
    )
    change_exprs = [
        f"coalesce(abs(new_{name} - {name}) > {CHANGE_TOLERANCE}D, NOT new_{name} <=> {name}) AS {name}"
        for name in feature_names
    ]
    changes = before.join(never_broadcast(after), ["zone_id", "ts"]).selectExpr(
        "ts", *change_exprs
    )

    def summarize_feature(name: str) -> Column:
        return expr(
            f"struct('{name}' AS feature, count_if({name}) AS changed_rows, "
            f"min(if({name}, ts, NULL)) AS first_changed, "
            f"count_if({name} AND ts <= {timestamp_ntz_sql(cutoff)}) AS leaked_rows)"
        )

    return changes.agg(inline(array(*map(summarize_feature, feature_names))))


def check_lag_alignment(grid: DataFrame, lags: Sequence[int]) -> DataFrame:
    """Count, per zone and lag, how often a row-based lag would read the wrong time slot."""

    def build_checks(window: WindowSpec) -> dict[str, Column]:
        slot_window, columns = window.orderBy("slot"), {}
        for lag in lags:
            expected = F.max("demand").over(slot_window.rangeBetween(-lag, -lag))
            columns[f"misaligned_{lag}"] = (
                F.lag("slot", lag).over(slot_window) != col("slot") - lag
            )
            columns[f"differs_{lag}"] = (
                ~F.lag("demand", lag).over(slot_window).eqNullSafe(expected)
            )
        return columns

    def summarize_lag(lag: int) -> Column:
        misaligned = f"misaligned_{lag}"
        return expr(
            f"struct({lag} AS lag_steps, count({misaligned}) AS checked_rows, "
            f"count_if({misaligned}) AS misaligned_rows, count_if({misaligned} AND differs_{lag}) AS wrong_values)"
        )

    series = Series.of(
        grid.withColumn("slot", timestamp_to_slot("ts")), ["zone_id"], "ts"
    )
    return (
        series.trailing(max(lags), build_checks)
        .rows.groupBy("zone_id")
        .agg(inline(array(*map(summarize_lag, lags))))
    )
