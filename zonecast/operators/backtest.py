"""A walk-forward backtest of scheduled retraining, with the seasonal mean as the model.

Each round's champion depends on all earlier gate decisions. Instead of scanning the grid once per
round, one pass scores every model on every holdout, and the decisions are then resolved in order
from that small table.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    get,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from zonecast.functions.clock import SLOTS_PER_WEEK, timestamp_to_slot
from zonecast.operators import gate
from zonecast.operators.ranking import flag_high_demand, high_demand_zones
from zonecast.operators.skew import repartition_by_row_count
from zonecast.periods import Period
from zonecast.session import create_literal_df
from zonecast.settings import GatePolicy

_DECISION_SCHEMA = (
    "round_no int, holdout_start date, n bigint, champion_round int, champion_mae double, challenger_mae double, "
    "promoted boolean, training_period array<string>, reason string"
)
_EMPTY_HOLDOUT_DECISION = {
    "n": 0,
    "promoted": False,
    "reason": "the holdout has no rows",
}


@dataclass(frozen=True)
class BacktestFold:
    """One scheduled retraining: the challenger's training period and the holdout period that follows it."""

    number: int
    training: Period
    holdout: Period


def schedule_folds(first_training: Period, policy: GatePolicy) -> list[BacktestFold]:
    """Build folds, numbered from 1, with consecutive holdouts starting at the end of the first training period."""
    holdout_length = timedelta(days=policy.holdout_days)
    lookback = timedelta(days=policy.training_days)
    starts = [
        first_training.end + index * holdout_length
        for index in range(policy.backtest_rounds)
    ]
    return [
        BacktestFold(
            number,
            Period(start - lookback, start),
            Period(start, start + holdout_length),
        )
        for number, start in enumerate(starts, start=1)
    ]


def _compute_holdout_errors(
    grid: DataFrame, training_periods: list[Period], folds: list[BacktestFold]
) -> DataFrame:
    """Sum the absolute ``errors`` of each training period's model, per zone and holdout."""
    training_means = [
        avg(when(period.contains("ts"), col("demand"))) for period in training_periods
    ]
    global_means, row_count = grid.agg(array(*training_means), count("*")).first()
    zone_window = Window.partitionBy("zone_id")
    slot_window = Window.partitionBy("zone_id", "week_slot")

    # The backtest's date range bounds the rows per zone, so both windows can share one shuffle by zone.
    df = repartition_by_row_count(grid, row_count, "zone_id").withColumn(
        "week_slot", timestamp_to_slot("ts") % SLOTS_PER_WEEK
    )
    forecasts = {
        f"forecast_{index}": coalesce(
            mean.over(slot_window),
            mean.over(zone_window),
            lit(global_means[index] or 0.0),
        )
        for index, mean in enumerate(training_means)
    }
    round_no = coalesce(
        *(when(fold.holdout.contains("ts"), fold.number) for fold in folds)
    )
    scored = df.withColumns({**forecasts, "round_no": round_no}).where(
        col("round_no").isNotNull()
    )
    errors = array(*(F.sum(F.abs(col(name) - col("demand"))) for name in forecasts))
    return scored.groupBy("zone_id", "round_no").agg(
        count("*").alias("n"), errors.alias("errors")
    )


def _high_demand_zones_by_fold(
    grid: DataFrame, folds: list[BacktestFold], policy: GatePolicy
) -> DataFrame:
    """Find the high-demand zones of each fold's training period in a single pass over the grid."""

    def sum_training_demand(fold: BacktestFold) -> Column:
        demand = F.sum(when(fold.training.contains("ts"), col("demand")))
        return struct(lit(fold.number).alias("round_no"), demand.alias("demand"))

    totals = grid.groupBy("zone_id").agg(
        inline(array(*map(sum_training_demand, folds)))
    )
    return high_demand_zones(
        totals.where(col("demand").isNotNull()), policy, ["round_no"]
    )


def walk_forward(
    grid: DataFrame, first_training: Period, policy: GatePolicy
) -> DataFrame:
    """Return each round's gate decision. Model 0 is the initial champion; model r is round r's challenger."""
    folds = schedule_folds(first_training, policy)
    training_periods = [first_training, *(fold.training for fold in folds)]
    grid = grid.where(
        Period(
            min(period.start for period in training_periods), folds[-1].holdout.end
        ).contains("ts")
    )

    high_zones = _high_demand_zones_by_fold(grid, folds, policy)
    zone_errors = flag_high_demand(
        _compute_holdout_errors(grid, training_periods, folds), high_zones
    )
    champion_errors = posexplode(F.slice("errors", 1, col("round_no"))).alias(
        "champion_round", "champion_error"
    )
    pairs = zone_errors.select(
        "*", get("errors", "round_no").alias("challenger_error"), champion_errors
    )
    gate_results = gate.with_gate_decision(
        pairs.groupBy("round_no", "champion_round").agg(*gate.holdout_maes()), policy
    )

    # One row per round and possible champion, so the number of rounds bounds the size of the collect.
    decision_lookup = {
        (row.round_no, row.champion_round): row.asDict()
        for row in gate_results.collect()
    }
    champion, decisions = 0, []
    for fold in folds:
        decision = decision_lookup.get(
            (fold.number, champion), _EMPTY_HOLDOUT_DECISION
        ) | {
            "round_no": fold.number,
            "champion_round": champion,
            "holdout_start": fold.holdout.start.date(),
            "training_period": fold.training.first_and_last(),
        }
        decisions.append(decision)
        if decision["promoted"]:
            champion = fold.number
    return create_literal_df(grid.sparkSession, decisions, _DECISION_SCHEMA)
