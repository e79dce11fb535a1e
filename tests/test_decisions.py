"""Tests for alerts, the promotion gate and the backtest, on inputs small enough to verify by hand."""

import pytest
from pyspark.sql.functions import col, lit

from tests.helpers import at, create_df, collect_sorted_rows, series
from zonecast.functions.rounding import round_half_even, round_to_hundredths
from zonecast.operators import accuracy, backtest, gate, monitoring, ranking
from zonecast.periods import Period
from zonecast.session import create_literal_df
from zonecast.settings import AlertPolicy, Calendar, GatePolicy
from zonecast.sources.tables import PREDICTION_LOG, ZONE_DEMAND


def audit_with_errors(spark, *segments):
    """Build a single-zone prediction log with zero actual demand, so each forecast equals its error."""
    rows = [row for start, errors in segments for row in series(1, start, errors)]
    return create_df(
        spark,
        PREDICTION_LOG,
        [(ts, zone, "model_v1", None, error, 0) for zone, ts, error in rows],
    )


def test_half_even_rounding_tolerates_floating_point_error(spark):
    values_df = create_literal_df(
        spark, [{"x": x} for x in (0.125, 0.375, -0.125, -0.001)], "x double"
    )
    assert [
        str(row[0]) for row in values_df.select(round_to_hundredths(col("x"))).collect()
    ] == ["0.12", "0.38", "-0.12", "0.0"]
    noisy_ties = round_half_even(lit(0.12505) + 1e-16, 4), round_half_even(
        lit(0.12515) - 1e-16, 4
    )
    assert values_df.select(*noisy_ties).first() == (0.125, 0.1252)


def test_metrics_clip_negative_forecasts_to_zero(spark):
    metrics_df = accuracy.audit_metrics(
        audit_with_errors(spark, ("2025-02-01", [-3.0, 0.0]))
    )
    assert collect_sorted_rows(metrics_df, "n", "mae", "rmse", "bias", "wape") == [
        (2, 0, 0, 0, 0)
    ]


@pytest.mark.parametrize(
    ("errors", "alerting"),
    [
        ([10.0, 10.2, 10.1, 12.0, 12.5, 13.0, 12.8], [6, 7]),
        ([12.0, 12.0, 11.5, 12.0, 12.0], []),
        ([12.0, None, None, 12.0, None, 12.0], [3]),
    ],
)
def test_alert_requires_consecutive_rows_above_threshold(spark, errors, alerting):
    policy = AlertPolicy(window=1, min_intervals=1, warm_up=0, consecutive=3)
    errors = monitoring.model_series(audit_with_errors(spark, ("2025-02-01", errors)))
    alerts_df = monitoring.with_alerts(
        monitoring.with_fixed_limit(errors, 10.0, policy), policy
    )
    assert collect_sorted_rows(alerts_df.where("alert"), "position") == [
        (position,) for position in alerting
    ]


def test_single_high_error_window_degrades_health_without_alerting(spark):
    audit_df = audit_with_errors(
        spark, ("2025-01-21", [1.0]), ("2025-02-01", [1.0] * 100 + [25.0])
    )
    health = monitoring.health_summary(audit_df, Calendar(), AlertPolicy()).first()
    alerts_df = monitoring.monitor_production(
        monitoring.model_series(audit_df), Calendar(), AlertPolicy()
    )
    assert (health.status, health.peak_rolling_mae, health.threshold_mae) == (
        "DEGRADED",
        1.25,
        1.15,
    )
    assert not monitoring.alert_summary(alerts_df).first().degraded


def test_pre_production_health_covers_full_audit_and_has_no_peak(spark):
    audit_df = audit_with_errors(spark, ("2025-01-21", [2.0] * 5))
    health = monitoring.health_summary(audit_df, Calendar(), AlertPolicy()).first()
    assert (health.zones, health.mae, health.latest_rolling_mae, health.status) == (
        1,
        2.0,
        2.0,
        "HEALTHY",
    )
    peak_df = monitoring.find_worst_window(
        monitoring.model_series(audit_df), Calendar(), AlertPolicy()
    )
    assert collect_sorted_rows(peak_df) == [(2.0, 2.3, None, None, None)]


def test_worst_window_breaks_ties_by_earliest_timestamp(spark):
    audit_df = audit_with_errors(spark, ("2025-02-01", [0.1, 0.7, 0.3] * 60))
    peak = monitoring.find_worst_window(
        monitoring.model_series(audit_df), Calendar(), AlertPolicy()
    ).first()
    assert (peak.peak_at, peak.baseline_mae) == (at("2025-02-02"), None)


@pytest.mark.parametrize(
    ("overall", "in_high_zones", "passed"),
    [
        ((0.3, 0.291), (0.3, 0.306), (True, True)),
        ((10.0, 9.7001), (10.0, 9.0), (False, True)),
        ((10.0, 5.0), (10.0, 10.2001), (True, False)),
        ((10.0, 5.0), (None, None), (True, False)),
        ((0.0, 0.0), (0.0, 0.0), (False, False)),
    ],
)
def test_promotion_gate_boundary_values(spark, overall, in_high_zones, passed):
    columns = (
        "champion_mae",
        "challenger_mae",
        "champion_high_mae",
        "challenger_high_mae",
    )
    maes = dict(zip(columns, (*overall, *in_high_zones), strict=True))
    schema = ", ".join(f"{name} double" for name in columns)
    decision = gate.with_gate_decision(
        create_literal_df(spark, [maes], schema), GatePolicy()
    ).first()
    assert (decision.passed_overall, decision.passed_high_zones, decision.promoted) == (
        *passed,
        all(passed),
    )
    assert decision.reason.count("failed") == passed.count(False)


@pytest.mark.parametrize(("zones", "high"), [(1, 1), (9, 1), (10, 2), (15, 3)])
def test_top_demand_quintile_rounds_down_and_breaks_ties_by_lowest_id(
    spark, zones, high
):
    grid_df = create_df(
        spark, ZONE_DEMAND, [(zone, at("2025-01-01"), 0) for zone in range(zones)]
    )
    assert collect_sorted_rows(ranking.high_demand_zones(grid_df, GatePolicy())) == [
        (zone,) for zone in range(high)
    ]


def test_promoted_model_remains_champion_until_outperformed(spark):
    levels = [10, 10, 30, 30, 30, 31]
    grid_df = create_df(
        spark,
        ZONE_DEMAND,
        series(1, "2025-01-01", [level for level in levels for _ in range(96)]),
    )
    policy = GatePolicy(training_days=1, holdout_days=1, backtest_rounds=6)
    decisions_df = backtest.walk_forward(
        grid_df, Period.days("2025-01-01", "2025-01-01"), policy
    )
    assert collect_sorted_rows(
        decisions_df,
        "round_no",
        "champion_round",
        "champion_mae",
        "challenger_mae",
        "promoted",
    ) == [
        (1, 0, 0.0, 0.0, False),
        (2, 0, 20.0, 20.0, False),
        (3, 0, 20.0, 0.0, True),
        (4, 3, 0.0, 0.0, False),
        (5, 3, 1.0, 1.0, False),
        (6, 3, None, None, False),
    ]
