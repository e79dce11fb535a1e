"""Small synthetic inputs with hand-calculated expected results, complementing the reference SQL tests."""

import math
from datetime import date

import pytest

from tests.helpers import at, write_table_file, collect_sorted_rows, series
from zonecast.functions.clock import QUARTER_HOUR
from zonecast.plans import (
    drift,
    exploration,
    explorer,
    features,
    governance,
    monitoring,
)
from zonecast.sources.tables import PREDICTION_LOG, REGISTRY_EVENTS, ZONE_DEMAND
from zonecast.sources.workspace import Workspace

FEBRUARY = at("2025-02-01")
# Reference sample with a single bin edge at 5; one of its eleven values falls below the edge.
REFERENCE = [0, *[5] * 9, 9]
# PSI against REFERENCE for a sample with half of its values below the bin edge.
PSI_OF_HALVES = (1 / 2 - 1 / 11) * math.log(10)


def logged(
    zone: int,
    start: str,
    errors: list[float],
    version: str = "model_v1",
    actual: int = 10,
) -> list[tuple]:
    return [
        (ts, zone, version, None, float(actual + error), actual)
        for _, ts, error in series(zone, start, errors)
    ]


def test_detects_grid_gaps_and_misaligned_lags(spark, tmp_path):
    write_table_file(
        tmp_path,
        ZONE_DEMAND,
        series(1, "2025-01-31 23:15", [4, 4, None, None, 0, 7, None, 7]),
    )
    assert collect_sorted_rows(exploration.grid_gaps(spark, tmp_path)) == [
        (1, at("2025-01-31 23:45"), FEBRUARY, 2),
        (1, at("2025-02-01 00:45"), at("2025-02-01 00:45"), 1),
    ]
    audit_rows = collect_sorted_rows(features.lag_alignment_audit(spark, tmp_path))
    assert audit_rows[:4] == [
        (1, 1, 4, 2, 2),
        (1, 2, 3, 3, 3),
        (1, 4, 1, 1, 1),
        (1, 8, 0, 0, 0),
    ]


def test_histograms(spark, tmp_path):
    write_table_file(tmp_path, ZONE_DEMAND, series(1, "2025-01-01", [0, 1, 2, 3, 201]))
    demand_histogram_df = exploration.demand_histogram(spark, tmp_path).where(
        "intervals > 0"
    )
    assert collect_sorted_rows(demand_histogram_df) == [
        (0, 1, 3, 2),
        (1, 3, 5, 1),
        (99, 199, 201, 1),
    ]

    actuals = [(1, "02-01", 0), (2, "02-01", 10), (2, "02-02", 31), (3, "02-01", 80)]
    write_table_file(
        tmp_path,
        PREDICTION_LOG,
        [
            logged(zone, f"2025-{day}", [0], actual=demand)[0]
            for zone, day, demand in actuals
        ],
    )
    zone_histogram_df = explorer.zone_mean_histogram(spark, tmp_path).where("zones > 0")
    assert collect_sorted_rows(zone_histogram_df) == [
        (0, 0, 2, 1),
        (10, 20, 22, 1),
        (39, 78, 80, 1),
    ]


def test_zone_drift(spark, tmp_path):
    write_table_file(
        tmp_path,
        ZONE_DEMAND,
        series(1, "2025-01-10", REFERENCE) + series(1, "2025-02-03", [0, 0, 5, 9]),
    )
    [drift_row] = collect_sorted_rows(drift.zone_drift(spark, tmp_path))
    assert drift_row == pytest.approx(
        (1, 11, 4, PSI_OF_HALVES, "Significant Drift", 1 / 2 - 1 / 11)
    )


def test_distinguishes_drift_from_degradation(spark, tmp_path):
    lags_by_day = {
        "2025-01-10": REFERENCE,
        "2025-02-03": [0, 0, 5, 9],
        "2025-02-04": REFERENCE,
    }
    write_table_file(
        tmp_path,
        ZONE_DEMAND,
        [
            row
            for day, lags in lags_by_day.items()
            for row in series(1, day, [*lags, 77])
        ],
    )
    errors_by_day = {
        "2025-01-22": [2, -2],
        "2025-02-03": [1, -3],
        "2025-02-04": [3, -2],
    }
    write_table_file(
        tmp_path,
        PREDICTION_LOG,
        [
            row
            for day, errors in errors_by_day.items()
            for row in logged(1, day, errors)
        ],
    )
    assert collect_sorted_rows(drift.daily_drift_vs_error(spark, tmp_path)) == [
        (date(2025, 2, 3), pytest.approx(PSI_OF_HALVES), 2.0, True, False),
        (date(2025, 2, 4), 0.0, 2.5, False, True),
    ]


def test_degradation_episode_lasts_while_error_spike_is_in_rolling_window(
    spark, tmp_path
):
    errors = [1] * 100 + [25] + [1] * 100
    write_table_file(
        tmp_path,
        PREDICTION_LOG,
        logged(1, "2025-01-22", [1, -1]) + logged(1, "2025-02-01", errors),
    )
    [(zone, *timestamps, intervals, peak_mae, threshold)] = collect_sorted_rows(
        monitoring.zone_degradation_episodes(spark, tmp_path)
    )
    assert timestamps == [FEBRUARY + step * QUARTER_HOUR for step in (100, 103, 195)]
    assert (zone, intervals, peak_mae, threshold) == pytest.approx(
        (1, 96, 120 / 96, 1.15)
    )


def test_performance_review_alerts_on_fourth_breach_and_stores_rolling_mae(
    spark, tmp_path
):
    write_table_file(
        tmp_path,
        PREDICTION_LOG,
        logged(1, "2025-02-01", [2, -2, 2, -2, 12, 2, 2, 2, 2]),
    )
    review_df = monitoring.performance_review(spark, tmp_path, tmp_path)
    assert collect_sorted_rows(review_df) == [
        (9, 2.0, pytest.approx(2.3), 2, True, FEBRUARY + 7 * QUARTER_HOUR)
    ]
    stored_rows = collect_sorted_rows(
        Workspace(spark, tmp_path).read("review_series"),
        "prediction_timestamp",
        "rolling_mae",
    )
    assert [mae for _, mae in stored_rows[2:6]] == [None, 2, 4, pytest.approx(22 / 6)]


def test_replay_step_defaults_to_midpoint(spark, tmp_path):
    pending_row = (FEBRUARY, 2, "model_v1", None, 3.0, None)
    write_table_file(
        tmp_path,
        PREDICTION_LOG,
        [*logged(1, "2025-02-01", [1.5, -2.25, 9]), pending_row, pending_row],
    )
    assert collect_sorted_rows(explorer.replay_step(spark, tmp_path)) == [
        (1, FEBRUARY, 11.5, 10, 1.5, 1.5, False),
        (1, FEBRUARY + QUARTER_HOUR, 7.75, 10, -2.25, 2.25, True),
        (2, FEBRUARY, 3.0, None, None, None, False),
    ]


def test_many_challengers_are_evaluated_on_point_in_time_high_demand_zones(
    spark, spread_out, tmp_path
):
    # Zone 2 ties zone 1 on cumulative demand after 150 intervals and exceeds it from the 151st onward.
    write_table_file(
        tmp_path,
        ZONE_DEMAND,
        series(1, "2025-01-01", [150]) + series(2, "2025-02-01", [1] * 300),
    )
    log_rows = logged(1, "2025-02-01", [4] * 300) + logged(2, "2025-02-01", [4] * 300)
    for step in range(300):
        start = str(FEBRUARY + step * QUARTER_HOUR)
        version = f"v{step:03d}"
        log_rows += logged(1, start, [1], version) + logged(2, start, [5], version)
    decisions = collect_sorted_rows(
        governance.governance_summary(
            spark, write_table_file(tmp_path, PREDICTION_LOG, log_rows)
        )
    )
    assert decisions[0] == (
        "v000",
        FEBRUARY,
        FEBRUARY,
        4.0,
        3.0,
        25.0,
        3.0,
        "PROMOTE CHALLENGER",
    )
    assert [row[-1] for row in decisions] == ["PROMOTE CHALLENGER"] * 151 + [
        "REJECT CHALLENGER"
    ] * 149


def test_serving_model_health_tracks_registry_promotion_and_rollback(spark, tmp_path):
    changes = [
        ("02-01", "register", "model_v1", "champion"),
        ("02-02", "register", "new", "candidate"),
    ]
    changes += [
        ("02-05", "promote", "new", None),
        ("02-09", "promote", "model_v1", None),
    ]
    changes += [("02-12", "register", "model_v1", "rejected")]
    events = [
        (
            event_id,
            1,
            at(f"2025-{day}"),
            event_type,
            version,
            *[None] * 4,
            status,
            None,
            None,
        )
        for event_id, (day, event_type, version, status) in enumerate(changes)
    ]
    write_table_file(tmp_path, REGISTRY_EVENTS, events)
    served_rows = logged(1, "2025-02-01", [1] * 97) + logged(
        1, "2025-02-05", [25], "new"
    )
    unserved_rows = [
        row
        for day in ("01-22", "02-06", "02-13")
        for row in logged(1, f"2025-{day}", [1])
    ]
    write_table_file(tmp_path, PREDICTION_LOG, served_rows + unserved_rows)
    health_df = monitoring.serving_model_health(spark, tmp_path, registry_dir=tmp_path)
    assert collect_sorted_rows(
        health_df,
        "served_from",
        "model_version",
        "n",
        "mae",
        "peak_rolling_mae",
        "status",
    ) == [
        (FEBRUARY, "model_v1", 97, 1.0, 1.0, "HEALTHY"),
        (at("2025-02-05"), "new", 1, 25.0, 1.25, "DEGRADED"),
        (at("2025-02-09"), "model_v1", 0, None, None, None),
    ]
