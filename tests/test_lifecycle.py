"""End-to-end tests on a synthetic grid whose demand pattern drifts in February, so retraining can improve accuracy."""

import random
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_same_rows, run_sql
from tests.helpers import (
    at,
    write_table_file,
    fail_before_commit,
    collect_sorted_rows,
    series,
)
from zonecast.errors import MissingInputError
from zonecast.operators.audit import observed_demand
from zonecast.plans import (
    drift_sql,
    ingest_sql,
    lifecycle,
    monitoring,
    monitoring_sql,
    retraining,
    serving,
    stored_models,
    streams,
    training,
)
from zonecast.settings import DEFAULTS, BoostingParams
from zonecast.sources.model_registry import ModelRegistry
from zonecast.sources.stores import AuditTable
from zonecast.sources.tables import PREDICTION_LOG, TRIPS, ZONE_DEMAND
from zonecast.sources.workspace import Workspace

# These tests check persisted outputs and decisions; a few trees are enough to fit the synthetic pattern.
SETTINGS = replace(DEFAULTS, boosting=BoostingParams(max_trees=4))
ZONES, DAY = (1, 2, 3), 96


def grid_rows(change_day: int) -> list[tuple]:
    """Generate rows of flat, noisy demand with a spike on every hour from ``change_day`` onward."""
    rng = random.Random(0)

    def sample_demand(zone: int, step: int) -> int:
        return (
            10 * zone
            + rng.randint(0, 6)
            + (30 if step >= change_day * DAY and step % 4 == 0 else 0)
        )

    steps = range(59 * DAY)
    return [
        row
        for zone in ZONES
        for row in series(
            zone, "2025-01-01", (sample_demand(zone, step) for step in steps)
        )
    ]


@pytest.fixture(scope="module")
def changing_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("changing")
    rows = grid_rows(change_day=33)
    flat_forecasts = [
        (ts, zone, "model_v1", None, 10.0 * zone + 3, demand)
        for zone, ts, demand in rows
    ]
    write_table_file(
        data_dir,
        PREDICTION_LOG,
        flat_forecasts + [(at("2025-02-04"), 99, "model_v1", None, 1.0, 2)],
    )
    return write_table_file(data_dir, ZONE_DEMAND, rows)


def get_model_statuses(workspace: Workspace) -> dict[str, str]:
    return dict(
        collect_sorted_rows(workspace.read("lineage"), "model_version", "status")
    )


def test_end_to_end_from_experiment_to_production_promotion(
    spark, changing_dir, tmp_path
):
    workspace = Workspace(spark, tmp_path)
    with pytest.raises(MissingInputError, match="model_v1 is not registered"):
        lifecycle.run_production_month(spark, changing_dir, tmp_path, settings=SETTINGS)

    january = lifecycle.run_experiment(
        spark, changing_dir, tmp_path, settings=SETTINGS
    ).toArrow()
    assert january.num_rows == len(ZONES) * 6 * DAY
    assert get_model_statuses(workspace) == {
        "model_v1": "champion",
        "model_v2": "rejected",
    }
    row_counts = {
        "model_comparison": 4,
        "subgroup_metrics": 5,
        "drift_report": 3,
        "alert_series": 6 * DAY,
        "degradation": 1,
    }
    assert {
        name: workspace.read(f"experiment/{name}").count() for name in row_counts
    } == row_counts

    for _ in range(2):
        february = lifecycle.run_production_month(
            spark, changing_dir, tmp_path, settings=SETTINGS
        )
        logged_forecasts = february.where(
            "prediction_horizon IS NULL AND model_version = 'model_v1'"
        )
        assert logged_forecasts.count() == len(ZONES) * 28 * DAY
        assert get_model_statuses(workspace) == {
            "model_v1": "archived",
            "model_v2": "rejected",
            "model_v3": "champion",
        }
    assert_same_rows(AuditTable(workspace).records("2025-01"), january)

    reports = workspace.folder("production/2025-02")
    assert reports.read("degradation").first().degraded
    assert_same_rows(
        reports.read("rolling_performance"),
        run_sql(monitoring_sql.ROLLING_PERFORMANCE, tmp_path),
    )
    expected_drift = run_sql(drift_sql.DRIFT_REPORT, changing_dir)
    assert_same_rows(
        reports.read("drift_report").select(*expected_drift.column_names),
        expected_drift,
    )
    assert set(collect_sorted_rows(reports.read("busiest_zone"), "zone_id")) == {(3,)}
    assert collect_sorted_rows(reports.read("holdout_errors"), "model_version") == [
        ("model_v1",),
        ("model_v3",),
    ]


def test_month_without_drift_records_that_champion_is_retained(spark, tmp_path):
    data_dir = write_table_file(tmp_path / "in", ZONE_DEMAND, grid_rows(change_day=99))
    workspace = Workspace(spark, tmp_path)
    training.train_champion(spark, data_dir, tmp_path, settings=SETTINGS)
    lifecycle.run_production_month(spark, data_dir, tmp_path, settings=SETTINGS)
    assert get_model_statuses(workspace) == {
        "model_v1": "champion",
        "model_v3": "rejected",
    }
    assert (
        "RETAIN CHAMPION"
        in ModelRegistry(workspace)
        .events()
        .where("event_type = 'review'")
        .first()
        .reason
    )


def test_challenger_with_longer_window_covering_drift_is_promoted_idempotently(
    spark, tmp_path
):
    data_dir = write_table_file(tmp_path / "in", ZONE_DEMAND, grid_rows(change_day=20))
    workspace = Workspace(spark, tmp_path)
    training.train_champion(spark, data_dir, tmp_path, settings=SETTINGS)
    first, second = (
        retraining.retrain_and_gate(
            spark, data_dir, tmp_path, settings=SETTINGS
        ).first()
        for _ in range(2)
    )
    assert first == second and first.promoted
    assert (first.train_rows, first.holdout_rows, first.high_zones) == (
        len(ZONES) * 18 * DAY,
        len(ZONES) * 3 * DAY,
        1,
    )
    assert get_model_statuses(workspace) == {
        "model_v1": "archived",
        "model_v2": "champion",
    }
    assert ModelRegistry(workspace).champion().validation_metrics == {
        "MAE": first.challenger_mae
    }

    audit_rows = (
        stored_models.stored_model_audit(spark, data_dir, tmp_path)
        .orderBy("model_version")
        .collect()
    )
    mae = first.challenger_mae
    assert audit_rows[1] == (
        "model_v2",
        date(2025, 1, 8),
        date(2025, 1, 25),
        4,
        first.holdout_rows,
        mae,
        mae,
        True,
    )
    assert (audit_rows[0].eval_rows, audit_rows[0].reproduced) == (
        len(ZONES) * 5 * DAY,
        True,
    )


def test_monitoring_tracks_champion_through_promotion_and_rollback(spark, tmp_path):
    data_dir = write_table_file(tmp_path / "in", ZONE_DEMAND, grid_rows(change_day=99))
    registry = ModelRegistry(Workspace(spark, tmp_path))
    training.train_champion(spark, data_dir, tmp_path, settings=SETTINGS)
    serving.forecast_month(spark, data_dir, tmp_path)
    registry.register(
        "boastful",
        registry.load_champion()[1],
        DEFAULTS.calendar.fit,
        {"MAE": 0.2},
        "champion",
        "by hand",
    )

    def get_health():
        summary = monitoring.monitoring_summary(
            spark, tmp_path, registry_dir=tmp_path
        ).first()
        return summary.total_predictions, summary.status

    with pytest.raises(MissingInputError, match="boastful has logged no forecasts"):
        get_health()
    serving.forecast_month(spark, data_dir, tmp_path)
    assert get_health() == (len(ZONES) * 28 * DAY, "DEGRADED")
    registry.promote("model_v1", "rolled back")
    assert get_health() == (len(ZONES) * 28 * DAY, "HEALTHY")
    logged_versions = (
        AuditTable(registry.workspace)
        .records()
        .select("model_version", "prediction_horizon")
        .distinct()
    )
    assert collect_sorted_rows(logged_versions) == [
        ("boastful", None),
        ("model_v1", None),
    ]


def test_triggered_retraining_is_idempotent(spark, changing_dir, tmp_path):
    first, second = (
        retraining.triggered_retraining(
            spark, changing_dir, tmp_path, settings=SETTINGS
        ).first()
        for _ in range(2)
    )
    alerts = run_sql(monitoring_sql.SUSTAINED_DEGRADATION, changing_dir)
    assert first == second and first.trigger_at == min(
        alerts["prediction_timestamp"].to_pylist()
    )
    assert (first.train_rows, first.holdout_rows) == (
        len(ZONES) * 15 * DAY,
        len(ZONES) * 5 * DAY + 1,
    )
    statuses = get_model_statuses(Workspace(spark, tmp_path))
    assert len(statuses) == 2 and list(statuses.values()).count("champion") == 1


def test_retraining_is_skipped_without_trigger(spark, empty_dir, tmp_path):
    assert collect_sorted_rows(
        retraining.triggered_retraining(spark, empty_dir, tmp_path)
    ) == [(*[None] * 5, "RETAIN CHAMPION")]
    assert (
        get_model_statuses(Workspace(spark, tmp_path)) == {"model_v1": "champion"}
        and not (tmp_path / "models").exists()
    )


def test_triggered_retraining_after_promotion_compares_against_current_champion(
    spark, changing_dir, tmp_path
):
    registry = ModelRegistry(Workspace(spark, tmp_path / "out"))
    rows = grid_rows(change_day=33)
    for version in ("model_v1", "model_v2"):
        registry.register(
            version, None, DEFAULTS.calendar.fit, {"MAE": 1.7}, "champion", "deployed"
        )
    with pytest.raises(MissingInputError, match="model_v2 has logged no forecasts"):
        retraining.triggered_retraining(
            spark, changing_dir, registry.workspace.root, settings=SETTINGS
        )
    assert registry.champion().model_version == "model_v2"

    errors = {"model_v1": 50.0, "model_v2": 9.0}
    log = [
        (ts, zone, name, None, demand + error, demand)
        for zone, ts, demand in rows
        for name, error in errors.items()
    ]
    write_table_file(tmp_path, PREDICTION_LOG, log)
    data_dir = write_table_file(tmp_path, ZONE_DEMAND, rows)
    result = retraining.triggered_retraining(
        spark, data_dir, registry.workspace.root, settings=SETTINGS
    ).first()
    assert (result.trigger_at, result.champion_mae) == (at("2025-02-02 00:45"), 9.0)


def test_failed_champion_replacement_leaves_previous_model_intact(
    spark, changing_dir, tmp_path
):
    registry = ModelRegistry(Workspace(spark, tmp_path))
    training.train_champion(spark, changing_dir, tmp_path, settings=SETTINGS)
    new_settings = replace(SETTINGS, boosting=BoostingParams(max_trees=1, max_depth=1))
    with patch.object(
        ModelRegistry, "_append", side_effect=RuntimeError
    ), pytest.raises(RuntimeError):
        training.train_champion(spark, changing_dir, tmp_path, settings=new_settings)
    assert (
        registry.load_champion()[1].trees.getMaxDepth() == SETTINGS.boosting.max_depth
    )

    # Deliberately corrupt the stored trees.
    for file in Path(registry.champion().artifact_path).rglob("*.parquet"):
        file.write_bytes(b"cut off")
    with pytest.raises(MissingInputError, match="model_v1 .* is unreadable"):
        stored_models.stored_model_audit(spark, changing_dir, tmp_path)


def test_end_to_end_from_raw_trips_to_monitored_model(spark, sample_dir, tmp_path):
    trip = ("A", at("2025-01-02"), None, 1, 1.0, 1.0, "2025-01", at("2025-01-02"))
    single_month_dir = write_table_file(tmp_path / "in", TRIPS, [trip])
    with pytest.raises(MissingInputError, match="no delivery for 2025-02"):
        lifecycle.trips_to_production(spark, single_month_dir)

    grids_sql = f"FROM (({ingest_sql.BUILD_DEMAND_GRID}) UNION ALL ({ingest_sql.BUILD_NEXT_MONTH_GRID}))"
    for _ in range(2):
        audit = lifecycle.trips_to_production(
            spark, sample_dir, tmp_path, settings=SETTINGS
        )
        assert_same_rows(
            observed_demand(audit),
            run_sql(f"{grids_sql} WHERE ts >= '2025-01-26'", sample_dir),
        )
    horizons = audit.selectExpr(
        "month(prediction_timestamp) AS month", "prediction_horizon"
    ).distinct()
    assert collect_sorted_rows(horizons) == [(1, "15min"), (2, None)]

    workspace = Workspace(spark, tmp_path)
    scores = {
        row.model: row
        for row in workspace.read("experiment/model_comparison").collect()
    }
    learned = scores["learned"]
    beats_baseline = [
        learned.mae < scores[name].mae and learned.rmse < scores[name].rmse
        for name in ("naive", "seasonal")
    ]
    assert beats_baseline[0] and collect_sorted_rows(
        workspace.read("experiment/baseline_verdict")
    ) == [(*beats_baseline, all(beats_baseline))]
    rolling_metrics = workspace.read("production/2025-02/rolling_performance")
    assert_same_rows(
        rolling_metrics, run_sql(monitoring_sql.ROLLING_PERFORMANCE, tmp_path)
    )


def test_continual_learning_promotes_better_model_regardless_of_batch_size_and_restarts(
    spark, changing_dir, tmp_path
):
    scenarios = {
        "calm": {"live": True},
        "weekly": {"delivery_days": 7},
        "stopped": {"delivery_days": 14},
    }

    def run_loop(name: str):
        return streams.continual_learning_loop(
            spark, changing_dir, tmp_path / name, settings=SETTINGS, **scenarios[name]
        )

    for name in scenarios:
        training.train_champion(spark, changing_dir, tmp_path / name, settings=SETTINGS)
    with fail_before_commit("states", batch_id=0), pytest.raises(
        StreamingQueryException
    ):
        run_loop("stopped")
    audit = run_loop("calm")
    lineage = Workspace(spark, tmp_path / "calm").read("lineage")
    for name in ("weekly", "stopped"):
        assert_same_rows(run_loop(name), audit)
        assert_same_rows(Workspace(spark, tmp_path / name).read("lineage"), lineage)

    for start, end in collect_sorted_rows(
        lineage.where("entry_no > 1"), "training_start", "training_end"
    ):
        assert at(end) - at(start) == timedelta(days=15, minutes=-15)
    statuses = get_model_statuses(Workspace(spark, tmp_path / "calm"))
    assert (
        statuses["model_v1"] == "archived"
        and list(statuses.values()).count("champion") == 1
    )
    assert audit.count() == len(ZONES) * 28 * DAY

    errors = dict(
        collect_sorted_rows(
            audit.groupBy("model_version").avg("absolute_error").toDF("version", "mae")
        )
    )
    [champion] = (
        version for version, status in statuses.items() if status == "champion"
    )
    assert errors[champion] < errors["model_v1"] / 2 and all(
        statuses[version] != "rejected" for version in errors
    )
