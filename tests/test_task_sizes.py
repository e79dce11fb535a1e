"""Task count scales with row count and task size stays bounded, regardless of ``spark.sql.shuffle.partitions``."""

from dataclasses import replace

import pytest

from tests.comparing import assert_same_rows, run_sql
from tests.helpers import (
    at,
    configured,
    write_table_file,
    create_df,
    jobs_of,
    max_shuffle_read_records,
    collect_sorted_rows,
    series,
)
from zonecast.operators import requests, skew
from zonecast.plans import (
    governance,
    governance_sql,
    serving,
    streams,
    streams_sql,
    training,
)
from zonecast.plans.development import ModelDevelopment
from zonecast.settings import DEFAULTS, BoostingParams, FeatureSpec
from zonecast.sources.tables import RECEIVED_TRIPS, ZONE_DEMAND
from zonecast.streaming.features import FeatureJob

TASK_ROWS = 2_000
ZONES, JANUARY = 20, 31 * 96
# Each short zone has eight 15-minute intervals per day. With these settings, the last four are usable as examples.
SHORT_ZONES, DAILY_EXAMPLES = 100, 4
SHORT_LOOKBACK_SETTINGS = replace(
    DEFAULTS,
    features=FeatureSpec(lags=(1, 2, 4), rolling=(4,)),
    boosting=BoostingParams(max_trees=2, max_depth=2),
)


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(skew, "MAX_TASK_ROWS", TASK_ROWS)


@pytest.fixture(scope="module")
def grid_dir(tmp_path_factory):
    zone_series = (
        series(zone, "2025-01-01", (zone + step % 11 for step in range(JANUARY)))
        for zone in range(ZONES)
    )
    return write_table_file(
        tmp_path_factory.mktemp("grid"),
        ZONE_DEMAND,
        [row for rows in zone_series for row in rows],
    )


@pytest.fixture(scope="module")
def short_zones_dir(tmp_path_factory):
    days = [
        f"2025-{month:02}-{day:02}"
        for month, num_days in ((1, 31), (2, 28))
        for day in range(1, num_days + 1)
    ]
    daily_series = (
        series(zone, day, [zone * step for step in range(8)])
        for zone in range(SHORT_ZONES)
        for day in days
    )
    return write_table_file(
        tmp_path_factory.mktemp("short"),
        ZONE_DEMAND,
        [row for rows in daily_series for row in rows],
    )


def run_with_task_size_check(spark, job, data_dir: str) -> list:
    """Run a job with shuffle partitions set to 1, assert that task sizes stay bounded, and return its rows."""
    with configured(spark, {"spark.sql.shuffle.partitions": "1"}), jobs_of(
        spark
    ) as job_ids:
        rows = job(spark, data_dir, settings=SHORT_LOOKBACK_SETTINGS).collect()
    assert max_shuffle_read_records(spark, job_ids) <= 2 * TASK_ROWS
    return rows


def max_tasks_per_stage(spark, job_ids: list[int]) -> int:
    tracker = spark.sparkContext.statusTracker()
    stages = (
        tracker.getStageInfo(stage_id)
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    return max(stage.numTasks for stage in stages if stage)


def test_backtest_task_count_scales_with_row_count(spark, grid_dir):
    with jobs_of(spark) as job_ids:
        decisions_df = governance.walk_forward_promotions(spark, grid_dir)
    assert max_tasks_per_stage(spark, job_ids) >= ZONES * JANUARY / TASK_ROWS
    assert_same_rows(
        decisions_df, run_sql(governance_sql.WALK_FORWARD_PROMOTIONS, grid_dir)
    )


def test_live_audit_partition_count_scales_with_new_intervals(spark, tmp_path):
    num_zones, num_days = 200, 4
    trips = [
        (at(time), zone, at(time))
        for zone in range(num_zones)
        for time in ("2025-01-01", f"2025-01-0{1 + num_days}")
    ]
    audit_df = streams.stream_trips_to_forecasts(
        spark, write_table_file(tmp_path, RECEIVED_TRIPS, trips), tmp_path
    )
    assert len(audit_df.inputFiles()) >= 0.9 * num_zones * num_days * 96 / TASK_ROWS
    assert_same_rows(audit_df, run_sql(streams_sql.STREAM_TRIPS_TO_FORECASTS, tmp_path))


def test_training_task_count_scales_with_example_count(spark, grid_dir):
    development = ModelDevelopment(spark, grid_dir, DEFAULTS)
    with jobs_of(spark) as job_ids:
        trainer = development.trainer
    assert (
        max_tasks_per_stage(spark, job_ids)
        >= (trainer.train_rows + trainer.validation_rows) / TASK_ROWS
    )
    [tree] = trainer.grow(max_trees=1, max_depth=0).trees.trees
    train_df = trainer.labelled(DEFAULTS.boosting).where("NOT _held_out")
    weighted_mean = train_df.selectExpr("sum(_unit * _target) / sum(_unit)").first()[0]
    assert tree.predict(train_df.first()._inputs) == pytest.approx(weighted_mean)


def test_point_in_time_features_task_count_scales_with_history_size(spark, grid_dir):
    grid_df = ZONE_DEMAND.read(spark, grid_dir)
    with jobs_of(spark) as job_ids:
        features_df = requests.build_point_in_time_features(
            grid_df.where("ts = '2025-01-09'"), grid_df, DEFAULTS.features
        )
        actual = collect_sorted_rows(features_df, "zone_id", "lag_1", "lag_672")
    assert max_tasks_per_stage(spark, job_ids) >= ZONES * JANUARY / TASK_ROWS
    assert actual == [
        (zone, zone + (8 * 96 - 1) % 11, zone + 96 % 11) for zone in range(ZONES)
    ]


def test_model_vs_baselines_limits_task_size(spark, spread_out, short_zones_dir):
    scores = {
        score.model: score
        for score in run_with_task_size_check(
            spark, training.model_vs_baselines, short_zones_dir
        )
    }
    assert [score.n for score in scores.values()] == [
        SHORT_ZONES * 6 * DAILY_EXAMPLES
    ] * 4
    assert [scores[model].mae for model in ("naive", "moving_average", "seasonal")] == [
        49.5,
        2.5 * 49.5,
        0,
    ]


def test_early_stopping_curve_limits_task_size(spark, short_zones_dir):
    curve = run_with_task_size_check(
        spark, training.early_stopping_curve, short_zones_dir
    )
    num_examples = SHORT_ZONES * 5 * DAILY_EXAMPLES
    assert [(point.trees, point.val_rows) for point in curve] == [
        (1, num_examples),
        (2, num_examples),
    ]


def test_feature_importance_limits_task_size(spark, short_zones_dir):
    ranking = run_with_task_size_check(
        spark, training.feature_importance, short_zones_dir
    )
    assert sorted(row.feature for row in ranking) == sorted(
        SHORT_LOOKBACK_SETTINGS.features.names
    )
    assert sum(row.importance for row in ranking) == pytest.approx(1)


def test_forecast_month_limits_task_size(spark, short_zones_dir):
    audit_rows = run_with_task_size_check(
        spark, serving.forecast_month, short_zones_dir
    )
    assert (
        len(audit_rows)
        == len({(row.zone_id, row.prediction_timestamp) for row in audit_rows})
        == SHORT_ZONES * 28 * 8
    )


def test_forecast_next_interval_limits_task_size_when_training_champion(
    spark, short_zones_dir
):
    forecasts = run_with_task_size_check(
        spark, serving.forecast_next_interval, short_zones_dir
    )
    actual = sorted((row.zone_id, row.ts, row.last_demand) for row in forecasts)
    assert actual == [
        (zone, at("2025-02-28 02:00"), zone * 7) for zone in range(SHORT_ZONES)
    ]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_forecast_next_interval_limits_task_size_with_saved_champion(
    spark, grid_dir, tmp_path, broadcast_limit
):
    training.train_champion(
        spark,
        grid_dir,
        tmp_path,
        settings=replace(DEFAULTS, boosting=SHORT_LOOKBACK_SETTINGS.boosting),
    )
    rows = [
        row
        for zone in range(SHORT_ZONES)
        for row in series(zone, "2025-02-01", range(zone, zone + 96))
    ]
    input_dir = write_table_file(tmp_path / "feed", ZONE_DEMAND, rows)
    spark_conf = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
    }
    with configured(spark, spark_conf), jobs_of(spark) as job_ids:
        forecasts_df = serving.forecast_next_interval(spark, input_dir, tmp_path)
    assert max_shuffle_read_records(spark, job_ids) <= 2 * TASK_ROWS
    actual = collect_sorted_rows(forecasts_df, "zone_id", "ts", "last_demand")
    assert actual == [
        (zone, at("2025-02-02"), zone + 95) for zone in range(SHORT_ZONES)
    ]


def test_recent_history_yields_same_next_interval_features_as_full_history(spark):
    spec = SHORT_LOOKBACK_SETTINGS.features
    inactive_zone_rows = series(2, "2024-06-01", [9, 9, 1, None, 2, 3])
    edge_case_rows = [
        *series(None, "2025-01-01", range(6)),
        (3, None, 5),
        *series(4, "2025-01-01", range(6)) * 2,
    ]
    grid_df = create_df(
        spark,
        ZONE_DEMAND,
        [*series(1, "2025-01-01", range(96)), *inactive_zone_rows, *edge_case_rows],
    )
    recent_df = requests.recent_history(grid_df, spec)
    assert collect_sorted_rows(recent_df.where("zone_id <= 2"), "demand") == [
        (1,),
        (2,),
        (3,),
        (92,),
        (93,),
        (94,),
        (95,),
    ]
    assert collect_sorted_rows(
        requests.build_next_interval_features(recent_df, spec)
    ) == collect_sorted_rows(requests.build_next_interval_features(grid_df, spec))


def test_live_forecasts_do_not_cache_history_only_rows(
    spark, short_zones_dir, tmp_path, monkeypatch
):
    cached_counts = []
    original_sort_out = FeatureJob._sort_out

    def record_cached_count(job, batch_df, batch_id):
        cached_counts.append(batch_df.persist().count())
        original_sort_out(job, batch_df, batch_id)

    monkeypatch.setattr(FeatureJob, "_sort_out", record_cached_count)
    training.train_champion(
        spark, short_zones_dir, tmp_path, settings=SHORT_LOOKBACK_SETTINGS
    )
    rows = series(1, "2025-01-25 23:00", range(6))
    input_dir = write_table_file(tmp_path / "feed", ZONE_DEMAND, [*rows, rows[0]])
    audit_df = streams.stream_forecast_audit(
        spark, input_dir, tmp_path, live=True, settings=SHORT_LOOKBACK_SETTINGS
    )
    assert (
        collect_sorted_rows(
            audit_df, "zone_id", "prediction_timestamp", "actual_demand"
        )
        == rows[4:]
    )
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/live_forecasts/skipped"), *ZONE_DEMAND.types
        )
        == rows[:1]
    )
    assert cached_counts == [3]


def test_champion_training_and_scoring_limit_task_size(spark, short_zones_dir):
    splits = [
        row.split
        for row in run_with_task_size_check(
            spark, training.train_champion, short_zones_dir
        )
    ]
    assert [splits.count(name) for name in ("val", "test")] == [
        SHORT_ZONES * num_days * DAILY_EXAMPLES for num_days in (5, 6)
    ]
