"""Tests for the learned model: holdout accuracy, exact save/load round trips and invariance checks."""

import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import avg, col, count, expr

from tests import made_up
from tests.comparing import assert_same_rows, run_sql
from tests.helpers import at, write_table_file, collect_sorted_rows, series
from zonecast.errors import MissingInputError
from zonecast.functions.rounding import round_to_hundredths
from zonecast.operators.audit import to_grid_cells, audit_records, observed_demand
from zonecast.operators.model import Trainer, find_early_stopping_point
from zonecast.plans import baselines_sql, serving, streams, training
from zonecast.plans.development import ModelDevelopment
from zonecast.plans.features import feature_table
from zonecast.settings import DEFAULTS, BoostingParams
from zonecast.sources.model_registry import ModelRegistry
from zonecast.sources.stores import AuditTable
from zonecast.sources.tables import ZONE_DEMAND
from zonecast.sources.workspace import Workspace

# The synthetic grid is so small that the best iteration comes early and additional trees only overfit.
SMALL_GRID = replace(DEFAULTS, boosting=BoostingParams(max_trees=30))


@pytest.fixture(scope="module")
def trained(spark, sample_dir, tmp_path_factory):
    """Return a workspace with a saved champion, and the forecasts the model made before it was saved."""
    workspace = Workspace(spark, tmp_path_factory.mktemp("champion"))
    return workspace, training.train_champion(spark, sample_dir, workspace.root)


def test_model_outperforms_all_baselines_on_holdout(spark, large_sample_dir):
    scores = training.model_vs_baselines(spark, large_sample_dir)
    baselines = scores.where("model != 'learned'")
    assert_same_rows(
        baselines, run_sql(baselines_sql.BASELINES_ON_MODEL_EXAMPLES, large_sample_dir)
    )
    learned = scores.where("model = 'learned'").first()
    assert learned.gain_pct > 10
    assert all(
        learned.mae < baseline.mae and learned.n == baseline.n
        for baseline in baselines.collect()
    )


def test_saved_champion_is_registered_and_reproduces_forecasts(
    spark, sample_dir, trained
):
    workspace, forecasts = trained
    registry = ModelRegistry(workspace)
    entry = registry.champion()
    holdout_df = feature_table(spark, sample_dir).where(
        "ts >= '2025-01-21' AND ts < '2025-02-01'"
    )
    rescored_df = registry.load(entry).forecast(holdout_df, "predicted_demand")
    assert_same_rows(
        rescored_df.select("zone_id", "ts", "demand", "predicted_demand"),
        forecasts.drop("split"),
    )

    validation_mae = (
        forecasts.where("split = 'val'")
        .agg(expr("avg(abs(predicted_demand - demand))"))
        .first()[0]
    )
    assert entry.validation_metrics["MAE"] == round(validation_mae, 4)
    assert (entry.model_version, entry.features) == (
        "model_v1",
        DEFAULTS.features.names,
    )
    assert entry.training_period == ["2025-01-08 00:00:00", "2025-01-20 23:45:00"]


def test_model_is_invariant_to_future_demand_and_row_order(
    spark, awkward_dir, tmp_path
):
    perturbed_rows = [
        (zone, ts, demand + 500 * (ts >= at("2025-01-26")))
        for zone, ts, demand in made_up.zone_demand()
    ]
    for half in (perturbed_rows[::-2], perturbed_rows[-2::-2]):
        write_table_file(tmp_path / "in", ZONE_DEMAND, half)
    first, second = (
        training.train_champion(
            spark, data_dir, tmp_path / "out", settings=SMALL_GRID
        ).where("split = 'val'")
        for data_dir in (awkward_dir, tmp_path / "in")
    )
    assert_same_rows(first, second)
    entries = ModelRegistry(Workspace(spark, tmp_path / "out")).entries()
    assert collect_sorted_rows(entries, "model_version", "status") == [
        ("model_v1", "champion")
    ]


def test_training_without_examples_raises_missing_input_error(spark, empty_dir):
    with pytest.raises(MissingInputError, match="no examples to train on"):
        training.train_champion(spark, empty_dir)


def test_subgroup_metrics_aggregate_to_overall_metrics(spark, awkward_dir):
    metrics = training.model_subgroup_metrics(spark, awkward_dir, settings=SMALL_GRID)
    groups = {row.subgroup: row for row in metrics.collect()}
    overall = groups["Overall"]
    for pair in (
        ("High-Demand Zones", "Low-Demand Zones"),
        ("Peak Hours", "Off-Peak Hours"),
    ):
        subgroups = [groups[name] for name in pair]
        assert sum(row.total_demand for row in subgroups) == overall.total_demand
        assert sum(row.n * row.mae for row in subgroups) / overall.n == pytest.approx(
            overall.mae, abs=2e-4
        )


def test_feature_importances_are_normalized_and_dominated_by_history_features(
    spark, sample_dir
):
    ranking = (
        training.feature_importance(spark, sample_dir)
        .orderBy("importance_rank")
        .collect()
    )
    assert sorted(row.feature for row in ranking) == sorted(DEFAULTS.features.names)
    assert ranking == sorted(ranking, key=lambda row: (-row.importance, row.feature))
    assert (
        sum(row.importance for row in ranking) == pytest.approx(1)
        and sum(row.top_ten for row in ranking) == 10
    )
    assert (
        sum(
            row.importance
            for row in ranking
            if row.feature in DEFAULTS.features.history_names
        )
        > 0.5
    )
    assert any(row.feature.startswith(("lag_", "rolling_mean_")) for row in ranking[:5])


def test_feature_importances_are_zero_for_constant_demand(spark, tmp_path):
    ranking = training.feature_importance(
        spark,
        write_table_file(tmp_path, ZONE_DEMAND, series(1, "2025-01-01", [0] * 2_976)),
    )
    assert collect_sorted_rows(ranking, "importance") == [(0.0,)] * 17


@pytest.mark.parametrize(
    ("errors", "best_and_last"),
    [([5, 4, 3], (3, 3)), ([5, 4, 4, 4, 1], (2, 4)), ([5, 6, 4, 6, 6, 6], (3, 5))],
)
def test_early_stopping_patience_counts_iterations_without_improvement(
    errors, best_and_last
):
    assert find_early_stopping_point(errors, patience=2) == best_and_last


def test_early_stopping_curve_reports_staged_mae_and_best_iteration(
    spark, sample_dir, trained
):
    curve = training.early_stopping_curve(spark, sample_dir).orderBy("trees").collect()
    [best] = [row for row in curve if row.is_best]
    assert [row.trees for row in curve] == list(range(1, min(best.trees + 20, 250) + 1))
    assert best == min(curve, key=lambda row: row.val_mae)
    assert ModelRegistry(trained[0]).load_champion()[1].trees.getNumTrees == best.trees

    development = ModelDevelopment(spark, sample_dir, DEFAULTS)
    three_tree_model = development.trainer.grow(max_trees=3)
    raw_predictions = three_tree_model.pipeline.transform(
        development.examples_of(DEFAULTS.calendar.validation)
    )
    mae, row_count = raw_predictions.agg(
        expr("avg(abs(_level + _unit * _correction - demand))"), count("*")
    ).first()
    assert (curve[2].val_mae, curve[2].val_rows) == (pytest.approx(mae), row_count)


def test_truncated_model_matches_model_trained_with_fewer_trees(spark, awkward_dir):
    development = ModelDevelopment(spark, awkward_dir, DEFAULTS)
    truncated = development.trainer.grow(max_trees=5).first_trees(3)
    reference = development.trainer.grow(max_trees=3)
    assert_same_rows(
        truncated.forecast(development.examples),
        reference.forecast(development.examples),
    )


def test_forecasts_converge_near_zero_for_sparse_demand(spark, tmp_path):
    rng = random.Random(0)
    cells = [
        cell
        for zone in range(4)
        for cell in series(zone, "2025-01-01", rng.choices([0, 1], [19, 1], k=2_976))
    ]
    examples = feature_table(spark, write_table_file(tmp_path, ZONE_DEMAND, cells))
    # With so few rows, noise alone exceeds the default minimum split gain, which would mask convergence.
    strict_settings = replace(
        DEFAULTS, boosting=BoostingParams(unit_deviations=3, min_split_gain=0.008)
    )
    strict_model, default_model = (
        Trainer(examples, settings, settings.calendar.fit).grow(max_trees=20)
        for settings in (strict_settings, DEFAULTS)
    )
    assert [tree.depth for tree in strict_model.trees.trees[-5:]] == [0] * 5
    assert strict_model.forecast(examples).agg(avg("forecast")).first()[0] < 0.01
    assert (
        default_model.forecast(examples).agg(avg("forecast") / avg("demand")).first()[0]
        < 1 / 3
    )


def test_tuning_saves_depth_with_lowest_validation_error(spark, awkward_dir, tmp_path):
    trials = training.tune_champion(
        spark, awkward_dir, tmp_path, settings=SMALL_GRID
    ).collect()
    best = min(trials, key=lambda trial: (trial.val_mae, trial.max_depth))
    assert sorted(trial.max_depth for trial in trials) == [4, 6, 8]
    assert [trial for trial in trials if trial.chosen] == [
        best
    ] and best.val_mae < best.naive_mae
    _, model = ModelRegistry(Workspace(spark, tmp_path)).load_champion()
    assert model.trees.getMaxDepth() == best.max_depth


def test_valid_requests_are_scored_on_point_in_time_features(
    spark, awkward_dir, trained
):
    workspace, _ = trained
    responses = serving.serve_forecast_requests(spark, awkward_dir, workspace.root)
    _, model = ModelRegistry(workspace).load_champion()
    expected = model.forecast(serving.point_in_time_features(spark, awkward_dir))
    assert_same_rows(
        responses.select("request_id", "ts", "predicted_demand"),
        expected.select(
            "request_id",
            "ts",
            round_to_hundredths(col("forecast")).alias("predicted_demand"),
        ),
    )
    assert (
        responses.where(
            "predicted_demand BETWEEN 0 AND 1e9 AND model_version = 'model_v1'"
        ).count()
        == responses.count()
    )
    assert set(collect_sorted_rows(workspace.read("rejected_requests"), "verdict")) == {
        ("bad_timestamp",),
        ("bad_zone",),
    }


def test_next_interval_is_forecast_for_known_and_unseen_zones(
    spark, sample_dir, awkward_dir, trained
):
    workspace, _ = trained
    for data_dir in (sample_dir, awkward_dir):
        rows = serving.forecast_next_interval(spark, data_dir, workspace.root).collect()
        assert (
            len(rows)
            == ZONE_DEMAND.read(spark, data_dir).select("zone_id").distinct().count()
        )
        total_abs_change = sum(
            abs(row.predicted_demand - row.last_demand) for row in rows
        )
        assert total_abs_change < sum(row.last_demand for row in rows) / 3


def test_monthly_forecast_outperforms_naive_and_overwrites_only_its_month(
    spark, sample_dir, trained
):
    workspace, _ = trained
    february = serving.forecast_month(spark, sample_dir, workspace.root).toArrow()
    for _ in range(2):
        serving.forecast_month(spark, sample_dir, workspace.root, month="2025-01")
    audit = AuditTable(workspace)
    assert_same_rows(audit.records("2025-02"), february)
    assert_same_rows(
        observed_demand(audit.records()), ZONE_DEMAND.read(spark, sample_dir)
    )

    features_df = feature_table(spark, sample_dir, keep_burn_in=True).where(
        "lag_1 IS NOT NULL"
    )
    joined_df = to_grid_cells(audit.records("2025-02")).join(
        features_df, ["zone_id", "ts"]
    )
    model_mae, naive_mae = joined_df.selectExpr(
        "avg(abs(predicted_demand - demand))", "avg(abs(lag_1 - demand))"
    ).first()
    assert model_mae < 0.95 * naive_mae


def test_streaming_forecasts_match_batch_forecasts(spark, sample_dir, trained):
    workspace, forecasts = trained
    test_df = forecasts.where("split = 'test'").withColumnRenamed(
        "predicted_demand", "forecast"
    )
    batch_df = audit_records(test_df, "model_v1")
    for _ in range(2):
        assert_same_rows(
            streams.stream_forecast_audit(
                spark, sample_dir, workspace.root, delivery_days=2
            ),
            batch_df,
        )


@pytest.mark.parametrize(
    "job",
    [
        serving.serve_forecast_requests,
        serving.forecast_next_interval,
        serving.forecast_month,
        streams.stream_forecast_audit,
    ],
)
def test_serving_requires_saved_champion(spark, sample_dir, tmp_path, job):
    with pytest.raises(MissingInputError, match="names no champion"):
        job(spark, sample_dir, tmp_path)
