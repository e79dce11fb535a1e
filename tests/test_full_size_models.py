"""Accuracy and completeness checks for models trained with the default settings on the large sample."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr

from tests.helpers import collect_sorted_rows
from zonecast.operators.audit import to_grid_cells
from zonecast.plans import retraining, serving, stored_models
from zonecast.plans.development import ModelDevelopment
from zonecast.plans.features import feature_table
from zonecast.settings import DEFAULTS
from zonecast.sources.model_registry import ModelRegistry
from zonecast.sources.workspace import Workspace


@pytest.fixture(scope="module")
def models(spark, large_sample_dir, tmp_path_factory):
    """Return a registry with a champion and a challenger evaluated by the promotion gate."""
    registry = ModelRegistry(Workspace(spark, tmp_path_factory.mktemp("full_size")))
    development = ModelDevelopment(spark, large_sample_dir, DEFAULTS)
    development.fit_both(registry)
    development.gate_challenger(development.champion, registry)
    return registry


@pytest.fixture(scope="module")
def naive(spark, large_sample_dir):
    features_df = feature_table(spark, large_sample_dir, keep_burn_in=True).where(
        "lag_1 IS NOT NULL"
    )
    return features_df.select(
        "zone_id",
        "ts",
        "demand",
        F.abs(col("lag_1") - col("demand")).alias("naive_error"),
    )


def test_challenger_uses_max_trees_and_champion_hyperparameters(
    spark, large_sample_dir, models
):
    audit = stored_models.stored_model_audit(
        spark, large_sample_dir, models.workspace.root
    )
    champion, challenger = collect_sorted_rows(
        audit, "model_version", "trees", "reproduced"
    )
    assert challenger == ("model_v2", 250, True) and champion[1] < 250 and champion[2]

    def get_hyperparameters(version: str):
        rescaling, _, trees = models.load(models.entry(version)).pipeline.stages
        params = {
            param.name: value
            for param, value in trees.extractParamMap().items()
            if param.name != "maxIter"
        }
        return rescaling.getStatement(), params

    assert get_hyperparameters("model_v1") == get_hyperparameters("model_v2")


def test_champion_and_challenger_outperform_naive_baseline(models, naive):
    gate_result = models.workspace.read("gate_verdicts/model_v2").first()
    naive_mae = (
        naive.where(DEFAULTS.calendar.retrain_holdout.contains("ts"))
        .agg(avg("naive_error"))
        .first()[0]
    )
    assert (
        gate_result.train_rows >= 100_000
        and max(gate_result.champion_mae, gate_result.challenger_mae) < 0.9 * naive_mae
    )


def test_request_and_monthly_forecasts_outperform_naive_baseline(
    spark, large_sample_dir, models, naive
):
    request_forecasts = serving.serve_forecast_requests(
        spark, large_sample_dir, models.workspace.root
    )
    monthly_forecasts = to_grid_cells(
        serving.forecast_month(spark, large_sample_dir, models.workspace.root)
    )
    for forecasts in (request_forecasts, monthly_forecasts):
        relative_mae = expr("sum(abs(predicted_demand - demand)) / sum(naive_error)")
        assert (
            forecasts.join(naive, ["zone_id", "ts"]).agg(relative_mae).first()[0] < 0.9
        )


def test_triggered_challenger_mae_is_within_tolerance_of_logged_champion(
    spark, large_sample_dir
):
    result = retraining.triggered_retraining(spark, large_sample_dir).first()
    assert (
        result.train_rows >= 100_000
        and result.challenger_mae <= 1.4 * result.champion_mae
    )
