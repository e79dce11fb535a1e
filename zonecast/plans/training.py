"""Jobs that train and evaluate the champion model."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from zonecast.operators import accuracy
from zonecast.operators.grid import split_by_time
from zonecast.plans.development import ModelDevelopment
from zonecast.session import create_literal_df, run_concurrently
from zonecast.settings import DEFAULTS, Settings
from zonecast.sources.model_registry import ModelRegistry
from zonecast.sources.workspace import Workspace

TOP_FEATURES = 10


def train_champion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train, save and register the champion, and return its forecasts for the validation and test sets."""
    development = ModelDevelopment(spark, data_dir, settings)
    development.crown(development.champion, ModelRegistry(Workspace(spark, output_dir)))
    holdout_df = split_by_time(development.examples, settings.calendar.unseen_splits)
    forecasts = development.champion.forecast(holdout_df, "predicted_demand")
    return forecasts.select("zone_id", "ts", "split", "demand", "predicted_demand")


def model_vs_baselines(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train a champion and compare it with the three baselines on the same test set."""
    return ModelDevelopment(spark, data_dir, settings).against_baselines()


def model_subgroup_metrics(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train a champion and evaluate it on high- and low-demand zones and on peak and off-peak hours."""
    return ModelDevelopment(spark, data_dir, settings).by_subgroup()


def feature_importance(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train a champion and rank its features by normalized split gain."""
    importances = ModelDevelopment(spark, data_dir, settings).champion.importances()
    ranking = [
        {
            "feature": feature,
            "importance": importance,
            "importance_rank": rank,
            "top_ten": rank <= TOP_FEATURES,
        }
        for rank, (feature, importance) in enumerate(importances, start=1)
    ]
    return create_literal_df(
        spark,
        ranking,
        "feature string, importance double, importance_rank int, top_ten boolean",
    )


def early_stopping_curve(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the validation error after each boosting iteration and find the early stopping point."""
    return ModelDevelopment(spark, data_dir, settings).trainer.validation_curve()


def tune_champion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Tune the tree depth on the validation set only, and save the best model as the champion."""
    development = ModelDevelopment(spark, data_dir, settings)
    trainer = development.trainer
    depths = sorted(settings.boosting.candidate_depths)
    trainer.require_validation()
    fit_tasks = (partial(trainer.fit, max_depth=depth) for depth in depths)
    candidates = dict(zip(depths, run_concurrently(spark, *fit_tasks), strict=True))

    forecasts = development.examples_of(settings.calendar.validation).withColumn(
        "naive", col("lag_1")
    )
    for depth, model in candidates.items():
        forecasts = model.forecast(forecasts, f"depth_{depth}")
    scores = accuracy.compare_models(
        forecasts, ["naive", *(f"depth_{depth}" for depth in depths)]
    )
    mae = {score.model: score.mae for score in scores.collect()}

    best_depth = min(depths, key=lambda depth: mae[f"depth_{depth}"])
    workspace = Workspace(spark, output_dir)
    development.crown(candidates[best_depth], ModelRegistry(workspace))

    common_fields = {
        "train_rows": trainer.train_rows,
        "val_rows": trainer.validation_rows,
        "naive_mae": mae["naive"],
    }
    trials = [
        {
            "max_depth": depth,
            "val_mae": mae[f"depth_{depth}"],
            "chosen": depth == best_depth,
        }
        for depth in depths
    ]
    schema = "max_depth int, train_rows bigint, val_rows bigint, naive_mae double, val_mae double, chosen boolean"
    return workspace.write(
        "tuning",
        create_literal_df(spark, [common_fields | trial for trial in trials], schema),
    )
