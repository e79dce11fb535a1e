"""Champion and challenger fitting and evaluation, shared by the training, serving and lifecycle jobs."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from zonecast.challenge import Challenge
from zonecast.functions.metrics import METRIC_LABELS
from zonecast.operators import accuracy, registry
from zonecast.operators.audit import unrounded_records
from zonecast.operators.baselines import BASELINES, add_baselines, fit_seasonal
from zonecast.operators.features import drop_burn_in
from zonecast.operators.model import DemandModel, Trainer
from zonecast.operators.ranking import high_demand_zones
from zonecast.operators.skew import repartition_by_row_count
from zonecast.periods import Period
from zonecast.plans.inputs import load_features
from zonecast.session import checkpointed, run_concurrently
from zonecast.settings import Settings
from zonecast.sources.model_registry import ModelRegistry
from zonecast.sources.tables import ZONE_DEMAND
from zonecast.sources.workspace import Workspace, staged


def registry_metrics(audit: DataFrame) -> dict[str, float | None]:
    """Return overall metrics for the audit rows, keyed by their model registry labels."""
    metrics = accuracy.audit_metrics(audit).first()
    return {label: metrics[name] for name, label in METRIC_LABELS.items()}


class ModelDevelopment:
    """Train and evaluate the first month's models. Examples are built once, and each model is fitted lazily."""

    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings) -> None:
        self.settings = settings
        self.calendar = calendar = settings.calendar
        periods = (
            calendar.fit,
            calendar.validation,
            calendar.test,
            calendar.retrain,
            calendar.retrain_holdout,
        )
        self.grid = ZONE_DEMAND.read(spark, data_dir, *periods)
        features = load_features(spark, data_dir, settings.features, *periods)
        self.examples = staged(drop_burn_in(features, settings.features))

    def examples_of(self, period: Period) -> DataFrame:
        """Return the period's feature rows that have a week of history."""
        return self.examples.where(period.contains("ts"))

    @cached_property
    def trainer(self) -> Trainer:
        return Trainer(
            self.examples, self.settings, self.calendar.fit, self.calendar.validation
        )

    @cached_property
    def champion(self) -> DemandModel:
        return self.trainer.fit()

    @cached_property
    def challenge(self) -> Challenge:
        """The challenger, trained on a window that also includes the validation period."""
        version = self.settings.versions.challenger
        return Challenge(
            version, self.examples, self.grid, self.calendar.retrain, self.settings
        )

    def evaluate(self, model: DemandModel, period: Period) -> DataFrame:
        """Return a model's unrounded forecasts and the actuals for a period's examples."""
        return unrounded_records(
            model.forecast(self.examples_of(period)), self.settings.versions.champion
        )

    def crown(
        self, model: DemandModel, model_registry: ModelRegistry
    ) -> dict[str, float | None]:
        """Save a model, register it as the champion and return its validation metrics."""
        fit_period = self.calendar.fit
        validation_period = self.calendar.validation
        metrics = registry_metrics(self.evaluate(model, validation_period))
        reason = f"{model.trees.getNumTrees} trees of depth {model.trees.getMaxDepth()}, validated on {validation_period}"
        model_registry.register(
            self.settings.versions.champion,
            model,
            fit_period,
            metrics,
            registry.CHAMPION,
            reason,
        )
        return metrics

    def fit_both(self, model_registry: ModelRegistry) -> None:
        """Fit and register the champion while fitting the challenger concurrently."""
        run_concurrently(
            self.grid.sparkSession,
            lambda: self.crown(self.champion, model_registry),
            lambda: self.challenge,
        )

    def gate_challenger(
        self, champion: DemandModel, model_registry: ModelRegistry
    ) -> DataFrame:
        """Evaluate the challenger against a champion on days held out from both, and return the stored decision."""
        holdout = self.calendar.retrain_holdout
        forecasts = self.challenge.beside(champion, self.examples_of(holdout))
        return self.challenge.settle(
            forecasts,
            model_registry,
            f"retrained on a longer window and tested on {holdout}",
        )

    def against_baselines(self) -> DataFrame:
        """Compare the champion with the baselines on the test examples that all of them can forecast."""
        train_df = repartition_by_row_count(
            self.examples_of(self.calendar.fit), self.trainer.train_rows, "zone_id"
        )
        lookup = checkpointed(fit_seasonal(train_df))
        test_df = self.examples_of(self.calendar.test).where(col("lag_1").isNotNull())
        forecasts = add_baselines(
            self.champion.forecast(test_df, "learned"), lookup, count=test_df.count()
        )
        return accuracy.compare_models(forecasts, [*BASELINES, "learned"])

    def by_subgroup(self) -> DataFrame:
        """Compute the champion's test metrics for each subgroup of zones and hours."""
        policy = self.settings.gate
        high_zones = high_demand_zones(
            self.grid.where(self.calendar.fit.contains("ts")), policy
        )
        return accuracy.subgroup_metrics(
            self.evaluate(self.champion, self.calendar.test), high_zones, policy
        )


def workspace_with_champion(
    spark: SparkSession, data_dir: str, output_dir: str | None, settings: Settings
) -> Workspace:
    """Return the workspace for a job that requires a registered champion.

    If ``output_dir`` is given, it is used as is, and the job fails if it contains no champion. Otherwise
    the job is a trial run, and a champion is trained and registered in a new workspace.
    """
    workspace = Workspace(spark, output_dir)
    if output_dir is None:
        development = ModelDevelopment(spark, data_dir, settings)
        development.crown(development.champion, ModelRegistry(workspace))
    return workspace
