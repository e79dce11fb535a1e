"""Challenger training and evaluation against the champion, shared by batch and streaming jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from zonecast.operators import gate
from zonecast.operators.model import DemandModel, Trainer
from zonecast.operators.ranking import high_demand_zones
from zonecast.periods import Period
from zonecast.settings import Settings
from zonecast.sources.model_registry import ModelRegistry


class Challenge:
    """A challenger model trained on the examples in a training period, without early stopping."""

    def __init__(
        self,
        version: str,
        examples_df: DataFrame,
        grid_df: DataFrame,
        training_period: Period,
        settings: Settings,
    ) -> None:
        self.version = version
        self.training = training_period
        self.policy = settings.gate
        trainer = Trainer(examples_df, settings, training_period)
        self.train_rows = trainer.train_rows
        self.model = trainer.grow()
        self.high_zones = high_demand_zones(
            grid_df.where(training_period.contains("ts")), self.policy
        )

    def beside(self, champion: DemandModel, holdout_df: DataFrame) -> DataFrame:
        """Score the holdout set with both models, adding ``champion`` and ``challenger`` forecast columns."""
        return self.model.forecast(
            champion.forecast(holdout_df, "champion"), "challenger"
        )

    def settle(
        self, forecasts_df: DataFrame, registry: ModelRegistry, evaluation_context: str
    ) -> DataFrame:
        """Run the promotion gate on both models' forecasts, write the verdict, and update the registry and lineage."""
        verdict_df = gate.evaluate_challenger(
            forecasts_df, self.version, self.high_zones, self.policy
        ).withColumns(
            {
                "train_rows": lit(self.train_rows).cast("long"),
                "holdout_rows": col("n"),
                "high_zones": self.high_zones.agg(count("*")).scalar(),
            }
        )
        stored_df = registry.workspace.write(
            f"gate_verdicts/{self.version}", verdict_df.drop("n")
        )
        registry.record_verdict(
            stored_df.first(), self.model, self.training, evaluation_context
        )
        registry.write_lineage()
        return stored_df
