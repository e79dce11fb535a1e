"""Jobs that decide whether a challenger should replace the champion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from zonecast.operators import gate
from zonecast.operators.audit import scored_forecasts
from zonecast.operators.backtest import walk_forward
from zonecast.operators.ranking import high_demand_zones
from zonecast.operators.skew import prefilter_by_keys
from zonecast.settings import DEFAULTS, Settings
from zonecast.sources.tables import PREDICTION_LOG, ZONE_DEMAND
from zonecast.sources.workspace import Workspace


def champion_challenger_gate(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply the promotion gate to each logged challenger, using holdout forecasts paired with the champion's."""
    calendar = settings.calendar
    audit = scored_forecasts(
        PREDICTION_LOG.read(spark, data_dir, calendar.production_holdout)
    )
    train_df = ZONE_DEMAND.read(spark, data_dir, calendar.production_retrain)
    pairs = gate.pair_logged_forecasts(audit, settings.versions.champion)
    return gate.decide(
        pairs, high_demand_zones(train_df, settings.gate), settings.gate
    ).select(*gate.GATE_COLUMNS)


def governance_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate every challenger that ran alongside the champion, and write each promotion decision with its reason."""
    prediction_log = PREDICTION_LOG.read(spark, data_dir)
    champion_version = settings.versions.champion
    challenger_timestamps = (
        prediction_log.where(col("model_version") != champion_version)
        .select("prediction_timestamp")
        .distinct()
    )
    pairs = gate.pair_logged_forecasts(
        scored_forecasts(
            prefilter_by_keys(
                prediction_log, challenger_timestamps, challenger_timestamps.columns
            )
        ),
        champion_version,
    )
    decisions = gate.evaluate_challengers_point_in_time(
        pairs, ZONE_DEMAND.read(spark, data_dir), settings.gate
    )
    saved_decisions = Workspace(spark, output_dir).write(
        "governance_decisions", decisions
    )
    return saved_decisions.select(
        "challenger_version",
        "holdout_start",
        "holdout_end",
        "champion_mae",
        "challenger_mae",
        col("improvement_pct").alias("observed_improvement_pct"),
        lit(float(settings.gate.min_improvement_pct)).alias("required_improvement_pct"),
        "decision",
    )


def walk_forward_promotions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest scheduled retraining: apply the promotion gate to each new seasonal model and write the lineage."""
    decisions = walk_forward(
        ZONE_DEMAND.read(spark, data_dir), settings.calendar.train, settings.gate
    )
    return (
        Workspace(spark, output_dir)
        .write("backtest_lineage", decisions)
        .drop("training_period", "reason")
    )
