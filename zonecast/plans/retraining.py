"""Jobs that train a challenger, evaluate it against the champion for promotion, and update the registry."""

from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by

from zonecast.challenge import Challenge
from zonecast.errors import MissingInputError
from zonecast.operators import gate, registry
from zonecast.operators.audit import to_grid_cells
from zonecast.operators.features import add_features, extend_grid
from zonecast.plans.development import ModelDevelopment, registry_metrics
from zonecast.plans.inputs import read_champion_audit
from zonecast.plans.monitoring import sustained_degradation
from zonecast.session import create_literal_df
from zonecast.settings import DEFAULTS, Settings
from zonecast.sources.model_registry import ModelRegistry
from zonecast.sources.tables import PREDICTION_LOG, ZONE_DEMAND
from zonecast.sources.workspace import Workspace, staged

_RETRAINING_RESULT_SCHEMA = (
    "trigger_at timestamp_ntz, train_rows bigint, holdout_rows bigint, champion_mae double, "
    "challenger_mae double, decision string"
)


def retrain_and_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Retrain on a longer window and run the promotion gate against the champion in the output directory.

    Without ``output_dir``, this is a trial run that also trains its own champion.
    """
    model_registry = ModelRegistry(Workspace(spark, output_dir))
    development = ModelDevelopment(spark, data_dir, settings)
    if output_dir is None:
        development.fit_both(model_registry)
    champion = model_registry.load(
        model_registry.reinstate_rival_of(settings.versions.challenger)
    )
    return development.gate_challenger(champion, model_registry).select(
        "train_rows",
        "holdout_rows",
        "high_zones",
        "champion_mae",
        "challenger_mae",
        "champion_high_mae",
        "challenger_high_mae",
        "improvement_pct",
        "high_regression_pct",
        "promoted",
    )


def _retrain_on_trigger(
    spark: SparkSession,
    data_dir: str,
    trigger_at: datetime,
    model_registry: ModelRegistry,
    settings: Settings,
) -> Row:
    """Train a challenger on pre-trigger data and run the promotion gate against logged post-trigger forecasts."""
    challenger_version = settings.versions.after_trigger(trigger_at)
    champion_version = model_registry.reinstate_rival_of(
        challenger_version
    ).model_version
    if champion_version != settings.versions.champion:
        raise MissingInputError(
            f"the champion {champion_version} has logged no forecasts that a challenger could be held against"
        )

    training, holdout = gate.train_holdout_periods(trigger_at, settings.gate)
    full_period = training.through(holdout)
    grid = ZONE_DEMAND.read(
        spark, data_dir, full_period.with_history(settings.features.reach)
    )
    series = extend_grid(
        grid,
        to_grid_cells(read_champion_audit(spark, data_dir, settings, holdout)),
        grid.count(),
    )
    features = staged(add_features(series, settings.features, full_period))

    challenge = Challenge(challenger_version, features, grid, training, settings)
    labeled_df = features.where(col("actual_demand").isNotNull())
    holdout_df = labeled_df.withColumns(
        {"champion": col("predicted_demand"), "demand": col("actual_demand")}
    )
    reason = f"triggered at {trigger_at} and tested on {holdout}"
    return challenge.settle(
        challenge.model.forecast(holdout_df, "challenger"), model_registry, reason
    ).first()


def _last_logged_champion(
    prediction_log: DataFrame, model_registry: ModelRegistry
) -> Row:
    """Return the entry of the latest champion with scored forecasts in the log, falling back to the current one."""
    scored_versions = (
        prediction_log.where(col("actual_demand").isNotNull())
        .select("model_version")
        .distinct()
    )
    scored_champions = model_registry.past_champions().join(
        scored_versions, "model_version", "left_semi"
    )
    version = scored_champions.agg(max_by("model_version", "start_event_id")).first()[0]
    return model_registry.entry(version) if version else model_registry.champion()


def triggered_retraining(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Retrain only if the audit log shows sustained degradation, and run the promotion gate on the following days.

    The registry's champion is evaluated on its logged forecasts, so its model artifact is not required.
    Without logged forecasts, no challenger can be compared with it. The challenger's version is derived from
    the trigger timestamp, so a rerun overwrites its registry entry instead of adding a duplicate.
    """
    champion_version = settings.versions.champion
    calendar = settings.calendar
    model_registry = ModelRegistry(Workspace(spark, output_dir))
    if model_registry.events().isEmpty():
        metrics = registry_metrics(
            read_champion_audit(spark, data_dir, settings, calendar.validation)
        )
        model_registry.register(
            champion_version,
            None,
            calendar.fit,
            metrics,
            registry.CHAMPION,
            "deployed; known from its audit",
        )

    monitored_entry = _last_logged_champion(
        PREDICTION_LOG.read(spark, data_dir), model_registry
    )
    if monitored_entry.model_version != champion_version:
        settings = settings.watching(
            monitored_entry.model_version, registry.registered_mae(monitored_entry)
        )
    trigger_at = (
        sustained_degradation(spark, data_dir, settings=settings)
        .agg(F.min("prediction_timestamp"))
        .first()[0]
    )
    if trigger_at is None:
        model_registry.note_review(
            monitored_entry.model_version, f"no sustained degradation: {gate.RETAIN}"
        )
        model_registry.write_lineage()
        result = {"decision": gate.RETAIN}
    else:
        result = _retrain_on_trigger(
            spark, data_dir, trigger_at, model_registry, settings
        ).asDict()
    return create_literal_df(
        spark, [result | {"trigger_at": trigger_at}], _RETRAINING_RESULT_SCHEMA
    )
