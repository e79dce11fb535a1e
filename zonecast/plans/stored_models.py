"""Job that verifies stored models before a rollout or rollback."""

from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession

from zonecast.errors import MissingInputError
from zonecast.functions.clock import QUARTER_HOUR
from zonecast.functions.metrics import METRIC_DIGITS
from zonecast.operators import accuracy, gate, registry
from zonecast.operators.audit import unrounded_records
from zonecast.operators.features import drop_burn_in
from zonecast.periods import Period
from zonecast.plans.development import ModelDevelopment
from zonecast.plans.inputs import load_features
from zonecast.session import create_literal_df
from zonecast.settings import DEFAULTS, Settings
from zonecast.sources.model_registry import ModelRegistry
from zonecast.sources.workspace import Workspace

# The recomputed MAE must differ from the registered MAE by less than this.
MAE_TOLERANCE = 0.0002
_AUDIT_RESULT_SCHEMA = (
    "model_version string, training_start date, training_end date, trees int, eval_rows bigint, "
    "registered_mae double, replayed_mae double, reproduced boolean"
)


def _load_evaluation_rows(
    spark: SparkSession, data_dir: str, training_period: Period, settings: Settings
) -> DataFrame:
    """Load the evaluation set used to compute the registered MAE of a model trained on ``training_period``."""
    calendar = settings.calendar
    spec = settings.features
    dev_eval_periods = {
        calendar.fit: calendar.validation,
        calendar.retrain: calendar.retrain_holdout,
    }
    if training_period in dev_eval_periods:
        return drop_burn_in(
            load_features(spark, data_dir, spec, dev_eval_periods[training_period]),
            spec,
        )
    if training_period == calendar.production_retrain:
        return load_features(spark, data_dir, spec, calendar.production_holdout)
    return load_features(
        spark,
        data_dir,
        spec,
        gate.train_holdout_periods(training_period.end, settings.gate)[1],
    )


def _audit_model(
    entry: Row, model_registry: ModelRegistry, data_dir: str, settings: Settings
) -> dict:
    model, (first_ts, last_ts) = model_registry.load(entry), map(
        datetime.fromisoformat, entry.training_period
    )
    eval_df = _load_evaluation_rows(
        model_registry.workspace.spark,
        data_dir,
        Period(first_ts, last_ts + QUARTER_HOUR),
        settings,
    )
    metrics = accuracy.audit_metrics(
        unrounded_records(model.forecast(eval_df), entry.model_version)
    ).first()
    registered_mae = registry.registered_mae(entry)
    is_comparable = None not in (registered_mae, metrics.mae)
    return {
        "model_version": entry.model_version,
        "training_start": first_ts.date(),
        "training_end": last_ts.date(),
        "trees": model.trees.getNumTrees,
        "eval_rows": metrics.n,
        "registered_mae": registered_mae,
        "replayed_mae": metrics.mae,
        "reproduced": is_comparable
        and round(abs(registered_mae - metrics.mae), METRIC_DIGITS) < MAE_TOLERANCE,
    }


def stored_model_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Reload every model registered in the output directory, and check that it reproduces its registered MAE.

    Models are not refitted or modified, and a missing or unreadable model raises an error. Without an output
    directory this is a trial run that first trains two models and runs the promotion gate.
    """
    model_registry = ModelRegistry(Workspace(spark, output_dir))
    if output_dir is None:
        development = ModelDevelopment(spark, data_dir, settings)
        development.fit_both(model_registry)
        development.gate_challenger(development.champion, model_registry)
    entries = model_registry.entries().orderBy("entry_no").collect()
    if not entries:
        raise MissingInputError(
            f"no model is registered in {model_registry.workspace.root}"
        )
    return create_literal_df(
        spark,
        [_audit_model(entry, model_registry, data_dir, settings) for entry in entries],
        _AUDIT_RESULT_SCHEMA,
    )
