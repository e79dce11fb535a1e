"""End-to-end pipelines: model development on the first month, production on the next, and both combined."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from zonecast.challenge import Challenge
from zonecast.operators import accuracy, drift, gate, monitoring, playback
from zonecast.operators.audit import audit_records, horizon_for_month
from zonecast.operators.series import Series
from zonecast.plans.development import ModelDevelopment, registry_metrics
from zonecast.plans.ingest import build_demand_grid, build_next_month_grid
from zonecast.plans.inputs import load_features
from zonecast.session import run_concurrently
from zonecast.settings import DEFAULTS, AlertPolicy, Settings
from zonecast.sources.model_registry import ModelRegistry
from zonecast.sources.stores import AuditTable
from zonecast.sources.workspace import Workspace, staged


def _deploy(development: ModelDevelopment, workspace: Workspace) -> float | None:
    """Save and register the champion, write its test-period audit records, and return its validation MAE."""
    metrics = development.crown(development.champion, ModelRegistry(workspace))
    forecasts = development.champion.forecast(
        development.examples_of(development.calendar.test)
    )
    AuditTable(workspace).replace(
        audit_records(forecasts, development.settings.versions.champion)
    )
    return metrics["MAE"]


def _report_alerts(
    series: Series,
    validation_mae: float | None,
    policy: AlertPolicy,
    reports: Workspace,
) -> Row:
    """Write rolling errors and alerts using the validation MAE as the baseline, and return the alert summary."""
    with_threshold = monitoring.with_fixed_limit(series, validation_mae, policy)
    alerts_df = reports.write(
        "alert_series",
        monitoring.alert_series(monitoring.with_alerts(with_threshold, policy)),
    )
    return reports.write("degradation", monitoring.alert_summary(alerts_df)).first()


def _deploy_and_report(development: ModelDevelopment, workspace: Workspace) -> None:
    settings = development.settings
    reports = workspace.folder("experiment")
    validation_mae = _deploy(development, workspace)
    periods = settings.calendar.fit, settings.calendar.test
    reports.write_all(
        model_comparison=development.against_baselines(),
        subgroup_metrics=development.by_subgroup(),
        drift_report=drift.report(
            development.examples, settings.drift.tested, *periods, settings.drift
        ),
    )
    series = monitoring.model_series(AuditTable(workspace).records())
    _report_alerts(series, validation_mae, replace(settings.alerts, warm_up=0), reports)


def run_experiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the development pipeline from demand grid to promotion gate, and return the test-period audit records.

    Models, registry, lineage and audit records are written to the output directory. Reports on baselines,
    subgroups, rolling errors and drift are written to its ``experiment`` subdirectory.
    """
    development = ModelDevelopment(spark, data_dir, settings)
    workspace = Workspace(spark, output_dir)
    run_concurrently(
        spark,
        lambda: _deploy_and_report(development, workspace),
        lambda: development.challenge,
    )
    development.gate_challenger(development.champion, ModelRegistry(workspace))
    return AuditTable(workspace).records()


class _ProductionMonthPipeline:
    """Run the saved model over the production month, computing features once and reusing them across steps."""

    def __init__(self, workspace: Workspace, data_dir: str, settings: Settings) -> None:
        self.settings = settings
        self.calendar = calendar = settings.calendar
        self.models = ModelRegistry(workspace)
        self.entry = self.models.entry(settings.versions.champion)
        self.model = self.models.load(self.entry)
        self.audit = AuditTable(workspace)
        self.reports = workspace.folder(f"production/{calendar.production_month}")
        self.periods = calendar.fit, calendar.production
        self.features = staged(
            load_features(workspace.spark, data_dir, settings.features, *self.periods)
        )
        self.month = self.features.where(calendar.production.contains("ts"))

    def serve(self) -> DataFrame:
        """Merge the month's forecasts into the audit table and return the stored records."""
        month = self.calendar.production_month
        forecasts = self.model.forecast(self.month)
        records = audit_records(
            forecasts, self.entry.model_version, horizon_for_month(month, self.calendar)
        )
        self.audit.replace_from(month, records)
        return self.audit.records(month)

    def monitor(self, audit_df: DataFrame) -> None:
        """Write the month's error, drift and alert reports. If no alert fires, record the champion as retained."""
        settings = self.settings
        series = monitoring.model_series(audit_df)
        self.reports.write_all(
            metrics=accuracy.audit_metrics(audit_df),
            rolling_performance=monitoring.performance_series(series, settings.alerts),
            drift_report=drift.report(
                self.features, settings.drift.monitored, *self.periods, settings.drift
            ),
            busiest_zone=playback.zone_forecasts(
                audit_df, playback.busiest_zone(self.month)
            ),
        )
        alert_summary = _report_alerts(
            series,
            self.entry.validation_metrics.get("MAE"),
            settings.alerts,
            self.reports,
        )
        if not alert_summary.degraded:
            reason = f"no sustained degradation in {self.calendar.production_month}: {gate.RETAIN}"
            self.models.note_review(
                self.entry.model_version, reason, registry_metrics(audit_df)
            )

    def retrain(self) -> Challenge:
        """Train a challenger on the first half of the month."""
        version = self.settings.versions.production_challenger
        return Challenge(
            version,
            self.month,
            self.month,
            self.calendar.production_retrain,
            self.settings,
        )

    def decide(self, challenge: Challenge) -> None:
        """Run the promotion gate against the current champion and write both models' holdout errors."""
        holdout = self.calendar.production_holdout
        champion_entry = self.models.reinstate_rival_of(challenge.version)
        scored_df = challenge.beside(
            self.models.load(champion_entry), self.month.where(holdout.contains("ts"))
        )
        versions = {
            "champion": champion_entry.model_version,
            "challenger": challenge.version,
        }
        forecasts = self.reports.write(
            "holdout_forecasts", scored_df.select("zone_id", "ts", "demand", *versions)
        )
        challenge.settle(
            forecasts, self.models, f"retrained in production and tested on {holdout}"
        )

        champion_df, challenger_df = (
            audit_records(forecasts.withColumn("forecast", col(role)), version)
            for role, version in versions.items()
        )
        self.reports.write(
            "holdout_errors",
            accuracy.error_distribution(champion_df.unionByName(challenger_df)),
        )


def run_production_month(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score a new month with the saved model, monitor it, evaluate a challenger, and return the month's audit records.

    The output directory must contain the outputs of :func:`run_experiment`. Reports are written to its
    ``production`` subdirectory. Without ``output_dir``, this is a trial run that first deploys its own model.
    """
    workspace = Workspace(spark, output_dir)
    if output_dir is None:
        _deploy(ModelDevelopment(spark, data_dir, settings), workspace)

    pipeline = _ProductionMonthPipeline(workspace, data_dir, settings)
    audit_df = pipeline.serve()
    challenge, _ = run_concurrently(
        spark, pipeline.retrain, lambda: pipeline.monitor(audit_df)
    )
    pipeline.decide(challenge)
    return audit_df


def _compare_to_baselines(comparison: DataFrame, *baselines: str) -> DataFrame:
    """Return one row flagging whether the trained model has lower MAE and RMSE than each baseline, and than all."""

    def get_metric(model: str, metric: str) -> Column:
        return F.max(when(col("model") == model, col(metric)))

    conditions = {
        f"beats_{baseline}": (
            get_metric("learned", "mae") < get_metric(baseline, "mae")
        )
        & (get_metric("learned", "rmse") < get_metric(baseline, "rmse"))
        for baseline in baselines
    }
    flags_df = comparison.agg(
        *(condition.alias(name) for name, condition in conditions.items())
    )
    return flags_df.withColumn("beats_all", expr(" AND ".join(conditions)))


def trips_to_production(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train, deploy, audit and monitor a model from two months of raw trips, and return all audit records.

    Grids, model, registry and audit records are written to the output directory, the baseline comparison to its
    ``experiment`` subdirectory, and the second month's error, drift and alert reports to ``production``.
    """
    workspace = Workspace(spark, output_dir)
    build_demand_grid(spark, data_dir, workspace.root, settings=settings)
    build_next_month_grid(spark, data_dir, workspace.root, settings=settings)

    development = ModelDevelopment(spark, workspace.root, settings)
    reports = workspace.folder("experiment")
    _deploy(development, workspace)
    comparison = reports.write("model_comparison", development.against_baselines())
    reports.write(
        "baseline_verdict", _compare_to_baselines(comparison, "naive", "seasonal")
    )

    pipeline = _ProductionMonthPipeline(workspace, workspace.root, settings)
    pipeline.monitor(pipeline.serve())
    return AuditTable(workspace).records()
