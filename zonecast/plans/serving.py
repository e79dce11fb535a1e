"""Batch inference jobs for a request table, the next 15-minute interval, or a full month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from zonecast.functions.rounding import round_to_hundredths
from zonecast.operators import requests
from zonecast.operators.audit import audit_records, horizon_for_month
from zonecast.periods import Period
from zonecast.plans.development import workspace_with_champion
from zonecast.plans.inputs import load_features
from zonecast.session import checkpointed
from zonecast.settings import DEFAULTS, Settings
from zonecast.sources.model_registry import ModelRegistry
from zonecast.sources.stores import AuditTable
from zonecast.sources.tables import FORECAST_REQUESTS, ZONE_DEMAND
from zonecast.sources.workspace import Workspace


def _read_validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.validate(
        FORECAST_REQUESTS.read(spark, data_dir), ZONE_DEMAND.read(spark, data_dir)
    )


def _sort_out(
    validated: DataFrame, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Write accepted and rejected requests to separate tables. Rejected rows keep their raw text and reason."""
    validated = checkpointed(validated)
    is_valid = col("verdict") == requests.OK
    tables = workspace.write_all(
        accepted_requests=validated.where(is_valid),
        rejected_requests=validated.where(~is_valid),
    )
    return tables["accepted_requests"], tables["rejected_requests"]


def _format_forecasts(forecasts: DataFrame, version: str, *columns: str) -> DataFrame:
    rounded = round_to_hundredths(col("forecast")).alias("predicted_demand")
    return forecasts.select(*columns, rounded, lit(version).alias("model_version"))


def validate_forecast_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate forecast requests, write the valid ones and quarantine those with an invalid zone or timestamp."""
    accepted, rejected = _sort_out(
        _read_validated_requests(spark, data_dir), Workspace(spark, output_dir)
    )
    return accepted.unionByName(rejected).drop("ts_text")


def point_in_time_features(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build point-in-time features for each valid request, imputing missing history with a seasonal mean."""
    accepted = checkpointed(
        requests.filter_valid(_read_validated_requests(spark, data_dir))
    )
    features = requests.build_point_in_time_features(
        accepted, ZONE_DEMAND.read(spark, data_dir), settings.features
    )
    return requests.join_cell_results(accepted, features).select(
        "request_id", *features.columns
    )


def serve_forecast_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score the requests with the champion stored in the output directory, and write the responses.

    Each zone and 15-minute interval is forecast once, regardless of how many requests refer to it.
    """
    workspace = workspace_with_champion(spark, data_dir, output_dir, settings)
    version, model = ModelRegistry(workspace).load_champion()

    valid_requests, _ = _sort_out(_read_validated_requests(spark, data_dir), workspace)
    accepted = requests.filter_valid(valid_requests)
    features = requests.build_point_in_time_features(
        accepted, ZONE_DEMAND.read(spark, data_dir), settings.features
    )
    responses = requests.join_cell_results(accepted, model.forecast(features))
    return workspace.write(
        "answers", _format_forecasts(responses, version, *accepted.columns)
    )


def forecast_next_interval(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Forecast each zone's next 15-minute interval with the champion stored in the output directory."""
    workspace = workspace_with_champion(spark, data_dir, output_dir, settings)
    version, model = ModelRegistry(workspace).load_champion()
    history = requests.recent_history(
        ZONE_DEMAND.read(spark, data_dir), settings.features
    )
    forecasts = model.forecast(
        requests.build_next_interval_features(history, settings.features)
    )
    return workspace.write(
        "next_forecasts",
        _format_forecasts(forecasts, version, "zone_id", "ts", "last_demand"),
    )


def forecast_month(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    month: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backfill a month of forecasts into the audit table with the champion stored in the output directory.

    Each 15-minute interval is forecast from earlier demand only. The forecasts overwrite the rows for that
    model version and month, leaving the rest of the audit table unchanged.
    """
    month = month or settings.calendar.production_month
    workspace = workspace_with_champion(spark, data_dir, output_dir, settings)
    version, model = ModelRegistry(workspace).load_champion()
    forecasts = model.forecast(
        load_features(spark, data_dir, settings.features, Period.month(month))
    )
    audit_table = AuditTable(workspace)
    audit_table.replace_month(
        month,
        version,
        audit_records(forecasts, version, horizon_for_month(month, settings.calendar)),
    )
    return audit_table.records(month).where(col("model_version") == version)
