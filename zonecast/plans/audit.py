"""Jobs that write and maintain the audit table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from zonecast.operators import audit
from zonecast.settings import DEFAULTS, Settings
from zonecast.sources.stores import AuditTable
from zonecast.sources.tables import PREDICTION_LOG, RERUN_FORECASTS, ZONE_DEMAND
from zonecast.sources.workspace import Workspace


def _read_rerun_with_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    combined = audit.union_attempts_and_actuals(
        RERUN_FORECASTS.read(spark, data_dir), ZONE_DEMAND.read(spark, data_dir)
    )
    return audit.match_latest_attempts(combined).where(col("demand").isNotNull())


def _get_or_create_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> AuditTable:
    """Return the audit table in ``output_dir``, initializing it from the deduplicated prediction log if needed."""
    table = AuditTable(Workspace(spark, output_dir))
    if not table.exists() and PREDICTION_LOG.exists(spark, data_dir):
        table.replace(PREDICTION_LOG.read(spark, data_dir).distinct())
    return table


def replay_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the audit table from the champion's raw predictions and actual demand, overwriting any existing table."""
    table = AuditTable(Workspace(spark, output_dir))
    table.replace(
        audit.audit_records(
            _read_rerun_with_actuals(spark, data_dir), settings.versions.champion
        )
    )
    return table.records()


def audit_period_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    month: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Overwrite the audit table from ``month`` onward with a scoring rerun, preserving earlier rows."""
    table = _get_or_create_audit(spark, data_dir, output_dir)
    rerun = audit.audit_records(
        _read_rerun_with_actuals(spark, data_dir),
        settings.versions.champion,
        horizon=None,
    )
    table.replace_from(month or settings.calendar.production_month, rerun)
    return table.read().select(*PREDICTION_LOG.types)


def audit_backfill_actuals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill late-arriving actuals from the demand grid into audit rows that are still missing them."""
    table = _get_or_create_audit(spark, data_dir, output_dir)
    table.backfill(ZONE_DEMAND.read(spark, data_dir))
    rows = table.read().select(
        *PREDICTION_LOG.types, "error", "absolute_error", "actual_state"
    )
    return rows.drop("prediction_horizon")
