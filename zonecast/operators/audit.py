"""Audit records: the forecast, model version and actual demand for each zone and 15-minute interval."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, max_by, when

from zonecast.functions.metrics import clip_to_non_negative
from zonecast.functions.rounding import round_to_hundredths
from zonecast.operators.skew import never_broadcast, prefilter_by_keys
from zonecast.settings import Calendar

HORIZON = "15min"
OUTCOME_SCHEMA = (
    "zone_id bigint, prediction_timestamp timestamp_ntz, predicted_demand double, actual_demand int, "
    "error double, absolute_error double"
)
RECORD_SCHEMA = (
    "prediction_timestamp timestamp_ntz, zone_id bigint, prediction_horizon string, predicted_demand double, "
    "actual_demand int, error double, absolute_error double, model_version string"
)
RECORD_COLUMNS = tuple(field.split()[0] for field in RECORD_SCHEMA.split(", "))
FORECAST_COLUMNS = (
    "zone_id",
    "prediction_timestamp",
    "predicted_demand",
    "actual_demand",
)


def logged_forecasts(audit_log: DataFrame, version: str | None = None) -> DataFrame:
    """Deduplicate logged forecasts, optionally for one version. Duplicates are combined before the shuffle."""
    if version is None:
        return audit_log.select("model_version", *FORECAST_COLUMNS).distinct()
    forecasts = (
        audit_log.where(col("model_version") == version)
        .select(*FORECAST_COLUMNS)
        .distinct()
    )
    return forecasts.select(lit(version).alias("model_version"), *FORECAST_COLUMNS)


def scored_forecasts(audit_log: DataFrame, version: str | None = None) -> DataFrame:
    """Return the :func:`logged_forecasts` with non-null actual demand."""
    return logged_forecasts(audit_log.where(col("actual_demand").isNotNull()), version)


def to_grid_cells(audit: DataFrame) -> DataFrame:
    """Select one model's logged forecasts and actuals, keyed by the grid's ``zone_id`` and ``ts``."""
    return audit.select(
        "zone_id",
        col("prediction_timestamp").alias("ts"),
        "predicted_demand",
        "actual_demand",
    )


def observed_demand(audit: DataFrame) -> DataFrame:
    """Return the actuals from one model's audit records in the demand grid schema."""
    return to_grid_cells(audit).select(
        "zone_id", "ts", col("actual_demand").alias("demand")
    )


def error_columns(forecast: Column, actual: Column) -> dict[str, Column]:
    """Build the audit's signed and absolute error columns, rounded to two decimals."""
    error = round_to_hundredths(forecast - actual)
    return {"error": error, "absolute_error": F.abs(error)}


def with_errors(audit: DataFrame) -> DataFrame:
    """Add error columns computed from the logged forecast."""
    return audit.withColumns(
        error_columns(col("predicted_demand"), col("actual_demand"))
    )


def compute_outcomes(forecasts: DataFrame) -> DataFrame:
    """Convert rows of ``zone_id``, ``ts``, ``demand`` and raw ``forecast`` to the audit's outcome columns.

    Errors are computed from the unrounded forecast.
    """
    forecast = clip_to_non_negative(col("forecast"))
    return forecasts.select(
        "zone_id",
        col("ts").alias("prediction_timestamp"),
        round_to_hundredths(forecast).alias("predicted_demand"),
        col("demand").alias("actual_demand"),
        *(
            column.alias(name)
            for name, column in error_columns(forecast, col("demand")).items()
        ),
    )


def horizon_for_month(month: str, calendar: Calendar) -> str | None:
    """Return the horizon for a month's audit records. It is only logged before the production month."""
    return HORIZON if month < calendar.production_month else None


def audit_records(
    forecasts: DataFrame, version: str, horizon: str | None = HORIZON
) -> DataFrame:
    """Build complete audit records by adding the model version and horizon to :func:`compute_outcomes`."""
    metadata_cols = {
        "model_version": lit(version),
        "prediction_horizon": lit(horizon).cast("string"),
    }
    return (
        compute_outcomes(forecasts).withColumns(metadata_cols).select(*RECORD_COLUMNS)
    )


def unrounded_records(forecasts: DataFrame, version: str) -> DataFrame:
    """Map raw forecasts to the audit's column names, for evaluations that need full precision."""
    return forecasts.select(
        lit(version).alias("model_version"),
        "zone_id",
        col("ts").alias("prediction_timestamp"),
        col("forecast").alias("predicted_demand"),
        col("demand").alias("actual_demand"),
    )


def union_attempts_and_actuals(attempts: DataFrame, grid: DataFrame) -> DataFrame:
    """Union raw forecasts and grid rows (batch or streaming), filling missing columns with nulls."""
    return attempts.unionByName(grid, allowMissingColumns=True)


def match_latest_attempts(df: DataFrame) -> DataFrame:
    """Return the ``forecast`` of each cell's latest attempt, with its ``demand`` if available.

    One aggregation over :func:`union_attempts_and_actuals` selects the attempt, deduplicates and matches
    forecasts to actuals, with a single shuffle.
    """
    grouped = df.groupBy("zone_id", "ts")
    matched = grouped.agg(
        max_by("raw_prediction", "attempt").alias("forecast"),
        F.max("demand").alias("demand"),
    )
    return matched.where(col("forecast").isNotNull())


def with_actual_state(audit: DataFrame) -> DataFrame:
    """Add ``actual_state``: ``logged`` if the row has an actual, otherwise ``pending``."""
    return audit.withColumn(
        "actual_state", when(isnull("actual_demand"), "pending").otherwise("logged")
    )


def backfill_actuals(audit: DataFrame, grid: DataFrame) -> DataFrame:
    """Backfill pending rows from the grid and mark them ``filled``. Only pending rows and their cells are shuffled."""
    is_pending = isnull("actual_demand")
    join_keys = ["zone_id", "prediction_timestamp"]
    actuals = grid.select("zone_id", col("ts").alias("prediction_timestamp"), "demand")
    actuals = prefilter_by_keys(
        actuals, audit.where(is_pending).select(*join_keys), join_keys
    )
    joined = audit.where(is_pending).join(never_broadcast(actuals), join_keys, "left")
    state = when(isnull("demand"), "pending").otherwise("filled")
    backfilled = with_errors(
        joined.withColumns({"actual_demand": col("demand"), "actual_state": state})
    )
    return audit.where(~is_pending).unionByName(backfilled.drop("demand"))
