"""Queries for inspecting individual forecasts in one model's audit log."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, lit, min_by, row_number, struct

from zonecast.functions.clock import timestamp_ntz_lit
from zonecast.operators.audit import FORECAST_COLUMNS, with_errors
from zonecast.operators.ranking import zone_totals
from zonecast.operators.skew import WHOLE_KEY, RunningAggregate, scan

_TIME_COLUMN = "prediction_timestamp"


def get_median_timestamp(audit_df: DataFrame) -> datetime | None:
    """Return the median of the distinct prediction timestamps, using the upper median for an even count."""
    aggregates = {
        "place": RunningAggregate(F.sum, lit(1)),
        "places": RunningAggregate(F.sum, lit(1), WHOLE_KEY),
    }
    timestamps_df = scan(
        audit_df.select(_TIME_COLUMN).distinct(), [], [_TIME_COLUMN], aggregates
    )
    median_row = timestamps_df.where(
        col("place") == floor(col("places") / 2) + 1
    ).first()
    return median_row[_TIME_COLUMN] if median_row else None


def as_of(audit_df: DataFrame, as_of_ts: datetime | None, context: int) -> DataFrame:
    """Return each zone's latest ``context`` rows at or before ``as_of_ts``, with their errors."""
    latest_first = Window.partitionBy("zone_id").orderBy(desc(_TIME_COLUMN))
    ranked_df = audit_df.where(
        col(_TIME_COLUMN) <= timestamp_ntz_lit(as_of_ts)
    ).withColumn("age", row_number().over(latest_first))
    recent_df = with_errors(
        ranked_df.where(col("age") <= context).select(*FORECAST_COLUMNS)
    )
    return recent_df.withColumn(
        "at_clock", col(_TIME_COLUMN) == timestamp_ntz_lit(as_of_ts)
    )


def busiest_zone(grid_df: DataFrame) -> int | None:
    """Return the zone with the highest total demand, breaking ties by lowest zone id."""
    return (
        zone_totals(grid_df)
        .agg(min_by("zone_id", struct(-col("total_demand"), "zone_id")))
        .first()[0]
    )


def zone_forecasts(audit_df: DataFrame, zone_id: int | None) -> DataFrame:
    """Return one zone's forecasts and actuals. Filtering on a literal enables predicate pushdown."""
    return audit_df.where(col("zone_id") == lit(zone_id)).select(*FORECAST_COLUMNS)
