"""Build the demand grid ``(zone_id, ts, demand)`` from trips and run data quality checks on a stored grid."""

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    dayofmonth,
    explode,
    last_day,
    lead,
    row_number,
    sequence,
    when,
)

from zonecast.functions.clock import (
    SLOTS_PER_DAY,
    parse_month_start,
    truncate_to_month,
    ceil_slot_index,
    timestamp_to_slot,
    slot_start,
)
from zonecast.operators.series import Series
from zonecast.operators.skew import BEFORE_HERE, RunningAggregate
from zonecast.periods import ALL_TIME, Period, in_any_period


def filter_requests(trips: DataFrame, period: Period) -> DataFrame:
    """Filter to trips with a pickup zone that were requested in the period, and add ``zone_id`` and ``ts``."""
    valid_trips = trips.where(
        col("pulocationid").isNotNull() & period.contains("request_datetime")
    )
    return valid_trips.withColumns(
        {
            "zone_id": col("pulocationid"),
            "ts": F.window("request_datetime", "15 minutes").start,
        }
    )


def count_requests(requests: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Count requests as ``demand`` per zone and non-empty 15-minute slot. Supports streaming DataFrames."""
    return requests.groupBy(*group_cols, "zone_id", "ts").agg(
        count("*").cast("int").alias("demand")
    )


def count_in_month_requests(trips: DataFrame) -> DataFrame:
    """Count trips per zone and slot, keeping only those requested within their ``source_month``."""
    counts = count_requests(filter_requests(trips, ALL_TIME), "source_month")
    return counts.where(
        truncate_to_month("ts") == parse_month_start("source_month")
    ).drop("source_month")


def fill_grid(
    counts: DataFrame, period: Period, zones: DataFrame | None = None
) -> DataFrame:
    """Densify the counts to one row per zone and slot in the period, filling missing demand with 0.

    ``zones`` specifies the output zones and defaults to those with counts in the period. If the
    period has an open start, each zone begins at its first count. Each row is exploded to generate
    the empty slots that follow it, so the zero-filled rows are never shuffled.
    """
    observed = counts.where(period.contains("ts")).select(
        "zone_id", timestamp_to_slot("ts").alias("counted"), "demand"
    )
    if zones is not None:
        observed = zones.select("zone_id").distinct().join(observed, "zone_id", "left")

    window = Window.partitionBy("zone_id").orderBy("counted")
    first_slot = col("counted")
    if period.start:
        first_slot = when(
            row_number().over(window) == 1, ceil_slot_index(period.start)
        ).otherwise(first_slot)
    last_slot = lead("counted", default=ceil_slot_index(period.end)).over(window) - 1

    slot_ranges = observed.withColumn("slots", sequence(first_slot, last_slot))
    return slot_ranges.withColumn("slot", explode("slots")).select(
        "zone_id",
        slot_start(col("slot")).alias("ts"),
        when(col("slot") == col("counted"), col("demand")).otherwise(0).alias("demand"),
    )


def build_grid(
    trips: DataFrame, period: Period, zones: DataFrame | None = None
) -> DataFrame:
    """Build the dense demand grid for a period from raw trips."""
    return fill_grid(count_requests(filter_requests(trips, period)), period, zones)


def zone_coverage(trips: DataFrame, earlier_month: str, later_month: str) -> DataFrame:
    """Count each zone's ``earlier_trips`` and ``later_trips``, and label it ``vanished``, ``new`` or ``both``."""

    def in_source_month(month: str) -> Column:
        return (col("source_month") == month) & Period.month(month).contains(
            "request_datetime"
        )

    in_earlier = in_source_month(earlier_month)
    in_later = in_source_month(later_month)
    counts = (
        trips.where(col("pulocationid").isNotNull() & (in_earlier | in_later))
        .groupBy(col("pulocationid").alias("zone_id"))
        .agg(
            count_if(in_earlier).alias("earlier_trips"),
            count_if(in_later).alias("later_trips"),
        )
    )
    coverage = when(col("later_trips") == 0, "vanished").when(
        col("earlier_trips") == 0, "new"
    )
    return counts.withColumn("coverage", coverage.otherwise("both"))


def check_completeness(grid: DataFrame) -> DataFrame:
    """Check, per month, that every zone present in that month has a row for every slot."""
    slots_in_month = SLOTS_PER_DAY * dayofmonth(last_day("month_start"))
    zone_counts = grid.groupBy(
        truncate_to_month("ts").alias("month_start"), "zone_id"
    ).agg(
        count("*").alias("zone_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    expected = count("*") * slots_in_month
    missing = expected - F.sum("zone_rows")
    return zone_counts.groupBy("month_start").agg(
        F.sum("zone_rows").alias("grid_rows"),
        count("*").alias("zones"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        expected.alias("expected_rows"),
        missing.alias("missing_rows"),
        count_if(col("zone_rows") < slots_in_month).alias("incomplete_zones"),
        (missing == 0).alias("is_complete"),
    )


def find_gaps(grid: DataFrame) -> DataFrame:
    """Find every run of consecutive missing slots between a zone's first and last row."""
    slot = timestamp_to_slot("ts")
    with_previous = Series.of(grid, ["zone_id"], "ts").running(
        {"previous": RunningAggregate(F.max, slot, BEFORE_HERE)}
    )
    missing = slot - col("previous") - 1
    return with_previous.rows.where(missing > 0).select(
        "zone_id",
        slot_start(col("previous") + 1).alias("gap_start"),
        slot_start(slot - 1).alias("gap_end"),
        missing.alias("missing_intervals"),
    )


def split_by_time(df: DataFrame, splits: Mapping[str, Period]) -> DataFrame:
    """Label each row with the ``split`` whose period contains its ``ts``, dropping rows outside all splits."""
    if not all(earlier.precedes(later) for earlier, later in pairwise(splits.values())):
        raise ValueError(
            f"splits {', '.join(splits)} must follow each other without overlapping"
        )
    label = coalesce(
        *(when(period.contains("ts"), name) for name, period in splits.items())
    )
    return df.where(in_any_period(splits.values(), "ts")).withColumn("split", label)
