"""Data quality checks on raw trip data, reported per ``source_month``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnan,
    isnull,
    lit,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from zonecast.functions.clock import (
    parse_month_start,
    truncate_to_month,
    timestamp_to_slot,
)
from zonecast.functions.metrics import percent
from zonecast.operators.skew import WHOLE_KEY, RunningAggregate, scan
from zonecast.session import create_literal_df

PROVIDER_CODE = "hvfhs_license_num"
OPERATIONAL_COLUMNS = (
    PROVIDER_CODE,
    "request_datetime",
    "pickup_datetime",
    "pulocationid",
    "trip_miles",
    "base_passenger_fare",
)

# Log2 of the hashes kept by a distinct-count sketch. It is exact up to that size, with about 0.8% error beyond it.
SKETCH_BITS = 14


def aggregate_trip_stats(trips_df: DataFrame) -> DataFrame:
    """Aggregate the statistics for the profiling reports in one pass, per month, zone and provider code.

    Each row has the ``trips`` count, the ``first`` and ``last`` request times, the number of requests ``outside``
    the source month, and a ``missing`` struct with the missing-value count of each operational column.
    """
    is_outside_month = truncate_to_month("request_datetime") != parse_month_start(
        "source_month"
    )
    return trips_df.groupBy("source_month", "pulocationid", PROVIDER_CODE).agg(
        count("*").alias("trips"),
        F.min("request_datetime").alias("first"),
        F.max("request_datetime").alias("last"),
        count_if(is_outside_month).alias("outside"),
        struct(*_missing_counts(trips_df, OPERATIONAL_COLUMNS)).alias("missing"),
    )


def delivery_profile(stats_df: DataFrame, column_count: int) -> DataFrame:
    """Report each month's size, time range, out-of-month rows and zone count from :func:`aggregate_trip_stats`."""
    return stats_df.groupBy("source_month").agg(
        F.sum("trips").alias("trip_rows"),
        lit(column_count).alias("column_count"),
        F.min("first").alias("first_request"),
        F.max("last").alias("last_request"),
        F.sum("outside").alias("outside_rows"),
        percent(F.sum("outside"), F.sum("trips")).alias("outside_pct"),
        count_distinct("pulocationid").alias("zones"),
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Return the position, name and data type of each column."""
    columns = [
        {"position": position, "column_name": name, "column_type": dtype}
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    return create_literal_df(
        df.sparkSession, columns, "position int, column_name string, column_type string"
    )


def _missing_counts(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    dtypes = {name.lower(): dtype for name, dtype in df.dtypes}

    def is_missing(column: str) -> Column:
        is_float = dtypes[column] in ("float", "double")
        return isnull(column) | isnan(column) if is_float else isnull(column)

    return [count_if(is_missing(column)).alias(column) for column in columns]


def _missing_report(
    counts_df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    return (
        counts_df.unpivot(
            [*by, "all_rows"], list(columns), "column_name", "missing_count"
        )
        .withColumn("missing_pct", percent(col("missing_count"), col("all_rows")))
        .drop("all_rows")
    )


def count_missing_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the null or NaN values in each column in one pass."""
    counts_df = df.groupBy(*by).agg(
        count("*").alias("all_rows"), *_missing_counts(df, columns)
    )
    return _missing_report(counts_df, columns, by)


def missing_values_from_stats(stats_df: DataFrame) -> DataFrame:
    """Build the :func:`count_missing_values` report for each source month from :func:`aggregate_trip_stats`."""
    sum_exprs = (
        F.sum(col("missing")[column]).alias(column) for column in OPERATIONAL_COLUMNS
    )
    counts_df = stats_df.groupBy("source_month").agg(
        F.sum("trips").alias("all_rows"), *sum_exprs
    )
    return _missing_report(counts_df, OPERATIONAL_COLUMNS, ["source_month"])


def provider_shares(
    df: DataFrame, providers_df: DataFrame, trips_per_row: Column
) -> DataFrame:
    """Compute trip count and market share per provider code. Trips with a null code count only in the total."""
    counts_df = df.groupBy("source_month", PROVIDER_CODE).agg(
        F.sum(trips_per_row).alias("trip_count")
    )
    return (
        scan(
            counts_df,
            ["source_month"],
            [PROVIDER_CODE],
            {"all_trips": RunningAggregate(F.sum, col("trip_count"), WHOLE_KEY)},
        )
        .where(col(PROVIDER_CODE).isNotNull())
        .join(providers_df, PROVIDER_CODE, "left")
        .select(
            "source_month",
            PROVIDER_CODE,
            "provider_name",
            "trip_count",
            percent(col("trip_count"), col("all_trips")).alias("share_pct"),
        )
    )


def approx_coverage(trips_df: DataFrame) -> DataFrame:
    """Estimate the number of distinct zones and occupied grid cells. Only fixed-size sketches are shuffled."""
    zone_id = col("pulocationid")
    slot = timestamp_to_slot("request_datetime")
    cell_hash = when(
        zone_id.isNotNull() & col("request_datetime").isNotNull(),
        xxhash64(zone_id, slot),
    )
    estimates = (
        theta_sketch_estimate(theta_sketch_agg(value, SKETCH_BITS)).alias(name)
        for name, value in {"zones": zone_id, "occupied_cells": cell_hash}.items()
    )
    return trips_df.groupBy("source_month").agg(
        count("*").alias("trip_rows"), *estimates
    )
