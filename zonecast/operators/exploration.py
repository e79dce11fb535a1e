"""Exploratory analysis of demand over time and across zones.

Zero-demand rows are included in the statistics. Missing 15-minute slots are treated as unknown and excluded.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    hour,
    lit,
    sequence,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from zonecast.functions.clock import (
    DAY_NAMES,
    SATURDAY,
    calendar_columns,
    truncate_to_day,
)
from zonecast.functions.metrics import percent
from zonecast.operators import distributions
from zonecast.periods import Period, in_any_period
from zonecast.session import checkpointed

PERCENTILES = {
    "p50": Fraction(50, 100),
    "p90": Fraction(90, 100),
    "p99": Fraction(99, 100),
}
PERCENTILE_RANK_ERROR = 0.0005
DEMAND_BINS = 100
ZONE_MEAN_BINS = 40


def hourly_totals(grid: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Aggregate row count, total and peak demand per hour of the week. One scan serves all time profiles."""
    calendar = calendar_columns("ts")
    return grid.groupBy(
        *group_cols, *(calendar[name].alias(name) for name in ("dayofweek", "hour"))
    ).agg(
        count("*").alias("intervals"),
        F.sum("demand").alias("total_demand"),
        F.max("demand").alias("max_demand"),
    )


def hourly_totals_by_date(grid: DataFrame) -> DataFrame:
    """Compute :func:`hourly_totals` for each ``demand_date``."""
    return hourly_totals(grid, truncate_to_day("ts").alias("demand_date"))


def _mean_demand(predicate: str = "true") -> Column:
    """Build a mean demand aggregate over :func:`hourly_totals` that weights every grid row equally."""
    return expr(
        f"sum(total_demand) FILTER (WHERE {predicate}) / sum(intervals) FILTER (WHERE {predicate})"
    )


def daily_totals(hourly_df: DataFrame) -> DataFrame:
    """Roll up :func:`hourly_totals_by_date` to daily demand, filling gaps in the date range with 0."""
    totals = checkpointed(
        hourly_df.groupBy("demand_date").agg(
            F.sum("total_demand").alias("total_demand")
        )
    )
    date_spine = totals.agg(
        explode(sequence(F.min("demand_date"), F.max("demand_date"))).alias(
            "demand_date"
        )
    )
    return date_spine.join(totals, "demand_date", "left").fillna({"total_demand": 0})


def hourly_means(hourly_df: DataFrame) -> DataFrame:
    """Compute overall, weekday and weekend mean demand by hour of day from :func:`hourly_totals`."""
    return hourly_df.groupBy("hour").agg(
        _mean_demand().alias("mean_demand"),
        _mean_demand(f"dayofweek < {SATURDAY}").alias("weekday_mean"),
        _mean_demand(f"dayofweek >= {SATURDAY}").alias("weekend_mean"),
    )


def weekday_means(hourly_df: DataFrame) -> DataFrame:
    """Compute mean demand by day of week from :func:`hourly_totals`."""
    day_name = get(lit(list(DAY_NAMES)), "dayofweek").alias("day_name")
    return hourly_df.groupBy("dayofweek").agg(
        day_name, _mean_demand().alias("mean_demand")
    )


def zone_volumes(hourly_df: DataFrame) -> DataFrame:
    """Compute each zone's total, mean and peak demand from :func:`hourly_totals` grouped by zone."""
    return hourly_df.groupBy("zone_id").agg(
        F.sum("intervals").alias("intervals"),
        F.sum("total_demand").alias("total_demand"),
        _mean_demand().alias("mean_demand"),
        F.max("max_demand").alias("max_demand"),
    )


def holiday_means(grid: DataFrame, holiday: Period, regular_day: Period) -> DataFrame:
    """Compute mean demand by hour for a holiday and a regular day."""
    days = {"holiday_mean": holiday, "regular_mean": regular_day}
    means = (
        avg(when(day.contains("ts"), col("demand"))).alias(name)
        for name, day in days.items()
    )
    return (
        grid.where(in_any_period(days.values(), "ts"))
        .groupBy(hour("ts").alias("hour"))
        .agg(*means)
    )


def zone_statistics(grid: DataFrame) -> DataFrame:
    """Compute each zone's total and mean demand, dispersion and time range.

    ``vmr`` is the variance-to-mean ratio (1 for Poisson arrivals); ``cv`` is the coefficient of
    variation (standard deviation divided by the mean).
    """
    mean = avg("demand")
    variance = var_samp("demand")
    return grid.groupBy("zone_id").agg(
        count("*").alias("intervals"),
        F.sum("demand").alias("total_demand"),
        mean.alias("mean_demand"),
        sqrt(variance).alias("std_demand"),
        try_divide(variance, mean).alias("vmr"),
        try_divide(sqrt(variance), mean).alias("cv"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def demand_counts(grid: DataFrame) -> DataFrame:
    """Count the grid rows for each distinct demand value."""
    return distributions.value_counts(grid, col("demand"))


def nonzero_histogram(counts: DataFrame, num_bins: int = DEMAND_BINS) -> DataFrame:
    """Build a histogram of non-zero demand from :func:`demand_counts`."""
    histogram = distributions.equal_width_histogram(
        counts.where(col("value") > 0), num_bins
    )
    return histogram.withColumnRenamed("count", "intervals")


def zone_mean_histogram(
    zone_stats: DataFrame, num_bins: int = ZONE_MEAN_BINS
) -> DataFrame:
    """Build a histogram of zones by ``mean_demand``. Expects one row per zone."""
    counts = distributions.value_counts(zone_stats, col("mean_demand"))
    return distributions.equal_width_histogram(counts, num_bins).withColumnRenamed(
        "count", "zones"
    )


def summary_statistics(counts: DataFrame, ranked_zones: DataFrame) -> DataFrame:
    """Summarize the grid in one row from :func:`demand_counts` and the ranked :func:`zone_statistics`."""
    total = F.sum("total_demand")
    zone_summary = ranked_zones.agg(
        struct(
            count("*").alias("zones"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            coalesce(total, lit(0)).alias("total_demand"),
            percent(
                F.sum(when(col("is_high_demand"), col("total_demand"))), total
            ).alias("top_fifth_pct"),
        )
    )
    demand_summary = distributions.add_cumulative_counts(counts).agg(
        coalesce(F.sum("count"), lit(0)).alias("grid_rows"),
        coalesce(F.sum(when(col("value") == 0, col("count"))), lit(0)).alias(
            "zero_rows"
        ),
        *(
            distributions.quantile(level).alias(name)
            for name, level in PERCENTILES.items()
        ),
    )
    return demand_summary.withColumn("of_zones", zone_summary.scalar()).select(
        "grid_rows",
        *(
            f"of_zones.{name}"
            for name in ("zones", "first_ts", "last_ts", "total_demand")
        ),
        "zero_rows",
        percent(col("zero_rows"), col("grid_rows")).alias("zero_pct"),
        *PERCENTILES,
        "of_zones.top_fifth_pct",
    )


def approx_hourly_percentiles(grid: DataFrame) -> DataFrame:
    """Compute approximate demand percentiles by hour of day using quantile sketches."""
    return grid.groupBy(hour("ts").alias("hour")).agg(
        count("*").alias("n"),
        count_if(col("demand") == 0).alias("zero_rows"),
        *distributions.approx_quantiles(
            col("demand"), PERCENTILES, PERCENTILE_RANK_ERROR
        ),
    )
