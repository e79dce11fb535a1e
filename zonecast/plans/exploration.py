"""Jobs that validate and profile the stored demand grid."""

from pyspark.sql import DataFrame, SparkSession

from zonecast.functions.clock import truncate_to_month
from zonecast.operators import exploration, ranking
from zonecast.operators.grid import check_completeness, find_gaps
from zonecast.session import checkpointed, run_concurrently
from zonecast.settings import DEFAULTS, Settings
from zonecast.sources.tables import ZONE_DEMAND
from zonecast.sources.workspace import Workspace

_DISPERSION_COLUMNS = ("zone_id", "intervals", "mean_demand", "std_demand", "vmr", "cv")


def grid_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each month of the grid has every 15-minute interval for every zone."""
    return check_completeness(ZONE_DEMAND.read(spark, data_dir))


def grid_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ranges of missing 15-minute intervals within each zone's time series."""
    return find_gaps(ZONE_DEMAND.read(spark, data_dir))


def daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum demand across all zones for each day."""
    return exploration.daily_totals(
        exploration.hourly_totals_by_date(ZONE_DEMAND.read(spark, data_dir))
    )


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean demand by hour of day, overall and separately for weekdays and weekends."""
    return exploration.hourly_means(
        exploration.hourly_totals(ZONE_DEMAND.read(spark, data_dir))
    )


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean demand by day of week."""
    return exploration.weekday_means(
        exploration.hourly_totals(ZONE_DEMAND.read(spark, data_dir))
    )


def holiday_profile(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare a holiday's hourly demand with that of a regular day."""
    days = settings.calendar.holiday, settings.calendar.regular_day
    return exploration.holiday_means(ZONE_DEMAND.read(spark, data_dir, *days), *days)


def top_zones(spark: SparkSession, data_dir: str, *, count: int = 20) -> DataFrame:
    """Return the top ``count`` zones by total demand for each month."""
    grid = ZONE_DEMAND.read(spark, data_dir).withColumn(
        "month_start", truncate_to_month("ts")
    )
    monthly_top_zones = ranking.leading_zones(
        ranking.zone_totals(grid, ["month_start"]), count, ["month_start"]
    )
    return monthly_top_zones.select(
        "month_start", "zone_id", "volume_rank", "total_demand"
    )


def _pareto_curve(ranked_zones: DataFrame) -> DataFrame:
    curve = ranked_zones.withColumnRenamed("is_high_demand", "in_top_fifth")
    return curve.select(
        "zone_id", "total_demand", "volume_rank", "cumulative_pct", "in_top_fifth"
    )


def zone_pareto(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank zones by demand and compute their cumulative share of the total."""
    return _pareto_curve(
        ranking.rank_zones(
            ranking.zone_totals(ZONE_DEMAND.read(spark, data_dir)), settings.gate
        )
    )


def demand_histogram(
    spark: SparkSession, data_dir: str, *, bins: int = exploration.DEMAND_BINS
) -> DataFrame:
    """Build an equal-width histogram of nonzero demand per 15-minute interval."""
    return exploration.nonzero_histogram(
        exploration.demand_counts(ZONE_DEMAND.read(spark, data_dir)), bins
    )


def zone_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the variance-to-mean ratio and coefficient of variation of each zone's demand."""
    return exploration.zone_statistics(ZONE_DEMAND.read(spark, data_dir)).select(
        *_DISPERSION_COLUMNS
    )


def approx_demand_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate demand percentiles by hour of day, with a rank error of at most 0.05%."""
    return exploration.approx_hourly_percentiles(ZONE_DEMAND.read(spark, data_dir))


def demand_exploration_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS
) -> DataFrame:
    """Write all time and zone profiles of the grid and return its summary statistics.

    The grid is pre-aggregated by hour, demand value and zone, and the reports are derived from those aggregates.
    """
    grid = ZONE_DEMAND.read(spark, data_dir)
    hourly_totals, demand_counts, ranked_zones = run_concurrently(
        spark,
        lambda: checkpointed(exploration.hourly_totals_by_date(grid)),
        lambda: checkpointed(exploration.demand_counts(grid)),
        lambda: ranking.rank_zones(exploration.zone_statistics(grid), settings.gate),
    )

    reports = Workspace(spark, output_dir).write_all(
        demand_headlines=exploration.summary_statistics(demand_counts, ranked_zones),
        daily_demand=exploration.daily_totals(hourly_totals),
        hourly_profile=exploration.hourly_means(hourly_totals),
        weekday_profile=exploration.weekday_means(hourly_totals),
        holiday_profile=holiday_profile(spark, data_dir, settings=settings),
        zone_pareto=_pareto_curve(ranked_zones),
        zone_dispersion=ranked_zones.select(*_DISPERSION_COLUMNS),
        demand_histogram=exploration.nonzero_histogram(demand_counts),
    )
    return reports["demand_headlines"]
