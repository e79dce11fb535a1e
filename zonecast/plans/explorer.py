"""Jobs that build dashboard datasets from the champion's audit records."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from zonecast.functions.clock import SLOTS_PER_DAY
from zonecast.operators import exploration, playback
from zonecast.operators.audit import logged_forecasts, observed_demand
from zonecast.operators.ranking import rank_zones
from zonecast.plans.inputs import read_champion_audit
from zonecast.session import checkpointed
from zonecast.settings import DEFAULTS, Settings
from zonecast.sources.tables import PREDICTION_LOG, ZONE_DEMAND
from zonecast.sources.workspace import Workspace


def _read_production_log(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return logged_forecasts(
        PREDICTION_LOG.read(spark, data_dir, settings.calendar.live),
        settings.versions.champion,
    )


def explorer_zone_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    count: int = 15,
    settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank all zones by audited demand, and write the ranking, top zones, time profiles and histogram."""
    audit = read_champion_audit(spark, data_dir, settings)
    hourly_totals = checkpointed(
        exploration.hourly_totals(observed_demand(audit), "zone_id")
    )
    ranked_zones = rank_zones(
        exploration.zone_volumes(hourly_totals), settings.gate
    ).select(
        "zone_id",
        "intervals",
        col("total_demand").alias("total_actual"),
        "mean_demand",
        "max_demand",
        "volume_rank",
    )

    explorer_workspace = Workspace(spark, output_dir).folder("explorer")
    tables = explorer_workspace.write_all(
        zones=ranked_zones,
        top_zones=ranked_zones.where(col("volume_rank") <= count),
        by_hour=exploration.hourly_means(hourly_totals),
        by_weekday=exploration.weekday_means(hourly_totals),
        zone_mean_histogram=exploration.zone_mean_histogram(ranked_zones),
    )
    return tables["zones"]


def zone_mean_histogram(
    spark: SparkSession,
    data_dir: str,
    *,
    bins: int = exploration.ZONE_MEAN_BINS,
    settings: Settings = DEFAULTS
) -> DataFrame:
    """Build an equal-width histogram of mean audited demand per zone."""
    audit = read_champion_audit(spark, data_dir, settings)
    return exploration.zone_mean_histogram(
        exploration.zone_statistics(observed_demand(audit)), bins
    )


def replay_step(
    spark: SparkSession,
    data_dir: str,
    *,
    clock: datetime | None = None,
    settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each zone's forecast, actual and error as of the ``clock`` timestamp, with one day of history.

    ``clock`` defaults to the median timestamp of the production log.
    """
    audit = _read_production_log(spark, data_dir, settings)
    return playback.as_of(
        audit, clock or playback.get_median_timestamp(audit), context=SLOTS_PER_DAY
    )


def top_zone_series(
    spark: SparkSession,
    data_dir: str,
    *,
    zone: int | None = None,
    settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a zone's actual and predicted demand series in production, defaulting to the month's busiest zone."""
    if zone is None:
        zone = playback.busiest_zone(
            ZONE_DEMAND.read(spark, data_dir, settings.calendar.production)
        )
    return playback.zone_forecasts(
        _read_production_log(spark, data_dir, settings), zone
    )
