"""Rank zones by volume, breaking ties by lowest zone id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lead,
    lit,
    row_number,
    sequence,
)

from zonecast.functions.metrics import percent
from zonecast.operators.skew import (
    WHOLE_KEY,
    RunningAggregate,
    broadcast_if_small,
    scan,
)
from zonecast.session import checkpointed
from zonecast.settings import GatePolicy


def zone_totals(grid_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ``total_demand`` of each zone."""
    return grid_df.groupBy(*by, "zone_id").agg(F.sum("demand").alias("total_demand"))


def zone_totals_before(grid_df: DataFrame, cutoffs_df: DataFrame) -> DataFrame:
    """Compute cumulative ``demand`` per zone before each ``cutoff``, omitting zones with no earlier rows.

    Rows are pre-aggregated between consecutive cutoffs, so the running sum only processes those subtotals.
    """
    markers_df = cutoffs_df.select(col("cutoff").alias("ts"), lit(1).alias("cuts"))
    timestamps_df = (
        grid_df.select("ts", lit(0).alias("cuts"))
        .unionByName(markers_df)
        .groupBy("ts")
        .agg(F.max("cuts").alias("cuts"))
    )
    cutoff_counts = {
        "passed": RunningAggregate(F.sum, col("cuts")),
        "cutoffs": RunningAggregate(F.sum, col("cuts"), WHOLE_KEY),
    }
    calendar_df = checkpointed(scan(timestamps_df, [], ["ts"], cutoff_counts))
    calendar_df = broadcast_if_small(calendar_df) or calendar_df
    subtotals_df = zone_totals(
        grid_df.join(calendar_df, "ts").where(col("passed") < col("cutoffs")),
        ["passed", "cutoffs"],
    )

    zone_window = Window.partitionBy("zone_id").orderBy("passed")
    cutoff_indices = sequence(
        col("passed") + 1, coalesce(lead("passed").over(zone_window), "cutoffs")
    )
    totals_df = subtotals_df.select(
        "zone_id",
        F.sum("total_demand").over(zone_window).alias("demand"),
        cutoff_indices.alias("served"),
    )
    cutoff_totals_df = totals_df.withColumn("passed", explode("served")).join(
        calendar_df.where(col("cuts") == 1), "passed"
    )
    return cutoff_totals_df.select(col("ts").alias("cutoff"), "zone_id", "demand")


def leading_zones(totals_df: DataFrame, top_n: int, by: Sequence[str]) -> DataFrame:
    """Return the ``top_n`` zones by demand in each group. Each task shuffles only its local ``top_n``."""
    volume_window = Window.partitionBy(*by).orderBy(desc("total_demand"), "zone_id")
    return totals_df.withColumn("volume_rank", row_number().over(volume_window)).where(
        col("volume_rank") <= top_n
    )


def rank_zones(
    totals_df: DataFrame,
    policy: GatePolicy,
    by: Sequence[str] = (),
    volume_col: str = "total_demand",
) -> DataFrame:
    """Add each zone's ``volume_rank``, ``cumulative_pct`` of total volume and ``is_high_demand`` flag.

    The top ``policy.high_zone_pct`` percent of zones are high-demand, rounded down with a minimum of one.
    """
    ranked_df = scan(
        totals_df,
        by,
        [desc(volume_col), "zone_id"],
        {
            "volume_rank": RunningAggregate(F.sum, lit(1)),
            "zone_count": RunningAggregate(F.sum, lit(1), WHOLE_KEY),
            "volume_so_far": RunningAggregate(F.sum, col(volume_col)),
            "all_volume": RunningAggregate(F.sum, col(volume_col), WHOLE_KEY),
        },
    )
    rank = col("volume_rank")
    return ranked_df.select(
        *totals_df.columns,
        rank,
        percent(col("volume_so_far"), col("all_volume")).alias("cumulative_pct"),
        ((rank == 1) | (100 * rank <= policy.high_zone_pct * col("zone_count"))).alias(
            "is_high_demand"
        ),
    )


def high_demand_zones(
    grid_df: DataFrame, policy: GatePolicy, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ids of the high-demand zones in the given grid rows."""
    return (
        rank_zones(zone_totals(grid_df, by), policy, by)
        .where("is_high_demand")
        .select(*by, "zone_id")
    )


def flag_high_demand(
    zone_metrics_df: DataFrame, high_demand_df: DataFrame
) -> DataFrame:
    """Add ``is_high_demand`` to metrics that are already aggregated per zone."""
    flagged_df = zone_metrics_df.join(
        high_demand_df.withColumn("is_high_demand", lit(True)),
        high_demand_df.columns,
        "left",
    )
    return flagged_df.fillna({"is_high_demand": False})
