"""Validate forecast requests and build point-in-time features for them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    explode,
    expr,
    isnull,
    last,
    lit,
    max_by,
    pmod,
    row_number,
    when,
    xxhash64,
)

from zonecast.functions.clock import (
    QUARTER_HOUR,
    SLOTS_PER_WEEK,
    timestamp_to_slot,
    slot_start,
)
from zonecast.operators.features import features_from_lags, past_column
from zonecast.operators.skew import (
    salted_join,
    repartition_by_row_count,
    prefilter_by_keys,
)
from zonecast.settings import FeatureSpec

OK = "ok"
BAD_ZONE = "bad_zone"
BAD_TIMESTAMP = "bad_timestamp"

# 'YYYY-MM-DD HH:MM:SS', with a space or T as the separator. The cast rejects invalid calendar dates.
_TIME_FORMAT = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
_CELL_KEY = ["zone_id", "ts"]


def validate(requests: DataFrame, grid: DataFrame) -> DataFrame:
    """Deduplicate requests and add the parsed timestamp (``requested_at``) and validation result (``verdict``).

    A zone is valid if it exists in the grid. Timestamps must match the format exactly; malformed values are not repaired.
    """
    zones = grid.select("zone_id").distinct().withColumn("known", lit(True))
    joined = salted_join(
        requests.distinct(), zones, ["zone_id"], spread_by="request_id", how="left"
    )
    ts_text = col("ts_text")
    parsed = joined.withColumn(
        "requested_at",
        when(ts_text.rlike(_TIME_FORMAT), ts_text.try_cast("timestamp_ntz")),
    )
    verdict = (
        when(isnull("known"), BAD_ZONE)
        .when(isnull("requested_at"), BAD_TIMESTAMP)
        .otherwise(OK)
    )
    return parsed.select(
        "request_id", "zone_id", "ts_text", "requested_at", verdict.alias("verdict")
    )


def filter_valid(validated: DataFrame) -> DataFrame:
    """Return the valid requests, with ``ts`` set to the requested time floored to the quarter-hour."""
    valid_requests = validated.where(col("verdict") == OK)
    return valid_requests.select(
        "request_id",
        "zone_id",
        "requested_at",
        slot_start(timestamp_to_slot("requested_at")).alias("ts"),
    )


def _pivot_offsets(value_column: str, spec: FeatureSpec) -> list[Column]:
    """Build aggregates that pivot one row per ``offset`` into one column per offset."""
    return [
        expr(
            f"double(max(if(offset = {offset}, {value_column}, NULL))) AS {past_column(offset)}"
        )
        for offset in spec.offsets
    ]


def build_point_in_time_features(
    requests: DataFrame, grid: DataFrame, spec: FeatureSpec, *, ddof: int = 1
) -> DataFrame:
    """Build non-null features for each distinct requested ``zone_id`` and ``ts``.

    A past quarter-hour missing from the grid is imputed with the mean of the same weekday and time in
    earlier weeks, falling back to 0. The lag slots are unioned with the grid and filled using a running
    mean partitioned by zone and slot of the week, which has at most 53 grid rows per year. Other zones and
    slots of the week, and rows after the last required slot, are filtered out before the shuffle.
    """
    cells = requests.select(*_CELL_KEY).distinct()
    lag_slots = cells.withColumn("offset", explode(lit(spec.offsets)))
    lag_slots = lag_slots.withColumn("slot", timestamp_to_slot("ts") - col("offset"))
    history = grid.select("zone_id", timestamp_to_slot("ts").alias("slot"), "demand")
    week_slot = pmod("slot", lit(SLOTS_PER_WEEK))
    cutoffs = (
        lag_slots.groupBy("zone_id", week_slot)
        .agg(F.max("slot"))
        .toDF("asked_zone", "asked_week_slot", "latest")
    )
    is_same_series = (col("zone_id") == col("asked_zone")) & (
        week_slot == col("asked_week_slot")
    )
    history = prefilter_by_keys(
        history, cutoffs, is_same_series & (col("slot") <= col("latest"))
    )
    combined = lag_slots.unionByName(history, allowMissingColumns=True).withColumn(
        "week_slot", week_slot
    )
    combined = repartition_by_row_count(
        combined,
        grid.count() + requests.count() * len(spec.offsets),
        "zone_id",
        "week_slot",
    )

    # Spark sorts fastest when the leading sort key has high cardinality, which the zone alone does not.
    combined = combined.withColumn("series", xxhash64("zone_id", "week_slot"))
    weekly_window = Window.partitionBy("series", "zone_id", "week_slot").orderBy("slot")
    last_observed_slot = F.max(when(col("demand").isNotNull(), col("slot"))).over(
        weekly_window
    )
    observed_demand = when(
        last_observed_slot == col("slot"),
        last("demand", ignorenulls=True).over(weekly_window),
    )
    imputed = combined.withColumn(
        "value", coalesce(observed_demand, avg("demand").over(weekly_window), lit(0.0))
    )

    lags = (
        imputed.where(col("offset").isNotNull())
        .groupBy(*_CELL_KEY)
        .agg(*_pivot_offsets("value", spec))
    )
    return features_from_lags(lags, spec, ddof=ddof)


def join_cell_results(requests: DataFrame, cell_results: DataFrame) -> DataFrame:
    """Join results computed once per zone and quarter-hour back to the matching requests."""
    return salted_join(requests, cell_results, _CELL_KEY, spread_by="request_id")


def recent_history(grid: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Return a superset of the rows :func:`build_next_interval_features` needs, partitioned by zone to avoid another shuffle.

    The partition count scales with the row count to limit task size, whether the grid is stored by zone or by time.
    """
    latest = grid.groupBy("zone_id").agg(F.max("ts").alias("ts"))
    cutoffs = latest.select(
        col("zone_id").alias("known_zone"),
        (timestamp_to_slot("ts") - spec.reach).alias("too_old"),
    )
    in_lookback = isnull("ts") | (timestamp_to_slot("ts") > col("too_old"))
    recent = prefilter_by_keys(
        grid, cutoffs, col("zone_id").eqNullSafe(col("known_zone")) & in_lookback
    )
    return repartition_by_row_count(recent, recent.count(), "zone_id")


def build_next_interval_features(grid: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Build features for the quarter-hour after each zone's latest row, with that row's demand as ``last_demand``.

    The grid is scanned once, and each task shuffles only its own latest week of rows per zone.
    """
    latest_first = Window.partitionBy("zone_id").orderBy(desc("ts"))
    recent = grid.withColumn("age", row_number().over(latest_first)).where(
        col("age") <= spec.reach
    )
    with_offsets = recent.withColumn(
        "offset",
        F.max(timestamp_to_slot("ts")).over(latest_first) - timestamp_to_slot("ts") + 1,
    )
    lags = with_offsets.groupBy("zone_id").agg(
        (F.max("ts") + lit(QUARTER_HOUR)).alias("ts"),
        max_by("demand", "ts").alias("last_demand"),
        *_pivot_offsets("demand", spec),
    )
    return features_from_lags(lags, spec)
