"""Derive the state of model registries from their event logs.

Events are applied in order of ``event_at``, then ``event_id``. ``register`` upserts one version's entry.
``promote`` archives all current champions and makes the given version champion; it is rejected if that
version is not registered. Other events are no-ops. If there are several champions, the one with the
earliest first registration is served.

Events are never replayed sequentially, so a heavily skewed registry is still spread over many tasks.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    struct,
    try_element_at,
    when,
)

from zonecast.operators.intervals import expand_intervals
from zonecast.operators.skew import (
    AFTER_HERE,
    BEFORE_HERE,
    BLOCK,
    WHOLE_KEY,
    OrderedBlocks,
    RunningAggregate,
    salted_join,
    scan,
)
from zonecast.session import checkpointed

REGISTER, PROMOTE = "register", "promote"
CANDIDATE = "candidate"
CHAMPION = "champion"
ARCHIVED = "archived"
REJECTED = "rejected"

_REGISTRY_KEY = ["registry_id"]
_VERSION_KEY = ["registry_id", "model_version"]
_ORDER_COLUMNS = ["event_at", "event_id"]
_DETAIL_COLUMNS = (
    "model_type",
    "training_period",
    "features",
    "validation_metrics",
    "artifact_path",
)
_SORT_KEY_FIELDS = "event_at: timestamp_ntz, event_id: bigint"

VERSION_SUMMARY_INPUT_COLUMNS = (
    *_VERSION_KEY,
    *_ORDER_COLUMNS,
    "event_type",
    "status",
    "artifact_path",
)
VERSION_SUMMARY_SCHEMA = (
    "registry_id bigint, model_version string, event_count bigint, last_event_at timestamp_ntz, "
    f"first_registered struct<{_SORT_KEY_FIELDS}>, registration struct<{_SORT_KEY_FIELDS}, status: string, artifact_path: string>, "
    f"promoted struct<{_SORT_KEY_FIELDS}>"
)


def _is_event_type(event_type: str) -> Column:
    return col("event_type") == event_type


def _sort_key_if(event_type: str) -> Column:
    """Return the event's sort key within its registry, or null for other event types."""
    return when(_is_event_type(event_type), struct(*_ORDER_COLUMNS))


def current_entries(events: DataFrame) -> DataFrame:
    """Return the current entry for each registered version, numbered by first registration.

    An entry depends only on its version's first and last registration, its last promotion and the
    registry's last promotion. These are min/max aggregates, so row order and duplicate events have no effect.
    """
    versions = events.groupBy(*_VERSION_KEY).agg(
        F.min(_sort_key_if(REGISTER)).alias("first_registered"),
        F.max(_sort_key_if(REGISTER)).alias("registered"),
        max_by(
            struct("status", "reason", *_DETAIL_COLUMNS), _sort_key_if(REGISTER)
        ).alias("registration"),
        F.max(_sort_key_if(PROMOTE)).alias("promoted"),
        max_by("reason", _sort_key_if(PROMOTE)).alias("promotion_reason"),
    )
    registered = col("registered")
    promoted = col("promoted")
    accepted_promotion = when(promoted > col("first_registered"), promoted)
    numbered = scan(
        versions.where(registered.isNotNull()),
        _REGISTRY_KEY,
        ["first_registered"],
        {
            "entry_no": RunningAggregate(F.sum, lit(1)),
            "last_promotion": RunningAggregate(F.max, accepted_promotion, WHOLE_KEY),
        },
    )

    is_promoted = promoted > registered
    base_status = when(is_promoted, CHAMPION).otherwise(col("registration.status"))
    is_superseded = (base_status == CHAMPION) & (
        col("last_promotion") > greatest(registered, promoted)
    )
    return numbered.select(
        *_VERSION_KEY,
        "entry_no",
        when(is_superseded, ARCHIVED).otherwise(base_status).alias("status"),
        when(is_promoted, col("promotion_reason"))
        .otherwise(col("registration.reason"))
        .alias("reason"),
        registered["event_at"].alias("registered_at"),
        when(is_promoted, promoted["event_at"]).alias("promoted_at"),
        *(f"registration.{name}" for name in _DETAIL_COLUMNS),
    )


def with_flat_details(entries: DataFrame) -> DataFrame:
    """Add the validation MAE and RMSE, training bounds and feature count; null where they are absent."""
    return entries.withColumns(
        {
            "val_mae": try_element_at("validation_metrics", lit("MAE")),
            "val_rmse": try_element_at("validation_metrics", lit("RMSE")),
            "training_start": get("training_period", 0),
            "training_end": get("training_period", 1),
            "feature_count": array_size("features"),
        }
    )


def lineage(entries: DataFrame) -> DataFrame:
    """Flatten the entries into a table of each version's metadata, status and status reason."""
    return with_flat_details(entries).select(
        *_VERSION_KEY,
        "entry_no",
        "model_type",
        "status",
        "val_mae",
        "val_rmse",
        "training_start",
        "training_end",
        "reason",
    )


def registered_mae(entry: Row) -> float | None:
    """Return the validation MAE that an entry was registered with, if any."""
    return (entry.validation_metrics or {}).get("MAE")


def summarize_versions(events: DataFrame) -> DataFrame:
    """Aggregate deduplicated events into the per-version state that determines the serving model. See ``VERSION_SUMMARY_SCHEMA``."""
    return events.groupBy(*_VERSION_KEY).agg(
        count("*").alias("event_count"),
        F.max("event_at").alias("last_event_at"),
        F.min(_sort_key_if(REGISTER)).alias("first_registered"),
        F.max(
            when(
                _is_event_type(REGISTER),
                struct(*_ORDER_COLUMNS, "status", "artifact_path"),
            )
        ).alias("registration"),
        F.max(_sort_key_if(PROMOTE)).alias("promoted"),
    )


def merged_mark(column: str) -> Column:
    """Return the aggregate that merges a :func:`summarize_versions` column across disjoint sets of events."""
    return {"event_count": F.sum, "first_registered": F.min}.get(column, F.max)(column)


def serving_models(summaries: DataFrame) -> DataFrame:
    """Return each registry's event count, last event time and serving version, given :func:`summarize_versions` output."""
    promoted = col("promoted")
    registered = struct(*(f"registration.{name}" for name in _ORDER_COLUMNS))
    registry_stats = summaries.groupBy(*_REGISTRY_KEY).agg(
        F.sum("event_count").alias("event_count"),
        F.max("last_event_at").alias("last_event_at"),
        F.max(when(promoted > col("first_registered"), promoted)).alias(
            "last_promotion"
        ),
    )
    versions = salted_join(
        summaries.drop("event_count", "last_event_at"),
        registry_stats,
        _REGISTRY_KEY,
        spread_by="model_version",
    )
    became_champion = (promoted > registered) | (col("registration.status") == CHAMPION)
    is_superseded = coalesce(
        col("last_promotion") > greatest(registered, promoted), lit(False)
    )
    champion_sort_key = when(became_champion & ~is_superseded, col("first_registered"))
    return versions.groupBy(*_REGISTRY_KEY, "event_count", "last_event_at").agg(
        min_by("model_version", champion_sort_key).alias("champion_version"),
        min_by("registration.artifact_path", champion_sort_key).alias("artifact_path"),
    )


def _with_known_version_flag(events: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate events and add ``known``, which is true if the version was registered before the event."""
    deduplicated = events.select(
        *_VERSION_KEY, *_ORDER_COLUMNS, "event_type", *columns
    ).distinct()
    first_registrations = (
        events.where(_is_event_type(REGISTER))
        .groupBy(*_VERSION_KEY)
        .agg(F.min(struct(*_ORDER_COLUMNS)).alias("first_registered"))
    )
    joined = salted_join(
        deduplicated,
        first_registrations,
        _VERSION_KEY,
        spread_by="event_id",
        how="left",
    )
    is_known = coalesce(col("first_registered") < struct(*_ORDER_COLUMNS), lit(False))
    return joined.select(*deduplicated.columns, is_known.alias("known"))


def refused_promotions(events: DataFrame) -> DataFrame:
    """The promotions that named a version which was not registered at the time."""
    return (
        _with_known_version_flag(events, "reason")
        .where(_is_event_type(PROMOTE) & ~col("known"))
        .drop("event_type", "known")
    )


def check_integrity(events: DataFrame) -> DataFrame:
    """Report whether each registry has exactly one champion and no refused promotions."""
    is_known = col("known")
    event_counts = (
        _with_known_version_flag(events)
        .groupBy(*_REGISTRY_KEY)
        .agg(
            count_if(_is_event_type(REGISTER) & ~is_known).alias("versions"),
            count_if(_is_event_type(REGISTER) & is_known).alias("replaced_entries"),
            count_if(_is_event_type(PROMOTE) & ~is_known).alias("refused_promotions"),
        )
    )
    champions = current_entries(events).where(col("status") == CHAMPION)
    champion_counts = champions.groupBy(*_REGISTRY_KEY).agg(
        count("*").alias("champions")
    )
    counts = event_counts.join(champion_counts, _REGISTRY_KEY, "left").fillna(
        {"champions": 0}
    )
    is_valid = ((col("champions") == 1) & (col("refused_promotions") == 0)).alias(
        "is_sound"
    )
    return counts.select(
        *_REGISTRY_KEY,
        "versions",
        "champions",
        "replaced_entries",
        "refused_promotions",
        is_valid,
    )


def _effective_events(blocks: OrderedBlocks) -> DataFrame:
    """Return the state-changing events, numbered by ``step`` within their registry.

    ``seniority`` is the step at which the event's version was first registered, and ``next_own``
    is the step of that version's next event.
    """
    numbered = blocks.scan(
        blocks.rows, _REGISTRY_KEY, {"step": RunningAggregate(F.sum, lit(1))}
    )
    version_aggregates = {
        "seniority": RunningAggregate(
            F.min, when(_is_event_type(REGISTER), col("step"))
        ),
        "next_own": RunningAggregate(F.min, col("step"), AFTER_HERE),
    }
    return blocks.scan(numbered, _VERSION_KEY, version_aggregates).where(
        col("seniority").isNotNull()
    )


def _champion_intervals(blocks: OrderedBlocks, steps: DataFrame) -> DataFrame:
    """Return the step intervals in which a version is champion, each ending when its entry is replaced or superseded."""
    step = col("step")
    lookahead_aggregates = {
        "next_promotion": RunningAggregate(
            F.min, when(_is_event_type(PROMOTE), step), AFTER_HERE
        ),
        "last_step": RunningAggregate(F.max, step, WHOLE_KEY),
    }
    champion_events = blocks.scan(steps, _REGISTRY_KEY, lookahead_aggregates).where(
        _is_event_type(PROMOTE) | (col("status") == CHAMPION)
    )
    return champion_events.select(
        *_REGISTRY_KEY,
        step.alias("start"),
        least("next_own", "next_promotion", col("last_step") + 1).alias("end"),
        struct("seniority", "model_version").alias("value"),
    )


def _serving_transitions(steps: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the events that change the serving version; ``model_version`` is the new one, or null if there is none."""
    champion_steps = expand_intervals(intervals, "registry_id").withColumn(
        "delay", explode(array(lit(0), lit(1)))
    )
    champion_steps = champion_steps.withColumn("step", col("step") + col("delay"))

    def get_serving_version(delay: int) -> Column:
        return F.min(when(col("delay") == delay, col("value")))["model_version"]

    combined = steps.select(*_REGISTRY_KEY, "step", BLOCK, *_ORDER_COLUMNS).unionByName(
        champion_steps, allowMissingColumns=True
    )
    per_step = combined.groupBy(*_REGISTRY_KEY, "step").agg(
        get_serving_version(0).alias("model_version"),
        get_serving_version(1).alias("predecessor"),
        *(F.max(column).alias(column) for column in (BLOCK, *_ORDER_COLUMNS)),
    )
    return per_step.where(
        col("event_id").isNotNull()
        & ~col("model_version").eqNullSafe(col("predecessor"))
    )


def champion_history(events: DataFrame) -> DataFrame:
    """Return one row per continuous serving period of a version; ``served_before`` flags rollbacks."""
    changes = (
        events.where(_is_event_type(REGISTER) | _is_event_type(PROMOTE))
        .select(*_VERSION_KEY, *_ORDER_COLUMNS, "event_type", "status")
        .distinct()
    )
    blocks = OrderedBlocks(changes, _REGISTRY_KEY, _ORDER_COLUMNS)
    steps = checkpointed(_effective_events(blocks))
    transitions = checkpointed(
        _serving_transitions(steps, _champion_intervals(blocks, steps))
    )
    with_end_times = blocks.scan(
        transitions,
        _REGISTRY_KEY,
        {"ended_at": RunningAggregate(F.min, col("event_at"), AFTER_HERE)},
    )
    serving_periods = with_end_times.where(col("model_version").isNotNull())
    return blocks.scan(
        serving_periods,
        _VERSION_KEY,
        {"earlier": RunningAggregate(F.sum, lit(1), BEFORE_HERE)},
    ).select(
        *_REGISTRY_KEY,
        col("event_id").alias("start_event_id"),
        "model_version",
        col("event_at").alias("started_at"),
        "ended_at",
        col("earlier").isNotNull().alias("served_before"),
    )
