"""Jobs that report on model registries across deployments."""

from pyspark.sql import DataFrame, SparkSession

from zonecast.operators import registry
from zonecast.sources import saved_registries
from zonecast.sources.tables import REGISTRY_EVENTS, REGISTRY_FILES
from zonecast.sources.workspace import Workspace


def registry_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay all events to get each version's current entry, and write the entries and rejected promotions."""
    events = REGISTRY_EVENTS.read(spark, data_dir)
    entries = Workspace(spark, output_dir).write_all(
        registry_entries=registry.current_entries(events),
        refused_promotions=registry.refused_promotions(events),
    )["registry_entries"]
    detail_cols = (
        "status",
        "model_type",
        "val_mae",
        "reason",
        "registered_at",
        "promoted_at",
    )
    return registry.with_flat_details(entries).select(
        "registry_id", "model_version", "entry_no", *detail_cols
    )


def registry_champion_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving periods of each registry's champions, including rollbacks."""
    return registry.champion_history(REGISTRY_EVENTS.read(spark, data_dir))


def registry_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag registries with no champion, multiple champions or promotions of unknown versions."""
    return registry.check_integrity(REGISTRY_EVENTS.read(spark, data_dir))


def registry_lineage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten all saved JSON registries and write one lineage table. Corrupt registries are treated as empty."""
    entries = saved_registries.entries(REGISTRY_FILES.read(spark, data_dir))
    return Workspace(spark, output_dir).write(
        "registry_lineage", registry.lineage(entries)
    )


def model_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each saved JSON registry can be parsed, along with its serving model's metadata."""
    return saved_registries.serving_models(REGISTRY_FILES.read(spark, data_dir))
