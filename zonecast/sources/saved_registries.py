"""Parse registries serialized as a single JSON object that maps model versions to entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    get,
    inline,
    isnull,
    lit,
    map_contains_key,
    map_entries,
    posexplode,
    when,
    xxhash64,
)

from zonecast.operators.registry import CHAMPION, with_flat_details

_ENTRY_SCHEMA = (
    "struct<model_type string, status string, reason string, registered_at string, promoted_at string, "
    "artifact_path string, training_period array<string>, features array<string>, "
    "validation_metrics map<string, double>>"
)
_ENVELOPE_SCHEMA = f"parts array<map<string, {_ENTRY_SCHEMA}>>, corrupt string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse(files_df: DataFrame) -> DataFrame:
    """Parse each ``body`` into ``entries``, an array of key-value pairs in document order.

    ``entries`` is null unless the body is exactly one valid JSON object. Spark's parser ignores content
    after the first value, so the body is wrapped in an array that ends with a sentinel keyed by its hash.
    The sentinel is the second element only if the body is a complete object with no trailing content.
    """
    sentinel = xxhash64("body").cast("string")
    wrapped_json = concat(
        lit('{"parts":['), "body", lit(',{"'), sentinel, lit('":{}}]}')
    )
    # Wrap from_json in a generator so the JSON is parsed once, however many expressions use the result.
    envelope = inline(
        array(from_json(wrapped_json, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS))
    )
    parsed_df = files_df.select("registry_id", sentinel.alias("marker"), envelope)
    sentinel_is_second = (array_size("parts") == 2) & map_contains_key(
        get("parts", 1), col("marker")
    )
    is_valid = isnull("corrupt") & sentinel_is_second
    return parsed_df.select(
        "registry_id", when(is_valid, map_entries(get("parts", 0))).alias("entries")
    )


def entries(files_df: DataFrame) -> DataFrame:
    """Return one row per entry of each parseable registry, with a 1-based ``entry_no``."""
    exploded_df = parse(files_df).select(
        "registry_id", posexplode("entries").alias("position", "entry")
    )
    entry_no = (col("position") + 1).alias("entry_no")
    return exploded_df.select(
        "registry_id",
        col("entry.key").alias("model_version"),
        entry_no,
        "entry.value.*",
    )


def serving_models(files_df: DataFrame) -> DataFrame:
    """Return one row per registry, including malformed ones, describing its first champion entry."""
    champion = get(
        F.filter("entries", lambda entry: entry["value"]["status"] == CHAMPION), 0
    )
    champions_df = (
        parse(files_df).withColumn("champion", champion).select("*", "champion.value.*")
    )
    return with_flat_details(champions_df).select(
        "registry_id",
        col("entries").isNotNull().alias("readable"),
        coalesce(array_size("entries"), lit(0)).alias("versions"),
        col("champion.key").alias("champion_version"),
        "model_type",
        "training_start",
        "training_end",
        "feature_count",
        "val_mae",
        "registered_at",
    )
