"""Shared DataFrame utilities for the corpus operators: row keys, size-aware joins and bounded samples."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    exp,
    lit,
    min_by,
    octet_length,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, DataType, NumericType, StructType

from zonecast.operators.skew import never_broadcast, salted_join
from zonecast.session import checkpointed

BROADCAST_BYTES = 32 * 2**20
_BYTES_PER_FIELD = 16


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a helper column name that does not collide with the DataFrame's existing columns."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def or_empty(text: str | Column) -> Column:
    """Cast the column to string, replacing null with the empty string."""
    return coalesce(
        (col(text) if isinstance(text, str) else text).cast("string"), lit("")
    )


def row_key(id_column: str, *content_columns: str | Column) -> Column:
    """Build a struct of ``id`` and content ``digest`` that identifies a row without carrying its text.

    Unlike the id alone, it distinguishes rows with null or duplicate ids and works as a null-safe join key.
    """
    return struct(
        col(id_column).alias("id"),
        xxhash64(*map(or_empty, content_columns)).alias("digest"),
    )


def deterministic_uniform(*seeds: str | Column) -> Column:
    """Return a hash-based pseudorandom number in [0, 1) that is stable across runs and task retries."""
    return shiftrightunsigned(xxhash64(*seeds), 11) / float(2**53)


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _width(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        return sum(
            (_width(value[field.name], field.dataType) for field in kind),
            lit(_BYTES_PER_FIELD),
        )
    if isinstance(kind, NumericType | BooleanType):
        return lit(_BYTES_PER_FIELD)
    return octet_length(or_empty(value)) + _BYTES_PER_FIELD


class LookupTable:
    """A checkpointed table with one row per key, for joins on potentially skewed keys.

    It is broadcast only if its measured size is within the threshold. Otherwise a skew-aware join is used.
    """

    def __init__(self, rows: DataFrame) -> None:
        self.rows = checkpointed(rows)
        self.count, size_bytes = self.rows.agg(
            count("*"), F.sum(_width(struct("*"), rows.schema))
        ).first()
        self.is_small = (size_bytes or 0) <= BROADCAST_BYTES

    def onto(
        self,
        fact_df: DataFrame,
        keys: Sequence[str],
        spread_by: str,
        names: Sequence[str] = (),
    ) -> DataFrame:
        """Left-join this table to ``fact_df``, first renaming the lookup columns to ``names`` if given."""
        lookup_df = self.rows.toDF(*names) if names else self.rows
        if self.is_small:
            return fact_df.join(broadcast(lookup_df), list(keys), "left")
        return salted_join(fact_df, never_broadcast(lookup_df), keys, spread_by, "left")

    def remove_from(self, fact_df: DataFrame, key: Column) -> DataFrame:
        """Return the rows of ``fact_df`` whose ``key`` is not in this single-column table (left anti join)."""
        return self._filter(fact_df, key, "left_anti")

    def select_from(self, fact_df: DataFrame, key: Column) -> DataFrame:
        """Return the rows of ``fact_df`` whose ``key`` is in this single-column table (left semi join)."""
        return self._filter(fact_df, key, "left_semi")

    def _filter(self, fact_df: DataFrame, key: Column, how: str) -> DataFrame:
        """Apply a semi or anti join. Relies on Spark's skew join, since salting cannot split identical rows."""
        join_key = unique_column_name(fact_df, "key")
        keys_df = (broadcast if self.is_small else never_broadcast)(
            self.rows.toDF(join_key)
        )
        return (
            fact_df.withColumn(join_key, key)
            .join(keys_df, join_key, how)
            .drop(join_key)
        )


def _deduplicate_with_shuffle(rows: DataFrame, key: Column) -> DataFrame:
    row_struct = struct("*")
    min_hash_row = min_by(row_struct, xxhash64(to_json(row_struct))).alias("chosen")
    return rows.groupBy(key.alias("key")).agg(min_hash_row).select("chosen.*")


def deduplicate_by_key(rows: DataFrame, key: Column, all_keys: DataFrame) -> DataFrame:
    """Keep one row per key, chosen by content hash. ``all_keys`` must hold each row's key and may hold extras.

    If the duplicate keys can be broadcast, only their rows are shuffled. Duplicates are combined map-side first.
    """
    duplicate_keys = LookupTable(
        all_keys.toDF("key")
        .groupBy("key")
        .count()
        .where(col("count") > 1)
        .select("key")
    )
    if not duplicate_keys.count:
        return rows
    if not duplicate_keys.is_small:
        return _deduplicate_with_shuffle(rows, key)
    return duplicate_keys.remove_from(rows, key).union(
        _deduplicate_with_shuffle(duplicate_keys.select_from(rows, key), key)
    )


def bounded_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """Return at most ``limit`` rows, keeping those with the smallest key hashes."""
    row_count = rows.count()
    sample_score = deterministic_uniform(lit("sample"), key)
    if row_count <= limit:
        return rows
    return (
        rows.where(sample_score < (limit + 8 * math.sqrt(limit) + 20) / row_count)
        .orderBy(sample_score)
        .limit(limit)
    )


def sample_labelled_texts(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str,
    text_column: str,
    label_column: str,
    limit: int,
) -> DataFrame:
    """Return the ``text`` and ``label`` of at most ``limit`` labelled documents.

    Labels other than 0 and 1, ids or texts with conflicting labels, and blank texts are dropped.
    Texts are deduplicated so that a heavily repeated one cannot dominate training.
    """
    unanimous_label = when(F.min("label") == F.max("label"), F.min("label")).alias(
        "label"
    )
    parsed_labels = labels.select(
        col(id_column).alias("id"), col(label_column).try_cast("double").alias("label")
    )
    valid_labels = (
        parsed_labels.where(col("label").isin(0.0, 1.0))
        .groupBy("id")
        .agg(unanimous_label)
        .dropna()
    )
    texts = documents.select(
        col(id_column).alias("id"), or_empty(text_column).alias("text")
    )
    sample = texts.join(
        broadcast(bounded_sample(valid_labels, "id", limit)), "id"
    ).where(col("text").rlike(r"\S"))
    return bounded_sample(
        checkpointed(sample.groupBy("text").agg(unanimous_label).dropna()),
        "text",
        limit,
    )
