"""Tests for the utilities shared by the corpus operators."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, count, greatest, lit, sha2, when

from tests.helpers import configured, collect_sorted_rows
from tests.llm.made_up import table
from zonecast.llm import frames
from zonecast.llm.words import TokenizedTexts


def test_lookup_broadcast_depends_on_byte_size_and_preserves_join_result(
    spark, spread_out, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 1_000)
    facts = spark.range(300).select("id", (col("id") % 3).alias("key"))
    for width, expect_broadcast in ((10, True), (1_000, False)):
        lookup = frames.LookupTable(
            spark.range(2).select(
                col("id").alias("key"), lit("x" * width).alias("value")
            )
        )
        joined_df = lookup.onto(facts, ["key"], spread_by="id")
        assert (
            "Broadcast" in joined_df._jdf.queryExecution().executedPlan().toString()
        ) == expect_broadcast
        assert collect_sorted_rows(
            joined_df.groupBy("key").agg(count("value").alias("n"))
        ) == [(0, 100), (1, 100), (2, 0)]


@pytest.mark.parametrize(
    ("step", "expected"), [("remove_from", 19_999), ("select_from", 10_001)]
)
def test_filtering_by_large_lookup_uses_skew_join(spark, at_scale, step, expected):
    facts = spark.range(0, 30_000, 1, 8).select(
        "id", sha2(col("id").cast("string"), 256).alias("text")
    )
    join_key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    skew_settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with configured(spark, skew_settings):
        filtered_df = getattr(frames.LookupTable(spark.range(2)), step)(facts, join_key)
        assert len(filtered_df.collect()) == expected
        assert (
            "skew=true" in filtered_df._jdf.queryExecution().executedPlan().toString()
        )


def test_deduplication_shuffles_only_rows_with_duplicate_keys(
    spark, spread_out, monkeypatch
):
    df = spark.range(0, 1_000, 1, 4).select(
        greatest("id", lit(9)).alias("key"), col("id").alias("a.b")
    )
    deduplicated_df = frames.deduplicate_by_key(df, col("key"), df.select("key"))
    unique_plan, duplicate_plan = (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Aggregate", 1)
    )
    assert "LeftAnti" in unique_plan and "hashpartitioning" not in unique_plan
    assert duplicate_plan.index("hashpartitioning") < duplicate_plan.index("LeftSemi")

    result = sorted(deduplicated_df.collect())
    assert deduplicated_df.columns == df.columns and [
        row.key for row in result
    ] == list(range(9, 1_000))
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    assert (
        sorted(frames.deduplicate_by_key(df, col("key"), df.select("key")).collect())
        == result
    )


def test_bounded_sample_is_independent_of_partitioning(spark):
    first, second = (
        collect_sorted_rows(
            frames.bounded_sample(spark.range(0, 5_000, 1, num_partitions), "id", 100)
        )
        for num_partitions in (1, 7)
    )
    assert len(first) == 100 and first == second


def test_training_sample_excludes_invalid_and_conflicting_labels(spark):
    documents = table(
        spark,
        [
            (1, "a"),
            (2, "a"),
            (3, "b"),
            (4, "c"),
            (5, " "),
            (6, None),
            (7, "d"),
            (None, "e"),
        ],
    )
    labels = [
        (1, 1),
        (1, 1),
        (2, 1),
        (3, 0),
        (3, 1),
        (4, None),
        (5, 1),
        (6, 0),
        (7, 0),
        (None, 1),
        (8, 1),
        (4, 7),
    ]
    sample = frames.sample_labelled_texts(
        documents,
        table(spark, labels, "doc_id bigint, y int"),
        "doc_id",
        "text",
        "y",
        10,
    )
    assert collect_sorted_rows(sample) == [("a", 1.0), ("d", 0.0)]


def test_tokenization_and_normalisation_match_string_operations():
    texts = ["skipped", "  Don't STOP—ﬁne\u00a0café!\n", "", " ", "...", "x"]
    tokenized = TokenizedTexts.of(pa.array(texts).slice(1))
    assert [tokenized.of_text(i) for i in range(5)] == [
        text.split() for text in texts[1:]
    ]
    normalised = [tokenized.normalised().of_text(i) for i in range(5)]
    assert normalised == [
        ["don", "t", "stop", "fine", "cafe\N{COMBINING ACUTE ACCENT}"],
        [],
        [],
        [],
        ["x"],
    ]
