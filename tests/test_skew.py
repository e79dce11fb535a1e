"""Skew-handling helpers match plain joins and windows while distributing hot keys across partitions."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif, spark_partition_id, when

from tests.comparing import assert_same_rows
from tests.helpers import at, create_df, collect_sorted_rows, series
from zonecast.operators import intervals
from zonecast.operators import series as series_module
from zonecast.operators.series import Series
from zonecast.operators.skew import (
    AFTER_HERE,
    BEFORE_HERE,
    WHOLE_KEY,
    RunningAggregate,
    salted_join,
    scan,
)
from zonecast.session import create_literal_df
from zonecast.sources.tables import ZONE_DEMAND

pytestmark = pytest.mark.usefixtures("spread_out")


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame where about half the rows have key 0 and a third of the values are null."""
    row_id = col("id")
    key = when(row_id % 2 == 0, 0).otherwise(row_id % 37)
    value = when(row_id % 3 > 0, F.hash(row_id) % 100)
    return spark.range(6_000).select(row_id, key.alias("key"), value.alias("value"))


def max_partition_fraction(df) -> float:
    sizes = [
        size
        for _, size in collect_sorted_rows(
            df.groupBy(spark_partition_id().alias("task")).count()
        )
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_distributes_hot_key(spark, hot_rows, how):
    facts_df = hot_rows.withColumn("key", nullif("key", lit(5)))
    lookup_df = spark.range(30).select(
        col("id").alias("key"), (col("id") * 2).alias("found")
    )
    joined_df = salted_join(facts_df, lookup_df, ["key"], spread_by="id", how=how)
    assert_same_rows(joined_df, facts_df.join(lookup_df, "key", how))
    assert max_partition_fraction(joined_df) < 0.25


def test_scan_matches_window_functions_and_distributes_hot_key(hot_rows):
    value = col("value")
    window = Window.partitionBy("key").orderBy("id")
    result_df = scan(
        hot_rows,
        ["key"],
        ["id"],
        {
            "so_far": RunningAggregate(F.sum, value),
            "before": RunningAggregate(F.max, value, BEFORE_HERE),
            "after": RunningAggregate(F.min, value, AFTER_HERE),
            "whole": RunningAggregate(F.sum, value, WHOLE_KEY),
        },
    )
    expected_df = hot_rows.withColumns(
        {
            "so_far": F.sum(value).over(window),
            "before": F.max(value).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "after": F.min(value).over(
                window.rowsBetween(1, Window.unboundedFollowing)
            ),
            "whole": F.sum(value).over(Window.partitionBy("key")),
        }
    )
    assert_same_rows(result_df, expected_df)
    assert max_partition_fraction(result_df.where("key = 0")) < 0.75


@pytest.mark.parametrize("length", [1, 7, 96])
def test_moving_means_span_block_boundaries(spark, monkeypatch, length):
    monkeypatch.setattr(series_module, "BLOCK_ROWS", 40)
    rng = random.Random(length)
    rows = [
        row
        for zone in (1, 2)
        for row in series(zone, "2025-01-01", rng.choices([None, 0, 5, 10**9], k=400))
    ]
    long_series = Series.of(create_df(spark, ZONE_DEMAND, rows), ["zone_id"], "ts")
    assert long_series.is_long

    result_df = long_series.moving_means({"mean": (col("demand"), length)}).rows
    for zone in (1, 2):
        demands = [demand for zone_id, _, demand in rows if zone_id == zone]
        windows = [
            demands[max(0, end - length) : end] for end in range(1, len(demands) + 1)
        ]
        expected = [
            (position, sum(window) / len(window))
            for position, window in enumerate(windows, start=1)
        ]
        assert (
            collect_sorted_rows(
                result_df.where(col("zone_id") == zone), "position", "mean"
            )
            == expected
        )


def test_series_is_long_depends_on_day_count_not_date_range(spark):
    def is_long(day_offsets):
        rows = [
            (1, at("2025-01-01") + timedelta(days=offset), 0) for offset in day_offsets
        ]
        return Series.of(create_df(spark, ZONE_DEMAND, rows), ["zone_id"], "ts").is_long

    assert not is_long([]) and not is_long([-4_000, *range(364), 4_000])
    assert is_long([-4_000, *range(365), 4_000])


@pytest.mark.parametrize("top_level", [2, intervals.TOP_LEVEL])
def test_expand_intervals_preserves_minimum_with_bounded_rows_per_step(
    spark, monkeypatch, top_level
):
    monkeypatch.setattr(intervals, "TOP_LEVEL", top_level)
    rng = random.Random(top_level)
    spans = [(*sorted(rng.sample(range(1, 300), 2)), value) for value in range(400)]
    rows = [
        {"key": 1, "start": start, "end": end, "value": value}
        for start, end, value in spans
    ]
    expanded_df = intervals.expand_intervals(
        create_literal_df(spark, rows, "key int, start long, end long, value int"),
        "key",
    )

    actual = collect_sorted_rows(
        expanded_df.groupBy("step").agg(
            F.min("value").alias("least"), count("*").alias("rows")
        )
    )
    values_by_step = {
        step: [value for start, end, value in spans if start <= step < end]
        for step in range(300)
    }
    assert [row[:2] for row in actual] == [
        (step, min(values)) for step, values in values_by_step.items() if values
    ]
    assert max(row_count for _, _, row_count in actual) <= 9
