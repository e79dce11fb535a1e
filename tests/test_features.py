import math
import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import avg, col

from tests.comparing import assert_same_rows
from tests.helpers import at, create_df, collect_sorted_rows, series
from zonecast.functions.clock import QUARTER_HOUR
from zonecast.operators import feature_audits, requests
from zonecast.operators.accuracy import compare_models
from zonecast.operators.baselines import BASELINES, add_baselines, fit_seasonal
from zonecast.operators.features import add_features, drop_burn_in, extend_grid
from zonecast.operators.grid import split_by_time
from zonecast.periods import Period
from zonecast.settings import FeatureSpec
from zonecast.sources.tables import ZONE_DEMAND


def test_default_spec_has_seventeen_features():
    assert len(FeatureSpec().names) == 17
    assert "demand_trend_15m" not in FeatureSpec(lags=(1, 4)).names


def test_custom_features_match_brute_force_across_gaps_and_year_boundary(spark):
    spec = FeatureSpec(lags=(3, 1, 50), rolling=(2, 24))
    cells = series(
        1,
        "2024-12-30",
        random.Random(0).choices([None, None, 0, 3, 8, 2**31 - 1], k=400),
    )
    demand_by_ts = {ts: demand for _, ts, demand in cells}
    renamed_df = create_df(spark, ZONE_DEMAND, cells).toDF("shop", "ts", "sales")

    rows = add_features(renamed_df, spec, series="shop", value="sales").collect()
    assert len(rows) == len(cells)
    for row in rows:
        history = {
            offset: demand_by_ts.get(row.ts - offset * QUARTER_HOUR)
            for offset in spec.offsets
        }
        assert (row.hour, row.minute, row.dayofweek) == (
            row.ts.hour,
            row.ts.minute,
            row.ts.weekday(),
        )
        assert [row[f"lag_{lag}"] for lag in spec.lags] == [
            history[lag] for lag in spec.lags
        ]
        for length in spec.rolling:
            values = [
                history[offset]
                for offset in range(1, length + 1)
                if history[offset] is not None
            ]
            assert row[f"rolling_mean_{length}"] == (
                pytest.approx(statistics.mean(values)) if values else None
            )
            assert row[f"rolling_std_{length}"] == pytest.approx(
                statistics.stdev(values) if len(values) > 1 else 0
            )


def test_burn_in_rows_are_dropped_but_still_serve_as_history(spark):
    spec = FeatureSpec(lags=(1, 2), rolling=())
    examples = drop_burn_in(
        add_features(
            create_df(spark, ZONE_DEMAND, series(1, "2025-01-01", [5, 7, 4])), spec
        ),
        spec,
    )
    assert collect_sorted_rows(
        examples, "demand", "lag_1", "lag_2", "demand_trend_15m"
    ) == [(4, 7.0, 5.0, 2.0)]


def test_leakage_audit_detects_feature_that_includes_current_row(spark):
    def build_leaky_features(grid):
        leaky_window = Window.partitionBy("zone_id").orderBy("ts").rowsBetween(-1, 0)
        return add_features(grid, FeatureSpec()).withColumn(
            "leaky", avg("demand").over(leaky_window)
        )

    grid = create_df(spark, ZONE_DEMAND, series(1, "2025-01-01", range(8)))
    audit = feature_audits.check_leakage(
        grid, build_leaky_features, ["lag_1", "leaky"], cutoff=at("2025-01-01 01:00")
    )
    assert collect_sorted_rows(audit) == [
        ("lag_1", 3, at("2025-01-01 01:15"), 0),
        ("leaky", 4, at("2025-01-01 01:00"), 1),
    ]


def test_request_features_match_training_features_when_history_is_complete(
    spark, awkward_dir
):
    grid = ZONE_DEMAND.read(spark, awkward_dir).where("zone_id = 1")
    spec = FeatureSpec()
    training_df = add_features(
        grid, spec, Period.days("2025-01-10", "2025-01-11")
    ).drop("demand")
    assert_same_rows(
        requests.build_point_in_time_features(training_df, grid, spec), training_df
    )


def test_request_features_support_population_stddev(spark):
    grid = create_df(spark, ZONE_DEMAND, series(1, "2025-01-01", [2, 4, 4, 6, 99]))
    features = requests.build_point_in_time_features(
        grid.where("demand = 99"), grid, FeatureSpec(lags=(1,), rolling=(4,)), ddof=0
    )
    assert features.first().rolling_std_4 == pytest.approx(
        statistics.pstdev([2, 4, 4, 6])
    )


def test_next_interval_features_match_batch_features_on_extended_grid(
    spark, awkward_dir
):
    grid = ZONE_DEMAND.read(spark, awkward_dir)
    spec = FeatureSpec()
    next_interval_df = requests.build_next_interval_features(grid, spec)
    batch_df = add_features(
        extend_grid(grid, next_interval_df.select("zone_id", "ts", "last_demand")), spec
    )
    assert (
        next_interval_df.where("last_demand = lag_1").count()
        == grid.select("zone_id").distinct().count()
    )
    assert_same_rows(next_interval_df, batch_df.where("demand IS NULL").drop("demand"))


def test_splits_must_not_overlap(spark):
    splits = {
        "train": Period.days("2025-01-01", "2025-01-10"),
        "test": Period.days("2025-01-10", "2025-01-12"),
    }
    with pytest.raises(ValueError, match="without overlapping"):
        split_by_time(create_df(spark, ZONE_DEMAND, []), splits)


def test_baselines_on_two_sine_waves(spark):
    def make_wave(level: int) -> list[int]:
        return [int(level + 10 * math.sin(step * 10 / 99)) for step in range(100)]

    grid = create_df(
        spark,
        ZONE_DEMAND,
        series(10, "2025-01-01", make_wave(20))
        + series(20, "2025-01-01", make_wave(50)),
    )
    features = add_features(grid, FeatureSpec(lags=(1, 2, 4), rolling=(4,)))
    is_test_row = (col("zone_id") == 20) & Period(at("2025-01-01 05:00")).contains("ts")
    forecasts = add_baselines(
        features.where(is_test_row), fit_seasonal(grid.where(~is_test_row))
    )

    assert set(collect_sorted_rows(forecasts, "seasonal", "seasonal_source")) == {
        (56.25, "zone")
    }
    assert collect_sorted_rows(compare_models(forecasts, BASELINES)) == [
        ("moving_average", 80, 1.625, 1.8545, 0.4375, 0.0325, -145.28),
        ("naive", 80, 0.6625, 0.8139, 0.1875, 0.0132, 0.0),
        ("seasonal", 80, 7.2, 9.074, 6.2, 0.1439, -986.79),
    ]
