"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest

from tests.helpers import at, create_df, collect_sorted_rows
from zonecast.cli import discover_jobs
from zonecast.operators import requests
from zonecast.operators.audit import (
    backfill_actuals,
    scored_forecasts,
    with_actual_state,
    with_errors,
)
from zonecast.operators.features import add_features, extend_grid
from zonecast.operators.gate import pair_logged_forecasts
from zonecast.plans import accuracy, exploration, features, ingest
from zonecast.settings import FeatureSpec
from zonecast.sources.tables import PREDICTION_LOG, ZONE_DEMAND

# HotSpot interprets methods larger than this instead of compiling them, which is several times slower.
JIT_LIMIT = 8000


@pytest.fixture
def explain(capsys):
    def get_plan(df, mode="simple") -> str:
        df.explain(mode=mode)
        return capsys.readouterr().out

    return get_plan


def test_all_features_share_one_shuffle_and_one_sort(spark, sample_dir, explain):
    plan = explain(features.feature_table(spark, sample_dir))
    assert [plan.count(node) for node in ("Exchange ", "Sort [", "Window [")] == [
        1,
        1,
        1,
    ]


def test_feature_codegen_stays_below_jit_limit(spark, sample_dir, explain):
    features_df = features.feature_table(spark, sample_dir)
    features_df.collect()
    method_sizes = [
        int(size)
        for size in re.findall(
            r"maxMethodCodeSize:(\d+)", explain(features_df, "codegen")
        )
    ]
    assert method_sizes and max(method_sizes) < JIT_LIMIT


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir, explain):
    trips_plan = explain(ingest.zone_coverage_change(spark, sample_dir), "formatted")
    assert (
        "ReadSchema: struct<request_datetime:timestamp_ntz,pulocationid:bigint,source_month:string>"
        in trips_plan
    )
    log_plan = explain(accuracy.benchmark_vs_production(spark, sample_dir), "formatted")
    assert (
        "EqualTo(model_version,model_v1)" in log_plan
        and "prediction_horizon" not in log_plan
    )


def test_top_zones_uses_partial_window_group_limit(spark, sample_dir, explain):
    assert re.search(
        r"WindowGroupLimit .*Partial", explain(exploration.top_zones(spark, sample_dir))
    )


@pytest.mark.parametrize(
    "name",
    [
        "baseline_forecasts",
        "champion_challenger_gate",
        "monitoring_summary",
        "point_in_time_features",
        "zone_drift",
    ],
)
def test_no_nested_loop_joins_python_udfs_or_forced_broadcasts(
    spark, spread_out, sample_dir, explain, name
):
    assert not re.search(
        "Cartesian|NestedLoop|Python|BroadcastExchange",
        explain(discover_jobs()[name](spark, sample_dir)),
    )


def test_champion_log_is_shuffled_once_and_never_broadcast(spark, sample_dir, explain):
    plan = explain(
        pair_logged_forecasts(
            scored_forecasts(PREDICTION_LOG.read(spark, sample_dir)), "model_v1"
        )
    )
    champion_side = plan.partition("FileScan")[2]
    assert "Broadcast" not in plan and champion_side.count("Exchange ") == 1


def test_next_interval_features_shuffle_only_last_week_per_zone(
    spark, sample_dir, explain
):
    plan = explain(
        requests.build_next_interval_features(
            ZONE_DEMAND.read(spark, sample_dir), FeatureSpec()
        )
    )
    assert plan.count("FileScan") == plan.count("Exchange ") == 1
    assert re.search(r"WindowGroupLimit .*672, Partial", plan.partition("Exchange ")[2])


def test_lookups_filter_grid_with_semi_join_before_shuffle(spark, sample_dir, explain):
    grid = ZONE_DEMAND.read(spark, sample_dir)
    requests_df = create_df(spark, ZONE_DEMAND, [(1, at("2025-01-20"), 0)])
    audit = with_actual_state(with_errors(PREDICTION_LOG.read(spark, sample_dir)))
    for result in (
        requests.build_point_in_time_features(requests_df, grid, FeatureSpec()),
        backfill_actuals(audit, grid),
    ):
        plan_above_scan = re.split(
            r"FileScan parquet \[zone_id#\w+,ts#\w+,demand", explain(result)
        )[0]
        assert re.search(
            "BroadcastHashJoin .*LeftSemi",
            plan_above_scan.rpartition("Exchange hash")[2],
        )


def test_logged_cells_and_their_features_share_one_shuffle(spark, explain):
    grid = create_df(spark, ZONE_DEMAND, [(1, at("2025-01-20"), 4)] * 2)
    cells = create_df(
        spark, ZONE_DEMAND, [(1, at("2025-01-20 00:15"), 7)]
    ).withColumnRenamed("demand", "logged")
    result = add_features(extend_grid(grid, cells), FeatureSpec())
    assert explain(result).count("Exchange ") == 1
    assert collect_sorted_rows(result, "demand", "logged", "lag_1") == [
        (None, 7, 4.0),
        (4, None, None),
    ]
