"""Tests that approximate jobs match the exact results within their documented error bounds."""

from pathlib import Path

import numpy as np
import pytest

from tests.comparing import run_sql
from tests.helpers import collect_sorted_rows
from zonecast.operators.accuracy import QUARTILE_RANK_ERROR, QUARTILES
from zonecast.operators.drift import SCREENING_ERROR
from zonecast.operators.exploration import PERCENTILE_RANK_ERROR, PERCENTILES
from zonecast.operators.profiling import approx_coverage
from zonecast.plans import accuracy, drift, drift_sql, exploration, ingest, ingest_sql
from zonecast.plans.shared_sql import SCORED_FORECASTS
from zonecast.sources.tables import TRIPS


@pytest.fixture(params=["large_sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> Path:
    return request.getfixturevalue(request.param)


def pair_with_exact_results(estimates_df, sql: str, data_dir, *keys: str):
    exact = {
        tuple(row[key] for key in keys): row
        for row in run_sql(sql, data_dir).to_pylist()
    }
    estimated = {tuple(row[key] for key in keys): row for row in estimates_df.collect()}
    assert estimated.keys() == exact.keys()
    return [(estimated[key], exact[key]) for key in exact]


def assert_ranks_within(estimate, values, quantiles, rank_error):
    values, tolerance = np.array(values), rank_error * len(values) + 1
    assert estimate.n == len(values)
    for name, quantile in quantiles.items():
        assert estimate[name] in values
        below = np.sum(values < estimate[name])
        at_or_below = np.sum(values <= estimate[name])
        assert below - tolerance <= quantile * len(values) <= at_or_below + tolerance


def test_trip_coverage(spark, data_dir):
    estimates_df = ingest.approx_trip_coverage(spark, data_dir)
    for estimate, exact in pair_with_exact_results(
        estimates_df, ingest_sql.EXACT_TRIP_COVERAGE, data_dir, "source_month"
    ):
        assert estimate.trip_rows == exact["trip_rows"]
        assert estimate.zones == pytest.approx(exact["zones"], rel=0.03)
        assert estimate.occupied_cells == pytest.approx(
            exact["occupied_cells"], rel=0.03
        )


def test_trip_coverage_is_invariant_to_duplicates_and_partitioning(spark, sample_dir):
    trips_df = TRIPS.read(spark, sample_dir)
    baseline_df = approx_coverage(trips_df)
    duplicated_df = approx_coverage(trips_df.union(trips_df).repartition(5))
    assert collect_sorted_rows(
        baseline_df, "zones", "occupied_cells"
    ) == collect_sorted_rows(duplicated_df, "zones", "occupied_cells")


def test_demand_percentiles(spark, data_dir):
    sql = (
        "SELECT hour(ts) AS hour, list(demand) AS demands FROM zone_demand GROUP BY ALL"
    )
    for estimate, exact in pair_with_exact_results(
        exploration.approx_demand_percentiles(spark, data_dir), sql, data_dir, "hour"
    ):
        assert estimate.zero_rows == exact["demands"].count(0)
        assert_ranks_within(
            estimate, exact["demands"], PERCENTILES, PERCENTILE_RANK_ERROR
        )


def test_error_quartiles(spark, data_dir):
    sql = f"""
        SELECT model_version, prediction_timestamp::DATE AS prediction_date,
               list(round(abs(predicted_demand - actual_demand), 2)) AS sizes
        FROM {SCORED_FORECASTS} GROUP BY ALL
    """
    estimates_df = accuracy.approx_error_quartiles(spark, data_dir)
    for estimate, exact in pair_with_exact_results(
        estimates_df, sql, data_dir, "model_version", "prediction_date"
    ):
        assert estimate.mean_error == pytest.approx(np.mean(exact["sizes"]))
        assert_ranks_within(estimate, exact["sizes"], QUARTILES, QUARTILE_RANK_ERROR)


def test_drift_screening(spark, data_dir):
    estimates_df = drift.approx_drift_report(spark, data_dir)
    for estimate, exact in pair_with_exact_results(
        estimates_df, drift_sql.EXACT_HISTORY_DRIFT, data_dir, "feature"
    ):
        assert (estimate.reference_rows, estimate.current_rows) == (
            exact["reference_rows"],
            exact["current_rows"],
        )
        assert estimate.psi == pytest.approx(exact["psi"], abs=0.02)
        assert estimate.ks_statistic == pytest.approx(
            exact["ks_statistic"], abs=SCREENING_ERROR
        )
