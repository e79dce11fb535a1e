import random

import pytest

from tests.helpers import create_df, series
from zonecast.operators import drift
from zonecast.periods import Period
from zonecast.settings import DriftPolicy
from zonecast.sources.tables import Table

POLICY = DriftPolicy()
PERIODS = Period.month("2025-01"), Period.month("2025-02")
READINGS_TABLE = Table(
    "readings", {"zone_id": "bigint", "ts": "timestamp_ntz", "x": "double"}
)


def readings(spark, reference, current):
    return create_df(
        spark,
        READINGS_TABLE,
        series(1, "2025-01-01", reference) + series(1, "2025-02-01", current),
    )


def report(spark, reference, current):
    return drift.report(
        readings(spark, reference, current), ["x"], *PERIODS, POLICY
    ).first()


def test_detects_drift_in_shifted_range(spark):
    row = report(spark, range(100), range(20, 120))
    assert (row.psi, row.psi_status) == (1.5998, "Significant Drift")
    assert (row.ks_statistic, row.ks_p_value, row.ks_drift) == (0.2, 0.036631, True)
    assert row.current_period == ["2025-02-01 00:00:00", "2025-02-28 23:45:00"]


def test_normal_samples_drift_only_when_their_distribution_changes(spark):
    rng = random.Random(0)
    reference, unshifted, shifted = (
        [rng.gauss(*params) for _ in range(1000)]
        for params in ((50, 10), (50, 10), (70, 15))
    )
    stable = report(spark, reference, unshifted)
    drifted = report(spark, reference, shifted)
    assert (stable.psi_status, stable.ks_drift) == ("Stable", False)
    assert drifted.psi > 0.25 and drifted.ks_p_value < 0.01


def test_equal_samples_do_not_drift_and_nan_is_skipped(spark):
    row = report(spark, [1, 2, 2, 9, float("nan")], [9, 2, 1, 2])
    assert (row.psi, row.ks_statistic, row.ks_p_value, row.ks_drift) == (0, 0, 1, False)


def test_constant_reference_gives_zero_psi_but_nonzero_ks_statistic(spark):
    row = report(spark, [4] * 10, [5] * 10)
    assert (row.psi, row.ks_statistic) == (0, 1)


@pytest.mark.parametrize(
    ("reference", "current"), [([], [1, 2]), ([1, 2, 3], []), ([], [])]
)
def test_empty_sample_gives_null_ks_results(spark, reference, current):
    row = report(spark, reference, current)
    assert (row.psi, row.ks_statistic, row.ks_p_value, row.ks_drift) == (
        0,
        None,
        None,
        None,
    )


def test_screening_falls_back_to_exact_metrics_when_bins_are_too_coarse(spark):
    readings_df = readings(
        spark, range(10**9, 10**9 + 100), range(10**9 + 20, 10**9 + 120)
    )
    row = drift.screen_features(
        drift.unpivot_features(readings_df, ["x"], *PERIODS), ["x"], POLICY
    ).first()
    assert (round(row.psi, 4), row.ks_statistic) == (1.5998, 0.2)
