"""Expected results of the drift jobs, in DuckDB SQL."""

from zonecast.plans.shared_sql import (
    CHAMPION_SCORED,
    DRIFT_CTES,
    FEATURES,
    HISTORY_FEATURES,
    VALIDATION_MAE,
    days,
    round_half_even,
    psi_status,
)

_TRAINING_FILTER = days("ts", "01-08", "01-20")
_FEBRUARY_FILTER = days("ts", "02-01", "02-28")


def _compare_features(
    feature_names: str, current_filter: str, value_expr: str = "value"
) -> str:
    """Build a WITH clause whose final CTE, ``listed``, has drift scores for each named feature, even without values."""
    columns = ", ".join(
        f"CAST({name} AS DOUBLE) AS {name}" for name in feature_names.split(", ")
    )
    return f"""
WITH samples AS (
    SELECT name, is_reference, {value_expr} AS value
    FROM (SELECT {_TRAINING_FILTER} AS is_reference, {columns} FROM {FEATURES} WHERE {_TRAINING_FILTER} OR {current_filter})
    UNPIVOT (value FOR name IN ({feature_names}))
), {DRIFT_CTES},
listed AS (
    SELECT name AS feature, coalesce(n, 0) AS reference_rows, coalesce(m, 0) AS current_rows,
           coalesce(psi, 0) AS exact_psi, ks, p_value AS exact_p
    FROM (SELECT unnest(string_split('{feature_names}', ', ')) AS name) LEFT JOIN scores USING (name)
)"""


def daily_scores(relation: str, column: str, current_filter: str) -> str:
    """Build a WITH clause whose ``scores`` CTE compares each current-period day (``name``) with the training period."""
    return f"""
WITH source AS (SELECT ts, CAST({column} AS DOUBLE) AS value FROM {relation}),
current_days AS (SELECT DISTINCT ts::DATE AS name FROM source WHERE {current_filter}),
samples AS (
    SELECT name, true AS is_reference, value FROM current_days, source WHERE {_TRAINING_FILTER} AND value IS NOT NULL
    UNION ALL SELECT ts::DATE, false, value FROM source WHERE {current_filter} AND value IS NOT NULL
), {DRIFT_CTES}"""


DRIFT_REPORT = f"""
{_compare_features("lag_1, lag_96, rolling_mean_4, hour, dayofweek", _FEBRUARY_FILTER)}
SELECT feature, {round_half_even("exact_psi", 4)} AS psi, {psi_status("psi")} AS psi_status,
       {round_half_even("ks", 4)} AS ks_statistic, {round_half_even("exact_p", 6)} AS ks_p_value
FROM listed
"""

DRIFT_SUMMARY = f"""
SELECT (SELECT count(*) FROM zone_demand WHERE {_TRAINING_FILTER}) AS reference_rows,
       (SELECT count(*) FROM zone_demand WHERE {_FEBRUARY_FILTER}) AS current_rows,
       CAST(count(*) FILTER (psi >= 0.10) AS INTEGER) AS shifted_features,
       CASE WHEN shifted_features > 0 THEN 'WARNING' ELSE 'STABLE' END AS drift_status,
       first(feature ORDER BY psi DESC, feature) AS worst_feature, max(psi) AS max_psi
FROM ({DRIFT_REPORT})
"""

_HISTORY_DRIFT_CTES = _compare_features(
    HISTORY_FEATURES, _FEBRUARY_FILTER, "round(value, 9)"
)

FEATURE_KS_TESTS = f"""
{_HISTORY_DRIFT_CTES}
SELECT feature, reference_rows, current_rows, {round_half_even("ks", 4)} AS ks_statistic,
       {round_half_even("exact_p", 6)} AS p_value, exact_p < 0.05 AND ks > 0.1 AS is_drift
FROM listed
"""

EXACT_HISTORY_DRIFT = f"""
{_HISTORY_DRIFT_CTES}
SELECT feature, reference_rows, current_rows, exact_psi AS psi, ks AS ks_statistic FROM listed
"""

PSI_BINS = f"""
{_compare_features("lag_1, lag_4, lag_96, rolling_mean_4", days("ts", "01-26", "01-31"))}
SELECT name AS feature, bin, lower_cut, upper_cut, reference_rows, current_rows, psi_term FROM terms
"""

ZONE_DRIFT = f"""
WITH samples AS (
    SELECT zone_id AS name, {_TRAINING_FILTER} AS is_reference, demand::DOUBLE AS value
    FROM zone_demand WHERE {_TRAINING_FILTER} OR {_FEBRUARY_FILTER}
), {DRIFT_CTES}
SELECT name AS zone_id, n AS reference_rows, m AS current_rows, psi, {psi_status("psi")} AS psi_status,
       ks AS ks_statistic
FROM scores WHERE n > 0 AND m > 0
"""

DAILY_DRIFT_VS_ERROR = f"""
{daily_scores(FEATURES, "lag_1", _FEBRUARY_FILTER)},
errors AS (SELECT prediction_timestamp::DATE AS name, avg(abs(error)) AS mae FROM {CHAMPION_SCORED} GROUP BY ALL)
SELECT name AS demand_date, coalesce(scores.psi, 0) AS psi, mae, coalesce(scores.psi >= 0.25, false) AS data_drift,
       coalesce(mae > 1.15 * {VALIDATION_MAE} + 1e-9, false) AS degraded
FROM current_days LEFT JOIN scores USING (name) LEFT JOIN errors USING (name)
"""
