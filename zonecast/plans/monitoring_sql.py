"""DuckDB SQL equivalents of the monitoring jobs."""

from zonecast.plans.shared_sql import (
    CHAMPION_SCORED,
    SCORED_FORECASTS,
    VALIDATION_MAE,
    days,
    round_half_even,
    metrics,
)

_PRODUCTION = (
    f"(SELECT * FROM {CHAMPION_SCORED} WHERE prediction_timestamp >= '2025-02-01')"
)


def _rolling_series(relation: str) -> str:
    return f"""(
    SELECT prediction_timestamp, count(*) AS zones, avg(abs(error)) AS mean_abs_error,
           row_number() OVER (ORDER BY prediction_timestamp) AS place,
           CASE WHEN place >= 4 THEN avg(avg(abs(error))) OVER (ORDER BY prediction_timestamp ROWS 95 PRECEDING) END
               AS rolling_mae
    FROM {relation} GROUP BY prediction_timestamp
)"""


MONITORED_PRODUCTION = f"""(
    SELECT *, count(*) FILTER (breach) OVER (PARTITION BY calm_rows ORDER BY place) AS streak
    FROM (
        SELECT *, coalesce(place > 96 AND rolling_mae > alert_limit + 1e-9, false) AS breach,
               count(*) FILTER (NOT breach) OVER (ORDER BY place) AS calm_rows
        FROM (SELECT *, 1.15 * {VALIDATION_MAE} AS alert_limit FROM {_rolling_series(_PRODUCTION)})
    )
)"""

ROLLING_PERFORMANCE = f"""
SELECT * EXCLUDE (place),
       CASE WHEN place >= 4 THEN avg(mean_abs_error) OVER one_day END AS mae_24h,
       CASE WHEN place >= 4 THEN sqrt(avg(mean_sq_error) OVER one_day) END AS rmse_24h,
       CASE WHEN place >= 4 THEN avg(mean_bias) OVER one_day END AS bias_24h,
       CASE WHEN place >= 4 THEN avg(mean_abs_error) OVER three_days END AS mae_3d,
       CASE WHEN place >= 4 THEN sqrt(avg(mean_sq_error) OVER three_days) END AS rmse_3d,
       CASE WHEN place >= 4 THEN avg(mean_bias) OVER three_days END AS bias_3d
FROM (
    SELECT prediction_timestamp, avg(abs(error)) AS mean_abs_error, avg(error * error) AS mean_sq_error,
           CASE WHEN abs(avg(error)) <= 1e-9 THEN 0 ELSE avg(error) END AS mean_bias,
           CAST(sum(actual_demand) AS BIGINT) AS total_actual,
           row_number() OVER (ORDER BY prediction_timestamp) AS place
    FROM {_PRODUCTION} GROUP BY prediction_timestamp
)
WINDOW one_day AS (ORDER BY place ROWS 95 PRECEDING), three_days AS (ORDER BY place ROWS 287 PRECEDING)
"""

ZONE_ROLLING_PERFORMANCE = f"""
SELECT zone_id, prediction_timestamp,
       CASE WHEN count(*) OVER one_day >= 4 THEN avg(abs(error)) OVER one_day END AS rolling_mae,
       CASE WHEN count(*) OVER one_day >= 4 THEN sqrt(avg(error * error) OVER one_day) END AS rolling_rmse,
       CASE WHEN count(*) OVER one_day < 4 THEN NULL WHEN abs(avg(error) OVER one_day) <= 1e-9 THEN 0
            ELSE avg(error) OVER one_day END AS rolling_bias
FROM {_PRODUCTION}
WINDOW one_day AS (PARTITION BY zone_id ORDER BY prediction_timestamp ROWS 95 PRECEDING)
"""

SUSTAINED_DEGRADATION = f"""
SELECT prediction_timestamp, rolling_mae, alert_limit, streak FROM {MONITORED_PRODUCTION} WHERE streak >= 4
"""

PEAK_ROLLING_ERROR = f"""
SELECT baseline_mae, 1.15 * baseline_mae AS alert_limit, rolling_mae AS peak_mae, prediction_timestamp AS peak_at,
       100 * (rolling_mae - baseline_mae) / nullif(baseline_mae, 0) AS above_baseline_pct
FROM (SELECT {VALIDATION_MAE} AS baseline_mae)
LEFT JOIN (
    SELECT * FROM {_rolling_series(_PRODUCTION)} WHERE place > 96 ORDER BY round(rolling_mae, 10) DESC, place LIMIT 1
) ON true
"""

ZONE_DEGRADATION_EPISODES = f"""
WITH limits AS (
    SELECT zone_id, 1.15 * avg(abs(error)) AS alert_limit FROM {CHAMPION_SCORED}
    WHERE {days("prediction_timestamp", "01-21", "01-25")} GROUP BY zone_id
),
rolled AS (
    SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY prediction_timestamp) AS place
    FROM ({ZONE_ROLLING_PERFORMANCE}) JOIN limits USING (zone_id)
),
breaches AS (
    SELECT *, place - row_number() OVER (PARTITION BY zone_id ORDER BY place) AS run
    FROM rolled WHERE place >= 97 AND rolling_mae - alert_limit > 1e-9
)
SELECT zone_id, min(prediction_timestamp) AS started_at,
       list(prediction_timestamp ORDER BY prediction_timestamp)[4] AS alerted_at,
       max(prediction_timestamp) AS ended_at, count(*) AS intervals, max(rolling_mae) AS peak_mae, alert_limit
FROM breaches GROUP BY zone_id, run, alert_limit HAVING intervals >= 4
"""

MONITORING_SUMMARY = f"""
WITH audit AS {CHAMPION_SCORED},
current AS (
    SELECT * FROM audit
    WHERE prediction_timestamp >= '2025-02-01' OR (SELECT max(prediction_timestamp) FROM audit) < '2025-02-01'
),
settled AS (SELECT * FROM {_rolling_series("current")} QUALIFY place > 96 OR count(*) OVER () <= 96),
rolling AS (
    SELECT last(rolling_mae ORDER BY place) AS latest, max(rolling_mae) AS peak, 1.15 * {VALIDATION_MAE} AS threshold
    FROM settled
)
SELECT (SELECT count(*) FROM audit) AS total_predictions, totals.*, {round_half_even("latest", 4)} AS latest_rolling_mae,
       {round_half_even("peak", 4)} AS peak_rolling_mae, {round_half_even("threshold", 4)} AS threshold_mae,
       CASE WHEN peak > threshold + 1e-9 THEN 'DEGRADED' ELSE 'HEALTHY' END AS status
FROM (
    SELECT count(DISTINCT zone_id) AS zones, max(prediction_timestamp) AS latest_timestamp, {metrics()} FROM current
) totals, rolling
"""

PERFORMANCE_REVIEW = f"""
WITH based AS (SELECT *, median(mean_abs_error) OVER () AS baseline FROM {_rolling_series(CHAMPION_SCORED)}),
alerts AS (
    SELECT *, count(*) FILTER (rolling_mae > 1.15 * baseline + 1e-9) OVER (ORDER BY place ROWS 3 PRECEDING) = 4
                  AS alert
    FROM based
)
SELECT count(*) AS intervals, max(baseline) AS baseline_mae, 1.15 * baseline_mae AS control_limit,
       count(*) FILTER (alert) AS alert_intervals, alert_intervals > 0 AS degraded,
       min(prediction_timestamp) FILTER (alert) AS first_alert
FROM alerts
"""

SERVING_MODEL_HEALTH = f"""
WITH stretches AS (
    SELECT *, lead(served_from, 1, TIMESTAMP '9999-01-01') OVER (ORDER BY served_from) AS served_until
    FROM (VALUES (TIMESTAMP '2025-02-01', 'model_v1'), (TIMESTAMP '2025-02-17', 'model_v3'),
                 (TIMESTAMP '2025-02-21', 'model_v2'), (TIMESTAMP '2025-02-22', 'model_v1')
    ) t(served_from, model_version)
),
served AS (
    SELECT *, predicted_demand - actual_demand AS error FROM {SCORED_FORECASTS} JOIN stretches USING (model_version)
    WHERE prediction_timestamp >= served_from AND prediction_timestamp < served_until
),
figures AS (
    SELECT served_from, count(*) AS n, {metrics()}, max(rolling_mae) FILTER (place > 96) AS peak
    FROM served JOIN {_rolling_series("served")} USING (prediction_timestamp) GROUP BY served_from
)
SELECT served_from, model_version, coalesce(n, 0) AS n, mae, rmse, bias, wape,
       {round_half_even("peak", 4)} AS peak_rolling_mae, {round_half_even("threshold", 4)} AS threshold_mae,
       CASE peak > threshold + 1e-9 WHEN true THEN 'DEGRADED' WHEN false THEN 'HEALTHY' END AS status
FROM (SELECT *, 1.15 * {VALIDATION_MAE} AS threshold FROM stretches) LEFT JOIN figures USING (served_from)
"""
