"""DuckDB reference queries for the streaming jobs' output tables after all input has been processed."""

from zonecast.plans.drift_sql import daily_scores
from zonecast.plans.monitoring_sql import MONITORED_PRODUCTION
from zonecast.plans.shared_sql import (
    FEATURES,
    LATEST_ATTEMPTS,
    REGISTRY_CTES,
    audit_columns,
    days,
    round_half_even,
    psi_status,
    quarter_hour,
)

_REQUESTS = f"""(
    SELECT pulocationid AS zone_id, {quarter_hour("request_datetime")} AS ts, request_datetime, received_at FROM trips
    WHERE pulocationid IS NOT NULL AND {days("request_datetime", "01-01", "02-28")}
)"""

STREAM_DEMAND_COUNTS = f"SELECT zone_id, ts, CAST(count(*) AS INTEGER) AS demand FROM {_REQUESTS} GROUP BY ALL"

STREAM_SETTLED_COUNTS = f"""
SELECT pulocationid AS zone_id, {quarter_hour("request_datetime")} AS ts, CAST(count(*) AS INTEGER) AS demand
FROM trips
WHERE pulocationid IS NOT NULL AND request_datetime >= '2025-01-01'
      AND received_at BETWEEN request_datetime - INTERVAL 1 HOUR AND ts + INTERVAL 75 MINUTE
GROUP BY zone_id, ts
"""

STREAM_CLOSED_GRID = f"""
WITH on_time AS (SELECT * FROM {_REQUESTS} WHERE received_at <= ts + INTERVAL 75 MINUTE)
SELECT zone_id, ts, CAST(count(received_at) AS INTEGER) AS demand
FROM (
    SELECT zone_id, unnest(range(min(ts), TIMESTAMP '2025-03-01', INTERVAL 15 MINUTE)) AS ts
    FROM on_time GROUP BY zone_id
) LEFT JOIN on_time USING (zone_id, ts) GROUP BY ALL
"""

STREAM_TRIPS_TO_FORECASTS = f"""
WITH counts AS ({STREAM_DEMAND_COUNTS}),
series AS (
    SELECT zone_id, ts, coalesce(demand, 0) AS actual,
           avg(coalesce(demand, 0)) OVER (PARTITION BY zone_id ORDER BY ts ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
               AS forecast
    FROM (
        SELECT zone_id, unnest(generate_series(min(ts), max(ts), INTERVAL 15 MINUTE)) AS ts
        FROM counts GROUP BY zone_id
    ) LEFT JOIN counts USING (zone_id, ts)
)
SELECT zone_id, ts AS prediction_timestamp, {audit_columns("forecast", "actual")}
FROM series WHERE forecast IS NOT NULL
"""

STREAM_FEATURES = f"SELECT * FROM {FEATURES}"

STREAM_DELAYED_ACTUALS = f"""
SELECT zone_id, ts AS prediction_timestamp, {audit_columns("forecast", "demand")}
FROM {LATEST_ATTEMPTS} LEFT JOIN zone_demand USING (zone_id, ts)
"""

STREAM_DEGRADATION_MONITOR = f"""
SELECT prediction_timestamp, zones, rolling_mae, streak >= 4 AS alert FROM {MONITORED_PRODUCTION}
"""

STREAM_DAILY_DRIFT = f"""
{daily_scores("zone_demand", "demand", "ts >= '2025-02-01'")}
SELECT *, {psi_status("psi")} AS psi_status
FROM (SELECT name AS demand_date, m AS current_rows, {round_half_even("psi", 4)} AS psi FROM scores)
"""

STREAM_REGISTRY_CHAMPIONS = f"""
WITH {REGISTRY_CTES},
champions AS (
    SELECT * FROM entries WHERE status = 'champion' QUALIFY entry_no = min(entry_no) OVER (PARTITION BY registry_id)
)
SELECT registry_id, event_count, last_event_at, model_version AS champion_version, artifact_path
FROM (SELECT registry_id, count(*) AS event_count, max(event_at) AS last_event_at FROM events GROUP BY ALL)
LEFT JOIN champions USING (registry_id)
"""
