"""Expected results of the audit maintenance jobs, in DuckDB SQL."""

from zonecast.plans.shared_sql import LATEST_ATTEMPTS, audit_columns, round_half_even

REPLAY_AUDIT = f"""
SELECT ts AS prediction_timestamp, zone_id, '15min' AS prediction_horizon, {audit_columns("forecast", "demand")},
       'model_v1' AS model_version
FROM {LATEST_ATTEMPTS} JOIN zone_demand USING (zone_id, ts)
"""

AUDIT_PERIOD_UPSERT = f"""
SELECT DISTINCT prediction_timestamp, zone_id, model_version, prediction_horizon, predicted_demand, actual_demand
FROM prediction_log WHERE prediction_timestamp < '2025-02-01'
UNION ALL
SELECT ts, zone_id, 'model_v1', NULL, {round_half_even("forecast", 2)}, demand
FROM {LATEST_ATTEMPTS} JOIN zone_demand USING (zone_id, ts) WHERE ts >= '2025-02-01'
"""

AUDIT_BACKFILL_ACTUALS = f"""
SELECT a.prediction_timestamp, a.zone_id, a.model_version,
       {audit_columns("a.predicted_demand", "coalesce(a.actual_demand, g.demand)")},
       CASE WHEN a.actual_demand IS NOT NULL THEN 'logged' WHEN g.demand IS NOT NULL THEN 'filled' ELSE 'pending' END
           AS actual_state
FROM (SELECT DISTINCT * FROM prediction_log) a
LEFT JOIN zone_demand g ON g.zone_id = a.zone_id AND g.ts = a.prediction_timestamp
"""
