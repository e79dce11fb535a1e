"""Expected results of the dashboard jobs, in DuckDB SQL."""

from zonecast.plans.shared_sql import CHAMPION_SCORED, audit_columns, grid_between

_PRODUCTION_LOG = """(
    SELECT DISTINCT * FROM prediction_log WHERE model_version = 'model_v1' AND prediction_timestamp >= '2025-02-01'
)"""

EXPLORER_ZONE_SUMMARY = f"""
SELECT zone_id, count(*) AS intervals, CAST(sum(actual_demand) AS BIGINT) AS total_actual,
       avg(actual_demand) AS mean_demand, max(actual_demand) AS max_demand,
       row_number() OVER (ORDER BY sum(actual_demand) DESC, zone_id) AS volume_rank
FROM {CHAMPION_SCORED} GROUP BY zone_id
"""

ZONE_MEAN_HISTOGRAM = f"""
WITH means AS (SELECT avg(actual_demand) AS mean FROM {CHAMPION_SCORED} GROUP BY zone_id),
bounds AS (SELECT min(mean) AS lo, max(mean) AS hi FROM means),
placed AS (
    SELECT CASE WHEN lo = hi THEN 0 WHEN mean = hi THEN 39 ELSE floor(40 * (mean - lo) / (hi - lo)) END AS bin
    FROM means, bounds
)
SELECT CAST(b.bin AS INTEGER) AS bin, lo + b.bin * (hi - lo) / 40 AS lower_edge,
       lo + (b.bin + 1) * (hi - lo) / 40 AS upper_edge, count(placed.bin) AS zones
FROM (SELECT *, unnest(range(40)) AS bin FROM bounds WHERE lo IS NOT NULL) b
LEFT JOIN placed ON placed.bin = b.bin GROUP BY ALL
"""

REPLAY_STEP = f"""
WITH clock AS (
    SELECT prediction_timestamp AS now FROM (SELECT DISTINCT prediction_timestamp FROM {_PRODUCTION_LOG})
    QUALIFY row_number() OVER (ORDER BY prediction_timestamp) - 1 = count(*) OVER () // 2
)
SELECT zone_id, prediction_timestamp, {audit_columns("a.predicted_demand", "a.actual_demand")},
       prediction_timestamp = now AS at_clock
FROM {_PRODUCTION_LOG} a JOIN clock ON prediction_timestamp <= now
QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY prediction_timestamp DESC) <= 96
"""

TOP_ZONE_SERIES = f"""
SELECT zone_id, prediction_timestamp, predicted_demand, actual_demand FROM {_PRODUCTION_LOG}
WHERE zone_id = (
    SELECT zone_id FROM {grid_between("02-01", "02-28")} GROUP BY zone_id ORDER BY sum(demand) DESC, zone_id LIMIT 1
)
"""
