"""DuckDB reference queries for the forecast request jobs that do not need a model."""

from zonecast.plans.shared_sql import CALENDAR_COLUMNS, quarter_hour

VALIDATE_FORECAST_REQUESTS = """
SELECT DISTINCT request_id, zone_id,
       CASE WHEN strftime(TRY_CAST(ts_text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = replace(ts_text, 'T', ' ')
                 AND length(ts_text) = 19 AND ts_text >= '0001'
            THEN TRY_CAST(ts_text AS TIMESTAMP) END AS requested_at,
       CASE WHEN zone_id IS NULL OR zone_id NOT IN (SELECT zone_id FROM zone_demand) THEN 'bad_zone'
            WHEN requested_at IS NULL THEN 'bad_timestamp' ELSE 'ok' END AS verdict
FROM forecast_requests
"""

POINT_IN_TIME_FEATURES = f"""
WITH wanted AS (
    SELECT *, ts - k * INTERVAL 15 MINUTE AS moment, strftime(moment, '%a %H:%M') AS season
    FROM (
        SELECT request_id, zone_id, {quarter_hour("requested_at")} AS ts,
               unnest([1, 2, 3, 4, 5, 6, 7, 8, 96, 672]) AS k
        FROM ({VALIDATE_FORECAST_REQUESTS}) WHERE verdict = 'ok'
    )
),
past AS (
    SELECT w.request_id, w.zone_id, w.ts, w.k,
           coalesce(max(g.demand) FILTER (g.ts = w.moment), avg(g.demand), 0) AS value
    FROM wanted w
    LEFT JOIN zone_demand g ON g.zone_id = w.zone_id AND strftime(g.ts, '%a %H:%M') = w.season AND g.ts < w.ts
    GROUP BY ALL
)
SELECT request_id, zone_id, ts, {CALENDAR_COLUMNS},
       {", ".join(f"max(value) FILTER (k = {k}) AS lag_{k}" for k in (1, 2, 4, 8, 96, 672))},
       lag_1 - lag_2 AS demand_trend_15m,
       avg(value) FILTER (k <= 4) AS rolling_mean_4, stddev_samp(value) FILTER (k <= 4) AS rolling_std_4,
       avg(value) FILTER (k <= 8) AS rolling_mean_8, stddev_samp(value) FILTER (k <= 8) AS rolling_std_8
FROM past GROUP BY request_id, zone_id, ts
"""
