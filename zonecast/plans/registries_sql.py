"""DuckDB SQL equivalents of the registry reporting jobs."""

from zonecast.plans.shared_sql import REGISTRY_CTES

REGISTRY_STATE = f"""
WITH {REGISTRY_CTES}
SELECT registry_id, model_version, entry_no, status, model_type, validation_metrics['MAE'] AS val_mae, reason,
       registered_at, promoted_at
FROM entries
"""

REGISTRY_CHAMPION_HISTORY = f"""
WITH {REGISTRY_CTES},
serving AS (
    SELECT registry_id, step, arg_min(model_version, first_step) AS version
    FROM states WHERE status = 'champion' GROUP BY ALL
),
changes AS (
    SELECT registry_id, step, event_id, event_at, version FROM events LEFT JOIN serving USING (registry_id, step)
    QUALIFY version IS DISTINCT FROM lag(version) OVER (PARTITION BY registry_id ORDER BY step)
)
SELECT registry_id, event_id AS start_event_id, version AS model_version, event_at AS started_at,
       lead(event_at) OVER (PARTITION BY registry_id ORDER BY step) AS ended_at,
       row_number() OVER (PARTITION BY registry_id, version ORDER BY step) > 1 AS served_before
FROM changes QUALIFY version IS NOT NULL
"""

REGISTRY_INTEGRITY = f"""
WITH {REGISTRY_CTES},
kept AS (
    SELECT registry_id, count(*) AS entry_count, count(*) FILTER (status = 'champion') AS crowned,
           sum(registrations - 1) AS replaced
    FROM entries JOIN versions USING (registry_id, model_version) GROUP BY ALL
),
refusals AS (
    SELECT registry_id, count(*) FILTER (event_type = 'promote' AND promotes IS NOT TRUE) AS refused_promotions
    FROM effective GROUP BY ALL
)
SELECT registry_id, coalesce(entry_count, 0) AS versions, coalesce(crowned, 0) AS champions,
       CAST(coalesce(replaced, 0) AS BIGINT) AS replaced_entries, refused_promotions,
       champions = 1 AND refused_promotions = 0 AS is_sound
FROM refusals LEFT JOIN kept USING (registry_id)
"""

_SAVED_ENTRIES_CTES = """
objects AS (
    SELECT registry_id, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS body
    FROM registry_files
),
saved AS (
    SELECT registry_id, unnest(json_keys(body)) AS model_version, unnest(json_extract(body, '$.*')) AS entry,
           CAST(generate_subscripts(json_keys(body), 1) AS INTEGER) AS entry_no
    FROM objects
)"""

REGISTRY_LINEAGE = f"""
WITH {_SAVED_ENTRIES_CTES}
SELECT registry_id, model_version, entry_no, entry ->> 'model_type' AS model_type, entry ->> 'status' AS status,
       CAST(entry ->> '$.validation_metrics.MAE' AS DOUBLE) AS val_mae,
       CAST(entry ->> '$.validation_metrics.RMSE' AS DOUBLE) AS val_rmse,
       entry ->> '$.training_period[0]' AS training_start, entry ->> '$.training_period[1]' AS training_end,
       entry ->> 'reason' AS reason
FROM saved
"""

MODEL_INFO = f"""
WITH {_SAVED_ENTRIES_CTES},
champions AS (
    SELECT * FROM saved WHERE (entry ->> 'status') = 'champion'
    QUALIFY entry_no = min(entry_no) OVER (PARTITION BY registry_id)
)
SELECT registry_id, body IS NOT NULL AS readable, CAST(coalesce(len(json_keys(body)), 0) AS INTEGER) AS versions,
       model_version AS champion_version, entry ->> 'model_type' AS model_type,
       entry ->> '$.training_period[0]' AS training_start, entry ->> '$.training_period[1]' AS training_end,
       CAST(json_array_length(entry ->> 'features') AS INTEGER) AS feature_count,
       CAST(entry ->> '$.validation_metrics.MAE' AS DOUBLE) AS val_mae, entry ->> 'registered_at' AS registered_at
FROM objects LEFT JOIN champions USING (registry_id)
"""
