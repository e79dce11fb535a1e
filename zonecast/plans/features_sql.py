"""Expected results of the feature jobs, in DuckDB SQL."""

from zonecast.plans.shared_sql import FEATURES, HISTORY_FEATURES, days

CHRONOLOGICAL_SPLIT = f"""
SELECT zone_id, ts, demand, CASE WHEN day(ts) <= 20 THEN 'train' WHEN day(ts) <= 25 THEN 'val' ELSE 'test' END AS split
FROM zone_demand WHERE {days("ts", "01-01", "01-31")}
"""

FEATURE_TABLE = f"SELECT * FROM {FEATURES} WHERE lag_672 IS NOT NULL"

NEXT_MONTH_FEATURES = f"SELECT * FROM {FEATURES} WHERE {days('ts', '02-01', '02-28')}"

_FEATURE_VALUES = f"""
    SELECT zone_id, ts, feature, value
    FROM {FEATURES} UNPIVOT INCLUDE NULLS (value FOR feature IN ({HISTORY_FEATURES}))
"""

LEAKAGE_AUDIT = f"""
WITH disturbed AS (
    SELECT zone_id, ts, demand::BIGINT + CASE WHEN ts >= '2025-01-26' THEN 1000 ELSE 0 END AS demand FROM zone_demand
),
compared AS (
    SELECT feature, ts, coalesce(abs(a.value - b.value) > 0.001, (a.value IS NULL) <> (b.value IS NULL)) AS changed
    FROM ({_FEATURE_VALUES}) a
    JOIN ({_FEATURE_VALUES.replace("zone_demand", "disturbed")}) b USING (zone_id, ts, feature)
)
SELECT feature, count(*) FILTER (changed) AS changed_rows, min(ts) FILTER (changed) AS first_changed,
       count(*) FILTER (changed AND ts <= '2025-01-26') AS leaked_rows
FROM (SELECT unnest(string_split('{HISTORY_FEATURES}', ', ')) AS feature) LEFT JOIN compared USING (feature)
GROUP BY feature
"""

LAG_ALIGNMENT_AUDIT = """
WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY ts) AS place FROM zone_demand),
asked AS (
    SELECT *, ts - lag_steps * INTERVAL 15 MINUTE AS due
    FROM (SELECT *, unnest([1, 2, 4, 8, 96, 672]) AS lag_steps FROM numbered)
)
SELECT a.zone_id, a.lag_steps, count(by_row.ts) AS checked_rows,
       count(*) FILTER (by_row.ts <> a.due) AS misaligned_rows,
       count(*) FILTER (by_row.ts <> a.due AND by_time.demand IS DISTINCT FROM by_row.demand) AS wrong_values
FROM asked a
LEFT JOIN numbered by_row ON by_row.zone_id = a.zone_id AND by_row.place = a.place - a.lag_steps
LEFT JOIN zone_demand by_time ON by_time.zone_id = a.zone_id AND by_time.ts = a.due
GROUP BY ALL
"""
