"""DuckDB SQL equivalents of the ingestion jobs."""

from zonecast.plans.shared_sql import days, quarter_hour

_IN_MONTH_REQUESTS = f"""(
    SELECT source_month, pulocationid AS zone_id, {quarter_hour("request_datetime")} AS ts FROM trips
    WHERE pulocationid IS NOT NULL AND strftime(request_datetime, '%Y-%m') = source_month
)"""

RAW_TRIP_PROFILE = """
SELECT source_month, count(*) AS trip_rows,
       (SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE trips)) AS column_count,
       min(request_datetime) AS first_request, max(request_datetime) AS last_request,
       count(*) FILTER (strftime(request_datetime, '%Y-%m') <> source_month) AS outside_rows,
       100 * outside_rows / trip_rows AS outside_pct, count(DISTINCT pulocationid) AS zones
FROM trips GROUP BY source_month
"""

TRIP_NULL_PROFILE = """
SELECT source_month, column_name, count(*) FILTER (missing) AS missing_count,
       100 * missing_count / count(*) AS missing_pct
FROM (
    SELECT source_month, hvfhs_license_num IS NULL AS hvfhs_license_num,
           request_datetime IS NULL AS request_datetime, pickup_datetime IS NULL AS pickup_datetime,
           pulocationid IS NULL AS pulocationid, coalesce(isnan(trip_miles), true) AS trip_miles,
           coalesce(isnan(base_passenger_fare), true) AS base_passenger_fare
    FROM trips
) UNPIVOT (missing FOR column_name IN (
    hvfhs_license_num, request_datetime, pickup_datetime, pulocationid, trip_miles, base_passenger_fare))
GROUP BY source_month, column_name
"""

PROVIDER_SHARE = """
SELECT source_month, hvfhs_license_num, provider_name, count(*) AS trip_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY source_month) AS share_pct
FROM trips LEFT JOIN providers USING (hvfhs_license_num)
GROUP BY source_month, hvfhs_license_num, provider_name
QUALIFY hvfhs_license_num IS NOT NULL
"""

EXACT_TRIP_COVERAGE = f"""
SELECT source_month, count(*) AS trip_rows, count(DISTINCT pulocationid) AS zones,
       count(DISTINCT (pulocationid, {quarter_hour("request_datetime")}))
           FILTER (pulocationid IS NOT NULL AND request_datetime IS NOT NULL) AS occupied_cells
FROM trips GROUP BY source_month
"""

ZONE_COVERAGE_CHANGE = f"""
SELECT zone_id, count(*) FILTER (source_month = '2025-01') AS january_trips,
       count(*) FILTER (source_month = '2025-02') AS february_trips,
       CASE WHEN january_trips > 0 AND february_trips > 0 THEN 'both'
            WHEN january_trips > 0 THEN 'vanished' ELSE 'new' END AS coverage
FROM {_IN_MONTH_REQUESTS} WHERE source_month IN ('2025-01', '2025-02') GROUP BY zone_id
"""

SPARSE_DEMAND_COUNTS = f"SELECT zone_id, ts, CAST(count(*) AS INTEGER) AS demand FROM {_IN_MONTH_REQUESTS} GROUP BY ALL"


def _grid_on_january_zones(start: str, end: str) -> str:
    return f"""
SELECT zone_id, ts, coalesce(demand, 0) AS demand
FROM (
    SELECT zone_id, unnest(range(TIMESTAMP '{start}', TIMESTAMP '{end}', INTERVAL 15 MINUTE)) AS ts
    FROM (SELECT DISTINCT zone_id FROM {_IN_MONTH_REQUESTS} WHERE source_month = '2025-01')
) LEFT JOIN ({SPARSE_DEMAND_COUNTS}) USING (zone_id, ts)
"""


BUILD_DEMAND_GRID = _grid_on_january_zones("2025-01-01", "2025-02-01")

BUILD_NEXT_MONTH_GRID = _grid_on_january_zones("2025-02-01", "2025-03-01")

MERGE_LATE_TRIPS = f"""
SELECT pulocationid AS zone_id, {quarter_hour("request_datetime")} AS ts, CAST(count(*) AS INTEGER) AS demand,
       CAST(count(*) FILTER (received_at >= '2025-02-01') AS INTEGER) AS late_trips
FROM trips WHERE pulocationid IS NOT NULL AND {days("request_datetime", "01-01", "01-31")} GROUP BY ALL
"""
