"""Expected results of the grid exploration jobs, in DuckDB SQL."""

from zonecast.plans.shared_sql import days

GRID_COMPLETENESS = """
SELECT month_start, CAST(sum(present) AS BIGINT) AS grid_rows, count(*) AS zones, min(first_ts) AS first_ts,
       max(last_ts) AS last_ts, CAST(sum(due) AS BIGINT) AS expected_rows,
       expected_rows - grid_rows AS missing_rows, count(*) FILTER (present < due) AS incomplete_zones,
       missing_rows = 0 AS is_complete
FROM (
    SELECT CAST(date_trunc('month', ts) AS DATE) AS month_start, zone_id, 96 * day(last_day(ts)) AS due,
           count(*) AS present, min(ts) AS first_ts, max(ts) AS last_ts
    FROM zone_demand GROUP BY ALL
) GROUP BY month_start
"""

GRID_GAPS = """
SELECT zone_id, ts + INTERVAL 15 MINUTE AS gap_start, next_ts - INTERVAL 15 MINUTE AS gap_end,
       date_diff('minute', ts, next_ts) // 15 - 1 AS missing_intervals
FROM (SELECT zone_id, ts, lead(ts) OVER (PARTITION BY zone_id ORDER BY ts) AS next_ts FROM zone_demand)
WHERE missing_intervals > 0
"""

DAILY_DEMAND = """
SELECT demand_date, CAST(coalesce(sum(demand), 0) AS BIGINT) AS total_demand
FROM (
    SELECT CAST(unnest(generate_series(min(ts::DATE), max(ts::DATE), INTERVAL 1 DAY)) AS DATE) AS demand_date
    FROM zone_demand
) LEFT JOIN zone_demand ON ts::DATE = demand_date
GROUP BY demand_date
"""

HOURLY_PROFILE = """
SELECT CAST(hour(ts) AS INTEGER) AS hour, avg(demand) AS mean_demand,
       avg(demand) FILTER (isodow(ts) <= 5) AS weekday_mean, avg(demand) FILTER (isodow(ts) > 5) AS weekend_mean
FROM zone_demand GROUP BY ALL
"""

WEEKDAY_PROFILE = """
SELECT CAST(isodow(ts) - 1 AS INTEGER) AS dayofweek, strftime(ts, '%a') AS day_name, avg(demand) AS mean_demand
FROM zone_demand GROUP BY ALL
"""

HOLIDAY_PROFILE = f"""
SELECT CAST(hour(ts) AS INTEGER) AS hour, avg(demand) FILTER (day(ts) = 1) AS holiday_mean,
       avg(demand) FILTER (day(ts) = 8) AS regular_mean
FROM zone_demand WHERE {days("ts", "01-01", "01-01")} OR {days("ts", "01-08", "01-08")} GROUP BY ALL
"""

TOP_ZONES = """
SELECT month_start, zone_id,
       CAST(row_number() OVER (PARTITION BY month_start ORDER BY total_demand DESC, zone_id) AS INTEGER)
           AS volume_rank,
       total_demand
FROM (
    SELECT CAST(date_trunc('month', ts) AS DATE) AS month_start, zone_id, CAST(sum(demand) AS BIGINT) AS total_demand
    FROM zone_demand GROUP BY ALL
) QUALIFY volume_rank <= 20
"""

ZONE_PARETO = """
SELECT zone_id, total_demand, row_number() OVER by_volume AS volume_rank,
       100 * sum(total_demand) OVER by_volume / nullif(sum(total_demand) OVER (), 0) AS cumulative_pct,
       volume_rank <= greatest(1, count(*) OVER () // 5) AS in_top_fifth
FROM (SELECT zone_id, CAST(sum(demand) AS BIGINT) AS total_demand FROM zone_demand GROUP BY ALL)
WINDOW by_volume AS (ORDER BY total_demand DESC, zone_id)
"""

DEMAND_HISTOGRAM = """
WITH bounds AS (SELECT min(demand)::BIGINT AS lo, max(demand)::BIGINT AS hi FROM zone_demand WHERE demand > 0),
placed AS (
    SELECT CASE WHEN lo = hi THEN 0 WHEN demand = hi THEN 99 ELSE 100 * (demand - lo) // (hi - lo) END AS bin
    FROM zone_demand, bounds WHERE demand > 0
)
SELECT CAST(b.bin AS INTEGER) AS bin, lo + b.bin * (hi - lo) / 100 AS lower_edge,
       lo + (b.bin + 1) * (hi - lo) / 100 AS upper_edge, count(placed.bin) AS intervals
FROM (SELECT *, unnest(range(100)) AS bin FROM bounds WHERE lo IS NOT NULL) b
LEFT JOIN placed ON placed.bin = b.bin GROUP BY ALL
"""

ZONE_DISPERSION = """
SELECT zone_id, count(*) AS intervals, avg(demand) AS mean_demand, stddev_samp(demand) AS std_demand,
       var_samp(demand) / nullif(mean_demand, 0) AS vmr, std_demand / nullif(mean_demand, 0) AS cv
FROM zone_demand GROUP BY zone_id
"""

DEMAND_EXPLORATION_REPORT = f"""
SELECT count(*) AS grid_rows, count(DISTINCT zone_id) AS zones, min(ts) AS first_ts, max(ts) AS last_ts,
       CAST(coalesce(sum(demand), 0) AS BIGINT) AS total_demand, count(*) FILTER (demand = 0) AS zero_rows,
       100 * zero_rows / nullif(grid_rows, 0) AS zero_pct, quantile_cont(demand::DOUBLE, 0.5) AS p50,
       quantile_cont(demand::DOUBLE, 0.9) AS p90, quantile_cont(demand::DOUBLE, 0.99) AS p99,
       (SELECT max(cumulative_pct) FROM ({ZONE_PARETO}) WHERE in_top_fifth) AS top_fifth_pct
FROM zone_demand
"""
