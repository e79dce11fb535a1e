"""DuckDB reference queries for the accuracy jobs."""

from zonecast.plans.shared_sql import (
    CHAMPION_SCORED,
    SCORED_FORECASTS,
    days,
    grid_between,
    round_half_even,
    high_zones,
    metrics,
    with_seasonal,
)


def _champion_rows_between(first_day: str, last_day: str) -> str:
    return f"(SELECT * FROM {CHAMPION_SCORED} WHERE {days('prediction_timestamp', first_day, last_day)})"


def _metric_rows(first_day: str, last_day: str) -> str:
    return f"""(
    SELECT unnest(['MAE', 'RMSE', 'Bias', 'WAPE']) AS metric, unnest([mae, rmse, bias, wape]) AS value
    FROM (SELECT {metrics()} FROM {_champion_rows_between(first_day, last_day)})
)"""


FORECAST_METRICS = f"""
SELECT model_version, count(actual_demand) AS n, count(*) - n AS pending, {metrics()}
FROM (SELECT DISTINCT * FROM prediction_log) GROUP BY model_version
"""

SUBGROUP_METRICS = f"""
WITH members AS (
    SELECT *, unnest([
        'Overall',
        CASE WHEN zone_id IN {high_zones(days("ts", "01-08", "01-20"))}
             THEN 'High-Demand Zones' ELSE 'Low-Demand Zones' END,
        CASE WHEN hour(prediction_timestamp) IN (7, 8, 9, 17, 18, 19, 20) THEN 'Peak Hours' ELSE 'Off-Peak Hours' END
    ]) AS subgroup
    FROM {_champion_rows_between("01-26", "01-31")}
)
SELECT subgroup, count(error) AS n, {metrics()}
FROM (SELECT unnest(['Overall', 'High-Demand Zones', 'Low-Demand Zones', 'Peak Hours', 'Off-Peak Hours']) AS subgroup)
LEFT JOIN members USING (subgroup) GROUP BY subgroup
"""

ZONE_MODEL_COMPARISON = f"""
WITH recent AS (
    SELECT a.zone_id, a.prediction_timestamp AS ts, a.predicted_demand, a.actual_demand,
           max(g.demand) FILTER (g.ts = a.prediction_timestamp - INTERVAL 15 MINUTE) AS naive,
           avg(g.demand) AS moving_average
    FROM {_champion_rows_between("01-26", "01-31")} a
    JOIN zone_demand g ON g.zone_id = a.zone_id
         AND g.ts >= a.prediction_timestamp - INTERVAL 1 HOUR AND g.ts < a.prediction_timestamp
    GROUP BY ALL HAVING naive IS NOT NULL
)
SELECT zone_id, count(*) AS n, avg(abs(predicted_demand - actual_demand)) AS model_mae,
       avg(abs(naive - actual_demand)) AS naive_mae, avg(abs(moving_average - actual_demand)) AS moving_average_mae,
       avg(abs(seasonal - actual_demand)) AS seasonal_mae,
       model_mae / nullif(least(naive_mae, moving_average_mae, seasonal_mae), 0) AS mae_ratio
FROM {with_seasonal("recent", grid_between("01-01", "01-20"))} GROUP BY zone_id
"""

BENCHMARK_VS_PRODUCTION = f"""
SELECT metric, v.value AS validation_value, p.value AS production_value,
       {round_half_even("p.value - v.value", 4)} AS difference
FROM {_metric_rows("01-21", "01-25")} v JOIN {_metric_rows("02-01", "02-28")} p USING (metric)
"""

HOLDOUT_ERROR_DISTRIBUTION = f"""
SELECT model_version, count(*) AS n, avg(size) AS mean_error, min(size) AS min_error,
       quantile_cont(size, 0.25) AS q1_error, quantile_cont(size, 0.5) AS median_error,
       quantile_cont(size, 0.75) AS q3_error, max(size) AS max_error
FROM (SELECT *, abs(predicted_demand - actual_demand) AS size FROM {SCORED_FORECASTS})
WHERE {days("prediction_timestamp", "02-16", "02-20")} GROUP BY model_version
"""
