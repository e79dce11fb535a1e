"""Expected results of the baseline jobs, in DuckDB SQL."""

from zonecast.plans.ingest_sql import BUILD_DEMAND_GRID
from zonecast.plans.shared_sql import (
    CALENDAR_COLUMNS,
    FEATURES,
    days,
    grid_between,
    round_half_even,
    metrics,
    with_seasonal,
)

_TRAINING = grid_between("01-01", "01-20")


def _comparison_sql(forecasts: str) -> str:
    naive_mae = "max(CASE WHEN model = 'naive' THEN mae END) OVER (PARTITION BY split)"
    return f"""
SELECT *, {round_half_even(f"100 * ({naive_mae} - mae) / nullif({naive_mae}, 0)", 2)} AS gain_pct
FROM (
    SELECT split, model, count(*) AS n, {metrics("forecast", "demand")}
    FROM (
        SELECT CASE WHEN day(ts) <= 25 THEN 'val' ELSE 'test' END AS split, demand,
               lag_1 AS naive, rolling_mean_4 AS moving_average, seasonal
        FROM {forecasts}
    ) UNPIVOT (forecast FOR model IN (naive, moving_average, seasonal))
    GROUP BY split, model
)"""


def _examples_between(first_day: str, last_day: str) -> str:
    return f"(SELECT * FROM examples WHERE {days('ts', first_day, last_day)})"


SEASONAL_LOOKUP = f"""
SELECT DISTINCT zone_id, dayofweek, time_slot_of_day, count(*) OVER season AS observations,
       avg(demand) OVER season AS slot_mean, avg(demand) OVER (PARTITION BY zone_id) AS zone_mean,
       avg(demand) OVER () AS global_mean
FROM (SELECT *, {CALENDAR_COLUMNS} FROM {_TRAINING})
WINDOW season AS (PARTITION BY zone_id, dayofweek, time_slot_of_day)
"""

BASELINE_FORECASTS = f"""
SELECT zone_id, ts, demand, lag_1 AS naive, rolling_mean_4 AS moving_average, seasonal, seasonal_source
FROM {with_seasonal(FEATURES, _TRAINING)} WHERE ts >= '2025-01-21'
"""

BASELINE_BENCHMARK = f"""
WITH examples AS (SELECT * FROM {FEATURES} WHERE lag_1 IS NOT NULL)
{_comparison_sql(with_seasonal(_examples_between("01-21", "01-31"), _examples_between("01-01", "01-20")))}
"""

TRIPS_TO_BASELINE_SCORES = f"""
WITH trip_grid AS ({BUILD_DEMAND_GRID}), examples AS {FEATURES.replace("zone_demand", "trip_grid")}
SELECT * EXCLUDE (split)
FROM ({_comparison_sql(with_seasonal(_examples_between("01-26", "01-31"), _examples_between("01-08", "01-20")))})
"""

BASELINES_ON_MODEL_EXAMPLES = f"""
WITH examples AS (SELECT * FROM {FEATURES} WHERE lag_672 IS NOT NULL),
tested AS (SELECT * FROM {_examples_between("01-26", "01-31")} WHERE lag_1 IS NOT NULL)
SELECT * EXCLUDE (split) FROM ({_comparison_sql(with_seasonal("tested", _examples_between("01-08", "01-20")))})
"""
