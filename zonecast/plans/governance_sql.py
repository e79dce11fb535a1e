"""Expected results of the challenger promotion jobs, in DuckDB SQL."""

from zonecast.plans.shared_sql import (
    SCORED_FORECASTS,
    days,
    round_half_even,
    high_zones,
)

_FORECAST_PAIRS = f"""(
    SELECT b.model_version AS challenger_version, zone_id, prediction_timestamp,
           abs(a.predicted_demand - a.actual_demand) AS champion_error,
           abs(b.predicted_demand - b.actual_demand) AS challenger_error
    FROM {SCORED_FORECASTS} a JOIN {SCORED_FORECASTS} b USING (zone_id, prediction_timestamp)
    WHERE a.model_version = 'model_v1' AND b.model_version <> 'model_v1'
)"""

# Aggregate SELECT list; requires the champion_error, challenger_error and is_high columns.
_GATE_AGGREGATES = f"""count(champion_error) AS n,
           {round_half_even("avg(champion_error)", 4)} AS champion_mae,
           {round_half_even("avg(challenger_error)", 4)} AS challenger_mae,
           {round_half_even("avg(champion_error) FILTER (is_high)", 4)} AS champion_high_mae,
           {round_half_even("avg(challenger_error) FILTER (is_high)", 4)} AS challenger_high_mae,
           round(100 * (champion_mae - challenger_mae) / nullif(champion_mae, 0), 10) AS improvement,
           round(100 * (challenger_high_mae - champion_high_mae) / nullif(champion_high_mae, 0), 10) AS regression,
           coalesce(improvement >= 3, false) AS passed_overall,
           coalesce(regression <= 2, false) AS passed_high_zones,
           passed_overall AND passed_high_zones AS promoted"""

CHAMPION_CHALLENGER_GATE = f"""
WITH verdicts AS (
    SELECT challenger_version, {_GATE_AGGREGATES}
    FROM (SELECT *, zone_id IN {high_zones(days("ts", "02-01", "02-15"))} AS is_high FROM {_FORECAST_PAIRS})
    WHERE {days("prediction_timestamp", "02-16", "02-20")} GROUP BY challenger_version
)
SELECT challenger_version, n, champion_mae, challenger_mae, {round_half_even("improvement", 2)} AS improvement_pct,
       champion_high_mae, challenger_high_mae, {round_half_even("regression", 2)} AS high_regression_pct,
       passed_overall, passed_high_zones, promoted
FROM verdicts
"""

GOVERNANCE_SUMMARY = f"""
WITH pairs AS {_FORECAST_PAIRS},
holdouts AS (
    SELECT challenger_version, min(prediction_timestamp) AS holdout_start, max(prediction_timestamp) AS holdout_end
    FROM pairs GROUP BY ALL
),
busy AS (
    SELECT challenger_version, zone_id, true AS is_high FROM holdouts JOIN zone_demand ON ts < holdout_start
    GROUP BY challenger_version, zone_id
    QUALIFY row_number() OVER (PARTITION BY challenger_version ORDER BY sum(demand) DESC, zone_id)
            <= greatest(1, count(*) OVER (PARTITION BY challenger_version) // 5)
),
verdicts AS (
    SELECT challenger_version, {_GATE_AGGREGATES}
    FROM pairs LEFT JOIN busy USING (challenger_version, zone_id) GROUP BY challenger_version
)
SELECT holdouts.*, champion_mae, challenger_mae, {round_half_even("improvement", 2)} AS observed_improvement_pct,
       3::DOUBLE AS required_improvement_pct,
       CASE WHEN promoted THEN 'PROMOTE CHALLENGER' ELSE 'REJECT CHALLENGER' END AS decision
FROM holdouts JOIN verdicts USING (challenger_version)
"""

WALK_FORWARD_PROMOTIONS = f"""
WITH RECURSIVE schedule AS (
    SELECT CAST(r AS INTEGER) AS round_no, DATE '2025-01-21' + CAST(5 * (r - 1) AS INTEGER) AS holdout_start
    FROM range(1, 8) AS numbers(r)
),
models AS (
    SELECT round_no AS model, holdout_start - 15 AS first_day, holdout_start AS end_day FROM schedule
    UNION ALL SELECT 0, DATE '2025-01-01', DATE '2025-01-21'
),
grid AS (SELECT *, strftime(ts, '%a %H:%M') AS season FROM zone_demand),
training AS (SELECT model, grid.* FROM models JOIN grid ON ts >= first_day AND ts < end_day),
busy AS (
    SELECT model AS round_no, zone_id, true AS is_high FROM training GROUP BY model, zone_id
    QUALIFY row_number() OVER (PARTITION BY model ORDER BY sum(demand) DESC, zone_id)
            <= greatest(1, count(*) OVER (PARTITION BY model) // 5)
),
errors AS (
    SELECT round_no, model, zone_id, ts, abs(coalesce(s.mean, z.mean, o.mean, 0) - demand) AS size
    FROM schedule JOIN grid ON ts >= holdout_start AND ts < holdout_start + 5 JOIN models ON model <= round_no
    LEFT JOIN (SELECT model, zone_id, season, avg(demand) AS mean FROM training GROUP BY ALL) s
         USING (model, zone_id, season)
    LEFT JOIN (SELECT model, zone_id, avg(demand) AS mean FROM training GROUP BY ALL) z USING (model, zone_id)
    LEFT JOIN (SELECT model, avg(demand) AS mean FROM training GROUP BY ALL) o USING (model)
),
verdicts AS MATERIALIZED (
    SELECT round_no, champion_round, {_GATE_AGGREGATES}
    FROM (
        SELECT round_no, zone_id, a.model AS champion_round, a.size AS champion_error, b.size AS challenger_error
        FROM errors a JOIN errors b USING (round_no, zone_id, ts) WHERE b.model = round_no
    ) LEFT JOIN busy USING (round_no, zone_id)
    GROUP BY round_no, champion_round
),
champions(round_no, champion_round) AS (
    SELECT 1, 0
    UNION ALL
    SELECT round_no + 1, CASE WHEN promoted THEN round_no ELSE champion_round END
    FROM champions LEFT JOIN verdicts USING (round_no, champion_round) WHERE round_no < 7
)
SELECT round_no, holdout_start, coalesce(n, 0) AS n, champion_round, champion_mae, challenger_mae,
       coalesce(promoted, false) AS promoted
FROM champions JOIN schedule USING (round_no) LEFT JOIN verdicts USING (round_no, champion_round)
"""
