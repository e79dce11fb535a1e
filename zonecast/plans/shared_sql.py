"""Shared fragments of the DuckDB reference queries that define job results under the default settings.

The queries use the most direct formulation and, where possible, a different approach from the Spark
plans, so that matching results independently verify both implementations.
"""

HISTORY_FEATURES = (
    "lag_1, lag_2, lag_4, lag_8, lag_96, lag_672, demand_trend_15m, "
    "rolling_mean_4, rolling_std_4, rolling_mean_8, rolling_std_8"
)


def days(column: str, first_day: str, last_day: str) -> str:
    """Build a predicate for timestamps from ``first_day`` through ``last_day`` of 2025, given as MM-DD."""
    return f"CAST({column} AS DATE) BETWEEN DATE '2025-{first_day}' AND DATE '2025-{last_day}'"


def quarter_hour(column: str) -> str:
    return f"time_bucket(INTERVAL 15 MINUTE, {column})"


def round_half_even(value: str, digits: int) -> str:
    return f"(round_even(round(CAST({value} AS DOUBLE) * 1e{digits}, 7), 0) / 1e{digits} + 0.0)"


def metrics(forecast: str = "predicted_demand", actual: str = "actual_demand") -> str:
    """Build a select list of the rounded MAE, RMSE, bias and WAPE."""
    error = f"({forecast} - {actual})"
    wape = (
        f"CASE WHEN sum({actual}) = 0 THEN 0 ELSE sum(abs({error})) / sum({actual}) END"
    )
    return f"""{round_half_even(f"avg(abs({error}))", 4)} AS mae,
       {round_half_even(f"sqrt(avg({error} * {error}))", 4)} AS rmse,
       {round_half_even(f"avg({error})", 4)} AS bias,
       {round_half_even(wape, 4)} AS wape"""


def audit_columns(forecast: str, actual: str) -> str:
    """Build a select list of an audit record's forecast, actual and error columns."""
    return f"""{round_half_even(forecast, 2)} AS predicted_demand, {actual} AS actual_demand,
       {round_half_even(f"{forecast} - {actual}", 2)} AS error,
       {round_half_even(f"abs({forecast} - {actual})", 2)} AS absolute_error"""


def high_zones(condition: str) -> str:
    """Build a subquery for the top 20% of zones by total demand over the grid rows matching ``condition``."""
    return f"""(
    SELECT zone_id FROM zone_demand WHERE {condition} GROUP BY zone_id
    QUALIFY row_number() OVER (ORDER BY sum(demand) DESC, zone_id) <= greatest(1, count(*) OVER () // 5)
)"""


def with_seasonal(relation: str, training_relation: str) -> str:
    """Build a subquery that adds the seasonal baseline, fitted on ``training_relation``, to ``relation``."""
    return f"""(
    SELECT r.*, coalesce(s.mean, z.mean, (SELECT avg(demand) FROM {training_relation}), 0) AS seasonal,
           CASE WHEN s.mean IS NOT NULL THEN 'slot' WHEN z.mean IS NOT NULL THEN 'zone' ELSE 'global' END
               AS seasonal_source
    FROM {relation} r
    LEFT JOIN (
        SELECT zone_id, isodow(ts) AS day_no, CAST(ts AS TIME) AS clock, avg(demand) AS mean
        FROM {training_relation} GROUP BY ALL
    ) s ON s.zone_id = r.zone_id AND s.day_no = isodow(r.ts) AND s.clock = CAST(r.ts AS TIME)
    LEFT JOIN (SELECT zone_id, avg(demand) AS mean FROM {training_relation} GROUP BY ALL) z ON z.zone_id = r.zone_id
)"""


def grid_between(first_day: str, last_day: str) -> str:
    return f"(SELECT * FROM zone_demand WHERE {days('ts', first_day, last_day)})"


def psi_status(psi: str) -> str:
    return f"""
        CASE WHEN {psi} >= 0.25 THEN 'Significant Drift' WHEN {psi} >= 0.10 THEN 'Moderate Shift' ELSE 'Stable' END
    """


CALENDAR_COLUMNS = """CAST(hour(ts) AS INTEGER) AS hour, CAST(minute(ts) AS INTEGER) AS minute,
       CAST(isodow(ts) - 1 AS INTEGER) AS dayofweek, CAST(isodow(ts) > 5 AS INTEGER) AS is_weekend,
       CAST(hour(ts) * 4 + minute(ts) // 15 AS INTEGER) AS time_slot_of_day"""

_LAGS = (1, 2, 4, 8, 96, 672)
_LAG_COLUMNS = ", ".join(f"CAST(p{k}.demand AS DOUBLE) AS lag_{k}" for k in _LAGS)
_LAG_JOINS = "\n        ".join(
    f"LEFT JOIN zone_demand p{k} ON p{k}.zone_id = g.zone_id AND p{k}.ts = g.ts - INTERVAL {15 * k} MINUTE"
    for k in _LAGS
)

FEATURES = f"""(
    SELECT zone_id, ts, demand, {CALENDAR_COLUMNS}, {HISTORY_FEATURES}
    FROM (
        SELECT g.*, {_LAG_COLUMNS},
               CAST(p1.demand AS DOUBLE) - p2.demand AS demand_trend_15m,
               avg(g.demand) OVER one_hour AS rolling_mean_4,
               coalesce(stddev_samp(g.demand) OVER one_hour, 0) AS rolling_std_4,
               avg(g.demand) OVER two_hours AS rolling_mean_8,
               coalesce(stddev_samp(g.demand) OVER two_hours, 0) AS rolling_std_8
        FROM zone_demand g
        {_LAG_JOINS}
        WINDOW one_hour AS (PARTITION BY g.zone_id ORDER BY g.ts
                            RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 15 MINUTE PRECEDING),
               two_hours AS (PARTITION BY g.zone_id ORDER BY g.ts
                             RANGE BETWEEN INTERVAL 120 MINUTE PRECEDING AND INTERVAL 15 MINUTE PRECEDING)
    )
)"""

SCORED_FORECASTS = (
    "(SELECT DISTINCT * FROM prediction_log WHERE actual_demand IS NOT NULL)"
)

CHAMPION_SCORED = f"""(
    SELECT *, predicted_demand - actual_demand AS error FROM {SCORED_FORECASTS} WHERE model_version = 'model_v1'
)"""

VALIDATION_MAE = f"""(
    SELECT avg(abs(error)) FROM {CHAMPION_SCORED} WHERE {days("prediction_timestamp", "01-21", "01-25")}
)"""

LATEST_ATTEMPTS = """(
    SELECT DISTINCT zone_id, ts, greatest(raw_prediction, 0) AS forecast FROM rerun_forecasts
    QUALIFY attempt = max(attempt) OVER (PARTITION BY zone_id, ts)
)"""

# Continues a WITH clause that has defined samples(name, is_reference, value).
DRIFT_CTES = """
sizes AS (
    SELECT name, count(*) FILTER (is_reference) AS n, count(*) FILTER (NOT is_reference) AS m
    FROM samples GROUP BY name
),
sorted AS (
    SELECT name, value, row_number() OVER (PARTITION BY name ORDER BY value) - 1 AS place,
           min(value) OVER (PARTITION BY name) AS lowest, max(value) OVER (PARTITION BY name) AS highest
    FROM samples WHERE is_reference
),
cuts AS (
    SELECT DISTINCT d.name, a.value + (coalesce(b.value, a.value) - a.value) * (d.tenths % 10) / 10 AS cut
    FROM (SELECT name, unnest(range(1, 10)) * (n - 1) AS tenths FROM sizes) d
    JOIN sorted a ON a.name = d.name AND a.place = d.tenths // 10
    LEFT JOIN sorted b ON b.name = d.name AND b.place = d.tenths // 10 + 1
    WHERE cut > a.lowest AND cut < a.highest
),
bins AS (
    SELECT name, CAST(row_number() OVER upward - 1 AS INTEGER) AS bin, cut AS lower_cut,
           lead(cut) OVER upward AS upper_cut
    FROM (SELECT name, cut FROM cuts UNION ALL SELECT name, NULL FROM sizes)
    WINDOW upward AS (PARTITION BY name ORDER BY cut NULLS FIRST)
),
filled AS (
    SELECT b.*, count(*) FILTER (s.is_reference) AS reference_rows,
           count(*) FILTER (NOT s.is_reference) AS current_rows
    FROM bins b LEFT JOIN samples s ON s.name = b.name
         AND s.value >= coalesce(b.lower_cut, '-inf'::DOUBLE) AND s.value < coalesce(b.upper_cut, 'inf'::DOUBLE)
    GROUP BY ALL
),
shares AS (
    SELECT filled.*, greatest(reference_rows / n, 1e-4) AS raised_p, greatest(current_rows / m, 1e-4) AS raised_q,
           raised_p / sum(raised_p) OVER (PARTITION BY name) AS p,
           raised_q / sum(raised_q) OVER (PARTITION BY name) AS q
    FROM filled JOIN sizes USING (name) WHERE n > 0 AND m > 0
),
terms AS (SELECT *, (q - p) * ln(q / p) AS psi_term FROM shares),
steps AS (
    SELECT name, sum(count(*) FILTER (is_reference)) OVER upward AS below_n,
           sum(count(*) FILTER (NOT is_reference)) OVER upward AS below_m
    FROM samples GROUP BY name, value WINDOW upward AS (PARTITION BY name ORDER BY value)
),
distances AS (
    SELECT name, max(abs(below_n * m - below_m * n)) / (n * m) AS ks, ks * sqrt(n * m / (n + m)) AS x
    FROM steps JOIN sizes USING (name) WHERE n > 0 AND m > 0 GROUP BY name, n, m
),
tails AS (
    SELECT name, ks, CASE WHEN x < 0.05 THEN 1 ELSE sum(2 * pow(-1, k - 1) * exp(-2 * k * k * x * x)) END AS p_value
    FROM (SELECT *, unnest(range(1, 201)) AS k FROM distances) GROUP BY name, ks, x
),
scores AS (
    SELECT name, n, m, coalesce(psi, 0) AS psi, ks, p_value
    FROM sizes LEFT JOIN (SELECT name, sum(psi_term) AS psi FROM terms GROUP BY name) USING (name)
    LEFT JOIN tails USING (name)
)"""

# Starts a WITH clause. `states` holds the status of each registered version after every event.
REGISTRY_CTES = """
events AS (
    SELECT *, row_number() OVER (PARTITION BY registry_id ORDER BY event_at, event_id) AS step
    FROM (SELECT DISTINCT ON (event_id) * FROM registry_events)
),
versions AS (
    SELECT registry_id, model_version, min(step) AS first_step, max(step) AS last_step, count(*) AS registrations
    FROM events WHERE event_type = 'register' GROUP BY ALL
),
effective AS (
    SELECT e.*, e.event_type = 'promote' AND v.first_step < e.step AS promotes
    FROM events e LEFT JOIN versions v USING (registry_id, model_version)
),
seen AS (
    SELECT v.registry_id, v.model_version, v.first_step, e.step,
           max(CASE WHEN e.model_version = v.model_version AND (e.promotes OR e.event_type = 'register')
                    THEN e.step END) OVER so_far AS own_step,
           max(CASE WHEN e.promotes THEN e.step END) OVER so_far AS promotion_step
    FROM versions v JOIN effective e ON e.registry_id = v.registry_id AND e.step >= v.first_step
    WINDOW so_far AS (PARTITION BY v.registry_id, v.model_version ORDER BY e.step)
),
states AS (
    SELECT s.*, own.reason, CASE WHEN own.promotes THEN own.event_at END AS promoted_at,
           CASE WHEN (own.promotes OR own.status = 'champion') AND s.promotion_step > s.own_step THEN 'archived'
                WHEN own.promotes THEN 'champion' ELSE own.status END AS status
    FROM seen s JOIN effective own ON own.registry_id = s.registry_id AND own.step = s.own_step
),
entries AS (
    SELECT s.registry_id, s.model_version, s.status, s.reason, s.promoted_at, r.model_type, r.validation_metrics,
           r.artifact_path, r.event_at AS registered_at,
           row_number() OVER (PARTITION BY s.registry_id ORDER BY s.first_step) AS entry_no
    FROM (SELECT * FROM states QUALIFY step = max(step) OVER (PARTITION BY registry_id)) s
    JOIN versions v USING (registry_id, model_version)
    JOIN events r ON r.registry_id = v.registry_id AND r.step = v.last_step
)"""
