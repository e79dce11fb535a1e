"""Small test tables that cover edge cases. All rows are synthetic, including the malformed strings."""

import json
import math
import random
from datetime import timedelta
from pathlib import Path

from tests.helpers import at, write_table_file, series
from zonecast.functions.clock import QUARTER_HOUR
from zonecast.sources import tables

SLOTS_PER_DAY = 96


def shuffle_with_duplicates(rows: list, rng: random.Random) -> list:
    """Return the rows in random order, with some of them duplicated."""
    rows = rows + rng.choices(rows, k=len(rows) // 15)
    rng.shuffle(rows)
    return rows


def zone_demand() -> list[tuple]:
    rng = random.Random(1)

    def generate_demand(
        length: int, level: float, coverage: float = 1.0
    ) -> list[int | None]:
        means = (
            level * (1.2 + math.sin(step * math.tau / SLOTS_PER_DAY))
            for step in range(length)
        )
        return [
            (
                max(0, round(rng.gauss(mean, mean**0.5)))
                if rng.random() < coverage
                else None
            )
            for mean in means
        ]

    shared_demand = generate_demand(40 * SLOTS_PER_DAY, 3)
    return [
        *series(
            1,
            "2024-12-22",
            generate_demand(41 * SLOTS_PER_DAY, 40)
            + generate_demand(29 * SLOTS_PER_DAY, 90),
        ),
        *series(2, "2025-01-01", generate_demand(59 * SLOTS_PER_DAY, 12, coverage=0.6)),
        *series(3, "2025-01-05", [0] * (40 * SLOTS_PER_DAY)),
        *series(-4, "2025-01-10", shared_demand),
        *series(5, "2025-01-10", shared_demand),
        *series(6, "2025-01-27 03:15", generate_demand(10 * SLOTS_PER_DAY, 25)),
        *series(7, "2025-02-14 12:00", [2_000_000]),
        *series(2**40, "2025-01-19 22:00", [7] * 20),
        # Rows spanning the DST gap in the session time zone, and an isolated row from years earlier.
        *series(1, "2025-03-09", generate_demand(20, 40)),
        *series(2, "2022-06-01", [3]),
    ]


def prediction_log() -> list[tuple]:
    rng = random.Random(2)
    runs = {
        "model_v1": ("2025-01-21", "2025-04-01", 3.0),
        "model_v2": ("2025-01-26", "2025-01-29", 2.0),
        "model_v3": ("2025-02-16", "2025-02-21", 9.0),
        "MODEL_V1": ("2025-02-18", "2025-02-19", 0.0),
    }
    rows = []
    for zone, ts, demand in zone_demand():
        for version, (start, end, noise) in runs.items():
            if at(start) <= ts < at(end) and ts.hour != 4 and rng.random() < 0.97:
                stddev = (
                    0
                    if zone == 3
                    else noise * (3 if at("2025-02-09") <= ts < at("2025-02-11") else 1)
                )
                forecast = round(max(0.0, rng.gauss(demand, stddev)), 2)
                horizon = "15min" if ts.month == 1 else None
                rows.append(
                    (
                        ts,
                        zone,
                        version,
                        horizon,
                        forecast,
                        demand if rng.random() < 0.95 else None,
                    )
                )
    rows += [
        (at("2025-01-28 10:00"), 99, "model_v1", "15min", 4.5, 3),
        (at("2025-02-17 10:00"), 99, "model_v1", None, 4.5, None),
        (at("2025-02-17 10:00"), 98, "never_paired", None, 1.0, 2),
        (at("2025-02-17 10:00"), 1, "never_scored", None, 1.0, None),
        (at("2027-01-01"), 1, "model_v1", None, 12.25, 9),
    ]
    return shuffle_with_duplicates(rows, rng)


def rerun_forecasts() -> list[tuple]:
    rng = random.Random(3)
    cells = [
        (zone, at("2025-01-31") + step * QUARTER_HOUR)
        for zone in (1, 2, 99)
        for step in range(3 * SLOTS_PER_DAY)
    ]
    rows = [
        (zone, ts, attempt, rng.randrange(-80, 800) / 8)
        for zone, ts in cells
        for attempt in rng.sample([1, 2, 10], rng.randint(0, 3))
    ]
    return shuffle_with_duplicates(rows, rng)


def trips() -> list[tuple]:
    rng = random.Random(4)

    def make_trip(zone, requested_at, month=None, delay=timedelta(minutes=1)) -> tuple:
        received_at = (
            requested_at
            if requested_at and requested_at.year == 2025
            else at("2025-01-15")
        ) + delay
        provider_code = rng.choice(["HV1", "HV1", "HV2", "hv1", " HV1", "", None])
        miles = rng.choice([1.5, math.nan, None])
        fare = rng.choice([9.0, -2.0, None])
        return (
            provider_code,
            requested_at,
            rng.choice([requested_at, None]),
            zone,
            miles,
            fare,
            month or f"{requested_at:%Y-%m}",
            received_at,
        )

    rows = [
        make_trip(
            rng.choice([1, 1, 1, 2, 3, None]),
            at("2025-01-01") + timedelta(seconds=rng.randrange(59 * 86_400)),
            delay=timedelta(minutes=rng.choice([1, 2, 3, 65, 80, 9_000])),
        )
        for _ in range(2_500)
    ]
    rows += [
        make_trip(10, at("2025-01-01")),
        make_trip(10, at("2025-01-31 23:59:59.999999")),
        make_trip(11, at("2025-02-01"), "2025-01"),
        make_trip(12, at("2025-02-28 23:59:59")),
        make_trip(13, at("2025-01-20 10:00"), delay=timedelta(minutes=75)),
        make_trip(14, at("2025-01-20 10:00"), delay=timedelta(minutes=76)),
        make_trip(15, at("2025-02-20 10:00"), delay=timedelta(days=-30)),
        make_trip(1, at("2025-01-31 23:50"), "2025-02"),
        make_trip(1, at("2025-03-01"), "2025-02"),
        make_trip(1, at("2025-03-09 02:20")),
        make_trip(1, at("2024-12-31 23:59:59"), "2025-01"),
        make_trip(1, at("1969-07-20 20:17"), "2025-01"),
        make_trip(1, at("2088-01-01"), "2025-01"),
        make_trip(16, None, "2025-01"),
        make_trip(None, None, "2025-04"),
    ]
    return shuffle_with_duplicates(rows, rng)


def providers() -> list[tuple]:
    return [("HV1", "First Rides"), ("HV2", "Second Rides"), ("HV9", "Idle Rides")]


def forecast_requests() -> list[tuple]:
    rng = random.Random(5)
    timestamps = [
        str(at("2024-12-15") + timedelta(seconds=rng.randrange(95 * 86_400)))
        for _ in range(200)
    ]
    timestamps += [ts.replace(" ", "T") for ts in timestamps[:30]]
    requests = [(rng.choice([1, 2, 2, 3, 6, 7, 0, 99, None]), ts) for ts in timestamps]
    edge_case_timestamps = [
        *(
            None,
            "",
            "  ",
            "soon",
            "2025-02-10",
            "2025-02-10 10:00",
            "2025-2-10 10:00:00",
            "2025-02-10t10:00:00",
        ),
        *(
            " 2025-02-10 10:00:00",
            "2025-02-10 10:00:00\n",
            "2025-02-10 10:00:00Z",
            "2025-02-10 10:00:00.5",
        ),
        *(
            "2025-02-29 10:00:00",
            "2024-02-29 10:00:00",
            "2025-02-10 24:00:00",
            "2025-02-10 23:59:60",
        ),
        *(
            "0000-01-01 00:00:00",
            "0001-01-01 00:00:00",
            "1582-10-10 12:07:00",
            "9999-12-31 23:59:59",
        ),
        *(
            "2025-03-09 02:37:00",
            "２０２５-02-10 10:00:00",
            "2025-02-10 10:00:00" * 500,
        ),
    ]
    requests += [(1, ts) for ts in edge_case_timestamps]
    return shuffle_with_duplicates(
        [(request_id, *request) for request_id, request in enumerate(requests)], rng
    )


def registry_events(seed: int = 6, count: int = 500) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for event_id in rng.sample(range(10 * count), count):
        registry_id = rng.choice([1, rng.randint(2, 60)])
        event_type = rng.choices(["register", "promote", "Promote"], [12, 3, 1])[0]
        event_time = at("2025-01-01") + timedelta(hours=rng.randrange(count // 3))
        version = f"v{rng.randint(1, 25 if registry_id == 1 else 3)}"
        reason = rng.choice([None, "", "größer 需要", f"reason {event_id}"])
        metrics = rng.choice(
            [None, {}, {"MAE": event_id / 8}, {"mae": 1.0}, {"MAE": None}]
        )
        status = rng.choice(
            ["champion", "champion", "candidate", "rejected", "Champion", None]
        )
        details = (
            f"type {event_id}",
            ["2025-01-08", "2025-01-20"],
            ["lag_1"],
            metrics,
            status,
        )
        path = rng.choice([None, f"models/{event_id}"])
        if event_type != "register":
            details, path = (None,) * len(details), None
        rows.append(
            (
                event_id,
                registry_id,
                event_time,
                event_type,
                version,
                *details,
                reason,
                path,
            )
        )
    return shuffle_with_duplicates(rows, rng)


def registry_files() -> list[tuple]:
    full_entry = {
        "version": "other name",
        "model_type": 'trees "ü" \\ \n 🚕',
        "status": "champion",
        "registered_at": "2025-01-21T10:00:00",
        "training_period": ["2025-01-08", "2025-01-20"],
        "features": ["lag_1", "hour"],
        "validation_metrics": {"MAE": 4, "RMSE": 7.25e0},
        "reason": " padded ",
    }
    sparse_entry = {
        "status": "champion",
        "training_period": ["2025-01-08"],
        "features": None,
        "validation_metrics": {"mae": 1},
    }
    valid_json = json.dumps(
        {"z": {"status": "archived"}, "b.c": full_entry, "a": sparse_entry}
    )
    bodies = [
        *(
            valid_json,
            f" \n{valid_json}\t",
            json.dumps({"ü": sparse_entry, "": full_entry}, ensure_ascii=False),
            "{}",
            '{"v": {}}',
        ),
        *(
            None,
            "",
            "null",
            "[]",
            "3",
            '"text"',
            f"[{valid_json}]",
            valid_json[:-1],
            valid_json[:60],
            valid_json + "}",
            valid_json + " x",
        ),
        *(
            valid_json + valid_json,
            f"{valid_json},{valid_json}",
            valid_json + "]}",
            "{'v': {}}",
            "{v: {}}",
            '{"v": {"reason": "a\nb"}}',
        ),
    ]
    return list(enumerate(bodies))


_TABLES = (
    (tables.TRIPS, trips),
    (tables.PROVIDERS, providers),
    (tables.ZONE_DEMAND, zone_demand),
    (tables.PREDICTION_LOG, prediction_log),
    (tables.RERUN_FORECASTS, rerun_forecasts),
    (tables.FORECAST_REQUESTS, forecast_requests),
    (tables.REGISTRY_EVENTS, registry_events),
    (tables.REGISTRY_FILES, registry_files),
)


def write_edge_case_tables(data_dir: Path) -> str:
    for table, generate_rows in _TABLES:
        write_table_file(data_dir, table, generate_rows())
    return str(data_dir)


def write_empty_tables(data_dir: Path) -> str:
    for table, _ in _TABLES:
        write_table_file(data_dir, table, [])
    return str(data_dir)
