"""Streaming jobs produce the same output regardless of input order, batch boundaries, restarts or failures."""

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import made_up
from tests.comparing import assert_same_rows, run_sql
from tests.helpers import (
    at,
    write_table_file,
    fail_before_commit,
    create_df,
    collect_sorted_rows,
    series,
)
from zonecast.operators.grid import filter_requests
from zonecast.plans import streams, streams_sql
from zonecast.settings import Calendar, FeatureSpec
from zonecast.sources.tables import (
    PREDICTION_LOG,
    RECEIVED_TRIPS,
    REGISTRY_EVENTS,
    RERUN_FORECASTS,
    TRIPS,
    ZONE_DEMAND,
)
from zonecast.sources.workspace import ChangeTable, Workspace
from zonecast.streaming.features import LiveFeatures
from zonecast.streaming.monitors import deduplicate_stream
from zonecast.streaming.trips import FinalizedGrid, LiveCounts, SettledCounts

MONTHS = Calendar().all_months

# Maps each streaming job that accepts out-of-order rows to its inputs and the last table it writes.
ORDER_INDEPENDENT_STREAMS = {
    streams.stream_demand_counts: ([(TRIPS, made_up.trips)], "counts"),
    streams.stream_trips_to_forecasts: ([(TRIPS, made_up.trips)], "audit"),
    streams.stream_delayed_actuals: (
        [
            (RERUN_FORECASTS, made_up.rerun_forecasts),
            (ZONE_DEMAND, made_up.zone_demand),
        ],
        "audit",
    ),
    streams.stream_degradation_monitor: (
        [(PREDICTION_LOG, made_up.prediction_log)],
        "monitor",
    ),
    streams.stream_registry_champions: (
        [(REGISTRY_EVENTS, made_up.registry_events)],
        "champions",
    ),
}


def get_expected_result(job, data_dir):
    return run_sql(getattr(streams_sql, job.__name__.upper()), data_dir)


@pytest.mark.parametrize("job", ORDER_INDEPENDENT_STREAMS)
def test_stream_handles_out_of_order_input_restarts_and_failure(spark, tmp_path, job):
    inputs, last_table = ORDER_INDEPENDENT_STREAMS[job]
    data_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    for chunk_index in range(3):
        for table, generate_rows in inputs:
            rows = generate_rows()
            random.Random(0).shuffle(rows)
            write_table_file(data_dir, table, rows[chunk_index::3])
        if chunk_index == 1:
            with fail_before_commit(last_table, batch_id=1), pytest.raises(
                StreamingQueryException
            ):
                job(spark, data_dir, output_dir)
        else:
            job(spark, data_dir, output_dir)
    assert_same_rows(
        job(spark, data_dir, output_dir), get_expected_result(job, data_dir)
    )


@pytest.mark.parametrize(
    "job", [streams.stream_trips_to_forecasts, streams.stream_registry_champions]
)
def test_stream_resumes_from_snapshot(spark, tmp_path, monkeypatch, job):
    monkeypatch.setattr(ChangeTable, "FULL_EVERY", 2)
    [(table, generate_rows)], _ = ORDER_INDEPENDENT_STREAMS[job]
    for chunk_index in range(4):
        result_df = job(
            spark,
            write_table_file(tmp_path, table, generate_rows()[chunk_index::4]),
            tmp_path,
        )
    assert_same_rows(result_df, get_expected_result(job, tmp_path))


def test_daily_drift_preserves_reference_when_training_rows_change(
    spark, awkward_dir, tmp_path
):
    rows = made_up.zone_demand()
    data_dir = tmp_path / "in"
    late_rows = [row for row in rows[::2] if row[1] >= at("2025-02-01")]
    write_table_file(data_dir, ZONE_DEMAND, set(rows) - set(late_rows))
    streams.stream_daily_drift(spark, data_dir, tmp_path)
    write_table_file(
        data_dir, ZONE_DEMAND, late_rows + series(50, "2025-01-10", [9_999] * 900)
    )
    scores_df = streams.stream_daily_drift(spark, data_dir, tmp_path)
    assert_same_rows(
        scores_df, get_expected_result(streams.stream_daily_drift, awkward_dir)
    )


def test_running_query_picks_up_new_files(spark, tmp_path):
    trip = (at("2025-01-05 10:07"), 1, at("2025-01-05 10:08"))
    job = LiveCounts(Workspace(spark, tmp_path), MONTHS)
    write_table_file(tmp_path, RECEIVED_TRIPS, [trip])
    query = job.follow(RECEIVED_TRIPS.stream(spark, tmp_path), every="100 milliseconds")
    try:
        query.processAllAvailable()
        write_table_file(tmp_path, RECEIVED_TRIPS, [trip, trip])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.result()) == [(1, at("2025-01-05 10:00"), 3)]


def test_finalized_counts_quarantine_late_and_future_dated_trips(spark, tmp_path):
    def ingest_trips(received_time: str, *request_times: str):
        write_table_file(
            tmp_path,
            RECEIVED_TRIPS,
            [(at(time), 1, at(received_time)) for time in request_times],
        )
        return collect_sorted_rows(
            streams.stream_settled_counts(spark, tmp_path, tmp_path, live=True),
            "ts",
            "demand",
        )

    assert (
        ingest_trips(
            "2025-01-05 11:00",
            "2025-01-05 10:01",
            "2025-01-05 11:00",
            "2088-01-01 00:00",
        )
        == []
    )
    assert (
        ingest_trips("2025-01-05 11:15", "2025-01-05 10:02", "2025-01-05 11:15") == []
    )
    assert ingest_trips("2025-01-05 11:16", "2025-01-05 10:03") == [
        (at("2025-01-05 10:00"), 2)
    ]
    quarantined_df = SettledCounts(Workspace(spark, tmp_path), MONTHS).late_trips.read()
    assert collect_sorted_rows(quarantined_df, "request_datetime") == [
        (at("2025-01-05 10:03"),),
        (at("2088-01-01"),),
    ]


@pytest.mark.parametrize("delivery_days", [100, 15])
def test_finalized_counts_account_for_every_trip_in_unordered_files(
    spark, tmp_path, delivery_days
):
    trips = made_up.trips()
    random.Random(0).shuffle(trips)
    for chunk_index in range(4):
        write_table_file(tmp_path, TRIPS, trips[chunk_index::4])
    counts_df = streams.stream_settled_counts(
        spark, tmp_path, tmp_path, delivery_days=delivery_days
    )
    assert_same_rows(
        counts_df, get_expected_result(streams.stream_settled_counts, tmp_path)
    )

    quarantined_count = (
        SettledCounts(Workspace(spark, tmp_path), MONTHS).late_trips.read().count()
    )
    input_count = filter_requests(TRIPS.read(spark, tmp_path), MONTHS.onward()).count()
    assert (
        quarantined_count > 0
        and counts_df.agg(F.sum("demand")).first()[0] + quarantined_count == input_count
    )


def test_finalized_grid_recovers_from_failure_and_accounts_for_every_trip(
    spark, awkward_dir, tmp_path
):
    with fail_before_commit("grid", batch_id=2), pytest.raises(StreamingQueryException):
        streams.stream_closed_grid(spark, awkward_dir, tmp_path, delivery_days=11)
    grid_df = streams.stream_closed_grid(spark, awkward_dir, tmp_path, delivery_days=11)

    assert_same_rows(
        grid_df, get_expected_result(streams.stream_closed_grid, awkward_dir)
    )
    late_count = (
        FinalizedGrid(Workspace(spark, tmp_path), MONTHS).late_trips.read().count()
    )
    assert (
        grid_df.agg(F.sum("demand")).first()[0] + late_count
        == filter_requests(TRIPS.read(spark, awkward_dir), MONTHS).count()
    )


def test_interval_is_finalized_after_grace_period_and_never_updated(spark, tmp_path):
    job = FinalizedGrid(Workspace(spark, tmp_path), MONTHS)

    def ingest_trip(request_time: str, received_time: str):
        write_table_file(
            tmp_path,
            RECEIVED_TRIPS,
            [(at(f"2025-02-28 {request_time}"), 1, at(f"2025-02-28 {received_time}"))],
        )
        published_df = job.catch_up(RECEIVED_TRIPS.stream(spark, tmp_path))
        return [
            demand for _, demand in collect_sorted_rows(published_df, "ts", "demand")
        ]

    assert ingest_trip("22:01", "23:15") == []
    assert ingest_trip("22:02", "23:15") == []
    assert ingest_trip("23:30", "23:31") == [2, 0]
    assert ingest_trip("22:03", "22:04") == [2, 0]
    job.close()
    assert ingest_trip("23:50", "23:51") == [2, 0, 0, 0, 0, 0, 1, 0]
    assert job.late_trips.read().count() == 2


def test_features_are_independent_of_batch_boundaries(spark, awkward_dir, tmp_path):
    batch_boundaries = [
        at("2024-12-31 23:45") + timedelta(minutes=15 * steps)
        for steps in (0, 1, 2, 672, 674, 3_000)
    ]
    job = LiveFeatures(Workspace(spark, tmp_path), FeatureSpec())
    features_df = job.replay(
        ZONE_DEMAND.read(spark, awkward_dir), "ts", batch_boundaries
    )
    assert_same_rows(
        features_df, get_expected_result(streams.stream_features, awkward_dir)
    )


def test_feature_stream_retains_one_week_of_state_across_year_boundary_and_skips_duplicates(
    spark, tmp_path
):
    job = LiveFeatures(Workspace(spark, tmp_path), FeatureSpec())
    rows = series(1, "2024-12-22", range(2_000))
    for chunk in (rows[:1_500], rows[1_400:] + rows[-1:], rows[:5]):
        features_df = job.catch_up(
            ZONE_DEMAND.stream(spark, write_table_file(tmp_path, ZONE_DEMAND, chunk))
        )
    assert collect_sorted_rows(features_df, *ZONE_DEMAND.types) == rows
    assert (
        collect_sorted_rows(job.skipped.read())
        == rows[:5] + rows[1_400:1_500] + rows[-1:]
    )

    state_df = spark.read.format("statestore").load(job.home.path("checkpoint"))
    [state] = state_df.select("value.groupState.history").collect()
    assert np.frombuffer(state.history, np.int64).reshape(2, -1)[1].tolist() == list(
        range(2_000 - 672, 2_000)
    )


def test_live_stream_resumes_from_previous_run(spark, tmp_path):
    rows = series(1, "2025-01-01", [3, None, 5, 8, 0, 2] * 40)
    for chunk in (rows[:110], rows[110:]):
        features_df = streams.stream_features(
            spark, write_table_file(tmp_path, ZONE_DEMAND, chunk), tmp_path, live=True
        )
    assert_same_rows(
        features_df, get_expected_result(streams.stream_features, tmp_path)
    )
    assert not (tmp_path / "live_features" / "feed").exists()


def test_live_grid_does_not_finalize_latest_intervals(spark, tmp_path):
    trips = [
        (at(time), 1, at(time)) for time in ("2025-01-05 10:01", "2025-01-05 11:40")
    ]
    grid_df = streams.stream_closed_grid(
        spark, write_table_file(tmp_path, RECEIVED_TRIPS, trips), tmp_path, live=True
    )
    assert collect_sorted_rows(grid_df) == series(1, "2025-01-05 10:00", [1, 0])


def test_deduplicate_stream_aggregates_before_shuffle_and_emits_rows_once(
    spark, tmp_path, capsys
):
    first, second = series(1, "2025-01-01", [4, 7])
    stream_df = ZONE_DEMAND.stream(
        spark, write_table_file(tmp_path, ZONE_DEMAND, [first] * 500)
    )
    batches = []
    writer = (
        deduplicate_stream(stream_df)
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{tmp_path}/state")
    )
    query = writer.foreachBatch(
        lambda batch_df, _: batches.append(list(map(tuple, batch_df.collect())))
    ).start()
    try:
        query.processAllAvailable()
        write_table_file(tmp_path, ZONE_DEMAND, [first, second, second])
        query.processAllAvailable()
        query.explain()
    finally:
        query.stop()
    assert batches == [[first], [second]]
    assert "partial_min" in capsys.readouterr().out.rpartition("Exchange")[2]


def test_change_table_reads_only_latest_snapshot_and_later_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ChangeTable, "FULL_EVERY", 3)
    table = ChangeTable(
        Workspace(spark, tmp_path), "latest", ZONE_DEMAND.schema, ["zone_id"]
    )
    assert table.read().isEmpty()

    expected = {}
    for batch_id, zones in enumerate([(1, 2), (2, 3), (), (3,), (1, 4)]):
        changes = {
            zone: (zone, at("2025-01-01"), None if batch_id == 3 else batch_id)
            for zone in zones
        }
        for _ in range(2):
            table.put(create_df(spark, ZONE_DEMAND, changes.values()), batch_id)
        expected |= changes
        assert collect_sorted_rows(table.read()) == sorted(expected.values())

    # Simulate a batch write that has started but not committed.
    (tmp_path / "latest" / "batch_id=5").mkdir()
    assert {file.split("/")[-2] for file in table.read().inputFiles()} == {
        "batch_id=3",
        "batch_id=4",
    }


def test_change_table_deletes_only_superseded_batches_written_by_same_instance(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ChangeTable, "FULL_EVERY", 2)
    for run_batch_ids in (range(1), range(1, 7)):
        table = ChangeTable(
            Workspace(spark, tmp_path), "latest", ZONE_DEMAND.schema, ["zone_id"]
        )
        for batch_id in run_batch_ids:
            table.put(
                create_df(spark, ZONE_DEMAND, [(batch_id, at("2025-01-01"), 1)]),
                batch_id,
            )
    assert table.batch_ids() == [0, 4, 5, 6] and table.read().count() == 7
