"""Jobs that write tables are idempotent, raise clear errors and leave unrelated data untouched."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from tests.comparing import assert_same_rows, run_sql
from tests.helpers import at, write_table_file, create_df, collect_sorted_rows
from zonecast.errors import MissingInputError
from zonecast.operators.profiling import OPERATIONAL_COLUMNS
from zonecast.periods import Period
from zonecast.plans import (
    audit,
    audit_sql,
    drift,
    drift_sql,
    exploration,
    exploration_sql,
    explorer,
    explorer_sql,
    features,
    governance,
    ingest,
    ingest_sql,
    monitoring,
    serving,
    serving_sql,
)
from zonecast.sources.stores import AuditTable, get_grid_table
from zonecast.sources.tables import (
    DELIVERED_TRIPS,
    PREDICTION_LOG,
    PROVIDERS,
    RERUN_FORECASTS,
    TRIPS,
    ZONE_DEMAND,
    Table,
)
from zonecast.sources.workspace import Workspace


def list_parquet_files(directory):
    return sorted(directory.rglob("part-*.parquet"))


def test_month_partitions_are_written_and_overwritten_independently(
    spark, awkward_dir, tmp_path
):
    output_dir = tmp_path / "new" / "folder"
    ingest.build_demand_grid(spark, awkward_dir, output_dir)
    (output_dir / "notes.txt").write_text("kept")
    ingest.build_demand_grid(spark, awkward_dir, output_dir)
    january_files = list_parquet_files(
        output_dir / "zone_demand.parquet" / "month=2025-01"
    )
    for _ in range(2):
        ingest.build_next_month_grid(spark, awkward_dir, output_dir)

    assert january_files == list_parquet_files(
        output_dir / "zone_demand.parquet" / "month=2025-01"
    )
    assert (
        pq.read_metadata(january_files[0]).row_group(0).column(0).compression
        == "SNAPPY"
    )
    assert (output_dir / "notes.txt").read_text() == "kept"
    both_months_sql = f"({ingest_sql.BUILD_DEMAND_GRID}) UNION ALL ({ingest_sql.BUILD_NEXT_MONTH_GRID})"
    assert_same_rows(
        ZONE_DEMAND.read(spark, output_dir), run_sql(both_months_sql, awkward_dir)
    )
    assert Workspace(spark, output_dir).read("grid_checks").first().last_ts == at(
        "2025-02-28 23:45"
    )


def test_errors_identify_missing_inputs(spark, awkward_dir, tmp_path):
    with pytest.raises(MissingInputError, match="trips not found"):
        ingest.build_demand_grid(spark, tmp_path)
    with pytest.raises(MissingInputError, match="no delivery for 2024-06"):
        ingest.build_demand_grid(spark, awkward_dir, month="2024-06")
    with pytest.raises(MissingInputError, match="no grid from before 2025-02"):
        ingest.build_next_month_grid(spark, awkward_dir, tmp_path)
    with pytest.raises(MissingInputError, match="lacks pulocationid"):
        ingest.build_demand_grid(
            spark,
            write_table_file(
                tmp_path, TRIPS.only("request_datetime", "source_month"), []
            ),
        )


def test_raw_zone_column_case_and_type_are_normalized(spark, tmp_path):
    raw_table = Table(
        "trips",
        {
            "request_datetime": "timestamp_ntz",
            "PULocationID": "int",
            "source_month": "string",
        },
    )
    counts_df = ingest.sparse_demand_counts(
        spark,
        write_table_file(
            tmp_path, raw_table, [(at("2025-01-02 10:14:59"), 7, "2025-01")]
        ),
    )
    assert collect_sorted_rows(counts_df) == [(7, at("2025-01-02 10:00"), 1)]


def test_missing_source_month_is_inferred_from_file_name(spark, tmp_path):
    raw_table = TRIPS.only(*OPERATIONAL_COLUMNS)
    trips = [
        ("HV1", at(day), at(day), 7, 1.5, 9.0)
        for day in ("2025-01-31", "2025-02-01", "2025-02-01")
    ]
    for month in ("2025-01", "2025-02"):
        write_table_file(tmp_path, raw_table, trips, name=f"rides_{month}")
    write_table_file(tmp_path, PROVIDERS, [])

    assert collect_sorted_rows(ingest.sparse_demand_counts(spark, tmp_path)) == [
        (7, at("2025-01-31"), 1),
        (7, at("2025-02-01"), 2),
    ]
    assert (
        ingest.build_demand_grid(spark, tmp_path, month="2025-02")
        .agg(F.sum("demand"))
        .first()[0]
        == 2
    )
    profile_df = ingest.raw_trip_profile(spark, tmp_path, tmp_path / "reports")
    reported_files = collect_sorted_rows(
        Workspace(spark, tmp_path / "reports").read("trip_files"),
        "file_name",
        "file_size",
    )
    assert reported_files == sorted(
        (file.name, file.stat().st_size)
        for file in (tmp_path / "trips.parquet").iterdir()
    )
    assert collect_sorted_rows(
        profile_df, "source_month", "outside_rows", "column_count"
    ) == [("2025-01", 2, 6), ("2025-02", 1, 6)]
    with pytest.raises(MissingInputError, match="lacks source_month"):
        ingest.sparse_demand_counts(
            spark, write_table_file(tmp_path, raw_table, trips, name="undated")
        )


def test_delivery_without_valid_trips_clears_month_partition(
    spark, awkward_dir, tmp_path
):
    ingest.build_demand_grid(spark, awkward_dir, tmp_path / "out")
    invalid_trips_dir = write_table_file(
        tmp_path / "in", DELIVERED_TRIPS, [(None, 1, "2025-01")]
    )
    assert ingest.build_demand_grid(
        spark, invalid_trips_dir, tmp_path / "out"
    ).isEmpty()


def test_rejects_write_to_table_not_partitioned_by_month(spark, awkward_dir):
    with pytest.raises(FileExistsError, match="not stored by month"):
        ingest.build_demand_grid(spark, awkward_dir, awkward_dir)


@pytest.mark.parametrize("name", ["", ".", "models/..", "../beside", "/root"])
def test_paths_must_resolve_inside_workspace(spark, tmp_path, name):
    with pytest.raises(ValueError, match="not a name inside"):
        Workspace(spark, tmp_path).path(name)


def test_failed_overwrite_preserves_existing_partition(spark, tmp_path):
    table = get_grid_table(Workspace(spark, tmp_path))
    original_df = create_df(spark, ZONE_DEMAND, [(1, at("2025-01-05"), 3)])
    table.replace_months(original_df)
    with pytest.raises(PySparkException):
        table.replace_months(
            table.read().withColumn("demand", raise_error("stopped").cast("int")),
            "2025-01",
        )
    assert_same_rows(table.read(), original_df)


def test_read_prunes_partitions_outside_period(spark, tmp_path):
    rows = [
        (1, at("2025-01-31 23:45"), 1),
        (1, at("2025-02-10"), 2),
        (1, at("2025-02-20"), 3),
    ]
    get_grid_table(Workspace(spark, tmp_path)).replace_months(
        create_df(spark, ZONE_DEMAND, rows)
    )
    for file in list_parquet_files(tmp_path / "zone_demand.parquet" / "month=2025-02"):
        file.write_text("made up for the test: reading this as Parquet would fail")
    assert (
        collect_sorted_rows(
            ZONE_DEMAND.read(spark, tmp_path, Period.days("2025-01-15", "2025-01-31"))
        )
        == rows[:1]
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (ingest.sparse_demand_counts, ingest_sql.SPARSE_DEMAND_COUNTS),
        (ingest.merge_late_trips, ingest_sql.MERGE_LATE_TRIPS),
        (audit.replay_audit, audit_sql.REPLAY_AUDIT),
        (audit.audit_period_upsert, audit_sql.AUDIT_PERIOD_UPSERT),
        (audit.audit_backfill_actuals, audit_sql.AUDIT_BACKFILL_ACTUALS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_job_is_idempotent(spark, awkward_dir, tmp_path, job, sql):
    job(spark, awkward_dir, tmp_path)
    assert_same_rows(job(spark, awkward_dir, tmp_path), run_sql(sql, awkward_dir))


def test_upsert_creates_audit_table_if_missing(spark, tmp_path):
    write_table_file(tmp_path, ZONE_DEMAND, [(1, at("2025-02-03"), 4)])
    write_table_file(tmp_path, RERUN_FORECASTS, [(1, at("2025-02-03"), 1, -2.5)])
    assert collect_sorted_rows(audit.audit_period_upsert(spark, tmp_path)) == [
        (at("2025-02-03"), 1, "model_v1", None, 0.0, 4)
    ]


def test_audit_table_accepts_missing_horizon_column(spark, tmp_path):
    table = AuditTable(Workspace(spark, tmp_path))
    log_df = create_df(
        spark,
        PREDICTION_LOG,
        [(at(day), 1, "v", "15min", 2.5, 1) for day in ("2025-01-30", "2025-02-02")],
    )
    table.replace(log_df)
    table.replace_from("2025-02", log_df.drop("prediction_horizon"))
    assert collect_sorted_rows(table.read(), "prediction_horizon", "error") == [
        (None, 1.5),
        ("15min", 1.5),
    ]


SIDE_TABLES = {
    ingest.raw_trip_profile: "trip_files trip_columns trip_missing_values provider_shares",
    exploration.demand_exploration_report: (
        "daily_demand hourly_profile weekday_profile holiday_profile zone_pareto demand_histogram zone_dispersion"
    ),
    features.next_month_features: "missing_features",
    monitoring.performance_review: "review_series",
    drift.drift_summary: "drift_report drift_verdict",
    explorer.explorer_zone_summary: (
        "explorer/top_zones explorer/by_hour explorer/by_weekday explorer/zone_mean_histogram"
    ),
    governance.governance_summary: "governance_decisions",
    governance.walk_forward_promotions: "backtest_lineage",
    serving.validate_forecast_requests: "accepted_requests rejected_requests",
}


@pytest.mark.parametrize("job", SIDE_TABLES)
def test_reports_are_stored(spark, awkward_dir, tmp_path, job):
    job(spark, awkward_dir, tmp_path)
    for name in SIDE_TABLES[job].split():
        assert pq.read_table(tmp_path / name).num_rows > 0


@pytest.mark.parametrize(
    ("job", "reports"),
    [
        (
            ingest.raw_trip_profile,
            {
                "trip_missing_values": ingest_sql.TRIP_NULL_PROFILE,
                "provider_shares": ingest_sql.PROVIDER_SHARE,
            },
        ),
        (
            exploration.demand_exploration_report,
            {
                name: getattr(exploration_sql, name.upper())
                for name in SIDE_TABLES[exploration.demand_exploration_report].split()
            },
        ),
        (
            drift.drift_summary,
            {
                "drift_report": drift_sql.DRIFT_REPORT,
                "drift_verdict": drift_sql.DRIFT_SUMMARY,
            },
        ),
        (
            explorer.explorer_zone_summary,
            {"explorer/zone_mean_histogram": explorer_sql.ZONE_MEAN_HISTOGRAM},
        ),
        (
            serving.validate_forecast_requests,
            {
                "accepted_requests": f"FROM ({serving_sql.VALIDATE_FORECAST_REQUESTS}) WHERE verdict = 'ok'",
                "rejected_requests": f"FROM ({serving_sql.VALIDATE_FORECAST_REQUESTS}) WHERE verdict != 'ok'",
            },
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_stored_reports_match_reference_sql(spark, awkward_dir, tmp_path, job, reports):
    job(spark, awkward_dir, tmp_path)
    for name, sql in reports.items():
        expected = run_sql(sql, awkward_dir)
        assert_same_rows(
            Workspace(spark, tmp_path).read(name).select(*expected.column_names),
            expected,
        )


def test_file_metadata_reads_only_parquet_footers(spark, tmp_path):
    partition_dir = tmp_path / "raw files" / "day=1"
    partition_dir.mkdir(parents=True)
    arrow_table = pa.table(
        {"PULocationID": pa.array(range(5), pa.int32()), "a b": [None, *"wxyz"]}
    )
    for name, row_count in (("rides_2025-01", 5), ("rides_2025-02", 2)):
        pq.write_table(
            arrow_table.slice(0, row_count),
            partition_dir / f"{name}.parquet",
            row_group_size=2,
        )
    # Deliberately corrupt the first row group. The footer stays intact, so only reading row data would fail.
    with (partition_dir / "rides_2025-01.parquet").open("r+b") as file:
        file.write(b"PAR1" + b"\xff" * 40)

    assert collect_sorted_rows(
        ingest.raw_file_metadata(
            spark, tmp_path, tmp_path, path=str(partition_dir.parent)
        )
    ) == [
        ("PULocationID", 1, "int", 2, 7, 2, 4),
        ("a b", 2, "string", 2, 7, 2, 4),
    ]
    files = collect_sorted_rows(
        Workspace(spark, tmp_path).read("raw_files"),
        "file_name",
        "file_rows",
        "row_groups",
    )
    assert files == [("rides_2025-01.parquet", 5, 3), ("rides_2025-02.parquet", 2, 1)]
    with pytest.raises(MissingInputError, match="no file or folder"):
        ingest.raw_file_metadata(spark, tmp_path)
