"""Ingestion jobs that profile raw trips and aggregate them into demand counts and grids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from zonecast.errors import MissingInputError
from zonecast.operators import grid, profiling
from zonecast.periods import Period
from zonecast.session import checkpointed
from zonecast.settings import DEFAULTS, Settings
from zonecast.sources.footers import list_data_files, read_file_footers
from zonecast.sources.stores import DeliveryCountsTable, get_grid_table
from zonecast.sources.tables import (
    DELIVERED_TRIPS,
    PROVIDERS,
    RECEIVED_TRIPS,
    TRIPS,
    ZONE_DEMAND,
)
from zonecast.sources.workspace import MonthlyTable, Workspace


def raw_file_metadata(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    path: str | None = None,
) -> DataFrame:
    """Report the schema, row count and row group count of the raw trips using only Parquet footers.

    ``path`` overrides the default trips location with another Parquet file or directory.
    Per-file metadata is written to the output directory.
    """
    path = path or TRIPS.path(data_dir)
    file_metadata = Workspace(spark, output_dir).write(
        "raw_files", read_file_footers(spark, path)
    )
    totals = file_metadata.agg(
        F.sum("file_rows"), count("*"), F.sum("row_groups")
    ).first()
    raw_df = spark.read.option("recursiveFileLookup", "true").parquet(path)
    return profiling.column_profile(raw_df).select(
        "column_name",
        col("position").alias("column_no"),
        col("column_type").alias("data_type"),
        lit(len(raw_df.columns)).alias("column_count"),
        *(
            lit(total or 0).cast("long").alias(name)
            for name, total in zip(
                ("trip_rows", "files", "row_groups"), totals, strict=True
            )
        ),
    )


def raw_trip_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile each raw monthly delivery: row count, time range, out-of-month rows and zone count.

    Also writes reports on files, columns, missing values and provider shares. All statistics come from
    a single scan of the trips.
    """
    trips = TRIPS.only("source_month", *profiling.OPERATIONAL_COLUMNS).read(
        spark, data_dir
    )
    stats = checkpointed(profiling.aggregate_trip_stats(trips))
    raw_df = spark.read.parquet(TRIPS.path(data_dir))
    reports = Workspace(spark, output_dir).write_all(
        trip_profile=profiling.delivery_profile(stats, len(raw_df.columns)),
        trip_files=list_data_files(spark, TRIPS.path(data_dir)),
        trip_columns=profiling.column_profile(raw_df),
        trip_missing_values=profiling.missing_values_from_stats(stats),
        provider_shares=profiling.provider_shares(
            stats, PROVIDERS.read(spark, data_dir), col("trips")
        ),
    )
    return reports["trip_profile"]


def trip_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each operational column of every monthly delivery."""
    trips = TRIPS.only("source_month", *profiling.OPERATIONAL_COLUMNS).read(
        spark, data_dir
    )
    return profiling.count_missing_values(
        trips, profiling.OPERATIONAL_COLUMNS, by=["source_month"]
    )


def provider_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trip count and market share of each provider per monthly delivery."""
    trips = TRIPS.only("source_month", "hvfhs_license_num").read(spark, data_dir)
    return profiling.provider_shares(trips, PROVIDERS.read(spark, data_dir), lit(1))


def approx_trip_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct zone and grid cell counts of each delivery, typically to within 1%."""
    return profiling.approx_coverage(DELIVERED_TRIPS.read(spark, data_dir))


def zone_coverage_change(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report which zones appear or disappear between two months. A fixed zone list excludes new zones."""
    months = settings.calendar.first_month, settings.calendar.production_month
    earlier_col, later_col = (
        f"{Period.month(month).start:%B}_trips".lower() for month in months
    )
    coverage = grid.zone_coverage(DELIVERED_TRIPS.read(spark, data_dir), *months)
    return coverage.withColumnsRenamed(
        {"earlier_trips": earlier_col, "later_trips": later_col}
    )


def _read_delivery(spark: SparkSession, data_dir: str, month: str) -> DataFrame:
    trips = DELIVERED_TRIPS.read(spark, data_dir).where(col("source_month") == month)
    if trips.isEmpty():
        raise MissingInputError(f"{TRIPS.path(data_dir)} holds no delivery for {month}")
    return trips


def build_demand_grid(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    month: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write one month's dense grid of request counts per zone and 15-minute interval. Reruns overwrite it."""
    month = month or settings.calendar.first_month
    table = get_grid_table(Workspace(spark, output_dir))
    table.replace_months(
        grid.build_grid(_read_delivery(spark, data_dir, month), Period.month(month)),
        month,
    )
    return table.read(month)


def build_next_month_grid(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    month: str | None = None,
    earlier_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write a later month's grid using exactly the first stored month's zones, which the model is trained on.

    The earlier grid must exist in ``earlier_dir``, which defaults to the output directory. If neither
    directory is given, this is a trial run that also builds the first month. The new grid is validated
    for completeness, and the result is written as a report.
    """
    month = month or settings.calendar.production_month
    workspace = Workspace(spark, output_dir)
    if output_dir is None and earlier_dir is None:
        build_demand_grid(spark, data_dir, workspace.root, settings=settings)

    earlier_table = get_grid_table(Workspace(spark, earlier_dir or workspace.root))
    earlier_months = [
        stored_month for stored_month in earlier_table.months() if stored_month < month
    ]
    if not earlier_months:
        raise MissingInputError(
            f"{earlier_table.workspace.root} holds no grid from before {month}; build that first"
        )

    table = get_grid_table(workspace)
    zones = earlier_table.read(earlier_months[0])
    table.replace_months(
        grid.build_grid(
            _read_delivery(spark, data_dir, month), Period.month(month), zones
        ),
        month,
    )

    check = workspace.write(
        f"grid_checks/month={month}", grid.check_completeness(table.read(month))
    ).first()
    if check and not check.is_complete:
        raise RuntimeError(
            f"the grid of {month} has {check.grid_rows} rows instead of {check.expected_rows}"
        )
    return table.read(month)


def sparse_demand_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write nonzero request counts per zone and 15-minute interval for all deliveries, partitioned by month."""
    table = MonthlyTable(
        Workspace(spark, output_dir), "sparse_counts", ZONE_DEMAND.schema, "ts"
    )
    table.replace_months(
        grid.count_in_month_requests(DELIVERED_TRIPS.read(spark, data_dir))
    )
    return table.read()


def merge_late_trips(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    month: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write a month-end snapshot of request counts, then merge in late-arriving trips."""
    month = month or settings.calendar.first_month
    period = Period.month(month)
    requests = grid.filter_requests(RECEIVED_TRIPS.read(spark, data_dir), period)
    is_on_time = Period(end=period.end).contains("received_at")

    counts_table = DeliveryCountsTable(Workspace(spark, output_dir), month)
    counts_table.close(grid.count_requests(requests.where(is_on_time)))
    counts_table.merge(
        "after_month_end", grid.count_requests(requests.where(~is_on_time))
    )
    return counts_table.read()
