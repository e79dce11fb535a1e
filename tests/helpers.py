"""Helpers for building test inputs and inspecting results."""

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from zonecast.functions.clock import QUARTER_HOUR
from zonecast.sources.tables import Table
from zonecast.sources.workspace import BatchTable

at = datetime.fromisoformat

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "map<string,double>": pa.map_(pa.string(), pa.float64()),
}


def _to_arrow_table(table: Table, rows: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in table.types.items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(table.types, row, strict=True)) for row in rows], schema
    )


def create_df(spark: SparkSession, table: Table, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(table, rows), table.schema)


def write_table_file(
    data_dir: Path, table: Table, rows: Iterable[Sequence], name: str | None = None
) -> str:
    """Append rows to a table as a single Parquet file and return the data directory."""
    table_dir = Path(table.path(data_dir))
    table_dir.mkdir(parents=True, exist_ok=True)
    # Streaming queries ignore file names that start with an underscore, so they never read a partial file.
    pq.write_table(_to_arrow_table(table, rows), table_dir / "_arriving")
    (table_dir / "_arriving").rename(table_dir / f"{name or uuid.uuid4().hex}.parquet")
    return str(data_dir)


def series(zone: int, start: str, demands: Iterable[int | None]) -> list[tuple]:
    """Build demand grid rows at consecutive 15-minute intervals. A ``None`` demand leaves a gap."""
    rows = (
        (zone, at(start) + step * QUARTER_HOUR, demand)
        for step, demand in enumerate(demands)
    )
    return [row for row in rows if row[2] is not None]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in ascending order."""
    columns = columns or df.columns
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def jobs_of(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs run inside the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)


def sum_stage_metric(spark: SparkSession, job_ids: list[int], metric: str) -> int:
    """Sum a metric, such as ``shuffleWriteRecords``, across the stages of the given completed jobs."""
    sc = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    sc.listenerBus().waitUntilEmpty()
    stages = {
        stage
        for job in job_ids
        for stage in tracker.getJobInfo(job).stageIds
        if tracker.getStageInfo(stage)
    }
    return sum(
        getattr(sc.statusStore().lastStageAttempt(stage), metric)() for stage in stages
    )


def max_shuffle_read_records(spark: SparkSession, job_ids: list[int]) -> int:
    """Return the maximum number of shuffle records read by any task in the given completed jobs."""
    sc = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    sc.listenerBus().waitUntilEmpty()
    stages = {
        tracker.getStageInfo(stage)
        for job in job_ids
        for stage in tracker.getJobInfo(job).stageIds
    } - {None}
    task_lists = (
        sc.statusStore().taskList(stage.stageId, stage.currentAttemptId, stage.numTasks)
        for stage in stages
    )
    task_metrics = (
        tasks.apply(i).taskMetrics().get()
        for tasks in task_lists
        for i in range(tasks.size())
    )
    return max(metrics.shuffleReadMetrics().recordsRead() for metrics in task_metrics)


def fail_before_commit(table_name: str, batch_id: int):
    """Return a patch that fails a streaming query after a batch is written but before Spark commits it."""
    original_put = BatchTable.put

    def put_and_fail(
        table: BatchTable, df: DataFrame, current_batch_id: int
    ) -> DataFrame:
        stored_df = original_put(table, df, current_batch_id)
        if (table.name, current_batch_id) == (table_name, batch_id):
            raise RuntimeError("stopped by the test")
        return stored_df

    return patch.object(BatchTable, "put", put_and_fail)
