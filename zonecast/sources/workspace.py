"""A job's output directory and the Parquet tables stored in it."""

import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, max_by, substring

from zonecast.errors import MissingInputError
from zonecast.functions.clock import truncate_to_day
from zonecast.session import (
    checkpointed,
    create_literal_df,
    get_shared_dir,
    run_concurrently,
)
from zonecast.sources import folders


def parquet_writer(df: DataFrame, mode: str = "overwrite") -> DataFrameWriter:
    """Return a writer for the standard table format: Snappy-compressed Parquet with a ``_SUCCESS`` marker."""
    writer = df.write.format("parquet").option("compression", "snappy").mode(mode)
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


class Workspace:
    """A directory of named tables. Writing a table overwrites only that table.

    If ``root`` is omitted, it defaults to a new directory under the cluster's shared directory.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(
            root or f"{get_shared_dir(spark)}/zonecast-{uuid.uuid4().hex}"
        ).rstrip("/")

    def path(self, name: str) -> str:
        """Return a table's path, rejecting names that could resolve to the workspace root or outside it."""
        if {"", ".", ".."} & set(name.split("/")):
            raise ValueError(f"{name!r} is not a name inside the workspace")
        return f"{self.root}/{name}"

    def folder(self, name: str) -> "Workspace":
        """Return a workspace rooted at the subdirectory ``name``."""
        return Workspace(self.spark, self.path(name))

    def has(self, name: str) -> bool:
        return folders.exists(self.spark, self.path(name))

    def is_complete(self, name: str) -> bool:
        """Return whether a table was fully written, based on its ``_SUCCESS`` marker."""
        return self.has(f"{name}/_SUCCESS")

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and read it back, so that downstream steps do not recompute it."""
        parquet_writer(df).save(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write independent tables concurrently and read them back, keyed by name."""
        write_tasks = (partial(self.write, name, df) for name, df in tables.items())
        return dict(
            zip(tables, run_concurrently(self.spark, *write_tasks), strict=True)
        )

    def read(self, name: str) -> DataFrame:
        """Read a table written by an upstream job, failing if it does not exist."""
        if not self.has(name):
            raise MissingInputError(f"no stored {name} in {self.root}")
        return self.spark.read.parquet(self.path(name))

    def read_or_empty(self, name: str, schema: str) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist yet."""
        if not self.has(name):
            return create_literal_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(self.path(name))

    def partitions(self, name: str, column: str) -> list[str]:
        """List a table's partition values for ``column``."""
        prefix = f"{column}="
        entries = folders.list_names(self.spark, self.path(name))
        return [
            entry.removeprefix(prefix) for entry in entries if entry.startswith(prefix)
        ]


def staged(df: DataFrame) -> DataFrame:
    """Materialize a large DataFrame to a temporary directory on shared storage, deleted on application exit.

    Unlike a checkpoint, Parquet is compact and supports pruning.
    """
    temp_workspace = Workspace(df.sparkSession)
    staged_df = temp_workspace.write("staged", df)
    folders.remove_at_exit(temp_workspace.spark, temp_workspace.root)
    return staged_df


class MonthlyTable:
    """A table partitioned by the month of ``time_column``, so months can be read or overwritten independently."""

    def __init__(
        self, workspace: Workspace, name: str, schema: str, time_column: str
    ) -> None:
        self.workspace = workspace
        self.name = name
        self.schema = schema
        self.time_column = time_column

    def months(self) -> list[str]:
        return self.workspace.partitions(self.name, "month")

    def read(self, *months: str) -> DataFrame:
        """Read the given months, or the whole table if none are given."""
        df = self.read_with_month()
        return (df.where(col("month").isin(*months)) if months else df).drop("month")

    def read_with_month(self) -> DataFrame:
        """Read all rows, including the ``month`` partition column."""
        return self.workspace.read_or_empty(self.name, f"{self.schema}, month string")

    def replace_months(self, df: DataFrame, *stale_months: str) -> None:
        """Overwrite the month partitions present in ``df``, and truncate any ``stale_months`` absent from it.

        Dynamic partition overwrite commits only after the whole write succeeds, so a failed run
        leaves the existing rows intact and ``df`` may be derived from this table.
        """
        spark = self.workspace.spark
        path = self.workspace.path(self.name)
        if not all(
            entry.startswith(("month=", "_", "."))
            for entry in folders.list_names(spark, path)
        ):
            raise FileExistsError(
                f"{path} holds a table that is not stored by month; choose another output folder"
            )
        stale_dirs = [
            f"{path}/month={month}" for month in self.months() if month in stale_months
        ]
        old_files = {
            partition_dir: folders.find_any_file(spark, partition_dir)
            for partition_dir in stale_dirs
        }

        empty_df = create_literal_df(spark, [], self.schema)
        month = substring(
            truncate_to_day(self.time_column).cast("string"), 1, len("YYYY-MM")
        )
        writer = parquet_writer(
            df.to(empty_df.schema).withColumn("month", month)
        ).partitionBy("month")
        writer.option("partitionOverwriteMode", "dynamic").save(path)

        for partition_dir, old_file in old_files.items():
            if old_file and folders.exists(spark, old_file):
                parquet_writer(empty_df).save(partition_dir)


class BatchTable:
    """A streaming sink table with one partition per micro-batch.

    After a failure, Spark replays the batch with the same ID and overwrites its partition.
    Writes are therefore idempotent, giving exactly-once semantics.
    """

    def __init__(self, workspace: Workspace, name: str, schema: str) -> None:
        self.workspace = workspace
        self.name = name
        self.schema = schema

    def batch_ids(self) -> list[int]:
        return sorted(map(int, self.workspace.partitions(self.name, "batch_id")))

    def is_complete(self, batch_id: int) -> bool:
        return self.workspace.is_complete(self._folder(batch_id))

    def put(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch to its partition and read it back."""
        parquet_writer(df).save(self.workspace.path(self._folder(batch_id)))
        return self.get(batch_id)

    def get(self, batch_id: int) -> DataFrame:
        """Read one batch, or return an empty DataFrame if it does not exist."""
        return self.workspace.read_or_empty(self._folder(batch_id), self.schema)

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        return self.workspace.read_or_empty(
            self.name, f"{self.schema}, batch_id bigint"
        ).drop("batch_id")

    def _folder(self, batch_id: int) -> str:
        return f"{self.name}/batch_id={batch_id}"


def _latest_value(column: str) -> Column:
    return max_by(column, "batch_id")


class ChangeTable(BatchTable):
    """A merge-on-read table with one row per key, where each batch writes only its changes.

    ``combine`` aggregates a key's changes into one value per column; the default takes the latest.
    A full snapshot is written every ``FULL_EVERY`` batches, so a read scans at most that many partitions
    however long the stream has run. Partitions created by the current run are deleted once two newer
    snapshots exist; partitions from earlier runs are retained.
    """

    FULL_EVERY = 64

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        schema: str,
        keys: Sequence[str],
        combine: Callable[[str], Column] = _latest_value,
    ) -> None:
        super().__init__(workspace, name, schema)
        self.keys = keys
        self.combine = combine
        self._made: set[int] = set()

    def put(self, df: DataFrame, batch_id: int) -> DataFrame:
        if not self.workspace.has(self._folder(batch_id)):
            self._made.add(batch_id)
        if batch_id == 0 or batch_id % self.FULL_EVERY:
            return super().put(df, batch_id)
        df = checkpointed(df)
        changes_df = self.changes_through(batch_id - 1).unionByName(
            df.withColumn("batch_id", lit(batch_id))
        )
        super().put(self.combined(changes_df), batch_id)
        for expired_id in [
            created_id
            for created_id in self._made
            if created_id < batch_id - self.FULL_EVERY
        ]:
            folders.remove(
                self.workspace.spark, self.workspace.path(self._folder(expired_id))
            )
            self._made.remove(expired_id)
        return df

    def changes_through(self, batch_id: int) -> DataFrame:
        """Return the unmerged rows from the last snapshot through the given batch, each with its ``batch_id``."""
        spark = self.workspace.spark
        resolve_path = self.workspace.path
        schema = f"{self.schema}, batch_id bigint"
        if batch_id < 0:
            return create_literal_df(spark, [], schema)
        ids_since_snapshot = range(batch_id - batch_id % self.FULL_EVERY, batch_id + 1)
        reader = spark.read.schema(schema).option("basePath", resolve_path(self.name))
        return reader.parquet(
            *(resolve_path(self._folder(i)) for i in ids_since_snapshot)
        )

    def as_of(self, batch_id: int) -> DataFrame:
        """Return the table as of ``batch_id``, inclusive. The table is empty before the first batch."""
        if batch_id < 0 or batch_id % self.FULL_EVERY == 0:
            return self.get(batch_id)
        return self.combined(self.changes_through(batch_id))

    def read(self) -> DataFrame:
        """Return the table as of the latest fully written batch."""
        return self.as_of(
            next(filter(self.is_complete, reversed(self.batch_ids())), -1)
        )

    def combined(self, changes_df: DataFrame) -> DataFrame:
        """Aggregate the output of :meth:`changes_through` into one row per key."""
        dtypes = dict(changes_df.drop("batch_id").dtypes)
        aggs = (
            self.combine(name).cast(dtype).alias(name)
            for name, dtype in dtypes.items()
            if name not in self.keys
        )
        return changes_df.groupBy(*self.keys).agg(*aggs).select(*dtypes)
