"""Base class for streaming jobs: query execution, checkpoint recovery and ordered replay of historical data."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from zonecast.periods import Period
from zonecast.sources.workspace import Workspace

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB to keep state off-heap for queries started in this context. Session configs take precedence."""
    unset_keys = [
        key for key in _ROCKSDB_STATE_CONF if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_STATE_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamJob(ABC):
    """Base class for a streaming query that stores its tables and checkpoint in a single directory."""

    def __init__(self, workspace: Workspace, name: str) -> None:
        self.spark = workspace.spark
        self.home = workspace.folder(name)

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the stream writer without starting the query."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def follow(self, stream: DataFrame, every: str = "1 minute") -> StreamingQuery:
        """Start and return a query that runs until stopped, using ``every`` as the trigger interval."""
        return self._start(self.writer(stream).trigger(processingTime=every))

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all new input since the last checkpoint, then stop and return the result."""
        self._drain(stream)
        return self.result()

    def replay(
        self, history: DataFrame, time_column: str, cutoffs: Sequence[datetime]
    ) -> DataFrame:
        """Replay historical rows through the job in chronological chunks, split at ``cutoffs``.

        A table's files have no guaranteed order, so each chunk is staged in the feed directory and
        processed before the next is written. An interrupted replay resumes from the chunk in progress.
        """
        for chunk_index, (start, end) in enumerate(pairwise([None, *cutoffs, None])):
            if self.home.has(f"feed/{chunk_index + 1}"):
                continue
            if not self.home.is_complete(f"feed/{chunk_index}"):
                self.home.write(
                    f"feed/{chunk_index}",
                    history.where(Period(start, end).contains(time_column)),
                )
            reader = self.spark.readStream.schema(history.schema).option(
                "recursiveFileLookup", "true"
            )
            self._drain(reader.parquet(self.home.path("feed")))
        return self.result()

    def _drain(self, stream: DataFrame) -> None:
        query = self._start(self.writer(stream).trigger(availableNow=True))
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        with _use_rocksdb_state_store(self.spark):
            return writer.option(
                "checkpointLocation", self.home.path("checkpoint")
            ).start()
