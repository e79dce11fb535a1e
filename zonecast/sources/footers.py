"""Read Parquet file and footer metadata without scanning any rows."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from zonecast.errors import MissingInputError
from zonecast.sources import folders


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_path``, ``file_name`` and ``file_size`` for a data file, or for each one in a directory."""
    if not folders.exists(spark, path):
        raise MissingInputError(f"no file or folder at {path}")
    files_df = spark.read.format("binaryFile").load(path)
    return files_df.select(
        "_metadata.file_path", "_metadata.file_name", "_metadata.file_size"
    )


def read_file_footers(spark: SparkSession, path: str) -> DataFrame:
    """Return :func:`list_data_files` plus ``file_rows`` and ``row_groups``, read on executors with PyArrow."""

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = {"file_rows": [], "row_groups": []}
            for uri in batch["file_path"].to_pylist():
                file_system, file_path = fs.FileSystem.from_uri(
                    uri.replace("s3a://", "s3://")
                )
                footer = pq.read_metadata(file_path, filesystem=file_system)
                counts["file_rows"].append(footer.num_rows)
                counts["row_groups"].append(footer.num_row_groups)
            for column, values in counts.items():
                batch = batch.append_column(column, pa.array(values, pa.int64()))
            yield batch

    schema = "file_path string, file_name string, file_size bigint, file_rows bigint, row_groups bigint"
    return list_data_files(spark, path).mapInArrow(read_footers, schema)
