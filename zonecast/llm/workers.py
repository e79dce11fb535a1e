"""Helpers for applying vectorised Python functions to a DataFrame's Arrow batches."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from zonecast.session import get_shared_dir
from zonecast.sources import folders

Batches = Iterator[pa.RecordBatch]

# Target text size per Arrow batch, which bounds the size of the arrays derived from it.
CHUNK_BYTES = 3 * 2**20

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def _ship_package(spark: SparkSession) -> None:
    """Ship the package to the executors, so it only needs to be installed on the driver."""
    if spark.sparkContext in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    path = f"{get_shared_dir(spark)}/zonecast-{uuid.uuid4().hex}.zip"
    folders.create_file(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(folders.qualify_path(spark, path))
    _contexts_with_package.add(spark.sparkContext)


def build_output_schema(
    df: DataFrame, passthrough_cols: Sequence[str], added_ddl: str
) -> StructType:
    """Build a schema from the passthrough columns of ``df``, followed by the fields in ``added_ddl``."""
    return StructType(
        [
            *(df.schema[name] for name in passthrough_cols),
            *StructType.fromDDL(added_ddl),
        ]
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches."""
    _ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def split_batch_by_cost(
    batch: pa.RecordBatch, costs: np.ndarray, target_cost: int
) -> Batches:
    """Yield contiguous slices costing about ``target_cost`` each. A row is never split, even if it exceeds that."""
    split_indices = (
        np.flatnonzero(np.diff(np.cumsum(costs, dtype=np.int64) // target_cost)) + 1
    )
    for start, end in pairwise([0, *split_indices, len(batch)]):
        if end > start:
            yield batch.slice(start, end - start)


def chunk_by_text_size(batches: Batches) -> Batches:
    """Split batches into chunks with about ``CHUNK_BYTES`` in their ``text`` column."""
    for batch in batches:
        yield from split_batch_by_cost(
            batch, pc.binary_length(batch["text"]).to_numpy(), CHUNK_BYTES
        )


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], Sequence], added_ddl: str
) -> DataFrame:
    """Replace ``text``, which must be non-null, with the ``added_ddl`` columns that ``func`` computes from it."""
    passthrough_cols = [name for name in df.columns if name != "text"]
    schema = build_output_schema(df, passthrough_cols, added_ddl)

    def transform_batches(batches: Batches) -> Batches:
        for chunk in chunk_by_text_size(batches):
            yield pa.record_batch(
                [*chunk.select(passthrough_cols).columns, *func(chunk["text"])],
                schema.names,
            )

    return map_batches(df, transform_batches, schema)


def drop_texts(
    df: DataFrame, text: Column, find_rejected: Callable[[pa.Array], Sequence[int]]
) -> DataFrame:
    """Drop the rows at the indices that ``find_rejected`` returns for each chunk of ``text``.

    The text must be non-null. Only that column is sent to Python, and no shuffle is needed.
    """
    _ship_package(df.sparkSession)

    @arrow_udf("boolean")
    def should_keep(texts: pa.Array) -> pa.Array:
        keep_mask, offset = np.ones(len(texts), bool), 0
        for chunk in chunk_by_text_size(pa.table({"text": texts}).to_batches()):
            keep_mask[offset + np.array(find_rejected(chunk["text"]), np.int64)] = False
            offset += len(chunk)
        return pa.array(keep_mask)

    return df.where(should_keep(text))


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def list_array_to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
