"""Token ids stored in raw binary shards, with an index for constant-time document lookup by key.

A key consists of a document id and a ``copy`` number, since a mixed corpus can repeat documents. Each key is
hashed twice. The first hash selects an index partition, whose minimal perfect hash function maps the key to a
slot. The slot holds the second hash as a fingerprint, plus the document's shard, offset and length.

In addition to the files described in :mod:`.token_files`, a store has three Parquet tables: ``keys``,
``shard_starts`` and ``layout``. The ``layout`` table is written last and serves as the completion marker.
"""

from __future__ import annotations

import math
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    lit,
    pmod,
    struct,
    xxhash64,
)

from zonecast.errors import MissingInputError
from zonecast.llm import token_files
from zonecast.llm.encoding import Encoder, worker_encoder
from zonecast.llm.frames import LookupTable, or_empty, get_shuffle_partitions
from zonecast.llm.workers import (
    Batches,
    list_array_to_matrix,
    map_batches,
    build_output_schema,
    split_batch_by_cost,
    chunk_by_text_size,
)
from zonecast.operators.skew import BEFORE_HERE, RunningAggregate, scan
from zonecast.session import checkpointed, create_literal_df
from zonecast.sources import folders
from zonecast.sources.workspace import Workspace

# Matches the seed of Spark's xxhash64, so that a single key can be hashed outside Spark.
_SPARK_HASH_SEED = 42
_HASH_TAGS = ("part", "fingerprint")
_MIN_KEYS_PER_PARTITION = 200
_MAX_TOKENS_PER_BATCH = 2**21


def _key_hashes() -> Column:
    key = col("copy").cast("string"), col("id").cast("string")
    return array(
        *(xxhash64(concat_ws(":", lit(tag), *key)) for tag in _HASH_TAGS)
    ).alias("hashes")


def _write_shards(
    texts: DataFrame, uri: str, tokenizer_json: str, end_id: int, token_dtype: np.dtype
) -> DataFrame:
    """Tokenize and stream each partition to a shard. Return ``shard``, ``offset`` and ``length`` for each ``id``."""
    tokenizer_broadcast = texts.sparkSession.sparkContext.broadcast(tokenizer_json)
    schema = build_output_schema(
        texts, ["id"], "shard int, offset bigint, length bigint"
    )

    def write_partition(batches: Batches) -> Batches:
        chunks = chunk_by_text_size(batches)
        if (first_chunk := next(chunks, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        encoder = worker_encoder(tokenizer_broadcast.value)
        tokens_written = 0
        with token_files.new_file(token_files.shard_path(uri, shard)) as stream:
            for chunk in chain([first_chunk], chunks):
                token_ids, token_counts = encoder.encode(chunk["text"])
                stream.write(
                    np.insert(
                        token_ids.astype(token_dtype), np.cumsum(token_counts), end_id
                    ).tobytes()
                )
                lengths = token_counts.astype(np.int64) + 1
                offsets = tokens_written + np.cumsum(lengths) - lengths
                tokens_written += lengths.sum()
                shard_ids = np.full(len(chunk), shard, np.int32)
                yield pa.record_batch(
                    [chunk["id"], shard_ids, offsets, lengths], schema.names
                )

    return checkpointed(map_batches(texts, write_partition, schema))


def _write_index(locations: DataFrame, uri: str, num_partitions: int) -> int:
    """Write each index partition in a separate task and return the total number of keys."""

    def write_partition(batches: Batches) -> Batches:
        rows = pa.Table.from_batches(list(batches)).drop_null()
        keys = (
            list_array_to_matrix(rows["hashes"]).view(np.uint64)
            if len(rows)
            else np.empty((0, 2), np.uint64)
        )
        token_files.write_index(
            token_files.index_path(uri, TaskContext.get().partitionId()), keys, rows
        )
        yield pa.record_batch({"keys": [len(rows)]})

    hashed = locations.select(_key_hashes(), "shard", "offset", "length")
    with_partition_id = hashed.withColumn(
        "part", pmod(col("hashes")[0], lit(num_partitions))
    )
    # Add a placeholder row per partition so that empty partitions still write an index file.
    placeholders = locations.sparkSession.range(num_partitions).toDF("part")
    rows = with_partition_id.unionByName(
        placeholders, allowMissingColumns=True
    ).repartitionById(num_partitions, col("part").cast("int"))
    return (
        map_batches(rows, write_partition, "keys bigint").agg(F.sum("keys")).first()[0]
    )


class TokenStore:
    """A completed store written to ``root`` by :meth:`write`, on any file system accessible to Spark and PyArrow."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.tables = Workspace(spark, root)
        if not self.tables.is_complete("layout"):
            raise MissingInputError(f"no complete token store at {root}")
        self.layout = self.tables.read("layout").first()
        self._uri = folders.qualify_path(spark, self.tables.root)
        self._id_type = np.dtype(self.layout.id_type)
        self._open_parts: dict[int, token_files.IndexPartition] = {}

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        tokenizer_path: str,
        end_id: int,
        root: str | None = None,
        *,
        shards: int | None = None,
        keys_per_part: int = 2**20,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> TokenStore:
        """Tokenize each text in full, append ``end_id`` and store the token ids in ascending document id order.

        ``root`` must be new or empty, and defaults to a new subdirectory of the session's shared directory.
        Spark chooses the number of ``shards`` unless it is set. Token ids use 2 bytes if the vocabulary fits,
        and 4 otherwise.

        Every row is stored. Null texts are treated as empty and contain only ``end_id``. Null ids sort last.
        Rows with the same id get ``copy`` numbers starting at 0, ordered by text hash. Document ids must be
        integers or strings. Other columns are ignored, and empty input produces an empty store.
        """
        spark = documents.sparkSession
        tables = Workspace(spark, root)
        if folders.list_names(spark, tables.root):
            raise FileExistsError(
                f"{tables.root} is not empty; a token store is never written over"
            )
        if not 0 <= end_id < 2**31:
            raise ValueError("the end id must be from 0 to 2**31 - 1")
        uri = folders.qualify_path(spark, tables.root)
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
        token_dtype = np.dtype(
            "<u2"
            if max(Encoder(tokenizer_json).id_limit, end_id + 1) <= 2**16
            else "<u4"
        )

        texts = documents.select(
            col(id_column).alias("id"), or_empty(text_column).alias("text")
        )
        sort_keys = col("id").asc_nulls_last(), col("digest")
        range_partitioned = texts.withColumn(
            "digest", xxhash64("text")
        ).repartitionByRange(*filter(None, [shards]), *sort_keys)
        locations = _write_shards(
            range_partitioned.sortWithinPartitions(*sort_keys),
            uri,
            tokenizer_json,
            end_id,
            token_dtype,
        )

        keyed = locations.withColumn("key", struct("id"))
        numbered = scan(
            keyed,
            ["key"],
            ["shard", "offset"],
            {"copy": RunningAggregate(F.sum, lit(1), BEFORE_HERE)},
        )
        numbered = numbered.fillna(0, "copy")
        tables.write("keys", numbered.select(col("id").alias(id_column), "copy"))
        shard_sizes = locations.groupBy("shard").agg(
            count("*").alias("documents"), F.sum("length").alias("tokens")
        )
        shard_starts = scan(
            shard_sizes,
            [],
            ["shard"],
            {"start": RunningAggregate(F.sum, col("tokens"), BEFORE_HERE)},
        ).fillna(0)
        num_documents, last_shard = (
            tables.write("shard_starts", shard_starts)
            .agg(F.sum("documents"), F.max("shard"))
            .first()
        )

        num_documents = num_documents or 0
        num_partitions = max(
            math.ceil(num_documents / keys_per_part),
            min(
                get_shuffle_partitions(locations),
                num_documents // _MIN_KEYS_PER_PARTITION,
            ),
            1,
        )
        layout = {
            "id_column": id_column,
            "id_type": token_dtype.str,
            "shards": (last_shard or 0) + 1,
            "parts": num_partitions,
        }
        layout |= {
            "documents": _write_index(numbered, uri, num_partitions),
            "end_id": end_id,
        }
        schema = "id_column string, id_type string, shards int, parts int, documents bigint, end_id bigint"
        tables.write("layout", create_literal_df(spark, [layout], schema))
        return cls(spark, tables.root)

    def keys(self) -> DataFrame:
        """Return the id and ``copy`` number of every stored document."""
        return self.tables.read("keys")

    def get(self, document_id: int | str | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None if it is not stored. Uses two small reads and no Spark job."""
        key = [str(value) for value in (copy, document_id) if value is not None]
        hashes = [
            xxhash.xxh64_intdigest(":".join([tag, *key]).encode(), _SPARK_HASH_SEED)
            for tag in _HASH_TAGS
        ]
        keys = np.array([hashes], np.uint64)
        partition_id = int(keys.view(np.int64)[0, 0]) % self.layout.parts
        if partition_id not in self._open_parts:
            self._open_parts[partition_id] = token_files.IndexPartition(
                token_files.index_path(self._uri, partition_id)
            )
        _, records = self._open_parts[partition_id].find(keys)
        if not len(records):
            return None
        shard_uri = token_files.shard_path(self._uri, records["shard"][0])
        return token_files.read_token_ids(
            shard_uri, self._id_type, records["offset"], records["length"]
        )

    def locate(self, keys: DataFrame) -> DataFrame:
        """Return the ``id``, ``copy``, ``shard``, ``offset`` and ``length`` of each key found in the index."""
        copy = col("copy") if "copy" in keys.columns else lit(0)
        requested_keys = keys.select(
            col(self.layout.id_column).alias("id"), copy.cast("long").alias("copy")
        )
        uri, num_partitions = self._uri, self.layout.parts
        schema = build_output_schema(
            requested_keys, ["id", "copy"], "shard int, offset bigint, length bigint"
        )

        def look_up_keys(batches: Batches) -> Batches:
            index = token_files.IndexPartition(
                token_files.index_path(uri, TaskContext.get().partitionId())
            )
            for batch in batches:
                found_indices, records = index.find(
                    list_array_to_matrix(batch["hashes"]).view(np.uint64)
                )
                location_columns = (
                    records["shard"].copy(),
                    records["offset"].copy(),
                    records["length"].astype(np.int64),
                )
                yield pa.record_batch(
                    [
                        *batch.select(["id", "copy"]).take(found_indices).columns,
                        *location_columns,
                    ],
                    schema.names,
                )

        hashed = requested_keys.dropna(subset="copy").select("*", _key_hashes())
        partition_id = pmod(col("hashes")[0], lit(num_partitions)).cast("int")
        return map_batches(
            hashed.repartitionById(num_partitions, partition_id), look_up_keys, schema
        )

    def read(self, keys: DataFrame, packed: bool = False) -> DataFrame:
        """Read documents by key, returning id, ``copy``, ``shard``, global ``start`` offset, ``n_tokens`` and ``ids``.

        ``copy`` defaults to 0 if the column is absent, and unknown keys are dropped. Token ids are returned as
        an array or, if ``packed`` is set, as the bytes of little-endian unsigned 32-bit integers.
        """
        shard_starts = LookupTable(
            self.tables.read("shard_starts").select("shard", "start")
        )
        locations = shard_starts.onto(self.locate(keys), ["shard"], spread_by="offset")
        locations = locations.withColumn("start", col("start") + col("offset"))
        uri = self._uri
        token_dtype = self._id_type
        passthrough_columns = ["id", "copy", "shard", "start", "length"]
        schema = build_output_schema(
            locations, passthrough_columns, "ids binary" if packed else "ids array<int>"
        )

        def read_partition(batches: Batches) -> Batches:
            shard_uri = token_files.shard_path(uri, TaskContext.get().partitionId())
            for batch in batches:
                for rows in split_batch_by_cost(
                    batch, batch["length"].to_numpy(), _MAX_TOKENS_PER_BATCH
                ):
                    lengths = rows["length"].to_numpy()
                    token_ids = token_files.read_token_ids(
                        shard_uri, token_dtype, rows["offset"].to_numpy(), lengths
                    ).astype("<i4")
                    offsets = np.cumulative_sum(
                        lengths, dtype=np.int32, include_initial=True
                    )
                    if packed:
                        buffers = [
                            None,
                            pa.py_buffer(offsets * token_ids.itemsize),
                            pa.py_buffer(token_ids),
                        ]
                        payload = pa.Array.from_buffers(pa.binary(), len(rows), buffers)
                    else:
                        payload = pa.ListArray.from_arrays(offsets, token_ids)
                    yield pa.record_batch(
                        [*rows.select(passthrough_columns).columns, payload],
                        schema.names,
                    )

        by_shard = locations.repartitionById(
            self.layout.shards, "shard"
        ).sortWithinPartitions("offset")
        column_renames = {"id": self.layout.id_column, "length": "n_tokens"}
        return map_batches(by_shard, read_partition, schema).withColumnsRenamed(
            column_renames
        )
