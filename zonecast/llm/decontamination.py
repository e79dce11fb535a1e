"""Detect benchmark contamination in documents using size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is tiny for a short item in a long document even if the item is
fully contained. Following Zhu et al., "LSH Ensemble" (2016), the containment threshold is therefore converted
to a Jaccard bound per size partition. Items are partitioned by shingle count, and for each partition a
document is split into windows of about that size. The bound determines how many min-hashes are needed for an
item to collide with at least one window, wherever its shingles occur in the document. Every candidate is then
verified by computing exact containment on the words.

The index is broadcast, so the search does not shuffle documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from zonecast.llm.frames import LookupTable, or_empty, row_key
from zonecast.llm.words import TokenizedTexts
from zonecast.llm.workers import (
    Batches,
    matrix_to_list_array,
    list_array_to_matrix,
    drop_texts,
    map_batches,
    map_texts,
    concat_ranges,
    build_output_schema,
    mix64,
    chunk_by_text_size,
)
from zonecast.session import checkpointed

# Maximum window size, in shingles. Larger items also use this size, which only raises their Jaccard bound.
MAX_WINDOW = 64
# Index memory per min-hash per item: the hash value, the item index and its share of the bitmap.
_BYTES_PER_HASH = 24


def shingles(words: list[str], shingle_size: int) -> set[tuple[str, ...]]:
    """Return the distinct n-grams of ``shingle_size`` words. A shorter input forms a single shingle."""
    return set(
        zip(
            *(words[start:] for start in range(min(shingle_size, len(words)))),
            strict=False,
        )
    )


def _shingle_hash_matrix(
    words: TokenizedTexts, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 32-bit shingle hashes in columns of length ``MAX_WINDOW``, and each column's text index.

    Each text's last column is padded with its last shingle, which does not affect the min-hashes.
    """
    num_texts = len(words.counts)
    padding = shingle_size - 1
    padded_hashes = np.zeros(len(words.ids) + padding * (num_texts + 1), np.uint64)
    padded_hashes[np.arange(len(words.ids)) + padding * words.owners] = words.hashes[
        words.ids
    ]
    rolling_hashes = np.zeros(len(padded_hashes) - padding, np.uint64)
    for start in range(shingle_size):
        rolling_hashes = (
            rolling_hashes * 0x100000001B3
            + padded_hashes[start : start + len(rolling_hashes)]
        )

    shingle_counts = np.maximum(words.counts - padding, words.counts > 0)
    text_starts = words.offsets[:-1] + padding * np.arange(num_texts)
    column_counts = -(-shingle_counts // MAX_WINDOW)
    text_indices = np.repeat(np.arange(num_texts), column_counts)
    column_starts = text_starts[text_indices] + MAX_WINDOW * concat_ranges(
        np.zeros_like(column_counts), column_counts
    )
    indices = np.minimum(
        column_starts + np.arange(MAX_WINDOW)[:, None],
        (text_starts + shingle_counts - 1)[text_indices],
    )
    return mix64(rolling_hashes).astype(np.uint32)[indices], text_indices


def _permutations(count: int) -> np.ndarray:
    """Return ``count`` odd multipliers, each defining a permutation of the 32-bit hash space."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64)).astype(np.uint32) | 1


class _MinHashTable:
    """Lookup table for one min-hash of one size partition, with a bitmap prefilter that rejects most probes cheaply."""

    def __init__(self, values: np.ndarray, items: np.ndarray) -> None:
        order = np.argsort(values)
        self.values = values[order]
        self.items = items[order].astype(np.int32)
        self.occupied = np.zeros(1 << max(15, (8 * len(values)).bit_length()), bool)
        self.occupied[values & (len(self.occupied) - 1)] = True

    def probe(self, min_hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
        """Return ``text_idx << 32 | item_idx`` for each min-hash collision between a window and an item."""
        hit_indices = np.flatnonzero(
            self.occupied.take(min_hashes & (len(self.occupied) - 1))
        )
        probe_keys = np.unique(
            text_indices[hit_indices % len(text_indices)] << 32
            | min_hashes.ravel()[hit_indices]
        )
        start, end = (
            np.searchsorted(self.values, probe_keys.astype(np.uint32), side)
            for side in ("left", "right")
        )
        return (
            np.repeat(probe_keys >> 32, end - start) << 32
            | self.items[concat_ranges(start, end - start)]
        )


class _MinHashIndex:
    """Index of item sketches. ``tables[window][k]`` holds the k-th min-hash of the partition with that window size."""

    def __init__(self, items: pa.Table, search: ContainmentSearch) -> None:
        self.search = search
        self.keys = items["item"].to_numpy()
        self.texts = items["words"].combine_chunks()
        sizes = items["size"].to_numpy()
        signatures = list_array_to_matrix(items["signature"]).view(np.uint32)
        window_sizes = np.minimum(1 << np.ceil(np.log2(sizes)).astype(int), MAX_WINDOW)
        self.tables = {}
        for window_size in np.unique(window_sizes).tolist():
            item_indices = np.flatnonzero(window_sizes == window_size)
            num_hashes = search.hashes_needed(
                int(sizes[item_indices].min()), window_size
            )
            self.tables[window_size] = [
                _MinHashTable(values, item_indices)
                for values in signatures[item_indices, :num_hashes].T
            ]

    def candidates(self, words: TokenizedTexts) -> np.ndarray:
        """Return ``text_idx << 32 | item_idx`` for each pair that shares a min-hash, in ascending order."""
        hash_matrix, text_indices = _shingle_hash_matrix(
            words, self.search.shingle_words
        )
        pairs = np.empty(0, np.int64)
        if not len(text_indices):
            return pairs
        for hash_idx, multiplier in enumerate(
            _permutations(max(map(len, self.tables.values())))
        ):
            min_hashes = hash_matrix * multiplier
            for window_size, tables in self.tables.items():
                min_hashes = min_hashes.reshape(
                    MAX_WINDOW // window_size, -1, len(text_indices)
                ).min(axis=1)
                if hash_idx < len(tables):
                    pairs = np.union1d(
                        pairs, tables[hash_idx].probe(min_hashes, text_indices)
                    )
        return pairs

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, int, float]]:
        """Yield the text index, item key and exact containment of each candidate that meets the threshold."""
        words = TokenizedTexts.of(texts).normalised()
        shingle_size = self.search.shingle_words
        for text_idx, pairs in groupby(
            self.candidates(words).tolist(), lambda pair: pair >> 32
        ):
            text_shingles = shingles(words.of_text(text_idx), shingle_size)
            for item_idx in (pair & 0xFFFFFFFF for pair in pairs):
                item_shingles = shingles(
                    self.texts[item_idx].as_py().split(" "), shingle_size
                )
                containment = len(item_shingles & text_shingles) / len(item_shingles)
                if containment >= self.search.threshold:
                    yield text_idx, self.keys[item_idx], containment


@dataclass(frozen=True)
class ContainmentSearch:
    """Finds documents that contain at least a ``threshold`` fraction of any item's distinct word shingles.

    Words are runs of letters and digits; matching ignores case, punctuation and whitespace. The false negative
    probability is at most ``miss_rate``, and there are no false positives. Items are indexed in shards of
    about ``index_bytes``, with one pass over the documents per shard.

    A text with fewer than ``shingle_words`` words forms a single shingle, so such an item matches only documents
    with no other words. Null texts and texts without words never match. Texts are not truncated. Items are
    deduplicated. Duplicate documents and those with a null or duplicate id are each evaluated on their own text.
    Other columns are ignored.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-9
    index_bytes: int = 128 * 2**20
    id_column: str = "doc_id"
    text_column: str = "text"
    item_id_column: str = "item_id"
    item_text_column: str = "text"

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "a shingle needs a word, and threshold and miss rate must be shares above 0"
            )

    def hashes_needed(self, item_size: int, window_size: int) -> int:
        """Return the number of min-hashes needed to meet ``miss_rate`` for items of at least ``item_size`` shingles.

        Each shared shingle has the minimum hash of both the item and its window with probability at least
        ``1 / (item_size + window_size - 1)``.
        """
        collision_prob = self.threshold * item_size / (item_size + window_size - 1)
        return (
            1
            if collision_prob >= 1
            else math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))
        )

    def report(self, documents: DataFrame, items: DataFrame) -> DataFrame:
        """Return one row per document with its id, ``contaminated``, the maximum ``containment`` and all ``matches``.

        Each match holds an item id and its containment. Clean documents have no matches and a containment of 0.
        """
        item_ids = items.select(
            xxhash64(or_empty(self.item_text_column)).alias("item"), self.item_id_column
        )
        matches = self._matches(documents, self._parts(items)).join(
            item_ids.toDF("item", "id").distinct(), "item"
        )
        match = struct(col("id").alias(self.item_id_column), "containment")
        matches_by_row = LookupTable(
            matches.groupBy("row").agg(sort_array(collect_list(match)).alias("matches"))
        )
        row_keys = documents.select(
            row_key(self.id_column, self.text_column).alias("row")
        )
        return matches_by_row.onto(row_keys, ["row"], spread_by="row").select(
            col("row.id").alias(self.id_column),
            col("matches").isNotNull().alias("contaminated"),
            coalesce(array_max("matches.containment"), lit(0.0)).alias("containment"),
            coalesce("matches", array()).alias("matches"),
        )

    def decontaminate(self, documents: DataFrame, items: DataFrame) -> DataFrame:
        """Filter out documents that match any item, preserving all columns.

        If the items fit in one shard, filtering is map-side, however many documents are contaminated. The
        search then reruns on every action, so persist the result if it is used more than once.
        """
        shards = self._parts(items)
        if len(shards) > 1:
            contaminated_keys = LookupTable(
                self._matches(documents, shards).select("row").distinct()
            )
            return contaminated_keys.remove_from(
                documents, row_key(self.id_column, self.text_column)
            )
        if (index := self._shared_index(shards[0])) is None:
            return documents

        def find_contaminated_indices(texts: pa.Array) -> list[int]:
            return [text_idx for text_idx, _, _ in index.value.matches(texts)]

        return drop_texts(
            documents, or_empty(self.text_column), find_contaminated_indices
        )

    def _sketch(self, texts: pa.Array) -> list[pa.Array | np.ndarray]:
        """Compute each item's normalised text, distinct shingle count and MinHash signature."""
        words = TokenizedTexts.of(texts).normalised()
        hash_matrix, text_indices = _shingle_hash_matrix(words, self.shingle_words)
        multipliers = _permutations(self.hashes_needed(MAX_WINDOW // 2, MAX_WINDOW))
        signatures = np.full((len(multipliers), len(texts)), 2**32 - 1, np.uint32)
        for min_hashes, multiplier in zip(signatures, multipliers, strict=True):
            np.minimum.at(
                min_hashes, text_indices, (hash_matrix * multiplier).min(axis=0)
            )
        word_lists = [words.of_text(text_idx) for text_idx in range(len(texts))]
        sizes = np.array(
            [
                len(shingles(item_words, self.shingle_words))
                for item_words in word_lists
            ],
            np.int64,
        )
        return [
            pa.array(map(" ".join, word_lists), pa.string()),
            sizes,
            matrix_to_list_array(signatures.T.astype(np.int32)),
        ]

    def _parts(self, items: DataFrame) -> list[DataFrame]:
        """Deduplicate and sketch the items, then split them into shards with an index of up to about ``index_bytes``."""
        distinct_df = items.select(
            or_empty(self.item_text_column).alias("text")
        ).distinct()
        keyed_df = distinct_df.withColumn("item", xxhash64("text"))
        sketches = map_texts(
            keyed_df, self._sketch, "words string, size bigint, signature array<int>"
        )
        sketches = checkpointed(sketches.where(col("size") > 0))
        total_bytes = sketches.agg(
            F.sum(octet_length("words") + _BYTES_PER_HASH * size("signature"))
        ).first()[0]
        num_shards = math.ceil((total_bytes or 1) / self.index_bytes)
        return [
            sketches.where(pmod("item", lit(num_shards)) == shard_id)
            for shard_id in range(num_shards)
        ]

    def _shared_index(self, shard: DataFrame) -> Broadcast[_MinHashIndex] | None:
        """Build and broadcast the index for one shard. Return None if the shard is empty."""
        items = shard.toArrow()
        return (
            shard.sparkSession.sparkContext.broadcast(_MinHashIndex(items, self))
            if len(items)
            else None
        )

    def _matches(self, documents: DataFrame, shards: list[DataFrame]) -> DataFrame:
        """Return the distinct ``(row, item, containment)`` matches across all shards."""
        key = row_key(self.id_column, self.text_column)
        texts = documents.select(
            key.alias("row"), or_empty(self.text_column).alias("text")
        )
        return reduce(
            DataFrame.unionByName, [self._scan(texts, shard) for shard in shards]
        ).distinct()

    def _scan(self, texts: DataFrame, shard: DataFrame) -> DataFrame:
        """Match the texts against one shard in a single pass, then unpersist its broadcast index."""
        schema = build_output_schema(texts, ["row"], "item bigint, containment double")
        if (index := self._shared_index(shard)) is None:
            return texts.limit(0).to(schema)

        def search_batches(batches: Batches) -> Batches:
            for chunk in chunk_by_text_size(batches):
                if chunk_matches := list(index.value.matches(chunk["text"])):
                    text_indices, item_keys, containments = map(
                        np.array, zip(*chunk_matches, strict=True)
                    )
                    yield pa.record_batch(
                        [chunk["row"].take(text_indices), item_keys, containments],
                        schema.names,
                    )

        matches = checkpointed(map_batches(texts, search_batches, schema))
        index.unpersist()
        return matches
