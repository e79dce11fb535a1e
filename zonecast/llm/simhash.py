"""Near-duplicate detection using 64-bit SimHash fingerprints (Charikar, 2002).

Two fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. An
inverted index from (position, byte) to fingerprints counts the matching bytes for each pair. The exact
distance is computed only for candidate pairs that reach this threshold.

A single corpus-wide index would have only 2,048 posting lists, each growing with the corpus. Distinct
fingerprints are therefore bucketed into *cells* of bounded size, each with its own index. The bits that vary
within a set are divided into ``d + 1`` bands, and the set is bucketed once per band. A near-duplicate pair
matches on at least one band, so it shares at least one cell. Oversized cells are split recursively in the
same way, without losing any pairs.
"""

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    isnull,
    lit,
    lower,
    lpad,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from zonecast.llm.components import connected_components
from zonecast.llm.frames import LookupTable, deduplicate_by_key, or_empty, row_key
from zonecast.llm.workers import (
    Batches,
    map_batches,
    map_texts,
    concat_ranges,
    split_batch_by_cost,
)
from zonecast.session import checkpointed

BYTES, BITS = 8, 64
HASH_SEED = 42
_MAX_SHINGLES_PER_BATCH = 2**16
_MAX_PAIRS_PER_BATCH = 2**19


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash, setting each bit that is set in more than half of its shingle hashes.

    On bytes, ``lower`` and ``split`` only handle ASCII letters and whitespace.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[start:] for start in range(min(shingle_words, len(words)))),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _MAX_SHINGLES_PER_BATCH):
        bits = np.unpackbits(
            hashes[start : start + _MAX_SHINGLES_PER_BATCH].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def _find_pairs_within_distance(
    fingerprints: np.ndarray, cell_sizes: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of same-cell pairs within Hamming distance ``max_distance``.

    ``fingerprints`` holds the concatenated cells, whose lengths are given by ``cell_sizes``.
    """
    min_matches = BYTES - max_distance
    cell_ids = np.repeat(np.arange(len(cell_sizes)), cell_sizes)
    cell_starts = np.cumsum(cell_sizes) - cell_sizes

    # Bytes that are constant within a cell count as matches for all its pairs without being indexed. Skip at
    # most min_matches - 1 of them, because a pair must share a posting list to become a candidate.
    varying_bits = np.bitwise_or.reduceat(
        fingerprints ^ fingerprints[cell_starts][cell_ids], cell_starts
    )
    constant_bytes = varying_bits.view(np.uint8).reshape(-1, BYTES) == 0
    constant_bytes &= constant_bytes.cumsum(axis=1) < min_matches

    postings, byte_positions = np.nonzero(~constant_bytes[cell_ids])
    terms = (cell_ids[postings] * BYTES + byte_positions) * 256 + fingerprints.view(
        np.uint8
    ).reshape(-1, BYTES)[postings, byte_positions]
    order = np.argsort(terms, kind="stable")
    terms, postings = terms[order], postings[order]

    next_indices = np.arange(1, len(terms) + 1)
    remaining_counts = np.searchsorted(terms, terms, side="right") - next_indices
    pair_keys = (
        np.repeat(postings, remaining_counts) * len(fingerprints)
        + postings[concat_ranges(next_indices, remaining_counts)]
    )
    pairs, match_counts = np.unique(pair_keys, return_counts=True)
    left, right = np.divmod(pairs, len(fingerprints))

    is_candidate = (
        match_counts + constant_bytes.sum(axis=1)[cell_ids[left]] >= min_matches
    )
    left = left[is_candidate]
    right = right[is_candidate]
    within_distance = (
        np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
    )
    return left[within_distance], right[within_distance]


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def _band_masks(varying_bits: Column, num_bands: int) -> Column:
    """Build masks that divide the set bits of ``varying_bits`` into bands of roughly equal size."""

    def build_mask(band: Column) -> Column:
        def add_bit(acc: Column, position: Column) -> Column:
            rank = (
                bit_count(
                    varying_bits.bitwiseAND(
                        call_function("shiftleft", lit(-1).cast("long"), position)
                    )
                )
                - 1
            )
            bit = varying_bits.bitwiseAND(
                call_function("shiftleft", lit(1).cast("long"), position)
            )
            in_band = floor(rank * num_bands / bit_count(varying_bits)) == band
            return when(in_band, acc.bitwiseOR(bit)).otherwise(acc)

        return aggregate(sequence(lit(0), lit(BITS - 1)), lit(0).cast("long"), add_bit)

    return transform(sequence(lit(0), lit(num_bands - 1)), build_mask)


def _split(members: DataFrame) -> DataFrame:
    """Assign each fingerprint to one sub-cell per band mask in its cell's ``masks``."""
    exploded = members.select("cell", "print", explode("masks").alias("mask"))
    return exploded.select(
        xxhash64("cell", "mask", col("print").bitwiseAND(col("mask"))).alias("cell"),
        "print",
    )


@dataclass(frozen=True)
class SimHash:
    """Clusters documents transitively, linking fingerprints within Hamming distance ``max_distance``.

    Texts are split on ASCII whitespace and ASCII letters are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null or blank texts have fingerprint 0 and are matched
    normally. Texts are never truncated. Duplicate rows and rows with null or duplicate ids are treated as
    ordinary documents, and other columns are ignored. ``cell_size`` only limits the work per task.
    """

    shingle_words: int = 3
    max_distance: int = 3
    cell_size: int = 512
    id_column: str = "doc_id"
    text_column: str = "text"

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance < BYTES:
            raise ValueError(
                f"a shingle needs a word, and the distance must be from 0 to {BYTES - 1} bits"
            )
        if self.cell_size < 2**self.max_distance:
            raise ValueError(
                f"cells cannot be split below {2**self.max_distance} fingerprints"
            )

    def components(self, documents: DataFrame) -> DataFrame:
        """Return one row per document with its id, hex ``fingerprint`` and the smallest id in its cluster."""
        return self._with_leaders(self._fingerprints(documents)).select(
            col("row.id").alias(self.id_column),
            lower(lpad(F.hex("print"), 2 * BYTES, "0")).alias("fingerprint"),
            col("leader.id").alias("component_id"),
        )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Keep exactly one row per cluster, the one with the smallest id, preserving all columns."""
        fingerprints = self._fingerprints(documents)
        key = row_key(self.id_column, self.text_column)
        duplicates = self._with_leaders(fingerprints).where(col("row") != col("leader"))
        representatives = LookupTable(duplicates.select("row").distinct()).remove_from(
            documents, key
        )
        return deduplicate_by_key(representatives, key, fingerprints.select("row"))

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return edges (``a``, ``b``) between near-duplicate fingerprints, given distinct ``print`` values.

        Each cell emits only a spanning forest, which preserves the connected components and never has more
        edges than the cell has members.
        """
        max_distance = self.max_distance

        def find_edges(batches: Batches) -> Batches:
            for batch in batches:
                for cells in split_batch_by_cost(
                    batch,
                    pc.list_value_length(batch["prints"]).to_numpy() ** 2,
                    _MAX_PAIRS_PER_BATCH,
                ):
                    members = cells["prints"].flatten().to_numpy()
                    cell_sizes = pc.list_value_length(cells["prints"]).to_numpy()
                    roots = members[
                        _find_component_roots(
                            len(members),
                            *_find_pairs_within_distance(
                                members.view(np.uint64), cell_sizes, max_distance
                            ),
                        )
                    ]
                    yield pa.record_batch(
                        {"a": roots[roots != members], "b": members[roots != members]}
                    )

        cells = (
            self._cells(fingerprints)
            .groupBy("cell")
            .agg(sort_array(collect_list("print")).alias("prints"))
        )
        return map_batches(
            cells.where(size("prints") > 1).select("prints"),
            find_edges,
            "a bigint, b bigint",
        )

    def _cells(self, fingerprints: DataFrame) -> DataFrame:
        """Bucket fingerprints into cells of at most ``cell_size`` members, returning (``cell``, ``print``) rows."""
        num_bands = self.max_distance + 1
        bands = np.array_split(1 << np.arange(BITS, dtype=np.int64), num_bands)
        initial_masks = array(
            *(lit(int(np.bitwise_or.reduce(band))).cast("long") for band in bands)
        )
        pending = _split(
            fingerprints.select(
                "print", lit(0).alias("cell"), initial_masks.alias("masks")
            )
        )
        completed = pending.limit(0)
        while True:
            varying_bits = bit_or("print").bitwiseXOR(bit_and("print")).alias("varying")
            cell_stats = pending.groupBy("cell").agg(
                count("*").alias("members"), varying_bits
            )
            masks = _band_masks(col("varying"), num_bands).alias("masks")
            oversized_cells = LookupTable(
                cell_stats.where(col("members") > self.cell_size).select("cell", masks)
            )
            if not oversized_cells.count:
                return completed.unionByName(pending)
            with_masks = checkpointed(
                oversized_cells.onto(pending, ["cell"], spread_by="print")
            )
            completed = completed.unionByName(
                with_masks.where(isnull("masks")).drop("masks")
            )
            pending = _split(with_masks)

    def _fingerprints(self, documents: DataFrame) -> DataFrame:
        shingle_words = self.shingle_words

        def compute_fingerprints(texts: pa.Array) -> list[pa.Array]:
            encoded = texts.cast(pa.large_binary()).to_pylist()
            return [
                pa.array(
                    [fingerprint(text, shingle_words) for text in encoded], pa.int64()
                )
            ]

        key = row_key(self.id_column, self.text_column)
        texts = documents.select(
            key.alias("row"), or_empty(self.text_column).alias("text")
        )
        return checkpointed(map_texts(texts, compute_fingerprints, "print bigint"))

    def _with_leaders(self, fingerprints: DataFrame) -> DataFrame:
        """Add each row's cluster representative as ``leader``. Identical fingerprints collapse into one node first."""
        rank = struct(isnull("row.id").alias("unnamed"), "row")
        nodes = checkpointed(
            fingerprints.groupBy("print").agg(
                F.min(rank).alias("rank"), count("*").alias("rows")
            )
        )
        with_components = nodes.join(
            connected_components(self.links(nodes)).toDF("print", "component"),
            "print",
            "left",
        )
        clustered = with_components.where(
            col("component").isNotNull() | (col("rows") > 1)
        )
        clustered = checkpointed(
            clustered.select(
                "print", "rank", coalesce("component", "print").alias("component")
            )
        )

        representatives = LookupTable(
            clustered.groupBy("component").agg(F.min("rank")["row"].alias("leader"))
        )
        representative_by_fingerprint = LookupTable(
            representatives.onto(clustered, ["component"], spread_by="print").select(
                "print", "leader"
            )
        )
        return representative_by_fingerprint.onto(
            fingerprints, ["print"], spread_by="row"
        ).withColumn("leader", coalesce("leader", "row"))
