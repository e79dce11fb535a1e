"""Approximate nearest neighbour search by cosine similarity, using a k-means tree with calibrated recall.

The tree is fitted on a bounded sample, and every vector is then assigned to a leaf. One brute-force pass
computes the exact neighbours of a second sample. The number of leaves to probe is increased until that
sample reaches the target recall.

For the search, leaves are packed into *cells* of bounded size. An oversized leaf is split into blocks, and
a pack with too many queries is replicated into lanes, which limits the vectors and queries per cell.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from zonecast.llm.frames import (
    bounded_sample,
    deduplicate_by_key,
    get_shuffle_partitions,
)
from zonecast.llm.kmeans_tree import KMeansTree
from zonecast.llm.workers import (
    Batches,
    list_array_to_matrix,
    map_batches,
    split_batch_by_cost,
)
from zonecast.session import checkpointed

# Matrix products do not round consistently, so all scores within this margin of the k-th best are recomputed.
ROUNDING_MARGIN = 1e-12
MIN_SAMPLES_PER_LEAF = 8
_MAX_SCORES_PER_BATCH = 2**21
_MATCH_SCHEMA = "query_id bigint, id bigint, leaf int, score double"
_EMPTY_MATCHES = pa.schema(
    {"query_id": "int64", "id": "int64", "leaf": "int32", "score": "float64"}
).empty_table()


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Select ``id`` and ``vector`` for rows with an id and a finite, non-zero vector, deduplicated by id."""
    vectors = df.select(
        col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    valid_df = vectors.where(
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )
    return deduplicate_by_key(valid_df, col("id"), vectors.select("id"))


def _scale_vectors(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors and their norms, scaled by powers of two to avoid overflow without losing precision."""
    vectors = list_array_to_matrix(rows["vector"]).astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.sqrt((vectors * vectors).sum(axis=1))


def _unit_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    vectors, norms = _scale_vectors(rows)
    return vectors / norms[:, None]


def _limit_duplicate_vectors(rows: pa.Table, max_copies: int) -> pa.Table:
    """Keep the ``max_copies`` rows with the smallest ids per distinct vector; the rest can never win a tie-break."""
    rows = rows.sort_by("id")
    vectors = np.ascontiguousarray(list_array_to_matrix(rows["vector"]))
    vector_bytes = vectors.view(f"V{vectors[0].nbytes}").ravel()
    order = np.argsort(vector_bytes, kind="stable")
    is_excess = vector_bytes[order[max_copies:]] == vector_bytes[order[:-max_copies]]
    return rows.take(np.delete(order, max_copies + np.flatnonzero(is_excess)))


def _find_nearest(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Find the ``k`` nearest rows for each query, restricted to its ``leaves`` if that column is present."""
    if not len(queries) or not len(rows):
        return _EMPTY_MATCHES
    rows = _limit_duplicate_vectors(rows, k + 1)
    (vectors, norms), ids, leaves = (
        _scale_vectors(rows),
        rows["id"].to_numpy(),
        rows["leaf"].to_numpy(),
    )
    matches = []
    for batch in queries.combine_chunks().to_batches(
        max(_MAX_SCORES_PER_BATCH // len(rows), 1)
    ):
        (query_vectors, query_norms), query_ids = (
            _scale_vectors(batch),
            batch["id"].to_numpy(),
        )
        is_candidate = query_ids[:, None] != ids
        if "leaves" in batch.schema.names:
            probes = batch["leaves"].flatten().to_numpy()
            min_leaf = min(probes.min(), leaves.min())
            visited = np.zeros(
                (len(batch), max(probes.max(), leaves.max()) - min_leaf + 1), bool
            )
            visited[
                np.repeat(np.arange(len(batch)), pc.list_value_length(batch["leaves"])),
                probes - min_leaf,
            ] = True
            is_candidate &= visited[:, leaves - min_leaf]
        approx_scores = np.where(
            is_candidate,
            query_vectors @ vectors.T / norms / query_norms[:, None],
            -np.inf,
        )
        kth_score = np.partition(approx_scores, -min(k, len(rows)), axis=1)[
            :, [-min(k, len(rows))]
        ]
        query, row = np.nonzero(
            is_candidate & (approx_scores >= kth_score - ROUNDING_MARGIN)
        )

        dot_products = np.zeros(len(query))
        for dim in range(vectors.shape[1]):
            dot_products += query_vectors[query, dim] * vectors[row, dim]
        scores = dot_products / (query_norms[query] * norms[row])
        matches.append(
            _take_top_k(
                pa.table(
                    [query_ids[query], ids[row], leaves[row], scores],
                    schema=_EMPTY_MATCHES.schema,
                ),
                k,
            )
        )
    return pa.concat_tables(matches)


def _take_top_k(matches: pa.Table, k: int) -> pa.Table:
    matches = matches.sort_by(
        [("query_id", "ascending"), ("score", "descending"), ("id", "ascending")]
    )
    query_ids = matches["query_id"].to_numpy()
    return matches.filter(
        np.arange(len(query_ids)) - np.searchsorted(query_ids, query_ids) < k
    )


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return matches.withColumn("rank", rank).where(col("rank") <= k)


@dataclass(frozen=True)
class TreeSettings:
    """Index build settings. Only the fit and calibration samples are ever collected to the driver."""

    target_recall: float = 0.97
    branching: int = 16
    leaf_size: int = 64
    fit_sample: int = 50_000
    calibration_sample: int = 400
    cell_vectors: int = 16_384
    cell_queries: int = 16_384

    def __post_init__(self) -> None:
        sizes = (
            self.leaf_size,
            self.fit_sample,
            self.calibration_sample,
            self.cell_vectors,
            self.cell_queries,
        )
        if not 0 < self.target_recall <= 1 or self.branching < 2 or min(sizes) < 1:
            raise ValueError(
                "the recall must be a share above 0, the branching at least 2, and all sizes positive"
            )


class NeighbourIndex:
    """A k-means tree index over ``vectors``, calibrated for ``k``-nearest-neighbour search.

    A row is excluded, both as a candidate and as a query, if its id is null, or if its vector is null, zero,
    contains a null or non-finite value, or does not have the most common length. Ids are integers, and rows
    are deduplicated by id deterministically. Other columns are ignored, and an empty index returns no matches.
    ``visits`` is the calibrated number of leaves probed per query, and ``recall`` the resulting sample recall.
    """

    def __init__(
        self,
        vectors: DataFrame,
        k: int,
        settings: TreeSettings = TreeSettings(),
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> None:
        if k < 1:
            raise ValueError("a search needs at least one neighbour")
        self.k = k
        self.settings = settings
        self._columns = (id_column, vector_column)
        self._spark = vectors.sparkSession
        valid_df = _select_valid_vectors(vectors, *self._columns)
        length_counts = valid_df.groupBy(size("vector").alias("length")).count()
        self.dimensions, self.size = length_counts.orderBy(
            desc("count"), "length"
        ).first() or (0, 0)
        self.visits, self.recall = 0, 1.0
        if self.size:
            valid_df = valid_df.where(size("vector") == self.dimensions)
            self.tree = self._fit(valid_df)
            self._shared_tree = self._spark.sparkContext.broadcast(self.tree)
            self._rows = self._filed(valid_df)
            self._sample_visits = self._calibrate()

    def search(self, queries: DataFrame) -> DataFrame:
        """Return each query's top ``k`` matches: ``query_id``, 1-based ``rank``, the neighbour's id and ``score``.

        The score is the double-precision cosine similarity of the original vectors; ties go to the smaller id.
        A query never matches the row with its own id, and matches all other rows if there are at most ``k``.
        """
        matches = self._spark.createDataFrame(_EMPTY_MATCHES)
        if self.size:
            valid_queries = _select_valid_vectors(queries, *self._columns).where(
                size("vector") == self.dimensions
            )
            matches = self._search_cells(
                checkpointed(valid_queries.hint("rebalance", "id"))
            )
        return _rank_top_k(matches, self.k).select(
            "query_id", "rank", col("id").alias(self._columns[0]), "score"
        )

    def _fit(self, vectors: DataFrame) -> KMeansTree:
        sample = bounded_sample(vectors, "id", self.settings.fit_sample).toArrow()
        scaled_leaf_size = math.ceil(self.settings.leaf_size * len(sample) / self.size)
        samples_per_leaf = max(
            scaled_leaf_size, min(MIN_SAMPLES_PER_LEAF, self.settings.leaf_size)
        )
        return KMeansTree.fit(
            np.unique(_unit_vectors(sample), axis=0),
            self.settings.branching,
            samples_per_leaf,
        )

    def _filed(self, vectors: DataFrame) -> DataFrame:
        tree = self._shared_tree

        def assign_leaves(batches: Batches) -> Batches:
            for batch in batches:
                yield batch.append_column(
                    "leaf", tree.value.assign(_unit_vectors(batch))
                )

        return checkpointed(
            map_batches(
                vectors, assign_leaves, vectors.withColumn("leaf", lit(0)).schema
            )
        )

    def _true_neighbours(self, sample: pa.Table) -> pa.Table:
        """Compute the sample's exact neighbours with a batched brute-force scan of all rows."""
        broadcast_sample = self._spark.sparkContext.broadcast(sample)
        k = self.k

        def scan(batches: Batches) -> Batches:
            matches = _EMPTY_MATCHES
            for batch in batches:
                matches = _take_top_k(
                    pa.concat_tables(
                        [
                            matches,
                            _find_nearest(broadcast_sample.value, pa.table(batch), k),
                        ]
                    ),
                    k,
                )
            yield from matches.to_batches()

        return _rank_top_k(map_batches(self._rows, scan, _MATCH_SCHEMA), k).toArrow()

    def _calibrate(self) -> np.ndarray:
        """Set ``visits`` and ``recall``, and return the leaves probed for each sampled vector."""
        sample = (
            bounded_sample(self._rows, "id", self.settings.calibration_sample)
            .toArrow()
            .sort_by("id")
        )
        ground_truth = self._true_neighbours(sample)
        probe_orders = np.array(
            [list(self.tree.best_bins(query)) for query in _unit_vectors(sample)],
            np.int32,
        )
        query_indices = np.searchsorted(
            sample["id"].to_numpy(), ground_truth["query_id"].to_numpy()
        )
        probe_ranks = np.argsort(probe_orders, axis=1)[
            query_indices, ground_truth["leaf"].to_numpy()
        ]

        self._leaf_sizes = np.zeros(len(self.tree.leaves), np.int64)
        leaf_counts = self._rows.groupBy("leaf").count().toArrow()
        self._leaf_sizes[leaf_counts["leaf"].to_numpy()] = leaf_counts[
            "count"
        ].to_numpy()
        # Probe enough leaves that even the smallest ones together hold k rows besides the query itself.
        min_visits = (
            int(np.searchsorted(np.cumsum(np.sort(self._leaf_sizes)), self.k + 1)) + 1
        )
        for self.visits in range(
            min(min_visits, probe_orders.shape[1]), probe_orders.shape[1] + 1
        ):
            self.recall = (
                float(np.mean(probe_ranks < self.visits)) if len(probe_ranks) else 1.0
            )
            sampling_error = math.sqrt(self.recall * (1 - self.recall) / len(sample))
            if self.recall - sampling_error >= self.settings.target_recall:
                break
        return probe_orders[:, : self.visits]

    def _layout(self, num_queries: int) -> tuple[np.ndarray, DataFrame]:
        """Return the leaf-to-pack mapping and each pack's ``blocks`` and ``lanes``. Packs never outnumber leaves."""
        rows_per_partition = math.ceil(self.size / get_shuffle_partitions(self._rows))
        capacity = min(
            max(rows_per_partition, self.settings.leaf_size), self.settings.cell_vectors
        )
        packs = np.empty(len(self._leaf_sizes), np.int32)
        pack_sizes = [0]
        for leaf, leaf_size in enumerate(self._leaf_sizes.tolist()):
            if pack_sizes[-1] and pack_sizes[-1] + leaf_size > capacity:
                pack_sizes.append(0)
            packs[leaf] = len(pack_sizes) - 1
            pack_sizes[-1] += leaf_size

        visited = np.zeros((len(self._sample_visits), len(pack_sizes)), bool)
        np.put_along_axis(visited, packs[self._sample_visits], True, axis=1)
        lanes = visited.mean(axis=0) * num_queries // self.settings.cell_queries + 1
        blocks = np.maximum(-(-np.array(pack_sizes) // capacity), 1)
        layout = {
            "pack": np.arange(len(pack_sizes), dtype=np.int32),
            "blocks": blocks,
            "lanes": lanes.astype(np.int64),
        }
        return packs, broadcast(self._spark.createDataFrame(pa.table(layout)))

    def _search_cells(self, queries: DataFrame) -> DataFrame:
        (packs, layout), tree, visits, k = (
            self._layout(queries.count()),
            self._shared_tree,
            self.visits,
            self.k,
        )
        cost_per_query = self.dimensions * min(visits, int(packs[-1]) + 1) + visits

        def route_queries(batches: Batches) -> Batches:
            """Emit one row per query and probed pack, with the ``leaves`` to probe in that pack."""
            for batch in batches:
                for chunk in split_batch_by_cost(
                    batch, np.full(len(batch), cost_per_query), _MAX_SCORES_PER_BATCH
                ):
                    probes = [
                        sorted(islice(tree.value.best_bins(query), visits))
                        for query in _unit_vectors(chunk)
                    ]
                    leaves = np.array(probes, np.int32)
                    offsets = np.flatnonzero(
                        np.diff(packs[leaves], axis=1, prepend=-1)
                    ).astype(np.int32)
                    leaf_lists = pa.ListArray.from_arrays(
                        np.append(offsets, np.int32(leaves.size)), leaves.ravel()
                    )
                    routed_batch = chunk.take(offsets // visits).append_column(
                        "pack", packs[leaves.ravel()[offsets]]
                    )
                    yield routed_batch.append_column("leaves", leaf_lists)

        def assign_salt(count_column: str) -> Column:
            return pmod(xxhash64("id"), col(count_column))

        def explode_salts(count_column: str) -> Column:
            return explode(sequence(lit(0), col(count_column) - 1))

        def search_cell(cell_queries: pa.Table, cell_rows: pa.Table) -> pa.Table:
            return _find_nearest(cell_queries, cell_rows, k)

        schema = queries.withColumns(
            {"pack": lit(0), "leaves": lit(None).cast("array<int>")}
        ).schema
        routed_df = map_batches(queries, route_queries, schema).join(layout, "pack")
        query_side = routed_df.withColumn("lane", assign_salt("lanes")).withColumn(
            "block", explode_salts("blocks")
        )
        leaf_packs = pa.table(
            {"leaf": np.arange(len(packs), dtype=np.int32), "pack": packs}
        )
        packed_df = self._rows.join(
            broadcast(self._spark.createDataFrame(leaf_packs)), "leaf"
        ).join(layout, "pack")
        index_side = packed_df.withColumn("block", assign_salt("blocks")).withColumn(
            "lane", explode_salts("lanes")
        )
        query_side, index_side = (
            df.drop("blocks", "lanes").groupBy("pack", "block", "lane")
            for df in (query_side, index_side)
        )
        return query_side.cogroup(index_side).applyInArrow(search_cell, _MATCH_SCHEMA)
