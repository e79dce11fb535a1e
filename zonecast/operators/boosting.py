"""Histogram-based gradient boosting with absolute error loss, aggregated by Spark over blocks of binned examples.

Each example takes one byte per feature plus a weight, target and prediction. Tasks aggregate their cached blocks
per node, feature and bin, so each tree level is one job whose result size is independent of the number of examples.
Training can be resumed at any point, so early stopping never grows unnecessary trees.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from operator import add
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, pmod

from zonecast.settings import BoostingParams

# Pickle this module by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 100_000
# Indices of the statistics that a histogram stores for each feature and bin.
WEIGHT, TOTAL, SQUARES, ROWS = range(4)
# Tasks reapply recent trees on every pass; cached predictions are refreshed once this many of them have splits.
REFRESH_TREES = 4
# Checkpoint the blocks after this many refreshes, to bound recomputation when an executor is lost.
CHECKPOINT_REFRESHES = 8
# Limits on the examples that an incremental histogram tracks individually, as a count and a fraction of the total.
BORDERLINE_ROWS = 100_000
BORDERLINE_SHARE = 1 / 16
# Every pass reads all cached blocks, so they are stored as received, without compression.
CACHE = StorageLevel.MEMORY_AND_DISK_DESER
# Maximum number of task results merged by a single reducer.
FAN_IN = 128

# Bin indices by feature and example, followed by the examples' weights, targets and current predictions.
Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray | float]


@dataclass
class Node:
    """A tree node with its examples' summed statistics. If split, bins up to ``last_bin`` go to the left child."""

    sums: np.ndarray | None = None
    feature: int = 0
    last_bin: int = 0
    gain: float = 0.0
    children: Sequence[Node] = ()
    # Candidate split features, set only while the node's histogram is pending.
    candidates: Sequence[int] = ()

    @property
    def value(self) -> float:
        return float(self.sums[TOTAL] / self.sums[WEIGHT])

    @property
    def variance(self) -> float:
        return float(_variance(self.sums))


# Trees paired with their weights in the ensemble's prediction.
WeightedTrees = Sequence[tuple[Node, float]]


def build_binned_blocks(
    examples: DataFrame, edges: Sequence[Sequence[float]], num_partitions: int
) -> DataFrame:
    """Build binned blocks from these columns, in order: series, time, holdout flag, weight, target, features.

    Rows are hash-partitioned and sorted by series and time, so the blocks do not depend on the storage layout.
    They are binned map-side and shuffled as packed binary payloads instead of individual rows.
    """
    bin_type = np.min_scalar_type(max(map(len, edges))).name
    fields = {
        "series": "i8",
        "time": "i8",
        "held_out": "?",
        "weights": "f8",
        "targets": "f8",
    }
    row_dtype = np.dtype([*fields.items(), ("bins", bin_type, (len(edges),))])
    schema = {
        "held_out": "boolean",
        "bin_type": "string",
        "bins": "binary",
        "weights": "binary",
        "targets": "binary",
    }

    def bin_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partition_ids, series, time, held_out, values in _coalesce_batches(batches):
            rows, partition_ids = (
                np.empty(len(partition_ids), row_dtype),
                partition_ids.to_numpy(),
            )
            weights, targets, *features = (
                values.combine_chunks()
                .flatten()
                .to_numpy(False)
                .reshape(len(partition_ids), -1)
                .T
            )
            keys = (
                key.cast(pa.int64()).fill_null(np.iinfo(np.int64).min).to_numpy()
                for key in (series, time)
            )
            for name, column in zip(
                fields, (*keys, held_out.to_numpy(), weights, targets), strict=True
            ):
                rows[name] = column
            rows["bins"] = np.array(
                [np.searchsorted(*pair) for pair in zip(edges, features, strict=True)],
                bin_type,
            ).T
            order = np.argsort(
                partition_ids.astype(np.min_scalar_type(num_partitions)), kind="stable"
            )
            target_partitions, starts = np.unique(
                partition_ids[order], return_index=True
            )
            payloads = [
                part.tobytes() for part in np.split(rows.take(order), starts[1:])
            ]
            yield pa.record_batch([target_partitions, payloads], ["task", "examples"])

    def assemble_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = np.frombuffer(
            b"".join(
                part for batch in batches for part in batch["examples"].to_pylist()
            ),
            row_dtype,
        )
        order = np.lexsort((rows["time"], rows["series"]))
        for start in range(0, len(rows), BLOCK_ROWS):
            chunk = rows.take(order[start : start + BLOCK_ROWS])
            for held_out in np.unique(chunk["held_out"]):
                block = chunk.compress(chunk["held_out"] == held_out)
                buffers = (
                    np.ascontiguousarray(block[name].T).tobytes()
                    for name in ("bins", "weights", "targets")
                )
                yield pa.record_batch(
                    [[value] for value in (held_out, bin_type, *buffers)], list(schema)
                )

    # A single array column transfers to Python faster than one column per value.
    series, time, held_out, *value_cols = examples.columns
    keyed = examples.select(
        pmod(F.hash(series, time), lit(num_partitions)),
        series,
        time,
        held_out,
        array(*value_cols),
    )
    shuffled = keyed.mapInArrow(
        bin_and_pack, "task int, examples binary"
    ).repartitionById(num_partitions, col("task"))
    return shuffled.mapInArrow(
        assemble_blocks,
        ", ".join(f"{name} {data_type}" for name, data_type in schema.items()),
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine batches into tables of about ``BLOCK_ROWS`` rows."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= BLOCK_ROWS:
            yield pa.Table.from_batches(buffered)
            buffered = []
    if buffered:
        yield pa.Table.from_batches(buffered)


def _deserialise_block(row: Row) -> Block:
    weights = np.frombuffer(row.weights)
    targets = np.frombuffer(row.targets)
    return (
        np.frombuffer(row.bins, row.bin_type).reshape(-1, len(weights)),
        weights,
        targets,
        0.0,
    )


def _tree_reduce(rdd: RDD, merge: Callable[[Any, Any], Any] = add) -> Any:
    return rdd.treeReduce(
        merge, depth=max(1, math.ceil(math.log(rdd.getNumPartitions(), FAN_IN)))
    )


def _variance(sums: np.ndarray) -> np.ndarray:
    return (sums[SQUARES] - sums[TOTAL] * sums[TOTAL] / sums[WEIGHT]) / sums[WEIGHT]


def _leaves(node: Node) -> list[Node]:
    return [leaf for child in node.children for leaf in _leaves(child)] or [node]


def _leaf_indices(tree: Node, bins: np.ndarray) -> np.ndarray:
    """Return each example's index into :func:`_leaves`. Branching right adds the left subtree's leaf count."""
    indices = np.zeros(bins.shape[1], np.min_scalar_type(len(_leaves(tree))))
    stack = [(tree, np.ones(len(indices), bool))]
    while stack:
        node, node_mask = stack.pop()
        if node.children:
            right_mask = node_mask & (bins[node.feature] > node.last_bin)
            indices += right_mask.view(np.uint8) * indices.dtype.type(
                len(_leaves(node.children[0]))
            )
            stack += zip(
                node.children, (node_mask ^ right_mask, right_mask), strict=True
            )
    return indices


def _apply_trees(block: Block, trees: WeightedTrees) -> Block:
    """Return the block with the weighted outputs of ``trees`` added to its predictions."""
    bins, weights, targets, base_predictions = block
    predictions = np.full(len(targets), base_predictions)
    for tree, tree_weight in trees:
        leaf_outputs = np.array([leaf.value * tree_weight for leaf in _leaves(tree)])
        predictions += (
            leaf_outputs.take(_leaf_indices(tree, bins))
            if tree.children
            else leaf_outputs[0]
        )
    return bins, weights, targets, predictions


def _residual_signs(block: Block) -> np.ndarray:
    """Return the sign of each residual, treating zero as positive."""
    *_, targets, predictions = block
    return 1.0 - 2.0 * (targets < predictions)


def _histogram(
    columns: Sequence[np.ndarray], weights: np.ndarray, labels: np.ndarray, width: int
) -> np.ndarray:
    """Compute the four histogram statistics for each feature and each of ``width`` bins."""
    totals = weights * labels
    squares = totals * labels
    labels_are_signs = np.array_equal(squares, weights)
    sums = np.empty((4, len(columns), width))
    for feature, column in enumerate(columns):
        bin_indices = column.astype(np.intp)
        weight_sums = np.bincount(bin_indices, weights, width)
        square_sums = (
            weight_sums
            if labels_are_signs
            else np.bincount(bin_indices, squares, width)
        )
        sums[:, feature] = (
            weight_sums,
            np.bincount(bin_indices, totals, width),
            square_sums,
            np.bincount(bin_indices, None, width),
        )
    return sums


def _splittable_leaves(node: Node) -> list[Node]:
    """Return the leaves that have candidate split features, in :func:`_leaves` order."""
    return (
        [node]
        if node.candidates
        else [leaf for child in node.children for leaf in _splittable_leaves(child)]
    )


def _level_histograms(
    block: Block, tree: Node, is_first: bool, width: int
) -> np.ndarray:
    """Compute a histogram per splittable leaf. The first tree fits the targets; later trees fit residual signs."""
    bins, weights, targets, _ = block
    labels = targets if is_first else _residual_signs(block)
    leaves, rows_by_leaf = _leaves(tree), [slice(None)]
    if tree.children:
        leaf_indices = _leaf_indices(tree, bins)
        order = np.argsort(leaf_indices, kind="stable")
        rows_by_leaf = np.split(
            order, np.bincount(leaf_indices, minlength=len(leaves)).cumsum()[:-1]
        )
    return np.array(
        [
            _histogram(
                [bins[feature][rows] for feature in leaf.candidates],
                weights[rows],
                labels[rows],
                width,
            )
            for leaf, rows in zip(leaves, rows_by_leaf, strict=True)
            if leaf.candidates
        ]
    )


def error_totals(
    blocks: DataFrame, trees: WeightedTrees, known: int = 0
) -> list[float]:
    """Compute the total weighted absolute error after each tree beyond the first ``known``, in a single pass."""

    def compute_block_errors(row: Row) -> np.ndarray:
        block = _apply_trees(_deserialise_block(row), trees[:known])
        errors = []
        for weighted_tree in trees[known:]:
            block = _, weights, targets, predictions = _apply_trees(
                block, [weighted_tree]
            )
            errors.append((weights * np.abs(targets - predictions)).sum())
        return np.array(errors)

    return _tree_reduce(blocks.rdd.map(compute_block_errors)).tolist()


@dataclass
class _IncrementalHistogram:
    """An exact histogram of all examples, updated without a pass over the data while trees have no splits.

    A single-leaf tree shifts all predictions by the same amount. While the cumulative shift stays below ``reach``,
    only the residuals of the ``borderline`` examples, which started within ``reach`` of zero, can change sign.
    """

    histogram: np.ndarray
    reach: float
    borderline: Block
    moved: float = 0.0

    def follow(self, leaf: Node, tree_weight: float) -> bool:
        """Update the histogram for a single-leaf tree and return whether it is still exact."""
        old_signs, self.borderline = _residual_signs(self.borderline), _apply_trees(
            self.borderline, [(leaf, tree_weight)]
        )
        (bins, weights, *_), sign_delta = (
            self.borderline,
            _residual_signs(self.borderline) - old_signs,
        )
        flipped = np.flatnonzero(sign_delta)
        width = self.histogram.shape[-1]
        self.histogram[TOTAL] += _histogram(
            bins[:, flipped], weights[flipped], sign_delta[flipped], width
        )[TOTAL]
        self.moved += leaf.value * tree_weight
        return abs(self.moved) < self.reach


def _partial_histogram_state(
    block: Block, share: float, width: int
) -> tuple[np.ndarray, float, Block]:
    """Return a block's histogram, residual threshold and borderline examples (at most ``share`` of its rows)."""
    bins, weights, targets, predictions = block
    abs_residuals = np.abs(targets - predictions)
    max_borderline = int(share * len(targets))
    threshold = np.partition(abs_residuals, max_borderline)[max_borderline]
    borderline = np.flatnonzero(abs_residuals < threshold)
    return (
        _histogram(bins, weights, _residual_signs(block), width),
        threshold,
        tuple(values[..., borderline] for values in block),
    )


def _merge_histogram_states(
    *parts: tuple[np.ndarray, float, Block]
) -> tuple[np.ndarray, float, Block]:
    histograms, thresholds, blocks = zip(*parts, strict=True)
    return (
        sum(histograms),
        min(thresholds),
        tuple(np.concatenate(arrays, axis=-1) for arrays in zip(*blocks, strict=True)),
    )


class Booster:
    """An incremental trainer over ``rows`` examples from :func:`build_binned_blocks`, cached until it is closed.

    ``width`` is the maximum number of bins per feature. ``sampler`` maps a tree's seed to an iterator that
    yields the candidate features for each successive node.
    """

    def __init__(
        self,
        blocks: DataFrame,
        rows: int,
        width: int,
        boosting: BoostingParams,
        sampler: Callable[[int], Iterator[list[int]]],
    ) -> None:
        self.boosting = boosting
        self.steps: list[tuple[Node, float]] = []
        self._draws = sampler
        self._width = width
        self._share = min(BORDERLINE_SHARE, BORDERLINE_ROWS / rows)
        self._blocks = blocks.rdd.map(_deserialise_block).persist(CACHE)
        self._applied = self._refreshes = 0
        self._min_weight = 0.0
        self._plateau: _IncrementalHistogram | None = None

    def close(self) -> None:
        self._blocks.unpersist()

    def grow_to(self, count: int) -> WeightedTrees:
        """Grow the ensemble to ``count`` trees and return all of them."""
        while len(self.steps) < count:
            seed = self.boosting.seed + len(self.steps)
            tree_weight = self.boosting.learning_rate if self.steps else 1.0
            tree = self._single_leaf(seed) or self._tree(seed)
            if self._plateau and (
                tree.children or not self._plateau.follow(tree, tree_weight)
            ):
                self._plateau = None
            self.steps.append((tree, tree_weight))
        return self.steps

    def _single_leaf(self, seed: int) -> Node | None:
        """Return the next tree if both it and the previous tree are single leaves, otherwise ``None``."""
        if not self.steps or self.steps[-1][0].children:
            return None
        if not self._plateau:
            compute_state = partial(
                _partial_histogram_state, share=self._share, width=self._width
            )
            self._plateau = _IncrementalHistogram(
                *self._pass(compute_state, _merge_histogram_states)
            )
        root = Node(candidates=next(self._draws(seed)))
        self._split(root, self._plateau.histogram[:, root.candidates])
        return None if root.children else root

    def _tree(self, seed: int) -> Node:
        """Grow the next tree, with one pass per level that has a node large enough to split."""
        root = Node()
        feature_subsets = self._draws(seed)
        is_first = not self.steps
        level = [root]
        for _ in range(max(self.boosting.max_depth, 1)):
            for node, candidates in zip(level, feature_subsets, strict=False):
                if node is root or self._large_enough(node.sums / 2):
                    node.candidates = candidates
            if splittable := _splittable_leaves(root):
                histograms = self._pass(
                    partial(
                        _level_histograms,
                        tree=root,
                        is_first=is_first,
                        width=self._width,
                    )
                )
                for node, histogram in zip(splittable, histograms, strict=True):
                    self._split(node, histogram)
            children = [child for node in level for child in node.children]
            # Match Spark ML, which samples features for the most recently created node first.
            level = [
                child
                for child in reversed(children)
                if abs(child.variance) >= sys.float_info.epsilon
            ]
        return root

    def _large_enough(self, sums: np.ndarray) -> np.ndarray:
        return (sums[ROWS] >= self.boosting.min_leaf_rows) & (
            sums[WEIGHT] >= self._min_weight
        )

    def _split(self, node: Node, histogram: np.ndarray) -> None:
        """Apply the split with the largest variance reduction, if the boosting parameters allow any."""
        left = histogram.cumsum(axis=-1)
        right = left[..., -1:] - left
        if node.sums is None:
            node.sums = left[:, 0, -1].copy()
            self._min_weight = node.sums[WEIGHT] / self.boosting.max_leaves
        with np.errstate(divide="ignore", invalid="ignore"):
            weight = left[WEIGHT] + right[WEIGHT]
            gains = (
                node.variance
                - left[WEIGHT] / weight * _variance(left)
                - right[WEIGHT] / weight * _variance(right)
            )
        is_valid = (
            self._large_enough(left)
            & self._large_enough(right)
            & (gains >= self.boosting.min_split_gain)
        )
        gains = np.where(is_valid, gains, 0.0)
        best, last_bin = np.unravel_index(gains.argmax(), gains.shape)
        if gains[best, last_bin] > 0 and self.boosting.max_depth:
            node.feature, node.last_bin, node.gain = (
                node.candidates[best],
                int(last_bin),
                float(gains[best, last_bin]),
            )
            node.children = [
                Node(side[:, best, last_bin].copy()) for side in (left, right)
            ]
        node.candidates = ()

    def _pass(
        self, func: Callable[[Block], Any], merge: Callable[[Any, Any], Any] = add
    ) -> Any:
        """Map ``func`` over all blocks with up-to-date predictions and reduce the results with ``merge``."""
        cached = self._blocks
        pending_trees = self.steps[self._applied :]
        updated = cached.map(lambda block: _apply_trees(block, pending_trees))
        if sum(bool(tree.children) for tree, _ in pending_trees) < REFRESH_TREES:
            return _tree_reduce(updated.map(func), merge)
        self._blocks, self._applied = updated.persist(CACHE), len(self.steps)
        self._refreshes += 1
        if self._refreshes % CHECKPOINT_REFRESHES == 0:
            updated.checkpoint()
        try:
            return _tree_reduce(updated.map(func), merge)
        finally:
            cached.unpersist()
