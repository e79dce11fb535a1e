"""Tests comparing nearest neighbour search with brute force."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.helpers import collect_sorted_rows
from tests.llm.made_up import table
from zonecast.llm import queries
from zonecast.llm.kmeans_tree import KMeansTree
from zonecast.llm.neighbours import NeighbourIndex, TreeSettings

SCHEMA = "vec_id bigint, embedding array<double>"


def compute_recall(results, vectors, query_ids):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert [(query, rank) for query, rank, *_ in results] == [
        (query, rank) for query in query_ids for rank in range(1, 6)
    ]
    assert [row[3] for row in results] == pytest.approx(
        [unit_vectors[row[0]] @ unit_vectors[row[2]] for row in results], abs=1e-12
    )
    ground_truth = set()
    for query in query_ids:
        ranked_ids = np.argsort(
            -(unit_vectors * unit_vectors[query]).sum(axis=1), kind="stable"
        )
        ground_truth |= {
            (query, neighbour)
            for neighbour in ranked_ids[ranked_ids != query][:5].tolist()
        }
    return len(ground_truth & {(row[0], row[2]) for row in results}) / len(ground_truth)


def test_traversal_starts_at_assigned_leaf_and_visits_each_leaf_once():
    vectors = np.random.default_rng(7).normal(size=(600, 8))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    tree = KMeansTree.fit(vectors, branching=3, leaf_size=10)
    assert tree.children[0].children[0].children
    for vector, leaf in zip(vectors[:20], tree.assign(vectors[:20]), strict=True):
        visited_leaves = list(tree.best_bins(vector))
        assert visited_leaves[0] == leaf and sorted(visited_leaves) == list(tree.leaves)


def test_clustered_search_visits_few_leaves_and_handles_skew(spark, at_scale):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(60, 16))[
        rng.integers(60, size=4_500)
    ] + 0.3 * rng.normal(size=(4_500, 16))
    vectors[::3] = vectors[0]
    df = table(spark, enumerate(vectors.tolist()), SCHEMA)
    settings = TreeSettings(
        leaf_size=32,
        fit_sample=2_000,
        calibration_sample=200,
        cell_vectors=300,
        cell_queries=50,
    )
    index = NeighbourIndex(df, 5, settings)
    results = collect_sorted_rows(index.search(df.where("vec_id % 10 = 0")))
    assert compute_recall(results, vectors, range(0, 4_500, 10)) >= 0.95
    assert index.visits <= len(index.tree.leaves) / 5
    assert [row[2] for row in results if row[0] in (0, 30)] == [
        3,
        6,
        9,
        12,
        15,
        0,
        3,
        6,
        9,
        12,
    ]


def test_ignores_invalid_vectors(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e300, 1e300]),
        (3, [-1e-300, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1.0, 2.0, 3.0],
    ]
    df = table(
        spark,
        [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, start=10)],
        SCHEMA,
    )
    results = collect_sorted_rows(NeighbourIndex(df, 5).search(df))
    assert [row[:3] for row in results] == [
        (1, 1, 2),
        (1, 2, 3),
        (2, 1, 1),
        (2, 2, 3),
        (3, 1, 2),
        (3, 2, 1),
    ]
    assert [row[3] for row in results[:2]] == pytest.approx([0.5**0.5, -1])


def test_empty_or_single_vector_index_returns_no_neighbours(spark):
    df = table(spark, [(1, [1.0])], SCHEMA)
    assert NeighbourIndex(df.limit(0), 5).search(df).count() == 0
    assert NeighbourIndex(df, 5).search(df).count() == 0


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_recall_on_sample_data(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    vectors = np.array(
        pq.read_table(f"{data_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert (
        compute_recall(
            collect_sorted_rows(queries.nearest_neighbours(spark, data_dir)),
            vectors,
            range(0, len(vectors), 50),
        )
        >= 0.9
    )
