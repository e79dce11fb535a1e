"""Tests for SimHash fingerprints, edges and connected components against brute-force references."""

import random
import re
import string

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from tests.helpers import collect_sorted_rows
from tests.llm.made_up import generate_text, table
from zonecast.llm import queries
from zonecast.llm.components import connected_components
from zonecast.llm.simhash import SimHash, fingerprint


def reference_fingerprint(text):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_components(edges):
    component_by_node = {}
    for a, b in edges:
        first = component_by_node.setdefault(a, {a})
        second = component_by_node.setdefault(b, {b})
        if first is not second:
            first |= second
            component_by_node.update(dict.fromkeys(second, first))
    return {frozenset(members) for members in component_by_node.values()}


def brute_force_edges(fingerprints, max_distance):
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    return np.argwhere(
        np.bitwise_count(values[:, None] ^ values) <= max_distance
    ).tolist()


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t",
        "One",
        "ÉA b",
        "a\u00a0b\x1cc\x0bd e",
        "a b a b a b A B",
        generate_text(1, 70_000),
    ],
    ids=len,
)
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode(), 3) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize(("distance", "cell_size"), [(3, 512), (3, 100), (5, 200)])
def test_links_match_brute_force_components_with_skewed_buckets(
    spark, distance, cell_size
):
    rng, fingerprints = random.Random(6), set()
    for cluster_size in [900] + [4] * 150:
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            fingerprints.add(
                (
                    centre
                    ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
                )
                - 2**63
            )
    fingerprints = sorted(fingerprints)
    simhash = SimHash(max_distance=distance, cell_size=cell_size)
    edges = simhash.links(
        table(spark, [(value,) for value in fingerprints], "p bigint").selectExpr(
            "p AS print"
        )
    ).collect()
    assert reference_components(edges) == reference_components(
        (fingerprints[a], fingerprints[b])
        for a, b in brute_force_edges(fingerprints, distance)
        if a != b
    )


def test_connected_components_of_long_chain_star_and_cycles(spark):
    edges = (
        [(n, n + 1) for n in range(120)]
        + [(5_000, n) for n in range(1_000, 1_300)]
        + [(-1, -2), (-2, -1)]
    )
    rows = connected_components(
        table(spark, [*edges, (9_999, 9_999)], "a bigint, b bigint")
    ).collect()
    assert (
        len(rows) == 424
        and len({row.component for row in rows}) == 3
        and reference_components(rows) == reference_components(edges)
    )


@pytest.mark.parametrize("size", ["spread_out", "at_scale"])
def test_deduplicate_keeps_one_row_per_group_with_null_or_duplicate_ids(
    spark, request, size
):
    request.getfixturevalue(size)
    long_text = generate_text(1, 30_000)
    duplicated_text = generate_text(2, 50)
    expected_rows = [
        (7, long_text),
        (100, duplicated_text),
        (7, generate_text(3, 50)),
        (None, generate_text(4, 50)),
        (1, None),
        (50, "twice"),
    ]
    duplicate_rows = [
        (8, f"{long_text} more"),
        (None, long_text),
        (2, ""),
        (3, " \n"),
        (50, "twice"),
        (51, "TWICE"),
    ]
    documents_df = table(
        spark,
        expected_rows
        + duplicate_rows
        + [(doc_id, duplicated_text) for doc_id in range(101, 400)],
    )
    result_df = SimHash().deduplicate(documents_df)
    assert result_df.columns == documents_df.columns
    assert sorted((row[:2] for row in result_df.collect()), key=repr) == sorted(
        expected_rows, key=repr
    )


def test_empty_input_has_no_components(spark):
    assert SimHash().components(table(spark, [])).count() == 0


def test_near_duplicate_groups_match_brute_force_on_sample_data(spark, sample_dir):
    documents = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    ids = documents["doc_id"]
    fingerprints = [reference_fingerprint(text) for text in documents["text"]]
    groups = reference_components(brute_force_edges(fingerprints, 3))
    expected = [
        (ids[n], f"{fingerprints[n]:016x}", min(ids[m] for m in group))
        for group in groups
        for n in group
    ]
    assert collect_sorted_rows(
        queries.near_duplicate_groups(spark, sample_dir)
    ) == sorted(expected)
