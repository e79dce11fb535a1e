"""Tests comparing containment search with brute force. The items and their modified copies are synthetic."""

import random
import re

import pyarrow.parquet as pq
import pytest

from tests.llm.made_up import generate_text, table
from zonecast.llm import queries
from zonecast.llm.decontamination import ContainmentSearch
from zonecast.llm.workers import CHUNK_BYTES

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_matches(documents, items, threshold=0.8):
    def extract_ngrams(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }

    ngrams_by_item = [
        (item_id, ngrams) for item_id, text in items if (ngrams := extract_ngrams(text))
    ]
    ngrams_by_doc = ((doc_id, extract_ngrams(text)) for doc_id, text in documents)
    scores = (
        (doc_id, item_id, len(ngrams & doc_ngrams) / len(ngrams))
        for doc_id, doc_ngrams in ngrams_by_doc
        for item_id, ngrams in ngrams_by_item
    )
    return {match for match in scores if match[2] >= threshold}


def collect_matches(report):
    rows = report.collect()
    assert all(
        row.contaminated == bool(row.matches) == (row.containment > 0) for row in rows
    )
    return {(row.doc_id, *match) for row in rows for match in row.matches}


@pytest.mark.parametrize(("threshold", "index_bytes"), [(0.8, 2**20), (0.5, 20_000)])
def test_matches_brute_force_for_exact_edited_and_split_items(
    spark, at_scale, threshold, index_bytes
):
    rng = random.Random(5)
    sizes = [5, 6, 7, 9, 13, 20, 21, 37, 68, 69, 300] * 3
    items = [
        (item_id, generate_text(-item_id - 1_000, size))
        for item_id, size in enumerate(sizes)
    ]
    documents = []
    for doc_id in range(400):
        words = rng.choice(items)[1].split()
        if doc_id % 4 == 1:
            words[rng.randrange(len(words))] = "edited"
        elif doc_id % 4 == 2:
            words.insert(rng.randrange(len(words)), generate_text(doc_id + 5_000, 500))
        elif doc_id % 4 == 3:
            words = [
                f"«{word.upper()}»\n"
                for word in words[: rng.randint(len(words) // 2, len(words))]
            ]
        documents.append(
            (
                doc_id,
                f"{generate_text(doc_id, rng.choice([0, 30, 3_000]))} {' '.join(words)} {generate_text(7, 9)}",
            )
        )
    search = ContainmentSearch(threshold=threshold, index_bytes=index_bytes)
    expected = brute_force_matches(documents, items, threshold)
    assert 150 < len(expected) < 400
    assert (
        collect_matches(
            search.report(table(spark, documents), table(spark, items, ITEMS_SCHEMA))
        )
        == expected
    )
    clean_df = search.decontaminate(
        table(spark, documents), table(spark, items, ITEMS_SCHEMA)
    )
    assert {row.doc_id for row in clean_df.collect()} == set(range(400)) - {
        doc_id for doc_id, _, _ in expected
    }


def test_decontaminates_without_shuffling_documents(spark, at_scale, tmp_path):
    item = generate_text(1, 20)
    filler = generate_text(2, 100_000)
    documents = [
        (doc_id, f"{filler} {item}" if doc_id % 3 else filler) for doc_id in range(12)
    ]
    assert len(documents) * len(filler) > 2 * CHUNK_BYTES
    table(spark, documents).coalesce(1).write.parquet(str(tmp_path / "documents"))

    stored_df = spark.read.parquet(str(tmp_path / "documents"))
    clean_df = ContainmentSearch().decontaminate(
        stored_df, table(spark, [(1, item)], ITEMS_SCHEMA)
    )
    assert sorted(row.doc_id for row in clean_df.collect()) == [0, 3, 6, 9]
    assert "Exchange" not in clean_df._jdf.queryExecution().executedPlan().toString()


def test_handles_edge_case_rows(spark):
    item = generate_text(1, 20)
    items = table(
        spark,
        [(1, item), (1, item), (None, "Yes, sir"), (3, None), (4, ""), (5, "?!")],
        ITEMS_SCHEMA,
    )
    clean_rows = [
        (1, generate_text(2, 50)),
        (1, generate_text(2, 50)),
        (None, None),
        (2, ""),
        (3, "?!"),
        (4, "yes sir we can do that"),
    ]
    contaminated_rows = [
        (1, item),
        (1, item),
        (None, f"{generate_text(3, 300_000)} {item}"),
        (5, "yes sir."),
    ]
    documents = table(spark, clean_rows + contaminated_rows)
    clean_df = ContainmentSearch().decontaminate(documents, items)
    assert clean_df.columns == documents.columns
    assert sorted((row[:2] for row in clean_df.collect()), key=repr) == sorted(
        clean_rows, key=repr
    )


def test_handles_empty_items_or_documents(spark):
    assert (
        ContainmentSearch()
        .decontaminate(table(spark, [(1, "a")]), table(spark, [], ITEMS_SCHEMA))
        .count()
        == 1
    )
    assert (
        ContainmentSearch()
        .report(table(spark, []), table(spark, [(1, "a")], ITEMS_SCHEMA))
        .count()
        == 0
    )


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    tables = (
        pq.read_table(f"{sample_dir}/{name}.parquet").select([0, 1])
        for name in ("documents", "benchmark")
    )
    expected = brute_force_matches(
        *(
            [tuple(row.values()) for row in arrow_table.to_pylist()]
            for arrow_table in tables
        )
    )
    assert (
        expected
        and collect_matches(queries.benchmark_contamination(spark, sample_dir))
        == expected
    )
