"""Tests for resampling sources to their target weights."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, run_sql
from tests.helpers import collect_sorted_rows
from tests.llm.made_up import uses_python_udf, table
from zonecast.llm import queries, queries_sql
from zonecast.llm.mixing import SourceMix, cyclic_weights

SCHEMA = "doc_id bigint, text string, source string"


def test_weights_cycle_by_code_point_with_null_last(spark, at_scale):
    documents = table(
        spark,
        [(1, "", source) for source in ["b", None, "B", "é", "a10", "a2", "b", ""]],
        SCHEMA,
    )
    expected = {"": 5, "B": 2, "a10": 1, "a2": 5, "b": 2, "é": 1, None: 5}
    assert dict(cyclic_weights(documents, (5, 2, 1)).collect()) == expected


def test_excess_is_redistributed_and_copies_match_sampling_rates(spark, at_scale):
    sources = ["a"] * 100 + ["b"] * 900 + ["c"] * 7_000 + [None] * 2_000
    documents = table(
        spark,
        [(doc_id, "word", source) for doc_id, source in enumerate(sources)],
        SCHEMA,
    )
    mix = SourceMix(documents, {"a": 5, "b": 2, "c": 1, None: 1, "absent": 9}, seeds=1)
    # Source "a" is capped immediately; "b" reaches its cap only after the excess from "a" is redistributed.
    targets = {row.source: row.target for row in mix.sources().collect()}
    assert targets == {"a": 300, "b": 2_700, "c": 3_500, None: 3_500}

    mixed_df = mix.apply(documents, copy_column="copy")
    mixed_rows = collect_sorted_rows(mixed_df, "doc_id", "copy")
    copy_counts = Counter(doc_id for doc_id, _ in mixed_rows)
    assert mixed_rows == [
        (doc_id, copy)
        for doc_id in sorted(copy_counts)
        for copy in range(copy_counts[doc_id])
    ]
    histogram = Counter(
        (source, copy_counts[doc_id]) for doc_id, source in enumerate(sources)
    )
    assert set(histogram) == {
        ("a", 3),
        ("b", 3),
        ("c", 0),
        ("c", 1),
        (None, 1),
        (None, 2),
    }
    assert (histogram["c", 1] / 7_000, histogram[None, 2] / 2_000) == pytest.approx(
        (0.5, 0.75), abs=0.03
    )
    assert (
        collect_sorted_rows(
            mix.apply(documents.repartition(5), "copy"), "doc_id", "copy"
        )
        == mixed_rows
    )
    assert not uses_python_udf(mixed_df)


def test_handles_edge_case_rows(spark):
    upsampled_rows = [
        (None, "a\u00a0b c", "x"),
        (1, "a", "x"),
        (1, "a", "x"),
        (2, None, "x"),
    ]
    rows = [*upsampled_rows, (3, "w " * 200_000, "unweighted"), (4, " \t", "blank")]
    documents = table(spark, rows, SCHEMA)
    mix = SourceMix(documents, {"x": 1, "blank": 1})
    sizes = {
        row.source: (row.source_size, row.target) for row in mix.sources().collect()
    }
    assert sizes == {"x": (4, 12), "unweighted": (200_000, 0), "blank": (0, 0)}
    assert mix.apply(documents).columns == documents.columns
    assert Counter(row[:3] for row in mix.apply(documents).collect()) == Counter(
        upsampled_rows * 3
    )


def test_handles_empty_input(spark):
    documents = table(spark, [], SCHEMA)
    assert (
        SourceMix(documents, cyclic_weights(documents, (1,))).apply(documents).count()
        == 0
    )


def test_duplicate_rows_are_reported_and_capped_separately(spark, tmp_path):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c", "x"),
        (None, "c", "x"),
        (2, None, "x"),
        (3, "w " * 90, "y"),
    ]
    documents = table(
        spark,
        [(n, text, None, source, None) for n, text, source in rows],
        queries.DOCUMENTS.schema,
    )
    documents.write.parquet(queries.DOCUMENTS.path(tmp_path))
    capped_df = queries.source_mix(spark, str(tmp_path)).where("source_size = 6")
    expected = {(1, 2, 6, 18.0, 6): 2, (None, 1, 6, 18.0, 3): 2, (2, 0, 6, 18.0, 0): 1}
    assert Counter(map(tuple, capped_df.collect())) == expected


def test_sample_sources_are_within_tolerance_of_targets(spark, sample_dir):
    result = queries.source_mix(spark, sample_dir).cache()
    expected = run_sql(queries_sql.DOCUMENT_AND_SOURCE_SIZES, sample_dir)
    assert_same_rows(result.select(*expected.column_names), expected)
    by_source = result.join(
        queries.DOCUMENTS.read(spark, sample_dir), "doc_id"
    ).groupBy("source", "target")
    sources = by_source.agg(
        F.sum("taken").alias("taken"), F.sum("size").alias("size")
    ).collect()
    assert sum(source.target for source in sources) == pytest.approx(
        sum(source.size for source in sources)
    )
    assert all(
        source.taken == pytest.approx(source.target, rel=0.05) for source in sources
    )
    assert result.where("taken > 3 * size").isEmpty()
