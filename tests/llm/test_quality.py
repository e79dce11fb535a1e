"""Tests for the quality filter. The low-quality texts defined here are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from tests.llm.made_up import generate_text, table
from zonecast.llm import queries
from zonecast.llm.quality import QualityFilter, QualityModel, text_features
from zonecast.llm.words import TokenizedTexts

SCHEMA = "doc_id bigint, text string, host string, path string"


def test_text_features_match_hand_computed_values():
    noisy, repetitive, empty = text_features(
        TokenizedTexts.of(pa.array(["AB!! 12 |", "go go go go go", ""]))
    )
    assert noisy[:5] == pytest.approx([2 / 57, 2 / 57, 3 / 57, 1 / 13, 2 / 13])
    assert repetitive[6:8] == pytest.approx([4 / 15, 2 / 15]) and not empty.any()


def test_site_prior_changes_outcome_only_for_borderline_texts(spark, at_scale):
    # The classifier penalises only uppercase letters, and the half-uppercase text is near its decision boundary.
    weights = np.zeros(text_features(TokenizedTexts.of(pa.array([""]))).shape[1])
    weights[0] = -24
    good = "abcd " * 500
    borderline = "abCD " * 500
    bad = "ABCD " * 500
    sites = [
        ("fine", "a", good),
        ("fine", "b", good),
        ("junk", "a", bad),
        ("junk", "b", bad),
    ]
    sites += [
        ("mixed", "blog", good),
        ("mixed", "ads", bad),
        *((f"other{n}", "a", good) for n in range(4)),
    ]
    rows = [(0, text, host, path) for host, path, text in sites for _ in range(30)]
    cases = [
        (borderline, "mixed", "blog", True),
        (borderline, "mixed", "ads", False),
        (borderline, "junk", "new", False),
        (borderline, "fine", "new", True),
        (borderline, "unseen", "a", True),
        (good, "junk", "a", True),
        (bad, "fine", "a", False),
    ]
    rows += [(doc_id, *case[:3]) for doc_id, case in enumerate(cases, start=1)]
    scores = QualityFilter(QualityModel(weights, 11.7), "host", "path").scores(
        table(spark, rows, SCHEMA)
    )
    scored_rows = scores.where("doc_id > 0").orderBy("doc_id").collect()
    assert [row.keep for row in scored_rows] == [case[3] for case in cases]
    assert (
        scored_rows[2].site_prior
        < scored_rows[4].site_prior
        < scored_rows[3].site_prior
    )
    assert scored_rows[4].site_prior == pytest.approx(0.7, abs=0.02)


def test_edge_case_rows_are_scored_on_their_own_text(spark):
    def generate_noisy_text(seed):
        return generate_text(seed, 60).replace(" ", "### ")

    training_rows = [
        (n, generate_noisy_text(n) if n % 4 == 0 else generate_text(n, 60), "h", "p")
        for n in range(120)
    ]
    labels = table(
        spark, [(n, int(n % 4 > 0)) for n in range(120)], "doc_id bigint, quality int"
    )
    quality_filter = QualityFilter(
        QualityModel.fit(table(spark, training_rows, SCHEMA), labels, max_examples=100),
        "host",
        "path",
    )

    accepted_rows = [
        (1, generate_text(201, 50), None, None),
        (1, generate_text(201, 50), None, None),
        (None, generate_text(202, 200_000), "h", ""),
    ]
    rejected_rows = [
        (1, generate_noisy_text(203), None, None),
        (None, generate_noisy_text(204), "h", ""),
        (2, None, "h", "p"),
        (3, " \n", "h", "p"),
    ]
    documents = table(spark, accepted_rows + rejected_rows, SCHEMA)
    result = quality_filter.apply(documents)
    assert result.columns == documents.columns
    assert sorted((row[:4] for row in result.collect()), key=repr) == sorted(
        accepted_rows, key=repr
    )
    assert quality_filter.scores(documents.limit(0)).count() == 0


def test_keeps_all_non_blank_texts_when_labels_are_empty(spark):
    documents = table(
        spark,
        [(1, "#### ####", "h", "p"), (2, "", "h", "p"), (3, "plain", "i", "p")],
        SCHEMA,
    )
    model = QualityModel.fit(documents, table(spark, [], "doc_id bigint, quality int"))
    assert {
        row.doc_id
        for row in QualityFilter(model, "host", "path").apply(documents).collect()
    } == {1, 3}


def test_held_out_accuracy_on_sample_data(spark, large_sample_dir):
    documents = queries.DOCUMENTS.read(spark, large_sample_dir)
    labels = queries.LABELS.read(spark, large_sample_dir)
    model = QualityModel.fit(documents, labels.where("doc_id % 3 > 0"))
    scored_df = (
        QualityFilter(model, "source", "lang")
        .scores(documents)
        .join(labels.where("doc_id % 3 = 0"), "doc_id")
    )
    keep_rates = dict(
        scored_df.groupBy("quality").agg(avg(col("keep").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.995 and keep_rates[0] <= 0.03
