"""Tests for toxicity scoring. The insults and surrounding texts are synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from tests.llm.made_up import generate_text, table
from zonecast.llm import queries
from zonecast.llm.lexicon import Lexicon
from zonecast.llm.toxicity import FEATURES, ToxicityModel, dense_features

LABELS_SCHEMA = "doc_id bigint, toxic int"


def extract_features(*texts):
    rows = dense_features(pa.array(texts), Lexicon(words=("grok",), stems=("zorb",)))
    return [dict(zip(FEATURES, row, strict=True)) for row in rows]


def test_features_match_hand_computed_values():
    [features] = extract_features("YOU stupid zorbling! a b c d e f grok")
    assert features == pytest.approx(
        {
            "insult_density": 0.1,
            "learnt_word_density": 0.1,
            "learnt_stem_density": 0.1,
            "hit_density": 0.3,
            "hits": 3,
            "most_hits_in_a_passage": 3,
            "second_person_density": 0.1,
            "hits_near_second_person": 2,
            "capital_rate": 3 / 28,
            "shouted_word_rate": 0.1,
            "punctuation_rate": 1 / 28,
            "exclamation_rate": 0.1,
            "obfuscation_rate": 0,
        }
    )


def test_features_detect_obfuscation_and_respect_document_boundaries():
    obfuscated, _, insult, empty = extract_features(
        "1d10t m.o.r.o.n stuuupid $cum!", "thank you", "idiot", ""
    )
    assert (obfuscated["hits"], obfuscated["obfuscation_rate"]) == (4, 1)
    assert (insult["hits_near_second_person"], insult["most_hits_in_a_passage"]) == (
        0,
        1,
    ) and not any(empty.values())


def test_model_learns_unknown_insults_and_scores_edge_case_rows(spark):
    def make_toxic_text(seed, suffix):
        return f"{generate_text(seed, 30)} zorbu{suffix} {generate_text(seed + 999, 20)} zorbu{suffix}s"

    train_rows = [
        (n, make_toxic_text(n, n % 7) if n % 5 == 0 else generate_text(n, 50))
        for n in range(400)
    ]
    labels_df = table(spark, [(n, int(n % 5 == 0)) for n in range(400)], LABELS_SCHEMA)
    model = ToxicityModel.fit(table(spark, train_rows), labels_df, trees=5, insults=())
    assert "zorbu" in model.lexicon.stems and len(model.stages.stages) == 2

    rows = [
        (1, make_toxic_text(500, "new")),
        (1, make_toxic_text(500, "new")),
        (None, make_toxic_text(501, "er")),
        (2, None),
        (3, ""),
    ]
    scores = (
        model.score(table(spark, [*rows, (4, generate_text(502, 200_000))]))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.doc_id, round(row.score)) for row in scores] == [
        (None, 1),
        (1, 1),
        (1, 1),
        (2, 0),
        (3, 0),
        (4, 0),
    ]
    assert model.score(table(spark, [])).count() == 0


def test_model_predicts_base_rate_with_too_few_labels(spark):
    documents_df = table(spark, [(1, "you idiot"), (2, "good day")])
    for labels, expected_score in (([], 0), ([(1, 1)], 1), ([(1, 1), (2, 0)], 0.5)):
        model = ToxicityModel.fit(
            documents_df, table(spark, labels, LABELS_SCHEMA), trees=2
        )
        assert [row.score for row in model.score(documents_df).collect()] == [
            expected_score,
            expected_score,
        ]


def test_held_out_accuracy_and_calibration_on_sample_data(spark, large_sample_dir):
    scores_df = queries.toxicity_scores(spark, large_sample_dir).where("held_out")
    true_positives = F.sum(col("predicted") * col("toxic"))
    precision, recall, bias = (
        scores_df.join(queries.LABELS.read(spark, large_sample_dir), "doc_id")
        .agg(
            true_positives / F.sum("predicted"),
            true_positives / F.sum("toxic"),
            avg(col("score") - col("toxic")),
        )
        .first()
    )
    assert precision >= 0.9 and recall >= 0.85 and abs(bias) < 0.02
