"""Tests that boosting builds the same trees as Spark ML in far fewer passes over the training data."""

import random
from contextlib import closing
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from tests.helpers import write_table_file, jobs_of, series, sum_stage_metric
from zonecast.operators import boosting, skew, spark_trees
from zonecast.operators.model import Trainer, _build_regressor
from zonecast.plans.development import ModelDevelopment
from zonecast.settings import DEFAULTS
from zonecast.sources.tables import ZONE_DEMAND


@pytest.fixture(scope="module")
def development(spark, tmp_path_factory):
    """Build a ModelDevelopment on synthetic January data: one low-demand zone and three with hourly spikes."""
    rng, steps = random.Random(0), range(31 * 96)
    rows = series(0, "2025-01-01", rng.choices([0, 1], [9, 1], k=len(steps)))
    for zone in (1, 2, 3):
        rows += series(
            zone,
            "2025-01-01",
            (10 * zone + rng.randint(0, 12) + 9 * (step % 4 == 0) for step in steps),
        )
    return ModelDevelopment(
        spark,
        write_table_file(tmp_path_factory.mktemp("spiking"), ZONE_DEMAND, rows),
        DEFAULTS,
    )


@pytest.mark.parametrize(
    "changes",
    [
        {"max_trees": 40, "min_split_gain": 0.006},
        {
            "max_trees": 6,
            "max_depth": 2,
            "seed": 7,
            "learning_rate": 0.03,
            "feature_share": 1.0,
        },
    ],
)
def test_trees_match_spark_ml(development, monkeypatch, changes):
    monkeypatch.setattr(boosting, "CHECKPOINT_REFRESHES", 1)
    settings = replace(DEFAULTS.boosting, **changes)
    labelled_df = development.trainer.labelled(settings)
    actual = development.trainer.grow(**changes).trees
    expected = _build_regressor(settings).fit(labelled_df.where("NOT _held_out"))
    assert [tree.numNodes for tree in actual.trees] == [
        tree.numNodes for tree in expected.trees
    ]
    assert actual.featureImportances.toArray() == pytest.approx(
        expected.featureImportances.toArray(), abs=1e-12
    )
    predictions_df = actual.transform(
        expected.transform(labelled_df).withColumnRenamed("_correction", "expected")
    )
    assert (
        predictions_df.agg(F.max(F.abs(col("_correction") - col("expected")))).first()[
            0
        ]
        < 1e-12
    )


def test_single_leaf_trees_share_training_passes(spark, development):
    trainer = development.trainer
    with jobs_of(spark) as jobs:
        model = trainer.grow(min_split_gain=0.02)
    assert model.trees.getNumTrees == 250 and len(jobs) < 50


def test_serving_model_merges_single_leaf_trees(development):
    model = development.trainer.grow(min_split_gain=0.02)
    assert (
        model._serving.stages[-1].getNumTrees
        == 1 + sum(tree.depth > 0 for tree in model.trees.trees)
        < 20
    )
    predictions_df = model.pipeline.transform(model.forecast(development.examples))
    assert (
        predictions_df.agg(
            expr("max(abs(greatest(_level + _unit * _correction, 0) - forecast))")
        ).first()[0]
        < 1e-12
    )


def test_early_stopping_respects_patience(development):
    model, errors, best_num_trees = development.trainer._grow_patiently(
        max_depth=4, patience=3
    )
    assert model.trees.getNumTrees == len(errors) == best_num_trees + 3


def test_examples_are_shuffled_in_batches_and_sorted_by_key(
    spark, development, monkeypatch
):
    edges, _ = development.trainer._prepared
    monkeypatch.setattr(spark_trees, "bin_edges", lambda *_: edges)
    monkeypatch.setattr(skew, "MAX_TASK_ROWS", 2_000)
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 500)
    with jobs_of(spark) as jobs:
        trainer = Trainer(development.examples, DEFAULTS, DEFAULTS.calendar.fit)
    assert (
        sum_stage_metric(spark, jobs, "shuffleWriteRecords") < trainer.train_rows / 10
    )

    bins, weights, targets, _ = zip(
        *map(boosting._deserialise_block, trainer._prepared[1].collect()), strict=True
    )
    rows = trainer.labelled(DEFAULTS.boosting).collect()
    assert np.concatenate(weights).tolist() == [row._unit for row in rows]
    assert np.concatenate(targets).tolist() == [row._target for row in rows]
    features = np.transpose([row._inputs.toArray() for row in rows])
    assert np.array_equal(
        np.hstack(bins),
        [np.searchsorted(*pair) for pair in zip(edges, features, strict=True)],
    )


@pytest.mark.parametrize("zone_step", [4, 0], ids=["new zones", "copies"])
def test_bin_edges_on_large_input_match_spark_ml_with_single_sort(
    spark, development, monkeypatch, zone_step
):
    monkeypatch.setattr(skew, "MAX_TASK_ROWS", 20_000)
    replicated_df = development.examples.withColumn(
        "copy", explode(lit(list(range(12))))
    )
    examples_df = replicated_df.withColumn(
        "zone_id", col("zone_id") + zone_step * col("copy")
    )
    with jobs_of(spark) as jobs:
        trainer = Trainer(
            examples_df, DEFAULTS, DEFAULTS.calendar.fit, DEFAULTS.calendar.validation
        )
    assert (
        sum_stage_metric(spark, jobs, "shuffleReadRecords") < 1.5 * trainer.train_rows
    )
    train_df = trainer.labelled(DEFAULTS.boosting).where("NOT _held_out")
    assert trainer._prepared[0] == spark_trees.bin_edges(
        _build_regressor(DEFAULTS.boosting), train_df
    )


@pytest.mark.parametrize("leaves", [2, 256, 300])
def test_examples_are_assigned_to_correct_leaves(leaves):
    def build_tree(first: int, last: int) -> boosting.Node:
        if first == last:
            return boosting.Node(np.array([1.0, first, first**2, 1.0]))
        split_bin = (2 * first + last) // 3
        return boosting.Node(
            last_bin=split_bin,
            children=[build_tree(first, split_bin), build_tree(split_bin + 1, last)],
        )

    tree = build_tree(0, leaves - 1)
    bins = np.random.default_rng(0).integers(leaves, size=(1, 5_000), dtype=np.uint16)
    assert np.array_equal(boosting._leaf_indices(tree, bins), bins[0])
    *_, predictions = boosting._apply_trees(
        (bins, np.ones(5_000), np.zeros(5_000), 1.0), [(tree, 0.5)]
    )
    assert np.array_equal(predictions, 1 + bins[0] / 2)


def test_training_blocks_are_cached_deserialised(development):
    trainer = development.trainer
    with closing(trainer._booster(*trainer._prepared, DEFAULTS.boosting)) as booster:
        for num_trees in (1, boosting.REFRESH_TREES + 2):
            booster.grow_to(num_trees)
            assert booster._blocks.getStorageLevel().deserialized


def test_early_stopping_evaluates_each_tree_once(development, monkeypatch):
    passes = []

    def spy_error_totals(blocks, steps, **kwargs):
        passes.append(
            (
                boosting.error_totals(blocks, steps, **kwargs),
                boosting.error_totals(blocks, steps),
            )
        )
        return passes[-1][0]

    monkeypatch.setattr("zonecast.operators.model.error_totals", spy_error_totals)
    development.trainer.fit(max_depth=4, patience=3)
    assert (
        len(passes) > 1
        and [total for totals, _ in passes for total in totals] == passes[-1][1]
    )
