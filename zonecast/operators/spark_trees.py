"""Spark ML internals used for boosting: bin edges, feature subsampling and model construction.

Reusing them yields the same trees as ``GBTRegressor`` for a given seed, in a model that Spark ML can save and
apply. PySpark exposes none of the three, so this module calls JVM classes that are not public API.
"""

import json
import math
from collections.abc import Callable, Iterator, Sequence

from py4j.java_gateway import JavaObject
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, xxhash64

from zonecast.operators.boosting import ROWS, Node, WeightedTrees
from zonecast.session import checkpointed

# Spark ML samples about this many examples to compute bin edges, regardless of dataset size.
EDGE_ROWS = 10_000
# The fields of Spark ML's DecisionTreeMetadata other than feature count, example count and total weight.
_TREE_SETTINGS = (
    "numClasses maxBins featureArity unorderedFeatures numBins impurity quantileStrategy maxDepth "
    "minInstancesPerNode minWeightFractionPerNode minInfoGain numTrees numFeaturesPerNode"
).split()


def _scala_object(spark: SparkSession, name: str) -> JavaObject:
    return getattr(getattr(spark.sparkContext._jvm, f"{name}$"), "MODULE$")


def sample_for_bin_edges(
    seed: int, ordered: DataFrame, source: DataFrame, key: Sequence[str], share: float
) -> DataFrame:
    """Return the examples that Spark ML would sample from ``ordered`` to compute bin edges.

    Sampling is positional, so only the keys are sorted. The full rows are read from ``source`` in one scan.
    """
    spark = ordered.sparkSession
    key_hash = xxhash64(*key).alias("_name")
    hashes_jdf = ordered.select(key_hash)._jdf
    sample_rdd = hashes_jdf.rdd().sample(
        False,
        share,
        spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt(),
    )
    sampled_keys = broadcast(
        checkpointed(
            DataFrame(
                spark._jsparkSession.createDataFrame(sample_rdd, hashes_jdf.schema()),
                spark,
            )
        )
    )
    matched = (
        source.select("*", key_hash)
        .join(sampled_keys, "_name", "left_semi")
        .dropDuplicates(["_name"])
    )
    return checkpointed(matched.join(sampled_keys, "_name").drop("_name"))


def bin_edges(
    learner: GBTRegressor, examples: DataFrame, expected_weight: float | None = None
) -> list[list[float]]:
    """Return the learner's candidate split thresholds for each feature, in ascending order.

    If ``examples`` comes from :func:`sample_for_bin_edges`, ``expected_weight`` is the sampling fraction
    times the total weight of the full dataset.
    """
    spark = examples.sparkSession
    dataset_utils, metadata_factory, random_forest, strategy_factory = (
        _scala_object(spark, f"org.apache.spark.{name}")
        for name in (
            "ml.util.DatasetUtils",
            "ml.tree.impl.DecisionTreeMetadata",
            "ml.tree.impl.RandomForest",
            "mllib.tree.configuration.Strategy",
        )
    )
    learner._transfer_params_to_java()
    strategy = strategy_factory.defaultStrategy("Regression")
    strategy.setMaxBins(learner.getMaxBins())
    instances = dataset_utils.extractInstances(
        learner._java_obj, examples._jdf, _scala_object(spark, "scala.None")
    )
    metadata = metadata_factory.buildMetadata(instances, strategy, 1, "all")
    if expected_weight is not None:
        sizes = metadata.numFeatures(), EDGE_ROWS, expected_weight
        settings = (getattr(metadata, name)() for name in _TREE_SETTINGS)
        metadata = spark._jvm.org.apache.spark.ml.tree.impl.DecisionTreeMetadata(
            *sizes, *settings
        )
    splits = random_forest.findSplits(instances, metadata, learner.getSeed())
    return [
        [split.threshold() for split in feature_splits] for feature_splits in splits
    ]


def make_feature_sampler(
    spark: SparkSession, features: int, share: float
) -> Callable[[int], Iterator[list[int]]]:
    """Return a function that takes a tree's seed and yields a new random ``share`` of the feature indices for each node."""
    jvm = spark.sparkContext._jvm
    reservoir_sample = _scala_object(
        spark, "org.apache.spark.util.random.SamplingUtils"
    ).reservoirSampleAndCount
    feature_indices = _scala_object(spark, "scala.collection.immutable.Range").apply(
        0, features
    )
    int_class_tag = _scala_object(spark, "scala.reflect.ClassTag").Int()
    random_cls = jvm.java.util.Random
    array_to_string = jvm.java.util.Arrays.toString

    def sample_features(seed: int) -> Iterator[list[int]]:
        rng = random_cls(seed)
        while True:
            sample_and_count = reservoir_sample(
                feature_indices.iterator(),
                math.ceil(share * features),
                rng.nextLong(),
                int_class_tag,
            )
            yield json.loads(array_to_string(sample_and_count._1()))

    return sample_features


def to_gbt_model(
    spark: SparkSession,
    learner: GBTRegressor,
    steps: WeightedTrees,
    edges: Sequence[Sequence[float]],
) -> GBTRegressionModel:
    """Convert trees trained on features binned by ``edges`` into a Spark ML model with the learner's params."""
    jvm = spark.sparkContext._jvm
    new_java_array = learner._new_java_array
    ml = jvm.org.apache.spark.ml
    double = jvm.double
    impurity = jvm.org.apache.spark.mllib.tree.impurity
    leaf_node_cls = ml.tree.LeafNode
    internal_node_cls = ml.tree.InternalNode
    split_cls = ml.tree.ContinuousSplit
    tree_model_cls = ml.regression.DecisionTreeRegressionModel
    variance_calculator_cls = impurity.VarianceCalculator

    def to_java_node(node: Node) -> JavaObject:
        impurity_stats = variance_calculator_cls(
            new_java_array(node.sums[:ROWS].tolist(), double), int(node.sums[ROWS])
        )
        if not node.children:
            return leaf_node_cls(node.value, node.variance, impurity_stats)
        split = split_cls(node.feature, edges[node.feature][node.last_bin])
        return internal_node_cls(
            node.value,
            node.variance,
            node.gain,
            *map(to_java_node, node.children),
            split,
            impurity_stats,
        )

    trees = new_java_array(
        [tree_model_cls(to_java_node(tree), len(edges)) for tree, _ in steps],
        tree_model_cls,
    )
    weights = new_java_array([float(weight) for _, weight in steps], double)
    model = GBTRegressionModel(
        ml.regression.GBTRegressionModel(learner.uid, trees, weights, len(edges))
    )
    return learner._copyValues(model)


def merge_constant_trees(
    spark: SparkSession, model: GBTRegressionModel
) -> GBTRegressionModel:
    """Return a model with the same predictions, with all single-leaf trees merged into one."""
    jvm = spark.sparkContext._jvm
    java_model = model._java_obj
    ml = jvm.org.apache.spark.ml
    weighted_trees = []
    constant = 0.0
    for tree, weight in zip(java_model.trees(), java_model.treeWeights(), strict=True):
        if tree.depth():
            weighted_trees.append((tree, weight))
        else:
            constant += weight * tree.rootNode().prediction()
    tree_model_cls = ml.regression.DecisionTreeRegressionModel
    weighted_trees.append(
        (
            tree_model_cls(
                ml.tree.LeafNode(constant, 0.0, None), java_model.numFeatures()
            ),
            1.0,
        )
    )
    trees, weights = map(
        model._new_java_array,
        zip(*weighted_trees, strict=True),
        (tree_model_cls, jvm.double),
    )
    merged_model = ml.regression.GBTRegressionModel(
        java_model.uid(), trees, weights, java_model.numFeatures()
    )
    return model._copyValues(GBTRegressionModel(merged_model))
