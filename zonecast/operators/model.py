"""The demand model: gradient-boosted trees that minimise absolute error, stored as a Spark ML pipeline.

With absolute loss each tree moves a forecast by at most the learning rate, far too little for a zone
with hundreds of requests and too much for an empty one. The target is therefore the residual from the
recent demand ``level``, divided by a scale factor (``unit``) that grows like count noise. Each row is
weighted by that factor, so the loss is still the absolute error in requests. Scaling is part of the
stored pipeline, which takes unscaled features.

In an idle zone most counts are zero, so the forecast would oscillate around zero with every tree and
never converge. Training counts in these zones are therefore jittered by a fraction of a step, following
Machado and Santos Silva, "Quantiles for counts" (2005). Validation counts are not jittered.
"""

from __future__ import annotations

from contextlib import closing
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, greatest, lit, when, xxhash64

from zonecast.errors import MissingInputError
from zonecast.operators import skew, spark_trees
from zonecast.operators.boosting import (
    Booster,
    WeightedTrees,
    build_binned_blocks,
    error_totals,
)
from zonecast.periods import Period
from zonecast.session import checkpointed, create_literal_df
from zonecast.settings import FeatureSpec, Settings

MODEL_TYPE = "boosted trees"

# Scale factor at a demand level of zero, in requests.
IDLE_UNIT = 3
# Demand level below which a zone is considered idle.
IDLE_LEVEL = 1
# Maximum jitter, in boosting steps. Any value above 0.5 lets the forecast converge.
JITTER_STEPS = 0.6
# Round validation errors to this precision so that summation order cannot affect the best tree count.
ERROR_DIGITS = 11
# Every tree level is a Spark job, so each task processes many binned rows; this many take about 80 MB.
BINNED_TASK_ROWS = 2_000_000
_KEY = ("zone_id", "ts")


def _rescaling(spec: FeatureSpec, unit_deviations: float) -> PipelineModel:
    """Build the feature scaling and assembly stages. Missing demand features are imputed with the level."""
    demand_cols = [
        f"rolling_mean_{window_size}" for window_size in sorted(spec.rolling)
    ]
    demand_cols += [f"lag_{lag}" for lag in sorted(spec.lags)]
    level_expr = f"coalesce({', '.join(demand_cols)}, 0D)"
    scale_expr = f"sqrt({float(unit_deviations) ** 2}D * {level_expr} + {IDLE_UNIT**2})"

    def build_scaled_expr(name: str) -> str:
        if name == demand_cols[0]:
            return level_expr
        if name in demand_cols:
            return f"coalesce(({name} - {level_expr}) / {scale_expr}, 0D)"
        return (
            f"coalesce({name} / {scale_expr}, 0D)"
            if name in spec.history_names
            else name
        )

    input_exprs = ", ".join(
        f"{build_scaled_expr(name)} AS _{name}" for name in spec.names
    )
    return PipelineModel(
        [
            SQLTransformer(
                statement=f"SELECT *, {level_expr} AS _level, {scale_expr} AS _unit, {input_exprs} FROM __THIS__"
            ),
            VectorAssembler(
                inputCols=[f"_{name}" for name in spec.names], outputCol="_inputs"
            ),
        ]
    )


@dataclass(frozen=True)
class DemandModel:
    """A fitted pipeline of feature scaling stages followed by gradient-boosted trees."""

    pipeline: PipelineModel

    @classmethod
    def load(cls, path: str) -> DemandModel:
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model and its training parameters to a new path in Spark ML's native format."""
        self.pipeline.save(path)

    @property
    def trees(self) -> GBTRegressionModel:
        return self.pipeline.stages[-1]

    @property
    def feature_names(self) -> list[str]:
        return [
            name.removeprefix("_") for name in self.pipeline.stages[-2].getInputCols()
        ]

    def first_trees(self, num_trees: int) -> DemandModel:
        """Return a copy truncated to the first ``num_trees`` trees. PySpark has no API for this."""
        java_model = self.trees._java_obj
        jvm = SparkSession.active().sparkContext._jvm
        trees = java_model.trees()[:num_trees]
        weights = java_model.treeWeights()[:num_trees]
        truncated = jvm.org.apache.spark.ml.regression.GBTRegressionModel(
            java_model.uid(), trees, weights, java_model.numFeatures()
        )
        gbt_model = self.trees._copyValues(GBTRegressionModel(truncated))
        return DemandModel(PipelineModel([*self.pipeline.stages[:-1], gbt_model]))

    @cached_property
    def _serving(self) -> PipelineModel:
        """An equivalent pipeline with constant trees merged, so inference need not evaluate each one."""
        return PipelineModel(
            [
                *self.pipeline.stages[:-1],
                spark_trees.merge_constant_trees(SparkSession.active(), self.trees),
            ]
        )

    def forecast(
        self, features_df: DataFrame, output_col: str = "forecast"
    ) -> DataFrame:
        """Add a non-negative forecast column to a batch or streaming DataFrame. No rows are dropped."""
        demand = greatest(col("_level") + col("_unit") * col("_correction"), lit(0.0))
        return self._serving.transform(features_df).select(
            *features_df.columns, demand.alias(output_col)
        )

    def importances(self) -> list[tuple[str, float]]:
        """Return each feature's share of the total split gain in descending order, breaking ties by name."""
        importances = zip(
            self.feature_names,
            self.trees.featureImportances.toArray().tolist(),
            strict=True,
        )
        return sorted(importances, key=lambda item: (-item[1], item[0]))


def _build_regressor(boosting: Boosting) -> GBTRegressor:
    """Map the boosting settings to a Spark ML regressor, whose parameters are saved with the model."""
    return GBTRegressor(
        featuresCol="_inputs",
        labelCol="_target",
        weightCol="_unit",
        predictionCol="_correction",
        lossType="absolute",
        maxIter=boosting.max_trees,
        maxDepth=boosting.max_depth,
        stepSize=boosting.learning_rate,
        featureSubsetStrategy=str(float(boosting.feature_share)),
        minInstancesPerNode=boosting.min_leaf_rows,
        minWeightFractionPerNode=1 / boosting.max_leaves,
        minInfoGain=boosting.min_split_gain,
        seed=boosting.seed,
    )


class Trainer:
    """Fits models on a training and an optional validation period, reusing the prepared data across fits.

    Rows are partitioned and sorted by key, binned and checkpointed. A model therefore depends on no data
    outside the two periods, and the many jobs of a fit survive the loss of an executor.
    """

    def __init__(
        self,
        examples_df: DataFrame,
        settings: Settings,
        train_period: Period,
        validation_period: Period | None = None,
    ) -> None:
        self.boosting = settings.boosting
        is_validation = (
            validation_period.contains("ts") if validation_period else lit(False)
        )
        filtered_df = examples_df.where(train_period.contains("ts") | is_validation)
        self.train_rows, self.validation_rows = filtered_df.agg(
            count_if(~is_validation), count_if(is_validation)
        ).first()
        if not self.train_rows:
            raise MissingInputError(f"no examples to train on in {train_period}")

        total_rows = self.train_rows + self.validation_rows
        self._sorting_tasks = skew.task_count(
            examples_df.sparkSession, total_rows, skew.MAX_TASK_ROWS
        )
        self._tasks = skew.task_count(
            examples_df.sparkSession, total_rows, BINNED_TASK_ROWS
        )

        self._rescaling = _rescaling(settings.features, self.boosting.unit_deviations)
        scaler, assembler = self._rescaling.stages
        self._inputs = assembler.getInputCols()
        self._rows = scaler.transform(filtered_df).withColumn(
            "_held_out", is_validation
        )
        self._prepared = self._prepare(self.boosting)

    def require_validation(self) -> None:
        if not self.validation_rows:
            raise MissingInputError("no validation examples to measure the error on")

    def labelled(self, boosting: Boosting) -> DataFrame:
        """Return the examples with features (``_inputs``), jittered label (``_target``) and weight (``_unit``)."""
        sorted_df = (
            self._with_targets(boosting)
            .repartition(self._sorting_tasks, *_KEY)
            .sortWithinPartitions(*_KEY)
        )
        return self._assembled(sorted_df)

    def _assembled(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_inputs", array_to_vector(array(*self._inputs)))

    def _with_targets(self, boosting: Boosting) -> DataFrame:
        """Add the ``_target`` column to the examples, preserving their stored order."""
        skip_jitter = col("_held_out") | (col("_level") >= IDLE_LEVEL)
        noise = when(skip_jitter, 0.0).otherwise(xxhash64("zone_id", "ts") / 2.0**63)
        target = (col("demand") - col("_level")) / col(
            "_unit"
        ) + JITTER_STEPS * boosting.learning_rate * noise
        return self._rows.withColumn("_target", target)

    def fit(self, **overrides: float) -> DemandModel:
        """Fit a model and truncate it at the lowest validation error. Without validation rows, keep all trees.

        ``overrides`` replace individual boosting settings, such as ``max_depth``.
        """
        if not self.validation_rows:
            return self.grow(**overrides)
        model, _, best_iteration = self._grow_patiently(**overrides)
        return model.first_trees(best_iteration)

    def grow(self, **overrides: float) -> DemandModel:
        """Fit exactly ``max_trees`` trees on the training rows."""
        boosting = replace(self.boosting, **overrides)
        bin_edges, blocks_df = self._prepared_for(boosting)
        with closing(self._booster(bin_edges, blocks_df, boosting)) as booster:
            return self._model(booster.grow_to(boosting.max_trees), bin_edges, boosting)

    def validation_curve(self) -> DataFrame:
        """Return the validation MAE after each tree, stopping after ``patience`` trees without improvement."""
        self.require_validation()
        _, errors, best_iteration = self._grow_patiently()
        curve = [
            {
                "trees": iteration,
                "val_rows": self.validation_rows,
                "val_mae": error,
                "is_best": iteration == best_iteration,
            }
            for iteration, error in enumerate(errors, start=1)
        ]
        schema = "trees int, val_rows bigint, val_mae double, is_best boolean"
        return create_literal_df(self._rows.sparkSession, curve, schema)

    def _grow_patiently(
        self, **overrides: float
    ) -> tuple[DemandModel, list[float], int]:
        """Fit with early stopping and return the untruncated model, validation errors and best tree count.

        Training runs ``patience`` trees past the best iteration and is extended whenever the error improves.
        """
        boosting = replace(self.boosting, **overrides)
        best_iteration = 1
        errors = []
        bin_edges, blocks_df = self._prepared_for(boosting)
        validation_df = blocks_df.where("held_out")
        with closing(self._booster(bin_edges, blocks_df, boosting)) as booster:
            while True:
                num_trees = (
                    best_iteration + boosting.patience
                    if boosting.patience >= 0
                    else boosting.max_trees
                )
                weighted_trees = booster.grow_to(min(num_trees, boosting.max_trees))
                totals = error_totals(validation_df, weighted_trees, known=len(errors))
                errors += [
                    round(total / self.validation_rows, ERROR_DIGITS)
                    for total in totals
                ]
                best_iteration, last_iteration = find_early_stopping_point(
                    errors, boosting.patience
                )
                if (
                    last_iteration - best_iteration == boosting.patience
                    or last_iteration == boosting.max_trees
                ):
                    return (
                        self._model(weighted_trees, bin_edges, boosting),
                        errors,
                        best_iteration,
                    )

    def _edges(self, boosting: Boosting) -> list[list[float]]:
        """Compute Spark ML's bin edges for the :meth:`labelled` training rows."""
        regressor = _build_regressor(boosting)
        fraction = spark_trees.EDGE_ROWS / self.train_rows
        sorted_df = self.labelled(boosting).where("NOT _held_out")
        if fraction >= 1:
            return spark_trees.bin_edges(regressor, sorted_df)
        unsorted_df = (
            self._with_targets(boosting)
            .where("NOT _held_out")
            .select(*_KEY, "_unit", "_target", *self._inputs)
        )
        sample_df = spark_trees.sample_for_bin_edges(
            boosting.seed, sorted_df, unsorted_df, _KEY, fraction
        )
        return spark_trees.bin_edges(
            regressor,
            self._assembled(sample_df),
            fraction * unsorted_df.agg(F.sum("_unit")).first()[0],
        )

    def _prepare(self, boosting: Boosting) -> tuple[list[list[float]], DataFrame]:
        """Return each feature's bin edges, computed from the training rows, and all rows as binned blocks."""
        labelled_df = self._with_targets(boosting)
        bin_edges = self._edges(boosting)
        feature_cols = (col(name).cast("double") for name in self._inputs)
        blocks_df = build_binned_blocks(
            labelled_df.select(*_KEY, "_held_out", "_unit", "_target", *feature_cols),
            bin_edges,
            self._sorting_tasks,
        )
        return bin_edges, checkpointed(blocks_df).coalesce(self._tasks)

    def _prepared_for(self, boosting: Boosting) -> tuple[list[list[float]], DataFrame]:
        """Reuse the prepared data unless the seed (affects bin edges) or learning rate (affects jitter) differs."""
        can_reuse = (boosting.seed, boosting.learning_rate) == (
            self.boosting.seed,
            self.boosting.learning_rate,
        )
        return self._prepared if can_reuse else self._prepare(boosting)

    def _booster(
        self, bin_edges: list[list[float]], blocks_df: DataFrame, boosting: Boosting
    ) -> Booster:
        feature_sampler = spark_trees.make_feature_sampler(
            blocks_df.sparkSession, len(self._inputs), boosting.feature_share
        )
        return Booster(
            blocks_df.where(~col("held_out")),
            self.train_rows,
            1 + max(map(len, bin_edges)),
            boosting,
            feature_sampler,
        )

    def _model(
        self,
        weighted_trees: WeightedTrees,
        bin_edges: list[list[float]],
        boosting: Boosting,
    ) -> DemandModel:
        gbt_model = spark_trees.to_gbt_model(
            self._rows.sparkSession,
            _build_regressor(boosting),
            weighted_trees,
            bin_edges,
        )
        return DemandModel(PipelineModel([*self._rescaling.stages, gbt_model]))


def find_early_stopping_point(errors: list[float], patience: int) -> tuple[int, int]:
    """Return the tree count with the lowest error (earliest on ties) and the count at which training stops."""
    best_iteration = 1
    for iteration, error in enumerate(errors, start=1):
        if error < errors[best_iteration - 1]:
            best_iteration = iteration
        if iteration - best_iteration == patience:
            return best_iteration, iteration
    return best_iteration, len(errors)
