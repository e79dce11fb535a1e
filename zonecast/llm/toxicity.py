"""Toxicity scoring with gradient-boosted trees over a few dense features, calibrated by isotonic regression.

The lexicon is fitted on the same labels as the trees. To prevent target leakage, each training example's
features are computed with an out-of-fold lexicon. One fold is also held out from tree training and used
for calibration.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from zonecast.llm.frames import sample_labelled_texts, or_empty
from zonecast.llm.lexicon import (
    INSULTS,
    SECOND_PERSON,
    Lexicon,
    fit_lexicons,
    is_in_terms,
    deobfuscate_words,
)
from zonecast.llm.words import TokenizedTexts
from zonecast.llm.workers import (
    Batches,
    matrix_to_list_array,
    map_batches,
    map_texts,
    chunk_by_text_size,
)
from zonecast.session import checkpointed

# Trees break ties between splits by feature order, so features that cover all word lists come first.
FEATURES = (
    "hit_density",
    "hits",
    "most_hits_in_a_passage",
    "insult_density",
    "learnt_word_density",
    "learnt_stem_density",
    "second_person_density",
    "hits_near_second_person",
    "capital_rate",
    "shouted_word_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
)
# Window radii, in words on either side of a hit, for the proximity and passage features.
NEAR_WORDS, PASSAGE_WORDS = 5, 50
FOLDS, CALIBRATION_FOLD = 5, 0
_EXAMPLES_PER_TASK = 10_000


def _count_in_window(
    words: TokenizedTexts, centres: np.ndarray, positions: np.ndarray, radius: int
) -> np.ndarray:
    """Count the ``positions`` within ``radius`` words of each centre, without crossing text boundaries."""
    text_indices = words.owners[centres]
    start = np.maximum(centres - radius, words.offsets[text_indices])
    end = np.minimum(centres + radius + 1, words.offsets[text_indices + 1])
    return np.searchsorted(positions, end) - np.searchsorted(positions, start)


def dense_features(
    texts: pa.Array, lexicon: Lexicon, insults: Collection[str] = INSULTS
) -> np.ndarray:
    """Compute one row of ``FEATURES`` per text. A *hit* is a word that matches any of the word lists."""
    raw_words = TokenizedTexts.of(texts)
    words, is_obfuscated = deobfuscate_words(raw_words)
    word_counts = np.maximum(words.counts, 1)
    char_counts = np.maximum(raw_words.total(raw_words.lengths()), 1)

    vocabulary = words.vocabulary
    match_masks = [
        is_in_terms(vocabulary, insults),
        is_in_terms(vocabulary, lexicon.words),
        lexicon.has_stem(vocabulary),
    ]
    hits = np.flatnonzero(np.any(match_masks, axis=0)[words.ids])
    second_person_positions = np.flatnonzero(
        is_in_terms(vocabulary, SECOND_PERSON)[words.ids]
    )
    max_passage_hits = np.zeros(len(texts))
    np.maximum.at(
        max_passage_hits,
        words.owners[hits],
        _count_in_window(words, hits, hits, PASSAGE_WORDS),
    )

    def count_per_text(positions: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners[positions], minlength=len(texts))

    return np.column_stack(
        [
            count_per_text(hits) / word_counts,
            count_per_text(hits),
            max_passage_hits,
            *(
                count_per_text(hits[mask[words.ids[hits]]]) / word_counts
                for mask in match_masks
            ),
            count_per_text(second_person_positions) / word_counts,
            count_per_text(
                hits[
                    _count_in_window(words, hits, second_person_positions, NEAR_WORDS)
                    > 0
                ]
            ),
            raw_words.total(raw_words.characters(r"\p{Lu}")) / char_counts,
            raw_words.total(raw_words.matching(r"^\P{Ll}*\p{Lu}{3}\P{Ll}*$"))
            / word_counts,
            raw_words.total(raw_words.characters(r"\pP\pS")) / char_counts,
            raw_words.total(raw_words.matching("[!?]")) / word_counts,
            raw_words.total(is_obfuscated) / word_counts,
        ]
    )


def _out_of_fold_features(
    examples: DataFrame, lexicons: Sequence[Lexicon], insults: Collection[str]
) -> DataFrame:
    def extract_features(batches: Batches) -> Batches:
        for chunk in chunk_by_text_size(batches):
            for fold in chunk["fold"].unique().to_pylist():
                rows = chunk.filter(pc.equal(chunk["fold"], fold))
                values = matrix_to_list_array(
                    dense_features(rows["text"], lexicons[fold], insults)
                )
                yield rows.select(["key", "fold", "label"]).append_column(
                    "values", values
                )

    features = map_batches(
        examples,
        extract_features,
        "key bigint, fold bigint, label double, values array<double>",
    )
    return features.select(
        "key", "fold", "label", array_to_vector("values").alias("features")
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier: word lists, trees, calibration and the training base rate (``usual_rate``)."""

    usual_rate: float
    stages: PipelineModel | None = None
    lexicon: Lexicon = Lexicon()
    insults: Collection[str] = ()

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        *,
        max_examples: int = 20_000,
        trees: int = 20,
        depth: int = 3,
        insults: Collection[str] = INSULTS,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "toxic",
    ) -> ToxicityModel:
        """Fit the model on at most ``max_examples`` documents labelled toxic (1) or non-toxic (0).

        If either class is missing, the model always predicts the base rate, or 0 if there are no examples.
        If the training or calibration split lacks a class, the trees are fitted on all examples and left
        uncalibrated.
        """
        texts = sample_labelled_texts(
            documents, labels, id_column, text_column, label_column, max_examples
        )
        examples = texts.withColumn("key", xxhash64("text")).withColumn(
            "fold", pmod("key", lit(FOLDS))
        )
        is_holdout = col("fold") == CALIBRATION_FOLD
        class_counts = examples.groupBy("label", is_holdout).count().collect()
        num_examples = sum(row["count"] for row in class_counts)
        base_rate = sum(row["count"] * row.label for row in class_counts) / max(
            num_examples, 1
        )
        if base_rate in (0, 1):
            return cls(base_rate)

        *out_of_fold_lexicons, lexicon = fit_lexicons(examples, FOLDS, base_rate)
        num_partitions = math.ceil(num_examples / _EXAMPLES_PER_TASK)
        fold_features = _out_of_fold_features(examples, out_of_fold_lexicons, insults)
        features = checkpointed(
            fold_features.repartition(num_partitions, "key")
            .coalesce(num_partitions)
            .sortWithinPartitions("key")
        )

        can_calibrate = len(class_counts) == 4
        classifier = GBTClassifier(
            maxIter=trees,
            maxDepth=depth,
            stepSize=0.2,
            maxBins=128,
            minInstancesPerNode=3,
            seed=42,
        )
        stages = [
            classifier.fit(features.where(~is_holdout) if can_calibrate else features)
        ]
        if can_calibrate:
            calibrator = IsotonicRegression(
                featuresCol="probability", featureIndex=1, predictionCol="calibrated"
            )
            stages.append(
                calibrator.fit(stages[0].transform(features.where(is_holdout)))
            )
        return cls(base_rate, PipelineModel(stages), lexicon, insults)

    def score(
        self, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return one row per document with its id and toxicity probability (``score``).

        The score depends only on the text, which is never truncated. Null texts are scored as empty strings,
        which carry no toxicity signal. Duplicate rows and null ids are scored normally.
        """
        if self.stages is None:
            return documents.select(
                id_column, lit(float(self.usual_rate)).alias("score")
            )
        lexicon, insults = self.lexicon, self.insults

        def extract_features(texts: pa.Array) -> list[pa.Array]:
            return [matrix_to_list_array(dense_features(texts, lexicon, insults))]

        texts = documents.select(
            col(id_column).alias("id"), or_empty(text_column).alias("text")
        )
        features = map_texts(
            texts, extract_features, "values array<double>"
        ).withColumn("features", array_to_vector("values"))
        scored = self.stages.transform(features)
        score = (
            col("calibrated")
            if "calibrated" in scored.columns
            else vector_to_array("probability")[1]
        )
        return scored.select(col("id").alias(id_column), score.alias("score"))
