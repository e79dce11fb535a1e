"""Document quality scoring that combines a text classifier with a site-level prior.

A logistic regression scores each text. Its probabilities are summed per host and per path within the host,
and shrunk towards the host and corpus rates. A document's prior comes from the *other* documents under its
path (leave-one-out). The prior decides borderline texts, while confident predictions hold on any site.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    log,
    when,
    xxhash64,
)

from zonecast.llm import shrinkage
from zonecast.llm.frames import (
    LookupTable,
    sample_labelled_texts,
    or_empty,
    row_key,
    sigmoid,
)
from zonecast.llm.words import TokenizedTexts
from zonecast.llm.workers import matrix_to_list_array, map_texts
from zonecast.session import checkpointed

WORD_BUCKETS = 512
# Ratios are smoothed as if each text had this many extra plain words, so very short texts are weak evidence.
PLAIN_WORDS, PLAIN_WORD_LENGTH = 10, 5
LONG_WORD = 25
# Site priors are clipped to [1 - MAX_PRIOR, MAX_PRIOR].
MAX_PRIOR = 0.999
_EXAMPLES_PER_TASK = 5_000


def _count_repeated_trigrams(words: TokenizedTexts) -> np.ndarray:
    """Count, for each text, the word trigrams that repeat an earlier trigram in that text."""
    hashes = words.hashes[words.ids]
    text_indices = words.owners
    trigram_hashes = (hashes[:-2] + 3 * hashes[1:-1] + 9 * hashes[2:]) >> 24
    keys = np.sort(
        (text_indices[2:].astype(np.uint64) << 40 | trigram_hashes)[
            text_indices[:-2] == text_indices[2:]
        ]
    )
    return np.bincount(
        (keys[1:][keys[1:] == keys[:-1]] >> 40).astype(np.int64),
        minlength=len(words.counts),
    )


def text_features(words: TokenizedTexts) -> np.ndarray:
    """Return a row per text: ratios of unusual characters, unusual words and repeats, then hashed word frequencies."""
    lengths = words.lengths()
    num_texts = len(words.counts)
    word_counts = words.counts + PLAIN_WORDS
    char_counts = words.total(lengths) + PLAIN_WORDS * PLAIN_WORD_LENGTH
    repeats_previous_word = (np.diff(words.ids, prepend=-1) == 0) & (
        np.diff(words.owners, prepend=-1) == 0
    )
    ratios = [
        words.total(words.characters(r"\p{Lu}")) / char_counts,
        words.total(words.characters(r"\pN")) / char_counts,
        words.total(lengths - words.characters(r"\pL\pM\pN.,;:?'’\x22()-"))
        / char_counts,
        words.total(words.matching(r"[\pP\pS]{2}")) / word_counts,
        words.total(~words.matching(r"\pL")) / word_counts,
        words.total(lengths >= LONG_WORD) / word_counts,
        words.per_text(repeats_previous_word) / word_counts,
        _count_repeated_trigrams(words) / word_counts,
    ]
    bins = (
        words.owners.astype(np.int64) * WORD_BUCKETS
        + (words.hashes % WORD_BUCKETS).astype(np.int64)[words.ids]
    )
    frequencies = (
        np.bincount(bins, minlength=num_texts * WORD_BUCKETS).reshape(
            num_texts, WORD_BUCKETS
        )
        / word_counts[:, None]
    )
    return np.column_stack([*ratios, frequencies]).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """A text classifier, with the base log odds of a good document in its training set.

    Without ``weights`` the model is untrained and gives every text even odds.
    """

    weights: np.ndarray | None = None
    intercept: float = 0.0
    base_log_odds: float = 0.0

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        *,
        max_examples: int = 20_000,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "quality",
    ) -> QualityModel:
        """Train on at most ``max_examples`` documents labelled good (1) or bad (0); both classes are needed."""
        texts = sample_labelled_texts(
            documents, labels, id_column, text_column, label_column, max_examples
        )
        keyed_df = texts.withColumn("key", xxhash64("text"))
        features_df = map_texts(
            keyed_df,
            lambda batch: [
                matrix_to_list_array(text_features(TokenizedTexts.of(batch)))
            ],
            "shares array<float>",
        )
        num_tasks = math.ceil(max_examples / _EXAMPLES_PER_TASK)
        train_df = checkpointed(
            features_df.repartition(num_tasks, "key")
            .coalesce(num_tasks)
            .sortWithinPartitions("key")
        )
        num_good, num_bad = train_df.agg(
            count_if(col("label") == 1), count_if(col("label") == 0)
        ).first()
        if not num_good or not num_bad:
            return cls()
        # All features are ratios. Without standardisation, rare words need large weights, which the penalty prevents.
        estimator = LogisticRegression(regParam=1e-5, standardization=False, maxIter=60)
        model = estimator.fit(
            train_df.select("label", array_to_vector("shares").alias("features"))
        )
        return cls(
            model.coefficients.toArray(), model.intercept, math.log(num_good / num_bad)
        )

    def log_odds(self, texts: pa.Array) -> list[pa.Array]:
        """Return the log odds that each text is good, or null for a text with no words."""
        words = TokenizedTexts.of(texts)
        margins = (
            np.zeros(len(texts))
            if self.weights is None
            else (text_features(words) * self.weights).sum(axis=1)
        )
        return [pa.array(margins + self.intercept, mask=words.counts == 0)]


@dataclass(frozen=True)
class QualityFilter:
    """Keeps the documents whose posterior probability of being good is at least ``threshold``.

    ``host`` and ``path`` identify a document's site; for web pages use the URL's host and first path
    segment. Null and empty values form their own group. A null text, or one with no words, scores 0 and
    does not affect the site prior. Texts are not truncated. Duplicate rows each count towards their site
    and get the same result, rows with a null or duplicate id are each scored on their own text, and other
    columns are ignored. An untrained model keeps every text with at least one word.
    """

    model: QualityModel
    host: str | Column
    path: str | Column
    threshold: float = 0.5
    id_column: str = "doc_id"
    text_column: str = "text"

    def scores(self, documents: DataFrame) -> DataFrame:
        """Return one row per document: its id, ``text_score``, ``site_prior``, the combined ``score`` and ``keep``."""
        scored_df = self._judged(documents)
        return scored_df.select(
            col("row.id").alias(self.id_column),
            "text_score",
            "site_prior",
            "score",
            "keep",
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return the documents that pass the filter, with all their columns."""
        rejected = LookupTable(
            self._judged(documents).where(~col("keep")).select("row").distinct()
        )
        return rejected.remove_from(documents, self._row())

    def _row(self) -> Column:
        return row_key(self.id_column, self.text_column, self.host, self.path)

    def _judged(self, documents: DataFrame) -> DataFrame:
        texts = documents.select(
            self._row().alias("row"),
            or_empty(self.host).alias("host"),
            or_empty(self.path).alias("path"),
            or_empty(self.text_column).alias("text"),
        )
        scored_df = checkpointed(
            map_texts(texts, self.model.log_odds, "log_odds double")
        )
        scored_df = scored_df.withColumn("text_score", sigmoid(col("log_odds")))
        outcomes = scored_df.dropna(subset="log_odds").withColumns(
            {"trials": lit(1), "hits": col("text_score")}
        )
        site_posteriors = LookupTable(
            shrinkage.compute_posteriors(outcomes, ["host", "path"]).drop(
                "trials", "hits"
            )
        )

        leave_one_out_rate = (col("rate") * col("certainty") - col("text_score")) / (
            col("certainty") - 1
        )
        # Round so that the result does not depend on the order in which a site's scores were summed.
        clipped_prior = F.round(
            least(greatest(leave_one_out_rate, lit(1 - MAX_PRIOR)), lit(MAX_PRIOR)), 6
        )
        prior = col("site_prior")
        score = sigmoid(
            col("log_odds") - self.model.base_log_odds + log(prior / (1 - prior))
        )
        return (
            site_posteriors.onto(scored_df, ["host", "path"], spread_by="row")
            .withColumn("site_prior", when(col("log_odds").isNotNull(), clipped_prior))
            .withColumn("score", coalesce(score, lit(0.0)))
            .withColumn("keep", col("score") >= self.threshold)
        )
