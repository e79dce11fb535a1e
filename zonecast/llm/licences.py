"""Detect licence notices with a paragraph classifier, using DataFrame functions only.

A multinomial logistic regression over word unigrams and bigrams predicts a paragraph's licence family. Its
confidence is calibrated on held-out examples, and below a threshold the paragraph is ``unknown``. A
prediction is confirmed only if the paragraph also contains most n-grams of one of that family's templates.

The model is a small table of n-gram weights that is broadcast-joined to the n-grams of every paragraph, so
only the few in-vocabulary n-grams are shuffled.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_intersect,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    exp,
    explode,
    from_json,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from zonecast.llm.frames import (
    LookupTable,
    bounded_sample,
    or_empty,
    row_key,
    sigmoid,
    deterministic_uniform,
)
from zonecast.llm.licence_notices import UNKNOWN, labelled_paragraphs
from zonecast.session import checkpointed, create_literal_df

# A paragraph ends at a blank line, or with a line that ends a sentence. Wrapped lines stay together.
PARAGRAPH_BREAK = r"\n(?:\s*\n|(?<=[.!?]\r?\n))"
# Function words and single digits. N-grams made up entirely of these are excluded from the features.
STOP_WORDS = (
    "a an and any are as at be by c can for from has have in is it its los not of on one or that the this to v "
    "was we with you 0 1 2 3 4"
).split()

# Augment each example with random n-gram dropout to simulate edits and alternative wordings.
VARIANTS = 8
CALIBRATION_VARIANTS = 2
DROPOUT = 0.12
_MAX_LOG_ODDS = 30.0


def _ngrams(paragraphs: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode ``text`` into one lowercase ``gram`` per unigram and bigram, normalising "licence" to "license"."""
    normalised = replace(lower("text"), lit("licenc"), lit("licens"))
    tokenized = paragraphs.select(
        *keep_columns,
        regexp_extract_all(normalised, lit(r"[\p{L}\p{N}]+"), 0).alias("words"),
    )
    # Unlike posexplode, posexplode_outer does not make Spark tokenize each text again to filter out empty arrays.
    words = tokenized.select("*", posexplode_outer("words").alias("place", "word"))
    bigram = concat("word", lit(" "), get("words", col("place") + 1))
    return words.select(
        *keep_columns, explode(array("word", bigram)).alias("gram")
    ).where(col("gram").isNotNull())


def _predict_family(logits: Column) -> tuple[Column, Column]:
    """Return the index and one-vs-rest log odds of the most likely family, excluding ``unknown`` at index 0."""
    max_logit = array_max(F.slice(logits, 2, size(logits)))
    odds_against = aggregate(
        logits, lit(-1.0), lambda acc, logit: acc + exp(logit - max_logit)
    )
    family_index = array_position(F.slice(logits, 2, size(logits)), max_logit).cast(
        "int"
    )
    return family_index, least(-log(odds_against), lit(_MAX_LOG_ODDS))


@dataclass(frozen=True)
class LicenceScanner:
    """A fitted classifier. ``weights`` has a row per n-gram and ``templates`` one per family; both are bounded."""

    families: list[str]
    weights: DataFrame
    intercepts: list[float]
    calibration: tuple[float, float]
    templates: DataFrame

    @classmethod
    def fit(
        cls,
        spark: SparkSession,
        extra_examples: DataFrame | None = None,
        *,
        max_examples: int = 20_000,
        max_features: int = 20_000,
    ) -> LicenceScanner:
        """Train on the built-in notices plus at most ``max_examples`` extra rows of ``family`` and ``text``.

        ``extra_examples`` may add new families, or negatives labelled ``unknown``. Rows with a null are dropped.
        """
        examples = create_literal_df(
            spark,
            labelled_paragraphs(),
            "family string, text string, is_template boolean",
        )
        if extra_examples is not None:
            sample = bounded_sample(
                extra_examples.select("family", "text").dropna().distinct(),
                "text",
                max_examples,
            )
            examples = examples.unionByName(
                sample.withColumn("is_template", col("family") != UNKNOWN)
            )
        ngrams = _ngrams(
            examples.withColumn("key", xxhash64("text")), "key", "family", "is_template"
        )
        ngrams = ngrams.where(
            size(array_except(split("gram", " "), lit(STOP_WORDS))) > 0
        )
        ngram_sets = ngrams.groupBy("key", "family", "is_template").agg(
            sort_array(collect_set("gram")).alias("grams")
        )
        ngram_sets = checkpointed(
            ngram_sets.coalesce(1).sortWithinPartitions("key", "family")
        )

        family_counts = dict(ngram_sets.groupBy("family").count().collect())
        families = [UNKNOWN, *sorted(set(family_counts) - {UNKNOWN})]
        ngram_counts = (
            ngram_sets.select(explode("grams").alias("gram")).groupBy("gram").count()
        )
        vocabulary = [
            row.gram
            for row in ngram_counts.orderBy(desc("count"), "gram")
            .limit(max_features)
            .collect()
        ]

        variant = col("variant")
        label = (array_position(lit(families), col("family")) - 1).cast("int")
        retained_ngrams = F.filter(
            "grams",
            lambda gram: (variant == 0)
            | (deterministic_uniform("key", variant, gram) >= DROPOUT),
        )
        augmented = ngram_sets.withColumn(
            "variant", explode(sequence(lit(-CALIBRATION_VARIANTS), lit(VARIANTS - 1)))
        )
        # Upweight families with few examples to offset class imbalance.
        class_weight = get(
            lit([family_counts[family] ** -0.5 for family in families]), label
        )
        augmented = augmented.withColumns(
            {"grams": retained_ngrams, "label": label, "weight": class_weight}
        )
        vectors = CountVectorizerModel.from_vocabulary(
            vocabulary, "grams", "features", binary=True
        ).transform(augmented)

        estimator = LogisticRegression(
            family="multinomial", weightCol="weight", standardization=False
        )
        model = (
            estimator.setRegParam(1e-4).setMaxIter(60).fit(vectors.where(variant >= 0))
        )
        family_index, log_odds = _predict_family(col("logits"))
        held_out = model.transform(vectors.where(variant < 0)).withColumn(
            "logits", vector_to_array("rawPrediction")
        )
        calibration_df = held_out.select(
            (family_index == col("label")).cast("int").alias("label"),
            array_to_vector(array(log_odds)).alias("features"),
        )
        platt_model = LogisticRegression(regParam=1e-3, maxIter=20).fit(calibration_df)

        coefficients = zip(
            vocabulary,
            model.coefficientMatrix.toArray().T.round(6).tolist(),
            strict=True,
        )
        weights = [{"gram": gram, "weights": values} for gram, values in coefficients]
        vocab_ngrams = array_intersect(
            "grams", from_json(lit(json.dumps(vocabulary)), "array<string>")
        )
        templates = (
            ngram_sets.where("is_template")
            .groupBy("family")
            .agg(collect_set(vocab_ngrams).alias("templates"))
        )
        return cls(
            families,
            checkpointed(
                create_literal_df(spark, weights, "gram string, weights array<double>")
            ),
            model.interceptVector.toArray().round(6).tolist(),
            (
                round(float(platt_model.coefficients[0]), 6),
                round(platt_model.intercept, 6),
            ),
            checkpointed(templates),
        )

    def notices(
        self,
        documents: DataFrame,
        *,
        min_confidence: float = 0.5,
        min_similarity: float = 0.75,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Return the paragraphs classified as licence notices, flagged as ``confirmed`` if they match a template.

        Each has its document's ``row`` key, a zero-based ``paragraph`` index, the ``family``, the calibrated
        ``confidence``, and ``similarity``, the largest fraction of a template's n-grams that it contains.
        """
        texts = documents.select(
            row_key(id_column, text_column).alias("row"),
            or_empty(text_column).alias("whole"),
        )
        paragraphs = texts.select(
            "row",
            posexplode(split("whole", PARAGRAPH_BREAK)).alias("paragraph", "text"),
        )
        vocab_ngrams = _ngrams(paragraphs, "row", "paragraph").join(
            broadcast(self.weights), "gram", "left_semi"
        )
        ngram_sets = vocab_ngrams.groupBy("row", "paragraph").agg(
            sort_array(collect_set("gram")).alias("grams")
        )
        features = ngram_sets.select("row", "paragraph", explode("grams").alias("gram"))

        logits = array(
            *(
                F.sum(col("weights")[i]) + intercept
                for i, intercept in enumerate(self.intercepts)
            )
        )
        grouped_weights = features.join(broadcast(self.weights), "gram").groupBy(
            "row", "paragraph"
        )
        family_index, log_odds = _predict_family(col("logits"))
        slope, offset = self.calibration
        predictions = grouped_weights.agg(
            logits.alias("logits"), collect_list("gram").alias("grams")
        ).withColumns(
            {
                "family": get(lit(self.families), family_index),
                "confidence": sigmoid(slope * log_odds + offset),
            }
        )

        def compute_containment(template: Column) -> Column:
            return size(array_intersect(template, "grams")) / greatest(
                size(template), lit(1)
            )

        candidates = predictions.where(col("confidence") >= min_confidence).join(
            broadcast(self.templates), "family"
        )
        similarity = array_max(transform("templates", compute_containment)).alias(
            "similarity"
        )
        notices = candidates.select(
            "row", "paragraph", "family", "confidence", similarity
        )
        return notices.withColumn("confirmed", col("similarity") >= min_similarity)

    def scan(
        self,
        documents: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        **thresholds: float,
    ) -> DataFrame:
        """Return one row per document with its id, all confirmed ``families``, and its first confirmed notice.

        That notice supplies ``licence``, ``confidence``, ``similarity`` and ``paragraph``. Documents without one,
        including null or empty texts, get the licence ``unknown``, no families and nulls for the rest. Texts are
        not truncated. Duplicate rows and rows with a null or duplicate id are each classified by their own text,
        and other columns are ignored. See :meth:`notices` for the ``thresholds``.
        """
        notices = self.notices(
            documents, id_column=id_column, text_column=text_column, **thresholds
        )
        first_notice = F.min(
            struct("paragraph", "family", "confidence", "similarity")
        ).alias("first")
        families = sort_array(collect_set("family")).alias("families")
        licence_lookup = LookupTable(
            notices.where("confirmed").groupBy("row").agg(first_notice, families)
        )
        row_keys = documents.select(row_key(id_column, text_column).alias("row"))
        return licence_lookup.onto(row_keys, ["row"], spread_by="row").select(
            col("row.id").alias(id_column),
            coalesce("first.family", lit(UNKNOWN)).alias("licence"),
            coalesce("families", array()).alias("families"),
            "first.confidence",
            "first.similarity",
            "first.paragraph",
        )
