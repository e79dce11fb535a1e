"""Queries that run the corpus operators with production settings on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    struct,
    xxhash64,
)

from zonecast.llm.decontamination import ContainmentSearch
from zonecast.llm.encoding import resolve_tokenizer_path
from zonecast.llm.frames import LookupTable
from zonecast.llm.licences import LicenceScanner
from zonecast.llm.mixing import SourceMix, cyclic_weights, word_count
from zonecast.llm.neighbours import NeighbourIndex
from zonecast.llm.quality import QualityFilter, QualityModel
from zonecast.llm.simhash import SimHash
from zonecast.llm.token_store import TokenStore
from zonecast.llm.toxicity import ToxicityModel
from zonecast.llm.urls import ALLOW, BLOCK, Rule, classify_urls, extract_path
from zonecast.session import checkpointed
from zonecast.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
LABELS = Table("labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"})
BENCHMARK = Table("benchmark", {"item_id": "bigint", "text": "string"})
PAGES = Table("pages", {"page_id": "bigint", "url": "string"})
EMBEDDINGS = Table("embeddings", {"vec_id": "bigint", "embedding": "array<double>"})
CONVERSATIONS = Table(
    "conversations",
    {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"},
)
_TEXTS = DOCUMENTS.only("doc_id", "text")

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)
NEAR_DUPLICATE_DETECTOR = SimHash(shingle_words=3, max_distance=3)
BENCHMARK_SEARCH = ContainmentSearch(shingle_words=5, threshold=0.8)
WEIGHT_CYCLE = (5, 2, 1)
TOKENIZER, END_ID = "byte_bpe_50k.json", 2
HOLDOUT_MODULUS = 5
NEIGHBOURS, QUERY_ONE_IN = 5, 50


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to host reputation.

    Pages are joined to labels on the document id that ends the URL path. Low-quality or toxic pages count as bad.
    """
    pages = PAGES.read(spark, data_dir)
    labels = LABELS.read(spark, data_dir)
    doc_id = regexp_extract(
        extract_path("url"), r"/([0-9]+)(?:\.html?|/)?$", 1
    ).try_cast("long")
    is_bad = (col("quality") == 0) | (col("toxic") == 1)
    outcomes = (
        pages.withColumn("doc_id", doc_id)
        .join(labels, "doc_id")
        .select("url", is_bad.alias("bad"))
    )
    return classify_urls(pages, outcomes, URL_RULES)


def stored_token_digests(documents: DataFrame, root: str | None = None) -> DataFrame:
    """Write the documents to a token store, read them back through the index, and return a digest of each."""
    store = TokenStore.write(documents, resolve_tokenizer_path(TOKENIZER), END_ID, root)
    stored_df = store.read(store.keys(), packed=True)
    return stored_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"), "copy"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all documents as token ids, and return each one's offset, length and checksum from the files."""
    return stored_token_digests(_TEXTS.read(spark, data_dir))


def fit_quality_filter(documents: DataFrame, data_dir: str) -> QualityFilter:
    """Fit a filter on the labelled documents. They have no URL, so source and language act as host and path."""
    labels = LABELS.only("doc_id", "quality").read(documents.sparkSession, data_dir)
    return QualityFilter(
        QualityModel.fit(documents, labels), host="source", path="lang"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its text and origin, and flag whether to keep it."""
    documents = DOCUMENTS.only("doc_id", "text", "lang", "source").read(spark, data_dir)
    return fit_quality_filter(documents, data_dir).scores(documents)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items each document contains."""
    return BENCHMARK_SEARCH.report(
        _TEXTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources by weight, and count the words each document contributes to the mix.

    Returns one row per input row, including duplicates and rows with a null id.
    """
    documents = DOCUMENTS.only("doc_id", "text", "source").read(spark, data_dir)
    key_and_size = xxhash64("doc_id", "text").alias("key"), word_count("text").alias(
        "size"
    )
    # Checkpoint so that the generated row ids stay stable across task retries.
    sizes_df = checkpointed(
        documents.select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            "source",
            *key_and_size
        )
    )
    mix = SourceMix(
        sizes_df,
        cyclic_weights(sizes_df, WEIGHT_CYCLE),
        size=col("size"),
        key=col("key"),
    )

    contributions = sizes_df.withColumn("taken", lit(0)).unionByName(
        mix.apply(sizes_df).withColumn("taken", col("size"))
    )
    totals = contributions.groupBy(
        "row", "doc_id", "size", struct("source").alias("origin")
    ).agg(F.sum("taken").alias("taken"))
    sources = LookupTable(
        mix.sources().select(struct("source").alias("origin"), "source_size", "target")
    )
    return sources.onto(totals, ["origin"], spread_by="row").select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    return NEAR_DUPLICATE_DETECTOR.components(_TEXTS.read(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A fifth of the labels is held out for evaluation."""
    documents = _TEXTS.read(spark, data_dir)
    labels = LABELS.only("doc_id", "toxic").read(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % HOLDOUT_MODULUS == 0
    scores = ToxicityModel.fit(documents, labels.where(~held_out)).score(documents)
    predicted = (col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of every fiftieth embedding."""
    embeddings = EMBEDDINGS.read_as_stored(spark, data_dir)
    return NeighbourIndex(embeddings, NEIGHBOURS).search(
        embeddings.where(col("vec_id") % QUERY_ONE_IN == 0)
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licence families from the licence notices in each document."""
    return LicenceScanner.fit(spark).scan(_TEXTS.read(spark, data_dir))
