"""Convert raw documents to training token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage consumes the previous stage's output. Results are checkpointed to Parquet, so losing an
executor only requires recomputing the current stage.
"""

from pyspark.sql import DataFrame, SparkSession

from zonecast.llm import queries
from zonecast.llm.mixing import SourceMix, cyclic_weights
from zonecast.sources.workspace import Workspace


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return queries.fit_quality_filter(docs, sf_dir).apply(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each group of SimHash near duplicates."""
    return queries.NEAR_DUPLICATE_DETECTOR.deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return queries.BENCHMARK_SEARCH.decontaminate(
        docs, queries.BENCHMARK.read(spark, sf_dir)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Copies retain the original document ID."""
    return SourceMix(docs, cyclic_weights(docs, queries.WEIGHT_CYCLE)).apply(docs)


def store_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Write all rows, including copies, to a token store and return digests computed from the stored files."""
    return queries.stored_token_digests(docs, root)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_ids", store_token_ids),
]


def run(spark: SparkSession, sf_dir: str, store_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    The token store is written to ``store_dir``. By default it goes to a new directory under the shared
    directory, as the stage outputs do.
    """
    workspace = Workspace(spark)
    docs = queries.DOCUMENTS.read_as_stored(spark, sf_dir)
    for name, stage in STAGES:
        options = {"root": store_dir} if stage is store_token_ids else {}
        docs = workspace.write(name, stage(spark, docs, sf_dir, **options))
    return docs
