"""Synthetic text data for the corpus operator tests."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SYLLABLES = (
    "ba be bi bo da de di do ka ke ki ko la le li lo ma me mi mo na ne ré sü".split()
)
_VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ["", *_SYLLABLES[:4]]
]
# Names that the operators use for internal helper columns.
CONFLICTING_COLUMN_NAMES = [
    "id",
    "row",
    "KEY",
    "score",
    "size",
    "print",
    "leaf",
    "mix_source",
    "mix_copy",
    "features",
    "window",
    "a.b",
]


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    sentences = (
        rng.choices(_VOCABULARY, k=min(10, num_words - start))
        for start in range(0, num_words, 10)
    )
    return " ".join(" ".join(sentence).capitalize() + "." for sentence in sentences)


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns to test for column name collisions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
    return (
        spark.createDataFrame(arrow_table)
        .repartition(3)
        .withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})
    )


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "Pandas", "Arrow"))
