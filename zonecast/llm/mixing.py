"""Resample sources to match target mixture weights, using DataFrame functions only.

Each source's weight determines its target size and therefore its sampling rate. Each of its documents is
emitted ``floor(rate)`` times, plus once more if its hash falls below the fractional part of the rate.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from zonecast.llm.frames import (
    LookupTable,
    or_empty,
    deterministic_uniform,
    unique_column_name,
)
from zonecast.operators.skew import RunningAggregate, scan
from zonecast.session import checkpointed, create_literal_df


def word_count(text: str | Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(or_empty(text), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def cyclic_weights(
    documents: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = documents.select(col(source_column).alias("source")).distinct()
    with_null_flag = sources.withColumn("unnamed", isnull("source"))
    ranked = scan(
        with_null_flag,
        [],
        ["unnamed", "source"],
        {"rank": RunningAggregate(F.sum, lit(1))},
    )
    cycle_index = pmod(col("rank") - 1, lit(len(cycle))).cast("int")
    return ranked.select(
        "source",
        get(lit([float(weight) for weight in cycle]), cycle_index).alias("weight"),
    )


def _source_key(source_column: str) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(col(source_column).cast("string").alias("name"))


def _with_targets(
    sources: DataFrame, budget_share: float, max_repeats: int
) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess from capped sources until none exceeds its cap."""
    weight = col("weight")
    cap = col("source_size") * float(max_repeats)
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        capped_size, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        next_scale = (
            (budget - (capped_size or 0.0)) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_scale <= scale * (1 + 1e-12):
            return sources.withColumn("target", least(weight * scale, cap))
        scale = next_scale


def _sample_copy_count(rate: Column, seed: Column, key: Column) -> Column:
    return (
        floor(rate)
        + (deterministic_uniform(key, seed) < rate - floor(rate)).cast("int")
    ).cast("int")


class SourceMix:
    """Per-source sampling rates that achieve the target ``weights``, computed over all ``documents``.

    ``weights`` maps sources to numbers, or is a DataFrame of ``source`` and ``weight``. The total budget is
    ``budget_share`` of the corpus size, and each source is capped at ``max_repeats`` times its own size.
    ``size`` is a document's token count, by default the word count of its ``text``. ``key`` is the value
    hashed to sample a document, by default derived from its ``doc_id`` and ``text``.

    With few documents of very different sizes, a single sample can be far from a source's target. Each source
    therefore tries ``seeds`` hash seeds and uses the one with the smallest error; pass 1 to disable the search.

    A null source is treated like any other. Sources with no positive weight or with zero size are excluded.
    A null or negative size counts as 0. Rows with the same key are all counted and are sampled together. Other
    columns are ignored, and the result does not depend on row order or partitioning.
    """

    def __init__(
        self,
        documents: DataFrame,
        weights: Mapping[str | None, float] | DataFrame,
        *,
        budget_share: float = 1.0,
        max_repeats: int = 3,
        seeds: int = 32,
        size: Column | None = None,
        key: Column | None = None,
        source_column: str = "source",
    ) -> None:
        if budget_share < 0 or max_repeats < 1 or seeds < 1:
            raise ValueError(
                "the budget cannot be negative, and there must be at least one repeat and one seed"
            )
        self._source = _source_key(source_column)
        self._key = xxhash64("doc_id", "text") if key is None else key
        size = greatest(
            (word_count("text") if size is None else size).cast("long"), lit(0)
        )
        doc_sizes = checkpointed(
            documents.select(
                self._source.alias("source"), self._key.alias("key"), size.alias("size")
            )
        )

        if isinstance(weights, Mapping):
            rows = [
                {"source": source, "weight": float(weight)}
                for source, weight in weights.items()
            ]
            weights = create_literal_df(
                documents.sparkSession, rows, "source string, weight double"
            )
        valid_weights = weights.where(
            (col("weight") > 0) & (col("weight") < float("inf"))
        )
        source_weights = valid_weights.select(
            _source_key("source").alias("source"), col("weight").cast("double")
        )
        totals = (
            doc_sizes.unionByName(source_weights, allowMissingColumns=True)
            .groupBy("source")
            .agg(
                F.sum("size").alias("source_size"),
                coalesce(F.max("weight"), lit(0.0)).alias("weight"),
            )
        )
        targets = _with_targets(
            checkpointed(totals.dropna(subset="source_size")), budget_share, max_repeats
        )
        rates = LookupTable(
            targets.withColumn(
                "rate", coalesce(try_divide("target", "source_size"), lit(0.0))
            )
        )

        def compute_seed_error(seed: int) -> Column:
            sampled_size = F.sum(
                col("size") * _sample_copy_count(col("rate"), lit(seed), col("key"))
            )
            return struct(
                F.abs(sampled_size - col("target")).alias("miss"),
                lit(seed).alias("seed"),
            )

        best_seed = array_min(array(*map(compute_seed_error, range(seeds))))[
            "seed"
        ].alias("seed")
        self._plan = LookupTable(
            rates.onto(doc_sizes, ["source"], spread_by="key")
            .groupBy(*rates.rows.columns)
            .agg(best_seed)
        )

    def sources(self) -> DataFrame:
        """Return one row per ``source`` with its ``source_size``, ``weight``, ``target``, ``rate`` and ``seed``."""
        return self._plan.rows.withColumn("source", col("source.name"))

    def apply(self, documents: DataFrame, copy_column: str | None = None) -> DataFrame:
        """Resample the documents at their source's rate, adding a zero-based copy index as ``copy_column`` if set."""
        temp_names = {
            name: unique_column_name(documents, f"mix_{name}")
            for name in [*self._plan.rows.columns, "key", "copy"]
        }
        keyed = documents.withColumns(
            {temp_names["source"]: self._source, temp_names["key"]: self._key}
        )
        plan_columns = [temp_names[name] for name in self._plan.rows.columns]
        joined = self._plan.onto(
            keyed,
            [temp_names["source"]],
            spread_by=temp_names["key"],
            names=plan_columns,
        )

        copy_count = _sample_copy_count(
            *(col(temp_names[name]) for name in ("rate", "seed", "key"))
        )
        resampled = joined.withColumn(
            temp_names["copy"],
            explode(when(copy_count > 0, sequence(lit(0), copy_count - 1))),
        )
        if copy_column:
            resampled = resampled.withColumn(copy_column, col(temp_names["copy"]))
        return resampled.drop(*temp_names.values())
