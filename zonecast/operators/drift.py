"""Distribution drift metrics between a ``reference`` sample and a ``current`` sample.

Both the population stability index (PSI) and the Kolmogorov-Smirnov (KS) statistic can be computed
exactly from the value counts of the two samples, so the input is scanned only once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    broadcast,
    col,
    collect_set,
    count_if,
    expr,
    get,
    isnan,
    lit,
    min_by,
    posexplode,
    size,
    struct,
    try_divide,
    when,
)

from zonecast.functions import stability
from zonecast.functions.clock import truncate_to_day
from zonecast.functions.rounding import round_half_even
from zonecast.operators import distributions
from zonecast.periods import Period
from zonecast.session import checkpointed, create_literal_df
from zonecast.settings import DriftPolicy

SAMPLES = ("reference", "current")
SCORE_DIGITS = 4
P_VALUE_DIGITS = 6
# Standard deviations that match to this many decimal places are treated as equal.
VALUE_DIGITS = 9

# Screening quantization: significant bits kept per value, and the maximum share of a sample in a lossy bucket.
SCREENING_BITS = 12
SCREENING_ERROR = 0.005


def unpivot_features(
    features: DataFrame,
    feature_names: Sequence[str],
    reference: Period,
    current: Period,
    digits: int | None = None,
) -> DataFrame:
    """Unpivot features to ``(feature, value)`` rows with sample membership flags, dropping nulls and NaNs."""
    template = (
        "double(`{}`)"
        if digits is None
        else f"rint(double(`{{}}`) * 1e{digits}) / 1e{digits}"
    )
    value_exprs = [f"{template.format(name)} AS `{name}`" for name in feature_names]
    wide_df = _filter_and_flag_samples(features, reference, current).selectExpr(
        *SAMPLES, *value_exprs
    )
    long_df = wide_df.unpivot(list(SAMPLES), list(feature_names), "feature", "value")
    return long_df.where(col("value").isNotNull() & ~isnan("value"))


def _filter_and_flag_samples(
    df: DataFrame, reference: Period, current: Period
) -> DataFrame:
    flags = {"reference": reference.contains("ts"), "current": current.contains("ts")}
    return df.where(flags["reference"] | flags["current"]).withColumns(flags)


def _sample_counts() -> list[Column]:
    return [count_if(sample).alias(sample) for sample in SAMPLES]


def _add_small_group_cumulative_counts(counts: DataFrame, group_col: str) -> DataFrame:
    """Equivalent of :func:`distributions.add_cumulative_counts` for groups of bounded size."""
    window = Window.partitionBy(group_col).orderBy("value")
    columns = {}
    for sample in SAMPLES:
        for suffix, end in (
            ("so_far", Window.currentRow),
            ("rows", Window.unboundedFollowing),
        ):
            columns[f"{sample}_{suffix}"] = F.sum(sample).over(
                window.rowsBetween(Window.unboundedPreceding, end)
            )
    return counts.withColumns(columns)


def _bin_edges(sample: str, num_bins: int) -> Column:
    """Build an aggregate for the sample's distinct quantiles strictly between its minimum and maximum."""
    edges = [
        distributions.quantile(Fraction(step, num_bins), sample)
        for step in range(num_bins + 1)
    ]
    return array_except(array(*edges[1:-1]), array(edges[0], edges[-1]))


def _bin_counts(weight_col: str, num_bins: int) -> Column:
    """Build an aggregate that sums ``weight_col`` per ``bin`` into an array."""
    return array(
        *(
            expr(f"sum(if(bin = {index}, `{weight_col}`, 0))")
            for index in range(num_bins)
        )
    )


def _compute_ks_stats(
    cum_counts: DataFrame, group_col: str, policy: DriftPolicy
) -> DataFrame:
    """Compute the sample sizes, KS statistic and reference bin edges for each group."""
    n, m = (col(f"{sample}_rows").cast("double") for sample in SAMPLES)
    cdf_diff = try_divide(
        F.abs(col("reference_so_far") * m - col("current_so_far") * n), n * m
    )
    return cum_counts.groupBy(group_col).agg(
        *(F.sum(sample).alias(f"{sample}_rows") for sample in SAMPLES),
        F.max(cdf_diff).alias("ks_statistic"),
        _bin_edges("reference", policy.bins).alias("cuts"),
    )


def _with_bin_counts_and_psi(
    counts: DataFrame, ks_stats: DataFrame, group_col: str, policy: DriftPolicy
) -> DataFrame:
    """Add both samples' bin counts and the resulting ``psi`` to the output of :func:`_compute_ks_stats`."""
    binned = counts.select(group_col, "value", *SAMPLES).join(ks_stats, group_col)
    binned = binned.withColumn("bin", stability.bin_index("value", "cuts", policy.bins))
    num_bins = size("cuts") + 1
    totals = binned.groupBy(*ks_stats.columns).agg(
        *(
            F.slice(_bin_counts(sample, policy.bins), 1, num_bins).alias(
                f"{sample}_bins"
            )
            for sample in SAMPLES
        )
    )
    return totals.withColumn("psi", stability.psi("reference_bins", "current_bins"))


def _include_missing_features(
    results: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Add a row for each feature that has no values. ``results`` has at most one row per feature."""
    names_df = create_literal_df(
        results.sparkSession,
        [{"feature": name} for name in feature_names],
        "feature string",
    )
    fill_cols = [
        column
        for column in ("reference_rows", "current_rows", "psi")
        if column in results.columns
    ]
    return names_df.join(broadcast(results), "feature", "left").fillna(0, fill_cols)


def _cumulative_feature_counts(values: DataFrame) -> DataFrame:
    counts = values.groupBy("feature", "value").agg(*_sample_counts())
    return distributions.add_cumulative_counts(counts, ["feature"], SAMPLES)


def _compare_cumulative_counts(cum_counts: DataFrame, policy: DriftPolicy) -> DataFrame:
    ks_per_feature = broadcast(_compute_ks_stats(cum_counts, "feature", policy))
    return _with_bin_counts_and_psi(cum_counts, ks_per_feature, "feature", policy)


def compare_features(
    values: DataFrame, feature_names: Sequence[str], policy: DriftPolicy
) -> DataFrame:
    """Compute the exact, unrounded PSI and KS statistic per feature from :func:`unpivot_features` output."""
    return _include_missing_features(
        _compare_cumulative_counts(_cumulative_feature_counts(values), policy),
        feature_names,
    )


def ks_distances(
    values: DataFrame, feature_names: Sequence[str], policy: DriftPolicy
) -> DataFrame:
    """Compute the same KS statistics as :func:`compare_features`, without the PSI."""
    return _include_missing_features(
        _compute_ks_stats(_cumulative_feature_counts(values), "feature", policy),
        feature_names,
    )


def screen_features(
    values: DataFrame, feature_names: Sequence[str], policy: DriftPolicy
) -> DataFrame:
    """Approximate the PSI and KS statistic using histograms whose size does not grow with the data.

    Values are quantized into buckets by their most significant bits. The KS error is bounded by the
    largest share of the reference sample in a bucket that merges distinct values. This share is measured
    in the same pass, and features where it exceeds ``SCREENING_ERROR`` fall back to the exact comparison.
    """
    scaled = col("value") * (2.0 ** (53 - SCREENING_BITS) + 1)
    quantized = scaled - (scaled - col("value"))
    buckets = values.groupBy("feature", quantized.alias("cell")).agg(
        *_sample_counts(),
        F.min("value").alias("value"),
        (F.min("value") < F.max("value")).alias("blurred"),
    )
    cum_counts = checkpointed(_add_small_group_cumulative_counts(buckets, "feature"))

    oversized = cum_counts.where(
        col("blurred") & (col("reference") > SCREENING_ERROR * col("reference_rows"))
    )
    fallback_features = oversized.agg(collect_set("feature")).first()[0]
    needs_exact = col("feature").isin(fallback_features)
    results = _compare_cumulative_counts(cum_counts.where(~needs_exact), policy)
    if fallback_features:
        results = results.unionByName(
            _compare_cumulative_counts(
                _cumulative_feature_counts(values.where(needs_exact)), policy
            )
        )
    return _include_missing_features(results, feature_names).select(
        "feature", "reference_rows", "current_rows", "psi", "ks_statistic"
    )


def compare_zones(
    grid: DataFrame, reference: Period, current: Period, policy: DriftPolicy
) -> DataFrame:
    """Compute the PSI and KS statistic of demand per zone. Group size is bounded by the two periods."""
    samples = _filter_and_flag_samples(grid, reference, current)
    counts = samples.groupBy(
        "zone_id", col("demand").cast("double").alias("value")
    ).agg(*_sample_counts())
    cum_counts = _add_small_group_cumulative_counts(counts, "zone_id")
    comparable_zones = _compute_ks_stats(cum_counts, "zone_id", policy).where(
        col("ks_statistic").isNotNull()
    )
    return _with_bin_counts_and_psi(
        cum_counts, comparable_zones, "zone_id", policy
    ).select(
        "zone_id",
        "reference_rows",
        "current_rows",
        "psi",
        psi_status(policy),
        "ks_statistic",
    )


def psi_status(policy: DriftPolicy) -> Column:
    """Classify the ``psi`` column using the policy's thresholds."""
    status = when(col("psi") >= policy.significant_psi, "Significant Drift")
    return (
        status.when(col("psi") >= policy.moderate_psi, "Moderate Shift")
        .otherwise("Stable")
        .alias("psi_status")
    )


def with_psi_verdict(scores: DataFrame, policy: DriftPolicy) -> DataFrame:
    """Round ``psi`` for reporting and add ``psi_status`` based on the rounded value."""
    rounded = scores.withColumn("psi", round_half_even(col("psi"), SCORE_DIGITS))
    return rounded.withColumn("psi_status", psi_status(policy))


def with_ks_verdict(scores: DataFrame, policy: DriftPolicy) -> DataFrame:
    """Add ``p_value`` and ``is_drift``, and round for reporting. Drift requires significance and effect size."""
    ks_statistic = col("ks_statistic")
    p_value = col("p_value")
    with_p_value = scores.withColumn(
        "p_value",
        stability.ks_p_value("ks_statistic", "reference_rows", "current_rows"),
    )
    return with_p_value.withColumns(
        {
            "ks_statistic": round_half_even(ks_statistic, SCORE_DIGITS),
            "p_value": round_half_even(p_value, P_VALUE_DIGITS),
            "is_drift": (p_value < policy.ks_significance)
            & (ks_statistic > policy.ks_min_distance),
        }
    )


def report(
    features: DataFrame,
    feature_names: Sequence[str],
    reference: Period,
    current: Period,
    policy: DriftPolicy,
) -> DataFrame:
    """Build the drift report with each feature's metrics, statuses and comparison periods."""
    scores = compare_features(
        unpivot_features(features, feature_names, reference, current),
        feature_names,
        policy,
    )
    return with_ks_verdict(with_psi_verdict(scores, policy), policy).select(
        "feature",
        "psi",
        "psi_status",
        "ks_statistic",
        col("p_value").alias("ks_p_value"),
        col("is_drift").alias("ks_drift"),
        lit(reference.first_and_last()).alias("reference_period"),
        lit(current.first_and_last()).alias("current_period"),
    )


def overall_verdict(
    feature_report: DataFrame,
    grid: DataFrame,
    reference: Period,
    current: Period,
    policy: DriftPolicy,
) -> DataFrame:
    """Summarize a :func:`report` in one row, with a warning status if any feature has shifted."""
    shifted_count = count_if(col("psi") >= policy.moderate_psi)
    summary = feature_report.agg(
        shifted_count.cast("int").alias("shifted_features"),
        when(shifted_count > 0, "WARNING").otherwise("STABLE").alias("drift_status"),
        min_by("feature", struct(-col("psi"), "feature")).alias("worst_feature"),
        F.max("psi").alias("max_psi"),
        *(F.max(f"{sample}_period").alias(f"{sample}_period") for sample in SAMPLES),
    )
    sample_sizes = (
        _filter_and_flag_samples(grid, reference, current)
        .agg(struct(*_sample_counts()))
        .scalar()
    )
    return summary.select(
        *(sample_sizes[sample].alias(f"{sample}_rows") for sample in SAMPLES),
        *summary.columns,
    )


def bin_table(scores: DataFrame) -> DataFrame:
    """Explode :func:`compare_features` output to one row per feature and bin, with its PSI contribution."""
    comparable = scores.where((col("reference_rows") > 0) & (col("current_rows") > 0))
    terms = posexplode(stability.psi_terms("reference_bins", "current_bins"))
    return comparable.select("*", terms.alias("bin", "psi_term")).select(
        "feature",
        "bin",
        get("cuts", col("bin") - 1).alias("lower_cut"),
        get("cuts", "bin").alias("upper_cut"),
        *(get(f"{sample}_bins", "bin").alias(f"{sample}_rows") for sample in SAMPLES),
        "psi_term",
    )


@dataclass(frozen=True)
class BinnedReference:
    """Bin edges and proportions of a reference sample, reusable as a baseline for daily PSI."""

    cuts: list[float]
    shares: list[float]

    SCHEMA = "cuts array<double>, shares array<double>"

    @classmethod
    def fit(cls, df: DataFrame, column: str, policy: DriftPolicy) -> BinnedReference:
        cum_counts = distributions.add_cumulative_counts(
            distributions.value_counts(df, col(column))
        )
        cuts = cum_counts.agg(_bin_edges("count", policy.bins)).first()[0]
        counts = (
            _assign_bins(cum_counts, "value", cuts)
            .agg(_bin_counts("count", len(cuts) + 1))
            .first()[0]
        )
        return cls(
            cuts, [count / sum(counts) for count in counts] if any(counts) else [0.0]
        )

    def daily_psi(self, df: DataFrame, column: str) -> DataFrame:
        """Compute the non-null count and unrounded ``psi`` per day. Supports streaming DataFrames."""
        binned = _assign_bins(df, column, self.cuts).withColumn(
            "present", col(column).isNotNull().cast("int")
        )
        daily_counts = binned.groupBy(truncate_to_day("ts").alias("demand_date")).agg(
            F.count(column).alias("current_rows"),
            lit(self.shares).alias("shares"),
            _bin_counts("present", len(self.shares)).alias("bins"),
        )
        return daily_counts.select(
            "demand_date", "current_rows", stability.psi("shares", "bins").alias("psi")
        )


def _assign_bins(df: DataFrame, column: str, cuts: list[float]) -> DataFrame:
    with_cuts = df.withColumn("cuts", lit(cuts).cast("array<double>"))
    return with_cuts.withColumn(
        "bin", stability.bin_index(column, "cuts", len(cuts) + 1)
    )
