"""Empirical-Bayes rates for nested groups, such as hosts within domains within suffixes.

Each group's rate is drawn from a beta distribution centred on its parent's rate. The prior strength is
estimated from the between-group variance at that level. A group with few observations is therefore shrunk
towards its parent, while one with many stays close to its observed rate.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, sqrt

from zonecast.llm.frames import LookupTable
from zonecast.session import checkpointed

# Prior strength is measured in pseudo-observations. The default applies when a level has too few groups
# or outcomes to estimate it; the upper limit ensures that enough evidence can outweigh any prior.
MIN_STRENGTH = 1.0
DEFAULT_STRENGTH = 10.0
MAX_STRENGTH = 200.0
_EPSILON = 1e-12


def _sum_trials_and_hits(groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    return groups.groupBy(*keys).agg(
        *(F.sum(name).cast("double").alias(name) for name in ("trials", "hits"))
    )


def estimate_prior_strength(groups: DataFrame, parent_keys: Sequence[str]) -> float:
    """Estimate a level's prior strength using Kleinman's weighted method of moments (1973).

    A group's weight saturates with its size, so one very large group cannot dominate the estimate.
    """
    trials = col("trials")
    rate = col("hits") / col("trials")
    weight = trials / (trials + DEFAULT_STRENGTH)
    parent_stats = (
        groups.where(trials > 0)
        .groupBy(*parent_keys)
        .agg(
            (count("*") - 1).alias("siblings"),
            (
                F.sum(weight * rate * rate) - F.sum(weight * rate) ** 2 / F.sum(weight)
            ).alias("scatter"),
            (F.sum(weight) - F.sum(weight * weight) / F.sum(weight)).alias(
                "per_spread"
            ),
            (
                F.sum(weight / trials) - F.sum(weight * weight / trials) / F.sum(weight)
            ).alias("per_noise"),
            F.sum(trials * rate * (1 - rate)).alias("within"),
            F.sum(trials - 1).alias("repeats"),
        )
    )
    between_dof, between_ss, between_coef, within_coef, within_ss, within_dof = (
        parent_stats.drop(*parent_keys).groupBy().sum().first()
    )
    if not between_dof or not within_dof:
        return DEFAULT_STRENGTH
    within_var = within_ss / within_dof
    between_var = (between_ss - within_coef * within_var) / between_coef
    return (
        min(max(within_var / between_var, MIN_STRENGTH), MAX_STRENGTH)
        if between_var > _EPSILON
        else MAX_STRENGTH
    )


def compute_posteriors(outcomes: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Compute the beta posterior of each leaf group's rate, as ``rate`` (mean) and ``certainty`` (alpha + beta).

    ``outcomes`` has the non-null ``levels`` columns, coarsest first, and counts of ``trials`` and ``hits``;
    a hit may be a probability. The result has one row per leaf group, with its own totals. A parent's counts
    exclude the child being estimated and cover only its siblings, so no outcome is counted twice.
    """
    leaves = checkpointed(_sum_trials_and_hits(outcomes, levels))
    total_trials, total_hits = (
        total or 0.0 for total in _sum_trials_and_hits(leaves, []).first()
    )
    df = leaves.withColumns(
        {
            "rate": lit((total_hits + 0.5) / (total_trials + 1)),
            "certainty": lit(total_trials + 1),
        }
    )

    strengths = []
    for depth in range(1, len(levels)):
        keys = levels[:depth]
        level_totals = LookupTable(_sum_trials_and_hits(leaves, keys))
        strengths.append(estimate_prior_strength(level_totals.rows, keys[:-1]))
        df = level_totals.onto(
            df,
            keys,
            spread_by=levels[-1],
            names=[*keys, f"trials_{depth}", f"hits_{depth}"],
        )
    strengths.append(estimate_prior_strength(leaves, levels[:-1]))

    def count_excluding_child(column: str, depth: int) -> Column:
        """Return the count at ``depth``, minus that of the child containing the row's leaf group, if any."""
        if depth == len(levels):
            return col(column)
        return col(f"{column}_{depth}") - col(
            column if depth + 1 == len(levels) else f"{column}_{depth + 1}"
        )

    for depth, strength in enumerate(strengths, start=1):
        # Use the beta prior whose variance is the between-group variance plus the parent's posterior variance.
        prior_strength = strength * col("certainty") / (strength + col("certainty") + 1)
        concentration = prior_strength + count_excluding_child("trials", depth)
        rate = (
            prior_strength * col("rate") + count_excluding_child("hits", depth)
        ) / concentration
        df = df.withColumns(
            {
                "rate": least(greatest(rate, lit(0.0)), lit(1.0)),
                "certainty": concentration,
            }
        )
    return df.select(*levels, "trials", "hits", "rate", "certainty")


def wilson_lower_bound(rate: Column, sample_size: Column, confidence: float) -> Column:
    """Return the one-sided Wilson score lower bound for a rate based on ``sample_size`` outcomes.

    For a beta posterior it is close to the exact quantile, and unlike a normal approximation it is never negative.
    """
    z2_over_n = NormalDist().inv_cdf(confidence) ** 2 / sample_size
    return greatest(
        (rate + z2_over_n / 2 - sqrt(z2_over_n * (rate * (1 - rate) + z2_over_n / 4)))
        / (1 + z2_over_n),
        lit(0.0),
    )
