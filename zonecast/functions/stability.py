"""Drift score expressions: population stability index (PSI) and Kolmogorov-Smirnov (KS) test."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Lower bound on a bin's share, which keeps the logarithm finite for empty bins.
MIN_BIN_SHARE = 1e-4

# Below the cutoff the Kolmogorov tail probability is 1 to twelve digits; above it _SERIES_TERMS terms suffice.
_KS_SERIES_CUTOFF = 0.2
_SERIES_TERMS = 32


def _array_sum_sql(values: str) -> str:
    return f"aggregate({values}, 0D, (so_far, x) -> so_far + x)"


def _normalise_sql(weights: str) -> str:
    normalised = f"transform({weights}, x -> try_divide(x, whole))"
    return f"aggregate({weights}, 0D, (so_far, x) -> so_far + x, whole -> {normalised})"


def _smoothed_shares_sql(counts: str) -> str:
    return _normalise_sql(
        f"transform({_normalise_sql(counts)}, share -> greatest(share, {MIN_BIN_SHARE}D))"
    )


def _psi_terms_sql(reference_counts: str, current_counts: str) -> str:
    shares = f"{_smoothed_shares_sql(reference_counts)}, {_smoothed_shares_sql(current_counts)}"
    return f"zip_with({shares}, (earlier, later) -> (later - earlier) * ln(later / earlier))"


def bin_index(column: str, edges: str, bins: int) -> Column:
    """Return a value's bin index, given an array of fewer than ``bins`` ascending edges. Bins are left-inclusive."""
    return expr(
        " + ".join(
            [
                "0",
                *(
                    f"if(`{column}` >= get({edges}, {index}), 1, 0)"
                    for index in range(bins - 1)
                ),
            ]
        )
    )


def psi_terms(reference_counts: str, current_counts: str) -> Column:
    """Compute each bin's contribution to the PSI from two array columns of bin counts."""
    return expr(_psi_terms_sql(reference_counts, current_counts))


def psi(reference_counts: str, current_counts: str) -> Column:
    """Compute the population stability index, or zero if either sample is empty or null."""
    both_non_empty = f"{_array_sum_sql(reference_counts)} > 0 AND {_array_sum_sql(current_counts)} > 0"
    return expr(
        f"if({both_non_empty}, {_array_sum_sql(_psi_terms_sql(reference_counts, current_counts))}, 0D)"
    )


def ks_p_value(statistic: str, n: str, m: str) -> Column:
    """Compute the asymptotic two-sample KS p-value for sample sizes ``n`` and ``m``."""
    x = f"({statistic} * sqrt(try_divide(double({n}) * {m}, {n} + {m})))"
    terms = f"transform(sequence(1, {_SERIES_TERMS}), k -> if(k % 2 = 1, 2, -2) * exp(-2 * pow(k * {x}, 2)))"
    return expr(
        f"CASE WHEN {x} < {_KS_SERIES_CUTOFF}D THEN 1D WHEN {x} IS NOT NULL THEN least({_array_sum_sql(terms)}, 1D) END"
    )
