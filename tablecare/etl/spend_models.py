"""Spend percentiles for checking the fixed tier thresholds, and fitting of new thresholds to the data."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    log,
    percentile_approx,
    posexplode,
)

from tablecare.etl.segments import TierThresholds
from tablecare.operators.joins import null_safe_join

PERCENTILES = (25, 50, 75, 90, 99)

# The relative rank error of each percentile is at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 1000

# Amounts below this limit have at most 15 digits, so they round-trip through a double exactly.
_EXACT_DOUBLE_LIMIT = 10**13

_HISTOGRAM_SPLITS = 512


def estimate_spend_percentiles(
    spend_df: DataFrame, group_col: str, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate ``gross_spend`` percentiles per group using mergeable sketches. Each estimate is an observed value."""
    as_double = col("gross_spend").cast("double")
    fractions = [percentile / 100 for percentile in percentiles]
    percentiles_df = spend_df.groupBy(group_col).agg(
        count("*").alias("customers"),
        percentile_approx(as_double, fractions, _SKETCH_ACCURACY).alias("values"),
    )
    estimates_df = percentiles_df.select(
        group_col, "customers", posexplode("values").alias("index", "estimate")
    )

    # The sketch uses doubles, which lose precision on very large amounts. Look up the exact decimals in the input.
    large_spend_df = spend_df.filter(F.abs("gross_spend") >= _EXACT_DOUBLE_LIMIT)
    exact_df = large_spend_df.groupBy(group_col, as_double.alias("estimate")).agg(
        F.min("gross_spend").alias("original")
    )
    amount = coalesce(
        "original", col("estimate").cast(spend_df.schema["gross_spend"].dataType)
    )
    return null_safe_join(
        estimates_df, exact_df, [group_col, "estimate"], "left"
    ).select(
        group_col,
        lit(list(percentiles))[col("index")].alias("percentile"),
        "customers",
        amount.alias("gross_spend"),
    )


def fit_tier_thresholds(spend_df: DataFrame) -> TierThresholds:
    """Fit three tiers that minimize the within-tier sum of squares of the log of positive ``gross_spend``.

    Two passes reduce any number of customers to a histogram of about a thousand buckets, and every pair of
    boundaries is then evaluated. Unlike k-means, this is not iterative and cannot converge to a poor local optimum.
    """
    buckets = _spend_histogram(spend_df)
    if len(buckets) < 3:
        return TierThresholds(
            standard_from=buckets[1].lowest if len(buckets) == 2 else None,
            vip_from=None,
        )
    standard_idx, vip_idx = _find_optimal_boundaries(
        np.array([(b.customers, b.log_total) for b in buckets], dtype=float)
    )
    return TierThresholds(buckets[standard_idx].lowest, buckets[vip_idx].lowest)


def _spend_histogram(spend_df: DataFrame) -> list[Row]:
    """Return ascending log-spend buckets, split at quantiles for dense regions and at equal widths for the tails."""
    amount = col("gross_spend")
    log_spend_df = spend_df.select(amount, log(amount).alias("log_spend"))
    quantiles_expr = percentile_approx(
        "log_spend", lit(np.linspace(0, 1, _HISTOGRAM_SPLITS))
    )
    min_spend, max_spend, quantiles = log_spend_df.agg(
        F.min(amount), F.max(amount), quantiles_expr
    ).first()
    if min_spend is None:
        return []

    equal_width_splits = np.linspace(
        quantiles[0], quantiles[-1], _HISTOGRAM_SPLITS
    ).tolist()
    splits = sorted({-math.inf, *quantiles, *equal_width_splits, math.inf})
    bucketed_df = Bucketizer(
        splits=splits, inputCol="log_spend", outputCol="range"
    ).transform(log_spend_df)
    # Put the min and max in their own buckets, so that three distinct amounts always produce three buckets.
    histogram_df = bucketed_df.groupBy(
        "range", amount == min_spend, amount == max_spend
    ).agg(
        F.min(amount).alias("lowest"),
        count("*").alias("customers"),
        F.sum(col("log_spend") - quantiles[_HISTOGRAM_SPLITS // 2]).alias("log_total"),
    )
    return sorted(histogram_df.collect(), key=lambda row: row.lowest)


def _find_optimal_boundaries(buckets: np.ndarray) -> tuple[int, int]:
    """Return the bucket indices where the second and third tiers start, given each bucket's count and total.

    Minimizing the within-tier sum of squares is equivalent to maximizing the sum of total ** 2 / count over the tiers.
    """
    prefix_sums = np.vstack([[0.0, 0.0], buckets.cumsum(axis=0)])

    def score(tier: np.ndarray) -> np.ndarray:
        return tier[..., 1] ** 2 / tier[..., 0]

    candidates = []
    for split in range(1, len(buckets) - 1):
        next_sums = prefix_sums[split + 1 : -1]
        scores = (
            score(prefix_sums[split])
            + score(next_sums - prefix_sums[split])
            + score(prefix_sums[-1] - next_sums)
        )
        candidates.append((scores.max(), split, split + 1 + int(scores.argmax())))
    return max(candidates)[1:]
