"""Predict a customer's region from their store and country."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnull,
    lit,
    log,
    min_by,
    struct,
    trim,
    when,
)

from tablecare.functions.text import ascii_lower
from tablecare.operators.joins import lookup_join
from tablecare.operators.reports import with_labels, union_all
from tablecare.sources.working import materialize

MISSING, TEST, TRAIN = "missing", "test", "train"

# Feature columns for each model level, ordered from the most specific level to the global fallback.
_FALLBACK_LEVELS = {
    "store_and_country": ("store_id", "country"),
    "store": ("store_id",),
    "country": ("country",),
    "anyone": (),
}

# To override a store's most frequent region for one country, another region must lead by this many customers
# and reach this likelihood ratio (country-specific distribution versus store-wide distribution).
_MIN_VOTE_MARGIN = 2
_MIN_LIKELIHOOD_RATIO = 100


def split_customers(customers: DataFrame) -> DataFrame:
    """Add ``subset``: 'missing' without a usable region, else 'test' for IDs divisible by 5 and 'train' for the rest."""
    is_region_missing = isnull("region") | ascii_lower(trim("region")).isin(
        "", "unknown"
    )
    subset = (
        when(is_region_missing, MISSING)
        .when(col("customer_id") % 5 == 0, TEST)
        .otherwise(TRAIN)
    )
    return customers.withColumn("subset", subset)


def fit_region_model(train_df: DataFrame) -> DataFrame:
    """Return the most frequent region at each level, as rows of ``level``, ``store_id``, ``country`` and ``region``.

    A store's region is overridden for a country only when the difference is significant, so that countries with
    few customers don't make the model worse than the store-only baseline.
    """
    region_counts = materialize(
        train_df.groupBy("store_id", "country", "region").agg(count("*").alias("votes"))
    )
    modes = {
        level: _most_frequent_region(region_counts, features)
        for level, features in _FALLBACK_LEVELS.items()
    }
    modes["store_and_country"] = _filter_significant_overrides(
        modes["store_and_country"], modes["store"], region_counts
    )

    def build_rules(level: str) -> DataFrame:
        unused_features = {
            name: lit(None)
            for name in ("store_id", "country")
            if name not in _FALLBACK_LEVELS[level]
        }
        return with_labels(
            modes[level]
            .withColumns(unused_features)
            .select("store_id", "country", "region"),
            level=level,
        )

    return union_all(build_rules(level) for level in _FALLBACK_LEVELS)


def predict_regions(customers: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_region`` from the most specific level that has a rule for the customer."""
    joined_df, level_predictions = customers, []
    for level, features in _FALLBACK_LEVELS.items():
        rules = model.filter(col("level") == level).select(
            *features, col("region").alias(f"by_{level}")
        )
        if features:
            joined_df = lookup_join(
                joined_df, rules, features, null_safe=True, skewed_like=customers
            )
        level_predictions.append(col(f"by_{level}") if features else rules.scalar())
    return joined_df.select(
        *customers.columns, coalesce(*level_predictions).alias("predicted_region")
    )


def evaluate_region_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the test set's size and prediction accuracy."""
    is_correct = col("predicted_region").eqNullSafe(col("region")).cast("int")
    test_df = predictions.filter(col("subset") == TEST)
    return test_df.agg(count("*").alias("test_rows"), avg(is_correct).alias("accuracy"))


def _most_frequent_region(
    region_counts: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return the most frequent region per combination of feature values, breaking ties by ascending name."""
    totals = region_counts.groupBy(*features, "region").agg(
        F.sum("votes").alias("votes")
    )
    mode = min_by("region", struct(-col("votes"), "region"))
    return totals.groupBy(*features).agg(
        mode.alias("region"), F.max("votes").alias("votes")
    )


def _filter_significant_overrides(
    candidates: DataFrame, store_modes: DataFrame, region_counts: DataFrame
) -> DataFrame:
    """Keep candidate regions that are significantly more frequent in their store and country than the store's mode."""

    def join_counts(
        df: DataFrame, counts: DataFrame, keys: Sequence[str], output_column: str
    ) -> DataFrame:
        totals = counts.groupBy(*keys).agg(F.sum("votes").alias(output_column))
        return lookup_join(
            df, totals, keys, null_safe=True, skewed_like=region_counts
        ).fillna({output_column: 0})

    store_mode_counts = lookup_join(
        region_counts, store_modes, ["store_id", "region"], "left_semi", null_safe=True
    )
    candidate_stats = join_counts(
        candidates, store_mode_counts, ["store_id", "country"], "rival_votes"
    )
    candidate_stats = join_counts(
        candidate_stats, region_counts, ["store_id", "region"], "votes_in_store"
    )
    candidate_stats = join_counts(
        candidate_stats, store_modes, ["store_id"], "rival_votes_in_store"
    )

    def log_likelihood_ratio_term(count_column: str) -> Column:
        share_in_country = col(count_column) / (col("votes") + col("rival_votes"))
        share_in_store = col(f"{count_column}_in_store") / (
            col("votes_in_store") + col("rival_votes_in_store")
        )
        return when(
            col(count_column) > 0,
            col(count_column) * log(share_in_country / share_in_store),
        ).otherwise(0)

    meets_margin = col("votes") - col("rival_votes") >= _MIN_VOTE_MARGIN
    return candidate_stats.filter(
        meets_margin
        & (
            log_likelihood_ratio_term("votes")
            + log_likelihood_ratio_term("rival_votes")
            >= math.log(_MIN_LIKELIHOOD_RATIO)
        )
    )
