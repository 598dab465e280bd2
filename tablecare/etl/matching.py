"""Fuzzy-match CRM records to customers by company name, normalizing case and spacing and allowing one edit.

Blocking avoids an all-pairs comparison. Each customer name is split into segments (one character each, unless the
name is very long), and each blocking key (``gap``) hashes the name with one segment removed. A single edit falls within
one segment, so the misspelled name shares a key with the correct one. Only names that share a key are compared.

There are dozens of blocking keys per name, so they are never broadcast, and their count determines the partition count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    least,
    left,
    levenshtein,
    lit,
    regexp_replace,
    right,
    sequence,
    struct,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from tablecare.functions.text import ascii_lower
from tablecare.operators.joins import fan_out_join, lookup_join, materialize_if_large
from tablecare.operators.reports import total
from tablecare.session import get_parallelism, partitions_for_rows
from tablecare.sources.working import materialize

_MAX_SEGMENTS = 64


def match_by_name(records: DataFrame, customers: DataFrame) -> DataFrame:
    """Match records without a known customer by normalized name, falling back to an edit distance of one.

    ``outcome`` is 'matched' when ``candidates`` is one, 'ambiguous' when it is higher and 'unmatched' when it is zero.
    Null or blank names never match. Both sides are deduplicated by name first, so a common name is one row on each.
    """
    normalized_records = records.select("record_id", "customer_id", _normalized_name())
    orphan_records = lookup_join(
        normalized_records,
        customers.select("customer_id"),
        ["customer_id"],
        "left_anti",
    )
    records_to_match = materialize_if_large(
        orphan_records.drop("customer_id").distinct()
    )
    customers_by_name = customers.groupBy(_normalized_name()).agg(
        count("*").alias("customers"), F.min("customer_id").alias("id")
    )

    customer_names = customers_by_name.withColumn("length", F.length("name"))
    candidate_lengths = explode(
        sequence(F.length("name") - 1, F.length("name") + 1)
    ).alias("length")
    record_names = (
        records_to_match.select("name").distinct().select("name", candidate_lengths)
    )
    tasks = _estimate_blocking_partitions(
        customer_names.select("length").union(record_names.select("length"))
    )

    customer_keys = _generate_blocking_keys(customer_names, tasks).withColumnRenamed(
        "name", "known_name"
    )
    record_keys = _generate_blocking_keys(record_names, tasks)
    candidate_pairs = fan_out_join(
        customer_keys, record_keys, ["gap"], tasks=tasks
    ).withColumn("distance", levenshtein("name", "known_name", 1))
    matches = (
        candidate_pairs.filter(col("distance") >= 0)
        .select("name", "distance", "customers", "id")
        .distinct()
    )

    match_counts = matches.groupBy("name", "distance").agg(
        F.sum("customers").alias("candidates"), F.min("id").alias("id")
    )
    best_matches = match_counts.groupBy("name").agg(
        F.min(struct("distance", "candidates", "id")).alias("nearest")
    )
    candidate_count = zeroifnull("nearest.candidates")
    return lookup_join(records_to_match, materialize(best_matches), ["name"]).select(
        "record_id",
        when(candidate_count == 1, "matched")
        .when(candidate_count > 1, "ambiguous")
        .otherwise("unmatched")
        .alias("outcome"),
        when(candidate_count == 1, col("nearest.id")).alias("matched_customer_id"),
        "nearest.distance",
        candidate_count.alias("candidates"),
    )


def _normalized_name() -> Column:
    return ascii_lower(trim(regexp_replace("company_name", " +", " "))).alias("name")


def _segment_count() -> Column:
    return least(zeroifnull("length").cast("bigint"), lit(_MAX_SEGMENTS))


def _estimate_blocking_partitions(lengths: DataFrame) -> int:
    spark = lengths.sparkSession
    return max(
        get_parallelism(spark),
        partitions_for_rows(spark, lengths.agg(total(_segment_count())).first()[0]),
    )


def _generate_blocking_keys(names: DataFrame, tasks: int) -> DataFrame:
    """Return one row per blocking key (``gap``) for matching ``name`` against names of the given ``length``."""
    name = col("name")
    length = col("length").cast("bigint")
    num_segments = _segment_count()
    repartitioned_df = names.filter((name != "") & (length > 0)).repartition(
        tasks, "name", "length"
    )
    exploded_df = repartitioned_df.withColumn(
        "segment", explode(sequence(lit(0), num_segments - 1))
    )
    start, stop = (
        floor((col("segment") + offset) * length / num_segments) for offset in (0, 1)
    )
    blocking_key = xxhash64(
        length,
        start,
        left(name, start.cast("int")),
        right(name, (length - stop).cast("int")),
    )
    return exploded_df.withColumn("gap", blocking_key).drop("length", "segment")
