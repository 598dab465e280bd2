from pathlib import Path

import duckdb
import pyarrow.parquet
import pytest
from pyspark.sql.functions import col, when

from tablecare.session import settings
from tablecare.sources.inputs import BUSINESS_TABLES
from tablecare.tuning import queries, sql
from tablecare.tuning.customers import summarize_activity
from tablecare.tuning.layouts import BucketedCopy, cluster_table, measure_data_skipping
from tablecare.tuning.sketches import estimate_frequent_values
from tests.support import assert_matches_sql, to_multiset, get_query_plan, run_sql


def list_data_files(path):
    return (
        [Path(path)] if Path(path).is_file() else sorted(Path(path).glob("*.parquet"))
    )


def test_table_sizes_match_parquet_files(spark, any_dir):
    sizes = {
        row.table_name: row for row in queries.table_sizes(spark, any_dir).collect()
    }
    total = sizes.pop("total")
    for name in BUSINESS_TABLES:
        files = list_data_files(f"{any_dir}/{name}.parquet")
        assert sizes[name].size_bytes == sum(file.stat().st_size for file in files)
        assert sizes[name].row_count == sum(
            pyarrow.parquet.read_metadata(file).num_rows for file in files
        )
    ranked = sorted(sizes.values(), key=lambda row: (-row.row_count, row.table_name))
    assert [row.rows_rank for row in ranked] == list(range(1, 9))
    assert total[1:4] == (
        sum(row.row_count for row in ranked),
        None,
        sum(row.size_bytes for row in ranked),
    )


def assert_distinct_estimates(spark, input_dir):
    estimates = queries.approx_distinct_profile(spark, input_dir).collect()
    assert len(estimates) == 22
    for table, column, non_null_count, estimate in estimates:
        exact_counts_sql = (
            f"SELECT count({column}), count(DISTINCT {column}) FROM {table}"
        )
        [(expected_non_null_count, distinct_count)] = run_sql(
            input_dir, exact_counts_sql
        )[1]
        assert non_null_count == expected_non_null_count
        assert abs(estimate - distinct_count) <= 0.03 * distinct_count


def test_distinct_estimates_are_within_tolerance(spark, any_dir):
    assert_distinct_estimates(spark, any_dir)


def test_distinct_estimates_are_within_tolerance_at_high_cardinality(spark, large_dir):
    assert_distinct_estimates(spark, large_dir)


def test_approx_hot_keys_includes_all_hot_keys_and_excludes_rare_keys(spark, any_dir):
    results = queries.approx_hot_keys(spark, any_dir).collect()
    for table, keys in queries.JOIN_KEYS.items():
        for key in keys:
            counts = dict(
                run_sql(
                    any_dir,
                    f"SELECT {key}, count(*) FROM {table} WHERE {key} NOT NULL GROUP BY 1",
                )[1]
            )
            non_null_count = sum(counts.values())
            hot_keys = {
                row.key_value: row
                for row in results
                if row.key_column == f"{table}.{key}"
            }
            assert {
                value
                for value, count in counts.items()
                if count >= 0.01 * non_null_count
            } <= hot_keys.keys()
            for value, row in hot_keys.items():
                assert (
                    counts[value]
                    >= 0.005 * non_null_count
                    >= abs(row.estimated_rows - counts[value])
                )
                assert row.non_null_rows == non_null_count


def test_detects_hot_key_in_sparse_high_cardinality_column(spark):
    id_col = col("id")
    key_col = when(id_col % 2000 == 0, -1).when(id_col % 20 == 0, id_col).alias("key")
    [hot_key] = estimate_frequent_values(
        spark.range(4_000_000).select(key_col), ["key"]
    ).collect()
    assert (hot_key.key_value, hot_key.non_null_rows) == (-1, 200_000)
    assert hot_key.estimated_rows == pytest.approx(2000, abs=200)


def test_preview_returns_subset_of_source_rows(spark, any_dir):
    customers = to_multiset(
        run_sql(
            any_dir,
            "SELECT customer_id, first_name, last_name, email FROM shop_customers",
        )[1]
    )
    preview = to_multiset(queries.preview_customers(spark, any_dir))
    assert preview.total() == min(3, customers.total())
    assert preview <= customers


def test_clustering_lets_lookups_skip_most_rows(spark, as_if_large, sample_dir):
    layouts = {
        row.layout: row for row in queries.lookup_skipping(spark, sample_dir).collect()
    }
    assert layouts["original"].row_count == layouts["clustered"].row_count
    assert layouts["original"].scanned_share == pytest.approx(1)
    assert layouts["clustered"].scanned_share < 0.2


@pytest.mark.parametrize("page_rows", [20_000, 40])
def test_scanned_share_matches_brute_force_lookups(
    spark, as_if_large, output, page_rows
):
    sparse_df = spark.range(2_000).selectExpr(
        "id", "if(id = 7, 1125899906842624, nullif(hash(id) % 300, 0)) AS key"
    )
    output["unordered"].replace(sparse_df.repartition(8))
    cluster_table(sparse_df, output["clustered"], ["key", "id"])
    for table in (output["unordered"], output["clustered"]):
        keys = [
            pyarrow.parquet.read_table(file)["key"].to_pylist()
            for file in list_data_files(table.path)
        ]
        pages = [
            file_keys[i : i + page_rows]
            for file_keys in keys
            for i in range(0, len(file_keys), page_rows)
        ]
        page_stats = [
            (len(page), min(set(page) - {None}), max(set(page) - {None}))
            for page in pages
        ]
        lookup_keys = {key for page in pages for key in page} - {None}
        rows_scanned = sum(
            count
            for key in lookup_keys
            for count, lower, upper in page_stats
            if lower <= key <= upper
        )
        expected = (len(keys), 2_000, rows_scanned / len(lookup_keys) / 2_000)
        assert measure_data_skipping(
            table.read(), "key", page_rows
        ).first() == pytest.approx(expected)


def test_bloom_filters_exclude_absent_keys_in_large_file(spark, output):
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        cluster_table(
            spark.range(4_000_000).selectExpr("id", "2 * id AS other"),
            output["copy"],
            ["id"],
            ["other"],
        )
    [file] = list_data_files(output["copy"].path)
    probe = (
        f"SELECT bloom_filter_excludes FROM parquet_bloom_probe('{file}', 'other', ?)"
    )
    exclusions = [
        excluded
        for key in range(1, 200, 2)
        for (excluded,) in duckdb.execute(probe, [key]).fetchall()
    ]
    assert sum(exclusions) >= 0.97 * len(exclusions) > 0


def test_tables_can_be_ranked_by_bytes(spark, sample_dir):
    *tables, total = (
        queries.table_sizes(spark, sample_dir, rank_by="bytes")
        .orderBy("size_bytes")
        .collect()
    )
    assert [row.size_rank for row in tables] == list(
        range(8, 0, -1)
    ) and total.size_rank is None


def test_clustering_splits_hot_key_and_writes_bloom_filters(spark, as_if_large, output):
    skewed_df = spark.range(90_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key", "hash(id) AS other"
    )
    clustered_df = cluster_table(skewed_df, output["copy"], ["key", "id"], ["other"])
    assert (
        clustered_df.exceptAll(skewed_df).isEmpty() and clustered_df.count() == 90_000
    )

    files = list_data_files(output["copy"].path)
    assert max(pyarrow.parquet.read_metadata(file).num_rows for file in files) < 20_000
    probe = f"SELECT bloom_filter_excludes FROM parquet_bloom_probe('{files[0].parent}/*.parquet', 'other', ?)"
    exclusions = [
        excluded
        for (excluded,) in duckdb.execute(probe, [skewed_df.first().other]).fetchall()
    ]
    assert sum(exclusions) >= len(files) - 2


def test_customer_activity_uses_bucketed_joins_and_shuffles_only_overflow(
    spark, as_if_large, sample_dir
):
    plan = get_query_plan(queries.customer_activity(spark, sample_dir))
    assert plan.count("Bucketed: true") == 3
    assert plan.count("Exchange hashpartitioning") == 2


def test_bucketed_copies_are_readable_from_new_catalog(
    spark, as_if_large, awkward_dir, output
):
    queries.customer_activity(spark, awkward_dir, output.path)
    for table in spark.catalog.listTables(pattern="tablecare_buckets_*"):
        spark.sql(f"DROP TABLE {table.name}")
    copies = [
        BucketedCopy(output[f"bucketed_{name}"], "customer_id")
        for name in ("customers", "rentals", "payments")
    ]
    assert not copies[1].overflow().isEmpty()
    assert_matches_sql(summarize_activity(*copies), awkward_dir, sql.CUSTOMER_ACTIVITY)


def test_sorted_orders_are_globally_sorted_in_filename_order(
    spark, as_if_large, sample_dir, output
):
    row_count = queries.sorted_orders(spark, sample_dir, output.path).count()
    files = list_data_files(output["sorted_orders"].path)
    positions = [
        pos
        for file in files
        for pos in pyarrow.parquet.read_table(file)["sort_position"].to_pylist()
    ]
    assert len(files) > 1
    assert positions == list(range(1, row_count + 1))
