"""Test the generic operators against brute-force references, covering the code paths for large and skewed tables."""

import random
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    expr,
    isnull,
    last,
    lead,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from tablecare.errors import SchemaError, InvalidKeyError, VerificationError
from tablecare.operators.comparison import (
    compare_checksums,
    compare_rows,
    require_same_rows,
)
from tablecare.operators.graphs import resolve_parent_chains, shortest_paths
from tablecare.operators.grouping import distinct_rows
from tablecare.operators.joins import (
    as_of_join,
    fan_out_join,
    lookup_join,
    sparse_lookup_join,
)
from tablecare.operators.keyed import diff_tables, merge_changes
from tablecare.operators.ordering import SortKey, number_rows
from tablecare.operators.rewrites import delete_rows, update_rows
from tablecare.operators.skew import find_hot_keys
from tablecare.operators.windows import Following, Preceding, RunningCount, over_groups
from tablecare.session import TASK_ROWS_SETTING, settings
from tablecare.sources.working import inline_rows
from tests.support import to_multiset, get_query_plan, count_shuffled_rows

KEYS = st.sampled_from([None, 1, 1, 1, 2, 3])
VALUES = st.sampled_from([None, "", "a", "A"])
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame of 600,000 rows, a third of which have key 0."""
    return spark.range(600_000, numPartitions=8).withColumn(
        "key", expr("if(id % 3 = 0, 0, id)")
    )


def max_task_row_fraction(df):
    """Return the fraction of rows in the largest partition.

    The last column is also aggregated so that the optimizer does not prune the step that computes it.
    """
    partition_stats_df = df.groupBy(spark_partition_id()).agg(
        F.count("*"), F.max(df.columns[-1])
    )
    row_counts = [row_count for _, row_count, _ in partition_stats_df.collect()]
    return max(row_counts) / sum(row_counts)


def test_find_hot_keys_flags_only_keys_that_would_overload_a_task(skewed):
    hot_keys = find_hot_keys(skewed, ["key"])
    assert to_multiset(
        skewed.filter(hot_keys.is_hot()).select("key").distinct()
    ) == to_multiset([(0,)])
    assert not find_hot_keys(skewed, ["id"])
    assert not find_hot_keys(skewed.limit(3000), ["key"])


def test_lookup_join_distributes_hot_key_across_partitions(spark, skewed):
    with settings(spark, NO_BROADCAST_CONF):
        dim_df = spark.range(600_000).select(
            col("id").alias("key"), lit("x").alias("name")
        )
        assert max_task_row_fraction(skewed.join(dim_df, "key")) > 1 / 3
        assert max_task_row_fraction(lookup_join(skewed, dim_df, ["key"])) < 0.2


@pytest.mark.parametrize(
    ("members", "rights", "broadcast_limit"),
    [(2000, 100, "10m"), (2000, 100, "-1"), (100, 2000, "-1"), (1, 200_000, "-1")],
)
def test_fan_out_join_distributes_skewed_output_across_partitions(
    spark, members, rights, broadcast_limit
):
    def build_join_input(column_name, hot_row_count):
        return spark.range(hot_row_count + 50).selectExpr(
            f"if(id < {hot_row_count}, -1, id - {hot_row_count}) AS role",
            f"id AS {column_name}",
        )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        joined_df = fan_out_join(
            build_join_input("member", members),
            build_join_input("right", rights),
            ["role"],
        )
        assert max_task_row_fraction(joined_df) < 0.25
        assert (
            joined_df.count() == joined_df.distinct().count() == members * rights + 50
        )


def test_fan_out_join_does_not_broadcast_input_with_underestimated_size(spark):
    exploded_df = spark.range(1100).select(
        explode(sequence(col("id") * 1000, col("id") * 1000 + 999)).alias("id")
    )
    joined_df = fan_out_join(spark.range(10), exploded_df, ["id"])
    assert "Broadcast" not in get_query_plan(joined_df)
    assert to_multiset(joined_df) == to_multiset(spark.range(10))


def test_window_distributes_hot_key_across_partitions(spark, skewed):
    with settings(spark, NO_BROADCAST_CONF):
        numbered_df = over_groups(skewed, ["key"], ["id"], {"number": RunningCount()})
        assert max_task_row_fraction(numbered_df) < 0.22
        assert numbered_df.filter(
            (col("key") == 0) & (col("number") != col("id") / 3 + 1)
        ).isEmpty()


def test_window_deduplicates_skewed_input_before_shuffle(spark, skewed):
    duplicated_df = skewed.withColumn("id", col("key"))
    numbered_df = over_groups(
        duplicated_df, ["key"], ["id"], {"number": RunningCount()}, distinct=True
    )
    assert "HashAggregate(keys=[id" in get_query_plan(numbered_df)
    assert numbered_df.agg(F.count("*"), F.max("number")).first() == (400_001, 1)


def test_dimension_is_broadcast_only_within_threshold(spark, skewed):
    def get_join_plan(dim_row_count):
        return get_query_plan(
            lookup_join(
                skewed,
                spark.range(dim_row_count).toDF("key").withColumn("x", lit(1)),
                ["key"],
            )
        )

    assert "BroadcastHashJoin" in get_join_plan(100)
    assert "BroadcastHashJoin" not in get_join_plan(10**9)


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, as_if_large, how, null_safe):
    keys = [None] * 20 + [1] * 30 + [2] * 20 + [3, 4]
    fact_df = inline_rows(
        spark, [(key, i % 7) for i, key in enumerate(keys)], "key BIGINT, number INT"
    )
    dim_df = inline_rows(
        spark,
        [(None, "none"), (1, "one"), (1, "uno"), (3, "three")],
        "key INT, name STRING",
    )
    join_condition = (
        fact_df.key.eqNullSafe(dim_df.key) if null_safe else fact_df.key == dim_df.key
    )
    expected_df = fact_df.join(dim_df, join_condition, how).drop(dim_df.key)
    assert to_multiset(
        lookup_join(fact_df, dim_df, ["key"], how, null_safe=null_safe)
    ) == to_multiset(expected_df)


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_join_shuffles_each_side_once_to_target_partition_count(
    spark, as_if_large, how, null_safe
):
    num_partitions = 3 * spark.sparkContext.defaultParallelism
    fact_df = spark.range(50 * num_partitions).selectExpr(
        "id", "if(id % 3 = 0, null, id) AS key"
    )
    dim_df = inline_rows(
        spark,
        [(None, "none"), (1, "one"), (1, "uno"), (3, "three")],
        "key BIGINT, name STRING",
    )
    expected_df = lookup_join(fact_df, dim_df, ["key"], how, null_safe=null_safe)
    with settings(spark, {TASK_ROWS_SETTING: "50"}):
        joined_df = lookup_join(fact_df, dim_df, ["key"], how, null_safe=null_safe)
    assert (
        get_query_plan(joined_df).count("Exchange")
        == get_query_plan(joined_df).count(f", {num_partitions}), REPARTITION_BY_NUM")
        == 2
    )
    assert joined_df.columns == expected_df.columns and to_multiset(
        joined_df
    ) == to_multiset(expected_df)


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_dimension_over_row_limit_is_not_broadcast_despite_small_size(
    spark, monkeypatch, how, null_safe
):
    fact_df = spark.range(150 * spark.sparkContext.defaultParallelism).selectExpr(
        "id", "if(id % 3 = 0, null, id) AS key"
    )
    dim_df = inline_rows(
        spark,
        [(None, "none"), (1, "one"), (1, "uno"), (3, "three")],
        "key BIGINT, name STRING",
    )
    expected_df = lookup_join(fact_df, dim_df, ["key"], how, null_safe=null_safe)
    assert "BroadcastHashJoin" in get_query_plan(expected_df)
    monkeypatch.setattr("tablecare.operators.joins._MAX_BROADCAST_ROWS", 3)
    for rows_per_task in ("50", "500000"):
        with settings(spark, {TASK_ROWS_SETTING: rows_per_task}):
            joined_df = lookup_join(fact_df, dim_df, ["key"], how, null_safe=null_safe)
        assert joined_df.columns == expected_df.columns and to_multiset(
            joined_df
        ) == to_multiset(expected_df)
        assert "Broadcast" not in get_query_plan(joined_df)


@pytest.mark.parametrize("key_type", ["BIGINT", "INT"])
@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_sparse_lookup_join_matches_plain_join(spark, as_if_large, how, key_type):
    keys = [None] * 200 + [1] * 300 + [*range(-500, 500)]
    fact_df = inline_rows(
        spark, [(key, i % 7) for i, key in enumerate(keys)], "key BIGINT, number INT"
    )
    dim_rows = [(key, str(key)) for key in (None, 1, 1, *range(-300, 900, 9))]
    dim_df = inline_rows(spark, dim_rows, f"key {key_type}, name STRING")
    assert to_multiset(
        sparse_lookup_join(fact_df, dim_df, ["key"], how)
    ) == to_multiset(fact_df.join(dim_df, "key", how))


def test_merge_avoids_shuffling_most_unchanged_rows(spark):
    target_df = spark.range(50_000).withColumn("value", col("id"))
    changes_df = spark.range(0, 50_000, 100).withColumns(
        {"value": -col("id"), "is_delete": col("id") % 200 == 0}
    )
    with settings(spark, NO_BROADCAST_CONF):
        merged_df = merge_changes(target_df, changes_df, ["id"])
        assert to_multiset(merged_df) == to_multiset(
            [(key, key if key % 100 else -key) for key in range(50_000) if key % 200]
        )
        assert 0 < count_shuffled_rows(merged_df) < 5000


@given(
    entries=st.lists(st.tuples(KEYS, st.integers(0, 40)), min_size=30, max_size=90),
    descending=st.booleans(),
)
def test_split_windows_match_native_windows(spark, as_if_large, entries, descending):
    df = inline_rows(spark, entries, "key INT, seq INT")
    sparse_seq = when(col("seq") % 7 == 0, col("seq"))
    is_even = col("seq") % 2 == 0
    measures = {
        "before": Preceding(sparse_seq),
        "after": Following(col("seq")),
        "evens": RunningCount(is_even),
    }

    window_spec = Window.partitionBy("key").orderBy(
        desc("seq") if descending else "seq"
    )
    expected_df = df.distinct().select(
        "*",
        last(sparse_seq, ignorenulls=True).over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lead("seq").over(window_spec),
        count_if(is_even).over(window_spec),
    )
    assert to_multiset(
        over_groups(
            df, ["key"], ["seq"], measures, descending=descending, distinct=True
        )
    ) == to_multiset(expected_df)


@given(
    questions=st.lists(
        st.tuples(KEYS, st.integers(0, 9), st.booleans()), min_size=10, max_size=40
    ),
    history=st.dictionaries(st.tuples(KEYS, st.integers(0, 9)), st.integers(0, 99)),
)
def test_as_of_join_returns_latest_value_at_or_before_lookup_time(
    spark, as_if_large, questions, history
):
    def get_value_as_of(key, time):
        candidates = [
            (ts, value)
            for (history_key, ts), value in history.items()
            if history_key == key and ts <= time
        ]
        return max(candidates)[1] if candidates else None

    lookups_df = inline_rows(spark, questions, "key INT, time INT, other BOOLEAN")
    history_df = inline_rows(
        spark,
        [(*key_and_time, value) for key_and_time, value in history.items()],
        "key INT, time INT, value INT",
    )
    expected = [
        (key, time, other, get_value_as_of(key, time))
        for key, time, other in set(questions)
    ]
    assert to_multiset(
        as_of_join(lookups_df, history_df, ["key"], "time", "value")
    ) == to_multiset(expected)


def test_row_numbers_are_consecutive_and_distributed_across_partitions(
    as_if_large, skewed
):
    numbered_df = number_rows(
        skewed, ["key", SortKey("id", descending=True)], "number", start=11
    )
    expected = F.row_number().over(Window.orderBy("key", desc("id"))) + 10
    assert max_task_row_fraction(numbered_df) < 0.2
    assert (
        numbered_df.withColumn("expected", expected)
        .filter("number <> expected")
        .isEmpty()
    )


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("nulls_last", [False, True])
def test_number_rows_respects_sort_order_and_shuffles_once(
    spark, as_if_large, descending, nulls_last
):
    df = spark.range(3_000).selectExpr(
        "id", "elt(id % 5 + 1, NULL, '', 'é', '😀', '\uffe0') AS name"
    )
    by_name = SortKey("name", descending, nulls_last)
    numbered_df = number_rows(df, [by_name, "id"], "number")
    assert get_query_plan(numbered_df).count("Exchange") == 1
    expected = df.orderBy(by_name.sort_key(), "id").collect()
    assert numbered_df.collect() == [
        (*row, row_number) for row_number, row in enumerate(expected, start=1)
    ]


def test_resolve_parent_chains_matches_sequential_traversal(spark, as_if_large):
    rng = random.Random(5)
    parents = {0: None, **{node: node - 1 for node in range(1, 300)}}
    parents |= {
        node: rng.choice([None, 7, 7, *range(290, 410, 3)]) for node in range(300, 400)
    }
    parents |= {400: 400, 401: 402, 402: 401}
    roots = {0, 150}

    def traverse_chain(start):
        path = [start]
        while path[-1] not in roots and parents[path[-1]] in parents:
            if parents[path[-1]] in path:
                return start, "loop", None, None, None
            path.append(parents[path[-1]])
        return (
            start,
            "ok" if path[-1] in roots else "broken",
            path[-1],
            len(path),
            sum(path),
        )

    rows = [(node, parent, node, node in roots) for node, parent in parents.items()]
    nodes_df = inline_rows(
        spark, rows, "node INT, parent INT, weight BIGINT, is_top BOOLEAN"
    )
    assert to_multiset(resolve_parent_chains(nodes_df)) == to_multiset(
        [traverse_chain(node) for node in parents]
    )


def test_shortest_paths_match_breadth_first_search(spark, as_if_large):
    rng = random.Random(3)
    edges = [("ring", node, (node + 1) % 37) for node in range(37)]
    edges += [("tangle", rng.randrange(40), rng.randrange(25)) for _ in range(60)]

    def breadth_first_search(graph, source):
        hops, frontier = {source: 0}, [source]
        for node in frontier:
            for target in {
                dst
                for edge_graph, src, dst in edges
                if (edge_graph, src) == (graph, node)
            } - hops.keys():
                hops[target] = hops[node] + 1
                frontier.append(target)
        return [
            (graph, source, target, count) for target, count in hops.items() if count
        ]

    expected = [
        path
        for graph, source in {edge[:2] for edge in edges}
        for path in breadth_first_search(graph, source)
    ]
    assert to_multiset(
        shortest_paths(
            inline_rows(spark, edges, "graph STRING, source INT, target INT")
        )
    ) == to_multiset(expected)


@given(
    old=st.dictionaries(st.integers(0, 9), VALUES),
    new=st.dictionaries(st.integers(0, 9), VALUES),
)
def test_merging_diff_reproduces_new_version(spark, old, new):
    old_df, new_df = (
        inline_rows(spark, version.items(), "key INT, value STRING")
        for version in (old, new)
    )
    changes_df = diff_tables(old_df, new_df, ["key"]).select(
        "key", "new_row.value", isnull("new_row").alias("is_delete")
    )
    assert {row.key for row in changes_df.collect()} == {
        key for key, _ in old.items() ^ new.items()
    }
    assert to_multiset(merge_changes(old_df, changes_df, ["key"])) == to_multiset(
        new_df
    )


@pytest.mark.parametrize("keys", [[1, None], [1, 2, 2]])
def test_diff_tables_rejects_null_or_duplicate_keys(spark, keys):
    valid_df = inline_rows(spark, [(1,)], "key INT")
    invalid_df = inline_rows(spark, zip(keys), "key INT")
    for versions in ((valid_df, invalid_df), (invalid_df, valid_df)):
        with pytest.raises(InvalidKeyError):
            diff_tables(*versions, ["key"])


def test_diff_tables_rejects_mismatched_columns(spark):
    with pytest.raises(SchemaError, match="extra"):
        diff_tables(spark.range(1), spark.range(1).withColumn("extra", lit(1)), ["id"])


@given(
    source=st.lists(st.tuples(VALUES, VALUES), max_size=12),
    other=st.lists(st.tuples(VALUES, VALUES), max_size=12),
)
def test_comparisons_count_duplicates_and_ignore_order(spark, source, other):
    copies = {
        "other": other,
        "reversed": source[::-1],
        "swapped": [row[::-1] for row in source],
        "tripled": source * 3,
    }
    source_df = inline_rows(spark, source, "a STRING, b STRING")
    copy_dfs = {
        name: inline_rows(spark, rows, "a STRING, b STRING").select("b", "a")
        for name, rows in copies.items()
    }
    for result in compare_rows(source_df, copy_dfs).collect():
        expected = Counter(source)
        actual = Counter(copies[result.copy_name])
        assert (result.missing_rows, result.extra_rows) == (
            (expected - actual).total(),
            (actual - expected).total(),
        )
        assert result.verified == (expected == actual)
        assert compare_checksums(
            source_df, copy_dfs[result.copy_name]
        ).first().verified == (expected == actual)


@pytest.mark.parametrize("tasks_per_core", [2, 4])
def test_compare_rows_scales_partitions_with_row_count(
    spark, as_if_large, tasks_per_core
):
    num_partitions = tasks_per_core * spark.sparkContext.defaultParallelism
    source_df = spark.range(100 * num_partitions)
    row_count = 100 * num_partitions
    copy_dfs = {
        "shifted": spark.range(5, row_count + 5),
        "zeroed": source_df.selectExpr("0L AS id"),
        "renamed": source_df.toDF("x"),
    }
    with settings(spark, {TASK_ROWS_SETTING: "100"}):
        comparison_df = compare_rows(source_df, copy_dfs)
    assert re.search(
        rf"hashpartitioning\(id#\w+, {num_partitions}\), REPARTITION_BY_NUM",
        get_query_plan(comparison_df),
    )
    assert comparison_df.collect() == [
        ("shifted", row_count, row_count, True, 5, 5, False),
        ("zeroed", row_count, row_count, True, row_count - 1, row_count - 1, False),
        ("renamed", row_count, row_count, False, None, None, False),
    ]


def test_distinct_rows_deduplicates_skewed_input_before_shuffle(spark, skewed):
    rows_per_task = 300_000 // spark.sparkContext.defaultParallelism
    with settings(spark, {**NO_BROADCAST_CONF, TASK_ROWS_SETTING: str(rows_per_task)}):
        count_df = distinct_rows(skewed.select("key")).groupBy().count()
        assert count_df.collect() == [(400_001,)]
        assert (
            "REPARTITION_BY_NUM" in get_query_plan(count_df)
            and count_shuffled_rows(count_df) < 401_000
        )


def test_require_same_rows_rejects_type_mismatch(spark):
    with pytest.raises(VerificationError):
        require_same_rows(spark.range(3), spark.range(3).select(col("id").cast("int")))


def test_null_condition_neither_updates_nor_deletes(spark):
    df = inline_rows(spark, [(2, 1), (1, 2), (None, 1)], "a INT, b INT")
    is_reversed = col("a") > col("b")
    swapped_df = update_rows(
        df, is_reversed, {"a": col("b"), "b": col("a")}, flag="matched"
    )
    assert swapped_df.collect() == [(1, 2, True), (1, 2, False), (None, 1, False)]
    assert delete_rows(df, is_reversed).collect() == [(1, 2), (None, 1)]
    with pytest.raises(SchemaError):
        update_rows(df, is_reversed, {"c": lit(1)})
