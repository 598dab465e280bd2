import random
import re
from itertools import combinations

import pytest
import xxhash

from tablecare.llm import queries
from tablecare.llm.components import connected_components
from tablecare.llm.near_duplicates import (
    SimHashConfig,
    drop_near_duplicates,
    find_duplicate_groups,
    link_fingerprints,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    read_table,
    split_words,
)
from tests.support import to_multiset, get_query_plan


def fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    bit_columns = zip(
        *[
            format(xxhash.xxh64_intdigest(b" ".join(shingle), 42), "064b")
            for shingle in shingles
        ]
    )
    return int(
        "".join("01"[2 * column.count("1") > len(column)] for column in bit_columns)
        or "0",
        2,
    )


def signed(value):
    return value - 2**64 * (value >= 2**63)


def groups(edges):
    """Return the connected components as sets of nodes, excluding singletons."""
    component_by_node = {}
    for left, right in edges:
        if right not in component_by_node.setdefault(left, {left}):
            merged = component_by_node[left] | component_by_node.get(right, {right})
            component_by_node.update(dict.fromkeys(merged, merged))
    return {
        frozenset(component)
        for component in component_by_node.values()
        if len(component) > 1
    }


def find_pairs_within_hamming_distance(values, max_distance=4):
    return [
        pair
        for pair in combinations(set(values), 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    ]


def find_near_duplicates_brute_force(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    group_by_fingerprint = {
        value: group
        for group in groups(
            find_pairs_within_hamming_distance(value for _, value in fingerprints)
        )
        for value in group
    }
    for doc_id, doc_fingerprint in fingerprints:
        member_ids = [
            other_id
            for other_id, value in fingerprints
            if value in group_by_fingerprint.get(doc_fingerprint, {doc_fingerprint})
            and other_id is not None
        ]
        yield doc_id, doc_fingerprint, min(member_ids, default=None)


@pytest.mark.parametrize(
    ("distance", "bits", "points"),
    [(4, 2, 1_024), (4, 2, 16), (3, 8, 1_024), (6, 4, 1_024)],
)
def test_linked_fingerprint_components_match_brute_force(
    spark, as_if_large, distance, bits, points
):
    rng = random.Random(1)
    config = SimHashConfig(max_distance=distance, segment_bits=bits, cell_points=points)

    def flip_random_bits(value, n_flips):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_flips))

    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(500))]
    dense_cluster = [
        flip_random_bits(centres[2], rng.randint(1, 6)) for _ in range(300)
    ]
    values = list(
        map(
            signed,
            [
                *centres,
                *(flip_random_bits(centre, rng.randint(2, 7)) for centre in centres),
                *dense_cluster,
            ],
        )
    )
    edges = link_fingerprints(
        documents(spark, zip(values), "fingerprint BIGINT"), config
    ).collect()
    assert groups(edges) == groups(
        find_pairs_within_hamming_distance(values, config.max_distance)
    )


def test_finer_grids_on_large_input_find_all_injected_pairs(spark):
    rng = random.Random(2)
    values = [rng.getrandbits(63) for _ in range(40_000)]
    injected_pairs = [
        (value, value ^ sum(1 << bit for bit in rng.sample(range(63), 4)))
        for value in values[:3_000]
    ]
    fingerprints = documents(
        spark,
        zip(values + [near_duplicate for _, near_duplicate in injected_pairs]),
        "fingerprint BIGINT",
    )
    assert groups(link_fingerprints(fingerprints).collect()) == groups(injected_pairs)


def test_connected_components_handles_long_paths_stars_and_cycles(spark, as_if_large):
    edges = [(node, node + 1) for node in range(40)] + [
        (1_000, node) for node in range(1_001, 1_300)
    ]
    edges += [(500, 501), (501, 500), (500, 501), (600, 600)]
    edges_with_nulls = documents(
        spark, [*edges, (None, 5), (700, None)], "left BIGINT, right BIGINT"
    )
    actual = connected_components(edges_with_nulls).collect()
    assert groups(actual) == groups(edges)
    assert len(actual) == 41 + 300 + 2 and len({row.component for row in actual}) == 3


def test_edge_case_groups_match_brute_force(odd_docs):
    expected = [
        (doc_id, signed(value), component_id)
        for doc_id, value, component_id in find_near_duplicates_brute_force(
            make_edge_case_rows()
        )
    ]
    assert to_multiset(find_duplicate_groups(odd_docs)) == to_multiset(expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(odd_docs):
    deduplicated = drop_near_duplicates(odd_docs)
    assert deduplicated.schema == odd_docs.schema
    assert sorted(row.doc_id for row in deduplicated.collect()) == [
        -(2**63),
        1,
        4,
        5,
        5,
        6,
        7,
        8,
        9,
    ]


def test_deduplication_shuffles_text_once_after_partial_group_limit(spark, as_if_large):
    rows = [(1, "a much repeated row")] * 2_000 + [
        (seed, prose(seed, 30)) for seed in range(2, 12)
    ]
    deduplicated = drop_near_duplicates(documents(spark, rows))
    plan_above_scan = get_query_plan(deduplicated).split("LocalTable")[0]
    operators = re.findall(
        r"Exchange hashpartitioning|WindowGroupLimit.*Partial|Join", plan_above_scan
    )
    assert [operator.split()[0] for operator in operators] == [
        "Join",
        "Exchange",
        "WindowGroupLimit",
    ]
    assert sorted(row.doc_id for row in deduplicated.collect()) == list(range(1, 12))


def test_handles_null_ids_and_empty_table(spark, no_docs):
    null_id_docs = documents(spark, [(None, "a b"), (None, "A  B")])
    assert [
        row.component_id for row in find_duplicate_groups(null_id_docs).collect()
    ] == [None, None]
    assert drop_near_duplicates(null_id_docs).count() == 1
    assert (
        find_duplicate_groups(no_docs).collect()
        == drop_near_duplicates(no_docs).collect()
        == []
    )


def test_sample_corpus_groups_match_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_table(sample_dir, "documents")]
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in find_near_duplicates_brute_force(rows)
    ]
    assert to_multiset(queries.near_duplicate_groups(spark, sample_dir)) == to_multiset(
        expected
    )
