"""Tests for the operators on synthetic data, checked against hand-computed or brute-force results."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations, pairwise, product
from string import ascii_letters

import pytest
from pyspark.sql.functions import col, lit

from cadresync.errors import DataQualityError, MissingColumnsError
from cadresync.operators import columns, similarity
from cadresync.operators.buckets import split_skewed_buckets
from cadresync.operators.dedupe import (
    most_frequent_per_key,
    first_occurrences,
    latest_per_key,
)
from cadresync.operators.edits import build_single_edit_edges
from cadresync.operators.graphs import connected_components, resolve_chains
from cadresync.operators.intervals import find_overlapping_pairs
from cadresync.operators.joins import absent_from, lookup_join, semi_join
from cadresync.operators.merge import changed_rows, update_matching
from cadresync.operators.numbering import consecutive_pairs, add_row_numbers
from cadresync.operators.rules import (
    first_failed_rule,
    require_no_rejects,
    split_valid_rejected,
)
from cadresync.operators.similarity import find_similar_texts
from cadresync.workspace import ScratchSpace
from tests.support import (
    to_multiset,
    create_dataframe,
    find_connected_components,
    is_within_one_edit,
    trigram_similarity,
)


def test_missing_values_become_null_regardless_of_column_name(spark):
    df = create_dataframe(
        spark,
        [(" ", float("nan"), 0), ("a", 1.5, None)],
        "`a.b` string, ratio double, n int",
    )
    assert to_multiset(columns.missing_to_null(df)) == to_multiset(
        [(None, None, 0), ("a", 1.5, None)]
    )


def test_dropping_or_renaming_missing_column_raises(spark):
    with pytest.raises(MissingColumnsError, match="gone"):
        columns.drop_columns(spark.range(1), "id", "gone")
    with pytest.raises(MissingColumnsError, match="gone"):
        columns.rename_columns(spark.range(1), {"gone": "new"})


def test_deduplication_returns_one_row_per_key(spark):
    rows = [
        ("a", "y", 1),
        ("a", "x", 2),
        ("a", None, 3),
        (None, None, 5),
        (None, None, 4),
    ]
    df = create_dataframe(spark, rows, "k string, v string, seq int")
    assert to_multiset(latest_per_key(df, ["k"], ["seq"])) == to_multiset(
        [("a", None, 3), (None, None, 5)]
    )
    assert to_multiset(first_occurrences(df, ["k"], "seq")) == to_multiset(
        [("a", 1), (None, 4)]
    )
    assert to_multiset(most_frequent_per_key(df, ["k"], "v")) == to_multiset(
        [("a", "x"), (None, None)]
    )


def test_nulls_match_only_on_null_safe_join_keys(spark):
    df = create_dataframe(
        spark, [("a", None), (None, None), ("", None), ("a", 0)], "k string, d int"
    )
    lookup_df = create_dataframe(
        spark,
        [("a", None, 1), ("a", None, 2), (None, None, 3)],
        "k string, d int, id int",
    )
    assert to_multiset(lookup_join(df, lookup_df, ["k", "d"])) == to_multiset([])
    assert to_multiset(
        lookup_join(df, lookup_df, ["k", "d"], "left", nulls_match=["d"])
    ) == to_multiset(
        [
            ("a", None, 1),
            ("a", None, 2),
            (None, None, None),
            ("", None, None),
            ("a", 0, None),
        ]
    )
    assert to_multiset(semi_join(df, lookup_df, ["k", "d"])) == to_multiset(
        [("a", None), (None, None)]
    )
    assert to_multiset(absent_from(df, lookup_df, ["k", "d"])) == to_multiset(
        [("", None), ("a", 0)]
    )


def test_update_overwrites_all_matching_rows_even_with_null(spark):
    target_rows = [(1, "a", "old"), (2, "a", None), (3, "b", "same"), (4, "c", "x")]
    target_df = create_dataframe(spark, target_rows, "id int, k string, v string")
    source_df = create_dataframe(
        spark, [("a", None), ("b", "same"), ("new", "y")], "k string, v string"
    )
    assert to_multiset(update_matching(target_df, source_df, ["k"])) == to_multiset(
        [
            (1, "a", None, "update"),
            (2, "a", None, "update"),
            (3, "b", "same", "update"),
            (4, "c", "x", "keep"),
        ]
    )
    assert to_multiset(changed_rows(target_df, source_df, ["k"])) == to_multiset(
        [(1, "a", None)]
    )


def test_late_arriving_row_does_not_overwrite_newer_row(spark):
    target_df = create_dataframe(
        spark,
        [("newer", 9), ("equal", 5), ("older", 1), ("never", None)],
        "k string, at int",
    )
    merged_df = update_matching(
        target_df, target_df.withColumn("at", lit(5)), ["k"], newer_by=["at"]
    )
    expected = [
        ("newer", 9, "keep"),
        ("equal", 5, "keep"),
        ("older", 5, "update"),
        ("never", 5, "update"),
    ]
    assert to_multiset(merged_df) == to_multiset(expected)


def test_rejection_reason_is_first_failed_rule(spark):
    failure_conditions = {"small": col("id") < 2, "not_three": col("id") != 3}
    valid_df, rejected_df = split_valid_rejected(
        spark.range(4).withColumn("reason", first_failed_rule(failure_conditions))
    )
    assert to_multiset(valid_df) == to_multiset([(3,)])
    with pytest.raises(DataQualityError, match="rows: 1 not_three, 2 small"):
        require_no_rejects(rejected_df, "rows")


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_consecutive_in_code_point_order(spark, configure, partitions):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": partitions,
        }
    )
    names = ["", "Z", "a", "é", "\uffee", "😀", *map(str, range(300))]
    df = create_dataframe(
        spark, [(name,) for name in [*names, None]], "name string"
    ).repartition(3)
    expected = [
        (name, 2**40 + rank)
        for rank, name in enumerate([None, *sorted(names)], start=1)
    ]
    assert to_multiset(
        add_row_numbers(df, ["name"], "id", after=2**40)
    ) == to_multiset(expected)


def test_consecutive_pairs_span_partition_boundaries(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    groups = {"hot": range(200), "alone": [5], "pair": [3, 900]}
    df = create_dataframe(
        spark,
        [(key, n) for key, members in groups.items() for n in members],
        "k string, n int",
    )
    pairs_df = consecutive_pairs(df, ["k"], ["n"]).select(
        "k", "earlier.n", col("later.n").alias("next")
    )
    assert to_multiset(pairs_df) == to_multiset(
        (key, *pair) for key, members in groups.items() for pair in pairwise(members)
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    random_edges = [tuple(rng.sample(range(1000, 1200), 2)) for _ in range(120)]
    edges = [
        *pairwise(range(300)),
        *((500, n) for n in range(501, 700)),
        *random_edges,
        (0, 0),
        (1, 0),
    ]
    rows = connected_components(
        create_dataframe(spark, edges, "a long, b long")
    ).collect()
    nodes = {node for edge in edges for node in edge}
    assert sorted(row.node for row in rows) == sorted(nodes)
    components = {
        frozenset(row.node for row in rows if row.component == label)
        for _, label in rows
    }
    assert components == find_connected_components(nodes, edges)


def test_resolve_chains_finds_terminal_nodes_and_detects_cycles(spark):
    chain = {n: n + 1 for n in range(70)}
    cycle_with_tail = {100: 101, 101: 102, 102: 103, 103: 101}
    edges_df = create_dataframe(
        spark,
        [*chain.items(), *cycle_with_tail.items(), (200, 69)],
        "node int, next int",
    )
    expected = [
        *((n, 70, 70 - n) for n in chain),
        *((n, None, None) for n in cycle_with_tail),
        (200, 70, 2),
    ]
    assert to_multiset(resolve_chains(edges_df)) == to_multiset(expected)


def test_single_edit_edges_yield_same_components_as_brute_force(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices("ab😀 ", k=rng.randrange(3, 9))) for _ in range(250)]
    texts += [
        "",
        "x",
        "wxyz",
        "xwyz",
        "q" * 600 + "r",
        "q" * 600 + "s",
        "q" * 600 + "tuv",
    ]
    edges = build_single_edit_edges(
        create_dataframe(spark, enumerate(texts), "node int, text string")
    ).collect()
    nodes = range(len(texts))
    assert all(is_within_one_edit(texts[a], texts[b]) for a, b in edges)
    brute_force_edges = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if is_within_one_edit(texts[a], texts[b])
    ]
    assert find_connected_components(nodes, edges) == find_connected_components(
        nodes, brute_force_edges
    )


def test_single_edit_is_detected_at_every_position(spark):
    rng = random.Random(6)
    pairs = []
    for length in (7, 8, 9, 16, 17):
        for position, replacement in product(range(length), ("", "😀")):
            text = "".join(rng.choices(ascii_letters, k=length))
            pairs.append((text, text[:position] + replacement + text[position + 1 :]))
    texts_df = create_dataframe(
        spark,
        enumerate(text for pair in pairs for text in pair),
        "node int, text string",
    )
    assert set(to_multiset(build_single_edit_edges(texts_df))) == {
        (2 * i, 2 * i + 1) for i in range(len(pairs))
    }


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_similarity_join_has_no_false_positives_and_high_recall(spark, threshold):
    rng = random.Random(3)
    right = [
        "".join(rng.choices("abcdefgh 😀", k=rng.randrange(3, 60))) for _ in range(200)
    ] + ["ab", "", "abcdefg"]
    left = [text[: rng.randrange(len(text) // 2, len(text) + 1)] for text in right] + [
        "ab",
        "abcdef",
    ]
    input_dfs = (
        create_dataframe(spark, [(text,) for text in [*texts, None]], "text string")
        for texts in (left, right)
    )
    actual = to_multiset(find_similar_texts(*input_dfs, threshold))
    scored_pairs = {(a, b, trigram_similarity(a, b)) for a, b in product(left, right)}
    expected = to_multiset(pair for pair in scored_pairs if pair[2] >= threshold)
    assert not actual - expected
    assert len(actual) >= 0.98 * len(expected)


def count_pairs_after_splitting(spark, sets: list[set[int]]) -> Counter:
    """Split one bucket holding all sets and count the buckets shared by each left (even) and right (odd) ID pair."""
    rows = [
        (set_id, set_id % 2 == 0, len(items), 0, list(items))
        for set_id, items in enumerate(sets)
    ]
    df = create_dataframe(
        spark,
        rows,
        "id long, is_left boolean, size int, bucket long, items array<long>",
    )
    with ScratchSpace(spark) as scratch:
        entries_df = split_skewed_buckets(df.drop("items"), df, 0.8, scratch)
        right_df = entries_df.filter("NOT is_left").selectExpr("bucket", "id AS other")
        return to_multiset(
            entries_df.filter("is_left").join(right_df, "bucket").select("id", "other")
        )


def test_splitting_skewed_bucket_preserves_similar_pairs(spark):
    rng = random.Random(8)
    sets = [
        {*range(20), *rng.sample(range(100, 160), rng.randrange(4, 9))}
        for _ in range(4000)
    ]
    all_pairs = list(product(range(0, len(sets), 2), range(1, len(sets), 2)))
    similar_pairs = {
        (a, b)
        for a, b in all_pairs
        if 9 * len(sets[a] & sets[b]) >= 4 * (len(sets[a]) + len(sets[b]))
    }
    pair_counts = count_pairs_after_splitting(spark, sets)
    assert similar_pairs and similar_pairs <= pair_counts.keys()
    assert pair_counts.total() < len(all_pairs) / 5


@pytest.mark.parametrize("size", [1, 20])
def test_bucket_of_identical_sets_is_not_split(spark, size):
    pair_counts = count_pairs_after_splitting(spark, [set(range(size))] * 200)
    assert len(pair_counts) == pair_counts.total() == 100 * 100


def test_similarity_join_matches_texts_with_common_prefix(spark):
    rng = random.Random(9)
    left, right = (
        {f"Basic leadership course {rng.randrange(10**6):06}" for _ in range(600)}
        for _ in range(2)
    )
    actual = to_multiset(
        find_similar_texts(
            *(
                create_dataframe(spark, zip(texts), "text string")
                for texts in (left, right)
            ),
            0.8,
        )
    )
    expected = to_multiset(
        pair
        for a, b in product(left, right)
        if (pair := (a, b, trigram_similarity(a, b)))[2] >= 0.8
    )
    assert not actual - expected
    assert len(actual) >= 0.98 * len(expected) > 0


def test_dissimilar_texts_with_common_prefix_are_pruned_before_scoring(
    spark, monkeypatch
):
    rng = random.Random(10)
    suffixes = ["".join(rng.choices("bdgklmnprstaeiou", k=9)) for _ in range(600)]
    names = [f"Basic leadership course for pilots {suffix}" for suffix in suffixes]
    left = names[:300] + [name + "s" for name in names[-50:]]
    right = names[300:]
    original_scored = similarity._scored
    candidate_counts = []

    def scored_spy(candidates_df, texts_df):
        candidate_counts.append(candidates_df.count())
        return original_scored(candidates_df, texts_df)

    monkeypatch.setattr(similarity, "_scored", scored_spy)
    actual = to_multiset(
        find_similar_texts(
            *(
                create_dataframe(spark, zip(texts), "text string")
                for texts in (left, right)
            ),
            0.8,
        )
    )
    expected = to_multiset(
        pair
        for a, b in product(left, right)
        if (pair := (a, b, trigram_similarity(a, b)))[2] >= 0.8
    )
    assert actual == expected
    assert 50 <= len(actual) <= sum(candidate_counts) <= 2 * len(actual)


def test_overlapping_pairs_match_brute_force(spark):
    rng = random.Random(4)
    intervals = []
    for i in range(300):
        start = date(1969, 6, 1) + timedelta(rng.randrange(400))
        intervals.append(
            (
                i % 2,
                i,
                start,
                start + timedelta(rng.choice([0, 0, 1, 15, 16, 300, 70_000])),
            )
        )
    pairs_df = find_overlapping_pairs(
        create_dataframe(spark, intervals, "k int, id int, a date, b date"),
        ["k"],
        "id",
        "a",
        "b",
    )
    expected = [
        (x[1], y[1])
        for x, y in combinations(intervals, 2)
        if x[0] == y[0] and x[2] <= y[3] and y[2] <= x[3]
    ]
    assert to_multiset(
        pairs_df.selectExpr(
            "least(earlier.id, later.id)", "greatest(earlier.id, later.id)"
        )
    ) == to_multiset(expected)
