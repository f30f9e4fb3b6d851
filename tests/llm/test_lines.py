"""Tests for fuzzy line deduplication on synthetic lines, checked against an all-pairs comparison."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import col, lit, lower, regexp_extract_all

from cadresync.functions.arrays import with_majority_bits
from cadresync.llm import lines as line_removal
from cadresync.llm.lines import (
    LineMatchConfig,
    drop_repeated_lines,
    compute_line_fingerprints,
)
from cadresync.llm.tables import lean_scratch
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents,
    random_words,
    with_conflicting_columns,
)
from tests.support import (
    to_multiset,
    create_dataframe,
    find_connected_components,
    get_physical_plan,
)

SPARK_HASH_SEED = 42


def simhash(words: tuple[str, ...]) -> int:
    tokens = {*words} if len({*words}) % 2 else {*words, min(words) + "#"}
    hashes = [xxhash.xxh64_intdigest(word.encode(), SPARK_HASH_SEED) for word in tokens]
    return sum(
        (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def edit_distance(a: tuple, b: tuple) -> int:
    row = list(range(len(b) + 1))
    for word in a:
        previous, row = row, [row[0] + 1]
        for i, other in enumerate(b):
            row.append(
                min(row[-1] + 1, previous[i + 1] + 1, previous[i] + (word != other))
            )
    return row[-1]


def expected_similar_pairs(lines: set[tuple], matching: LineMatchConfig) -> list[tuple]:
    fingerprints = {line: simhash(line) for line in lines}
    return [
        (a, b)
        for a, b in combinations(lines, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= matching.max_bits
        and 100 * edit_distance(a, b)
        <= (100 - matching.min_percent) * max(len(a), len(b))
    ]


def test_fingerprints_within_three_bits_always_share_a_bucket():
    masks = LineMatchConfig().masks()
    for bits in combinations(range(64), 3):
        assert any(not any(mask >> bit & 1 for bit in bits) for mask in masks)


@pytest.mark.parametrize(
    "matching",
    [
        LineMatchConfig(),
        LineMatchConfig(max_bits=3),
        LineMatchConfig(max_bits=64),
        LineMatchConfig(max_bits=64, min_percent=40),
    ],
)
def test_matches_all_pairs_within_hamming_and_edit_distance_thresholds(spark, matching):
    # Each synthetic line has one edited copy. Evenly spaced edits change the most bigrams.
    rng = random.Random(7)
    pairs = []
    for _ in range(600):
        words = random_words(rng, rng.randint(2, 60)) + [
            "frequently",
            "repeated",
        ] * rng.choice([0, 0, 1, 8])
        edited = list(words)
        step = rng.choice([2, 4, 5, 5, 6, 30])
        n_deleted, n_inserted = rng.choice([(1, 1), (1, 0), (0, 1)])
        for i in reversed(range(rng.randrange(step), len(words), step)):
            edited[i : i + n_deleted] = random_words(rng, n_inserted)
        pairs.append((tuple(words), tuple(edited)))
    lines = [line for pair in pairs for line in pair]
    word_counts = {line: Counter(line) for line in lines}
    candidate_pairs = (
        {a, b}
        for a, b in combinations(word_counts, 2)
        if not word_counts[a].keys().isdisjoint(b)
        and 100 * (word_counts[a] & word_counts[b]).total()
        >= matching.min_percent * max(len(a), len(b))
    )
    components = find_connected_components(
        lines,
        [
            edge
            for pair in candidate_pairs
            for edge in expected_similar_pairs(pair, matching)
        ],
    )
    retained_indices = {min(map(lines.index, component)) for component in components}
    expected = [
        [i for i in (0, 1) if 2 * doc_id + i not in retained_indices]
        for doc_id in range(len(pairs))
    ]
    deduplicated_df = drop_repeated_lines(
        make_documents(spark, ["\n".join(map(" ".join, pair)) for pair in pairs]),
        matching,
    )
    assert [row.removed_lines for row in sorted(deduplicated_df.collect())] == expected


@pytest.mark.parametrize(
    "matching",
    [LineMatchConfig(), LineMatchConfig(blocks=12, free_blocks=11, max_bits=12)],
)
def test_keeps_first_line_of_each_connected_component(spark, matching):
    rng = random.Random(5)
    lines = [tuple(random_words(rng, rng.randint(5, 40))) for _ in range(12)]
    for _ in range(350):
        words = list(rng.choice(lines))
        for _ in range(rng.choice([0, 1, 1, 2])):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 1)] = random_words(rng, 1)
        rotation = rng.randrange(len(words)) if rng.random() < 0.2 else 0
        lines.append(tuple(words[rotation:] + words[:rotation]))
    rng.shuffle(lines)
    components = find_connected_components(
        lines, expected_similar_pairs(set(lines), matching)
    )
    retained_indices = {min(map(lines.index, component)) for component in components}
    assert 12 < len(components) < len(set(lines)) - 100

    def build_texts(indices: set[int]) -> list[str]:
        chunks = (
            range(start, min(start + 7, len(lines)))
            for start in range(0, len(lines), 7)
        )
        return [
            "\n".join(" ".join(lines[i]) for i in chunk if i in indices)
            for chunk in chunks
        ]

    deduplicated_df = drop_repeated_lines(
        make_documents(spark, build_texts(set(range(len(lines))))), matching
    )
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        enumerate(build_texts(retained_indices))
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    # Synthetic data: edited copies of one line, plus copies made dissimilar by a long suffix.
    rng = random.Random(11)
    words = random_words(rng, 30)
    lines = [
        tuple(
            random_words(rng, 1)[0] if rng.random() < 0.08 else word for word in words
        )
        for _ in range(300)
    ]
    lines += [(*words, *random_words(rng, rng.randint(5, 12))) for _ in range(100)]
    original_pair_up = line_removal._pair_up
    pair_counts = []

    def pair_up_spy(*args):
        pairs_df = original_pair_up(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(line_removal, "_pair_up", pair_up_spy)
    deduplicated_df = drop_repeated_lines(make_documents(spark, map(" ".join, lines)))
    components = find_connected_components(
        lines, expected_similar_pairs(set(lines), LineMatchConfig())
    )
    assert {row.doc_id for row in deduplicated_df.collect() if row.text} == {
        min(map(lines.index, component)) for component in components
    }
    assert sum(pair_counts) < 5 * len(lines)


def test_fingerprints_match_reference_simhash_without_shuffle(spark):
    words = list(dict.fromkeys(random_words(random.Random(12), 40_000)))
    lines = [
        tuple(words[:size]) for size in (1, 2, 126, 127, 128, 129, 2**15 - 1, 2**15)
    ]
    fingerprints_df = compute_line_fingerprints(
        make_documents(spark, map(" ".join, lines))
    )
    assert [row.simhash % 2**64 for row in sorted(fingerprints_df.collect())] == list(
        map(simhash, lines)
    )
    assert "Exchange" not in get_physical_plan(fingerprints_df)


def test_majority_bits_are_exact_at_block_boundaries_and_for_identical_values(spark):
    rng = random.Random(13)
    arrays = [[rng.getrandbits(64) - 2**63 for _ in range(size)] for size in range(260)]
    arrays += [
        [value] * size
        for value in (0, -1, -(2**63))
        for size in (1, 15, 16, 120, 121, 240, 241, 70_000)
    ]
    result_df = with_majority_bits(
        create_dataframe(spark, enumerate(arrays), "id long, votes array<long>"),
        "votes",
        "majority",
    )
    assert [
        row.majority % 2**64 for row in sorted(result_df.drop("votes").collect())
    ] == [
        sum(
            (2 * sum(value >> bit & 1 for value in values) > len(values)) << bit
            for bit in range(64)
        )
        for values in arrays
    ]


def test_word_hashes_are_reused_for_simhash_and_bigram_keys(spark):
    docs_df = make_documents(spark, ["some made up words"])
    matching = LineMatchConfig()
    plan = get_physical_plan(
        compute_line_fingerprints(
            docs_df, matching, line_removal._word_pair_keys(docs_df, matching)
        )
    )
    # One lambda hashes the words and the other hashes the selected keys.
    assert plan.count("xxhash64(lambda") + plan.count("hash(lambda") == 2


def test_arrays_are_concatenated_and_sorted_outside_interpreted_lambda_calls(spark):
    # Keys are sorted a second time only for lines that share common bigrams.
    docs_df = make_documents(
        spark, [f"some made up words {suffix}" for suffix in "abc"]
    )
    matching = LineMatchConfig()
    plan = get_physical_plan(
        compute_line_fingerprints(
            docs_df, matching, line_removal._word_pair_keys(docs_df, matching)
        )
    )
    assert "zip_with(firsts#" in plan and "transform(keys#" in plan


@pytest.mark.parametrize(
    ("bound", "join"), [(None, "ShuffledHashJoin"), ("1b", "SortMergeJoin")]
)
def test_bucket_join_uses_sort_merge_only_above_hash_join_threshold(
    spark, configure, bound, join
):
    conf_names = (
        ["maxShuffledHashJoinLocalMapThreshold", "advisoryPartitionSizeInBytes"]
        if bound
        else []
    )
    configure({f"spark.sql.adaptive.{name}": bound for name in conf_names})
    original_conf = spark.conf.getAll
    words = random_words(random.Random(14), 200)
    docs_df = make_documents(spark, [" ".join(words), " ".join(words[1:])])
    spark.sparkContext.setJobDescription(join)
    try:
        deduplicated_df = drop_repeated_lines(docs_df)
    finally:
        spark.sparkContext.setJobDescription(None)
    assert [row.removed_lines for row in sorted(deduplicated_df.collect())] == [[], [0]]
    assert spark.conf.getAll == original_conf
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = (
        execution.physicalPlanDescription()
        for execution in map(executions.apply, range(executions.size()))
        if execution.description() == join
    )
    bucket_join_pattern = r"\) (\w+Join) \[codegen id : \d+\]\n.*\n.*\nJoin type: LeftSemi\nJoin condition: .*bit_count"
    assert re.findall(bucket_join_pattern, "".join(plans)) == [join]


def test_fingerprint_collisions_do_not_drop_matches(spark):
    # Synthetic lines. Swapping two words preserves the fingerprint, so each one appears twice in its buckets.
    rng = random.Random(15)
    lines = []
    for _ in range(8):
        words = random_words(rng, 200)
        lines += [
            (*prefix, *words, *suffix)
            for prefix in ("", "c")
            for suffix in ("ab", "ba")
        ]
    components = find_connected_components(
        lines, expected_similar_pairs(set(lines), LineMatchConfig())
    )
    assert len(components) == 8
    deduplicated_df = drop_repeated_lines(make_documents(spark, map(" ".join, lines)))
    assert {row.doc_id for row in deduplicated_df.collect() if row.text} == {
        min(map(lines.index, component)) for component in components
    }


@pytest.mark.parametrize(
    ("keep_numbers", "word"), [(False, r"[\p{L}\p{M}]+"), (True, r"[\p{L}\p{M}\p{N}]+")]
)
def test_tokenization_matches_word_regex_for_any_separator(spark, keep_numbers, word):
    texts = [
        None,
        "",
        "  ",
        " a  B ",
        "it's x2y,z",
        "a\tb\u00a0c\u3000d\r",
        "E\u0301 ΟΔΟΣ İ 漢字 \U00010400😀x ٣",
    ]
    expected_words = regexp_extract_all(lower("text"), lit(word), 0)
    result_df = make_documents(spark, texts).select(
        LineMatchConfig(keep_numbers=keep_numbers).words(col("text")), expected_words
    )
    assert all(words == expected for words, expected in result_df.collect())


def test_scratch_config_is_restored_on_context_exit(spark):
    original_conf = spark.conf.getAll
    with lean_scratch(spark, {"parquet.enable.dictionary": "false"}):
        assert spark.conf.get("parquet.enable.dictionary") == "false"
    assert spark.conf.getAll == original_conf


def test_handles_edge_case_rows(spark):
    long_line = random_words(random.Random(6), 60_000)
    rows = [
        (5, "Own words\n\n---\n© 2021, ALL rights reserved!\r\nown   WORDS"),
        (None, "2020 all rights reserved\n\n---"),
        (6, None),
        (7, ""),
        *[(8, "twice\nown words")] * 2,
        (9, " ".join(long_line)),
        (10, " ".join([*long_line[:999], "other", *long_line[1000:]])),
    ]
    docs_df = with_conflicting_columns(
        create_dataframe(spark, rows, "doc_id long, text string"), "n_lines", "lines"
    )
    actual = drop_repeated_lines(docs_df).collect()
    assert to_multiset(
        (row.doc_id, row.text, row.n_lines, row.removed_lines) for row in actual
    ) == to_multiset(
        [
            (5, "Own words\n\n---", 5, [3, 4]),
            (*rows[1], 3, []),
            (6, None, 0, []),
            (7, "", 1, []),
            *[(8, "twice", 2, [1])] * 2,
            (*rows[-2], 1, []),
            (10, "", 1, [0]),
        ]
    )
    assert_conflicting_columns_preserved(actual)


def test_keep_numbers_distinguishes_lines_that_differ_only_in_digits(spark):
    docs_df = make_documents(spark, ["page 1", "page 2"])
    distinct_dfs = [
        compute_line_fingerprints(docs_df, LineMatchConfig(keep_numbers=keep))
        .select("line")
        .distinct()
        for keep in (0, 1)
    ]
    assert [df.count() for df in distinct_dfs] == [1, 2]


def test_empty_input_returns_empty_result(spark):
    assert drop_repeated_lines(make_documents(spark, [])).isEmpty()
