"""Tests for decontamination against synthetic benchmarks."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from cadresync.llm import decontamination
from cadresync.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from cadresync.llm.queries import benchmark_contamination
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.support import to_multiset, lowercase_ascii, create_dataframe

ITEM_SCHEMA = "item_id long, text string"


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text or ""))


def expected_contamination(
    text: str | None, items: list[tuple], window_size: int
) -> tuple:
    words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        ngram_size = min(window_size, len(item_words))
        ngrams = [
            item_words[start : start + ngram_size]
            for start in range(len(item_words) - ngram_size + 1)
            if ngram_size
        ]
        for start in range(len(words)):
            if words[start : start + ngram_size] in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_item_ids - {None})),
    )


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 300])
def test_matches_brute_force_search_regardless_of_benchmark_partitioning(
    spark, max_broadcast_bytes
):
    rng = random.Random(10)

    def generate_text(num_words: int) -> str:
        return "".join(
            rng.choice(["a", "B", "é", "É", "7"]) + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(num_words)
        )

    items = [(item_id, generate_text(rng.randint(3, 12))) for item_id in range(40)]
    items += [
        items[0],
        (77, items[1][1]),
        (None, generate_text(3)),
        (78, None),
        (79, "?!"),
    ]
    texts = [generate_text(rng.randint(0, 40)) for _ in range(300)] + [None, ""]
    docs = make_documents(spark, texts)
    result_df = find_contamination(
        docs.union(docs),
        create_dataframe(spark, items, ITEM_SCHEMA),
        window=5,
        max_broadcast_bytes=max_broadcast_bytes,
    )
    expected = [
        (doc_id, *expected_contamination(text, items, 5))
        for doc_id, text in enumerate(texts)
    ]
    assert to_multiset(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids")
    ) == to_multiset(expected * 2)


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "window_hashes",
        lambda hashes, length: np.zeros_like(hashes[length - 1 :]),
    )
    windows = decontamination.WindowSet([("1", "one two"), ("2", "three four")], 10)
    results = windows.scan(
        pa.array(["two one, Three four", "five six"]), pa.nulls(2)
    ).to_pylist()
    assert [row["item_ids"] for row in results] == [["2"], []]


def test_removes_contaminated_spans_or_whole_documents(spark):
    long_text = "é " * 700_000
    texts = [
        "😀 é: What is, the answer? Rest. what is the answer",
        "what is",
        None,
        long_text + "WHAT is the answer",
    ]
    docs = with_conflicting_columns(make_documents(spark, texts), "spans", "n_hit")
    benchmark_df = create_dataframe(spark, [(1, "What is the answer?")], ITEM_SCHEMA)
    cleaned_rows = sorted(remove_contaminated_spans(docs, benchmark_df).collect())
    assert [row.text for row in cleaned_rows] == [
        "😀 é: ? Rest. ",
        "what is",
        None,
        long_text,
    ]
    assert_conflicting_columns_preserved(cleaned_rows)
    assert to_multiset(drop_contaminated(docs, benchmark_df)) == to_multiset(
        docs.filter("doc_id IN (1, 2)")
    )
    assert drop_contaminated(docs, benchmark_df.limit(0)).count() == 4
    assert find_contamination(docs.limit(0), benchmark_df).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql(sample_dir, "benchmark_contamination")
    assert any(expected["contaminated"].to_pylist())
    assert to_multiset(benchmark_contamination(spark, sample_dir)) == to_multiset(
        expected
    )
