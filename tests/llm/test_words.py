"""Tests for vectorized tokenization and encoding, checked against reference implementations."""

from __future__ import annotations

import base64
from itertools import pairwise

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cadresync.llm.subwords import SPLIT_PATTERN
from cadresync.llm.tables import lean_scratch, sample_at_most
from cadresync.llm.tasks import chunk_slices
from cadresync.llm.words import TokenizedTexts
from tests.support import to_multiset

TEXTS = st.lists(st.text("aAsÉé1'. \n\t\0\xa0 　😀中", max_size=60), max_size=6)


@pytest.fixture(scope="module")
def published(vocabulary) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, vocabulary.ranks.splitlines())
    }
    return tiktoken.Encoding(
        "published", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None)
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()))
    expected = [text.encode().lower().split() for text in texts]
    words = [
        tokenized.data[start:end]
        for start, end in zip(tokenized.starts, tokenized.ends)
    ]
    assert [words[start:end] for start, end in pairwise(tokenized.bounds)] == expected
    assert (
        len(set(words))
        == len(set(tokenized.hashes()))
        == len(set(zip(words, tokenized.hashes())))
    )


def test_word_hash_depends_on_every_byte():
    variants = [
        "x" * i + "y" + "x" * (length - i - 1)
        for length in range(1, 50)
        for i in range(length)
    ]
    assert len(set(TokenizedTexts(pa.array(variants)).hashes())) == len(variants)


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_token_ids_match_tiktoken(vocabulary, published, texts):
    token_ids, offsets = vocabulary.encode(pa.array(texts, pa.string()))
    expected = [[*published.encode_ordinary(text), vocabulary.end_id] for text in texts]
    assert [
        token_ids[start:end].tolist() for start, end in pairwise(offsets)
    ] == expected


def test_very_long_words_and_literal_end_token_round_trip(vocabulary):
    texts = ["中é" * 20_000, "", "<|endoftext|>", " " * 40_000]
    assert vocabulary.decode(vocabulary.encode(pa.array(texts))[0]) == texts


def test_chunk_slices_cover_all_rows_without_splitting_any():
    assert chunk_slices(pa.array(["abc", None, "de", "x" * 20, "f"]), 4) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 5),
    ]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(5000)
    assert to_multiset(sample_at_most(df, 50)) == to_multiset(
        sample_at_most(df.repartition(3), 50)
    )
    assert [sample_at_most(df, size).count() for size in (50, 9000)] == [50, 5000]


def test_session_config_is_restored_after_exception(spark):
    original_codec = spark.conf.get("spark.sql.parquet.compression.codec")
    with pytest.raises(ZeroDivisionError), lean_scratch(spark):
        raise ZeroDivisionError
    assert spark.conf.get("spark.sql.parquet.compression.codec") == original_codec
