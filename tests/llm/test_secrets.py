"""Tests for secret scanning. All credentials are fake, generated from random characters."""

from __future__ import annotations

import hashlib
import random
import re
import string
from itertools import product

import pytest

from cadresync.llm.automata import infer_automaton
from cadresync.llm.queries import secret_scan
from cadresync.llm.secrets import find_secrets, learn_formats
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents,
    random_words,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import create_dataframe

HEX = "0123456789abcdef"
UPPER = string.ascii_uppercase + string.digits
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def make_fake_secret(
    rng: random.Random, prefix: str, alphabet: str, length: int
) -> str:
    return prefix + "".join(rng.choices(alphabet, k=length))


def expected_spans(
    text: str | None, with_names: bool = False
) -> list[tuple[str, int, int]]:
    rules = [
        ("assign", ASSIGNMENT_PATTERN, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span(0 if with_names else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_state_merging_preserves_fixed_prefix_and_collapses_random_suffix():
    rng = random.Random(1)
    automaton = infer_automaton(
        make_fake_secret(rng, "AKIA", UPPER, 16).encode() for _ in range(300)
    )
    assert 5 <= len(automaton.successors) <= 8
    unseen_suffix = make_fake_secret(rng, "", UPPER, 16).encode()
    assert (
        automaton.log_likelihood(b"AKIA" + unseen_suffix)
        > automaton.log_likelihood(b"AIKA" + unseen_suffix) + 10
    )
    assert all(
        sum(2**log_prob for log_prob in state) == pytest.approx(1)
        for state in automaton.log_probabilities
    )


def test_state_merging_recovers_probabilities_of_known_automaton():
    rng = random.Random(2)
    examples = [
        b"#" + b"+-" * next(n for n in range(99) if rng.random() < 0.5)
        for _ in range(3000)
    ]
    automaton = infer_automaton(examples)
    assert len(automaton.successors) == 3
    assert [
        automaton.log_likelihood(b"#" + b"+-" * n) for n in range(4)
    ] == pytest.approx([-1, -2, -3, -4], abs=0.15)


def test_rule_based_detection_matches_reference_regexes(spark):
    rng = random.Random(3)
    parts = [
        "é😀 ",
        "ToKeN",
        "api_key",
        "ſecret",
        "'",
        " = ",
        ":",
        "abcde",
        "AKIA" + "Z" * 15,
        "7",
        "f" * 23,
        "\n",
    ]
    texts = ["".join(rng.choices(parts, k=14)) for _ in range(400)] + [
        None,
        "",
        "é " * 600_000 + "passwd=abcdef",
    ]
    docs_df = with_conflicting_columns(make_documents(spark, texts), "secrets")
    rows = sorted(find_secrets(docs_df, learn_formats(docs_df)).drop("text").collect())
    actual = [
        [tuple(span) for span in row.secrets if not span.kind.startswith("like_")]
        for row in rows
    ]
    assert actual == [expected_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert_conflicting_columns_preserved(rows)


def test_learned_formats_detect_credentials_outside_assignments(spark):
    rng = random.Random(4)
    alphabet = string.ascii_letters + string.digits
    assignment_texts = [
        f"{' '.join(random_words(rng, 80))} token={make_fake_secret(rng, 'zz_', alphabet, 30)}"
        for _ in range(60)
    ]
    examples = [
        ("vendor", make_fake_secret(rng, "QX-", "PQRS7", 20)) for _ in range(40)
    ]
    labelled_df = create_dataframe(spark, examples, "kind string, value string")
    standalone_texts = [
        f"é {make_fake_secret(rng, 'zz_', alphabet, 30)}.",
        make_fake_secret(rng, "QX-", "PQRS7", 20),
        "bandolimeterupsandarum",
    ]
    formats = learn_formats(
        make_documents(spark, assignment_texts + standalone_texts), labelled_df
    )
    actual = [
        list(map(tuple, row.secrets))
        for row in sorted(
            find_secrets(make_documents(spark, standalone_texts), formats).collect()
        )
    ]
    assert actual == [[("like_assign", 2, 35)], [("like_vendor", 0, 23)], []]


def test_detects_full_span_of_short_and_dotted_credentials(spark):
    # These credentials are fake test data.
    rng = random.Random(5)
    *short_examples, unseen_short = (
        make_fake_secret(rng, "QX", "PQRS7", 8) for _ in range(41)
    )
    *dotted_examples, unseen_dotted = (
        f"{make_fake_secret(rng, 'zz.', UPPER, 9)}.{make_fake_secret(rng, '', UPPER, 20)}=="
        for _ in range(61)
    )
    assignment_texts = [
        f"{'. '.join(random_words(rng, 80))} token={value}" for value in dotted_examples
    ]
    labelled_df = create_dataframe(
        spark, [("pin", value) for value in short_examples], "kind string, value string"
    )
    formats = learn_formats(make_documents(spark, assignment_texts), labelled_df)
    texts = [
        f"é {unseen_short}.",
        f"é {unseen_dotted}.",
        f"id={unseen_dotted}",
        f"token={unseen_dotted}",
        "bando.meter.sand.",
    ]
    actual = [
        list(map(tuple, row.secrets))
        for row in sorted(find_secrets(make_documents(spark, texts), formats).collect())
    ]
    assert actual == [
        [("like_pin", 2, 12)],
        [("like_assign", 2, 37)],
        [("like_assign", 3, 38)],
        [("assign", 6, 41)],
        [],
    ]


def test_learns_no_formats_from_empty_or_secret_free_corpus(spark):
    for rows in ([], list(product([None, 1, 1], [None, "x" * 40]))):
        docs_df = create_dataframe(spark, rows, "doc_id long, text string")
        formats = learn_formats(docs_df)
        assert not formats.formats
        assert [row.secrets for row in find_secrets(docs_df, formats).collect()] == [
            []
        ] * len(rows)


def test_secret_scan_includes_key_name_in_assignment_span(spark, tmp_path):
    # These credentials are fake test data.
    text = f'é😀 "API_Key" : "{"f" * 24}" token=short passwd=abcdef'
    make_documents(spark, [text]).write.parquet(f"{tmp_path}/documents.parquet")
    [row] = secret_scan(spark, str(tmp_path)).collect()
    formatted_spans = "assign:4:40,hex:16:40,assign:54:67"
    assert tuple(row) == (
        0,
        2,
        0,
        1,
        hashlib.sha256(formatted_spans.encode()).hexdigest(),
        formatted_spans,
    )


def test_secret_scan_hashes_rule_based_spans_and_does_not_flag_clean_documents(
    spark, sample_dir
):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir, "documents")
    }
    rows = secret_scan(spark, sample_dir).collect()
    assert len(rows) == len(texts) and any(row.n_hex for row in rows)
    for row in rows:
        spans = expected_spans(texts[row.doc_id], with_names=True)
        formatted_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(formatted_spans.encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
        assert bool(row.spans) == bool(spans)
