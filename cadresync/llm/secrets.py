"""Detect credentials in text using regex rules and formats learned from the rule matches.

The rules label credentials with an explicit indicator, such as the value in `token = "..."`. One
automaton per label learns their format and then detects the same kind of credential where there
is no such indicator. Each step scans every text once, and neither shuffles the texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    length,
    posexplode,
    regexp_extract,
    regexp_replace,
    split,
)

from cadresync.llm.automata import (
    END_SYMBOL,
    ALPHABET_SIZE,
    Automaton,
    infer_automaton,
    build_bigram_automaton,
)
from cadresync.llm.tables import sample_at_most
from cadresync.llm.tasks import (
    make_chunked_udf,
    map_partitions,
    chunk_slices,
    sanitized_text,
)
from cadresync.llm.words import TokenizedTexts, build_byte_lookup, code_point_offsets
from cadresync.workspace import ScratchSpace

# Maps each kind to (regex, minimum secret length). The capture group is the secret.
_RULES = {
    "assign": (
        rb"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (rb"(AKIA[A-Z0-9]+)", 20),
    "hex": (rb"([0-9a-f]{24,})", 24),
}
RULE_KINDS = tuple(_RULES)

_ANY_RULE = b"|".join(pattern for pattern, _ in _RULES.values())
_BASE_ALPHABET = r"A-Za-z0-9+/_\-"
_BASE_ALPHABET_RUN = re.compile(f"[{_BASE_ALPHABET}]+".encode())
_BYTE_TO_SYMBOL = bytes(
    value if printable else END_SYMBOL
    for value, printable in enumerate(build_byte_lookup(rb"[!-~]"))
)
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class SecretFormat:
    """An automaton for one kind of credential, with a background model (`ordinary`) over the same alphabet.

    `shortest` is the minimum example length. `marks` holds the leading, inner and trailing special characters
    seen in the examples, meaning anything other than letters, digits and `+/_-`.
    """

    automaton: Automaton
    ordinary: Automaton
    shortest: int
    marks: tuple[str, str, str]

    @cached_property
    def pattern(self) -> re.Pattern[bytes]:
        prefix, infix, suffix = (
            f"[{re.escape(chars)}]*+" if chars else "" for chars in self.marks
        )
        return re.compile(
            f"{prefix}(?:[{_BASE_ALPHABET}]++(?:{infix}[{_BASE_ALPHABET}]++)*)?{suffix}".encode()
        )


@dataclass(frozen=True)
class SecretFormats:
    """Learned formats by credential kind, with a background model of corpus words over the base alphabet."""

    formats: dict[str, SecretFormat]
    ordinary: Automaton

    def matches(
        self, text: bytes, min_length: int, min_bits: float
    ) -> list[tuple[str, int, int]]:
        """Return (kind, start, end) for candidates with a log-likelihood ratio of at least `min_bits`.

        Results are sorted by length and then by log-likelihood ratio, both descending.
        """
        candidates = []
        base_spans = {match.span() for match in _BASE_ALPHABET_RUN.finditer(text)}
        for kind, fmt in self.formats.items():
            for start, end in base_spans | {
                match.span() for match in fmt.pattern.finditer(text) if match[0]
            }:
                if end - start >= min(min_length, fmt.shortest):
                    background = (
                        self.ordinary if (start, end) in base_spans else fmt.ordinary
                    )
                    log_ratio = fmt.automaton.log_likelihood(
                        text[start:end]
                    ) - background.log_likelihood(text[start:end])
                    candidates.append((end - start, log_ratio, kind, start, end))
        return [
            (kind, start, end)
            for _, log_ratio, kind, start, end in sorted(candidates, reverse=True)
            if log_ratio >= min_bits
        ]


def learn_formats(
    docs: DataFrame,
    labelled: DataFrame | None = None,
    *,
    max_examples: int = 2000,
    max_example_length: int = 256,
) -> SecretFormats:
    """Learn secret formats from rule matches in `docs` and optional `labelled` examples (`kind`, `value`).

    The background model uses all documents. Each kind is fitted on a sample of at most `max_examples`
    distinct ASCII credentials of at most `max_example_length` characters. Its minimum length and special
    characters come from all eligible examples, not just the sample. Kinds with no examples are omitted.
    """
    texts = docs.select(sanitized_text().alias("text"))
    partial_counts = map_partitions(
        texts, _count_evidence, "kind string, value string, count long"
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        total_counts = scratch.keep(
            partial_counts.groupBy("kind", "value").agg(F.sum("count").alias("count"))
        )
        bigram_counts = np.zeros((ALPHABET_SIZE, ALPHABET_SIZE))
        for _, bigram, count in total_counts.filter("kind IS NULL").collect():
            bigram_counts[tuple(bigram.encode())] = count
        examples, kinds = total_counts.select("kind", "value"), set(RULE_KINDS)
        if labelled is not None:
            examples = examples.union(labelled.select("kind", "value")).distinct()
            kinds |= {
                kind
                for (kind,) in labelled.select("kind").dropna().distinct().collect()
            }
        valid_examples = examples.filter(
            col("value").rlike(rf"\A[!-~]{{1,{max_example_length}}}\z")
        )
        formats = {
            kind: _learn_format(
                valid_examples.filter(col("kind") == kind),
                [row.value for row in sample],
                bigram_counts,
            )
            for kind in sorted(kinds)
            if (
                sample := sample_at_most(
                    valid_examples.filter(col("kind") == kind), max_examples
                ).collect()
            )
        }
    return SecretFormats(formats, _build_background_automaton(bigram_counts, ""))


def find_secrets(
    docs: DataFrame,
    formats: SecretFormats,
    *,
    min_length: int = 16,
    min_bits: float = 20.0,
    with_names: bool = False,
) -> DataFrame:
    """Add a `secrets` column of (`kind`, `start`, exclusive `end`) spans in code points, sorted by start.

    Rule matches are always reported, using the `RULE_KINDS`. For an assignment, the span covers the value;
    `with_names` extends it to the full match, from the name to the end of the value.
    Every other token of at least `min_length` letters, digits and `+/_-` is a candidate for each format, as are
    shorter tokens down to the format's minimum example length and tokens with its special characters. A candidate
    is reported as `like_KIND` if its log-likelihood under that format exceeds the background model's by at least
    `min_bits`. Empty texts produce no spans.
    """
    broadcast_formats = docs.sparkSession.sparkContext.broadcast(formats)
    scan_udf = make_chunked_udf(
        docs.sparkSession,
        lambda texts: _scan_for_secrets(
            texts, broadcast_formats.value, min_length, min_bits, with_names
        ),
        "array<struct<kind: string, start: long, end: long>>",
    )
    return docs.withColumn("secrets", scan_udf(sanitized_text()))


def _learn_format(
    examples: DataFrame, sample: list[str], bigram_counts: np.ndarray
) -> SecretFormat:
    parts = (
        regexp_extract(
            "value", f"^([^{_BASE_ALPHABET}]*)(.*?)([^{_BASE_ALPHABET}]*)$", group
        )
        for group in (1, 2, 3)
    )
    parts_df = examples.select(
        length("value").alias("length"),
        posexplode(array(*parts)).alias("place", "part"),
    )
    chars_df = parts_df.withColumn(
        "mark", explode(split(regexp_replace("part", f"[{_BASE_ALPHABET}]+", ""), ""))
    )
    char_stats = sorted(
        chars_df.groupBy("place", "mark").agg(F.min("length").alias("length")).collect()
    )
    special_chars = tuple(
        "".join(row.mark for row in char_stats if row.place == position)
        for position in range(3)
    )
    automaton = infer_automaton(value.encode() for value in sample)
    return SecretFormat(
        automaton,
        _build_background_automaton(bigram_counts, "".join(special_chars)),
        min(row.length for row in char_stats),
        special_chars,
    )


def _build_alphabet(special_chars: str) -> bytes:
    return build_byte_lookup(f"[{_BASE_ALPHABET}{re.escape(special_chars)}]".encode())


def _build_background_automaton(
    bigram_counts: np.ndarray, special_chars: str
) -> Automaton:
    """Build a bigram model of non-secret words that allows `special_chars`. Other special characters end a word."""
    symbols = np.where(
        np.frombuffer(_build_alphabet(special_chars), bool, ALPHABET_SIZE),
        np.arange(ALPHABET_SIZE),
        END_SYMBOL,
    )
    counts = np.zeros_like(bigram_counts)
    np.add.at(counts, np.ix_(symbols, symbols), bigram_counts)
    counts[END_SYMBOL, END_SYMBOL] = 0
    return build_bigram_automaton(counts)


def _find_rule_spans(texts: pa.Array) -> list[list[tuple[str, int, int, int]]]:
    """Return each text's matches in rule order as (kind, match start, secret start, secret end), in bytes.

    A single linear-time regex pass filters out most texts first.
    """
    encoded = texts.cast(pa.binary())
    spans: list[list] = [[] for _ in range(len(texts))]
    for row in pc.indices_nonzero(
        pc.match_substring_regex(encoded, _ANY_RULE)
    ).to_pylist():
        text = encoded[row].as_py()
        for kind, (pattern, min_length) in _RULES.items():
            matches = re.finditer(pattern, text)
            spans[row] += [
                (kind, match.start(), *match.span(1))
                for match in matches
                if len(match[1]) >= min_length
            ]
    return spans


def _count_evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count rule-matched secrets by kind, and character bigrams in the remaining text under a null kind."""
    bigram_counts = np.zeros(ALPHABET_SIZE**2, np.int64)
    for texts in (
        batch["text"][chunk_slice]
        for batch in batches
        for chunk_slice in chunk_slices(batch["text"])
    ):
        secret_counts, masked_texts = Counter(), []
        for text, spans in zip(
            texts.cast(pa.binary()).to_pylist(), _find_rule_spans(texts)
        ):
            masked_texts.append(bytearray(text.translate(_BYTE_TO_SYMBOL)))
            for kind, _, start, end in spans:
                secret_counts[kind, text[start:end]] += 1
                masked_texts[-1][start:end] = bytes([END_SYMBOL]) * (end - start)
        symbols = np.frombuffer(
            bytes([END_SYMBOL]).join([b"", *masked_texts, b""]), np.uint8
        ).astype(np.uint16)
        bigram_counts += np.bincount(
            symbols[:-1] * ALPHABET_SIZE + symbols[1:], minlength=ALPHABET_SIZE**2
        )
        yield _build_evidence_batch(secret_counts)
    bigram_counts[END_SYMBOL * ALPHABET_SIZE + END_SYMBOL] = 0
    observed_bigrams = np.flatnonzero(bigram_counts).tolist()
    yield _build_evidence_batch(
        {
            (None, bytes(divmod(bigram, ALPHABET_SIZE))): bigram_counts[bigram]
            for bigram in observed_bigrams
        }
    )


def _build_evidence_batch(
    counts: dict[tuple[str | None, bytes], int],
) -> pa.RecordBatch:
    rows = [
        {"kind": kind, "value": value, "count": count}
        for (kind, value), count in counts.items()
    ]
    return pa.RecordBatch.from_pylist(
        rows,
        pa.schema({"kind": pa.string(), "value": pa.string(), "count": pa.int64()}),
    )


def _scan_for_secrets(
    texts: pa.Array,
    formats: SecretFormats,
    min_length: int,
    min_bits: float,
    with_names: bool,
) -> pa.Array:
    rule_spans = _find_rule_spans(texts)
    spans = [
        [
            (kind, match_start if with_names else start, end)
            for kind, match_start, start, end in text_spans
        ]
        for text_spans in rule_spans
    ]
    special_chars = "".join(
        chars for fmt in formats.formats.values() for chars in fmt.marks
    )
    tokens = TokenizedTexts(texts, _build_alphabet(special_chars), keep_case=True)
    text_starts = tokens.text_starts.tolist()
    reported_mask = bytearray(len(tokens.data))
    scan_buffer = bytearray(tokens.data)
    for text_start, text_spans in zip(text_starts, rule_spans):
        for kind, _, start, end in text_spans:
            reported_mask[text_start + start : text_start + end] = b"\1" * (end - start)
            # Blank out the separator so an assignment's name and value do not merge into one candidate.
            if kind == "assign":
                scan_buffer[text_start + start - 1] = ord(" ")
    match_token = cache(lambda token: formats.matches(token, min_length, min_bits))
    min_token_length = min(
        [min_length, *(fmt.shortest for fmt in formats.formats.values())]
    )
    candidates = np.flatnonzero(tokens.ends - tokens.starts >= min_token_length)
    for row, token_start, token_end in zip(
        *(
            values[candidates].tolist()
            for values in (tokens.owners(), tokens.starts, tokens.ends)
        )
    ):
        for kind, *span in match_token(bytes(scan_buffer[token_start:token_end])):
            start, end = (token_start + offset for offset in span)
            if not all(reported_mask[start:end]):
                reported_mask[start:end] = b"\1" * (end - start)
                spans[row].append(
                    (f"like_{kind}", start - text_starts[row], end - text_starts[row])
                )
    for row, text_spans in enumerate(spans):
        if text_spans:
            text = tokens.data[text_starts[row] : text_starts[row + 1]]
            char_offsets = code_point_offsets(
                text, (offset for _, *span in text_spans for offset in span)
            )
            spans[row] = sorted(
                ((kind, char_offsets[a], char_offsets[b]) for kind, a, b in text_spans),
                key=lambda span: span[1],
            )
    return pa.array(spans, _SPANS_TYPE)
