"""Detect and remove benchmark contamination in a corpus by word n-gram overlap.

The benchmark's n-grams are broadcast as a hash set, and each task scans its own texts with a sliding window,
so the corpus is not shuffled. Every hash match is verified against the benchmark's words to rule out collisions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    col,
    lit,
    sha2,
    struct,
    substr,
    unhex,
    when,
    zip_with,
)

from cadresync.llm.tasks import make_chunked_udf, sanitized_text
from cadresync.llm.words import (
    TokenizedTexts,
    build_byte_lookup,
    code_point_offsets,
    window_hashes,
)
from cadresync.operators.joins import lookup_join
from cadresync.workspace import materialize

_WORD_BYTES = build_byte_lookup(rb"[0-9a-z\x80-\xFF]")
_NON_WORD_TO_SPACE = bytes(
    value if _WORD_BYTES[value] else ord(" ") for value in range(256)
)
_SPAN_TYPE = pa.struct(
    dict.fromkeys(("start", "end", "first_word", "end_word"), pa.int64())
)
_FINDINGS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
        "item_ids": pa.list_(pa.string()),
    }
)
_FINDINGS_DDL = (
    "struct<n_words: long, spans: array<struct<start: long, end: long, first_word: long, end_word: long>>,"
    " item_ids: array<string>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    max_broadcast_bytes: int = 16 << 20,
) -> DataFrame:
    """Add columns describing each document's overlap with the `benchmark` items (`item_id`, `text`).

    Words are runs of digits, letters and non-ASCII characters, with A to Z lower-cased. A window is
    `window` consecutive words of an item, or all words of a shorter item. The new columns are:

    - `n_words` and `n_hit`: the total word count and the number of words covered by a matching window;
    - `spans`: the runs of matched words, from `start` to `end` in code points and `first_word` to `end_word`;
    - `item_ids`: the distinct ids of the items with a matching window, as sorted strings.

    Texts without words match nothing. An item with a null id still matches but is omitted from `item_ids`.

    At most `max_broadcast_bytes` of benchmark text, or a single larger item, is held or broadcast at a time.
    A larger benchmark is split into chunks, with one pass over the corpus per chunk and the same result.
    """
    spark = docs.sparkSession
    rows = docs.select(struct("*").alias("row"), sanitized_text().alias("text"))
    rows = rows.withColumn("digest", unhex(sha2("text", 256)))
    scan_input = rows.withColumn("earlier", lit(None).cast(_FINDINGS_DDL))
    chunks = _iter_benchmark_chunks(benchmark, max_broadcast_bytes)
    windows = spark.sparkContext.broadcast(WindowSet(next(chunks), window))
    for chunk in chunks:
        findings = scan_input.select(
            "digest", _scan_for_contamination(spark, windows).alias("earlier")
        )
        prior_findings = materialize(findings.dropDuplicates(["digest"])).filter(
            "size(earlier.spans) > 0"
        )
        scan_input = lookup_join(rows, prior_findings, ["digest"], "left")
        windows.destroy()
        windows = spark.sparkContext.broadcast(WindowSet(chunk, window))
    findings = scan_input.select(
        "row", _scan_for_contamination(spark, windows).alias("found")
    )
    hit_count = aggregate(
        "found.spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in docs.drop(*_FINDINGS_TYPE.names, "n_hit").columns
    ]
    return findings.select(*passthrough_cols, "found.*", hit_count.alias("n_hit"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return the documents with no benchmark match, unchanged. `options` are passed to `find_contamination`."""
    findings = find_contamination(
        docs.select(struct("*").alias("document"), "text"), benchmark, **options
    )
    return findings.filter("n_hit = 0").select("document.*")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return all documents with matched spans removed from `text`. Unmatched and null texts are unchanged."""
    findings = find_contamination(
        docs.select(struct("*").alias("document"), "text"), benchmark, **options
    )
    starts = array_prepend(col("spans.end"), 0)
    ends = array_append(col("spans.start"), F.length("text"))
    clean_segments = zip_with(
        starts, ends, lambda start, end: substr("text", start + 1, end - start)
    )
    text = when(col("n_hit") > 0, array_join(clean_segments, "")).otherwise(
        col("document.text")
    )
    cleaned = findings.withColumn("text", sanitized_text()).select(
        col("document").withField("text", text).alias("document")
    )
    return cleaned.select("document.*")


class WindowSet:
    """An index of benchmark windows sorted by hash, with a bitmap prefilter that rejects most non-matches."""

    def __init__(self, items: list[tuple[str | None, str]], window: int) -> None:
        words = TokenizedTexts(
            pa.array([text for _, text in items], pa.string()), _WORD_BYTES
        )
        word_hashes = words.hashes()
        item_indices = words.owners()
        lengths = np.minimum(words.counts, window)[item_indices]
        window_starts = np.flatnonzero(
            np.arange(len(item_indices)) + lengths <= words.bounds[item_indices + 1]
        )
        lengths = lengths[window_starts]
        self._lengths = np.unique(lengths).tolist()
        hashes = np.zeros(len(window_starts), np.uint64)
        for length in self._lengths:
            hashes[lengths == length] = window_hashes(word_hashes, length)[
                window_starts[lengths == length]
            ]
        order = np.argsort(hashes)
        locations = np.column_stack(
            [
                item_indices[window_starts],
                words.starts[window_starts],
                words.ends[window_starts + lengths - 1],
            ]
        )
        self._hashes = hashes[order]
        self._places = locations.astype(np.uint32)[order]
        self._data = words.data
        self._item_ids = [item_id for item_id, _ in items]
        self._shift = 60 - len(hashes).bit_length()
        self._bitmap = np.zeros(1 << (64 - self._shift), bool)
        self._bitmap[hashes >> self._shift] = True

    def scan(self, texts: pa.Array, prior_findings: pa.Array) -> pa.Array:
        """Return each text's findings, merged with the `prior_findings` from earlier benchmark chunks."""
        words = TokenizedTexts(texts, _WORD_BYTES)
        word_hashes = words.hashes()
        hit_mask = np.zeros(len(word_hashes), bool)
        matched_id_sets: list[set[frozenset]] = [set() for _ in range(len(texts))]
        lookup_item_ids = cache(self._items_with)
        for length in self._lengths:
            hashes = window_hashes(word_hashes, length)
            candidate_starts = self._suspects(hashes)
            rows = np.searchsorted(words.bounds, candidate_starts, "right") - 1
            within_text = candidate_starts + length <= words.bounds[rows + 1]
            for row, start in zip(
                rows[within_text].tolist(), candidate_starts[within_text].tolist()
            ):
                if item_ids := lookup_item_ids(
                    hashes[start],
                    words.data[words.starts[start] : words.ends[start + length - 1]],
                ):
                    hit_mask[start : start + length] = True
                    matched_id_sets[row].add(item_ids)
        findings = []
        for row, prior in enumerate(prior_findings.to_pylist()):
            row_mask = hit_mask[words.bounds[row] : words.bounds[row + 1]]
            if prior:
                matched_id_sets[row].add(frozenset(prior["item_ids"]))
                for span in prior["spans"]:
                    row_mask[span["first_word"] : span["end_word"]] = True
            spans = (
                _find_hit_spans(words, row, row_mask) if matched_id_sets[row] else []
            )
            findings.append(
                (
                    len(row_mask),
                    spans,
                    sorted(set().union(*matched_id_sets[row]) - {None}),
                )
            )
        return pa.array(findings, _FINDINGS_TYPE)

    def _suspects(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the `hashes` that are present in this set."""
        candidates = np.flatnonzero(
            self._bitmap[(hashes >> self._shift).view(np.int64)]
        )
        stored_hashes = self._hashes.take(
            np.searchsorted(self._hashes, hashes[candidates]), mode="clip"
        )
        return candidates[stored_hashes == hashes[candidates]]

    def _items_with(
        self, window_hash: np.uint64, passage: bytes
    ) -> frozenset[str | None]:
        """Return the ids of the items with a window matching both `window_hash` and the exact words of `passage`."""
        locations = self._places[
            self._hashes.searchsorted(window_hash) : self._hashes.searchsorted(
                window_hash, "right"
            )
        ]
        words = passage.translate(_NON_WORD_TO_SPACE).split()
        return frozenset(
            self._item_ids[item_index]
            for item_index, start, end in locations.tolist()
            if self._data[start:end].translate(_NON_WORD_TO_SPACE).split() == words
        )


def _iter_benchmark_chunks(
    benchmark: DataFrame, max_bytes: int
) -> Iterator[list[tuple[str | None, str]]]:
    chunk, chunk_bytes = [], 0
    for item_id, text in benchmark.select(
        col("item_id").cast("string"), sanitized_text()
    ).toLocalIterator():
        item_bytes = len(text.encode()) + 1
        if chunk and chunk_bytes + item_bytes > max_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append((item_id, text))
        chunk_bytes += item_bytes
    yield chunk


def _scan_for_contamination(spark: SparkSession, windows: Broadcast) -> Column:
    scan_udf = make_chunked_udf(
        spark, lambda texts, prior: windows.value.scan(texts, prior), _FINDINGS_DDL
    )
    return scan_udf("text", "earlier")


def _find_hit_spans(
    words: TokenizedTexts, row: int, hit_mask: np.ndarray
) -> list[tuple[int, int, int, int]]:
    first_words, end_words = (
        np.flatnonzero(np.diff(hit_mask, prepend=False, append=False)).reshape(-1, 2).T
    )
    text_start = words.text_starts[row]
    byte_starts = (words.starts[words.bounds[row] + first_words] - text_start).tolist()
    byte_ends = (words.ends[words.bounds[row] + end_words - 1] - text_start).tolist()
    char_offsets = code_point_offsets(
        words.data[text_start : words.text_starts[row + 1]], byte_starts + byte_ends
    )
    return [
        (char_offsets[a], char_offsets[b], first, stop)
        for a, b, first, stop in zip(byte_starts, byte_ends, first_words, end_words)
    ]
