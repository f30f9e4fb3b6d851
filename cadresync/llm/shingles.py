"""Build word-shingle sets and select near-duplicate candidates with a lossless prefix filter.

Most documents share too few shingles with the rest of the corpus to have a near duplicate. They can be
pruned using only the smallest hashes (the prefix) of each set: if two sets overlap in `o` items, their
k-th common item is among the first `size - o + k` of each (Wang, Li and Feng, 2012).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, xxhash64

from cadresync.llm.tasks import (
    lengths_to_bounds,
    map_groups,
    map_partitions,
    pack,
    chunk_slices,
    unpack,
    sanitized_text,
)
from cadresync.llm.words import TokenizedTexts, splitmix64_mix, window_hashes
from cadresync.operators.joins import lookup_join
from cadresync.session import shuffle_partitions

_OVERLAP_PER_WITNESS = 4
_TEXT_BYTES_PER_BUCKET = 16 << 20
_TEXT_BYTES_PER_MESSAGE = 8 << 20
_KNOWN_SHARED = _NOBODY = 0


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (`words`) and minimum Jaccard similarity (`percent`) for near-duplicate detection.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle size forms
    a single shingle, and a text with no words never matches. Shingles are compared by hash.
    """

    words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be positive, and percent from 1 to 100")

    def least_overlap(self, size: int) -> int:
        return -(-size * self.percent // 100)

    def witnesses(self, size: int) -> int:
        """Return the minimum number of prefix (`screened`) shingles a set shares with any similar set's prefix."""
        return -(-self.least_overlap(size) // _OVERLAP_PER_WITNESS)

    def screened(self, size: int) -> int:
        return size - self.least_overlap(size) + self.witnesses(size)

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingle hashes in ascending order."""
        for chunk_slice in chunk_slices(texts):
            words = TokenizedTexts(texts[chunk_slice])
            padding = np.where(
                words.counts > 0, np.maximum(self.words - words.counts, 0), 0
            )
            padded_hashes = np.insert(
                words.hashes(), np.repeat(words.bounds[1:], padding), 0
            )
            shingles = splitmix64_mix(window_hashes(padded_hashes, self.words))
            for start, end in pairwise(
                lengths_to_bounds(words.counts + padding).tolist()
            ):
                doc_shingles = np.sort(
                    shingles[start : max(start, end - self.words + 1)]
                )
                yield np.concatenate(
                    [
                        doc_shingles[:1],
                        doc_shingles[1:][doc_shingles[1:] != doc_shingles[:-1]],
                    ]
                )


def build_screened_sets(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per document with `doc_id`, `row_hash`, `n_shingles`, a 128-bit set `digest`, and `shingles`.

    `digest` is null for an empty set. `shingles` is null if the prefix filter rules out any near duplicate.
    """
    texts = docs.select(
        "doc_id",
        xxhash64("doc_id", "text").alias("row_hash"),
        sanitized_text().alias("text"),
    )
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 1
    buckets = math.ceil(text_bytes / _TEXT_BYTES_PER_BUCKET)
    route_shingles = partial(
        _route_shingles_to_buckets, similarity=similarity, buckets=buckets
    )
    bucketed_shingles = map_partitions(
        texts.drop("doc_id"),
        route_shingles,
        "bucket int, shingles binary, owners binary",
    )
    partial_counts = _map_buckets(
        bucketed_shingles,
        partial(_emit_shared_counts, buckets=buckets),
        "bucket int, owners binary, counts binary",
    )
    shared_counts = _map_buckets(
        partial_counts, _count_per_owner, "row_hash long, shared long"
    )
    return map_partitions(
        lookup_join(
            texts.withColumn("doc_id", col("doc_id").cast("long")),
            shared_counts,
            ["row_hash"],
            "left",
        ),
        partial(_summarize_shingle_sets, similarity=similarity),
        "doc_id long, row_hash long, n_shingles long, digest binary, shingles array<long>",
    )


def _map_buckets(
    messages: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    repartitioned_df = messages.repartitionById(
        shuffle_partitions(messages.sparkSession), "bucket"
    )
    return map_groups(repartitioned_df, ["bucket"], func, schema)


def _pack_bucket_messages(
    keys: np.ndarray, buckets: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Partition `columns` by `keys` and pack them into one row per non-empty bucket."""
    bucket_ids = (keys.view(np.uint64) % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    nonempty_buckets, sizes = np.unique(bucket_ids.astype(np.int32), return_counts=True)
    packed = {
        name: pack(values[order], lengths_to_bounds(sizes))
        for name, values in columns.items()
    }
    return pa.record_batch({"bucket": nonempty_buckets, **packed})


def _route_shingles_to_buckets(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition prefix shingles into buckets, each paired with its document's row hash.

    A shingle repeated within a chunk is emitted only twice. Later occurrences are marked as already shared
    and bucketed by document instead, so a passage found in much of the corpus does not cause data skew.
    """
    for chunk in (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in chunk_slices(batch["text"], _TEXT_BYTES_PER_MESSAGE)
    ):
        prefixes = [
            shingle_set[: similarity.screened(len(shingle_set))]
            for shingle_set in similarity.sets(chunk["text"])
        ]
        shingles = np.concatenate([np.empty(0, np.uint64), *prefixes])
        row_indices = np.repeat(
            np.arange(len(prefixes)), [len(prefix) for prefix in prefixes]
        )
        row_hashes = chunk["row_hash"].to_numpy()[row_indices]
        is_duplicate = pd.Index(shingles).duplicated()
        duplicate_shingles = pd.unique(shingles[is_duplicate])
        yield _pack_bucket_messages(
            np.append(
                np.where(
                    is_duplicate, (row_hashes + row_indices).view(np.uint64), shingles
                ),
                duplicate_shingles,
            ),
            buckets,
            shingles=np.append(
                np.where(is_duplicate, _KNOWN_SHARED, shingles), duplicate_shingles
            ),
            owners=np.append(row_hashes, np.full(len(duplicate_shingles), _NOBODY)),
        )


def _emit_shared_counts(messages: pa.Table, buckets: int) -> pa.Table:
    """Count each document's shared shingles in this bucket and repartition the counts by row hash."""
    shingles, row_hashes = (
        unpack(messages[name], np.int64)[0] for name in ("shingles", "owners")
    )
    is_shared = pd.Index(shingles).duplicated(keep=False) | (shingles == _KNOWN_SHARED)
    row_hashes, counts = np.unique(row_hashes[is_shared], return_counts=True)
    return pa.table(
        _pack_bucket_messages(row_hashes, buckets, owners=row_hashes, counts=counts)
    )


def _count_per_owner(messages: pa.Table) -> pa.Table:
    counts = pa.table(
        {name: unpack(messages[name], np.int64)[0] for name in ("owners", "counts")}
    )
    totals = counts.group_by("owners", use_threads=False).aggregate([("counts", "sum")])
    return pa.table({"row_hash": totals["owners"], "shared": totals["counts_sum"]})


def _summarize_shingle_sets(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in chunk_slices(batch["text"])
    ):
        sizes, digests, candidate_sets = [], [], []
        for shingle_set, shared_count in zip(
            similarity.sets(chunk["text"]), chunk["shared"].to_pylist()
        ):
            sizes.append(len(shingle_set))
            digests.append(
                xxhash.xxh3_128_digest(shingle_set) if len(shingle_set) else None
            )
            candidate_sets.append(
                shingle_set.view(np.int64)
                if 0 < similarity.witnesses(len(shingle_set)) <= (shared_count or 0)
                else None
            )
        summary_cols = [
            pa.array(sizes, pa.int64()),
            pa.array(digests, pa.binary()),
            pa.array(candidate_sets, pa.list_(pa.int64())),
        ]
        names = ["doc_id", "row_hash", "n_shingles", "digest", "shingles"]
        yield pa.record_batch(
            [chunk["doc_id"], chunk["row_hash"], *summary_cols], names
        )
