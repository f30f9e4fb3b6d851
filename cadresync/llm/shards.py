"""Write a corpus as token ids in training order, so a trainer can read it sequentially.

Documents are concatenated into one token stream and split into fixed-length sequences. A keyed permutation
assigns each sequence a *slot*, and each range of slots is one shard file of raw little-endian ids. Every slot
therefore has a known offset, which a trainer can seek to when resuming.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    expr,
    from_json,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    substr,
    xxhash64,
)

from cadresync.files import Location
from cadresync.llm.subwords import Vocabulary
from cadresync.llm.tables import lean_scratch
from cadresync.llm.tasks import lengths_to_bounds, map_groups, ship_package
from cadresync.llm.words import splitmix64_mix
from cadresync.operators.numbering import add_row_numbers
from cadresync.workspace import ScratchSpace

_FEISTEL_ROUNDS = 8
_STREAM_BUCKETS = 4096
_INDEX_SCHEMA = "slot long, sequence long, shard long, byte_offset long, n_tokens long, doc_ids array<long>, crc32 long"


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to read a shard directory, stored alongside the shards as `layout.json`."""

    tokens: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    end_id: int
    key: int

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize


def write_training_shards(
    docs: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    *,
    key: int = 0,
    sequence_length: int = 2048,
    shard_sequences: int = 8192,
    waves: int = 2,
) -> DataFrame:
    """Write token shards and their index to a new or empty `folder`, and return the index.

    The index has one row per sequence: its `slot`, stream position (`sequence`), `shard`, `byte_offset`,
    `n_tokens` excluding padding, ordered `doc_ids`, and the `crc32` of its bytes. Every input row,
    including empty and duplicate rows, adds its token ids and one end-of-text token to the stream.
    The last sequence is padded with end-of-text tokens. Empty input produces no shards.

    The files depend only on the input rows and `key`, so task retries are idempotent.
    `layout.json` is written last as the completion marker. Shards are written in `waves` batches
    to reduce peak shuffle disk usage. `folder` must be on a filesystem that pyarrow supports.
    """
    if min(sequence_length, shard_sequences, waves) < 1:
        raise ValueError("sequence_length, shard_sequences and waves must be positive")
    spark = docs.sparkSession
    target = Location(spark, folder)
    if target.children():
        raise FileExistsError(folder)
    target.make_folder()
    with lean_scratch(spark) as scratch:
        with ScratchSpace(spark) as staging_scratch:
            id_cols = col("doc_id").cast("long"), xxhash64("text").alias("digest")
            tokenized_docs = docs.select(
                *id_cols, vocabulary.token_ids(spark).alias("ids")
            )
            token_count = (octet_length("ids") / vocabulary.dtype.itemsize).cast("long")
            tokenized_docs = staging_scratch.keep(
                tokenized_docs.withColumns(
                    {"row": monotonically_increasing_id(), "size": token_count}
                )
            )
            offsets, total_tokens = _assign_stream_offsets(
                tokenized_docs.drop("ids"), key, staging_scratch
            )
            layout = ShardLayout(
                total_tokens,
                sequence_length,
                shard_sequences,
                vocabulary.dtype.str,
                vocabulary.end_id,
                key,
            )
            pieces = scratch.keep(
                _split_into_sequences(
                    tokenized_docs.join(offsets.hint("shuffle_hash"), "row"), layout
                )
            )
        write_shard = partial(_write_shard, folder=target.qualified(), layout=layout)
        shards_per_wave = max(-(-layout.shards // waves), 1)
        for first_shard in range(0, max(layout.shards, 1), shards_per_wave):
            wave_df = pieces.filter(
                col("shard").between(first_shard, first_shard + shards_per_wave - 1)
            )
            index_df = map_groups(
                wave_df.repartitionById(shards_per_wave, "shard"),
                ["shard"],
                write_shard,
                _INDEX_SCHEMA,
            )
            index_df.write.mode("append").parquet(f"{folder}/index")
    Location(spark, f"{folder}/layout.json").create_text(json.dumps(asdict(layout)))
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at `first_slot`. Trainers can call this without a SparkSession."""
    fs, path = _open_folder(folder)
    with fs.open_input_stream(f"{path}/layout.json") as stream:
        layout = ShardLayout(**json.loads(stream.read()))
    for shard in range(first_slot // layout.shard_sequences, layout.shards):
        with fs.open_input_file(_shard_path(path, shard)) as stream:
            stream.seek(
                min(
                    max(first_slot - shard * layout.shard_sequences, 0) * layout.stride,
                    stream.size(),
                )
            )
            while record := stream.read(layout.stride):
                yield np.frombuffer(record, layout.dtype)


def permute(indices: np.ndarray, count: int, key: int) -> np.ndarray:
    """Apply a keyed permutation of `range(count)` to `indices` without a lookup table or sort.

    A Feistel network permutes the range up to the next power of four. Results outside `range(count)` are
    permuted again until they are in range, a technique known as cycle-walking (Black and Rogaway, 2002).
    """
    half_bits = max(((count - 1).bit_length() + 1) // 2, 1)
    mask = (1 << half_bits) - 1
    round_keys = splitmix64_mix(
        splitmix64_mix(np.array([key % 2**64], np.uint64))
        + np.arange(1, _FEISTEL_ROUNDS + 1, dtype=np.uint64)
    )
    values = indices.astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        left = values[pending] >> half_bits
        right = values[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ (splitmix64_mix(right + round_key) & mask)
        values[pending] = left << half_bits | right
        pending = pending[values[pending] >= count]
    return values.astype(np.int64)


def _assign_stream_offsets(
    docs: DataFrame, key: int, scratch: ScratchSpace
) -> tuple[DataFrame, int]:
    """Return each `row` with its `offset` in the shuffled token stream, and the total token count.

    Rows are ranked by content and ordered by a hash of the rank, which is independent of partitioning but still
    separates duplicate documents. Cumulative sums run per hash bucket, so only a few totals are collected.
    """
    ranked_df = add_row_numbers(
        docs, ["digest", "doc_id", "row"], "rank", keep=scratch.keep
    )
    hashed_df = ranked_df.withColumn("draw", xxhash64(lit(key), "rank"))
    hashed_df = hashed_df.withColumn(
        "bucket", pmod("draw", lit(_STREAM_BUCKETS)).cast("int")
    )
    bucket_totals = dict(hashed_df.groupBy("bucket").sum("size").collect())
    bucket_offsets = lengths_to_bounds(
        [bucket_totals.get(bucket, 0) for bucket in range(_STREAM_BUCKETS)]
    ).tolist()
    bucket_start = get(
        from_json(lit(json.dumps(bucket_offsets)), "array<bigint>"), "bucket"
    )
    cumulative_window = (
        Window.partitionBy("bucket")
        .orderBy("draw", "rank")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        hashed_df.select(
            "row",
            (bucket_start + F.sum("size").over(cumulative_window) - col("size")).alias(
                "offset"
            ),
        ),
        bucket_offsets[-1],
    )


def _split_into_sequences(docs: DataFrame, layout: ShardLayout) -> DataFrame:
    """Split documents at sequence boundaries, giving each piece its `sequence`, `start` in it, `slot` and `shard`."""
    sequence_length = layout.sequence_length
    bytes_per_token = np.dtype(layout.dtype).itemsize
    sequence_ids = expr(
        f"sequence(offset DIV {sequence_length}, (offset + size - 1) DIV {sequence_length})"
    )
    relative_sequence_start = col("sequence") * sequence_length - col("offset")
    skipped_tokens = greatest(relative_sequence_start, lit(0))
    ship_package(docs.sparkSession)

    @arrow_udf("long")
    def assign_slots(sequences: pa.Array) -> pa.Array:
        return pa.array(permute(sequences.to_numpy(), layout.sequences, layout.key))

    pieces = docs.withColumn("sequence", explode(sequence_ids)).select(
        "doc_id",
        "sequence",
        assign_slots("sequence").alias("slot"),
        (skipped_tokens - relative_sequence_start).alias("start"),
        substr(
            "ids",
            skipped_tokens * bytes_per_token + 1,
            (relative_sequence_start + sequence_length - skipped_tokens)
            * bytes_per_token,
        ).alias("ids"),
    )
    return pieces.withColumn("shard", expr(f"int(slot DIV {layout.shard_sequences})"))


def _write_shard(pieces: pa.Table, folder: str, layout: ShardLayout) -> pa.Table:
    shard = pieces["shard"][0].as_py()
    first_slot = shard * layout.shard_sequences
    num_sequences = min(layout.shard_sequences, layout.sequences - first_slot)
    records = np.full(
        (num_sequences, layout.sequence_length), layout.end_id, layout.dtype
    )
    rows = pieces["slot"].to_numpy() - first_slot
    starts = pieces["start"].to_numpy()
    token_counts = np.zeros(num_sequences, np.int64)
    for row, start, piece in zip(rows, starts, pieces["ids"]):
        ids = np.frombuffer(piece.as_buffer(), layout.dtype)
        records[row, start : start + len(ids)] = ids
        token_counts[row] += len(ids)
    fs, path = _open_folder(folder)
    temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as stream:
        stream.write(records.ravel().view(np.uint8))
    fs.move(temp_path, _shard_path(path, shard))
    order = np.lexsort((starts, rows))
    bounds = lengths_to_bounds(np.bincount(rows))
    return pa.table(
        {
            "slot": first_slot + np.arange(num_sequences),
            "sequence": pieces["sequence"].take(order[bounds[:-1]]),
            "shard": np.full(num_sequences, shard),
            "byte_offset": np.arange(num_sequences) * layout.stride,
            "n_tokens": token_counts,
            "doc_ids": pa.ListArray.from_arrays(
                bounds, pieces["doc_id"].take(order).combine_chunks()
            ),
            "crc32": [zlib.crc32(record) for record in records],
        }
    )


def _open_folder(folder: str) -> tuple[FileSystem, str]:
    local_path = folder.removeprefix("file://").removeprefix("file:")
    return FileSystem.from_uri(
        folder if ":/" in local_path else os.path.abspath(local_path)
    )


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:08d}.bin"
