"""Helpers for running NumPy code in Spark tasks on size-bounded Arrow batches."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from cadresync.files import Location, TemporaryFolder
from cadresync.workspace import get_checkpoint_dir

CHUNK_BYTES = 1 << 20

_contexts_with_package: weakref.WeakSet = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors. No-op if it was submitted as an archive."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    temp_dir = TemporaryFolder(spark, get_checkpoint_dir(spark))
    zip_location = Location(
        spark, f"{temp_dir.path}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    )
    zip_location.create_bytes(buffer.getvalue())
    temp_dir.remove_on_exit()
    spark.sparkContext.addPyFile(zip_location.qualified())
    _contexts_with_package.add(spark.sparkContext)


def sanitized_text(name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(name), lit(""))


def chunk_slices(values: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return row slices of a string or binary array, each at most `chunk_bytes` excluding its last row."""
    lengths = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(np.diff((np.cumsum(lengths) - lengths) // chunk_bytes)) + 1
    return [slice(start, end) for start, end in pairwise([0, *starts, len(values)])]


def make_chunked_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` per chunk, slicing all columns by the `chunk_slices` of the first."""
    ship_package(spark)

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = chunk_slices(columns[0], chunk_bytes)
        return pa.concat_arrays(
            [func(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    return arrow_udf(apply, return_type)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` to the Arrow record batches of each partition."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to each group as an Arrow table. The caller must ensure that group sizes are bounded."""
    ship_package(df.sparkSession)

    def apply(group: pa.Table) -> pa.Table:
        return func(group)

    return df.groupBy(*keys).applyInArrow(apply, schema)


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each segment `values[bounds[i]:bounds[i + 1]]` into one binary value.

    Spark transfers binary values much faster than numeric arrays.
    """
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(values)],
    )


def unpack(
    packed: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary array into flat values and segment bounds. Inverse of `pack`."""
    bounds = lengths_to_bounds(pc.binary_length(packed).to_numpy())
    chunks = packed.chunks if isinstance(packed, pa.ChunkedArray) else [packed]
    concatenated = pa.concat_arrays(
        [chunk.cast(pa.large_binary()) for chunk in (pa.array([b""]), *chunks)]
    )
    values = np.frombuffer(concatenated.buffers()[2][: bounds[-1]], dtype)
    return values, bounds // values.itemsize


def lengths_to_bounds(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
