"""Compute the bitwise majority of an array of 64-bit integers without a shuffle.

Spark interprets lambdas per element, which is far slower than generated code. The sum over the first
`_CHUNK_SIZE` elements is therefore unrolled, in blocks that shorter arrays skip, and lambdas sum the
remaining chunks. Array length affects only performance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The block size is the largest 4-bit count; the chunk size is its largest multiple that fits in 7 bits.
_BLOCK_SIZE = 15
_CHUNK_SIZE = 120
_BLOCK_OFFSETS = range(0, _CHUNK_SIZE, _BLOCK_SIZE)


def with_majority_bits(df: DataFrame, array_col: str, output_col: str) -> DataFrame:
    """Add `output_col`, containing the bits that are set in more than half of the elements of `array_col`.

    Counters are packed into lanes so one addition updates several (SWAR): 4 bits for a block, 8 for a chunk, 32 overall.
    """
    block_counts = {
        f"_block{offset}_{bit}": F.expr(_block_counts_sql(array_col, offset, bit))
        for offset in _BLOCK_OFFSETS
        for bit in range(4)
    }
    widened = (
        (
            _extract_lanes_sql(f"_block{offset}_{bit % 4}", bit - bit % 4, 4, 8)
            for offset in _BLOCK_OFFSETS
        )
        for bit in range(8)
    )
    first_chunk_counts = {
        f"_first{bit}": F.expr(" + ".join(terms)) for bit, terms in enumerate(widened)
    }
    padded = df.withColumn(
        "_padded", F.expr(f"concat({array_col}, array_repeat(0L, {_BLOCK_SIZE}))")
    )
    # Sharing a projection with the lambdas makes the blocks compile to many short methods, which the JVM can optimise.
    with_counts = padded.withColumns(
        {**block_counts, "_runs": F.expr(_remaining_chunk_counts_sql(array_col))}
    ).withColumns(first_chunk_counts)
    majority = F.expr(
        f"if(_runs IS NULL, {_majority_bits_sql(array_col, 8)}, {_majority_bits_sql(array_col, 32)})"
    )
    return with_counts.withColumn(output_col, majority).drop(
        "_padded", "_runs", *block_counts, *first_chunk_counts
    )


def _block_counts_sql(array_col: str, offset: int, bit: int) -> str:
    first, *rest = (
        _extract_lanes_sql(f"get(_padded, {offset + i})", bit, 1, 4)
        for i in range(_BLOCK_SIZE)
    )
    # Start the sum at the minimum long value to avoid signed overflow in the highest lane.
    min_long = f"{-(2**63)}L"
    return f"if(size({array_col}) > {offset}, (({first} | {min_long}) + {' + '.join(rest)}) ^ {min_long}, 0L)"


def _remaining_chunk_counts_sql(array_col: str) -> str:
    """Build SQL for the eight packed counts of each chunk after the first, yielding null if there are none."""
    chunks = f"transform(sequence({_CHUNK_SIZE + 1}, size({array_col}), {_CHUNK_SIZE}), _at -> slice({array_col}, _at, {_CHUNK_SIZE}))"
    counts = ", ".join(
        f"aggregate(_run, 0L, (_n, _vote) -> _n + {_extract_lanes_sql('_vote', bit, 1, 8)})"
        for bit in range(8)
    )
    return f"if(size({array_col}) > {_CHUNK_SIZE}, transform({chunks}, _run -> array({counts})), NULL)"


def _majority_bits_sql(array_col: str, lane_width: int) -> str:
    # With this bias, a lane's count carries into its second-highest bit if and only if it is a majority.
    bias = f"({2 ** (lane_width - 2) - 1} - shiftright(size({array_col}), 1)) * {_lane_mask_sql(1, lane_width)}"

    def lane_majority_sql(bit: int) -> str:
        biased_counts = f"{bias} + {_extract_lanes_sql(f'_first{bit % 8}', bit - bit % 8, 7, lane_width)}"
        if lane_width > 8:
            chunk_counts = _extract_lanes_sql(
                f"_run[{bit % 8}]", bit - bit % 8, 7, lane_width
            )
            biased_counts += (
                f" + aggregate(_runs, 0L, (_n, _run) -> _n + {chunk_counts})"
            )
        return f"shiftleft({_extract_lanes_sql(biased_counts, lane_width - 2, 1, lane_width)}, {bit})"

    return " | ".join(map(lane_majority_sql, range(lane_width)))


def _extract_lanes_sql(
    expr: str, bit_offset: int, num_bits: int, lane_width: int
) -> str:
    """Build SQL that extracts `num_bits` bits at `bit_offset` in each lane into that lane's low bits."""
    shifted = f"shiftright({expr}, {bit_offset})" if bit_offset else expr
    return f"({shifted} & {_lane_mask_sql(num_bits, lane_width)})"


def _lane_mask_sql(num_bits: int, lane_width: int) -> str:
    return f"{sum((2**num_bits - 1) << lane_offset for lane_offset in range(0, 64, lane_width))}L"
