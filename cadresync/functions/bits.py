"""Small bitsets stored in 64-bit words, which `bit_or` can aggregate cheaply."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import bit_xor, call_function, expr, lit, when

WORD_BITS = 64
BITMAP_BITS = 256

_BITMAP_WORDS = range(BITMAP_BITS // WORD_BITS)


def single_bit(position: Column) -> Column:
    """Return a mask with only the bit at `position` set. Positions are zero-based, modulo the word size."""
    return call_function(
        "shiftleft", lit(1).cast("long"), (position % WORD_BITS).cast("int")
    )


def has_bit(word: Column, position: Column) -> Column:
    """Check whether the bit at `position` is set in `word`."""
    return word.bitwiseAND(single_bit(position)) != 0


def xor_bitmap_aggregates(item_hash: Column) -> list[Column]:
    """Return aggregates `bits0`, `bits1`, ... that build a group's bitmap by toggling one bit per `item_hash`."""
    position = item_hash.bitwiseAND(BITMAP_BITS - 1)
    masks = (
        when(position - position % WORD_BITS == i * WORD_BITS, single_bit(position))
        for i in _BITMAP_WORDS
    )
    return [
        bit_xor(mask.otherwise(0)).alias(f"bits{i}") for i, mask in enumerate(masks)
    ]


def hamming_distance(left_prefix: str, right_prefix: str) -> Column:
    """Count the bits that differ between two `xor_bitmap_aggregates` bitmaps, given their column prefixes.

    Shared items toggle the same bits on both sides, so this is a lower bound on the symmetric difference size
    (the bitmap filter of Sandes, Teodoro and Melo, 2020).
    """
    return expr(
        " + ".join(
            f"bit_count({left_prefix}bits{i} ^ {right_prefix}bits{i})"
            for i in _BITMAP_WORDS
        )
    )
