"""Find strings within edit distance 1 using equi-joins instead of pairwise comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    least,
    length,
    lit,
    sequence,
    xxhash64,
)

from cadresync.operators.columns import repartition_evenly
from cadresync.operators.graphs import build_star_edges
from cadresync.operators.joins import lookup_join
from cadresync.workspace import ScratchSpace, materialize

_BLOCK_SIZE = 8
_HASH_HALVES = ("high", "low")


def build_single_edit_edges(texts: DataFrame) -> DataFrame:
    """Build edges (`a`, `b`) that connect any two `node` values whose `text` is within edit distance 1.

    An edit inserts, deletes or substitutes one code point. Two texts are at most one edit apart if and
    only if they match the same single-wildcard pattern, where the wildcard matches zero or one
    character. This finds every match without pairwise comparison.

    Few patterns are shared. To avoid generating the rest, whole blocks of positions are masked first,
    and only blocks whose masked pattern is shared by two texts are expanded into per-position patterns.
    """
    sizes = explode(array(length("text"), length("text") + 1)).alias("size")
    sized_texts = (
        repartition_evenly(texts, "node")
        .select("node", "text", sizes)
        .filter("size > 0")
    )
    blocks = _hash_masked_spans(
        sized_texts.selectExpr("*", "1 AS first", "size AS last"), _BLOCK_SIZE
    )
    with ScratchSpace(texts.sparkSession) as scratch:
        blocks = scratch.keep(blocks.select("node", "size", "first", "last", "high"))
        shared_blocks = lookup_join(
            blocks, blocks.groupBy("high").count().filter("count > 1"), ["high"], "semi"
        )
        patterns = _hash_masked_spans(
            lookup_join(shared_blocks, texts.select("node", "text"), ["node"]), 1
        )
        return build_star_edges(
            materialize(patterns.select(*_HASH_HALVES, "node")), _HASH_HALVES
        )


def _hash_masked_spans(spans: DataFrame, block_size: int) -> DataFrame:
    """Split each span into blocks of `block_size` positions and hash the text with each block masked out.

    A span covers positions `first` to `last` in a pattern of length `size`. Hashing keeps the shuffle
    size linear in the text length, and collisions are negligible at 128 bits.
    """
    blocks = spans.withColumn(
        "first", explode(sequence("first", "last", lit(block_size)))
    )
    blocks = blocks.withColumn("last", least("last", col("first") + (block_size - 1)))
    hash_inputs = (
        "size",
        "first",
        expr("left(text, first - 1)"),
        expr("right(text, size - last)"),
    )
    return blocks.withColumns(
        {half: xxhash64(lit(half), *hash_inputs) for half in _HASH_HALVES}
    )
