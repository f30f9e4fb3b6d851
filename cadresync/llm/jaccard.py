"""Exact Jaccard similarity self-join over word shingles, using prefix trees.

1. Identical sets are deduplicated, and sets that cannot have a match are filtered out (see `shingles`).
2. The shingles of the remaining sets are sorted by global frequency. Similar sets must share one of their
   rarest shingles (prefix filtering), so these determine each set's *tile*, a prefix tree of bounded size.
3. Each tile is self-joined. A set then probes every other tile where one of its prefix shingles
   occurs in a set not yet known to be in the same connected component.

A group too large for one tile is split across several, and a few of its members, the anchors, are replicated
to each. They connect the per-tile results, so the cost of a very large group of near-duplicates stays linear.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cadresync.llm.set_trie import SetTrie
from cadresync.llm.shingles import SimilarityConfig, build_screened_sets
from cadresync.llm.tables import lean_scratch
from cadresync.llm.tasks import map_groups
from cadresync.operators.graphs import connected_components
from cadresync.operators.joins import lookup_join, remap_values
from cadresync.workspace import ScratchSpace, materialize

TILE_SHINGLES = 1 << 18

_MIN_SET_WEIGHT = 256
_NUM_ANCHORS = 8
_PAIRS = "a long, b long, jaccard double"


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    A document without words forms its own group. Each row is treated as a document, even if its id is
    duplicated; `component_id` is null only if all ids in the group are null. `tile_shingles` controls how
    much data a task holds at a time and does not affect the result.
    """
    return _assign_groups(docs, similarity, tile_shingles).selectExpr(
        "doc_id", "n_shingles", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return one unchanged row with the smallest id from each group found by `find_near_duplicate_groups`.

    Rows with the same id and text are deduplicated even if they have no words.
    """
    keys = ["doc_id", "row_hash"]
    duplicates = (
        _assign_groups(docs, similarity, tile_shingles)
        .filter(_document_key() != col("first"))
        .select(*keys)
    )
    rows = docs.select(
        "doc_id", xxhash64("doc_id", "text").alias("row_hash"), struct("*").alias("row")
    )
    join_conditions = [
        col(f"rows.{key}").eqNullSafe(col(f"surplus.{key}")) for key in keys
    ]
    deduplicated = rows.alias("rows").join(
        duplicates.alias("surplus"), join_conditions, "anti"
    )
    duplicate_ids = docs.groupBy("doc_id").count().filter("count > 1")
    return (
        deduplicated if duplicate_ids.isEmpty() else deduplicated.dropDuplicates(keys)
    ).select("row.*")


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    tile_shingles: int = TILE_SHINGLES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the mapping from documents to sets.

    A set is represented by its smallest `doc_id`. The first DataFrame lists each pair of representatives
    once, as `a`, `b` and their `jaccard` index. The second maps each `doc_id` to its `representative`.
    """
    with lean_scratch(docs.sparkSession) as scratch:
        doc_sets = scratch.keep(build_screened_sets(docs, similarity))
        sets = scratch.keep(_get_distinct_sets(doc_sets))
        tiled = _assign_tiles(
            scratch.keep(_order_shingles_by_frequency(sets, similarity)),
            similarity,
            tile_shingles,
            scratch,
        )
        resident_sets = scratch.keep(
            tiled.filter("resident").withColumn("rank", col("tile"))
        )
        within_tile_pairs = map_groups(
            resident_sets,
            ["tile"],
            partial(_find_pairs_within_tile, percent=similarity.percent),
            _PAIRS,
        )
        cross_tile_pairs = _compare_across_tiles(
            resident_sets,
            similarity,
            tile_shingles,
            scratch,
            _find_pairs_across_tiles,
            _PAIRS,
        )
        representatives = doc_sets.groupBy("digest").agg(
            F.min("doc_id").alias("representative")
        )
        node_to_doc = lookup_join(sets, representatives, ["digest"]).select(
            "node", "representative"
        )
        pairs = lookup_join(
            lookup_join(
                within_tile_pairs.union(cross_tile_pairs),
                node_to_doc.toDF("a", "x"),
                ["a"],
            ),
            node_to_doc.toDF("b", "y"),
            ["b"],
        )
        members = lookup_join(doc_sets, representatives, ["digest"], "left")
        return (
            materialize(
                pairs.selectExpr(
                    "if(x < y, x, y) AS a", "if(x < y, y, x) AS b", "jaccard"
                )
            ),
            materialize(
                members.selectExpr(
                    "doc_id", "coalesce(representative, doc_id) AS representative"
                )
            ),
        )


def _assign_groups(
    docs: DataFrame, similarity: SimilarityConfig, tile_shingles: int
) -> DataFrame:
    """Return each document's `doc_id`, `row_hash` and `n_shingles`, with its group's smallest key as `first`."""
    with lean_scratch(docs.sparkSession) as scratch:
        doc_sets = scratch.keep(build_screened_sets(docs, similarity))
        sets = scratch.keep(_get_distinct_sets(doc_sets))
        components = _label_components(
            scratch.keep(_order_shingles_by_frequency(sets, similarity)),
            similarity,
            tile_shingles,
            scratch,
        )
        groups = remap_values(
            sets.select("digest", "first", "node"), "node", components
        )
        representatives = lookup_join(
            groups.drop("first"),
            groups.groupBy("node").agg(F.min("first").alias("first")),
            ["node"],
        )
        grouped = lookup_join(doc_sets, representatives, ["digest"], "left").withColumn(
            "first", coalesce("first", _document_key())
        )
        return materialize(grouped.select("doc_id", "row_hash", "n_shingles", "first"))


def _document_key() -> Column:
    return struct(isnull("doc_id").alias("unnamed"), "doc_id", "row_hash")


def _get_distinct_sets(doc_sets: DataFrame) -> DataFrame:
    """Deduplicate the sets that passed screening. `node` ids are nondeterministic, so materialize before use."""
    by_digest = doc_sets.filter("shingles IS NOT NULL").groupBy("digest")
    sets = by_digest.agg(
        first("shingles").alias("shingles"), F.min(_document_key()).alias("first")
    )
    return sets.withColumn("node", monotonically_increasing_id())


def _order_shingles_by_frequency(
    sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each `node` with its `size` and shared shingles as `items`, whose high bits sort rare shingles first."""
    exploded = sets.select(
        "node", size("shingles").alias("size"), explode("shingles").alias("shingle")
    )
    shared_shingles = exploded.groupBy("shingle").count().filter("count > 1")
    item = shiftleft(floor(log2("count")), 57) + shiftrightunsigned("shingle", 7)
    items = sort_array(collect_list(item)).alias("items")
    ordered = (
        lookup_join(exploded, shared_shingles, ["shingle"])
        .groupBy("node", "size")
        .agg(items)
    )
    return ordered.filter(_max_missing_items(similarity) >= 0)


def _max_missing_items(similarity: SimilarityConfig) -> Column:
    """Return the maximum number of a set's `items` that can be missing from a similar set."""
    return size("items") - ceil(
        col("size").cast("long") * similarity.percent / 100
    ).cast("int")


def _explode_prefix_items(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return a row per `item` that could be the first shared with a similar set; `rest` counts it and later items."""
    prefix = F.slice("items", 1, _max_missing_items(similarity) + 1)
    exploded = sets.select(
        *sets.drop("items").columns, size("items").alias("rest"), posexplode(prefix)
    )
    return exploded.withColumns(
        {"rest": col("rest") - col("pos"), "item": col("col")}
    ).drop("pos", "col")


def _set_weight() -> Column:
    return greatest("size", lit(_MIN_SET_WEIGHT))


def _assign_tiles(
    sets: DataFrame,
    similarity: SimilarityConfig,
    tile_shingles: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Assign each set a primary (`resident`) `tile`, and replicate each `anchor` to its bucket's other tiles."""
    prefix_items = _explode_prefix_items(sets, similarity)
    item_buckets = prefix_items.groupBy("item").agg(
        F.min(xxhash64("node")).alias("home")
    )
    set_buckets = scratch.keep(
        lookup_join(prefix_items, item_buckets, ["item"])
        .groupBy("node", "size")
        .agg(F.min("home").alias("home"))
    )
    n_tiles = ceil(
        least(F.sum(_set_weight()) / tile_shingles, count("*") / _NUM_ANCHORS)
    )
    bucket_stats = set_buckets.groupBy("home").agg(
        n_tiles.alias("tiles"), count("*").alias("members")
    )
    bucketed = sets.join(
        lookup_join(set_buckets.drop("size"), bucket_stats, ["home"]), "node"
    ).withColumns(
        {
            "own": pmod(xxhash64("home", "node"), "tiles"),
            "anchor": pmod(xxhash64("node", "home"), "members") < _NUM_ANCHORS,
        }
    )
    tile_indices = when(col("anchor"), sequence(lit(0), col("tiles") - 1)).otherwise(
        array("own")
    )
    return bucketed.withColumn("part", explode(tile_indices)).selectExpr(
        "node",
        "size",
        "items",
        "anchor",
        "xxhash64(home, part) AS tile",
        "part = own AS resident",
    )


def _label_components(
    sets: DataFrame,
    similarity: SimilarityConfig,
    tile_shingles: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return each `node` with the `label` of its connected component."""
    label_tile = partial(_label_within_tile, percent=similarity.percent)
    schema = "node long, size int, items array<long>, tile long, resident boolean, label long"
    labelled = scratch.keep(
        map_groups(
            _assign_tiles(sets, similarity, tile_shingles, scratch),
            ["tile"],
            label_tile,
            schema,
        )
    )
    resident_sets = labelled.filter("resident")
    ranks = (
        resident_sets.groupBy("label")
        .count()
        .select("label", struct("count", "label").alias("rank"))
    )
    ranked = scratch.keep(lookup_join(resident_sets, ranks, ["label"]))
    cross_tile_edges = _compare_across_tiles(
        ranked,
        similarity,
        tile_shingles,
        scratch,
        _link_labels_across_tiles,
        "a long, b long",
    )
    replicas = labelled.filter("NOT resident").selectExpr(
        "node", "label AS guest_label"
    )
    anchor_edges = lookup_join(
        replicas, resident_sets.select("node", "label"), ["node"]
    ).select("guest_label", "label")
    return remap_values(
        resident_sets.select("node", "label"),
        "label",
        connected_components(cross_tile_edges.union(anchor_edges)),
    )


def _compare_across_tiles(
    resident_sets: DataFrame,
    similarity: SimilarityConfig,
    tile_shingles: int,
    scratch: ScratchSpace,
    compare: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Call `compare` on each tile's resident sets together with each size-bounded batch of its probes."""
    routes = scratch.keep(_route_probes(resident_sets, similarity, scratch))
    n_batches = least(ceil(F.sum(_set_weight()) / tile_shingles), count("*"))
    batch_counts = routes.groupBy("tile").agg(n_batches.alias("parties"))
    batched_routes = lookup_join(
        routes.drop("size"), batch_counts, ["tile"]
    ).withColumn("party", pmod(xxhash64("node"), "parties"))
    probes = lookup_join(
        batched_routes, resident_sets.drop("tile"), ["node"]
    ).withColumn("resident", lit(False))
    indexed_sets = lookup_join(resident_sets, batch_counts, ["tile"]).withColumn(
        "party", expr("explode(sequence(0, parties - 1))")
    )
    compare = partial(compare, percent=similarity.percent)
    return map_groups(
        indexed_sets.unionByName(probes), ["tile", "party"], compare, schema
    )


def _route_probes(
    resident_sets: DataFrame, similarity: SimilarityConfig, scratch: ScratchSpace
) -> DataFrame:
    """Map each `node` to every other `tile` it must probe. In a candidate pair, the lower `rank` is the probe."""
    prefix_items = _explode_prefix_items(resident_sets, similarity)
    bounds = (
        F.max("rank").alias("top"),
        F.max("rest").alias("longest"),
        F.min("size").alias("smallest"),
    )
    inverted_index = scratch.keep(
        prefix_items.groupBy("item", col("tile").alias("host")).agg(*bounds)
    )
    cross_tile_items = (
        inverted_index.groupBy("item")
        .agg(F.max("top").alias("highest"), count("*").alias("tiles"))
        .filter("tiles > 1")
    )
    probes = lookup_join(prefix_items, cross_tile_items, ["item"]).filter(
        "rank < highest"
    )
    max_overlap = least("rest", "longest").cast("long")
    min_total_size = col("size").cast("long") + col("smallest")
    can_meet_threshold = (
        max_overlap * (100 + similarity.percent) >= similarity.percent * min_total_size
    )
    routes = (
        lookup_join(probes, inverted_index, ["item"])
        .filter("rank < top AND tile <> host")
        .filter(can_meet_threshold)
    )
    return routes.selectExpr("node", "size", "host AS tile").distinct()


def _search_similar_sets(
    indexed_sets: pa.Table, probes: pa.Table, percent: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    def to_frequent_first_arrays(sets: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
        return [-items[::-1] for items in sets["items"].to_numpy()], sets[
            "size"
        ].to_numpy().astype(np.int64)

    if len(indexed_sets) and len(probes):
        yield from SetTrie(*to_frequent_first_arrays(indexed_sets)).search(
            *to_frequent_first_arrays(probes), percent
        )


def _split_residents_and_probes(party: pa.Table) -> tuple[pa.Table, pa.Table]:
    return party.filter(party["resident"]), party.filter(pc.invert(party["resident"]))


def _merge_groups(group_ids: np.ndarray, indices: np.ndarray) -> None:
    """Merge the groups of the members at `indices` in place, keeping the smallest group id."""
    merge_mask = np.zeros(len(group_ids), bool)
    merge_mask[group_ids[indices]] = True
    group_ids[merge_mask[group_ids]] = merge_mask.argmax()


def _label_within_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Label each connected component in a tile with its first anchor, or its first member if it has no anchor."""
    tile = tile.sort_by([("anchor", "descending"), ("node", "ascending")])
    group_ids = np.arange(len(tile))
    for set_index, matches, _ in _search_similar_sets(tile, tile, percent):
        _merge_groups(group_ids, np.append(matches, set_index))
    return tile.select(["node", "size", "items", "tile", "resident"]).append_column(
        "label", tile["node"].take(group_ids)
    )


def _link_labels_across_tiles(party: pa.Table, percent: int) -> pa.Table:
    """Return at most one edge per label, preserving the connectivity of all probe matches."""
    resident_sets, probes = _split_residents_and_probes(party)
    labels, label_indices = np.unique(
        np.append(resident_sets["label"].to_numpy(), probes["label"].to_numpy()),
        return_inverse=True,
    )
    group_ids = np.arange(len(labels))
    for set_index, matches, _ in _search_similar_sets(resident_sets, probes, percent):
        _merge_groups(
            group_ids, label_indices[np.append(len(resident_sets) + matches, set_index)]
        )
    return pa.table({"a": labels, "b": labels[group_ids]})


def _pairs(indexed_sets: pa.Table, probes: pa.Table, percent: int) -> pa.Table:
    matches = [
        np.broadcast_arrays(*result)
        for result in _search_similar_sets(indexed_sets, probes, percent)
    ]
    a, b, overlap = np.hstack([np.empty((3, 0), np.int64), *matches])
    union_size = (
        indexed_sets["size"].to_numpy()[a] - overlap + probes["size"].to_numpy()[b]
    )
    return pa.table(
        {
            "a": indexed_sets["node"].take(a),
            "b": probes["node"].take(b),
            "jaccard": overlap / union_size,
        }
    )


def _find_pairs_within_tile(tile: pa.Table, percent: int) -> pa.Table:
    pairs = _pairs(tile, tile, percent)
    return pairs.filter(pc.less(pairs["a"], pairs["b"]))


def _find_pairs_across_tiles(party: pa.Table, percent: int) -> pa.Table:
    return _pairs(*_split_residents_and_probes(party), percent)
