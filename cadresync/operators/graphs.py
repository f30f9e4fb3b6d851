"""Connected components and chain resolution. The iteration count is logarithmic in component or chain size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from cadresync.operators.joins import lookup_join, remap_values
from cadresync.workspace import ScratchSpace, materialize


def build_star_edges(nodes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build edges (`a`, `b`) that connect each `node` to the smallest node with the same `keys`.

    This gives the same connectivity as all pairs, with one edge per node. Null keys produce no edges.
    """
    hubs = nodes.groupBy(*keys).agg(
        F.min("node").alias("a"), F.max("node").alias("_last")
    )
    multi_node_hubs = hubs.filter("a <> _last").drop("_last")
    return (
        lookup_join(nodes, multi_node_hubs, keys)
        .filter("a <> node")
        .selectExpr("a", "node AS b")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in `edges` (`a`, `b`) with its `component`, identified by a representative node.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node
    into the lowest-hash node among itself and its neighbors. The graph shrinks by a constant factor
    regardless of topology, and fully contracted components drop out, so the total work is linear.
    """
    with ScratchSpace(edges.sparkSession) as scratch:
        mappings: list[DataFrame] = []
        edges = scratch.keep(_normalize_edges(edges))
        while not edges.isEmpty():
            mappings.append(scratch.keep(_contract_nodes(edges, seed=len(mappings))))
            edges = scratch.keep(
                _normalize_edges(
                    remap_values(
                        remap_values(edges, "a", mappings[-1]), "b", mappings[-1]
                    )
                )
            )
        components = mappings.pop() if mappings else edges.toDF("node", "component")
        while mappings:
            components = remap_values(mappings.pop(), "component", components)
        return materialize(components)


def with_component(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the `component` of each row's `node`. An isolated node is its own component."""
    joined = df.join(connected_components(edges), "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Follow `edges` (one `next` per `node`) to find each node's terminal node (`end`) and distance (`hops`).

    Both are null if the path enters a cycle. Pointer jumping doubles the distance covered in each
    iteration. A terminating chain has a node at every distance from its end, so once an iteration
    resolves no new paths, all remaining paths lead into cycles.
    """
    non_terminal_nodes = edges.selectExpr("node AS next", "true AS _goes_on")
    paths = lookup_join(edges, non_terminal_nodes, ["next"], "left").selectExpr(
        "node", "next AS end", "1L AS hops", "_goes_on IS NULL AS finished"
    )
    with ScratchSpace(edges.sparkSession) as scratch:
        paths = scratch.keep(paths)
        previous_count, unresolved_count = None, paths.filter("NOT finished").count()
        while unresolved_count not in (0, previous_count):
            paths = scratch.keep(_jump_pointers(paths))
            previous_count, unresolved_count = (
                unresolved_count,
                paths.filter("NOT finished").count(),
            )
        resolved = paths.selectExpr(
            "node", "if(finished, end, NULL) AS end", "if(finished, hops, NULL) AS hops"
        )
        return materialize(resolved)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _contract_nodes(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        struct(xxhash64(lit(seed), name).alias("hash"), col(name).alias("node"))
        for name in "ab"
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def _jump_pointers(paths: DataFrame) -> DataFrame:
    successor_paths = paths.selectExpr(
        "node AS end", "struct(end, hops, finished) AS onward"
    )
    extended = lookup_join(
        paths.filter("NOT finished"), successor_paths, ["end"]
    ).selectExpr("node", "onward.end", "hops + onward.hops AS hops", "onward.finished")
    return paths.filter("finished").unionByName(extended)
