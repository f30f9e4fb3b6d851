"""Approximate nearest neighbour search with a compact random projection index (Sun, Wang, Qin, Zhang and Lin, 2014).

Under m Gaussian projections, a squared distance is scaled by a chi-square variable with m degrees of
freedom. Candidates are therefore verified in order of projected distance. The search stops once a point
closer than the current k-th neighbour is unlikely to have such a large projected distance.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from cadresync.llm.kd_tree import KdTree
from cadresync.llm.tasks import map_groups
from cadresync.session import shuffle_partitions


@dataclass(frozen=True)
class SearchConfig:
    """Configuration for nearest neighbour search.

    Each true neighbour is found with probability at least `confidence`, regardless of the data distribution;
    a value of 1 gives an exact search. Each task holds about `shard_vectors` vectors and `block_queries` queries.
    """

    k: int = 10
    projections: int = 10
    confidence: float = 0.97
    shard_vectors: int = 16_384
    block_queries: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.k < 1
            or self.projections < 2
            or self.projections % 2
            or not 0 < self.confidence <= 1
        ):
            raise ValueError(
                "k must be positive, projections even, and confidence above 0 and at most 1"
            )


def find_nearest_neighbours(
    vectors_df: DataFrame, queries_df: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each query's nearest neighbours as `query_id`, one-based `rank`, `vec_id` and exact Euclidean `distance`.

    Both inputs need `vec_id` and `embedding` columns. A query never matches its own id, and ties go to the
    smaller id. Only vectors with the query's dimension are candidates. Rows are ignored if the id or vector
    is null, or if the vector is zero or has a null or non-finite component. Rows are deduplicated, and an
    id with several vectors gets their minimum distance.

    Vectors are hash-partitioned into shards by id and embedding, so identical vectors with different ids spread
    across shards. Each shard is indexed and searched for every query block, and only its top k per query are shuffled.
    """
    num_shards = max(math.ceil(vectors_df.count() / search.shard_vectors), 1)
    num_blocks = max(math.ceil(queries_df.count() / search.block_queries), 1)
    vector_shards_df = _partition_and_replicate(
        _filter_valid_vectors(vectors_df), "shard", num_shards, "block", num_blocks
    ).withColumn("is_query", lit(False))
    query_blocks_df = _partition_and_replicate(
        _filter_valid_vectors(queries_df), "block", num_blocks, "shard", num_shards
    ).withColumn("is_query", lit(True))
    cells_df = vector_shards_df.unionByName(query_blocks_df).withColumn(
        "length", size("embedding")
    )
    num_partitions = min(
        num_shards * num_blocks, 16 * shuffle_partitions(vectors_df.sparkSession)
    )
    cells_df = cells_df.withColumn(
        "task",
        ((col("shard") * num_blocks + col("block")) % num_partitions).cast("int"),
    )
    candidates_df = map_groups(
        cells_df.repartitionById(num_partitions, "task"),
        ["task", "shard", "block", "length"],
        partial(_search_cell, search=search),
        "query_id long, vec_id long, distance double",
    )
    min_distances_df = candidates_df.groupBy("query_id", "vec_id").agg(
        F.min("distance").alias("distance")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    return min_distances_df.select(
        "query_id", rank.alias("rank"), "vec_id", "distance"
    ).filter(col("rank") <= search.k)


def measure_recall(
    vectors_df: DataFrame, queries_df: DataFrame, search: SearchConfig = SearchConfig()
) -> float:
    """Return the fraction of true neighbours found with `search`, using an exact search as ground truth."""
    exact_df = find_nearest_neighbours(
        vectors_df, queries_df, replace(search, confidence=1.0)
    )
    approximate_df = find_nearest_neighbours(vectors_df, queries_df, search).select(
        "query_id", "vec_id", lit(1).alias("found")
    )
    hits, total = (
        exact_df.join(approximate_df, ["query_id", "vec_id"], "left")
        .agg(count("found"), count("*"))
        .first()
    )
    return hits / total if total else 1.0


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Return the chi-square inverse CDF at `probability` for an even number of `degrees` of freedom."""
    if probability >= 1:
        return math.inf
    low, high = 0.0, 100.0 + 10 * degrees
    while high - low > 1e-9:
        half_mid = (low + high) / 4
        tail_probability = sum(
            math.exp(term * math.log(half_mid) - half_mid - math.lgamma(term + 1))
            for term in range(degrees // 2)
        )
        low, high = (
            (2 * half_mid, high)
            if 1 - tail_probability < probability
            else (low, 2 * half_mid)
        )
    return high


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )
    return (
        df.filter(is_valid).select(col("vec_id").cast("long"), "embedding").distinct()
    )


def _partition_and_replicate(
    df: DataFrame,
    partition_column: str,
    num_partitions: int,
    replica_column: str,
    num_replicas: int,
) -> DataFrame:
    """Assign each row a `partition_column` value by hash, then replicate it for every value of `replica_column`."""
    partitioned_df = df.withColumn(
        partition_column, pmod(xxhash64("vec_id", "embedding"), lit(num_partitions))
    )
    return partitioned_df.withColumn(
        replica_column, explode(sequence(lit(0).cast("long"), lit(num_replicas - 1)))
    )


def _search_cell(cell: pa.Table, search: SearchConfig) -> pa.Table:
    dimension = cell["length"][0].as_py()
    (query_ids, queries), (vector_ids, vectors) = (
        (
            table["vec_id"].to_numpy(),
            pc.list_flatten(table["embedding"])
            .to_numpy()
            .reshape(-1, dimension)
            .astype(float),
        )
        for table in (
            cell.filter(cell["is_query"]),
            cell.filter(pc.invert(cell["is_query"])),
        )
    )
    results = []
    if len(vector_ids):
        index = ProjectedIndex(vector_ids, vectors, search)
        for query_id, query in zip(query_ids, queries):
            neighbours = zip(*index.nearest(query_id, query))
            results += [
                {"query_id": query_id, "vec_id": vec_id, "distance": distance}
                for vec_id, distance in neighbours
            ]
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "distance": pa.float64()}
    )
    return pa.Table.from_pylist(results, schema)


class ProjectedIndex:
    """An index of one shard's vectors, backed by a kd-tree over their random projections."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, search: SearchConfig
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._k = search.k
        self._directions = np.random.default_rng(search.seed).standard_normal(
            (vectors.shape[1], search.projections)
        )
        self._tree = KdTree(vectors @ self._directions)
        self._stretch = chi_square_quantile(search.confidence, search.projections)

    def nearest(
        self, query_id: int, query: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and distances of the k nearest vectors verified before early termination."""
        ids = np.empty(0, np.int64)
        distances = np.empty(0)
        threshold = np.inf
        # Floating-point rounding can give identical vectors slightly different projections.
        tolerance = 1e-24 * (query @ query) + np.finfo(float).tiny
        for indices, projected_distances in self._tree.nearest_first(
            query @ self._directions
        ):
            indices = indices[
                (projected_distances <= threshold) & (self._ids[indices] != query_id)
            ]
            deltas = self._vectors[indices]
            deltas -= query
            exact_distances = np.sqrt(np.einsum("ij,ij->i", deltas, deltas))
            is_candidate = exact_distances <= (
                distances[-1] if len(ids) == self._k else np.inf
            )
            ids = np.append(ids, self._ids[indices[is_candidate]])
            distances = np.append(distances, exact_distances[is_candidate])
            order = np.lexsort((ids, distances))
            top_k = order[
                np.sort(np.unique(ids[order], return_index=True)[1])[: self._k]
            ]
            ids, distances = ids[top_k], distances[top_k]
            if len(ids) == self._k:
                threshold = self._stretch * (distances[-1] ** 2 + tolerance)
            if projected_distances[-1] > threshold:
                break
        return ids, distances
