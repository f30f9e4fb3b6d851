"""A kd-tree for incremental nearest-neighbor search, yielding points lazily by distance from a query."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np

_LEAF_SIZE = 256
_INITIAL_BATCH_SIZE = 32


class KdTree:
    """A balanced, array-backed kd-tree. Node 1 is the root, and node n has children 2n and 2n + 1."""

    def __init__(self, points: np.ndarray) -> None:
        self._first_leaf = 1 << ((len(points) - 1) // _LEAF_SIZE).bit_length()
        self._low, self._high = np.zeros((2, 2 * self._first_leaf, points.shape[1]))
        indices_by_node = {1: np.arange(len(points))}
        for node in range(1, 2 * self._first_leaf):
            node_points = points[indices_by_node[node]]
            self._low[node], self._high[node] = node_points.min(
                axis=0
            ), node_points.max(axis=0)
            if node < self._first_leaf:
                split_axis = np.argmax(self._high[node] - self._low[node])
                mid = len(node_points) // 2
                partitioned = indices_by_node.pop(node)[
                    np.argpartition(node_points[:, split_axis], mid)
                ]
                indices_by_node[2 * node], indices_by_node[2 * node + 1] = (
                    partitioned[:mid],
                    partitioned[mid:],
                )
        self._points = points
        self._leaves = indices_by_node

    def nearest_first(
        self, query: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield growing batches of point indices and squared distances, in ascending distance from `query`.

        Uses best-first search (Hjaltason and Samet, 1999). A point is yielded once no unvisited node's
        bounding box is closer, so distant nodes are never visited if the caller stops early.
        """
        node_heap = [(0.0, 1)]
        indices = np.empty(0, np.intp)
        distances = np.empty(0)
        batch_size = _INITIAL_BATCH_SIZE
        while node_heap or len(indices):
            has_full_batch = len(indices) >= batch_size
            squared_radius = (
                np.partition(distances, batch_size - 1)[batch_size - 1]
                if has_full_batch
                else -np.inf
            )
            new_indices = self._open(
                node_heap, query, squared_radius, batch_size - len(indices)
            )
            deltas = self._points[new_indices] - query
            indices = np.append(indices, new_indices)
            distances = np.append(distances, np.einsum("ij,ij->i", deltas, deltas))
            if has_full_batch or not node_heap:
                order = np.argpartition(distances, min(batch_size, len(indices)) - 1)
                batch = order[:batch_size][np.argsort(distances[order[:batch_size]])]
                remaining = order[batch_size:]
                yield indices[batch], distances[batch]
                indices = indices[remaining]
                distances = distances[remaining]
                batch_size = 2 * batch_size

    def _open(
        self,
        node_heap: list[tuple[float, int]],
        query: np.ndarray,
        squared_radius: float,
        n_needed: int,
    ) -> np.ndarray:
        """Visit all nodes within `squared_radius`, and more until `n_needed` points are found. Return point indices."""
        point_indices = [np.empty(0, np.intp)]
        while node_heap and (n_needed > 0 or node_heap[0][0] <= squared_radius):
            _, node = heapq.heappop(node_heap)
            if node >= self._first_leaf:
                point_indices.append(self._leaves[node])
                n_needed -= len(point_indices[-1])
            else:
                children = slice(2 * node, 2 * node + 2)
                deltas = (
                    np.minimum(
                        np.maximum(query, self._low[children]), self._high[children]
                    )
                    - query
                )
                for child, distance in enumerate(
                    (deltas * deltas).sum(axis=1).tolist(), 2 * node
                ):
                    heapq.heappush(node_heap, (distance, child))
        return np.concatenate(point_indices)
