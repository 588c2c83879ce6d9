"""A ball tree for exact maximum inner-product search within one shard.

Scores within a node have the upper bound `dot(query, centre) + norm(query) * radius` (Ram and Gray, "Maximum
Inner-Product Search using Cone Trees", 2012). Queries traverse the tree in batches, so leaves can be scored by
matrix multiplication.
"""

import heapq
from typing import NamedTuple

import numpy as np

SENTINEL_SCORE = np.iinfo(np.int64).min + 1
SENTINEL_ID = np.iinfo(np.int64).max

# Widen bounds by this fraction of the vector norm so that rounding error cannot prune a true result.
_BOUND_TOLERANCE = 1e-9


class BallNode(NamedTuple):
    centre: np.ndarray
    radius: float
    members: np.ndarray
    lowest_id: int
    children: tuple[int, ...]


class TopKCandidates:
    """Running top-k candidates per query, initialized to k copies of the (score, id) threshold to beat."""

    def __init__(
        self, k: int, threshold_scores: np.ndarray, threshold_ids: np.ndarray
    ) -> None:
        self.scores = np.repeat(threshold_scores[:, None], k, axis=1)
        self.ids = np.repeat(threshold_ids[:, None], k, axis=1)

    def would_admit(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray | int
    ) -> np.ndarray:
        kth_score = self.scores[query_indices, -1:]
        kth_id = self.ids[query_indices, -1:]
        return (scores > kth_score) | ((scores == kth_score) & (ids < kth_id))

    def add(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge candidates, given as parallel arrays, into the top k. Query indices may repeat."""
        updated_indices = np.unique(query_indices)
        k = self.ids.shape[1]
        query_indices = np.concatenate([np.repeat(updated_indices, k), query_indices])
        scores = np.concatenate([self.scores[updated_indices].ravel(), scores])
        ids = np.concatenate([self.ids[updated_indices].ravel(), ids])
        order = np.lexsort((ids, -scores, query_indices))
        top_k = order[
            np.searchsorted(query_indices[order], updated_indices)[:, None]
            + np.arange(k)
        ]
        self.scores[updated_indices], self.ids[updated_indices] = (
            scores[top_k],
            ids[top_k],
        )


class BallTree:
    """An index of integer vectors with unique ids. `scored` counts the query-vector pairs scored across searches."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = 128
    ) -> None:
        self.ids = ids
        self.vectors = vectors
        self.scored = 0
        self._balls: list[BallNode] = []
        self._root = self._grow(np.argsort(ids), leaf_size)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, top_k: TopKCandidates
    ) -> None:
        """Update `top_k` with every vector that beats a query's kth score, excluding self-matches by id.

        Each query first descends greedily to one leaf, following the higher upper bound, to get a good kth score
        early. A best-first search then visits nodes by highest bound, for the queries they can still improve.
        """
        float_queries = queries.astype(np.float64)
        norms = np.linalg.norm(float_queries, axis=1)

        def compute_upper_bounds(node: int, query_indices: np.ndarray) -> np.ndarray:
            return np.floor(
                float_queries[query_indices] @ self._balls[node].centre
                + norms[query_indices] * self._balls[node].radius
            )

        def scan_leaf(node: int, query_indices: np.ndarray) -> None:
            members = self._balls[node].members
            scores = inner_products(queries[query_indices], self.vectors[members])
            ids = self.ids[members]
            rows, columns = np.nonzero(
                top_k.would_admit(query_indices, scores, ids)
                & (query_ids[query_indices, None] != ids)
            )
            top_k.add(query_indices[rows], scores[rows, columns], ids[columns])
            self.scored += scores.size

        all_indices = np.arange(len(queries))
        first_leaf = np.empty(len(queries), np.int64)
        stack = [(self._root, all_indices)]
        while stack:
            node, query_indices = stack.pop()
            if children := self._balls[node].children:
                best_child = np.argmax(
                    [compute_upper_bounds(child, query_indices) for child in children],
                    axis=0,
                )
                stack += [
                    (children[side], query_indices[best_child == side])
                    for side in np.unique(best_child)
                ]
            else:
                first_leaf[query_indices] = node
                scan_leaf(node, query_indices)

        frontier = [
            (
                0.0,
                self._root,
                all_indices,
                compute_upper_bounds(self._root, all_indices),
            )
        ]
        while frontier:
            _, node, query_indices, upper_bounds = heapq.heappop(frontier)
            ball = self._balls[node]
            can_improve = top_k.would_admit(
                query_indices, upper_bounds[:, None], ball.lowest_id
            )[:, 0]
            query_indices = query_indices[
                can_improve & (first_leaf[query_indices] != node)
            ]
            if len(query_indices) == 0:
                continue
            if not ball.children:
                scan_leaf(node, query_indices)
            for child in ball.children:
                upper_bounds = compute_upper_bounds(child, query_indices)
                heapq.heappush(
                    frontier, (-upper_bounds.max(), child, query_indices, upper_bounds)
                )

    def _grow(self, members: np.ndarray, leaf_size: int) -> int:
        """Build a subtree and return its root index, splitting at the median along the axis of two distant pivots."""
        points = self.vectors[members].astype(np.float64)
        centre = points.mean(axis=0)
        distances = np.linalg.norm(points - centre, axis=1)
        children = ()
        if len(members) > leaf_size:
            left_pivot = points[distances.argmax()]
            right_pivot = points[np.linalg.norm(points - left_pivot, axis=1).argmax()]
            sorted_members = members[
                np.argsort(points @ (right_pivot - left_pivot), kind="stable")
            ]
            children = tuple(
                self._grow(half, leaf_size)
                for half in np.array_split(sorted_members, 2)
            )
        radius = distances.max() + _BOUND_TOLERANCE * (
            distances.max() + np.linalg.norm(centre)
        )
        self._balls.append(
            BallNode(centre, radius, members, self.ids[members].min(), children)
        )
        return len(self._balls) - 1


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products of integer rows, saturating on int64 overflow."""
    float_left = left.astype(np.float64)
    float_right = right.astype(np.float64)
    if (
        np.abs(float_left).max(initial=0)
        * np.abs(float_right).max(initial=0)
        * left.shape[1]
        < 2**53
    ):
        return (float_left @ float_right.T).astype(np.int64)
    return np.clip(
        left.astype(object) @ right.astype(object).T, SENTINEL_SCORE + 1, SENTINEL_ID
    ).astype(np.int64)
