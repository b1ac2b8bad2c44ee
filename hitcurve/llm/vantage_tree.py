"""A vantage-point tree for batched maximum inner product search over one shard of vectors.

The inner product is not a metric, so each vector is scaled into the unit ball and lifted onto the unit sphere with an
extra coordinate. For a normalized query with that coordinate at 0, the nearest neighbor has the largest inner product.

The tree is stored implicitly as a permutation of the vectors. Each node is a contiguous range: the vantage point,
followed by the inner (nearer) subtree and then the outer (farther) subtree.
"""

from typing import NamedTuple

import numpy as np

# Floating-point tolerances. Distances are derived from cosines by a square root, so their tolerance is larger.
_COSINE_MARGIN = 1e-12
_DISTANCE_MARGIN = 1e-6


class SearchResult(NamedTuple):
    """Matching (query, vector) pairs as row indices, and the number of pairs scored during the search."""

    queries: np.ndarray
    vectors: np.ndarray
    measured: int


def build_tree(vectors: np.ndarray, leaf_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the vector indices in tree order, and the split radius at each vantage point's position."""
    points = _lift_to_unit_sphere(vectors)
    order = np.arange(len(points))
    radii = np.zeros(len(points))
    stack = [(0, len(points))]
    while stack:
        start, end = stack.pop()
        if end - start > leaf_size:
            # Use the last vector: it is farthest from the parent's vantage point, and boundary points split best.
            order[[start, end - 1]] = order[[end - 1, start]]
            descendants = order[start + 1 : end]
            distances = _cosine_to_euclidean(points[descendants] @ points[order[start]])
            nearest_first = np.argsort(distances, kind="stable")
            descendants[:] = descendants[nearest_first]
            middle = _split_index(start, end)
            radii[start] = distances[nearest_first[middle - start - 1]]
            stack += [(start + 1, middle), (middle, end)]
    return order, radii


def search(
    vectors: np.ndarray,
    radii: np.ndarray,
    leaf_size: int,
    queries: np.ndarray,
    k: int,
    pruning_factor: float,
) -> SearchResult:
    """Find each query's top ``k`` matches, including ties within tolerance. ``vectors`` must be in tree order.

    By the triangle inequality, a query's distance to a split boundary is a lower bound on its distance to any point on
    the other side. That subtree is pruned if ``pruning_factor`` times the bound exceeds the current k-th best distance,
    so a factor of 1 gives an exact search. Each query first descends to its own leaf to tighten the pruning threshold
    before visiting other branches.
    """
    points, query_points = _lift_to_unit_sphere(vectors), np.pad(
        _l2_normalize(queries), ((0, 0), (0, 1))
    )
    top_scores = np.full((len(query_points), k), -np.inf)
    candidates, num_scored = [], 0

    def score_range(start: int, end: int, query_ids: np.ndarray) -> None:
        nonlocal num_scored
        cosines = query_points[query_ids] @ points[start:end].T
        num_scored += cosines.size
        has_candidate = (cosines >= top_scores[query_ids, :1] - _COSINE_MARGIN).any(
            axis=1
        )
        query_ids, cosines = query_ids[has_candidate], cosines[has_candidate]
        top_scores[query_ids] = np.partition(
            np.hstack([top_scores[query_ids], cosines]), -k
        )[:, -k:]
        rows, columns = np.nonzero(
            cosines >= top_scores[query_ids, :1] - _COSINE_MARGIN
        )
        candidates.append((query_ids[rows], start + columns, cosines[rows, columns]))

    def traverse(
        start: int,
        end: int,
        query_ids: np.ndarray,
        bounds: np.ndarray,
        is_first_pass: bool,
    ) -> None:
        """Search a subtree. ``bounds`` holds each query's distance lower bound, or -1 on the path to its own leaf."""
        should_visit = (
            bounds < 0
            if is_first_pass
            else pruning_factor * bounds
            <= _cosine_to_euclidean(top_scores[query_ids, 0]) + _DISTANCE_MARGIN
        )
        query_ids = query_ids[should_visit]
        bounds = bounds[should_visit]
        if not len(query_ids):
            return
        is_leaf = end - start <= leaf_size
        score_range(
            start,
            end if is_leaf else start + 1,
            query_ids[(bounds < 0) == is_first_pass],
        )
        if not is_leaf:
            signed_distances = (
                _cosine_to_euclidean(query_points[query_ids] @ points[start])
                - radii[start]
            )
            far_bounds = np.maximum(bounds, np.abs(signed_distances))
            middle = _split_index(start, end)
            traverse(
                start + 1,
                middle,
                query_ids,
                np.where(signed_distances < 0, bounds, far_bounds),
                is_first_pass,
            )
            traverse(
                middle,
                end,
                query_ids,
                np.where(signed_distances < 0, far_bounds, bounds),
                is_first_pass,
            )

    for is_first_pass in (True, False):
        traverse(
            0,
            len(points),
            np.arange(len(query_points)),
            np.full(len(query_points), -1.0),
            is_first_pass,
        )
    candidate_query_ids, candidate_vector_ids, cosines = map(
        np.concatenate, zip(*candidates)
    )
    in_top_k = cosines >= top_scores[candidate_query_ids, 0] - _COSINE_MARGIN
    return SearchResult(
        candidate_query_ids[in_top_k], candidate_vector_ids[in_top_k], num_scored
    )


def _split_index(start: int, end: int) -> int:
    return (start + 1 + end) // 2


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _lift_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max()
    squared_norms = np.square(scaled).sum(axis=1, keepdims=True)
    return np.hstack([scaled, np.sqrt(squared_norms.max() - squared_norms)]) / np.sqrt(
        squared_norms.max()
    )


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
