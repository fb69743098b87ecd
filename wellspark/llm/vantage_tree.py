"""Vantage-point trees for finding all pairs of 64-bit fingerprints within a Hamming distance (Yianilos, 1993).

Each node partitions fingerprints into inner and outer subtrees by a threshold on the distance to its vantage point.
By the triangle inequality, a fingerprint more than ``radius`` beyond the threshold cannot match any within it, so
the inner subtree is pruned. Fingerprints at most ``radius`` beyond the threshold are routed to both subtrees, which
guarantees that every matching pair shares at least one leaf.
"""

from collections.abc import Iterator

import numpy as np

VANTAGE_CANDIDATES = 4
BUCKET_POINTS = 256
DISTANCE_BATCH_SIZE = 1 << 22

# Either a leaf ID or (vantage point, threshold, inner subtree, outer subtree).
Tree = int | tuple


def _split_points(
    points: np.ndarray, vantage: int, threshold: int, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    distances = np.bitwise_count(points ^ np.uint64(vantage))
    return points[distances <= threshold + radius], points[distances > threshold]


def _find_best_split(
    points: np.ndarray, radius: int, rng: np.random.Generator
) -> tuple[int, int] | None:
    """Return the candidate (vantage point, threshold) with the fewest comparisons, or None if none reduces them."""
    best_split = None
    best_cost = float(len(points)) ** 2
    for vantage in rng.integers(2**64, size=VANTAGE_CANDIDATES, dtype=np.uint64):
        cumulative_counts = np.bincount(
            np.bitwise_count(points ^ vantage), minlength=65 + radius
        ).cumsum(dtype=float)
        costs = (
            cumulative_counts[radius:] ** 2
            + (len(points) - cumulative_counts[:65]) ** 2
        )
        if costs.min() < best_cost:
            best_split = (int(vantage), int(costs.argmin()))
            best_cost = costs.min()
    return best_split


def build_tree(points: np.ndarray, radius: int, leaf_size: int) -> Tree:
    """Recursively split distinct fingerprints until a leaf has at most ``leaf_size`` or no split reduces the cost."""
    rng, num_leaves = np.random.default_rng(0), 0

    def build_subtree(node_points: np.ndarray) -> Tree:
        nonlocal num_leaves
        if len(node_points) > leaf_size and (
            split := _find_best_split(node_points, radius, rng)
        ):
            return (
                *split,
                *map(build_subtree, _split_points(node_points, *split, radius)),
            )
        num_leaves += 1
        return num_leaves - 1

    return build_subtree(points)


def route_to_leaves(
    tree: Tree, points: np.ndarray, radius: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Route fingerprints through the tree and yield ``(leaf ID, fingerprints)`` for each non-empty leaf."""
    if not len(points):
        return
    if isinstance(tree, int):
        yield tree, points
        return
    vantage, threshold, *subtrees = tree
    for subtree, subtree_points in zip(
        subtrees, _split_points(points, vantage, threshold, radius)
    ):
        yield from route_to_leaves(subtree, subtree_points, radius)


def find_near_pairs(
    points: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all pairs of distinct fingerprints within Hamming distance ``radius``, in batches. Pairs may repeat."""
    for _, bucket in route_to_leaves(
        build_tree(points, radius, BUCKET_POINTS), points, radius
    ):
        batch_size = max(1, DISTANCE_BATCH_SIZE // len(bucket))
        for start in range(0, len(bucket), batch_size):
            remaining = bucket[start:]
            left, right = np.nonzero(
                np.bitwise_count(remaining[:batch_size, None] ^ remaining) <= radius
            )
            if (is_ordered := left < right).any():
                yield remaining[left[is_ordered]], remaining[right[is_ordered]]


def find_spanning_edges(
    points: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Use union-find to connect the same components as :func:`find_near_pairs` with fewer edges than points."""
    points = np.sort(points)
    parent = np.arange(len(points))

    def find_roots(nodes: np.ndarray) -> np.ndarray:
        while (parent[parent[nodes]] != parent[nodes]).any():
            parent[nodes] = parent[parent[nodes]]
        return parent[nodes]

    for pairs in find_near_pairs(points, radius):
        left, right = (
            find_roots(np.searchsorted(points, endpoints)) for endpoints in pairs
        )
        while (left != right).any():
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            left, right = find_roots(left), find_roots(right)
    representatives = points[find_roots(np.arange(len(points)))]
    return representatives[representatives != points], points[representatives != points]
