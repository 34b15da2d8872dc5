"""Connected components and k-core filtering for graphs that fit in a single task."""

import numpy as np


def label_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of the edges ``(src[i], dst[i])`` and the smallest node in each one's component."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, parents[parents]):
            parents = parents[parents]
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parents]


def find_core_edges(
    left: np.ndarray, right: np.ndarray, min_left_degree: int, min_right_degree: int
) -> np.ndarray:
    """Prune a bipartite graph until every node meets its side's minimum degree; return the remaining edge indices."""
    left, right = (
        np.unique(endpoints, return_inverse=True)[1] for endpoints in (left, right)
    )
    edge_indices = np.arange(len(left))
    while not (
        mask := (np.bincount(left)[left] >= min_left_degree)
        & (np.bincount(right)[right] >= min_right_degree)
    ).all():
        edge_indices, left, right = edge_indices[mask], left[mask], right[mask]
    return edge_indices
