"""In-memory connected components for edge lists that fit in a single task."""

from __future__ import annotations

import numpy as np


def label_connected_components(n_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Label each node from 0 to ``n_nodes - 1`` with the smallest node id in its component.

    ``edges`` has shape ``(2, n_edges)``.
    """
    roots = np.arange(n_nodes)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return roots
