"""Sums over all subtrees of a forest, by centroid decomposition.

A component's centroid is the lowest node that carries more than half of the component's weight. Taking it out
leaves parts of at most half the weight, so even a chain of a million nodes is done after some twenty rounds.
All components of a round are split together.
"""

from __future__ import annotations

import numpy as np


def _tops(up: np.ndarray) -> np.ndarray:
    """The top above each node, where tops point to themselves; each step doubles the distance covered."""
    while True:
        further = up[up]
        if np.array_equal(further, up):
            return up
        up = further


def subtree_sums(parent: np.ndarray, weight: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each node, the sums of ``values`` over the node and everything below it.

    ``parent`` holds positions, -1 for tops. ``weight`` must exceed the total weight of a node's children, as
    subtree sizes do. ``values`` has a row of whole numbers for each thing to sum.
    """
    itself = np.arange(len(parent))
    up = np.where(parent < 0, itself, parent)
    top, weight, sums = _tops(up), weight.astype(np.int64), np.zeros_like(values)
    alive = np.ones(len(parent), bool)
    while alive.any():
        # The nodes above half of the weight form one path, from the top of the component down to its centroid.
        path = alive & (weight > weight[top] // 2)
        above = np.zeros(len(parent), bool)
        above[up[path & (up != itself)]] = True
        centroids = np.flatnonzero(path & ~above)
        above &= path
        centroid_of = np.zeros(len(parent), np.int64)
        centroid_of[top[centroids]] = centroids
        met = centroid_of[top[above]]

        is_centroid = np.zeros(len(parent), bool)
        is_centroid[centroids] = True
        below = np.flatnonzero(is_centroid[up] & (up != itself))  # tops of the parts below a centroid
        owner = up[below]
        up[below], up[centroids] = below, centroids
        top = _tops(up)
        for value, total in zip(values, sums):
            part = np.zeros(len(parent), np.int64)
            np.add.at(part, top, value)
            np.add.at(part, owner, part[below])
            total[centroids] += part[centroids]
            total[above] += part[met]
        weight[above] -= weight[met]
        alive[centroids] = False
    return sums
