"""Vantage-point trees over a few centroids, searched best first for many points at once.

Every inner node has a centroid as its vantage point and splits the others by their distance
from it. A point's distance from the vantage point so bounds its distance from either half.
Each point keeps its own list of open nodes and always opens the nearest one, until none can
hold a centroid as near as the nearest found. Coordinates are integers: distances that decide
are exact, and only the bounds are rounded, always in favour of looking.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

LEAF = 4
# Integers up to this size have squared distances of 64 bits in up to 64 dimensions.
LARGEST = 1 << 27


@dataclass
class CentroidTree:
    """Nodes by number; 0 is the root. ``members`` are the centroids to compare at a node:
    all of a leaf, or the vantage point. ``children`` has (node, nearest, farthest), with the
    distances of the child's centroids from the vantage point."""

    centroids: np.ndarray
    members: list[np.ndarray] = field(default_factory=list)
    children: list[list[tuple[int, float, float]]] = field(default_factory=list)

    def __post_init__(self) -> None:
        self._grow(np.arange(len(self.centroids)))

    def _grow(self, own: np.ndarray) -> int:
        node = len(self.members)
        self.members.append(own)
        self.children.append([])
        if len(own) > LEAF:
            point, others = own[0], own[1:]
            away = np.sqrt(squared_distances(self.centroids[others], self.centroids[point]).astype(np.float64))
            turn = np.argsort(away, kind="stable")
            self.members[node] = own[:1]
            for half in np.array_split(turn, 2):
                child = self._grow(others[half])
                self.children[node].append((child, away[half].min(), away[half].max()))
        return node

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each of ``points``, the smallest number among equals, and
        its squared distance."""
        n = len(points)
        cluster = np.full(n, len(self.centroids))
        distance = np.full(n, np.iinfo(np.int64).max)
        bounds = np.full((n, len(self.members)), np.inf)  # of the open nodes
        bounds[:, 0] = 0
        active = np.arange(n)
        while len(active):
            node = bounds[active].argmin(axis=1)
            bound = bounds[active, node]
            # A node as far as the nearest centroid may hold an equal one of smaller number.
            reach = np.sqrt(distance[active].astype(np.float64))
            looking = bound <= reach + 1e-9 * (1 + reach)
            active, node = active[looking], node[looking]
            bounds[active, node] = np.inf
            for opened in np.unique(node):
                own = active[node == opened]
                for number in self.members[opened]:
                    away = squared_distances(points[own], self.centroids[number])
                    better = (away < distance[own]) | ((away == distance[own]) & (number < cluster[own]))
                    cluster[own[better]], distance[own[better]] = number, away[better]
                for child, low, high in self.children[opened]:
                    from_point = np.sqrt(away.astype(np.float64))
                    gap = np.maximum(low - from_point, from_point - high)
                    bounds[own, child] = np.maximum(gap - 1e-9 * (from_point + high), 0)
        return cluster, distance


def squared_distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer ``points`` from ``point``."""
    gaps = points - point
    return np.einsum("ij,ij->i", gaps, gaps)
