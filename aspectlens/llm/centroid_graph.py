"""Balanced centroids and an in-memory graph that finds the nearest of them."""

from __future__ import annotations

import numpy as np


def unit(vectors: np.ndarray) -> np.ndarray:
    """The rows of ``vectors`` scaled to length 1, without overflow or underflow on the way."""
    vectors = np.asarray(vectors, dtype=np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def balanced_centroids(points: np.ndarray, count: int) -> np.ndarray:
    """``count`` centroids of groups of equal size.

    Groups are halved again and again. Each half gathers around one of two centres, and the
    cut lies at the median, so that no group grows at the cost of another.
    """
    draw = np.random.default_rng(11)
    groups = [np.arange(len(points))]
    while len(groups) < min(count, len(points)):
        own = groups.pop(0)
        held = points[own]
        ends = held[draw.choice(len(own), 2, replace=False)]
        for _ in range(6):
            order = np.argsort(held @ (ends[0] - ends[1]), kind="stable")
            halves = np.array_split(order, 2)
            ends = np.stack([held[halves[1]].mean(axis=0), held[halves[0]].mean(axis=0)])
        groups += [own[x] for x in halves]
    means = np.stack([points[x].mean(axis=0) for x in groups])
    return means / np.maximum(np.linalg.norm(means, axis=1, keepdims=True), 1e-12)


class CentroidGraph:
    """Each centroid knows its nearest others and a few far ones; a search walks along them."""

    def __init__(self, centroids: np.ndarray, near: int = 24, far: int = 8):
        self.centroids = centroids
        count = len(centroids)
        near = min(near, count)
        closest = [np.argpartition(-(centroids[i:i + 512] @ centroids.T), near - 1, axis=1)[:, :near]
                   for i in range(0, count, 512)]
        random = np.random.default_rng(13).integers(0, count, (count, far))
        self.links = np.hstack([np.concatenate(closest), random])
        #: A link that repeats an earlier one of its node leads back to the node itself.
        order = np.argsort(self.links, axis=1, kind="stable")
        ranked = np.take_along_axis(self.links, order, axis=1)
        again = np.zeros(self.links.shape, dtype=bool)
        np.put_along_axis(again, order[:, 1:], ranked[:, 1:] == ranked[:, :-1], axis=1)
        self.links = np.where(again, np.arange(count)[:, None], self.links)

    def nearest(self, points: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
        """(centroid numbers, distances) of about the ``keep`` nearest per point, nearest first.

        All points walk at once. In each step every point opens the nearest centroid that it
        has seen and not opened; it stops when all it keeps are open.
        """
        count, rows = len(self.centroids), np.arange(len(points))[:, None]
        keep = min(keep, count)
        start = np.random.default_rng(17).choice(count, max(keep, min(count, 16)), replace=False)
        beam, closeness = self._best(np.tile(start, (len(points), 1)), points @ self.centroids[start].T, keep)
        seen = np.zeros((len(points), count), dtype=bool)
        seen[:, start] = True
        opened = np.zeros((len(points), count), dtype=bool)
        while True:
            waiting = np.where(opened[rows, beam], -np.inf, closeness)
            active = np.flatnonzero(waiting.max(axis=1) > -np.inf)
            if not len(active):
                break
            at = beam[active, waiting[active].argmax(axis=1)]
            opened[active, at] = True
            links = self.links[at]
            owner, column = np.nonzero(~seen[active[:, None], links])
            seen[active[:, None], links] = True
            target = links[owner, column]
            found = np.full(links.shape, -np.inf)
            found[owner, column] = np.einsum("ij,ij->i", points[active[owner]], self.centroids[target])
            beam[active], closeness[active] = self._best(np.hstack([beam[active], links]),
                                                         np.hstack([closeness[active], found]), keep)
        order = np.argsort(-closeness, axis=1, kind="stable")
        return beam[rows, order], np.sqrt(np.maximum(2 - 2 * closeness[rows, order], 0))

    def within(self, points: np.ndarray, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """(point numbers, centroid numbers) of all pairs within ``ratio`` of the point's nearest distance.

        A walk finds the nearest centroids. From there the search spreads along the links of every
        centroid inside the bound, until all links lead outside of it.
        """
        count = len(self.centroids)
        start, distance = self.nearest(points, 16)
        known = np.full((len(points), count), np.inf)
        np.put_along_axis(known, start, distance, axis=1)
        opened = np.zeros(known.shape, dtype=bool)
        while True:
            inside = known <= known.min(axis=1, keepdims=True) * ratio + 1e-9
            owner, at = np.nonzero(inside & ~opened)
            if not len(owner):
                return np.nonzero(inside)
            opened[owner, at] = True
            seen = np.zeros(known.shape, dtype=bool)
            seen[owner[:, None], self.links[at]] = True
            owner, target = np.nonzero(seen & np.isinf(known))
            closeness = np.einsum("ij,ij->i", points[owner], self.centroids[target])
            known[owner, target] = np.sqrt(np.maximum(2 - 2 * closeness, 0))

    @staticmethod
    def _best(numbers: np.ndarray, closeness: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
        best = np.argpartition(-closeness, keep - 1, axis=1)[:, :keep]
        return np.take_along_axis(numbers, best, axis=1), np.take_along_axis(closeness, best, axis=1)
