"""Cover tree for exact searches by inner product.

An extra component gives all vectors the same length without changing any
inner product with a query. On that sphere the angle to a node's centre bounds
the inner products of everything the node covers, so whole nodes can be left
out when their bounds lie outside the scores that are asked for.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

#: Nodes with fewer members are not parted further.
LEAF = 32
#: Small groups wider than this radius exclude next to nothing: the node above holds their members itself.
NARROW = 0.5


def _net(points: np.ndarray, members: np.ndarray, near: float) -> list[np.ndarray]:
    """Part ``members`` into groups around centres: each lies within ``near`` (a cosine) of its group's first member,
    and no centre lies that close to an earlier one."""
    own, left, groups = points[members], np.ones(len(members), dtype=bool), []
    for start in range(0, len(members), 256):
        centres = start + np.flatnonzero(left[start:start + 256])
        for centre, close in zip(centres, own[centres] @ own.T >= near, strict=True):
            if left[centre]:
                close &= left
                close[centre] = False
                left[close] = left[centre] = False
                groups.append(members[np.concatenate([[centre], np.flatnonzero(close)])])
    return groups


@dataclass
class CoverTree:
    """Vectors in the order of the tree, and its nodes.

    Node i holds the vectors ``start[i]`` to ``split[i]`` itself and has the
    nodes ``first[i]`` to ``last[i]`` below it; all it covers lies within the
    angle ``reach[i]`` of vector ``centre[i]``.
    """

    vectors: np.ndarray
    order: np.ndarray  # place of each vector in the input
    length: float      # of all vectors with their extra component
    centre: np.ndarray
    reach: np.ndarray
    start: np.ndarray
    split: np.ndarray
    first: np.ndarray
    last: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray) -> CoverTree:
        """Level by level: centres stand twice as close as on the level above, and cover what lies between them."""
        squares = np.einsum("nd,nd->n", vectors, vectors)
        length = float(np.sqrt(squares.max(initial=0))) or 1.0
        points = np.concatenate([vectors, np.sqrt(np.maximum(length**2 - squares, 0))[:, None]], axis=1) / length
        order: list[np.ndarray] = []
        nodes: list[list[float]] = []
        placed = 0
        waiting = [(np.arange(len(vectors)), 2.0)]
        at = 0
        while at < len(waiting):
            members, radius = waiting[at]
            at += 1
            reach = float(np.arccos(np.clip((points[members] @ points[members[0]]).min(), -1, 1)))
            groups = [members]
            while len(groups) == 1 and len(members) > LEAF and reach > 1e-6:
                radius /= 2
                groups = _net(points, members, 1 - radius**2 / 2)
            single = len(groups) == 1
            held = 1 if radius <= NARROW else LEAF
            below = [] if single else [g for g in groups if len(g) > held]
            here = members if single else np.concatenate([members[:0], *[g for g in groups if len(g) <= held]])
            nodes.append([members[0], reach, placed, placed + len(here), len(waiting), len(waiting) + len(below)])
            placed += len(here)
            order.append(here)
            waiting += [(g, radius) for g in below]
        place = np.concatenate(order)
        centre, reach, *spans = (np.array(c) for c in zip(*nodes, strict=True))
        back = np.empty(len(place), dtype=np.int64)
        back[place] = np.arange(len(place))
        return cls(vectors[place], place, length, back[centre.astype(np.int64)], reach, *(s.astype(np.int64) for s in spans))

    def search(self, query: np.ndarray, allowed: np.ndarray, tie: np.ndarray, windows: list[tuple[float, float]],
               k: int) -> list[list[tuple[float, int]]]:
        """Per window (least, most): the ``k`` highest inner products within it among ``allowed`` vectors, exactly.

        Returns (score, place in the tree's order); of equal scores the one with the smaller ``tie`` comes first.
        """
        found: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0), np.zeros(0, dtype=np.int64)) for _ in windows]
        least = [low for low, _ in windows]
        norm = float(np.sqrt(query @ query))
        scale = norm * self.length
        slack = 1e-7 * scale  # angles near 0 are known to about 1e-8

        def bounds(nodes: slice) -> tuple[np.ndarray, np.ndarray]:
            angle = np.arccos(np.clip(self.vectors[self.centre[nodes]] @ query / max(scale, 1e-300), -1, 1))
            return (scale * np.cos(np.minimum(angle + self.reach[nodes], np.pi)) - slack,
                    scale * np.cos(np.maximum(angle - self.reach[nodes], 0)) + slack)

        low, high = bounds(slice(0, 1))
        heap = [(-high[0], 0, low[0])]
        while heap:
            high, node, low = heapq.heappop(heap)
            if not any(-high >= need and low <= most for need, (_, most) in zip(least, windows, strict=True)):
                if all(-high < need for need in least):
                    break  # every other node's bound is lower still
                continue
            start, split = self.start[node], self.split[node]
            if split > start:
                scores = self.vectors[start:split] @ query
                for w, (_, most) in enumerate(windows):
                    fits = np.flatnonzero((scores >= least[w]) & (scores <= most) & allowed[start:split])
                    if len(fits) > k:
                        fits = fits[scores[fits] >= np.partition(scores[fits], -k)[-k]]
                    if len(fits):
                        value = np.concatenate([found[w][0], scores[fits]])
                        place = np.concatenate([found[w][1], start + fits])
                        best = np.lexsort((tie[place], -value))[:k]
                        found[w] = value[best], place[best]
                        if len(best) == k:
                            least[w] = value[best[-1]]
            first, last = self.first[node], self.last[node]
            if last > first:
                lows, highs = bounds(slice(first, last))
                for i in range(last - first):
                    heapq.heappush(heap, (-highs[i], first + i, lows[i]))
        return [list(zip(value.tolist(), place.tolist(), strict=True)) for value, place in found]
