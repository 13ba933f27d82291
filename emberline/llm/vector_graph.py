"""A hierarchical navigable small-world graph over vectors, built and searched for many vectors at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LINKS = 16
BUILD_BEAM = 48
#: Rows searched together; each needs one byte per node of the graph.
TOGETHER = 256


def search_layer(x: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray,
                 beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Best ``beam`` nodes per query, most similar first, found along links from ``entry``; -1 where there are fewer."""
    n, wide = len(queries), max(4, beam // 16)
    ids = np.full((n, beam), -1, dtype=np.int64)
    near = np.full((n, beam), -np.inf, dtype=np.float32)
    open_ = np.zeros((n, beam), dtype=bool)
    seen = np.zeros((n, len(x)), dtype=bool)
    rows, fresh = np.arange(n), entry
    while len(rows):
        fresh = np.sort(fresh, axis=1)
        new = (fresh >= 0) & ~seen[rows[:, None], fresh]
        new[:, 1:] &= fresh[:, 1:] != fresh[:, :-1]
        seen[rows[:, None], np.where(fresh >= 0, fresh, fresh.max(1, keepdims=True))] = True
        score = np.where(new, np.matmul(x[fresh], queries[rows][:, :, None])[..., 0], -np.inf)
        every = np.concatenate([near[rows], score], 1)
        best = np.argsort(-every, axis=1)[:, :beam]
        near[rows] = np.take_along_axis(every, best, 1)
        ids[rows] = np.take_along_axis(np.concatenate([ids[rows], np.where(new, fresh, -1)], 1), best, 1)
        open_[rows] = np.take_along_axis(np.concatenate([open_[rows], new], 1), best, 1)
        rows = rows[open_[rows].any(1)]
        pick = np.argsort(~open_[rows], axis=1, kind="stable")[:, :wide]
        chosen = np.where(np.take_along_axis(open_[rows], pick, 1), np.take_along_axis(ids[rows], pick, 1), -1)
        open_[rows[:, None], pick] = False
        fresh = np.where(chosen[..., None] >= 0, links[chosen], -1).reshape(len(rows), pick.shape[1] * LINKS)
    return ids, near


def choose_links(x: np.ndarray, ids: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Up to ``LINKS`` of the candidates per row: first those closer to the row than to any chosen one, then the nearest."""
    order = np.argsort(-near, axis=1, kind="stable")
    ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
    vectors = x[ids]
    mutual = np.matmul(vectors, vectors.transpose(0, 2, 1))
    valid = near > -np.inf
    chosen = np.zeros_like(valid)
    for k in range(ids.shape[1]):
        hidden = (chosen & (mutual[:, k] > near[:, k, None])).any(1)
        chosen[:, k] = valid[:, k] & ~hidden & (chosen.sum(1) < LINKS)
    rank = np.argsort(np.where(chosen, 0, np.where(valid, 1, 2)), axis=1, kind="stable")[:, :LINKS]
    out = np.where(np.take_along_axis(valid, rank, 1), np.take_along_axis(ids, rank, 1), -1)
    return np.pad(out, ((0, 0), (0, LINKS - out.shape[1])), constant_values=-1)


@dataclass
class VectorGraph:
    """Unit vectors, and per layer (the sparsest first) its nodes and their links as positions in the layer."""

    x: np.ndarray
    layers: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def build(cls, vectors: np.ndarray, seed: int = 3) -> VectorGraph:
        x = vectors.astype(np.float32)
        height = (-np.log(1 - np.random.default_rng(seed).random(len(x))) / np.log(LINKS)).astype(int)
        graph = cls(x, [])
        for level in range(int(height.max(initial=0)), -1, -1):
            nodes = np.flatnonzero(height >= level)
            graph.layers.append((nodes, graph._layer(nodes)))
        return graph

    def _layer(self, nodes: np.ndarray) -> np.ndarray:
        """Links of a new lowest layer: its nodes join in batches, each searching the graph so far."""
        x = self.x[nodes]
        links = np.full((len(nodes), LINKS), -1, dtype=np.int64)
        # Nodes of the layer above come first, so that searches can start from them.
        above = np.searchsorted(nodes, self.layers[-1][0]) if self.layers else np.zeros(0, dtype=np.int64)
        order = np.concatenate([above, np.setdiff1d(np.arange(len(nodes)), above)])
        done = 0
        while done < len(order):
            batch = order[done:done + min(TOGETHER, max(32, done))]
            mutual = x[batch] @ x[batch].T
            np.fill_diagonal(mutual, -np.inf)
            peers = np.argsort(-mutual, axis=1)[:, :LINKS]
            ids, near = batch[peers], np.take_along_axis(mutual, peers, 1)
            if done:
                start = self._entry(x[batch], nodes) if done >= len(above) > 0 else np.full((len(batch), 1), order[0])
                more, score = search_layer(x, links, x[batch], start, BUILD_BEAM)
                ids, near = np.concatenate([more[:, :2 * LINKS], ids], 1), np.concatenate([score[:, :2 * LINKS], near], 1)
            links[batch] = choose_links(x, ids, near)
            self._link_back(x, links, batch)
            done += len(batch)
        return links

    @staticmethod
    def _link_back(x: np.ndarray, links: np.ndarray, batch: np.ndarray) -> None:
        """Nodes that the batch links to link back, keeping the best of old and new links."""
        to, source = links[batch].ravel(), np.repeat(batch, LINKS)
        source, to = source[to >= 0], to[to >= 0]
        near = np.einsum("nd,nd->n", x[source], x[to])
        order = np.lexsort((-near, to))
        source, to, near = source[order], to[order], near[order]
        node, first, count = np.unique(to, return_index=True, return_counts=True)
        place = np.arange(len(to)) - np.repeat(first, count)
        fits = place < LINKS
        ids = np.full((len(node), 2 * LINKS), -1, dtype=np.int64)
        ids[:, :LINKS] = links[node]
        ids[np.repeat(np.arange(len(node)), count)[fits], LINKS + place[fits]] = source[fits]
        score = np.matmul(x[ids], x[node][:, :, None])[..., 0]
        known = (ids[:, LINKS:, None] == ids[:, None, :LINKS]).any(2)
        score[ids < 0] = -np.inf
        score[:, LINKS:][known] = -np.inf
        links[node] = choose_links(x, ids, score)

    def _entry(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Where to start in the layer of ``nodes``: the nearest nodes found in the layers above."""
        start = np.zeros((len(queries), 1), dtype=np.int64)
        found = None
        for own, links in self.layers:
            if own is nodes:
                break
            if found is not None:
                start = np.searchsorted(own, found)
            ids, _ = search_layer(self.x[own], links, queries, start, 8)
            found = np.where(ids >= 0, own[ids], own[ids[:, :1]])
        return start if found is None else np.searchsorted(nodes, found)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The best ``beam`` nodes per query and their similarities; -1 where fewer were found."""
        nodes, links = self.layers[-1]
        together = max(1, min(TOGETHER, TOGETHER * 512 // beam))
        parts = []
        for a in range(0, len(queries), together):
            q = queries[a:a + together].astype(np.float32)
            parts.append(search_layer(self.x, links, q, self._entry(q, nodes), beam))
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
