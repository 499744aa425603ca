"""A hierarchical navigable small-world graph (Malkov and Yashunin, 2018) over unit vectors.

Inserts and queries are batched so that they can be vectorized with NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from airledger.llm.text import concat_ranges

LINKS_PER_INSERT = 16
MAX_LINKS = 2 * LINKS_PER_INSERT
BUILD_BEAM_WIDTH = 32
NO_NODE = -1

_DESCENT_BEAM_WIDTH = 4
_MAX_INSERT_BATCH_SIZE = 256
# Maximum number of elements in a temporary search buffer.
_MAX_BUFFER_ELEMENTS = 1 << 22
# Tolerance for float32 rounding error in a cosine similarity.
_ROUNDING_TOLERANCE = 1e-5


@dataclass
class Hnsw:
    """HNSW index whose ``layers`` hold padded adjacency lists for growing prefixes of the nodes.

    A near duplicate of an earlier node gets no links and is attached to that anchor as a leaf.
    A cluster of near duplicates therefore counts as one node and cannot saturate the search beam.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]
    anchors: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray, leaf_cosine: float) -> Hnsw:
        """Index ``vectors``, which must be in random order as it determines layer assignment."""
        graph = cls(
            vectors.astype(np.float32), [], np.arange(len(vectors), dtype=np.int32)
        )
        layer_sizes = [len(vectors)]
        while layer_sizes[0] > LINKS_PER_INSERT**2:
            layer_sizes.insert(0, layer_sizes[0] // LINKS_PER_INSERT)
        links = np.full((1, MAX_LINKS), NO_NODE, np.int32)
        for size in layer_sizes:
            inserted = len(links)
            links = np.pad(
                links, ((0, size - inserted), (0, 0)), constant_values=NO_NODE
            )
            graph.layers.append(links)
            while inserted < size:
                batch = np.arange(
                    inserted,
                    min(size, inserted + min(inserted, _MAX_INSERT_BATCH_SIZE)),
                )
                graph._insert(batch, leaf_cosine)
                inserted += len(batch)
        return graph

    def within(
        self,
        queries: np.ndarray,
        min_cosine: float,
        beam_width: int,
        hints: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, anchor) pairs where the anchor or its leaves may meet ``min_cosine``.

        A query whose matches fill over half the beam is retried with twice the beam width, so the
        result count is not capped. ``hints`` gives an additional entry point for each query.
        """
        anchor_cosines = np.einsum("nd,nd->n", self.vectors, self.vectors[self.anchors])
        radii = np.zeros(len(self.vectors))
        np.maximum.at(
            radii,
            self.anchors,
            np.arccos(np.clip(anchor_cosines - _ROUNDING_TOLERANCE, -1, 1)),
        )
        thresholds = (
            np.cos(np.minimum(np.pi, np.arccos(min_cosine) + radii))
            - _ROUNDING_TOLERANCE
        )
        hints = (
            np.zeros(len(queries), np.int32) if hints is None else self.anchors[hints]
        )
        pending = np.arange(len(queries))
        pairs = [np.empty((2, 0), np.int64)]
        while len(pending):
            retries = []
            for batch, nodes, cosines in self._nearest(
                queries[pending], hints[pending], beam_width
            ):
                in_range = cosines >= thresholds[nodes]
                needs_retry = 2 * in_range.sum(axis=1) > beam_width
                rows, columns = np.nonzero(in_range & ~needs_retry[:, None])
                pairs.append(np.stack([pending[batch][rows], nodes[rows, columns]]))
                retries.append(pending[batch][needs_retry])
            pending = np.concatenate(retries)
            beam_width = 2 * beam_width
        return tuple(np.concatenate(pairs, axis=1))

    def _nearest(
        self, queries: np.ndarray, hints: np.ndarray, beam_width: int
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield nearest neighbors per query batch, scanning all anchors if they fit in the beam."""
        n_nodes, n_dims = self.vectors.shape
        anchors = np.flatnonzero(self.anchors == np.arange(n_nodes))
        batch_size = max(
            1, _MAX_BUFFER_ELEMENTS // max(n_nodes // 4, 4 * beam_width * n_dims)
        )
        for start in range(0, len(queries), batch_size):
            batch = slice(start, start + batch_size)
            batch_queries = queries[batch].astype(np.float32)
            entry_points = hints[batch, None]
            if beam_width >= len(anchors):
                entry_points = np.tile(anchors, (len(batch_queries), 1))
            yield batch, *self._descend(batch_queries, entry_points, beam_width)

    def _descend(
        self, queries: np.ndarray, hints: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        entry_points = np.zeros((len(queries), 1), np.int32)
        for links in self.layers[:-1]:
            entry_points, _ = self._search(
                links, queries, entry_points, _DESCENT_BEAM_WIDTH
            )
        return self._search(
            self.layers[-1], queries, np.hstack([entry_points, hints]), beam_width
        )

    def _search(
        self,
        links: np.ndarray,
        queries: np.ndarray,
        candidates: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Beam-search one layer, expanding the best nodes until each beam is fully expanded."""
        visited = np.zeros((len(queries), len(links) + 1), bool)
        visited[:, NO_NODE] = True
        nodes = np.full((len(queries), beam_width), NO_NODE, np.int32)
        cosines = np.full(nodes.shape, -np.inf, np.float32)
        frontier = cosines.copy()
        active = np.arange(len(queries))
        n_expand = max(1, beam_width // 8)
        while len(active):
            candidates = np.sort(candidates, axis=1)
            is_visited = visited[active[:, None], candidates]
            is_visited[:, 1:] |= candidates[:, 1:] == candidates[:, :-1]
            visited[active[:, None], candidates] = True
            scores = (self.vectors.take(candidates, axis=0) @ queries[active, :, None])[
                :, :, 0
            ]
            scores[is_visited], candidates[is_visited] = -np.inf, NO_NODE

            top_k = _top_k_indices(np.hstack([cosines[active], scores]), beam_width)
            for state, new in (
                (nodes, candidates),
                (cosines, scores),
                (frontier, scores),
            ):
                state[active] = np.take_along_axis(
                    np.hstack([state[active], new]), top_k, axis=1
                )

            active = active[frontier[active].max(axis=1) > -np.inf]
            best = active[:, None], _top_k_indices(frontier[active], n_expand)
            expanded = np.where(frontier[best] > -np.inf, nodes[best], NO_NODE)[
                :, :, None
            ]
            frontier[best] = -np.inf
            candidates = np.where(
                expanded == NO_NODE, NO_NODE, links[expanded[:, :, 0]]
            )
            candidates = candidates.reshape(len(active), n_expand * MAX_LINKS)
        return nodes, cosines

    def _insert(self, batch: np.ndarray, leaf_cosine: float) -> None:
        """Insert a batch into the current bottom layer, comparing its own nodes by brute force."""
        vectors = self.vectors[batch]
        graph_nodes, graph_cosines = self._descend(
            vectors, np.zeros((len(batch), 1), np.int32), BUILD_BEAM_WIDTH
        )
        batch_cosines = vectors @ vectors.T
        np.fill_diagonal(batch_cosines, -np.inf)
        # A node that could become a leaf itself must not be made an anchor.
        maybe_leaf = (
            np.hstack([graph_cosines, np.tril(batch_cosines)]).max(axis=1)
            >= leaf_cosine
        )
        candidates = np.hstack([graph_nodes, np.tile(batch, (len(batch), 1))])
        anchor_cosines = np.hstack(
            [graph_cosines, np.where(maybe_leaf, -np.inf, batch_cosines)]
        )
        is_leaf = anchor_cosines.max(axis=1) >= leaf_cosine
        self.anchors[batch[is_leaf]] = candidates[
            is_leaf, anchor_cosines[is_leaf].argmax(axis=1)
        ]

        cosines = np.hstack([graph_cosines, np.where(is_leaf, -np.inf, batch_cosines)])[
            ~is_leaf
        ]
        candidates = np.where(cosines > -np.inf, candidates[~is_leaf], NO_NODE)
        nearest = np.take_along_axis(
            candidates, _top_k_indices(cosines, BUILD_BEAM_WIDTH), axis=1
        )
        neighbors = self._diverse(batch[~is_leaf], nearest, LINKS_PER_INSERT)
        self.layers[-1][batch[~is_leaf], :LINKS_PER_INSERT] = neighbors
        rows, columns = np.nonzero(neighbors != NO_NODE)
        self._link_back(neighbors[rows, columns], batch[~is_leaf][rows])

    def _link_back(self, targets: np.ndarray, sources: np.ndarray) -> None:
        """Add reverse links, pruning full adjacency lists to their most diverse neighbors."""
        links = self.layers[-1]
        order = np.argsort(targets, kind="stable")
        targets, sources = targets[order], sources[order]
        while len(targets):
            ranks = concat_ranges(0, np.unique(targets, return_counts=True)[1])
            slots = (links[targets] != NO_NODE).sum(axis=1) + ranks
            fits = slots < MAX_LINKS
            links[targets[fits], slots[fits]] = sources[fits]
            targets, sources = targets[~fits], sources[~fits]
            full_nodes = np.unique(targets)
            n_keep = MAX_LINKS * 3 // 4
            links[full_nodes, :n_keep] = self._diverse(
                full_nodes, links[full_nodes], n_keep
            )
            links[full_nodes, n_keep:] = NO_NODE

    def _diverse(self, nodes: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
        """Select ``k`` neighbors per node using the HNSW diversity heuristic.

        Prefer candidates closer to the node than to any selected neighbor, then the nearest others.
        """
        cosines = (self.vectors[candidates] @ self.vectors[nodes, :, None])[:, :, 0]
        order = np.argsort(np.where(candidates == NO_NODE, np.inf, -cosines), axis=1)
        candidates = np.take_along_axis(candidates, order, axis=1)
        cosines = np.take_along_axis(cosines, order, axis=1)
        vectors = self.vectors[candidates]
        dominates = vectors @ vectors.transpose(0, 2, 1) > cosines[:, None, :]
        pruned = np.zeros(candidates.shape, bool)
        for i in range(candidates.shape[1]):
            pruned[:, i + 1 :] |= dominates[:, i, i + 1 :] & ~pruned[:, i, None]
        preferred = np.argsort(pruned | (candidates == NO_NODE), axis=1, kind="stable")
        return np.take_along_axis(candidates, preferred[:, :k], axis=1)


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` largest values in each row."""
    return np.argpartition(-values, k - 1, axis=1)[:, :k]
