"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) over one shard's unit vectors.

Inserts and searches are batched and run in lockstep, so that each step is one vectorised NumPy operation.
"""

import math
from dataclasses import dataclass

import numpy as np

from fieldstream.llm.batches import concat_ranges, run_offsets

NO_NODE = -1
LOCKSTEP_BATCH_SIZE = 256

_EXPANDED_PER_STEP = 4
_DESCENT_BEAM_WIDTH = 4
_DUPLICATE_MARGIN = 0.01


@dataclass(frozen=True)
class SmallWorld:
    """An HNSW index. `layers` holds each layer's adjacency lists, top layer first.

    The vectors must be in random order. Each layer contains a prefix of the nodes in the layer below it, which gives
    the nodes geometrically distributed levels.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, width: int) -> "SmallWorld":
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] > 2 * degree:
            layer_sizes.append(math.ceil(layer_sizes[-1] / degree))
        graph = cls(vectors, [])
        for size in reversed(layer_sizes):
            graph.layers.append(graph._next_layer(size, degree, width))
        return graph

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's `width` nearest nodes and their cosine similarities, using a beam of that width."""
        entry_points = np.zeros((len(queries), 1), np.int32)
        for adjacency in self.layers[:-1]:
            entry_points, _ = self._beam(
                adjacency, queries, entry_points, _DESCENT_BEAM_WIDTH
            )
        return self._beam(self.layers[-1], queries, entry_points, width)

    def _next_layer(self, size: int, degree: int, width: int) -> np.ndarray:
        adjacency = np.full((size, 2 * degree), NO_NODE, np.int32)
        n_inserted = 0
        while n_inserted < size:
            batch = np.arange(
                n_inserted,
                min(
                    size,
                    n_inserted
                    + np.clip(n_inserted // 2, 2 * degree, LOCKSTEP_BATCH_SIZE),
                ),
                dtype=np.int32,
            )
            vectors = self.vectors[batch]
            # Nodes in the same batch aren't in the graph yet, so compare them by brute force.
            batch_neighbours = batch[
                np.argsort(-vectors @ vectors.T, axis=1)[:, : degree + 1]
            ]
            candidates = np.where(
                batch_neighbours == batch[:, None], NO_NODE, batch_neighbours
            )
            if n_inserted:
                entry_points, _ = self.search(vectors, _DESCENT_BEAM_WIDTH)
                graph_neighbours, _ = self._beam(
                    adjacency,
                    vectors,
                    np.where(entry_points < n_inserted, entry_points, 0),
                    width,
                )
                candidates = np.hstack([graph_neighbours, candidates])
            selected = self._diverse(batch, candidates, degree)
            adjacency[batch, : selected.shape[1]] = selected
            self._link_back(
                adjacency, np.repeat(batch, selected.shape[1]), selected.ravel()
            )
            n_inserted += len(batch)
        return adjacency

    def _link_back(
        self, adjacency: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        """Add reverse edges from targets to sources, reselecting the neighbours of nodes over the maximum degree."""
        pending = np.flatnonzero(
            (targets != NO_NODE) & (adjacency[targets] != sources[:, None]).all(axis=1)
        )
        pending = pending[np.argsort(targets[pending], kind="stable")]
        max_degree = adjacency.shape[1]
        while len(pending):
            offsets = run_offsets(targets[pending])
            nodes = targets[pending[offsets[:-1]]]
            counts = np.minimum(np.diff(offsets), max_degree // 4)
            batch = concat_ranges(offsets[:-1], counts)
            candidates = np.pad(
                adjacency[nodes], ((0, 0), (0, counts.max())), constant_values=NO_NODE
            )
            free_slots = concat_ranges((candidates != NO_NODE).sum(axis=1), counts)
            candidates[np.repeat(np.arange(len(nodes)), counts), free_slots] = sources[
                pending[batch]
            ]
            overflow = candidates[:, max_degree] != NO_NODE
            candidates[overflow, :max_degree] = self._diverse(
                nodes[overflow], candidates[overflow], max_degree
            )
            adjacency[nodes], pending = candidates[:, :max_degree], np.delete(
                pending, batch
            )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Select the nearest candidates, preferring those not already covered by a nearer selected neighbour.

        Only one of several near-duplicates is preferred, so that a dense cluster keeps its edges to outside nodes.
        """
        cosines = self._cosines(self.vectors[nodes], candidates)
        order = np.argsort(-cosines, axis=1)
        candidates = np.take_along_axis(candidates, order, 1)
        cosines = np.take_along_axis(cosines, order, 1)
        vectors = self.vectors[candidates]
        covers = (
            vectors @ vectors.transpose(0, 2, 1)
            > np.minimum(cosines + _DUPLICATE_MARGIN, 1 - _DUPLICATE_MARGIN)[:, None]
        )
        pruned = candidates == NO_NODE
        for rank in range(candidates.shape[1]):
            pruned[:, rank + 1 :] |= (
                covers[:, rank, rank + 1 :] & ~pruned[:, rank, None]
            )
        return np.take_along_axis(
            candidates, np.argsort(pruned, axis=1, kind="stable")[:, :max_neighbours], 1
        )

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.where(
            nodes == NO_NODE,
            -np.inf,
            (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0],
        )

    def _beam(
        self,
        adjacency: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Beam-search one layer, expanding each query's best unexpanded nodes until its top `width` are expanded."""
        nodes = np.full((len(queries), width), NO_NODE, np.int32)
        cosines = np.full(nodes.shape, -np.inf, np.float32)
        unexpanded = np.zeros(nodes.shape, bool)
        visited = np.zeros((len(queries), len(adjacency) + 1), bool)
        active = np.arange(len(queries))
        candidates = entry_points[:, :, None].copy()
        while len(active):
            for neighbours in candidates.transpose(1, 0, 2):
                neighbours[visited[active[:, None], neighbours]] = NO_NODE
                visited[active[:, None], neighbours] = True
            candidates = candidates.reshape(len(active), -1)
            scores = np.hstack(
                [cosines[active], self._cosines(queries[active], candidates)]
            )
            top_k = (
                np.arange(len(active))[:, None],
                np.argsort(-scores, axis=1)[:, :width],
            )
            cosines[active] = scores[top_k]
            nodes[active] = np.hstack([nodes[active], candidates])[top_k]
            unexpanded[active] = np.hstack([unexpanded[active], candidates != NO_NODE])[
                top_k
            ]

            active = active[unexpanded[active].any(axis=1)]
            to_expand = (
                active[:, None],
                np.argsort(~unexpanded[active], axis=1, kind="stable")[
                    :, :_EXPANDED_PER_STEP
                ],
            )
            candidates = np.where(
                unexpanded[to_expand][:, :, None], adjacency[nodes[to_expand]], NO_NODE
            )
            unexpanded[to_expand] = False
        return nodes, cosines
