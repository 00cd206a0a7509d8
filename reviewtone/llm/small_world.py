"""Hierarchical navigable small world (HNSW) graph for one shard (Malkov and Yashunin, 2016).

Node ids are assigned in random order, and each layer holds the first ``1 / degree`` of the layer
below, so a layer is a plain matrix of neighbour ids and node 0 is the entry point. Searches are
vectorized across queries, so each step takes only a few array operations. Inserts are vectorized
the same way, in batches that are small relative to the existing graph.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

NO_NODE = -1
_SCRATCH_BYTES = 16 * 2**20
# Each beam slot packs the distance, the node id and an "expanded" flag into one integer, so
# sorting the integers sorts the beam by distance.
_EMPTY_SLOT = np.iinfo(np.int64).max


@dataclass(frozen=True)
class SmallWorld:
    """HNSW graph of unit ``vectors`` with adjacency lists per layer, bottom layer first."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def unlinked(cls, vectors: np.ndarray, degree: int) -> Self:
        """Allocate an edgeless graph with ``degree`` slots per node, doubled on the bottom layer."""
        layers = [np.full((len(vectors), 2 * degree), NO_NODE, np.int32)]
        while len(layers[-1]) >= 2 * degree:
            layers.append(
                np.full((len(layers[-1]) // degree, degree), NO_NODE, np.int32)
            )
        return cls(vectors, layers)

    @classmethod
    def from_flat(
        cls, vectors: np.ndarray, degree: int, neighbours: np.ndarray
    ) -> Self:
        """Rebuild a graph from the neighbour array returned by :meth:`to_flat`."""
        graph = cls.unlinked(vectors, degree)
        for layer, indices in zip(graph.layers, graph._flat_layout()[1]):
            layer[:] = neighbours[indices]
        return graph

    def to_flat(self) -> tuple[np.ndarray, np.ndarray]:
        """Return per-node offsets and a flat neighbour array, ordered by node and then layer."""
        offsets, indices_by_layer = self._flat_layout()
        neighbours = np.empty(offsets[-1], np.int32)
        for layer, indices in zip(self.layers, indices_by_layer):
            neighbours[indices] = layer
        return offsets, neighbours

    def insert(self, start: int, end: int, beam: int) -> None:
        """Insert the nodes in ``[start, end)`` into the graph of all preceding nodes."""
        start, degree = max(start, 1), self.layers[0].shape[1] // 2
        while start < end:
            level_end = min(len(layer) for layer in self.layers if len(layer) > start)
            stop = min(
                start + 1 + min(start // 6, self._batch_rows(beam)), level_end, end
            )
            nodes = np.arange(start, stop)
            nearest = np.zeros((stop - start, 1), np.int32)
            for layer in reversed(self.layers):
                in_layer = start < len(layer)
                nearest = self._walk(
                    layer, self.vectors[nodes], nearest, beam if in_layer else 1
                )
                if in_layer:
                    layer[nodes, :degree] = self._choose(nodes, nearest, degree)
                    self._link_back(layer, nodes)
            start = stop

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the ``beam`` nearest nodes found per unit vector, padded with :data:`NO_NODE`."""
        results, batch_size = [], self._batch_rows(beam)
        for batch in np.split(queries, range(batch_size, len(queries), batch_size)):
            nearest = np.zeros((len(batch), 1), np.int32)
            for layer in self.layers[:0:-1]:
                nearest = self._walk(layer, batch, nearest, 1)
            results.append(self._walk(self.layers[0], batch, nearest, beam))
        return np.concatenate(results)

    def _walk(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> np.ndarray:
        """Run a best-first search on one layer until every node in the beam has been expanded."""
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, NO_NODE] = True
        slots = np.full((len(queries), beam), _EMPTY_SLOT)
        active = np.arange(len(queries))
        frontier = entry_points[:, None]
        n_to_expand = 1 + min(beam // 12, 7)
        while len(active):
            candidates = np.full(frontier.shape, _EMPTY_SLOT)
            for i in range(frontier.shape[1]):
                rows, columns = np.nonzero(~visited[active[:, None], frontier[:, i]])
                query_indices = active[rows]
                nodes = frontier[rows, i, columns]
                visited[query_indices, nodes] = True
                deltas = self.vectors.take(nodes, 0)
                deltas -= queries.take(query_indices, 0)
                distances = np.einsum("ij,ij->i", deltas, deltas).view(np.int32)
                candidates[rows, i, columns] = (
                    distances.astype(np.int64) << 32 | nodes << 1
                )
            merged = np.sort(
                np.hstack([slots[active], candidates.reshape(len(active), -1)])
            )[:, :beam]
            rows = np.arange(len(active))[:, None]
            to_expand = (
                (merged & 1)
                .astype(bool)
                .argsort(axis=1, kind="stable")[:, :n_to_expand]
            )
            selected = merged[rows, to_expand]
            merged[rows, to_expand] |= 1
            slots[active] = merged
            still_active = selected[:, 0] & 1 == 0
            expanded = selected[still_active].astype(np.int32) >> 1
            active = active[still_active]
            frontier = layer[np.where(expanded == NO_NODE, expanded[:, :1], expanded)]
        return slots.astype(np.int32) >> 1

    def _choose(self, nodes: np.ndarray, candidates: np.ndarray, n: int) -> np.ndarray:
        """Select ``n`` neighbours per node using the HNSW diversity heuristic.

        Candidates are considered nearest first. One that is closer to an already selected
        neighbour than to the node is pruned, and is only used to fill any remaining slots.
        """
        deltas = self.vectors[candidates] - self.vectors[nodes, None]
        sq_distances = np.einsum("ijk,ijk->ij", deltas, deltas)
        sq_distances[candidates == NO_NODE] = np.inf
        rows = np.arange(len(nodes))[:, None]
        order = sq_distances.argsort(axis=1, kind="stable")
        candidates = candidates[rows, order]
        deltas = deltas[rows, order]
        occludes = sq_distances[rows, order, None] < 2 * (
            deltas @ deltas.transpose(0, 2, 1)
        )
        pruned = candidates == NO_NODE
        for i in range(candidates.shape[1]):
            pruned[:, i + 1 :] |= occludes[:, i, i + 1 :] & ~pruned[:, i, None]
        return candidates[rows, pruned.argsort(axis=1, kind="stable")[:, :n]]

    def _link_back(self, layer: np.ndarray, nodes: np.ndarray) -> None:
        """Add reverse edges for new nodes, pruning adjacency lists that exceed the maximum degree."""
        rows, columns = np.nonzero(layer[nodes] != NO_NODE)
        sources = nodes[rows]
        targets = layer[nodes[rows], columns]
        max_degree = layer.shape[1]
        order = targets.argsort(kind="stable")
        sources, targets = sources[order], targets[order]
        rounds, slots = np.divmod(
            np.arange(len(targets)) - targets.searchsorted(targets), max_degree // 2
        )
        for in_round in (rounds == i for i in np.unique(rounds)):
            unique_targets, target_indices = np.unique(
                targets[in_round], return_inverse=True
            )
            adjacency = np.pad(
                layer[unique_targets],
                [(0, 0), (0, max_degree // 2)],
                constant_values=NO_NODE,
            )
            adjacency[target_indices, max_degree + slots[in_round]] = sources[in_round]
            adjacency = np.sort(adjacency)[:, ::-1]
            layer[unique_targets] = adjacency[:, :max_degree]
            overflow = np.flatnonzero(adjacency[:, max_degree] != NO_NODE)
            batch_size = self._batch_rows(2 * max_degree)
            for batch in np.split(
                overflow, range(batch_size, len(overflow), batch_size)
            ):
                layer[unique_targets[batch]] = self._choose(
                    unique_targets[batch], adjacency[batch], max_degree
                )

    def _batch_rows(self, beam: int) -> int:
        """Return the batch size whose visited flags and candidate vectors fit in scratch memory."""
        n_nodes, n_dims = self.vectors.shape
        return max(1, _SCRATCH_BYTES // max(n_nodes, 4 * beam * n_dims))

    def _flat_layout(self) -> tuple[np.ndarray, list[np.ndarray]]:
        lengths = np.zeros(len(self.vectors), np.int32)
        relative_indices = []
        for layer in self.layers:
            relative_indices.append(
                lengths[: len(layer), None] + np.arange(layer.shape[1])
            )
            lengths[: len(layer)] += layer.shape[1]
        offsets = np.r_[0, lengths.cumsum()].astype(np.int32)
        return offsets, [
            offsets[: len(indices), None] + indices for indices in relative_indices
        ]
