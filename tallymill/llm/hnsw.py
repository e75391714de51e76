"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) over one shard.

Insertions and searches run in batches, with each step vectorized across the batch.
"""

from dataclasses import dataclass

import numpy as np

from tallymill.llm.arrays import get_segment_ids, find_run_offsets
from tallymill.llm.vectors import paired_dot_products

# Number of links created per new node (M in the paper), and the size ratio between adjacent layers.
# A node keeps up to twice as many links.
MAX_LINKS = 12
_EF_CONSTRUCTION = 24
_BATCH_SIZE = 512

# Each beam entry is packed into one integer so that it can be sorted directly: the distance in the
# upper 32 bits, then the node id, then a one-bit flag set once the node has been expanded.
_DISTANCE_QUANTIZATION_STEPS = 1 << 28
_EMPTY_SLOT = np.int64(2**62 + 1)


@dataclass(frozen=True)
class HnswGraph:
    """An HNSW index over the unit vectors in ``points``.

    ``layers`` holds the adjacency lists, bottom layer first, with self-loops in unused slots.
    Each layer's nodes are a prefix of the layer below, so the points must be in random order.
    """

    points: np.ndarray
    layers: list[np.ndarray]

    def within(
        self, queries: np.ndarray, min_cosine: float, beam_width: int
    ) -> np.ndarray:
        """Return a mask of the points found with cosine >= ``min_cosine`` to each unit query."""
        matches = np.zeros((len(queries), len(self.points)), bool)
        for start in range(0, len(queries), _BATCH_SIZE):
            batch = queries[start : start + _BATCH_SIZE]
            batch_matches = matches[start : start + _BATCH_SIZE]
            nodes = np.zeros((len(batch), 1), np.int64)
            for links in self.layers[:0:-1]:
                nodes, _ = self._walk(links, batch, nodes[:, 0], 1)
            nodes, cosines = self._walk(self.layers[0], batch, nodes[:, 0], beam_width)
            rows, slots = np.nonzero(cosines >= min_cosine)
            batch_matches[rows, nodes[rows, slots]] = True
            self._flood(batch, batch_matches, min_cosine)
        return matches

    def _walk(
        self,
        links: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search a layer best-first for the nearest nodes and cosines (-inf for empty slots)."""
        visited = np.zeros((len(queries), len(links)), bool)
        beams = np.full((len(queries), beam_width), _EMPTY_SLOT)
        active = np.arange(len(queries))
        candidates = entry_points[:, None]
        while len(active):
            flat_indices = active[:, None] * len(links) + candidates
            cosines = (self.points.take(candidates, axis=0) @ queries[active, :, None])[
                ..., 0
            ]
            packed = ((1 - cosines) * _DISTANCE_QUANTIZATION_STEPS).astype(
                np.int64
            ) << 32 | candidates << 1
            packed[visited.take(flat_indices)] = _EMPTY_SLOT
            visited.put(flat_indices, True)
            best = np.sort(np.hstack([beams[active], packed]))[:, :beam_width]
            beams[active] = best
            slots = (best & 1).argmin(axis=1)
            is_unexpanded = beams[active, slots] & 1 == 0
            active = active[is_unexpanded]
            slots = slots[is_unexpanded]
            beams[active, slots] |= 1
            candidates = links[(beams[active, slots] & 0xFFFFFFFF) >> 1]
        cosines = np.where(
            beams == _EMPTY_SLOT,
            -np.inf,
            1 - (beams >> 32) / _DISTANCE_QUANTIZATION_STEPS,
        )
        return (beams & 0xFFFFFFFF) >> 1, cosines

    def _flood(
        self, queries: np.ndarray, matches: np.ndarray, min_cosine: float
    ) -> None:
        """Expand ``matches`` in place, breadth-first, with similar points that link to a match.

        This keeps the beam width from limiting the number of results.
        """
        frontier = np.packbits(matches, axis=0).T.copy()
        visited = frontier.copy()
        while frontier.any():
            reached = np.zeros_like(frontier)
            for targets in self.layers[0].T:
                reached |= frontier.take(targets, axis=0)
            discovered = np.unpackbits(reached & ~visited, axis=1).view(bool)
            visited |= reached
            nodes, rows = np.divmod(np.flatnonzero(discovered), discovered.shape[1])
            is_match = (
                paired_dot_products(queries, rows, self.points, nodes) >= min_cosine
            )
            matches[rows, nodes] = discovered[nodes, rows] = is_match
            frontier = np.packbits(discovered, axis=1)

    def _insert(self, start: int, stop: int) -> None:
        batch = self.points[start:stop]
        entry_points = np.zeros(len(batch), np.int64)
        for links in self.layers[::-1]:
            n_new = min(stop, len(links)) - start
            nodes, cosines = self._walk(
                links, batch, entry_points, _EF_CONSTRUCTION if n_new > 0 else 1
            )
            entry_points = nodes[:, 0]
            if n_new > 0:
                # Earlier nodes in this batch are not in the graph yet, so add them as candidates.
                batch_cosines = batch[:n_new] @ batch[:n_new].T
                batch_cosines[~np.tri(n_new, k=-1, dtype=bool)] = -np.inf
                new_nodes = np.arange(start, start + n_new)
                candidates = np.hstack(
                    [nodes[:n_new], np.broadcast_to(new_nodes, batch_cosines.shape)]
                )
                rows, neighbours = self._choose(
                    candidates, np.hstack([cosines[:n_new], batch_cosines])
                )
                self._connect(links, new_nodes[rows], neighbours)

    def _choose(
        self, candidates: np.ndarray, cosines: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Select neighbours, preferring those closer to the new node than to any selected one."""
        nearest = np.argsort(-cosines, axis=1)[:, :_EF_CONSTRUCTION]
        candidates, cosines = (
            np.take_along_axis(matrix, nearest, 1) for matrix in (candidates, cosines)
        )
        points = self.points[candidates]
        is_occluded = points @ points.transpose(0, 2, 1) > cosines[:, :, None]
        selected = np.isfinite(cosines)
        for i in range(1, selected.shape[1]):
            selected[:, i] &= ~(is_occluded[:, i, :i] & selected[:, :i]).any(axis=1)
        best = np.argsort(~selected, axis=1, kind="stable")[:, :MAX_LINKS]
        rows, slots = np.nonzero(np.isfinite(np.take_along_axis(cosines, best, 1)))
        return rows, candidates[rows, best[rows, slots]]

    def _connect(
        self, links: np.ndarray, new_nodes: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add bidirectional links, keeping only the nearest for nodes over the degree limit."""
        affected = np.unique(neighbours)
        rows, slots = np.nonzero(links[affected] != affected[:, None])
        sources = np.concatenate([new_nodes, neighbours, affected[rows]])
        targets = np.concatenate([neighbours, new_nodes, links[affected[rows], slots]])
        cosines = paired_dot_products(self.points, sources, self.points, targets)
        order = np.argsort(4.0 * sources - cosines)
        offsets = find_run_offsets(sources[order])
        ranks = np.arange(len(order)) - offsets[get_segment_ids(offsets)]
        keep_mask = ranks < links.shape[1]
        links[sources[order[keep_mask]], ranks[keep_mask]] = targets[order[keep_mask]]


def build_graph(points: np.ndarray) -> HnswGraph:
    """Index one or more unit vectors, inserting in batches no larger than the current graph."""
    layer_sizes = [len(points)]
    while layer_sizes[-1] >= 2 * MAX_LINKS:
        layer_sizes.append(layer_sizes[-1] // MAX_LINKS)
    empty_layers = [
        np.repeat(np.arange(size)[:, None], 2 * MAX_LINKS, axis=1)
        for size in layer_sizes
    ]
    graph = HnswGraph(points, empty_layers)
    n_inserted = 1
    while n_inserted < len(points):
        stop = min(2 * n_inserted, n_inserted + _BATCH_SIZE // 2, len(points))
        graph._insert(n_inserted, stop)
        n_inserted = stop
    return graph
