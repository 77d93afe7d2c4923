"""A hierarchical navigable small world (HNSW) index over one shard of unit vectors.

Searches are vectorised, so each step takes a few numpy calls for a whole batch of queries.
"""

import io
from dataclasses import dataclass

import numpy as np

from sluiceway.llm.arrays import concat_ranges, run_offsets

# Graph search uses float32; this tolerance keeps rounding errors from dropping a true neighbour.
_COSINE_TOLERANCE = 1e-4
_INSERT_BATCH_SIZE = 256
_DESCENT_BEAM_WIDTH = 4
_MAX_BEAM_WIDTH = 512


@dataclass(frozen=True)
class SmallWorld:
    """HNSW graph. ``layers[k][i]`` lists point ``i``'s neighbours in layer ``k``, padded with -1.

    Points arrive in random order, so each layer holds a prefix of them and point 0 is the entry
    point. A point whose cosine similarity to an earlier node is at least ``threshold`` is assigned
    that node as its ``leader`` instead of being inserted. Otherwise, thousands of near duplicates
    would saturate the beam of any search that reaches them.
    """

    points: np.ndarray
    threshold: float
    leader: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(
        cls, points: np.ndarray, threshold: float, degree: int, beam: int
    ) -> "SmallWorld":
        layers = [np.full((len(points), 2 * degree), -1, np.int32)]
        while len(layers[-1]) >= 2 * degree:
            layers.append(np.full((len(layers[-1]) // degree, degree), -1, np.int32))
        graph = cls(
            points.astype(np.float32), threshold, np.arange(len(points)), layers
        )
        n_inserted = 1
        while n_inserted < len(points):
            stop = min(
                len(points),
                n_inserted + min(_INSERT_BATCH_SIZE, max(degree, n_inserted)),
            )
            graph._insert(np.arange(n_inserted, stop), degree, beam)
            n_inserted = stop
        return graph

    def to_bytes(self) -> bytes:
        stream = io.BytesIO()
        np.savez(stream, self.leader, *self.layers)
        return stream.getvalue()

    @classmethod
    def from_bytes(
        cls, data: bytes, points: np.ndarray, threshold: float
    ) -> "SmallWorld":
        leader, *layers = np.load(io.BytesIO(data)).values()
        return cls(points.astype(np.float32), threshold, leader, layers)

    def near_leaders(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return a (queries, points) mask of the leaders found whose clusters may contain a match.

        Queries whose beam fills up with such leaders are retried with twice the beam width. Above
        the maximum width the search falls back to brute force, so the neighbour count is not capped.
        """
        queries = queries.astype(np.float32)
        min_cosine = 2 * self.threshold**2 - 1 - _COSINE_TOLERANCE
        if beam > _MAX_BEAM_WIDTH:
            return queries @ self.points.T >= min_cosine
        candidates = np.zeros((len(queries), 1), np.int32)
        for layer in self.layers[:0:-1]:
            candidates, _ = self._search(
                layer, queries, candidates, max(_DESCENT_BEAM_WIDTH, beam // 8)
            )
        candidates, cosines = self._search(self.layers[0], queries, candidates, beam)
        in_range = cosines >= min_cosine
        leader_mask = np.zeros((len(queries), len(self.points)), bool)
        leader_mask[np.nonzero(in_range)[0], candidates[in_range]] = True
        if (is_saturated := in_range.all(axis=1)).any():
            leader_mask[is_saturated] |= self.near_leaders(
                queries[is_saturated], 2 * beam
            )
        return leader_mask

    def _insert(self, new_ids: np.ndarray, degree: int, beam: int) -> None:
        points = self.points[new_ids]
        candidates = np.zeros((len(new_ids), 1), np.int32)
        layer_results = []
        for layer in reversed(self.layers):
            beam_width = beam if new_ids[0] < len(layer) else _DESCENT_BEAM_WIDTH
            candidates, cosines = self._search(layer, points, candidates, beam_width)
            layer_results.append((layer, candidates, cosines))

        is_duplicate = cosines[:, 0] >= self.threshold
        self.leader[new_ids[is_duplicate]] = candidates[is_duplicate, 0]
        # Points in this batch are not in the graph yet, so compare them pairwise.
        batch_cosines = np.where(
            np.tri(len(new_ids), k=-1, dtype=bool), points @ points.T, -np.inf
        )
        batch_cosines[:, is_duplicate] = -np.inf
        for row in np.flatnonzero(
            ~is_duplicate & (batch_cosines.max(axis=1) >= self.threshold)
        ):
            if batch_cosines[row].max() >= self.threshold:
                self.leader[new_ids[row]] = new_ids[batch_cosines[row].argmax()]
                batch_cosines[:, row] = -np.inf

        for layer, candidates, cosines in layer_results:
            rows = np.flatnonzero(
                (self.leader[new_ids] == new_ids) & (new_ids < len(layer))
            )
            nodes = np.hstack(
                [candidates[rows], np.broadcast_to(new_ids, (len(rows), len(new_ids)))]
            )
            nearest = _select_top_k(
                nodes, np.hstack([cosines[rows], batch_cosines[rows]]), beam
            )
            self._connect(layer, new_ids[rows], self._diverse(*nearest, degree))

    def _search(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search best-first and return each query's top ``beam_width`` nodes and their cosines."""
        nodes = np.full((len(queries), beam_width), -1, np.int32)
        cosines = np.full(nodes.shape, -np.inf, np.float32)
        # The last column is a sentinel for the padding index, -1.
        visited, expanded = np.zeros((2, len(queries), len(layer) + 1), bool)
        visited[:, -1] = expanded[:, -1] = True
        active = np.arange(len(queries))
        candidates = entry_points
        while len(active):
            candidates = np.sort(candidates, axis=1)
            unvisited = ~visited[active[:, None], candidates]
            unvisited[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
            query_ids = active[np.nonzero(unvisited)[0]]
            node_ids = candidates[unvisited]
            visited[query_ids, node_ids] = True
            scores = np.full(candidates.shape, -np.inf, np.float32)
            scores[unvisited] = np.einsum(
                "ij,ij->i", self.points[node_ids], queries[query_ids]
            )
            top_nodes, cosines[active] = _select_top_k(
                np.hstack([nodes[active], candidates]),
                np.hstack([cosines[active], scores]),
                beam_width,
            )
            nodes[active] = top_nodes
            is_expanded = expanded[active[:, None], top_nodes]
            is_active = ~is_expanded.all(axis=1)
            active = active[is_active]
            top_nodes = top_nodes[is_active]
            is_expanded = is_expanded[is_active]
            next_ranks = np.argsort(is_expanded, axis=1, kind="stable")[
                :, : max(2, beam_width // 8)
            ]
            frontier = np.take_along_axis(
                np.where(is_expanded, -1, top_nodes), next_ranks, axis=1
            )
            expanded[active[:, None], frontier] = True
            candidates = np.where(frontier[..., None] < 0, -1, layer[frontier])
            candidates = candidates.reshape(
                len(active), frontier.shape[1] * layer.shape[1]
            )
        return nodes, cosines

    def _diverse(
        self, nodes: np.ndarray, cosines: np.ndarray, degree: int
    ) -> np.ndarray:
        """Select neighbours, preferring those closer to the new point than to any selected so far."""
        vectors = self.points[nodes]
        is_occluded = vectors @ vectors.transpose(0, 2, 1) > cosines[:, :, None]
        selected = np.zeros(nodes.shape, bool)
        for rank in range(nodes.shape[1]):
            selected[:, rank] = (nodes[:, rank] >= 0) & ~(
                is_occluded[:, rank] & selected
            ).any(axis=1)
        return np.take_along_axis(
            nodes, np.argsort(~selected, axis=1, kind="stable")[:, :degree], 1
        )

    def _connect(
        self, layer: np.ndarray, new_ids: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add bidirectional edges, pruning nodes over the degree limit to their nearest neighbours."""
        layer[new_ids, : neighbours.shape[1]] = neighbours
        sources = new_ids[np.nonzero(neighbours >= 0)[0]]
        targets = neighbours[neighbours >= 0]
        affected_nodes = np.unique(targets)
        old_neighbours = layer[affected_nodes]
        sources = np.concatenate([old_neighbours[old_neighbours >= 0], sources])
        targets = np.concatenate(
            [affected_nodes[np.nonzero(old_neighbours >= 0)[0]], targets]
        )
        cosines = np.einsum("ij,ij->i", self.points[sources], self.points[targets])
        order = np.argsort(4.0 * targets - cosines)
        counts = np.diff(run_offsets(targets[order]))
        ranks = concat_ranges(np.zeros_like(counts), counts)
        within_limit = ranks < layer.shape[1]
        layer[targets[order[within_limit]], ranks[within_limit]] = sources[
            order[within_limit]
        ]


def _select_top_k(
    nodes: np.ndarray, cosines: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-cosines, axis=1, kind="stable")[:, :k]
    cosines = np.take_along_axis(cosines, order, axis=1)
    return (
        np.where(cosines > -np.inf, np.take_along_axis(nodes, order, axis=1), -1),
        cosines,
    )
