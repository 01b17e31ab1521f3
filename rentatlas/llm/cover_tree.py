"""Exact maximum inner product search (MIPS) between two blocks of vectors, using dual cover tree traversal.

If a query is within ``a`` of its node's centre ``q``, and a candidate is within ``b`` of its node's centre ``c``,
their inner product is at most ``dot(q, c) + a|c| + b|q| + ab``. A node pair is pruned when this upper bound is below
the lowest k-th best score among the node's queries (Curtin and Ram, "Dual-tree fast exact max-kernel search", 2014).
"""

import numpy as np

_BASE = 1.3
_LEAF_SIZE = 32
_CHUNK_SIZE = 256
_ROUNDING_TOLERANCE = 1e-9


class CoverTree:
    """Array-backed cover tree.

    Node ``n`` holds ``points[start[n]:stop[n]]``, all within ``radius[n]`` of the first point, which is its centre.
    Its children cover it with a radius smaller by a constant factor, and their centres are separated by more than
    that radius. The first child shares the parent's centre. Small nodes and nodes of identical points are leaves.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        order = np.arange(len(points))
        spans = [(0, len(points))]
        radii = []
        self.children = []
        while len(radii) < len(spans):
            start, stop = spans[len(radii)]
            members = order[start:stop].copy()
            first_child = len(spans)
            radius = _distances_to_first(points[members]).max()
            if len(members) > _LEAF_SIZE and radius / _BASE < radius:
                while len(members):
                    is_covered = _distances_to_first(points[members]) <= radius / _BASE
                    child = members[is_covered]
                    members = members[~is_covered]
                    order[start : start + len(child)] = child
                    spans.append((start, start + len(child)))
                    start += len(child)
            radii.append(radius)
            self.children.append(np.arange(first_child, len(spans)))
        self.ids = ids[order]
        self.points = points[order]
        self.radius = np.array(radii)
        self.start, self.stop = np.array(spans).T
        self.size = self.stop - self.start
        self.centres = self.points[self.start]
        self.norms = np.linalg.norm(self.centres, axis=1)
        self.is_leaf = np.array([not len(children) for children in self.children])

    def members(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indexes into ``points`` of all points under the given nodes."""
        sizes = self.size[nodes]
        return np.repeat(self.stop[nodes] - sizes.cumsum(), sizes) + np.arange(
            sizes.sum()
        )

    def narrowed(self, nodes: np.ndarray, radius: float) -> np.ndarray:
        """Expand nodes into their descendants until each is a leaf or has a radius of at most ``radius``."""
        while (expand := (self.radius[nodes] > radius) & ~self.is_leaf[nodes]).any():
            nodes = np.concatenate(
                [nodes[~expand], *(self.children[node] for node in nodes[expand])]
            )
        return nodes


class DualTreeSearch:
    """Top-k inner product search over a query tree and a candidate tree.

    Row ``i`` of ``scores`` and ``ids`` holds the top candidates for ``queries.ids[i]``, with scores padded by ``-inf``.
    """

    def __init__(
        self, queries: CoverTree, candidates: CoverTree, k: int, exclude_self: bool
    ):
        self.queries = queries
        self.candidates = candidates
        self.k = k
        self.exclude_self = exclude_self
        self.scores = np.full((len(queries.ids), k), -np.inf)
        self.ids = np.zeros((len(queries.ids), k), np.int64)
        self.pairs_scored = 0
        root = np.array([0])
        stack = [(root, root)]
        while stack:
            stack += self._visit(*stack.pop())

    def _visit(
        self, query_nodes: np.ndarray, nodes: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Compare query nodes with candidate nodes and return the pairs still to visit, most promising last."""
        queries = self.queries
        candidates = self.candidates
        bounds = self._bounds(query_nodes, nodes)
        leaves = np.flatnonzero(candidates.is_leaf[nodes])
        leaves = leaves[np.argsort(-bounds[:, leaves].max(axis=0))]
        chunk_ids = candidates.size[nodes[leaves]].cumsum() // _CHUNK_SIZE
        for leaf_chunk in np.split(leaves, np.flatnonzero(np.diff(chunk_ids)) + 1):
            unpruned = bounds[:, leaf_chunk] >= self._worst_scores(query_nodes)[:, None]
            if unpruned.any():
                candidate_indexes = candidates.members(
                    nodes[leaf_chunk[unpruned.any(axis=0)]]
                )
                for batch in np.array_split(
                    candidate_indexes, len(candidate_indexes) // (2 * _CHUNK_SIZE) + 1
                ):
                    self._offer(
                        queries.members(query_nodes[unpruned.any(axis=1)]), batch
                    )

        unpruned = bounds >= self._worst_scores(query_nodes)[:, None]
        internal = np.flatnonzero(~candidates.is_leaf[nodes] & unpruned.any(axis=0))
        to_visit = []
        for column in internal[np.argsort(bounds[:, internal].max(axis=0))]:
            children = candidates.children[nodes[column]]
            expanded = queries.narrowed(
                query_nodes[unpruned[:, column]], np.median(candidates.radius[children])
            )
            to_visit += [
                (expanded, children[i : i + _CHUNK_SIZE])
                for i in range(0, len(children), _CHUNK_SIZE)
            ]
        return to_visit

    def _bounds(self, query_nodes: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        queries = self.queries
        candidates = self.candidates
        norm_products = np.outer(queries.norms[query_nodes], candidates.norms[nodes])
        max_products = np.outer(
            (queries.norms + queries.radius)[query_nodes],
            (candidates.norms + candidates.radius)[nodes],
        )
        return (
            queries.centres[query_nodes] @ candidates.centres[nodes].T
            + max_products * (1 + _ROUNDING_TOLERANCE)
            - norm_products
        )

    def _worst_scores(self, query_nodes: np.ndarray) -> np.ndarray:
        sizes = self.queries.size[query_nodes]
        return np.minimum.reduceat(
            self.scores[self.queries.members(query_nodes), -1], sizes.cumsum() - sizes
        )

    def _offer(self, query_indexes: np.ndarray, candidate_indexes: np.ndarray) -> None:
        """Score the candidates against the queries and update each query's top k, breaking ties by smaller id."""
        scores = (
            self.queries.points[query_indexes]
            @ self.candidates.points[candidate_indexes].T
        )
        candidate_ids = self.candidates.ids[candidate_indexes]
        self.pairs_scored += scores.size
        if self.exclude_self:
            scores[self.queries.ids[query_indexes, None] == candidate_ids] = -np.inf
        may_improve = scores.max(axis=1) >= self.scores[query_indexes, -1]
        query_indexes = query_indexes[may_improve]
        scores = scores[may_improve]
        ids = np.hstack(
            [self.ids[query_indexes], np.broadcast_to(candidate_ids, scores.shape)]
        )
        scores = np.hstack([self.scores[query_indexes], scores])
        rows, columns = np.nonzero(
            scores >= np.partition(scores, -self.k, axis=1)[:, [-self.k]]
        )
        scores = scores[rows, columns]
        ids = ids[rows, columns]
        order = np.lexsort((ids, -scores, rows))
        top_k = order[
            np.searchsorted(rows, np.arange(len(query_indexes)))[:, None]
            + np.arange(self.k)
        ]
        self.scores[query_indexes], self.ids[query_indexes] = scores[top_k], ids[top_k]


def _distances_to_first(points: np.ndarray) -> np.ndarray:
    differences = points - points[0]
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))
