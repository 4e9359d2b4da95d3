"""An M-tree for best-first maximum inner product search over one shard of vectors.

The inner product is not a metric, so each vector is augmented with a coordinate that gives all
vectors the same norm, and each query with a zero. A higher inner product then means a shorter
Euclidean distance. The tree prunes by these distances (Ciaccia, Patella and Zezula, "M-tree", 1997)
with a tolerance for rounding error, while ranking uses only the exact integer inner products.
"""

import heapq
from collections import deque
from dataclasses import dataclass
from io import BytesIO
from typing import NamedTuple, Self

import numpy as np

LEAF_ENTRIES = 256
FANOUT = 8

NO_SCORE_THRESHOLD = np.iinfo(np.int64).min

_MAX_PENDING_HITS = 500_000


@dataclass(frozen=True)
class MetricSpace:
    """The metric space for integer vectors whose squared norm is at most `max_square`."""

    max_square: float

    @property
    def margin(self) -> float:
        """An upper bound on the rounding error of any distance."""
        return 1e-6 * (1 + self.max_square**0.5)

    def points(self, vectors: np.ndarray) -> np.ndarray:
        """Augment stored vectors with a coordinate that gives them all the same norm."""
        return np.column_stack(
            [vectors, _safe_sqrt(self.max_square - _squared_norms(vectors))]
        )

    def query_points(self, queries: np.ndarray) -> np.ndarray:
        """Augment queries with a zero coordinate."""
        return np.column_stack([queries, np.zeros(len(queries))])

    def reach(self, queries: np.ndarray, floors: np.ndarray) -> np.ndarray:
        """Return per-query search radii covering all vectors that score at least `floors`."""
        return (
            _safe_sqrt(_squared_norms(queries) + self.max_square - 2.0 * floors)
            + self.margin
        )

    def products(self, queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Compute the exact inner product of each query with each vector."""
        if self.max_square < 2.0**52:
            return (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
        return queries @ vectors.T


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors, dtype=float)


def _safe_sqrt(squares: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(squares, 0))


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the Euclidean distance from each point in `left` to each point in `right`."""
    return _safe_sqrt(
        _squared_norms(left)[:, None] + _squared_norms(right) - 2 * left @ right.T
    )


class TopKResults:
    """The running top `k` vectors for each query in a batch."""

    def __init__(
        self, query_ids: np.ndarray, floors: np.ndarray, k: int, skip_own_id: bool
    ):
        self.floors = floors.copy()
        self.products_computed = 0
        self._own_ids = query_ids if skip_own_id else None
        self._best = np.repeat(floors[:, None], k, axis=1)
        self._found = [np.zeros((3, 0), np.int64)]

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Update the top `k` with the scores of the queries at `query_idx` for vectors `ids`."""
        self.products_computed += scores.size
        is_candidate = scores >= self.floors[query_idx, None]
        if self._own_ids is not None:
            is_candidate &= self._own_ids[query_idx, None] != ids
        rows, columns = np.nonzero(is_candidate)
        self._found.append(
            np.stack([query_idx[rows], ids[columns], scores[rows, columns]])
        )
        changed = np.flatnonzero(is_candidate.any(axis=1))
        masked = np.where(is_candidate[changed], scores[changed], NO_SCORE_THRESHOLD)
        ranked = np.partition(
            np.hstack([masked, self._best[query_idx[changed]]]), len(ids), axis=1
        )
        self._best[query_idx[changed]] = ranked[:, len(ids) :]
        self.floors[query_idx[changed]] = ranked[:, len(ids)]
        if sum(hits.shape[1] for hits in self._found[1:]) > _MAX_PENDING_HITS:
            self._found = [self.best()]

    def best(self) -> np.ndarray:
        """Return top hits as three rows: query index, vector id, score. Ties go to the lower id."""
        hits = np.hstack(self._found)
        query_idx, vector_id, score = hits = hits[:, hits[2] >= self.floors[hits[0]]]
        hits = hits[:, np.lexsort((vector_id, ~score, query_idx))]
        rank = np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0])
        return hits[:, rank < self._best.shape[1]]


class MTree(NamedTuple):
    """An array-backed M-tree. Node 0 is the root, and each node is a page (a range of entries).

    Internal nodes contain child nodes and leaves contain vectors. Each entry stores its distance to
    the routing object of its page, and each node stores its covering radius.
    """

    ids: np.ndarray
    vectors: np.ndarray
    vector_to_parent: np.ndarray
    routers: np.ndarray
    radii: np.ndarray
    node_to_parent: np.ndarray
    pages: np.ndarray
    is_leaf: np.ndarray

    @classmethod
    def build(
        cls,
        space: MetricSpace,
        ids: np.ndarray,
        vectors: np.ndarray,
        leaf_entries: int = LEAF_ENTRIES,
    ) -> Self:
        """Bulk-load one or more vectors top-down, splitting them into balanced, compact groups."""
        points = space.points(vectors)
        queue = deque([(np.argsort(ids, kind="stable"), points[:1])])
        nodes, leaves, leaf_dists, offset = [], [], [], 0
        while queue:
            members, parent = queue.popleft()
            subset = points[members]
            router = subset[
                pairwise_distances(subset, subset.mean(axis=0)[None]).argmin(axis=0)
            ]
            router_dists = pairwise_distances(subset, router)[:, 0]
            if is_leaf := len(members) <= leaf_entries:
                page = (offset, offset := offset + len(members))
                leaves.append(members)
                leaf_dists.append(router_dists)
            else:
                groups = _split(
                    points, members, max(leaf_entries, -(-len(members) // FANOUT))
                )
                first_child = len(nodes) + len(queue) + 1
                page = (first_child, first_child + len(groups))
                queue.extend((group, router) for group in groups)
            parent_dist = pairwise_distances(router, parent)[0, 0]
            nodes.append((router[0], router_dists.max(), parent_dist, page, is_leaf))
        order = np.concatenate(leaves)
        node_arrays = map(np.array, zip(*nodes, strict=True))
        return cls(ids[order], vectors[order], np.concatenate(leaf_dists), *node_arrays)

    def to_bytes(self) -> bytes:
        """Serialize the tree for storage in a binary column."""
        buffer = BytesIO()
        for array in self:
            np.save(buffer, array)
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialize a tree written by `to_bytes`."""
        buffer = BytesIO(data)
        return cls(*(np.load(buffer) for _ in cls._fields))

    def search(
        self, space: MetricSpace, queries: np.ndarray, hits: TopKResults
    ) -> None:
        """Update `hits` with every vector that could be in a query's top `k`.

        All queries in a batch traverse the tree together. The node with the smallest lower bound
        for any query is visited next, by the queries whose shrinking search radius overlaps it.
        """
        points = space.query_points(queries)
        queue = [
            (
                0.0,
                0,
                np.arange(len(queries)),
                pairwise_distances(points, self.routers[:1])[:, 0],
            )
        ]
        while queue:
            _, node, active, router_dists = heapq.heappop(queue)
            search_radii = space.reach(queries[active], hits.floors[active])
            in_range = router_dists - self.radii[node] <= search_radii
            active = active[in_range]
            router_dists = router_dists[in_range]
            search_radii = search_radii[in_range]
            entries = np.arange(*self.pages[node])
            if self.is_leaf[node]:
                parent_dists = self.vector_to_parent[entries]
                radii = 0
            else:
                parent_dists = self.node_to_parent[entries]
                radii = self.radii[entries]
            # Prune entries by the triangle inequality on stored distances before computing more.
            is_candidate = (
                np.abs(router_dists[:, None] - parent_dists) - radii
                <= search_radii[:, None]
            )
            active = active[is_candidate.any(axis=1)]
            entries = entries[is_candidate.any(axis=0)]
            if not len(active):
                continue
            if self.is_leaf[node]:
                scores = space.products(queries[active], self.vectors[entries])
                hits.offer(active, self.ids[entries], scores)
                continue
            child_dists = pairwise_distances(self.routers[entries], points[active])
            for child, dists in zip(entries, child_dists, strict=True):
                heapq.heappush(
                    queue, (dists.min() - self.radii[child], child, active, dists)
                )


def _split(points: np.ndarray, members: np.ndarray, max_size: int) -> list[np.ndarray]:
    """Recursively bisect `members` using two distant pivots into groups of at most `max_size`."""
    if len(members) <= max_size:
        return [members]
    subset = points[members]
    dists_a = pairwise_distances(
        subset, subset[pairwise_distances(subset, subset[:1]).argmax(axis=0)]
    )
    dists_b = pairwise_distances(subset, subset[dists_a.argmax(axis=0)])
    halves = np.array_split(
        members[np.argsort((dists_a - dists_b)[:, 0], kind="stable")], 2
    )
    return [group for half in halves for group in _split(points, half, max_size)]
