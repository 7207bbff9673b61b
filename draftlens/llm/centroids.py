"""Balanced spherical k-means and a centroid graph for approximate nearest neighbour search."""

from dataclasses import dataclass

import numpy as np

from draftlens.llm import ragged

_SPLIT_STEPS = 6
_REFINEMENT_STEPS = 6
_SIZE_PENALTY = 0.03
_GRAPH_DEGREE = 16
_ENTRY_POINTS = 32
_EXPANSION_BATCH_SIZE = 4
_MAX_BATCH_ELEMENTS = 1 << 22


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row and cast to float32. Zero rows stay zero."""
    vectors = vectors / np.abs(vectors, dtype=float).max(
        axis=1, keepdims=True, initial=np.finfo(float).tiny
    )
    return (
        vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    ).astype(np.float32)


def fit_balanced_centroids(sample: np.ndarray, num_clusters: int) -> np.ndarray:
    """Fit up to ``num_clusters`` unit centroids that partition the unit vectors in ``sample`` about evenly.

    Centroids are initialized by recursive bisection, so adjacent indices are nearby clusters. They are
    then refined by a few k-means iterations with a cluster size penalty.
    """
    leaves = _bisect(sample, min(num_clusters, len(sample)))
    centroids = unit_rows(np.array([leaf.sum(axis=0) for leaf in leaves]))
    penalty = np.zeros(len(centroids), np.float32)
    for _ in range(_REFINEMENT_STEPS):
        batches = _row_slices(len(sample), len(centroids))
        labels = np.concatenate(
            [
                (sample[batch] @ centroids.T - penalty).argmax(axis=1)
                for batch in batches
            ]
        )
        sizes = np.bincount(labels, minlength=len(centroids))
        sums = np.column_stack(
            [np.bincount(labels, component, len(centroids)) for component in sample.T]
        )
        centroids = np.where(sizes[:, None] > 0, unit_rows(sums), centroids)
        penalty += _SIZE_PENALTY * np.clip(sizes / sizes.mean() - 1, -1, 1)
    return centroids


def _bisect(points: np.ndarray, num_clusters: int) -> list[np.ndarray]:
    if num_clusters == 1:
        return [points]
    split_index = len(points) * (num_clusters // 2) // num_clusters
    axis = points[0] - points[(points @ points[0]).argmin()]
    for _ in range(_SPLIT_STEPS):
        left, right = np.split(
            points[np.argpartition(points @ axis, split_index)], [split_index]
        )
        axis = right.mean(axis=0) - left.mean(axis=0)
    return _bisect(left, num_clusters // 2) + _bisect(
        right, num_clusters - num_clusters // 2
    )


def _row_slices(num_rows: int, row_width: int) -> list[slice]:
    return list(
        ragged.slice_by_weight(np.full(num_rows, row_width), _MAX_BATCH_ELEMENTS)
    )


@dataclass(frozen=True)
class CentroidGraph:
    """Nearest neighbour graph over unit ``centroids``, with adjacency lists in ``neighbours``."""

    centroids: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def over(cls, centroids: np.ndarray) -> "CentroidGraph":
        """Link each centroid to its nearest neighbours, and to the next index to keep the graph connected."""
        count = len(centroids)
        degree = min(_GRAPH_DEGREE, len(centroids))
        batches = _row_slices(count, count)
        ranked = (
            np.argpartition(-centroids[batch] @ centroids.T, degree - 1)
            for batch in batches
        )
        nearest = [order[:, :degree].copy() for order in ranked]
        return cls(
            centroids,
            np.column_stack((np.vstack(nearest), (np.arange(count) + 1) % count)),
        )

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and distances of each unit query's approximate nearest centroids, closest first.

        Runs a best-first beam search, vectorized across queries, with up to ``beam_width`` results each.
        """
        count, dimension = self.centroids.shape
        batches = _row_slices(
            len(queries),
            count + _EXPANSION_BATCH_SIZE * self.neighbours.shape[1] * dimension,
        )
        indices, distances = zip(
            *(self._search(queries[batch], min(beam_width, count)) for batch in batches)
        )
        return np.vstack(indices), np.vstack(distances)

    def _search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        count = len(self.centroids)
        shape = (len(queries), beam_width)
        beam = np.zeros(shape, np.int64)
        distances = np.full(shape, np.inf)
        is_open = np.zeros(shape, bool)
        is_visited = np.zeros((len(queries), count), bool)
        active_rows = np.arange(len(queries))
        candidates = np.tile(
            np.linspace(0, count - 1, _ENTRY_POINTS, dtype=np.int64),
            (len(active_rows), 1),
        )
        while len(active_rows):
            candidates.sort(axis=1)
            is_new = ~is_visited[active_rows[:, None], candidates] & (
                np.diff(candidates, prepend=-1) > 0
            )
            is_visited[active_rows[:, None], candidates] = True
            paired_queries = queries[active_rows[is_new.nonzero()[0]]]
            cosines = np.einsum(
                "ij,ij->i", paired_queries, self.centroids[candidates[is_new]]
            )
            candidate_distances = np.full(candidates.shape, np.inf)
            candidate_distances[is_new] = np.sqrt(np.maximum(2 - 2 * cosines, 0))
            best = np.argsort(
                np.hstack((distances[active_rows], candidate_distances)), kind="stable"
            )[:, :beam_width]
            for state, updates in (
                (beam, candidates),
                (distances, candidate_distances),
                (is_open, is_new),
            ):
                state[active_rows] = np.take_along_axis(
                    np.hstack((state[active_rows], updates)), best, axis=1
                )
            active_rows = active_rows[is_open[active_rows].any(axis=1)]
            expanded = np.argsort(~is_open[active_rows], kind="stable")[
                :, :_EXPANSION_BATCH_SIZE
            ]
            is_open[active_rows[:, None], expanded] = False
            candidates = np.hstack(
                self.neighbours[beam[active_rows[:, None], expanded].T]
            )
        return beam, distances
