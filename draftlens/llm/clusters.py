"""Balanced clustering of all normalized vectors in a DataFrame, using repeated grouped sums.

Each pass collects only one sum per group to the driver. Values are quantized to fixed point, which
makes the sums exact, so the result does not depend on row order or partitioning.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.llm import ragged
from draftlens.llm.centroids import unit_rows
from draftlens.sources.scratch import materialize

_SPLIT_STEPS = 6
_REFINEMENT_STEPS = 6
_SIZE_PENALTY = 0.03
_SLICE_ROWS = 256
# Unit vectors are scaled to this norm before their components are rounded to integers.
_QUANTIZATION_SCALE = 1 << 14
# Number of candidate split thresholds along an axis.
_HISTOGRAM_BINS = 1 << 13


@dataclass(frozen=True)
class _Split:
    """Split rule per part: points projected above bin ``cut`` have ``jump`` added to their cluster ID."""

    axes: np.ndarray
    cut: np.ndarray
    jump: np.ndarray


def fit_centroids(
    df: DataFrame,
    get_vectors: Callable[[pa.RecordBatch], np.ndarray],
    dim: int,
    num_clusters: int,
) -> np.ndarray:
    """Fit up to ``num_clusters`` unit centroids that divide all rows of ``df`` about evenly by direction.

    ``get_vectors`` returns a vector of length ``dim`` for each row of a batch. Clusters are initialized
    by repeated bisection, then refined by a few k-means iterations with a cluster size penalty.
    """

    def to_directions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            yield pa.record_batch(
                [pack(_quantize_directions(get_vectors(batch)), "<i2")], ["direction"]
            )

    directions = materialize(df.mapInArrow(to_directions, "direction binary"))
    sizes, sums = _sum_by_part(
        directions, _bisect(directions, num_clusters, dim), num_clusters, dim
    )
    centroids = _quantize_directions(sums[sizes > 0])
    penalty = np.zeros(len(centroids))
    for _ in range(_REFINEMENT_STEPS):
        sizes, sums = _sum_by_cluster(directions, centroids, penalty)
        centroids = np.where(sizes[:, None] > 0, _quantize_directions(sums), centroids)
        penalty += _SIZE_PENALTY * np.clip(sizes / sizes.mean() - 1, -1, 1)
    return unit_rows(centroids)


def sum_by_group(
    df: DataFrame,
    map_batch: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    num_groups: int,
    dim: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's row count and vector sum. ``map_batch`` maps a batch to group IDs and vectors."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = np.zeros((num_groups, 1 + dim))
        for group_ids, vectors in map(map_batch, _slice_batches(batches)):
            unique_ids, sizes = np.unique(group_ids, return_counts=True)
            partial_sums[unique_ids] += np.column_stack(
                (sizes, (unique_ids[:, None] == group_ids) @ vectors)
            )
        flat_indices = np.flatnonzero(partial_sums)
        yield pa.record_batch(
            [flat_indices, partial_sums.take(flat_indices)], ["place", "amount"]
        )

    partials = df.mapInArrow(aggregate_partition, "place long, amount double")
    summed = partials.groupBy("place").agg(F.sum("amount").alias("amount")).toArrow()
    totals = np.zeros((num_groups, 1 + dim))
    totals.put(np.asarray(summed["place"]), np.asarray(summed["amount"]))
    return totals[:, 0], totals[:, 1:]


def pack(matrix: np.ndarray, dtype: str) -> pa.BinaryArray:
    """Serialize each row to bytes, which Spark transfers much faster than a numeric array."""
    data = np.ascontiguousarray(matrix, dtype).view(np.uint8)
    return ragged.to_binary_array(data.ravel(), np.full(len(data), data.shape[1]))


def unpack(packed: pa.Array, dtype: str) -> np.ndarray:
    """Deserialize the output of ``pack`` into a float64 matrix."""
    return (
        np.frombuffer(b"".join(np.asarray(packed)), dtype)
        .reshape(len(packed), -1)
        .astype(float)
    )


def _bisect(directions: DataFrame, num_clusters: int, dim: int) -> list[_Split]:
    """Bisect all parts at once until there are ``num_clusters``. A part's ID is its first cluster ID."""
    rng, splits = np.random.default_rng(0), []
    cluster_counts = np.where(np.arange(num_clusters) == 0, num_clusters, 0)
    while (id_offsets := cluster_counts // 2).any():
        axes = _fit_split_axes(
            directions,
            splits,
            _quantize_directions(rng.normal(size=(num_clusters, dim))),
            id_offsets,
        )
        cumulative_sizes = _compute_projection_histograms(
            directions, splits, axes
        ).cumsum(axis=1)
        target_sizes = (
            cumulative_sizes[:, -1] * id_offsets / np.maximum(cluster_counts, 1)
        )
        splits.append(
            _Split(
                axes,
                np.abs(cumulative_sizes - target_sizes[:, None]).argmin(axis=1),
                id_offsets,
            )
        )
        split_ids = np.flatnonzero(id_offsets)
        cluster_counts[split_ids + id_offsets[split_ids]] = (
            cluster_counts[split_ids] - id_offsets[split_ids]
        )
        cluster_counts[split_ids] = id_offsets[split_ids]
    return splits


def _fit_split_axes(
    directions: DataFrame,
    splits: Sequence[_Split],
    axes: np.ndarray,
    id_offsets: np.ndarray,
) -> np.ndarray:
    """Repeatedly split each part at its mean and set its axis to the difference of the two sides' means."""
    sibling_ids = np.arange(len(axes)) + id_offsets
    part_means = np.zeros(axes.shape)
    for _ in range(_SPLIT_STEPS):
        candidate = _Split(axes, _bin_projections(part_means, axes), id_offsets)
        sizes, sums = _sum_by_part(directions, [*splits, candidate], *axes.shape)
        means = sums / np.maximum(sizes, 1)[:, None]
        part_means = (sums + sums[sibling_ids]) / np.maximum(
            sizes + sizes[sibling_ids], 1
        )[:, None]
        axes = np.where(
            (sizes * sizes[sibling_ids])[:, None] > 0,
            _quantize_directions(means[sibling_ids] - means),
            axes,
        )
    return axes


def _sum_by_part(
    directions: DataFrame, splits: Sequence[_Split], num_clusters: int, dim: int
) -> tuple[np.ndarray, np.ndarray]:
    def key_by_part(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        points = unpack(batch["direction"], "<i2")
        return _assign_parts(points, splits), points

    return sum_by_group(directions, key_by_part, num_clusters, dim)


def _compute_projection_histograms(
    directions: DataFrame, splits: Sequence[_Split], axes: np.ndarray
) -> np.ndarray:
    """Return a histogram per part of its vectors' projections onto its split axis."""

    def key_by_bin(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        points = unpack(batch["direction"], "<i2")
        part_ids = _assign_parts(points, splits)
        return (
            part_ids * _HISTOGRAM_BINS + _bin_projections(points, axes[part_ids]),
            points[:, :0],
        )

    return sum_by_group(directions, key_by_bin, len(axes) * _HISTOGRAM_BINS, 0)[
        0
    ].reshape(-1, _HISTOGRAM_BINS)


def _sum_by_cluster(
    directions: DataFrame, centroids: np.ndarray, penalty: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    def key_by_cluster(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        points = unpack(batch["direction"], "<i2")
        return (points @ centroids.T / _QUANTIZATION_SCALE**2 - penalty).argmax(
            axis=1
        ), points

    return sum_by_group(directions, key_by_cluster, *centroids.shape)


def _assign_parts(points: np.ndarray, splits: Sequence[_Split]) -> np.ndarray:
    part_ids = np.zeros(len(points), np.int64)
    for split in splits:
        part_ids += split.jump[part_ids] * (
            _bin_projections(points, split.axes[part_ids]) > split.cut[part_ids]
        )
    return part_ids


def _bin_projections(points: np.ndarray, axes: np.ndarray) -> np.ndarray:
    cosines = np.einsum("ij,ij->i", points, axes) / _QUANTIZATION_SCALE**2
    return np.clip((cosines + 1) * _HISTOGRAM_BINS / 2, 0, _HISTOGRAM_BINS - 1).astype(
        np.int64
    )


def _quantize_directions(vectors: np.ndarray) -> np.ndarray:
    return np.rint(unit_rows(vectors) * _QUANTIZATION_SCALE).astype(float)


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(start, _SLICE_ROWS)
            for start in range(0, len(batch), _SLICE_ROWS)
        )
