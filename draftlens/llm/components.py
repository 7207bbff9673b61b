"""Connected components for graphs that are already mostly star-shaped, such as duplicate clusters."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.operators.joins import lookup_join
from draftlens.sources.scratch import materialize

_BATCHES_PER_CHUNK = 128


def find_connected_components(
    edges: DataFrame, edges_per_task: int = 1 << 20
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` must have two long columns. In each iteration, tasks contract their local edges into
    stars. Every node then takes its smallest star center as parent, links its other centers to that
    parent, and jumps to its grandparent (pointer jumping). Edges are grouped only by their larger
    endpoint, which avoids skew on the center of a huge star.
    """
    edges = materialize(edges.toDF("node", "root"))
    while True:
        num_tasks = edges.count() // edges_per_task + 1
        stars = edges.coalesce(num_tasks).mapInArrow(
            _contract_to_stars, "node long, root long"
        )
        parents = materialize(
            stars.groupBy("node").agg(
                F.min("root").alias("root"), F.collect_set("root").alias("centres")
            )
        )
        grandparents = parents.select(
            F.col("node").alias("root"), F.col("root").alias("above")
        )
        ancestors = materialize(lookup_join(parents, grandparents, ["root"], "left"))
        if not ancestors.filter(
            (F.size("centres") > 1) | F.col("above").isNotNull()
        ).count():
            return ancestors.select("node", "root")
        nodes_to_relink = F.array_append(
            F.array_remove("centres", F.col("root")), F.col("node")
        )
        edges = ancestors.select(
            F.explode(nodes_to_relink).alias("node"),
            F.coalesce("above", "root").alias("root"),
        )


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge linked components in memory with union-find. Each label is its component's smallest index."""
    labels = labels.copy()
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := labels[labels]) != labels).any():
            labels = grandparents
    return labels


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        edges = pa.Table.from_batches(chunk)
        nodes, endpoints = np.unique(np.concatenate(edges.columns), return_inverse=True)
        roots = nodes[merge_labels(np.arange(len(nodes)), *np.split(endpoints, 2))]
        yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)
