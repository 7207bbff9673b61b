"""Approximate nearest neighbour search over sparse vectors by cosine similarity.

Uses an inverted file (IVF) index to avoid comparing all pairs. Some vectors are sampled as pivots,
each vector is assigned to the cell of its nearest pivot, and a query probes only its nearest cells.
The probe count is calibrated on the data. Probed cells are searched exhaustively, with large cells
split into tiles of bounded size.

The cell count grows as the square root of the vector count, so pivots are not broadcast. They are
indexed the same way, in *regions* around a sample of pivots whose size grows as the fourth root.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from draftlens.operators.joins import broadcast_if_small
from draftlens.operators.ranking import top_k_per_group
from draftlens.sources.scratch import checkpoint

_ROUTING_BATCH = 512
_VECTOR_COLUMNS = ["id", "terms", "weights"]


def nearest_neighbours(
    vectors: DataFrame,
    k: int,
    recall: float = 0.98,
    tile_rows: int = 2048,
    routing_dimensions: int = 512,
    calibration_size: int = 256,
) -> DataFrame:
    """Find each vector's ``k`` nearest neighbours: ``id``, ``place``, ``peer``, exact ``similarity``.

    ``vectors`` holds unit vectors with a unique string ``id``, sorted ``terms`` and their ``weights``.
    ``recall`` is the target fraction of true neighbours found; the next best matches fill the rest.
    Probe counts are calibrated by brute-force search on ``calibration_size`` sampled vectors.
    Regions are assigned using vectors feature-hashed to ``routing_dimensions``; too few dimensions
    increase the probe count but do not reduce recall.
    """
    hash_buckets = F.transform(
        "terms", lambda term: F.pmod(F.xxhash64(term), routing_dimensions)
    )
    vectors = checkpoint(vectors.withColumn("slots", hash_buckets))
    # k + 1 copies of a vector can fill any top k, so drop further duplicates to save comparisons.
    capped_vectors = top_k_per_group(vectors, ["terms", "weights"], ["id"], k + 1)
    candidates = checkpoint(capped_vectors.drop("place"))
    num_candidates = candidates.count()
    num_cells = min(num_candidates, max(k + 1, 2 * math.isqrt(num_candidates)))
    num_regions = min(num_cells, max(k + 1, 2 * math.isqrt(num_cells)))
    pivot_sample = checkpoint(
        _sample_vectors(candidates, num_candidates, num_cells, seed=1)
    )
    centres = vectors.sparkSession.sparkContext.broadcast(
        _sample_vectors(pivot_sample, num_cells, num_regions, seed=3).toArrow()
    )
    pivots = checkpoint(_assign_to_cells(pivot_sample, centres, 1, routing_dimensions))

    def route_to_cells(
        df: DataFrame, region_probes: int, cell_probes: int
    ) -> DataFrame:
        region_assignments = checkpoint(
            _assign_to_cells(df, centres, region_probes, routing_dimensions)
        )
        nearest_pivots = _top_k_neighbours(
            _search_tiles(region_assignments, pivots, cell_probes, tile_rows),
            cell_probes,
        )
        cell_assignments = nearest_pivots.selectExpr(
            "id", "probe AS region_probe", "place - 1 AS probe", "peer AS cell"
        )
        return checkpoint(cell_assignments.join(df.select(*_VECTOR_COLUMNS), "id"))

    index_df = route_to_cells(candidates, k + 1, 1)

    def search(queries: DataFrame) -> DataFrame:
        # Request k + 1 matches because a vector may match itself.
        return _top_k_neighbours(
            _search_tiles(queries, index_df, k + 1, tile_rows).filter(
                F.col("id") != F.col("peer")
            ),
            k,
        )

    calibration_df = route_to_cells(
        _sample_vectors(candidates, num_candidates, calibration_size, seed=2),
        num_regions,
        num_cells,
    )
    depth_exprs = (
        F.percentile(name, (1 + recall) / 2) for name in ("region_probe", "probe")
    )
    required_depths = (
        search(calibration_df)
        .join(calibration_df, ["id", "probe"])
        .agg(*depth_exprs)
        .first()
    )
    # No region or cell is empty, so probing k + 1 of each yields at least k neighbours.
    probe_counts = [max(k + 1, math.ceil(depth or 0) + 1) for depth in required_depths]
    return search(route_to_cells(vectors, *probe_counts)).select(
        "id", "place", "peer", "similarity"
    )


def _top_k_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(pairs, ["id"], [F.desc("similarity"), "probe", "peer"], k)


def _sample_vectors(
    vectors: DataFrame, num_vectors: int, sample_size: int, seed: int
) -> DataFrame:
    """Deterministically sample ``sample_size`` vectors, pre-filtering by hash to keep the sort small."""
    hash_bucket = F.pmod(F.xxhash64(F.lit(seed), "id"), max(num_vectors, 1))
    return (
        vectors.filter(hash_bucket < 2 * sample_size + 100)
        .orderBy(hash_bucket, "id")
        .limit(sample_size)
    )


def _assign_to_cells(
    vectors: DataFrame, pivots: Broadcast, num_probes: int, dimensions: int
) -> DataFrame:
    """Return one row per vector and probed region (``cell``), ranked by ``probe`` (0 is nearest)."""

    def hash_features(records: pa.Table | pa.RecordBatch) -> np.ndarray:
        matrix = np.zeros((len(records), dimensions), np.float32)
        row_indices = pc.list_parent_indices(records["slots"]).to_numpy()
        hash_buckets, weights = (
            pc.list_flatten(records[name]).to_numpy() for name in ("slots", "weights")
        )
        np.add.at(matrix, (row_indices, hash_buckets), weights)
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

    def find_nearest_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        centres = hash_features(pivots.value)
        for batch in batches:
            for start in range(0, len(batch), _ROUTING_BATCH):
                chunk = batch.slice(start, _ROUTING_BATCH)
                distance = -hash_features(chunk) @ centres.T
                # Always assign a pivot to its own cell, even if another pivot is equally close.
                own_cell = (
                    pc.index_in(chunk["id"], pivots.value["id"])
                    .fill_null(-1)
                    .to_numpy()
                )
                distance[own_cell >= 0, own_cell[own_cell >= 0]] = -np.inf
                nearest_indices = np.argpartition(
                    distance, min(num_probes, len(centres)) - 1
                )[:, :num_probes]
                order = np.take_along_axis(distance, nearest_indices, 1).argsort(
                    kind="stable"
                )
                cells = list(np.take_along_axis(nearest_indices, order, 1))
                yield chunk.append_column(
                    "cells", pa.array(cells, pa.list_(pa.int32()))
                )

    schema = StructType(
        [*vectors.schema, StructField("cells", ArrayType(IntegerType()))]
    )
    routed_df = vectors.mapInArrow(find_nearest_cells, schema)
    return routed_df.select(
        *_VECTOR_COLUMNS, F.posexplode("cells").alias("probe", "cell")
    )


def _search_tiles(
    queries: DataFrame, candidates: DataFrame, k: int, tile_rows: int
) -> DataFrame:
    """Find each query's ``k`` nearest candidates in every tile of its cells. Self-matches rank first."""

    def count_blocks(df: DataFrame, output_column: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.count("*") / tile_rows).alias(output_column)
        )

    grid = broadcast_if_small(
        count_blocks(queries, "down").join(count_blocks(candidates, "across"), "cell")
    )

    def assign_tiles(df: DataFrame, hash_axis: str, replication_axis: str) -> DataFrame:
        tiled_df = (
            df.select(*_VECTOR_COLUMNS, "probe", "cell")
            .join(grid, "cell")
            .withColumn(hash_axis, F.pmod(F.xxhash64("id"), hash_axis))
            .withColumn(
                replication_axis,
                F.explode(F.sequence(F.lit(0), F.col(replication_axis) - 1)),
            )
        )
        # Both sides share lineage, so re-alias the columns to avoid ambiguity in the cogroup.
        return tiled_df.toDF(*tiled_df.columns)

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        combined = pa.concat_tables(
            [
                query_table.select(_VECTOR_COLUMNS),
                candidate_table.select(_VECTOR_COLUMNS),
            ]
        ).combine_chunks()
        terms = pc.list_flatten(combined["terms"]).combine_chunks().dictionary_encode()
        matrix = np.zeros((len(combined), len(terms.dictionary)))
        row_indices = pc.list_parent_indices(combined["terms"]).to_numpy()
        matrix[row_indices, terms.indices.to_numpy()] = pc.list_flatten(
            combined["weights"]
        ).to_numpy()
        similarity = (matrix[: len(query_table)] @ matrix[len(query_table) :].T).clip(
            max=1
        )
        self_indices = (
            pc.index_in(query_table["id"], candidate_table["id"])
            .fill_null(-1)
            .to_numpy()
        )
        similarity[self_indices >= 0, self_indices[self_indices >= 0]] = np.inf
        num_neighbours = min(k, len(candidate_table))
        neighbour_indices = np.argpartition(-similarity, num_neighbours - 1)[
            :, :num_neighbours
        ].ravel()
        query_indices = np.repeat(np.arange(len(query_table)), num_neighbours)
        result = query_table.select(["id", "probe"]).take(query_indices)
        result = result.append_column(
            "peer", candidate_table["id"].take(neighbour_indices)
        )
        return result.append_column(
            "similarity", pa.array(similarity[query_indices, neighbour_indices])
        )

    tile_keys = ["cell", "down", "across"]
    return (
        assign_tiles(queries, "down", "across")
        .groupBy(*tile_keys)
        .cogroup(assign_tiles(candidates, "across", "down").groupBy(*tile_keys))
        .applyInArrow(
            search_tile, "id string, probe int, peer string, similarity double"
        )
    )
