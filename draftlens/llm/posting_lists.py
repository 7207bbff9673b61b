"""Approximate nearest neighbour search with balanced posting lists (SPANN; Chen et al., 2021).

Normalized vectors are clustered into lists of roughly equal size. Vectors near a cluster boundary are
replicated to several lists. A query finds centroids through a small graph that every task holds in
memory, and probes only the lists whose centroid distance is within a ratio of the smallest one. That
ratio is calibrated against a brute-force search on a sample of the queries.

Neighbouring lists share a *cell*, so a vector or query is shuffled once per cell rather than per list.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from draftlens.llm import ragged, search
from draftlens.llm.centroids import CentroidGraph, fit_balanced_centroids, unit_rows
from draftlens.llm.frames import sample_distinct
from draftlens.llm.search import top_k_hits, top_k_indices
from draftlens.sources.scratch import checkpoint, materialize

_SAMPLES_PER_LIST = 8
_MIN_CELLS = 16
_MIN_LISTS = 2
_POSTING_WIDTH = 16
_MIN_DISTANCE = 1e-3
_SCORE_BATCH_SIZE = 1 << 21
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class PostingIndex:
    """A centroid ``graph`` and a ``postings`` table of ``vec_id``, ``embedding`` and assigned ``lists``."""

    graph: CentroidGraph
    postings: DataFrame
    lists_per_cell: int


@dataclass(frozen=True)
class PruningConfig:
    """Limits a query to its ``width`` nearest lists, within ``ratio`` times the nearest centroid's distance."""

    width: int
    ratio: float


def build_index(
    vectors: DataFrame,
    list_size: int = 96,
    max_replicas: int = 4,
    boundary_ratio: float = 1.15,
    max_sample_size: int = 65_536,
) -> PostingIndex:
    """Index every ``vec_id`` and ``embedding``, fitting centroids on at most ``max_sample_size`` rows.

    Creates one list per ``list_size`` vectors, up to what the sample supports; beyond that, lists grow.
    Each vector is assigned to up to ``max_replicas`` lists within ``boundary_ratio`` times the distance
    to its nearest centroid.

    Rows with a null id are skipped, as are vectors that are null, zero, non-finite or not of the most
    common dimension. Other columns are ignored.
    """
    vectors = search.filter_valid_vectors(vectors)
    dimension = search.most_common_size(vectors, F.size("embedding"))
    vectors = vectors.filter(F.size("embedding") == dimension)
    n_vectors = vectors.count()
    sample = sample_distinct(vectors.select("embedding"), max_sample_size)
    sample = (
        sample.withColumn("lot", F.xxhash64("embedding"))
        .toArrow()
        .sort_by("lot")["embedding"]
    )
    unit_vectors = (
        unit_rows(ragged.to_matrix(sample))
        if n_vectors
        else np.zeros((1, 1), np.float32)
    )
    n_lists = max(
        min(n_vectors // list_size, len(unit_vectors) // _SAMPLES_PER_LIST), 1
    )
    graph = CentroidGraph.over(fit_balanced_centroids(unit_vectors, n_lists))

    @F.arrow_udf("array<int>")
    def assign_lists(embeddings: pa.Array) -> pa.Array:
        nearest, distances = graph.search(
            unit_rows(ragged.to_matrix(embeddings)), _POSTING_WIDTH
        )
        return _selected_list_ids(
            nearest,
            _select_replicas(graph, nearest, distances, max_replicas, boundary_ratio),
        )

    n_cells = max(n_vectors * max_replicas // search.MAX_BLOCK_ENTRIES, _MIN_CELLS)
    postings = materialize(vectors.withColumn("lists", assign_lists("embedding")))
    return PostingIndex(graph, postings, max(n_lists // n_cells, 1))


def find_nearest_vectors(
    index: PostingIndex,
    queries: DataFrame,
    k: int,
    pruning: PruningConfig | None = None,
    max_block_entries: int = search.MAX_BLOCK_ENTRIES,
    max_block_queries: int = search.MAX_BLOCK_QUERIES,
) -> DataFrame:
    """Return the approximate top ``k`` by inner product as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Scores are exact, in double precision. Ties are broken by the smaller id, and a query never matches
    its own id. Queries with fewer than ``k`` candidates fall back to scanning all lists. If ``pruning``
    is omitted, it comes from ``calibrate_pruning``. The block sizes bound per-task memory.

    Queries that fail the index's validation return no rows. Duplicate rows count once; distinct vectors
    with the same id are searched and matched separately. An empty index returns no rows.
    """
    valid_queries = checkpoint(
        search.assign_query_ids(_filter_valid_queries(index, queries), "embedding")
    )
    pruning = pruning or calibrate_pruning(index, queries, k)
    entries = _replicate_to_cells(
        search.drop_excess_duplicates(index.postings, "embedding", k),
        index.lists_per_cell,
    )
    partition_counts = checkpoint(
        search.count_cell_partitions(entries, max_block_entries)
    )
    graph = index.graph

    def run_search(query_df: DataFrame, pruning: PruningConfig) -> DataFrame:
        @F.arrow_udf("array<int>")
        def select_lists(embeddings: pa.Array) -> pa.Array:
            unit_vectors = unit_rows(ragged.to_matrix(embeddings))
            row_slices = ragged.slice_by_weight(
                np.full(len(unit_vectors), pruning.width), _SCORE_BATCH_SIZE
            )
            candidates = (
                graph.search(unit_vectors[row_slice], pruning.width)
                for row_slice in row_slices
            )
            return pa.concat_arrays(
                [
                    _selected_list_ids(
                        list_ids, _distance_ratios(distances) <= pruning.ratio
                    )
                    for list_ids, distances in candidates
                ]
            )

        probes = _replicate_to_cells(
            checkpoint(query_df.withColumn("lists", select_lists("embedding"))),
            index.lists_per_cell,
        )
        hits = search.search_cells(
            entries,
            partition_counts,
            probes,
            partial(_scan_lists, k=k),
            max_block_queries,
        )
        return query_df.join(search.merge_hits(hits, k), "query", "left")

    results = checkpoint(run_search(valid_queries, pruning))
    is_incomplete = F.get("hits", k - 1).isNull()
    if results.filter(is_incomplete).count():
        fallback_results = run_search(
            results.filter(is_incomplete).drop("hits"),
            PruningConfig(len(graph.centroids), np.inf),
        )
        results = results.filter(~is_incomplete).unionByName(fallback_results)
    return search.rank_hits(results).select(
        "query_id", "rank", "vec_id", (0.0 - F.col("cost")).alias("score")
    )


def calibrate_pruning(
    index: PostingIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.96,
    max_queries: int = 256,
) -> PruningConfig:
    """Return the tightest pruning that reaches the target ``recall`` on a sample of ``max_queries``.

    Ground-truth neighbours for the sample are computed in a single pass over all postings.
    """
    sample = sample_distinct(
        _filter_valid_queries(index, queries), max_queries
    ).toArrow()
    query_vectors = ragged.to_matrix(sample["embedding"]).astype(float)
    query_ids = np.asarray(sample["vec_id"])
    no_pruning = PruningConfig(len(index.graph.centroids), np.inf)
    if not len(sample):
        return no_pruning

    def scan_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entry_vectors = ragged.to_matrix(batch["embedding"])
            entry_ids = np.asarray(batch["vec_id"])
            query_idx, entry_idx, costs = _find_top_k(
                query_vectors, query_ids, entry_vectors, entry_ids, k
            )
            hits = batch.select(["vec_id", "lists"]).take(entry_idx)
            yield hits.append_column("query", pa.array(query_idx)).append_column(
                "cost", pa.array(costs)
            )

    rank = F.row_number().over(Window.partitionBy("query").orderBy("cost", "vec_id"))
    candidates = index.postings.mapInArrow(
        scan_postings, "vec_id long, lists array<int>, query long, cost double"
    )
    ground_truth = (
        candidates.withColumn("place", rank).filter(F.col("place") <= k).toArrow()
    )
    list_ids, replica_counts = ragged.from_list_array(ground_truth["lists"])
    query_idx = np.repeat(np.asarray(ground_truth["query"]), replica_counts)
    width = _POSTING_WIDTH
    while len(ground_truth):
        nearest, distances = index.graph.search(unit_rows(query_vectors), width)
        list_ratios = np.full((len(query_vectors), no_pruning.width), np.inf)
        np.put_along_axis(list_ratios, nearest, _distance_ratios(distances), axis=1)
        required_ratios = np.minimum.reduceat(
            list_ratios[query_idx, list_ids], ragged.offsets(replica_counts)[:-1]
        )
        if (ratio := np.quantile(required_ratios, recall, method="higher")) < np.inf:
            return PruningConfig(width, float(ratio))
        width *= 2
    return no_pruning


def _filter_valid_queries(index: PostingIndex, queries: DataFrame) -> DataFrame:
    return search.filter_valid_vectors(queries).filter(
        F.size("embedding") == index.graph.centroids.shape[1]
    )


def _distance_ratios(distances: np.ndarray) -> np.ndarray:
    """Return centroid distances relative to the nearest. The first ``_MIN_LISTS`` lists are never pruned."""
    ratios = distances / np.maximum(distances[:, :1], _MIN_DISTANCE)
    ratios[:, :_MIN_LISTS] = 0
    return ratios


def _selected_list_ids(nearest: np.ndarray, is_selected: np.ndarray) -> pa.Array:
    return ragged.to_list_array(
        nearest[is_selected].astype(np.int32), is_selected.sum(axis=1)
    )


def _select_replicas(
    graph: CentroidGraph,
    nearest: np.ndarray,
    distances: np.ndarray,
    max_replicas: int,
    boundary_ratio: float,
) -> np.ndarray:
    """Return a mask of the nearest lists that each vector is assigned to.

    A list is skipped if its centroid is closer to an already selected centroid than to the vector,
    since a query would probably probe both.
    """
    is_selected = np.zeros(nearest.shape, bool)
    is_selected[:, 0] = True
    for rank in range(1, nearest.shape[1]):
        is_eligible = (distances[:, rank] <= boundary_ratio * distances[:, 0]) & (
            is_selected.sum(axis=1) < max_replicas
        )
        row_idx, selected_rank = np.nonzero(is_selected & is_eligible[:, None])
        candidates = graph.centroids[nearest[row_idx, rank]]
        selected = graph.centroids[nearest[row_idx, selected_rank]]
        centroid_distances = np.linalg.norm(candidates - selected, axis=1)
        is_eligible[row_idx[centroid_distances < distances[row_idx, rank]]] = False
        is_selected[:, rank] = is_eligible
    return is_selected


def _replicate_to_cells(df: DataFrame, lists_per_cell: int) -> DataFrame:
    """Explode to one row per ``cell`` that a row's ``lists`` map to, keeping only that cell's lists."""

    def get_cell_id(list_id: Column) -> Column:
        return F.floor(list_id / lists_per_cell)

    exploded = df.withColumn(
        "cell", F.explode(F.array_distinct(F.transform("lists", get_cell_id)))
    )
    return exploded.withColumn(
        "lists",
        F.filter("lists", lambda list_id: get_cell_id(list_id) == F.col("cell")),
    )


def _scan_lists(entries: pa.Table, probes: pa.Table, k: int) -> pa.Table:
    """Score each list in a cell against the queries that probe it."""
    entry_vectors, query_vectors = (
        ragged.to_matrix(table["embedding"]).astype(float)
        for table in (entries, probes)
    )
    entry_ids, query_ids, query_keys = map(
        np.asarray, (entries["vec_id"], probes["query_id"], probes["query"])
    )
    entries_by_list = _group_rows_by_list(entries)
    hits = [(query_keys[:0], entry_ids[:0], np.zeros(0))]
    for list_id, query_rows in _group_rows_by_list(probes).items():
        if (entry_rows := entries_by_list.get(list_id)) is not None:
            query_idx, entry_idx, costs = _find_top_k(
                query_vectors[query_rows],
                query_ids[query_rows],
                entry_vectors[entry_rows],
                entry_ids[entry_rows],
                k,
            )
            hits.append(
                (
                    query_keys[query_rows[query_idx]],
                    entry_ids[entry_rows[entry_idx]],
                    costs,
                )
            )
    return top_k_hits(*map(np.concatenate, zip(*hits)), k)


def _group_rows_by_list(table: pa.Table) -> dict[int, np.ndarray]:
    list_ids, sizes = ragged.from_list_array(table["lists"])
    unique_ids, counts = np.unique(list_ids, return_counts=True)
    return dict(
        zip(
            unique_ids.tolist(),
            np.split(
                ragged.row_indices(sizes)[np.argsort(list_ids)], np.cumsum(counts)
            ),
        )
    )


def _find_top_k(
    query_vectors: np.ndarray,
    query_ids: np.ndarray,
    entry_vectors: np.ndarray,
    entry_ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, entry indices and negated inner products of each query's top ``k``.

    The matrix product only selects candidates, because its rounding depends on row position. Candidates
    are rescored component by component so that identical vectors tie exactly in every task.
    """
    entry_vectors = entry_vectors.astype(float)
    hits = []
    # Over-fetch, since candidates with a duplicate id may collapse into a single hit.
    n_candidates = min(
        k + len(entry_ids) - len(np.unique(entry_ids)), len(entry_vectors)
    )
    for row_slice in ragged.slice_by_weight(
        np.full(len(query_vectors), len(entry_vectors)), _SCORE_BATCH_SIZE
    ):
        is_not_self = query_ids[row_slice, None] != entry_ids
        approx_costs = np.where(
            is_not_self, -query_vectors[row_slice] @ entry_vectors.T, np.inf
        )
        tolerance = (
            _ROUNDING_TOLERANCE
            * np.abs(query_vectors[row_slice]).sum(axis=1)
            * np.abs(entry_vectors).max()
        )
        threshold = (
            np.partition(approx_costs, n_candidates - 1)[:, n_candidates - 1]
            + tolerance
        )
        query_idx, entry_idx = np.nonzero(
            is_not_self & (approx_costs <= threshold[:, None])
        )
        query_idx = query_idx + row_slice.start
        exact_costs = np.zeros(len(entry_idx))
        for query_component, entry_component in zip(query_vectors.T, entry_vectors.T):
            exact_costs -= query_component[query_idx] * entry_component[entry_idx]
        top_idx = top_k_indices(query_idx, entry_ids[entry_idx], exact_costs, k)
        hits.append((query_idx[top_idx], entry_idx[top_idx], exact_costs[top_idx]))
    return tuple(map(np.concatenate, zip(*hits)))
