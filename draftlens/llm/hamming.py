"""Exact k-NN search over binary codes by incremental multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Each code is split into ``m`` segments, with one hash table per segment. Codes that differ in fewer than
``m * (r + 1)`` bits differ in at most ``r`` bits of some segment. Probing all tables within radius
``r`` therefore finds every code that close, and a query is complete once its k-th verified distance
is below that bound. The remaining queries continue with a larger radius.

Each table is partitioned into cells by segment prefix. A query is replicated only to the cells
within its radius, where the remaining radius is used to probe the suffix bits.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from draftlens.llm import ragged, search
from draftlens.llm.search import top_k_hits, top_k_indices
from draftlens.sources.scratch import checkpoint, truncate_lineage, materialize

_MIN_PREFIX_BITS = 2
_MAX_SUFFIX_BITS = 16
_MIN_SEGMENT_BITS = 8
_INITIAL_PROBES = 300
_CANDIDATE_BATCH_SIZE = 1 << 19
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, distance int"


@dataclass(frozen=True)
class _SegmentLayout:
    """Layout that splits codes into segments of about ``log2(rows)`` bits to keep buckets small."""

    bits: int
    rows: int

    @property
    def widths(self) -> list[int]:
        n_segments = -(
            -self.bits // max((self.rows - 1).bit_length(), _MIN_SEGMENT_BITS)
        )
        return [
            len(range(segment, self.bits, n_segments)) for segment in range(n_segments)
        ]

    @property
    def prefix_bits(self) -> int:
        return max(self.widths[0] - _MAX_SUFFIX_BITS, _MIN_PREFIX_BITS)

    def segments(self, codes: ragged.ArrowColumn) -> np.ndarray:
        """Return each code's segment values. Bits are assigned round-robin, as adjacent bits may correlate."""
        data = np.frombuffer(b"".join(np.asarray(codes)), np.uint8).reshape(
            len(codes), self.bits // 8
        )
        bits = np.unpackbits(data, axis=1)
        n_segments = len(self.widths)
        values = [
            bits[:, i::n_segments] @ (1 << np.arange(width))
            for i, width in enumerate(self.widths)
        ]
        return np.column_stack(values)

    def cells(self, codes: ragged.ArrowColumn) -> np.ndarray:
        """Return each code's cell id in each table: the segment index followed by its prefix bits."""
        prefixes = self.segments(codes) >> (np.array(self.widths) - self.prefix_bits)
        return (np.arange(len(self.widths)) << self.prefix_bits) | prefixes

    def radius_steps(self) -> list[range]:
        """Return the radii to search in each Spark step. The first batches all radii that need few probes."""
        width = self.widths[0]
        probe_counts = np.cumsum([comb(width, radius) for radius in range(width + 1)])
        n_initial = int(np.searchsorted(probe_counts, _INITIAL_PROBES, "right"))
        return [
            range(n_initial),
            *(range(radius, radius + 1) for radius in range(n_initial, width + 1)),
        ]


def binarize_embeddings(vectors: DataFrame) -> DataFrame:
    """Return the ``vec_id`` and binary ``code`` of each ``embedding``: one bit per component, 1 if positive.

    Rows with a null id or a null, zero or non-finite vector are dropped.
    """

    @F.arrow_udf("binary")
    def pack_sign_bits(embeddings: pa.Array) -> pa.Array:
        components, sizes = ragged.from_list_array(embeddings)
        code_sizes = -(-sizes // 8)
        bits = np.zeros(8 * code_sizes.sum(), bool)
        bits[ragged.concat_ranges(8 * ragged.offsets(code_sizes)[:-1], sizes)] = (
            components > 0
        )
        return ragged.to_binary_array(np.packbits(bits), code_sizes)

    return search.filter_valid_vectors(vectors).select(
        "vec_id", pack_sign_bits("embedding").alias("code")
    )


def find_nearest_codes(
    codes: DataFrame,
    queries: DataFrame,
    k: int,
    max_block_entries: int = 4 * search.MAX_BLOCK_ENTRIES,
    max_block_queries: int = 4 * search.MAX_BLOCK_QUERIES,
) -> DataFrame:
    """Return each query's ``k`` nearest codes as ``query_id``, ``rank``, ``vec_id`` and Hamming ``distance``.

    Both inputs need a ``vec_id`` and a binary ``code``; other columns are ignored. Ties are broken by
    smallest id, and a query never matches its own id. If there are fewer than ``k`` candidates, all
    are returned. The block sizes limit per-task memory and do not affect the result.

    Null ids, null or empty codes, and codes that are not of the most common length are excluded.
    Duplicate rows count once; distinct codes that share an id are treated separately on both sides.
    If either input is empty, the result is empty.
    """
    code_size = search.most_common_size(
        _filter_valid_codes(codes, F.length("code") > 0), F.length("code")
    )
    if not code_size:
        return codes.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    codes, queries = (
        _filter_valid_codes(df, F.length("code") == code_size)
        for df in (codes, queries)
    )
    codes = checkpoint(search.drop_excess_duplicates(codes, "code", k).distinct())
    layout = _SegmentLayout(8 * code_size, codes.count())
    entries = materialize(_replicate_to_cells(codes, layout, radius=0))
    partition_counts = checkpoint(
        search.count_cell_partitions(entries, max_block_entries)
    )

    empty_hits = F.array().cast("array<struct<cost: double, vec_id: long>>")
    pending = checkpoint(
        search.assign_query_ids(queries, "code").withColumn("hits", empty_hits)
    )
    kth_distance = F.coalesce(
        F.get("hits", k - 1)["cost"].cast("int"), F.lit(layout.bits)
    )
    completed = pending.limit(0)
    for step, radii in enumerate(layout.radius_steps()):
        active_queries = pending.select(
            "query", "query_id", "code", kth_distance.alias("bound")
        )
        probe_fn = partial(_probe_cell, layout=layout, radii=radii, k=k)
        probes = _replicate_to_cells(active_queries, layout, radii[-1])
        new_hits = search.search_cells(
            entries, partition_counts, probes, probe_fn, max_block_queries
        )
        hits = search.merge_hits(new_hits.union(pending.select("query", "hits")), k)
        state = truncate_lineage(pending.drop("hits").join(hits, "query"), step)
        is_complete = kth_distance < len(layout.widths) * radii.stop
        completed = completed.unionByName(state.filter(is_complete))
        pending = state.filter(~is_complete)
        if not pending.count():
            break
    return (
        search.rank_hits(completed)
        .withColumn("distance", F.col("cost").cast("int"))
        .drop("cost")
    )


def _filter_valid_codes(df: DataFrame, has_valid_length: Column) -> DataFrame:
    valid_df = df.filter(F.col("vec_id").isNotNull() & has_valid_length)
    return valid_df.select(F.col("vec_id").cast("long"), "code")


def _generate_bit_masks(
    n_bits: int, min_set_bits: int, max_set_bits: int
) -> np.ndarray:
    """Return all masks of width ``n_bits`` with a popcount from ``min_set_bits`` to ``max_set_bits``."""
    popcounts = np.bitwise_count(np.arange(1 << n_bits)).astype(np.int8)
    return np.flatnonzero((popcounts >= min_set_bits) & (popcounts <= max_set_bits))


def _replicate_to_cells(
    df: DataFrame, layout: _SegmentLayout, radius: int
) -> DataFrame:
    """Replicate each row to every ``cell`` whose prefix is within ``radius`` bits of its own."""

    def replicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        masks = _generate_bit_masks(layout.prefix_bits, 0, radius)
        n_copies = len(layout.widths) * len(masks)
        for batch in batches:
            for chunk in ragged.slice_by_weight(
                np.full(len(batch), n_copies), _CANDIDATE_BATCH_SIZE
            ):
                cells = layout.cells(batch["code"][chunk])[:, :, None] ^ masks
                replicated = batch[chunk].take(np.arange(cells.size) // n_copies)
                yield replicated.append_column("cell", pa.array(cells.ravel()))

    return df.mapInArrow(
        replicate_batches, StructType([*df.schema, StructField("cell", LongType())])
    )


def _probe_cell(
    entries: pa.Table, probes: pa.Table, layout: _SegmentLayout, radii: range, k: int
) -> pa.Table:
    """Return each query's top ``k`` hits by full distance among entries with a segment distance in ``radii``."""
    segment = entries["cell"][0].as_py() >> layout.prefix_bits
    entry_keys = layout.segments(entries["code"])
    query_keys = layout.segments(probes["code"])
    vec_id, query_id, bound = map(
        np.asarray, (entries["vec_id"], probes["query_id"], probes["bound"])
    )
    suffix_bits = layout.widths[segment] - layout.prefix_bits
    hit_batches = [np.zeros((3, 0), np.int64)]
    for probe_idx, entry_idx in _find_candidates(
        entry_keys[:, segment], query_keys[:, segment], suffix_bits, radii
    ):
        distance = np.bitwise_count(query_keys[probe_idx] ^ entry_keys[entry_idx]).sum(
            axis=1, dtype=np.int64
        )
        is_hit = (distance <= bound[probe_idx]) & (
            vec_id[entry_idx] != query_id[probe_idx]
        )
        hits = np.stack(
            (probe_idx[is_hit], vec_id[entry_idx[is_hit]], distance[is_hit])
        )
        hit_batches.append(hits[:, top_k_indices(*hits, k)])
    probe_idx, hit_id, distance = np.hstack(hit_batches)
    return top_k_hits(np.asarray(probes["query"])[probe_idx], hit_id, distance, k)


def _find_candidates(
    entry_keys: np.ndarray, query_keys: np.ndarray, suffix_bits: int, radii: range
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (query, entry) indices whose key distance is in ``radii``, using bucket lookups."""
    suffix_mask = (1 << suffix_bits) - 1
    bucket_order = np.argsort(entry_keys & suffix_mask)
    bucket_sizes = np.bincount(entry_keys & suffix_mask, minlength=suffix_mask + 1)
    bucket_starts = ragged.offsets(bucket_sizes)
    prefix_distances = np.bitwise_count((query_keys ^ entry_keys[0]) >> suffix_bits)
    for prefix_distance in np.unique(prefix_distances).tolist():
        masks = _generate_bit_masks(
            suffix_bits, radii[0] - prefix_distance, radii[-1] - prefix_distance
        )
        query_idx = np.flatnonzero(prefix_distances == prefix_distance)
        for batch in ragged.slice_by_weight(
            np.full(len(query_idx), len(masks)), _CANDIDATE_BATCH_SIZE
        ):
            buckets = (
                (query_keys[query_idx[batch], None] & suffix_mask) ^ masks
            ).ravel()
            probe_idx = np.repeat(query_idx[batch], len(masks))
            sizes = bucket_sizes[buckets]
            for chunk in ragged.slice_by_weight(sizes, _CANDIDATE_BATCH_SIZE):
                entry_idx = bucket_order[
                    ragged.concat_ranges(bucket_starts[buckets[chunk]], sizes[chunk])
                ]
                yield np.repeat(probe_idx[chunk], sizes[chunk]), entry_idx
