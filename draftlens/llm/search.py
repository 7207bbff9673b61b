"""Shared utilities for both search implementations: blocked cogroup search and top-k hit merging."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftlens.llm import ragged
from draftlens.operators.joins import broadcast_if_small, lookup_join

MAX_BLOCK_ENTRIES = 1 << 16
MAX_BLOCK_QUERIES = 1 << 14
HITS_SCHEMA = "query long, hits array<struct<cost: double, vec_id: long>>"
_COPY_SALTS = 1024


def assign_query_ids(queries: DataFrame, value_col: str) -> DataFrame:
    """Deduplicate queries and assign each a unique ``query`` id. Materialize the result before use."""
    distinct = queries.select(F.col("vec_id").alias("query_id"), value_col).distinct()
    return distinct.withColumn("query", F.monotonically_increasing_id())


def drop_excess_duplicates(entries: DataFrame, value_col: str, k: int) -> DataFrame:
    """Drop entries that have at least ``k + 1`` exact duplicates with smaller ids.

    Ties are broken by the smaller id and a query excludes only itself, so these entries can never
    appear in a result. Dropping them makes a heavily skewed value as cheap to search as any other.
    """
    hashed = entries.withColumns(
        {"high": F.xxhash64(value_col), "low": F.xxhash64(F.lit(1), value_col)}
    )
    keys, max_copies = ["high", "low"], k + 1
    hot_keys = (
        hashed.groupBy(*keys).count().filter(F.col("count") > max_copies).select(*keys)
    )
    id_cutoffs = (
        lookup_join(hashed.select(*keys, "vec_id"), hot_keys, keys, "left_semi")
        .groupBy(*keys, F.pmod(F.xxhash64("vec_id"), F.lit(_COPY_SALTS)))
        .agg(F.slice(F.sort_array(F.collect_set("vec_id")), 1, max_copies).alias("ids"))
        .groupBy(*keys)
        .agg(
            F.get(F.sort_array(F.flatten(F.collect_list("ids"))), max_copies - 1).alias(
                "last_useful"
            )
        )
    )
    joined = lookup_join(hashed, broadcast_if_small(id_cutoffs), keys, "left")
    return joined.filter(F.col("vec_id") <= F.coalesce("last_useful", "vec_id")).select(
        *entries.columns
    )


def count_cell_partitions(entries: DataFrame, max_entries: int) -> DataFrame:
    """Return the number of entry partitions (``parts``) for each non-empty ``cell``."""
    return entries.groupBy("cell").agg(
        F.ceil(F.count("*") / max_entries).alias("parts")
    )


def search_cells(
    entries: DataFrame,
    partition_counts: DataFrame,
    probes: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    max_queries: int,
) -> DataFrame:
    """Apply ``search_fn`` to the entries and probes of each ``cell``, returning ``HITS_SCHEMA`` rows.

    Large or frequently probed cells are split into entry partitions and probe blocks.
    ``search_fn`` is called once for each combination of partition and block.
    """
    block_counts = probes.groupBy("cell").agg(
        F.ceil(F.count("*") / max_queries).alias("blocks")
    )
    grid = broadcast_if_small(block_counts.join(partition_counts, "cell"))

    def salt_and_replicate(
        df: DataFrame, key: str, salt_col: str, replica_col: str
    ) -> DataFrame:
        salted = df.join(grid, "cell").withColumn(
            salt_col, F.pmod(F.xxhash64(key), F.col(f"{salt_col}s"))
        )
        return salted.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1))
        )

    def search_block(entries: pa.Table, probes: pa.Table) -> pa.Table:
        if len(entries) and len(probes):
            return search_fn(entries, probes)
        return top_k_hits(*np.zeros((3, 0), np.int64), k=0)

    keys = ["cell", "part", "block"]
    entry_groups = (
        salt_and_replicate(entries, "vec_id", "part", "block")
        .drop("parts", "blocks")
        .groupBy(*keys)
    )
    probe_groups = (
        salt_and_replicate(probes, "query", "block", "part")
        .drop("parts", "blocks")
        .groupBy(*keys)
    )
    return entry_groups.cogroup(probe_groups).applyInArrow(search_block, HITS_SCHEMA)


def top_k_indices(
    query: np.ndarray, vec_id: np.ndarray, cost: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's ``k`` lowest-cost distinct hits, in rank order. Runs in a task."""
    order = np.lexsort((vec_id, cost, query))
    order = order[ragged.run_starts(query[order], cost[order], vec_id[order])]
    return order[
        ragged.concat_ranges(0, ragged.run_lengths(ragged.run_starts(query[order]))) < k
    ]


def top_k_hits(
    query: np.ndarray, vec_id: np.ndarray, cost: np.ndarray, k: int
) -> pa.Table:
    """Return the candidates selected by ``top_k_indices`` as a ``HITS_SCHEMA`` table. Runs in a task."""
    indices = top_k_indices(query, vec_id, cost, k)
    is_first = ragged.run_starts(query[indices])
    hits = pa.StructArray.from_arrays(
        [cost[indices].astype(float), vec_id[indices]], ["cost", "vec_id"]
    )
    hits_per_query = ragged.to_list_array(hits, ragged.run_lengths(is_first))
    return pa.table({"query": query[indices][is_first], "hits": hits_per_query})


def merge_hits(hits: DataFrame, k: int) -> DataFrame:
    """Merge partial results of at most ``k`` hits each into each query's ``k`` lowest-cost distinct hits."""
    merged = hits.groupBy("query").agg(
        F.sort_array(F.flatten(F.collect_list("hits"))).alias("hits")
    )
    distinct = F.filter(
        "hits", lambda hit, index: ~hit.eqNullSafe(F.get("hits", index - 1))
    )
    return merged.select("query", F.slice(distinct, 1, k).alias("hits"))


def rank_hits(results: DataFrame) -> DataFrame:
    """Explode results into one row per hit: ``query_id``, 1-based ``rank``, ``vec_id`` and ``cost``."""
    hits = results.select("query_id", F.posexplode("hits").alias("index", "hit"))
    return hits.select(
        "query_id", (F.col("index") + 1).alias("rank"), "hit.vec_id", "hit.cost"
    )


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for rows with a non-null id and a finite, non-zero vector."""
    min_value = F.array_min("embedding")
    max_value = F.array_max("embedding")
    # Spark orders NaN above infinity, so the upper bound also excludes NaN.
    is_finite = (
        (min_value > float("-inf"))
        & (max_value < float("inf"))
        & ~F.exists("embedding", F.isnull)
    )
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & ((min_value != 0) | (max_value != 0))
    )
    return df.filter(is_valid).select(F.col("vec_id").cast("long"), "embedding")


def most_common_size(df: DataFrame, size: Column) -> int:
    """Return the most frequent ``size``, preferring the larger on ties, or 0 for empty input."""
    counts = df.groupBy(size.alias("size")).count()
    return counts.agg(F.max(F.struct("count", "size"))["size"]).first()[0] or 0
