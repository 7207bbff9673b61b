"""Find near-duplicate groups by LSH banding of SetSketch registers, verified on the full shingle sets.

1. Sketch every text, and collapse texts with identical shingle sets into one *node*.
2. Bucket the nodes that match on a band of registers. Buckets with the same smallest node are merged
   into a *candidate bucket* (the ``crowd`` column), so each node appears only a few times rather than
   once per band or candidate pair.
3. Pack or split candidate buckets into size-bounded tiles. Each task estimates and verifies similarity
   and returns one edge per node. This resolves every bucket that fits in a tile.
4. Larger buckets may still contain several groups. Counting the shingles each node shares with other
   groups rules out further edges for most nodes. The rest are compared with the bucket's most likely
   matches first, and any that remain unresolved are then compared pairwise, tile by tile.

Every pair in a bucket is accounted for, without ever shuffling a list of candidate pairs.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftlens.llm import ragged, setsketch
from draftlens.llm.components import find_connected_components
from draftlens.llm.frames import (
    group_round_robin,
    choose_group_count,
    valid_text,
    with_text_columns,
)
from draftlens.llm.shingles import SimilarityConfig, merge_groups_in_tile, shingle_sets
from draftlens.operators.joins import broadcast_if_small, lookup_join
from draftlens.sources.scratch import materialize

TILE_BYTES = 3 << 19
# Per-node overhead added to the text size in bytes, so a tile is bounded in both text and word count.
_NODE_BYTES = 3 << 10
_LIKELIEST_PARTNERS = 128


def near_duplicate_groups(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    ``component_id`` is the smallest id in the row's connected component of similar ``text`` values, and
    a row is kept if it has that id. ``tile_bytes`` limits per-task memory and does not affect the result.

    Texts are compared in full, regardless of length. Null texts and texts without words never match.
    Rows with duplicate ids are each evaluated on their own text. Null ids sort last, so a component's
    id is null only if all its ids are. Other columns are ignored; empty input gives empty output.
    """
    return _with_group_representatives(docs, rule, tile_bytes).select(
        "row.doc_id",
        "n_shingles",
        F.col("leader.doc_id").alias("component_id"),
        F.col("row.doc_id").eqNullSafe(F.col("leader.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, preserving all columns.

    The row with the smallest id is kept, with ties broken by smallest hash.
    """
    duplicate_keys = broadcast_if_small(
        _with_group_representatives(docs, rule, tile_bytes)
        .groupBy("row", (F.col("row") == F.col("leader")).alias("leads"))
        .count()
        .filter(~F.col("leads") | (F.col("count") > 1))
        .drop("count")
    )
    rows = docs.select(_row_key(), F.struct("*").alias("doc"))
    deduplicated = (
        lookup_join(rows, duplicate_keys.filter("leads"), ["row"], "left_semi")
        .groupBy("row")
        .agg(F.min_by("doc", F.xxhash64(F.col("doc").cast("string"))).alias("doc"))
    )
    return (
        lookup_join(rows, duplicate_keys, ["row"], "left_anti")
        .unionByName(deduplicated)
        .select("doc.*")
    )


def _row_key() -> Column:
    """Build a composite key of id and text hash that sorts by id with nulls last."""
    text_hash = F.xxhash64(F.col("text").cast("string")).alias("version")
    return F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", text_hash).alias(
        "row"
    )


def _with_group_representatives(
    docs: DataFrame, rule: SimilarityConfig, tile_bytes: int
) -> DataFrame:
    """Return each ``row`` key with its ``n_shingles`` and its group's smallest key as ``leader``."""
    rows = docs.select(_row_key(), valid_text("text"))
    sketches = materialize(_compute_sketches(rows, rule))
    nodes = materialize(
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("digest", "n_shingles")
        .agg(
            F.min("row").alias("row"),
            *(F.max(name).alias(name) for name in ("registers", "weight"))
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    buckets = materialize(_build_candidate_buckets(nodes, rule, tile_bytes))
    candidates = broadcast_if_small(
        nodes.join(buckets, "node", "left_semi").select("row", "node")
    )
    texts = materialize(
        lookup_join(rows, candidates, ["row"]).select("node", "text").distinct()
    )

    roots = find_connected_components(
        _links(_assign_initial_tiles(buckets, tile_bytes), texts, rule)
    )
    roots = _link_large_buckets(
        buckets.filter(F.col("blocks") > 1), roots, texts, rule, tile_bytes
    )

    grouped = nodes.select("node", "digest", "row").join(roots, "node", "left")
    grouped = grouped.select("digest", "row", F.coalesce("root", "node").alias("group"))
    representatives = grouped.groupBy("group").agg(F.min("row").alias("leader"))
    representative_by_digest = lookup_join(grouped, representatives, ["group"]).select(
        "digest", "leader"
    )
    return lookup_join(sketches, representative_by_digest, ["digest"], "left").select(
        "row", "n_shingles", F.coalesce("leader", "row").alias("leader")
    )


def _compute_sketches(rows: DataFrame, rule: SimilarityConfig) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> list:
        shingles, sizes = shingle_sets(texts, rule.shingle_words)
        digests = [
            xxhash.xxh3_128_digest(part)
            for part in np.split(shingles, ragged.offsets(sizes)[1:-1])
        ]
        return [
            sizes,
            digests,
            [
                row.tobytes()
                for row in setsketch.compute_sketches(shingles, sizes, rule.registers)
            ],
        ]

    schema = "n_shingles long, digest binary, registers binary"
    weighted_rows = rows.withColumn(
        "weight", F.octet_length("text").cast("long") + _NODE_BYTES
    )
    return with_text_columns(weighted_rows, ["text"], sketch_batch, schema).drop("text")


def _build_candidate_buckets(
    nodes: DataFrame, rule: SimilarityConfig, tile_bytes: int
) -> DataFrame:
    """Return a row per candidate bucket and ``node``, with the node's ``weight`` and bucket size in ``blocks``."""
    band_bytes = 2 * rule.band_registers
    starts = range(1, rule.bands * band_bytes, band_bytes)
    band_hashes = [
        F.xxhash64(F.lit(start), F.substring("registers", start, band_bytes))
        for start in starts
    ]
    assignments = nodes.select("node", F.explode(F.array(*band_hashes)).alias("bucket"))
    band_buckets = (
        assignments.groupBy("bucket")
        .agg(F.min("node").alias("crowd"), F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    members = (
        lookup_join(assignments, band_buckets, ["bucket"])
        .select("crowd", "node")
        .distinct()
    )
    members = materialize(members.join(nodes.select("node", "weight"), "node"))
    block_counts = members.groupBy("crowd").agg(
        F.ceil(F.sum("weight") / tile_bytes).alias("blocks")
    )
    return lookup_join(members, block_counts, ["crowd"])


def _block(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("crowd", "node"), F.col(block_count_col))


def _assign_initial_tiles(buckets: DataFrame, tile_bytes: int) -> DataFrame:
    """Pack small buckets into shared tiles. A large bucket gets a tile per block, each with its smallest node."""
    is_small = F.col("blocks") == 1
    small_bytes = buckets.filter(is_small).agg(F.sum("weight")).first()[0] or 0
    shared_tile = F.pmod(
        F.xxhash64("crowd"), F.lit(choose_group_count(buckets, small_bytes, tile_bytes))
    )
    tile_offset = F.shiftright(F.hash("crowd"), 1)
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    node_blocks = F.when(F.col("node") == F.col("crowd"), all_blocks).otherwise(
        F.array(_block("blocks"))
    )
    return buckets.withColumn("block", F.explode(node_blocks)).select(
        F.when(is_small, shared_tile)
        .otherwise(tile_offset + F.col("block"))
        .cast("int")
        .alias("tile"),
        "node",
        F.col("node").alias("group"),
    )


def _links(tiles: DataFrame, texts: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return enough edges to connect all groups with a verified match within each tile."""

    def find_edges(tile: pa.Table) -> pa.Table:
        groups = np.asarray(tile["group"])
        roots = merge_groups_in_tile(tile["text"].combine_chunks(), groups, rule)
        groups, first_idx = np.unique(groups, return_index=True)
        return pa.table({"node": groups, "root": roots[first_idx]}).filter(
            groups != roots[first_idx]
        )

    tiled_texts = lookup_join(texts, broadcast_if_small(tiles), ["node"])
    return group_round_robin(tiled_texts, "tile").applyInArrow(
        find_edges, "node long, root long"
    )


def _link_large_buckets(
    buckets: DataFrame,
    roots: DataFrame,
    texts: DataFrame,
    rule: SimilarityConfig,
    tile_bytes: int,
) -> DataFrame:
    """Add cross-block edges. Each pass compares selected *hub* nodes with their whole bucket, then removes them."""
    members = _find_unresolved_buckets(buckets.drop("blocks"), roots)
    if not members.count():
        return roots
    members = _with_shared_shingles(members, texts, rule)
    for select_hubs in (_select_likely_matches, _exclude_largest_group):
        members = _prune_unmatchable_nodes(members, rule)
        if not _exclude_largest_group(members).count():
            break
        hubs = select_hubs(members).select("crowd", "node", F.lit(True).alias("is_hub"))
        members = materialize(
            members.join(hubs, ["crowd", "node"], "left").fillna({"is_hub": False})
        )
        roots = find_connected_components(
            roots.union(_links(_hub_tiles(members, tile_bytes), texts, rule))
        )
        members = _find_unresolved_buckets(
            members.filter(~F.col("is_hub")).drop("is_hub"), roots
        )
    return roots


def _find_unresolved_buckets(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members of buckets with more than one ``group``, re-keyed and merged by largest group."""
    members = (
        members.join(roots, "node", "left")
        .withColumn("group", F.coalesce("root", "node"))
        .drop("root")
    )
    unresolved = (
        members.groupBy("crowd", "group")
        .count()
        .groupBy("crowd")
        .agg(
            F.max(F.struct("count", "group"))["group"].alias("largest"),
            F.count("*").alias("groups"),
        )
        .filter(F.col("groups") > 1)
    )
    merged = lookup_join(members, unresolved, ["crowd"]).withColumn(
        "crowd", F.col("largest")
    )
    return materialize(merged.select(*members.columns).distinct())


def _is_outside_largest_group() -> Column:
    return F.col("group") != F.col("crowd")


def _exclude_largest_group(members: DataFrame) -> DataFrame:
    return members.filter(_is_outside_largest_group())


def _select_likely_matches(members: DataFrame) -> DataFrame:
    """Select the node closest to its bucket's shared template (fewest ``own`` shingles) per hash partition."""
    partitions = members.groupBy(
        "crowd",
        _is_outside_largest_group(),
        F.pmod(F.xxhash64("node"), F.lit(_LIKELIEST_PARTNERS)),
    )
    return partitions.agg(F.min(F.struct("own", "node"))["node"].alias("node"))


def _with_shared_shingles(
    members: DataFrame, texts: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Add per-node counts of shingles found in other groups (``shared``) and only in its group (``own``)."""

    def shingle_batch(texts: pa.Array) -> list[pa.Array]:
        shingles, sizes = shingle_sets(texts, rule.shingle_words)
        return [ragged.to_list_array(shingles.view(np.int64), sizes)]

    nodes = texts.join(
        broadcast_if_small(members.select("node", "group").distinct()), "node"
    )
    shingles = with_text_columns(nodes, ["text"], shingle_batch, "shingles array<long>")
    shingles = shingles.select(
        "node", "group", F.explode_outer("shingles").alias("shingle")
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("group") < F.max("group")).alias("is_common")
    )
    counts = (
        lookup_join(
            shingles,
            broadcast_if_small(shingle_flags.filter("is_common")),
            ["shingle"],
            "left",
        )
        .groupBy("node")
        .agg(
            F.count("is_common").alias("shared"),
            F.count_if(F.isnull("is_common")).alias("own"),
        )
    )
    return members.join(counts, "node")


def _prune_unmatchable_nodes(members: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Drop nodes whose Jaccard upper bound rules out a match with any other group in their bucket.

    A cross-group pair's intersection is at most one node's ``shared`` shingles, and its union also has
    both nodes' ``own`` shingles. This prunes, in linear time, buckets that share only a boilerplate phrase.
    """

    def can_match(min_partner_own: Column | int) -> Column:
        return 100 * F.col("shared") >= rule.percent * (
            F.col("shared") + F.col("own") + min_partner_own
        )

    members = members.filter(can_match(0))
    min_own_counts = members.groupBy("crowd").agg(
        F.min("own").alias("of_all"),
        F.min(F.when(_is_outside_largest_group(), F.col("own"))).alias("of_outsiders"),
    )
    min_partner_own = F.when(_is_outside_largest_group(), F.col("of_all")).otherwise(
        F.col("of_outsiders")
    )
    candidates = lookup_join(members, min_own_counts, ["crowd"]).filter(
        can_match(min_partner_own)
    )
    return materialize(candidates.select(*members.columns))


def _hub_tiles(members: DataFrame, tile_bytes: int) -> DataFrame:
    """Build tiles that pair each block of hub nodes with every block in the same bucket."""
    is_hub = F.col("is_hub")
    block_counts = members.groupBy("crowd").agg(
        F.ceil(F.sum(F.when(is_hub, F.col("weight")).otherwise(0)) / tile_bytes).alias(
            "hub_blocks"
        ),
        F.ceil(F.sum(F.when(is_hub, 0).otherwise(F.col("weight"))) / tile_bytes).alias(
            "other_blocks"
        ),
    )
    block = F.when(is_hub, _block("hub_blocks")).otherwise(
        F.col("hub_blocks") + _block("other_blocks")
    )
    n_partners = F.col("hub_blocks") + F.when(is_hub, F.col("other_blocks")).otherwise(
        0
    )
    return (
        lookup_join(members, block_counts.filter(F.col("hub_blocks") > 0), ["crowd"])
        .select(
            "*",
            block.alias("block"),
            F.explode(F.sequence(F.lit(0), n_partners - 1)).alias("partner"),
        )
        .select(
            F.hash(
                "crowd", F.least("block", "partner"), F.greatest("block", "partner")
            ).alias("tile"),
            "node",
            "group",
        )
    )
