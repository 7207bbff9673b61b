"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.operators.joins import lookup_join
from draftlens.sources.scratch import truncate_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with a representative node of its ``component``.

    ``edges`` holds undirected edges with endpoints ``a`` and ``b``. Each iteration merges a node
    into the node with the lowest hash among itself and its neighbours. The graph shrinks by a
    constant fraction each time, so even a path graph needs only O(log n) iterations. The edges of a
    high-degree node are partially aggregated before the shuffle.
    """
    mappings = []
    for iteration in count():
        mapping = truncate_lineage(_choose_targets(edges, iteration), iteration)
        mappings.append(mapping)
        edges = truncate_lineage(_contract_edges(edges, mapping), iteration)
        if edges.isEmpty():
            break
    # Compose the mappings in reverse order so the smallest tables are joined first.
    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined_df = lookup_join(
            mapping, labels.toDF("target", "final"), ["target"], "left"
        )
        labels = joined_df.select("node", F.coalesce("final", "target").alias("target"))
    return labels.toDF("node", "component")


def _choose_targets(edges: DataFrame, iteration: int) -> DataFrame:
    endpoints = [
        F.struct(
            F.xxhash64(F.lit(iteration), name).alias("lot"), F.col(name).alias("id")
        )
        for name in "ab"
    ]
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*endpoints).alias("choice"),
        )
        .groupBy("node")
        .agg(F.min("choice")["id"].alias("target"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges = lookup_join(
            edges, mapping.toDF(endpoint, f"new_{endpoint}"), [endpoint]
        )
    return (
        edges.filter(F.col("new_a") != F.col("new_b"))
        .select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        .distinct()
    )
