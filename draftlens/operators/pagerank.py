"""Weighted PageRank for many undirected graphs at once."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.operators.joins import lookup_join
from draftlens.sources.scratch import truncate_lineage, materialize

DAMPING = 0.85
# Convergence threshold on the maximum relative change in rank.
_TOLERANCE = 1e-7
_NODE = ["graph", "node"]


def pagerank(edges: DataFrame) -> DataFrame:
    """Compute the degree (``partners``) and ``rank`` per ``graph`` and ``node``.

    ``edges`` has one row per pair, with string columns ``graph``, ``a`` and ``b`` and a positive
    ``weight``. Each iteration updates all graphs together with one join and one aggregation. Ranks
    sum to 1 per graph.
    """
    both_directions = F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "partner")
    directed_edges = materialize(edges.select("graph", "weight", both_directions))
    nodes = directed_edges.groupBy(*_NODE).agg(
        F.count("*").alias("partners"), F.sum("weight").alias("total")
    )
    uniform_ranks = nodes.groupBy("graph").agg((1 / F.count("*")).alias("even"))
    state = materialize(
        lookup_join(nodes, uniform_ranks, ["graph"]).withColumn("rank", F.col("even"))
    )
    new_rank = (1 - DAMPING) * F.col("even") + DAMPING * F.col("inflow")
    max_relative_change = F.max(
        F.abs(F.col("rank") - F.col("previous")) / F.col("rank")
    )
    for iteration in count():
        contributions = (
            lookup_join(directed_edges, state, _NODE)
            .groupBy("graph", F.col("partner").alias("node"))
            .agg(
                F.sum(F.col("rank") * F.col("weight") / F.col("total")).alias("inflow")
            )
        )
        updated_state = state.join(contributions, _NODE).withColumns(
            {"previous": F.col("rank"), "rank": new_rank}
        )
        state = truncate_lineage(updated_state.drop("inflow"), iteration)
        if (state.agg(max_relative_change).first()[0] or 0) <= _TOLERANCE:
            break
    return state.select(*_NODE, "partners", "rank")
