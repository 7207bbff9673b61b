"""Graph analysis of two networks: teams linked by games, and champions linked by lineups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.analysis.synergy import count_champion_sets
from draftlens.operators.components import connected_components
from draftlens.operators.draft import lineups
from draftlens.operators.duels import decided_games
from draftlens.operators.joins import lookup_join
from draftlens.operators.pagerank import pagerank
from draftlens.operators.rows import team_rows
from draftlens.ratings.pairings import aggregate_head_to_head, team_records
from draftlens.sources.scratch import checkpoint


def competition_circuits(staging: DataFrame) -> DataFrame:
    """Assign each team to a circuit: its connected component in the matchup graph.

    Each circuit is labelled with its minimum team name. Ratings are only comparable within a circuit.
    """
    pairs = checkpoint(aggregate_head_to_head(decided_games(staging)))
    components = connected_components(pairs.select("a", "b")).toDF(
        "teamname", "component"
    )
    teams = checkpoint(team_records(pairs).join(components, "teamname"))
    circuits = teams.groupBy("component").agg(
        F.min("teamname").alias("circuit"),
        F.count("*").alias("circuit_teams"),
        F.sum("wins").alias("circuit_games"),
    )
    return lookup_join(
        teams.select("teamname", "component"), circuits, ["component"]
    ).drop("component")


def champion_centrality(staging: DataFrame) -> DataFrame:
    """Compute champion PageRank per patch on the co-occurrence graph, weighted by shared lineups."""
    drafts = lineups(team_rows(staging).filter(F.col("patch").isNotNull()))
    edges = (
        count_champion_sets(drafts, 2, "patch")
        .drop("wins")
        .toDF("graph", "a", "b", "weight")
    )
    return pagerank(edges).toDF("patch", "champion", "partners", "centrality")
