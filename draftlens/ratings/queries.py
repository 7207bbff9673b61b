"""Ratings and network analyses, computed directly from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from draftlens.ratings import elo, networks, strength
from draftlens.sources.tables import read_staging


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's opponent-adjusted strength over the full season."""
    return strength.team_strength_ratings(read_staging(spark, data_dir))


def team_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's weekly Elo rating history for the season."""
    return elo.team_elo_ratings(read_staging(spark, data_dir))


def competition_circuits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group teams into connected components within which results are comparable."""
    return networks.competition_circuits(read_staging(spark, data_dir))


def champion_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute champion centrality in each patch's lineup co-occurrence graph."""
    return networks.champion_centrality(read_staging(spark, data_dir))
