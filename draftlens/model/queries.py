"""Queries that compute the model tables directly from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from draftlens.model import champion_stats, dimensions, duos, facts, star
from draftlens.operators.draft import game_counts
from draftlens.operators.rows import team_rows
from draftlens.schema import SLICE_KEYS
from draftlens.sources.tables import read_staging


def dim_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the competition, date, patch and duration of each game."""
    return dimensions.dim_game(read_staging(spark, data_dir))


def dim_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league and its region."""
    return dimensions.dim_league(read_staging(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date that has games, with a patch played on that date."""
    return dimensions.dim_date(read_staging(spark, data_dir))


def dim_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each played champion and its most frequent role."""
    return dimensions.dim_champion(read_staging(spark, data_dir))


def fact_player_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return performance stats per player and game."""
    return facts.fact_player_game(read_staging(spark, data_dir))


def fact_team_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return team stats per game and side."""
    return facts.fact_team_game(read_staging(spark, data_dir))


def fact_draft_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per pick."""
    return facts.fact_draft_pick(read_staging(spark, data_dir))


def fact_draft_ban(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per ban."""
    return facts.fact_draft_ban(read_staging(spark, data_dir))


def fact_champion_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return champion pick, ban, presence and win rates per league, split and patch."""
    return champion_stats.fact_champion_stats(read_staging(spark, data_dir))


def fact_synergies_duo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often each champion pair plays and wins together, per league and split."""
    return duos.fact_synergies_duo(read_staging(spark, data_dir))


def games_per_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games per league, split and patch: the denominator of every per-game rate."""
    return game_counts(team_rows(read_staging(spark, data_dir)), *SLICE_KEYS)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the build, returning each table's row count without writing the tables."""
    return star.table_row_counts(star.build_model(read_staging(spark, data_dir)))
