"""Query entry points that train and apply each model on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from draftlens.learning import (
    anomalies,
    archetypes,
    forecast,
    scouting,
    styles,
    substitutes,
    win_models,
)
from draftlens.sources.tables import read_staging


def early_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each side's win probability at 15 minutes in playoff games."""
    return win_models.early_win_probability(read_staging(spark, data_dir))


def objective_win_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each first objective's win odds ratio, controlling for gold and the other objectives."""
    return win_models.objective_win_weights(read_staging(spark, data_dir))


def draft_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict Blue's win probability in each playoff game from the draft alone."""
    return win_models.draft_win_probability(read_staging(spark, data_dir))


def player_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players into five styles by damage, vision and creep score."""
    return styles.player_style_clusters(read_staging(spark, data_dir))


def draft_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to eight lineup archetypes, with their share and win rate per patch."""
    return archetypes.draft_archetypes(read_staging(spark, data_dir))


def similar_champion_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each player's three nearest neighbours by champion pool similarity."""
    return scouting.similar_champion_pools(read_staging(spark, data_dir))


def champion_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five champions for each player to learn next."""
    return scouting.champion_recommendations(read_staging(spark, data_dir))


def next_patch_presence_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast champion presence on each league's latest patch, which is held out from training."""
    return forecast.next_patch_presence_forecast(read_staging(spark, data_dir))


def champion_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to three substitutes that teams pick when a champion is banned or taken by the opponent."""
    return substitutes.champion_substitutes(read_staging(spark, data_dir))


def unusual_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect inconsistent games and multivariate outliers that fixed range checks would miss."""
    return anomalies.detect_anomalous_games(read_staging(spark, data_dir))
