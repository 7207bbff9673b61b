"""Quality reports and audits, computed directly from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from draftlens.model.champion_stats import compute_slice_rates
from draftlens.model.dimensions import dim_game
from draftlens.model.star import build_model
from draftlens.operators.rows import team_rows
from draftlens.quality import audits, orphans, profiles, reports
from draftlens.sources.tables import read_matches, read_staging


def top_champions_by_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five champions with the highest mean presence across all leagues."""
    return reports.top_champions_by_presence(
        compute_slice_rates(team_rows(read_staging(spark, data_dir)))
    )


def top_leagues_by_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight leagues with the most games."""
    return reports.top_leagues_by_games(dim_game(read_staging(spark, data_dir)))


def game_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sum of ``total_games`` in the champion statistics with the distinct game count."""
    teams = team_rows(read_staging(spark, data_dir))
    return reports.game_total_audit(compute_slice_rates(teams), teams)


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find champion and game keys in fact tables that have no matching dimension row."""
    return orphans.orphan_keys(build_model(read_staging(spark, data_dir)))


def misshapen_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the games that cause the cardinality checks to fail."""
    return audits.misshapen_games(read_staging(spark, data_dir))


def repeated_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (gameid, side, position) keys and report whether their rows conflict."""
    return audits.repeated_row_keys(read_staging(spark, data_dir))


def draft_lineup_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between each side's drafted and played champions."""
    return audits.draft_lineup_mismatches(read_staging(spark, data_dir))


def team_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find team rows whose kills or deaths differ from the sum over their players."""
    return audits.team_total_mismatches(read_staging(spark, data_dir))


def league_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completeness and plausibility metrics for each league."""
    return profiles.league_quality_scorecard(read_matches(spark, data_dir))


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values, distinct count and range of each staging column."""
    return profiles.staging_column_profile(read_staging(spark, data_dir))
