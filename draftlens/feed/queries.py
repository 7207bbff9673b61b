"""Feed jobs that run on a data directory. ``output`` defaults to a scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from draftlens.feed import revisions
from draftlens.feed.champion_stats import ChampionStatsTable
from draftlens.feed.game_table import staging_table
from draftlens.sources.scratch import create_scratch_folder, overwrite_table
from draftlens.sources.tables import read_feed, read_matches


def export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which games merging the feed would add, remove or change."""
    return revisions.export_changes(
        read_matches(spark, data_dir), read_feed(spark, data_dir)
    )


def upsert_games(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the export into staging, merge the feed into it, and return the merged table."""
    table = staging_table(
        spark, f"{output or create_scratch_folder(spark)}/current_staging"
    )
    table.create(read_matches(spark, data_dir))
    table.merge(read_feed(spark, data_dir))
    return table.read()


def incremental_champion_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the export's champion statistics, update them from the feed, and return the result."""
    table = ChampionStatsTable(
        spark, f"{output or create_scratch_folder(spark)}/current_champion_stats"
    )
    table.create(read_matches(spark, data_dir))
    table.update(read_feed(spark, data_dir))
    return table.read()


def game_revision_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the revision history of each game in the feed, with validity intervals."""
    history = revisions.game_revision_history(read_feed(spark, data_dir))
    return overwrite_table(
        history, f"{output or create_scratch_folder(spark)}/game_revision_history"
    )
