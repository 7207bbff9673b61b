"""Entry points that run the streaming jobs over all available input in a data folder.

When rerun with the same ``output``, a job resumes and reads only newly arrived files.
If ``output`` is omitted, the job uses a scratch folder.
"""

from pyspark.sql import DataFrame, SparkSession

from draftlens.feed.game_table import team_fact_table
from draftlens.sources.line_archive import deliver_new_files
from draftlens.sources.scratch import create_scratch_folder
from draftlens.sources.tables import feed_location, read_line_archive, read_matches
from draftlens.streaming.champion_meta import LiveChampionMeta
from draftlens.streaming.events import DraftLog, Scorelines
from draftlens.streaming.ingest import (
    DownloadLoader,
    GameTableUpdater,
    read_download_stream,
    summarize_load,
)
from draftlens.streaming.job import read_feed_stream
from draftlens.streaming.monitors import GameCompleteness, QualityAlerts


def _open_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed_stream(spark, feed_location(data_dir))


def _resolve_job_folder(spark: SparkSession, output: str | None, job_name: str) -> str:
    return f"{output or create_scratch_folder(spark)}/{job_name}"


def stream_export_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the archived download through a watched folder and return the staging counts."""
    job_dir = _resolve_job_folder(spark, output, "downloads")
    inbox_dir = f"{job_dir}/inbox"
    deliver_new_files(read_line_archive(spark, data_dir), inbox_dir)
    return summarize_load(
        DownloadLoader(read_download_stream(spark, inbox_dir), job_dir).catch_up()
    )


def stream_draft_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the log of all picks and bans in the feed, deduplicating redelivered messages."""
    return DraftLog(
        _open_feed_stream(spark, data_dir),
        _resolve_job_folder(spark, output, "draft_log"),
    ).catch_up()


def stream_team_game_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the feed's new games, corrections and withdrawals into the export's team fact table."""
    job_dir = _resolve_job_folder(spark, output, "live_team_game")
    table = team_fact_table(spark, f"{job_dir}/table")
    if not table.exists():
        table.create(read_matches(spark, data_dir))
    return GameTableUpdater(
        _open_feed_stream(spark, data_dir), job_dir, table
    ).catch_up()


def stream_champion_meta(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count picks, bans and wins per patch and champion, using each feed game's current revision."""
    job_dir = _resolve_job_folder(spark, output, "live_champion_meta")
    return LiveChampionMeta(_open_feed_stream(spark, data_dir), job_dir).catch_up()


def stream_game_assembly(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report which game revisions in the feed have all twelve rows and which are incomplete."""
    job_dir = _resolve_job_folder(spark, output, "game_assembly")
    return GameCompleteness(_open_feed_stream(spark, data_dir), job_dir).catch_up()


def stream_side_pairing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return a scoreline for each matching pair of Blue and Red messages, with comebacks flagged."""
    return Scorelines(
        _open_feed_stream(spark, data_dir),
        _resolve_job_folder(spark, output, "scorelines"),
    ).catch_up()


def stream_quality_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the feed's null rates per six-hour window and flag threshold breaches."""
    job_dir = _resolve_job_folder(spark, output, "quality_alerts")
    return QualityAlerts(_open_feed_stream(spark, data_dir), job_dir).catch_up()
