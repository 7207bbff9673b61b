"""Latest-revision selection, change detection and revision history for games in the feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from draftlens.functions.match import is_complete, is_team_row, is_win
from draftlens.operators.distinct import FINGERPRINT_COLUMNS, fingerprint
from draftlens.operators.joins import broadcast_if_small, lookup_join
from draftlens.operators.rows import complete_rows, union_all

REVISION_KEY = ["gameid", "revision"]


def filter_game_messages(feed: DataFrame) -> DataFrame:
    """Drop messages with a null ``gameid``, which cannot be matched to a game."""
    return feed.filter(F.col("gameid").isNotNull())


def get_latest_revisions(feed: DataFrame) -> DataFrame:
    """Return the highest ``revision`` of each game."""
    return (
        filter_game_messages(feed)
        .groupBy("gameid")
        .agg(F.max("revision").alias("revision"))
    )


def get_latest_messages(feed: DataFrame, latest_revisions: DataFrame) -> DataFrame:
    """Return the deduplicated messages for ``latest_revisions``. ``feed`` must include ``message_id``."""
    # Deduplicate before a shuffle join; Spark automatically pushes a broadcast join below the distinct.
    return lookup_join(
        filter_game_messages(feed).distinct(),
        latest_revisions,
        REVISION_KEY,
        "left_semi",
    )


def export_changes(matches: DataFrame, feed: DataFrame) -> DataFrame:
    """Preview how a merge would change the staging rows of each game in the feed.

    Old and new rows are compared as multisets, so a correction that only drops a duplicate row counts
    as a change. ``status`` is ``added``, ``removed``, ``changed`` or ``unchanged``.
    """
    latest_revisions = broadcast_if_small(get_latest_revisions(feed))
    hash_columns = fingerprint()
    old_df = lookup_join(
        complete_rows(matches), latest_revisions, ["gameid"], "left_semi"
    ).select("gameid", *hash_columns)
    new_df = get_latest_messages(
        complete_rows(feed).select(*REVISION_KEY, "message_id", *hash_columns),
        latest_revisions,
    )
    is_new = F.col("message_id").isNotNull()
    row_count_delta = F.col("new_rows") - F.col("old_rows")
    differences = (
        union_all([old_df, new_df])
        .groupBy("gameid", *FINGERPRINT_COLUMNS)
        .agg(
            F.count_if(~is_new).alias("old_rows"), F.count_if(is_new).alias("new_rows")
        )
        .groupBy("gameid")
        .agg(
            F.sum("old_rows").alias("had"),
            F.sum("new_rows").alias("has"),
            F.sum(F.greatest(row_count_delta, F.lit(0))).alias("rows_added"),
            F.sum(F.greatest(-row_count_delta, F.lit(0))).alias("rows_removed"),
        )
    )
    status = (
        F.when(F.col("rows_added") + F.col("rows_removed") == 0, "unchanged")
        .when(F.col("had") == 0, "added")
        .when(F.col("has") == 0, "removed")
        .otherwise("changed")
    )
    return (
        get_latest_revisions(feed)
        .join(differences, "gameid", "left")
        .fillna(0)
        .select(*REVISION_KEY, status.alias("status"), "rows_added", "rows_removed")
    )


def game_revision_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of game revisions, each valid over ``[valid_from, valid_to)``.

    A revision first sent after a higher one was never current, so its interval is empty.
    """
    is_complete_team_row = is_complete() & is_team_row()
    versions = (
        filter_game_messages(feed)
        .groupBy(*REVISION_KEY)
        .agg(
            F.count_distinct(F.when(is_complete(), F.col("message_id"))).alias(
                "complete_rows"
            ),
            F.min(F.when(is_complete_team_row, F.col("patch"))).alias("patch"),
            F.min(F.when(is_complete_team_row & is_win(), F.col("teamname"))).alias(
                "winner"
            ),
            F.min("sent_at").alias("valid_from"),
        )
    )
    revision_window = Window.partitionBy("gameid").orderBy(F.desc("revision"))
    superseded_at = F.min("valid_from").over(
        revision_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return versions.withColumn(
        "valid_to",
        F.when(superseded_at.isNotNull(), F.greatest(superseded_at, "valid_from")),
    ).withColumn("is_current", F.isnull("valid_to"))
