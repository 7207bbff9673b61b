"""Persisted tables that support game-level upserts and deletes."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.feed.revisions import (
    REVISION_KEY,
    get_latest_messages,
    filter_game_messages,
    get_latest_revisions,
)
from draftlens.functions.dates import game_day
from draftlens.model.facts import fact_team_game
from draftlens.operators.joins import broadcast_if_small, lookup_join
from draftlens.operators.rows import complete_rows, union_all
from draftlens.schema import MATCH_COLUMNS
from draftlens.sources.scratch import checkpoint
from draftlens.sources.stored_table import LOG_LENGTH, StoredTable

INDEX_BUCKETS = 16


def _month_partition() -> Column:
    day = game_day()
    return F.coalesce(F.year(day) * 100 + F.month(day), F.lit(0))


class GameTable:
    """A table derived row by row from staging and incrementally updated from the feed.

    It is partitioned by game month by default. An index, bucketed by game ID, records every
    partition that has ever contained each game, so a merge reads and rewrites only those partitions.

    Feed rows retain their revision and message ID, and each game in the feed also gets a hidden
    revision marker row. This makes merges idempotent and independent of batching and order: a
    revision may span several merges, and a late-arriving older revision cannot restore a deleted game.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        transform: Callable[..., DataFrame],
        partition_column: str = "month",
        partition_fn: Callable[[], Column] = _month_partition,
    ):
        """``transform(staging, *extra)`` must return the table's rows with the extra columns appended."""
        self._table = StoredTable(spark, location, partition_column)
        self._index = StoredTable(spark, f"{location}/index", "bucket")
        self._derive = lambda df: transform(
            complete_rows(df), "revision", "message_id", partition_column
        )
        self._partition = partition_column
        self._partition_of_row = partition_fn

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._table.exists() and self._index.exists()

    def create(self, matches: DataFrame) -> None:
        """Create the table from a full export, replacing any existing data."""
        null_feed_columns = {
            "revision": F.lit(None).cast("int"),
            "message_id": F.lit(None).cast("long"),
        }
        self._index.abandon()
        self._table.create(
            self._derive(self._placed(matches).withColumns(null_feed_columns))
        )
        self._index.create(
            self._whereabouts(self._table.read()).hint("rebalance", "bucket")
        )

    def merge(self, feed: DataFrame) -> list[int]:
        """Upsert the highest known revision of each game in the feed; return the affected partitions."""
        return self._fold_in(self._table.pending().unionByName(self._entries(feed)))

    def append(self, feed: DataFrame) -> None:
        """Append to the log and compact it when full. Readers see the same result as with ``merge``."""
        self._table.append(self._entries(feed).distinct())
        if self._table.pending_appends() >= LOG_LENGTH:
            self._fold_in(self._table.pending())

    def read(self, partitions: Sequence[int] | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by partition. Export rows have ``revision`` 0."""
        df = self._table.read()
        if self._table.pending_appends():
            pending = self._table.pending()
            df = _upsert_games(pending, df, _games(pending))
        if partitions is not None:
            df = df.filter(F.col(self._partition).isin(partitions))
        is_visible = F.col("revision").isNull() | F.col("message_id").isNotNull()
        return (
            df.filter(is_visible)
            .fillna({"revision": 0})
            .drop("message_id", self._partition)
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self._partition, self._partition_of_row())

    def _entries(self, feed: DataFrame) -> DataFrame:
        """Convert feed messages to table rows, including the hidden revision markers."""
        messages = self._placed(filter_game_messages(feed))
        return union_all(
            [self._derive(messages), messages.select(*REVISION_KEY, self._partition)]
        )

    def _whereabouts(self, df: DataFrame) -> DataFrame:
        bucket = (
            F.pmod(F.xxhash64("gameid"), F.lit(INDEX_BUCKETS))
            .cast("int")
            .alias("bucket")
        )
        return (
            filter_game_messages(df)
            .select("gameid", self._partition, bucket)
            .distinct()
        )

    def _fold_in(self, updates: DataFrame) -> list[int]:
        index_updates = checkpoint(self._whereabouts(updates))
        buckets = _collect_partition_values(index_updates, "bucket")
        index = (
            self._index.read()
            .filter(F.col("bucket").isin(buckets))
            .unionByName(index_updates)
        )
        game_ids = _games(index_updates)
        partitions = _collect_partition_values(
            lookup_join(index, game_ids, ["gameid"], "left_semi"), self._partition
        )
        # Write the index first and never remove entries, so a retried merge affects the same rows.
        self._index.replace(index.distinct().hint("rebalance", "bucket"), buckets)
        affected_rows = self._table.read().filter(
            F.col(self._partition).isin(partitions)
        )
        self._table.replace(_upsert_games(updates, affected_rows, game_ids), partitions)
        return partitions


def _games(df: DataFrame) -> DataFrame:
    return broadcast_if_small(df.select("gameid").distinct())


def _upsert_games(
    updates: DataFrame, existing: DataFrame, game_ids: DataFrame
) -> DataFrame:
    """Upsert ``updates`` into ``existing``, keeping each game's highest revision from either input.

    ``game_ids`` holds the IDs of the games in ``updates``.
    """
    existing_feed_rows = existing.filter(F.col("revision").isNotNull())
    candidates = lookup_join(
        existing_feed_rows, game_ids, ["gameid"], "left_semi"
    ).unionByName(updates)
    return lookup_join(existing, game_ids, ["gameid"], "left_anti").unionByName(
        _deduplicate_latest_revisions(candidates)
    )


def _deduplicate_latest_revisions(candidates: DataFrame) -> DataFrame:
    """Return the deduplicated rows of each game's highest revision.

    A task holds every row it deduplicates in memory. A message with a unique ID has no duplicates, so
    only resent messages and rows without an ID are deduplicated.
    """
    latest_revisions = broadcast_if_small(get_latest_revisions(candidates))
    has_id = F.col("message_id").isNotNull()
    messages = candidates.filter(has_id)
    resent_ids = broadcast_if_small(
        messages.groupBy("message_id").count().filter(F.col("count") > 1)
    )
    unique, duplicates = (
        lookup_join(messages, resent_ids, ["message_id"], how)
        for how in ("left_anti", "left_semi")
    )
    deduplicated = get_latest_messages(
        duplicates.unionByName(candidates.filter(~has_id)), latest_revisions
    )
    return lookup_join(unique, latest_revisions, REVISION_KEY, "left_semi").unionByName(
        deduplicated
    )


def _collect_partition_values(df: DataFrame, partition_column: str) -> list[int]:
    return df.agg(F.collect_set(partition_column)).first()[0]


def staging_table(spark: SparkSession, location: str) -> GameTable:
    """Return the incrementally updated staging table."""
    return GameTable(
        spark, location, lambda staging, *extra: staging.select(*MATCH_COLUMNS, *extra)
    )


def team_fact_table(spark: SparkSession, location: str) -> GameTable:
    """Return the incrementally updated team fact table."""
    return GameTable(spark, location, fact_team_game)
