"""Append-only logs derived from the feed. Spark's file sink commits each batch exactly once."""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from draftlens.feed.revisions import REVISION_KEY, filter_game_messages
from draftlens.operators.draft import draft_actions
from draftlens.operators.rows import complete_rows, team_rows
from draftlens.schema import BAN_COLUMNS, BLUE, PICK_COLUMNS, RED
from draftlens.sources.files import exists
from draftlens.streaming.job import (
    JOIN_SALTS,
    StreamJob,
    deduplicate_messages,
    salted_join,
)

# A game's two team messages are joined only if they were sent within ten minutes of each other.
_MAX_GAP_MICROS = 10 * 60 * 1_000_000


class EventLog(StreamJob):
    """Base class for streaming jobs with append-only output."""

    @abstractmethod
    def _events(self) -> DataFrame:
        """Return the stream of events to append."""

    def _writer(self) -> DataStreamWriter:
        return (
            self._events()
            .writeStream.format("parquet")
            .option("path", f"{self.output}/events")
        )

    def result(self) -> DataFrame:
        schema = self._events().schema
        location = f"{self.output}/events"
        if not exists(self.spark, location):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(location)


class DraftLog(EventLog):
    """Logs the picks and bans of every revision, ignoring duplicate messages."""

    def _events(self) -> DataFrame:
        context_columns = [*REVISION_KEY, "league", "patch", "side"]
        teams = team_rows(complete_rows(self.source))
        messages = deduplicate_messages(
            teams, *context_columns, *PICK_COLUMNS, *BAN_COLUMNS
        )
        action = F.when(F.col("is_pick"), "pick").otherwise("ban").alias("action")
        return draft_actions(messages).select(
            "message_id", action, "slot", "champion", *context_columns
        )


class Scorelines(EventLog):
    """Joins a game's Blue and Red messages into one row and identifies the winner.

    ``comeback`` is true if the winner was behind in gold at 15 minutes.
    """

    def __init__(self, source: DataFrame, output: str, num_salts: int = JOIN_SALTS):
        super().__init__(source, output)
        self._salts = num_salts

    def _events(self) -> DataFrame:
        # Add a time bucket to the join key so that only messages sent close together are compared.
        bucket_micros = 2 * _MAX_GAP_MICROS
        blue_df = self._side(BLUE, "blue").withColumn(
            "slot", F.expr(f"blue.sent div {bucket_micros}")
        )
        first_bucket = F.expr(f"(red.sent - {_MAX_GAP_MICROS}) div {bucket_micros}")
        red_df = self._side(RED, "red").withColumn(
            "slot", F.explode(F.array(first_bucket, first_bucket + 1))
        )

        blue, red = F.col("blue"), F.col("red")
        blue_won = (blue.result == 1) & (red.result == 0)
        red_won = (red.result == 1) & (blue.result == 0)
        winner_gold_diff = F.when(blue_won, blue.golddiffat15).when(
            red_won, red.golddiffat15
        )
        return (
            salted_join(
                blue_df, red_df, [*REVISION_KEY, "slot"], blue.message_id, self._salts
            )
            .filter(F.abs(blue.sent - red.sent) <= _MAX_GAP_MICROS)
            .select(
                blue.message_id.alias("blue_message_id"),
                red.message_id.alias("red_message_id"),
                *REVISION_KEY,
                blue.teamname.alias("blue_team"),
                red.teamname.alias("red_team"),
                F.when(blue_won, BLUE).when(red_won, RED).alias("winner_side"),
                (winner_gold_diff < 0).alias("comeback"),
            )
        )

    def _side(self, side: str, alias: str) -> DataFrame:
        teams = team_rows(complete_rows(filter_game_messages(self.source))).filter(
            F.col("side") == side
        )
        sent_micros = F.unix_micros("sent_at").alias("sent")
        message = F.struct(
            "message_id", sent_micros, "teamname", "result", "golddiffat15"
        )
        return deduplicate_messages(teams, *REVISION_KEY, message.alias(alias)).drop(
            "message_id"
        )
