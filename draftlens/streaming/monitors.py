"""Running aggregates that monitor feed health. Late-arriving messages update earlier results."""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from draftlens.feed.revisions import REVISION_KEY, filter_game_messages
from draftlens.functions.match import ROWS_PER_GAME, is_complete, seat
from draftlens.functions.numbers import percent_where
from draftlens.operators.ranking import first_per_group
from draftlens.operators.rows import complete_rows, player_rows
from draftlens.quality.checks import MAX_NULL_PCT
from draftlens.sources.stored_table import LOG_LENGTH, StoredTable
from draftlens.streaming.job import StreamJob, deduplicate_messages


class RunningAggregate(StreamJob):
    """Append each micro-batch's changed groups to a log, and compact it into the table when full."""

    key: Sequence[str]

    def __init__(self, source: DataFrame, output: str):
        super().__init__(source, output)
        self._groups = self._aggregate()
        self._table = StoredTable(self.spark, f"{output}/groups")
        if not self._table.exists():
            self._table.create(
                _with_batch_id(self.spark.createDataFrame([], self._groups.schema), 0)
            )

    @abstractmethod
    def _aggregate(self) -> DataFrame:
        """Return the streaming aggregate, with one row per ``key``."""

    def _writer(self) -> DataStreamWriter:
        return self._groups.writeStream.outputMode("update").foreachBatch(self._update)

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.append(_with_batch_id(batch_df, batch_id))
        if self._table.pending_appends() >= LOG_LENGTH:
            self._table.replace(self._latest())

    def _latest(self) -> DataFrame:
        versions_df = self._table.read().unionByName(self._table.pending())
        return first_per_group(versions_df, self.key, [F.desc("batch")])

    def result(self) -> DataFrame:
        return self._latest().drop("batch")


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch", F.lit(batch_id).cast("long"))


class GameCompleteness(RunningAggregate):
    """Track how many of each game revision's twelve row slots (``seats``) are filled, and when all were.

    The state per revision is the earliest ``sent_at`` of a complete row for each slot, so it has a
    fixed size and ``ready_at`` does not depend on arrival order.
    """

    key = REVISION_KEY

    def _aggregate(self) -> DataFrame:
        filled_slot = F.when(is_complete(), seat()).alias("seat")
        messages_df = deduplicate_messages(
            filter_game_messages(self.source), *REVISION_KEY, "sent_at", filled_slot
        )
        first_sent_by_slot = [
            F.min(F.when(F.col("seat") == n, F.col("sent_at")))
            for n in range(ROWS_PER_GAME)
        ]
        filled_count = F.size("filled_at")
        return (
            messages_df.groupBy(*REVISION_KEY)
            .agg(
                F.count("*").alias("messages"),
                F.min("sent_at").alias("first_sent_at"),
                F.array_compact(F.array(*first_sent_by_slot)).alias("filled_at"),
            )
            .select(
                *REVISION_KEY,
                "messages",
                filled_count.alias("seats"),
                "first_sent_at",
                F.when(filled_count == ROWS_PER_GAME, F.array_max("filled_at")).alias(
                    "ready_at"
                ),
            )
        )


class QualityAlerts(RunningAggregate):
    """Check player rows against the model's null-rate thresholds in six-hour tumbling windows."""

    key = ("window_start",)

    def _aggregate(self) -> DataFrame:
        players_df = player_rows(complete_rows(self.source))
        null_pcts = {name: percent_where(F.isnull(name)) for name in MAX_NULL_PCT}
        alert = F.greatest(
            *(null_pcts[name] > threshold for name, threshold in MAX_NULL_PCT.items())
        )
        return (
            deduplicate_messages(players_df, "sent_at", *MAX_NULL_PCT)
            .groupBy(F.window("sent_at", "6 hours"))
            .agg(
                F.col("window.start").alias("window_start"),
                F.count("*").alias("player_rows"),
                *(pct.alias(f"null_{name}_pct") for name, pct in null_pcts.items()),
                alert.alias("alert"),
            )
            .drop("window")
        )
