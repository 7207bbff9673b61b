"""Live pick, ban and win totals, with retractions for corrected games."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from draftlens.feed.revisions import REVISION_KEY, filter_game_messages
from draftlens.functions.match import is_win
from draftlens.functions.numbers import percent
from draftlens.operators.draft import appearances, draft_actions, sum_draft_counts
from draftlens.operators.rows import complete_rows, team_rows
from draftlens.schema import BAN_COLUMNS, PICK_COLUMNS
from draftlens.sources.stored_table import StoredTable
from draftlens.streaming.job import (
    JOIN_SALTS,
    StreamJob,
    deduplicate_messages,
    deduplicate_by_key,
    salted_join,
)

_TOTALS_SCHEMA = (
    "patch string, champion string, picks long, bans long, wins long, batch long"
)


class LiveChampionMeta(StreamJob):
    """Maintains totals per patch and champion over the latest revision of each game in the feed.

    Each draft is added on arrival and retracted once if a higher revision of its game is seen,
    regardless of arrival order. Superseded drafts are found by a stream-stream join with state keyed
    by game, so each batch looks up only its own games and applies its delta to the small totals table.
    """

    def __init__(self, source: DataFrame, output: str, num_salts: int = JOIN_SALTS):
        super().__init__(source, output)
        self._salts = num_salts
        self._totals = StoredTable(self.spark, f"{output}/totals")
        if not self._totals.exists():
            self._totals.create(self.spark.createDataFrame([], _TOTALS_SCHEMA))

    def _writer(self) -> DataStreamWriter:
        messages = filter_game_messages(self.source)
        draft = F.struct("patch", "result", *PICK_COLUMNS, *BAN_COLUMNS).alias("draft")
        drafts = deduplicate_messages(
            team_rows(complete_rows(messages)), *REVISION_KEY, draft
        )
        # Any message establishes that its revision exists, even if it contains no draft.
        revisions = deduplicate_by_key(
            messages.select(*REVISION_KEY), REVISION_KEY
        ).withColumnRenamed("revision", "known")
        superseded = (
            salted_join(drafts, revisions, ["gameid"], F.col("message_id"), self._salts)
            .filter(F.col("revision") < F.col("known"))
            .dropDuplicates(["message_id"])
        )
        additions = drafts.select("draft.*", F.lit(1).alias("sign"))
        return additions.union(
            superseded.select("draft.*", F.lit(-1))
        ).writeStream.foreachBatch(self._apply)

    def _apply(self, drafts: DataFrame, batch_id: int) -> None:
        totals = self._totals.read()
        if not totals.filter(F.col("batch") == batch_id).isEmpty():
            # A replayed batch is already counted, but must still run for the join to commit its state.
            drafts.write.format("noop").mode("append").save()
            return
        updated = sum_draft_counts(
            totals.drop("batch").unionByName(_signed_counts(drafts)), "patch"
        )
        self._totals.replace(updated.withColumn("batch", F.lit(batch_id).cast("long")))

    def result(self) -> DataFrame:
        totals = self._totals.read().drop("batch").filter(appearances() > 0)
        return totals.withColumn("winrate_pct", percent("wins", "picks"))


def _signed_counts(drafts: DataFrame) -> DataFrame:
    def compute_delta(condition: Column) -> Column:
        return F.when(condition, F.col("sign")).otherwise(0)

    is_pick = F.col("is_pick")
    return draft_actions(drafts).select(
        "patch",
        "champion",
        compute_delta(is_pick).alias("picks"),
        compute_delta(~is_pick).alias("bans"),
        compute_delta(is_pick & is_win()).alias("wins"),
    )
