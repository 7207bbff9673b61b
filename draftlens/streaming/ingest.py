"""Incrementally ingest downloads and feed messages into stored tables."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from draftlens.feed.game_table import GameTable
from draftlens.functions.match import is_team_row
from draftlens.operators.rows import complete_rows
from draftlens.schema import MATCH_SCHEMA
from draftlens.sources.csv_export import read_csv_matches
from draftlens.streaming.job import BatchLog, StreamJob, file_stream_reader

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_PATTERN_CHARACTER = re.compile(r"[*?\[\]{}\\]")


def read_download_stream(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream the ``path`` of each new CSV file under a folder. Files must be added atomically."""
    reader = (
        file_stream_reader(spark, max_files).format("binaryFile").schema(_FILE_SCHEMA)
    )
    return reader.load(folder, recursiveFileLookup=True).select("path")


class DownloadLoader(StreamJob):
    """Appends the valid, complete rows of each file from ``read_download_stream`` to staging exactly once."""

    def __init__(self, source: DataFrame, output: str):
        super().__init__(source, output)
        self._staging = BatchLog(self.spark, f"{output}/staging", MATCH_SCHEMA)

    def _writer(self) -> DataStreamWriter:
        return self.source.writeStream.foreachBatch(self._load)

    def _load(self, files: DataFrame, batch_id: int) -> None:
        # Collecting is safe: the batch contains only the few paths that the stream has just listed.
        if paths := [
            _PATTERN_CHARACTER.sub(r"\\\g<0>", row.path) for row in files.collect()
        ]:
            self._staging.write(
                complete_rows(read_csv_matches(self.spark, paths)), batch_id
            )

    def result(self) -> DataFrame:
        return self._staging.read().drop("batch")


def summarize_load(staging: DataFrame) -> DataFrame:
    """Count staged rows, team rows and games per league and patch."""
    return staging.groupBy("league", "patch").agg(
        F.count("*").alias("staged_rows"),
        F.count_if(is_team_row()).alias("team_rows"),
        F.count_distinct("gameid").alias("games"),
    )


class GameTableUpdater(StreamJob):
    """Appends each batch of the feed to a game table. Replaying a batch is idempotent."""

    def __init__(self, source: DataFrame, output: str, table: GameTable):
        super().__init__(source, output)
        self._table = table

    def _writer(self) -> DataStreamWriter:
        return self.source.writeStream.foreachBatch(
            lambda batch, _batch_id: self._table.append(batch)
        )

    def result(self) -> DataFrame:
        return self._table.read()
