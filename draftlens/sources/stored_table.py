"""A crash-safe Parquet table that supports updates derived from its own contents."""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import count
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from draftlens.operators.rows import union_all
from draftlens.sources.files import read_marker, write_marker
from draftlens.sources.model_store import UnfinishedBuildError
from draftlens.sources.scratch import overwrite_table

# Dynamic overwrite skips partitions with no new rows, so each replaced partition gets a placeholder row.
_PLACEHOLDER_COLUMN = "is_filler"
_DEFAULT_PARTITION_COLUMN = "part"
_INTERNAL_COLUMNS = ("copy", _PLACEHOLDER_COLUMN, _DEFAULT_PARTITION_COLUMN)
LOG_LENGTH = 16
MAX_OPEN_FILES = 32
_MAX_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_SETTINGS_LOCK = Lock()


class StoredTable:
    """A single-writer table, optionally partitioned by an integer column.

    Each partition has two copies, as in a blue-green deployment. An update overwrites the inactive
    copy, then commits by marking it active in a small state file. Readers see the old rows until the
    commit, so an interrupted update has no effect and is safe to retry.

    Small changes can be appended to a log instead, at a cost independent of table size. The caller
    merges the ``pending`` rows on read, and compacts them with ``replace`` once the log is full.
    Log folders are then reused, which keeps the log's size bounded.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partition_by: str = _DEFAULT_PARTITION_COLUMN,
    ):
        self._spark = spark
        self._location = location
        self._partition = partition_by

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return bool(self._states())

    def abandon(self) -> None:
        """Clear the state files so the table is treated as missing until it is recreated."""
        for state in self._states():
            write_marker(self._spark, self._state_file(state["version"]), "")

    def create(self, rows: DataFrame) -> None:
        """Create the table from ``rows``, replacing any existing contents."""
        self.abandon()
        rows = self._as_stored(rows).withColumn("copy", F.lit(0))
        with _use_concurrent_writers(rows.sparkSession):
            overwrite_table(rows, f"{self._location}/data", [self._partition, "copy"])
        self._commit(
            {
                "version": 0,
                "schema": rows.schema.jsonValue(),
                "in_second_copy": [],
                "log": [],
            }
        )

    def read(self) -> DataFrame:
        """Read the active copy of each partition, excluding pending log rows."""
        state = self._state()
        reader = self._spark.read.schema(StructType.fromJson(state["schema"]))
        is_active = (F.col("copy") == self._live_copy(state)) & ~F.col(
            _PLACEHOLDER_COLUMN
        )
        rows = reader.parquet(f"{self._location}/data").filter(is_active)
        return rows.drop(*_INTERNAL_COLUMNS)

    def append(self, rows: DataFrame) -> None:
        """Append rows to the log. They must match the table's schema."""
        state = self._state()
        state["version"] += 1
        # Wait a full log cycle before reusing a folder, so that slow readers can finish.
        start_slot = state["version"] % (2 * LOG_LENGTH + 2)
        slot = next(slot for slot in count(start_slot) if slot not in state["log"])
        rows.write.mode("overwrite").parquet(f"{self._location}/log/{slot}")
        self._commit(state | {"log": [*state["log"], slot]})

    def pending_appends(self) -> int:
        """Return the number of appends in the log. Callers should compact at ``LOG_LENGTH``."""
        return len(self._state()["log"])

    def pending(self) -> DataFrame:
        """Read the log rows that have not been compacted yet."""
        state = self._state()
        stored_schema = StructType.fromJson(state["schema"])
        schema = StructType(
            [field for field in stored_schema if field.name not in _INTERNAL_COLUMNS]
        )
        return self._spark.read.schema(schema).parquet(
            *(f"{self._location}/log/{slot}" for slot in state["log"])
        )

    def replace(self, rows: DataFrame, partitions: Sequence[int] = (0,)) -> None:
        """Overwrite the given partitions, or an unpartitioned table, with ``rows`` and clear the log."""
        state = self._state() | {"log": []}
        state["version"] += 1
        state["in_second_copy"] = sorted({*state["in_second_copy"]} ^ {*partitions})
        partition_values = F.lit(list(partitions)).cast("array<int>")
        placeholders = self._spark.range(1, numPartitions=1).select(
            F.explode(partition_values).alias(self._partition),
            F.lit(True).alias(_PLACEHOLDER_COLUMN),
        )
        rows = union_all([self._as_stored(rows), placeholders]).withColumn(
            "copy", self._live_copy(state)
        )
        writer = rows.write.option("partitionOverwriteMode", "dynamic").mode(
            "overwrite"
        )
        with _use_concurrent_writers(rows.sparkSession):
            writer.partitionBy(self._partition, "copy").parquet(
                f"{self._location}/data"
            )
        self._commit(state)

    def _as_stored(self, rows: DataFrame) -> DataFrame:
        if self._partition == _DEFAULT_PARTITION_COLUMN:
            rows = rows.withColumn(_DEFAULT_PARTITION_COLUMN, F.lit(0))
        return rows.withColumn(_PLACEHOLDER_COLUMN, F.lit(False))

    def _live_copy(self, state: dict) -> Column:
        return F.col(self._partition).isin(state["in_second_copy"]).cast("int")

    def _state_file(self, version: int) -> str:
        # Alternate between two files so that a torn write leaves the previous state readable.
        return f"{self._location}/_STATE_{version % 2}"

    def _commit(self, state: dict) -> None:
        write_marker(
            self._spark, self._state_file(state["version"]), json.dumps(state) + "\n"
        )

    def _states(self) -> list[dict]:
        payloads = [
            read_marker(self._spark, self._state_file(version)) or ""
            for version in (0, 1)
        ]
        states = [json.loads(payload) for payload in payloads if payload.endswith("\n")]
        return sorted(states, key=lambda state: state["version"])

    def _state(self) -> dict:
        states = self._states()
        if not states:
            raise UnfinishedBuildError(
                f"No table in {self._location}; create it first."
            )
        return {"log": []} | states[-1]


@contextmanager
def _use_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Let each task keep a file open per partition, instead of first sorting all its rows by partition.

    A task that reaches ``MAX_OPEN_FILES``, or the session's configured limit, falls back to sorting
    its remaining rows. Spark exposes this only as a session setting, so a lock serializes writes from
    multiple threads.
    """
    with _SETTINGS_LOCK:
        configured_limit = spark.conf.get(_MAX_OPEN_FILES_KEY, None)
        spark.conf.set(_MAX_OPEN_FILES_KEY, configured_limit or MAX_OPEN_FILES)
        try:
            yield
        finally:
            if configured_limit is None:
                spark.conf.unset(_MAX_OPEN_FILES_KEY)
