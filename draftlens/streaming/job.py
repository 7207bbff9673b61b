"""Shared streaming components: the feed source, the job lifecycle and an idempotent sink."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from draftlens.schema import FEED_SCHEMA
from draftlens.sources.files import exists, is_file, list_names, write_marker

JOIN_SALTS = 8
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_BATCH_BYTES_PER_CORE = 256 << 20
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_MIN_STATE_PARTITIONS = 8
_SETTINGS_LOCK = Lock()


def file_stream_reader(spark: SparkSession, max_files: int | None) -> DataStreamReader:
    """Create a reader that limits each batch to ``max_files``, or else to a size scaled to the cluster."""
    if max_files:
        return spark.readStream.option("maxFilesPerTrigger", max_files)
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return spark.readStream.option("maxBytesPerTrigger", batch_bytes)


def read_feed_stream(
    spark: SparkSession, location: str, max_files: int | None = None
) -> DataFrame:
    """Read the feed's Parquet files as a stream."""
    reader = file_stream_reader(spark, max_files).schema(FEED_SCHEMA)
    if is_file(spark, location):
        # The file source requires a folder or a glob pattern, so express a single file as a glob.
        folder, separator, name = location.rpartition("/")
        location = f"{folder}{separator}{{{name}}}"
    return reader.parquet(location)


def deduplicate_messages(messages: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``message_id`` and the given columns, deduplicated by ``message_id``."""
    return deduplicate_by_key(messages.select("message_id", *columns), ["message_id"])


def deduplicate_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the first row for each key in a stream. Only the keys are stored as state.

    Streaming deduplication has no map-side step, so a message stuck in a retry loop would overload
    one task. Duplicates are therefore dropped within each Arrow batch before the shuffle. Doing that
    in the JVM would require a second, salted deduplication, doubling the state.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "place", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("place", "min")]
            )
            yield batch.take(first_indices["place_min"].to_numpy())

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(keys)


def salted_join(
    skewed: DataFrame,
    replicated: DataFrame,
    keys: list[str],
    salt_by: Column,
    num_salts: int,
) -> DataFrame:
    """Join two streams with salting to spread hot keys across tasks, which adaptive execution won't do.

    Rows of ``skewed`` are salted by a hash of ``salt_by``, and rows of ``replicated`` are copied to
    every salt. The salt is part of the join state, so ``num_salts`` must not change across restarts.
    """
    left = skewed.withColumn("salt", F.pmod(F.hash(salt_by), F.lit(num_salts)))
    right = replicated.withColumn("salt", F.explode(F.lit(list(range(num_salts)))))
    return left.join(right, [*keys, "salt"]).drop("salt")


class StreamJob(ABC):
    """Base class for streaming jobs that maintain a table in ``output`` and resume from a checkpoint."""

    def __init__(self, source: DataFrame, output: str):
        self.spark = source.sparkSession
        self.source = source
        self.output = output

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Build the stream writer with the job's transformations and sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(
        self, interval: str | None = None, state_partitions: int | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval``. If omitted, process available input and stop.

        ``state_partitions`` cannot change after the first start. It defaults to the session's shuffle
        partition count if set, otherwise to the cluster's current core count (at least
        ``_MIN_STATE_PARTITIONS``).
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._writer().option(
            "checkpointLocation", f"{self.output}/checkpoint"
        )
        # State grows with the feed, so store it on disk with RocksDB.
        defaults = {
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
            _SHUFFLE_PARTITIONS_KEY: str(
                max(self.spark.sparkContext.defaultParallelism, _MIN_STATE_PARTITIONS)
            ),
        }
        overrides = (
            {_SHUFFLE_PARTITIONS_KEY: str(state_partitions)} if state_partitions else {}
        )
        with _temporary_settings(self.spark, defaults, overrides):
            return writer.trigger(**trigger).start()

    def catch_up(self, state_partitions: int | None = None) -> DataFrame:
        """Process all available input and return the result."""
        self.start(state_partitions=state_partitions).awaitTermination()
        return self.result()


@contextmanager
def _temporary_settings(
    spark: SparkSession, defaults: Mapping[str, str], chosen: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply session settings for a query to copy at startup.

    Values in ``chosen`` override the session's values, and ``defaults`` apply only to unset keys.
    """
    with _SETTINGS_LOCK:
        original_settings = {key: spark.conf.get(key, None) for key in defaults}
        for key, value in original_settings.items():
            spark.conf.set(key, chosen.get(key) or value or defaults[key])
        try:
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


class BatchLog:
    """A Parquet table partitioned by micro-batch, so a replayed batch overwrites its own partition."""

    def __init__(self, spark: SparkSession, location: str, schema: StructType):
        self._spark = spark
        self._location = location
        self._schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch and mark it as committed."""
        df.write.mode("overwrite").parquet(f"{self._location}/batch={batch_id}")
        write_marker(self._spark, self._marker(batch_id), "")

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        names = list_names(self._spark, self._location)
        batch_ids = [
            int(name.removeprefix("batch="))
            for name in names
            if name.startswith("batch=")
        ]
        for batch_id in sorted(batch_ids, reverse=True):
            if exists(self._spark, self._marker(batch_id)):
                return batch_id
        return -1

    def read(self) -> DataFrame:
        """Read all committed batches, including the ``batch`` partition column."""
        last_batch_id = self.last_batch()
        schema = StructType([*self._schema, StructField("batch", LongType())])
        if last_batch_id < 0:
            return self._spark.createDataFrame([], schema)
        return (
            self._spark.read.schema(schema)
            .parquet(self._location)
            .filter(F.col("batch") <= last_batch_id)
        )

    def _marker(self, batch_id: int) -> str:
        return f"{self._location}/batch={batch_id}/_WRITTEN"
