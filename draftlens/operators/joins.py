"""Many-to-one joins that tolerate skewed join keys."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.sources.scratch import checkpoint

MAX_BROADCAST_BYTES = 64 << 20
_BYTES_PER_ENTRY = 32


def lookup_join(
    rows: DataFrame, table: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one row per key, using null-safe equality.

    No join strategy is forced: Spark broadcasts the table if its runtime size allows, and otherwise
    splits skewed partitions. Skew handling applies only when both sides come directly from a
    shuffle, which is not true of a table just aggregated on the join keys. Null-safe keys hash
    differently from grouping keys, so here the table always gets that shuffle.
    """
    aliases = {key: f"_lookup_{key}" for key in join_keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Scan a table to check whether it is small enough to broadcast, using actual string lengths."""
    row_bytes = (
        F.octet_length(F.struct("*").cast("string"))
        + 8 * len(table.columns)
        + _BYTES_PER_ENTRY
    )
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint a lookup table and add a broadcast hint if it is small enough.

    Without the hint, Spark only learns that an aggregate is small after it has started shuffling
    the other side. The hint avoids that shuffle. Larger tables fall back to a shuffle join.
    """
    checkpointed_df = checkpoint(table)
    return (
        F.broadcast(checkpointed_df)
        if fits_broadcast(checkpointed_df)
        else checkpointed_df
    )


def create_lookup_table(spark: SparkSession, table: pa.Table) -> DataFrame:
    """Convert an Arrow table to a DataFrame, with a broadcast hint if it fits. Runs no Spark job."""
    df = spark.createDataFrame(table)
    return (
        F.broadcast(df)
        if table.nbytes + _BYTES_PER_ENTRY * len(table) <= MAX_BROADCAST_BYTES
        else df
    )
