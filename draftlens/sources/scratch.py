"""Store intermediate results in the shared checkpoint folder, where they survive executor loss."""

import re
import tempfile
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from draftlens.sources.files import make_temporary_folder

_LOCAL_MASTER = re.compile(r"local(\[.*\])?")
_PARQUET_WRITE_INTERVAL = 8


def _get_checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, falling back to a temporary folder only in local mode."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not _LOCAL_MASTER.fullmatch(context.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="draftlens-"))
        return context.getCheckpointDir()
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession) -> str:
    """A new, empty folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    folder = f"{_get_checkpoint_root(spark).rstrip('/')}/draftlens-{uuid4().hex}"
    make_temporary_folder(spark, folder)
    return folder


def overwrite_table(
    df: DataFrame, location: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``location`` and read it back."""
    writer = df.write.option("partitionOverwriteMode", "static")
    writer.parquet(location, mode="overwrite", partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def checkpoint(df: DataFrame) -> DataFrame:
    """Save ``df`` as a reliable checkpoint so it can be reused without recomputation."""
    _get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Save ``df`` as a temporary Parquet table so it can be reused without recomputation.

    This has more overhead than a checkpoint, but enables column and partition pruning downstream
    and gives the planner accurate size statistics.
    """
    return overwrite_table(
        df, f"{create_scratch_folder(df.sparkSession)}/rows", partition_by
    )


def truncate_lineage(df: DataFrame, iteration: int) -> DataFrame:
    """Save an iteration's result so the next iteration's plan starts from the saved data.

    A checkpoint inherits the planner's size estimate. A loop that joins its state twice squares that
    estimate on each iteration, until arithmetic on it stalls planning. Writing to Parquet every few
    iterations resets it.
    """
    return (
        checkpoint(df) if (iteration + 1) % _PARQUET_WRITE_INTERVAL else materialize(df)
    )
