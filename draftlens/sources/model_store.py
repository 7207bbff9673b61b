"""Read and write a set of Parquet tables in one folder, with a subfolder named after each table."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from draftlens.sources.files import read_marker, write_marker
from draftlens.sources.scratch import overwrite_table

_MARKER = "_STATE"


class UnfinishedBuildError(RuntimeError):
    """Raised when a folder does not contain a completed build."""


def write_tables(
    spark: SparkSession,
    names: Iterable[str],
    build_table: Callable[[str], DataFrame],
    folder: str,
) -> dict[str, DataFrame]:
    """Overwrite the named tables in a folder and return DataFrames that read the written data.

    The folder is marked unfinished until the last table is written. An interrupted run therefore
    cannot be read as a mix of old and new tables, and rerunning it recovers the build.
    """
    write_marker(spark, f"{folder}/{_MARKER}", "unfinished")
    tables = _run_concurrently(
        spark,
        names,
        lambda name: overwrite_table(build_table(name), f"{folder}/{name}"),
    )
    write_marker(spark, f"{folder}/{_MARKER}", "finished")
    return tables


def read_tables(
    spark: SparkSession, names: Iterable[str], folder: str
) -> dict[str, DataFrame]:
    """Read tables written by ``write_tables``, without modifying the folder."""
    if read_marker(spark, f"{folder}/{_MARKER}") != "finished":
        raise UnfinishedBuildError(
            f"No finished build in {folder}; run the build again."
        )
    return _run_concurrently(
        spark, names, lambda name: spark.read.parquet(f"{folder}/{name}")
    )


def _run_concurrently(
    spark: SparkSession, names: Iterable[str], job: Callable[[str], DataFrame]
) -> dict[str, DataFrame]:
    """Run one Spark job per table concurrently, so small tables do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job), name)
            for name in names
        }
        return {name: future.result() for name, future in futures.items()}
