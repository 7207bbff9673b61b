"""Read the input tables of a data folder, each a Parquet file or folder named ``<table>.parquet``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from draftlens.operators.rows import complete_rows, filter_by_selection
from draftlens.schema import FEED_SCHEMA, LINE_SCHEMA, MATCH_SCHEMA, SELECTION_SCHEMA
from draftlens.sources.files import exists
from draftlens.sources.scratch import create_scratch_folder


def read_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the season's match export, typed but not cleaned."""
    return spark.read.schema(MATCH_SCHEMA).parquet(f"{data_dir}/match_rows.parquet")


def read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the match export, keeping only complete rows."""
    return complete_rows(read_matches(spark, data_dir))


def feed_location(data_dir: str) -> str:
    """Return the path of the feed table."""
    return f"{data_dir}/match_feed.parquet"


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed messages sent since the export, one per row. May contain duplicates."""
    return spark.read.schema(FEED_SCHEMA).parquet(feed_location(data_dir))


def read_line_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a raw CSV download, archived as one row per file and line."""
    return spark.read.schema(LINE_SCHEMA).parquet(f"{data_dir}/export_lines.parquet")


def read_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the league, split, patch and role filters saved by dashboard users."""
    return spark.read.schema(SELECTION_SCHEMA).parquet(
        f"{data_dir}/dashboard_filters.parquet"
    )


def create_filtered_data_dir(
    spark: SparkSession, data_dir: str, **filters: Sequence[str]
) -> str:
    """Return a data folder filtered by league, split and patch, usable as input to any query.

    Matching rows are copied to a scratch folder. The raw line archive cannot be filtered and is omitted.
    """
    if not any(filters.values()):
        return data_dir
    folder = create_scratch_folder(spark)
    for table, table_filters in {
        "match_rows": filters,
        "match_feed": filters,
        "dashboard_filters": {},
    }.items():
        if exists(spark, source := f"{data_dir}/{table}.parquet"):
            filter_by_selection(
                spark.read.parquet(source), **table_filters
            ).write.parquet(f"{folder}/{table}.parquet")
    return folder
