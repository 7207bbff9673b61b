"""Parse and restore CSV downloads archived as a table of ``file_name``, ``line_no`` and ``line_text``."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.operators.joins import broadcast_if_small
from draftlens.operators.rows import union_all
from draftlens.sources.csv_export import parse_lines
from draftlens.sources.files import move, write_marker
from draftlens.sources.scratch import create_scratch_folder
from draftlens.sources.tables import read_line_archive


def _extract_headers(archive: DataFrame) -> DataFrame:
    first_lines = archive.filter(F.col("line_no") == 1)
    return first_lines.select("file_name", F.col("line_text").alias("header"))


def parse_archive(archive: DataFrame, delimiter: str = ",") -> DataFrame:
    """Parse the archived lines directly, preserving their original file names and line numbers."""
    return parse_lines(
        archive, broadcast_if_small(_extract_headers(archive)), delimiter
    )


def restore_csv_files(
    archive: DataFrame, folder: str, lines_per_part: int = 200_000
) -> None:
    """Write the archive as CSV files under ``folder``, which must not already exist.

    Large files are split into parts, each starting with the header, to spread the write across tasks.
    """
    data_lines = archive.filter(F.col("line_no") != 1).withColumn(
        "part", F.floor(F.col("line_no") / lines_per_part)
    )
    part_headers = (
        data_lines.select("file_name", "part")
        .distinct()
        .join(_extract_headers(archive), "file_name", "left")
        .select("file_name", "part", F.coalesce("header", F.lit("")).alias("line_text"))
    )
    (
        union_all([part_headers, data_lines])
        .withColumn("file", F.concat_ws("-", F.md5("file_name"), "part"))
        .repartition("file")
        .sortWithinPartitions("file", F.asc_nulls_first("line_no"))
        .select("file", "line_text")
        .write.partitionBy("file")
        .text(folder)
    )


def deliver_new_files(archive: DataFrame, landing_dir: str) -> None:
    """Restore the archived files that are not yet in the watched landing folder.

    Files are staged in a sibling folder and moved in together, so readers never see a partial file.
    """
    spark = archive.sparkSession
    write_marker(spark, f"{landing_dir}/_INBOX", "")
    existing = spark.read.load(
        landing_dir, format="binaryFile", recursiveFileLookup=True
    )
    digests = existing.select(
        F.regexp_extract("path", r"/file=(\w+)[^/]*/[^/]+$", 1).alias("digest")
    ).distinct()
    new_lines = archive.join(
        broadcast_if_small(digests), F.md5("file_name") == F.col("digest"), "left_anti"
    )
    if not new_lines.filter(F.col("line_no") != 1).isEmpty():
        delivery_id = uuid4().hex
        restore_csv_files(new_lines, f"{landing_dir}-{delivery_id}")
        move(spark, f"{landing_dir}-{delivery_id}", f"{landing_dir}/{delivery_id}")


def restore_download(spark: SparkSession, data_dir: str) -> str:
    """Restore the download archived in ``data_dir`` and return the folder containing its CSV files."""
    folder = f"{create_scratch_folder(spark)}/csv"
    restore_csv_files(read_line_archive(spark, data_dir), folder)
    return folder
