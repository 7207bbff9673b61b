"""File system operations missing from the DataFrame API, using the session's Hadoop configuration."""

import re
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the path with its scheme and authority, so it resolves identically in every process."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def resolve_arrow_path(location: str) -> tuple[FileSystem, str]:
    """Resolve a ``qualify_path`` result to an Arrow file system and path, as tasks have no session."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", location), safe=":/@"))


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a single file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.isFile(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if the folder does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return [status.getPath().getName() for status in file_system.listStatus(path)]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder. The target must not already exist."""
    file_system, path = _resolve_hadoop_path(spark, source)
    if exists(spark, target) or not file_system.rename(
        path, _resolve_hadoop_path(spark, target)[1]
    ):
        raise OSError(f"Cannot move {source} to {target}.")


def write_marker(spark: SparkSession, location: str, text: str) -> None:
    """Write a short status string to a marker file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.create(path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, location: str) -> str | None:
    """Return the contents of a marker file, or None if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return None
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def make_temporary_folder(spark: SparkSession, location: str) -> None:
    """Create a folder that is deleted when the application exits. It must not already exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if file_system.exists(path):
        raise FileExistsError(location)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
