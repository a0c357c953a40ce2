"""File system operations that Spark's readers and writers do not provide. They work on any Hadoop URI."""

import uuid
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the full paths that match a glob pattern."""
    path, fs = _resolve_hadoop_path(spark, pattern)
    file_statuses = fs.globStatus(path)
    if not file_statuses:
        return []
    # Join the paths in the JVM; fetching them individually takes several Py4J calls per path.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_statuses
    )
    return (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\0")
        .split("\0")
    )


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path including its scheme, matching how Spark reports file paths."""
    path, fs = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file if it does not exist."""
    path, fs = _resolve_hadoop_path(spark, location)
    fs.createNewFile(path)


def create_file_atomically(spark: SparkSession, location: str, content: bytes) -> bool:
    """Create a small file atomically. Return True on success, or False if another writer created it first."""
    temp_location = f"{location.rpartition('/')[0]}/_{uuid.uuid4().hex}"
    (path, fs), (temp_path, _) = _resolve_hadoop_path(
        spark, location
    ), _resolve_hadoop_path(spark, temp_location)
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.exists(path) and fs.rename(temp_path, path):
        return True
    delete_owned_path(spark, temp_location)
    if not fs.exists(path):
        raise OSError(f"could not create {location}")
    return False


def make_folder(spark: SparkSession, location: str) -> None:
    path, fs = _resolve_hadoop_path(spark, location)
    fs.mkdirs(path)


def modified_at(spark: SparkSession, location: str) -> float:
    """Return the modification time of a file or folder, in seconds since the epoch."""
    path, fs = _resolve_hadoop_path(spark, location)
    return fs.getFileStatus(path).getModificationTime() / 1000


def exists(spark: SparkSession, location: str) -> bool:
    path, fs = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    path, fs = _resolve_hadoop_path(spark, location)
    return fs.isFile(path)


def move(spark: SparkSession, location: str, target: str) -> None:
    """Move a folder to ``target``, which must not already exist."""
    (path, fs), (target_path, _) = _resolve_hadoop_path(
        spark, location
    ), _resolve_hadoop_path(spark, target)
    if fs.exists(target_path) or not fs.rename(path, target_path):
        raise OSError(f"could not move {location} to {target}")


def delete_owned_path(spark: SparkSession, location: str) -> None:
    """Delete a path recursively. Use only on uniquely named paths that the caller created in this run."""
    path, fs = _resolve_hadoop_path(spark, location)
    fs.delete(path, True)


def resolve_arrow_path(location: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for an absolute path or a ``qualify_path`` result.

    Tasks use Arrow because they have no Hadoop client.
    """
    uri = (
        f"file:{location}"
        if location.startswith("/")
        else location.replace("s3a://", "s3://", 1)
    )
    return FileSystem.from_uri(quote(uri, safe=":/@"))


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())
