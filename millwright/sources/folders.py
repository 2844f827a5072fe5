"""Directory operations that Spark has no API for, on any Hadoop-compatible file system."""

from __future__ import annotations

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_uri(spark: SparkSession, location: str) -> str:
    """Return a location's fully qualified URI, using the cluster's default file system if it has no scheme."""
    file_system, path = resolve_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = resolve_path(spark, location)
    return file_system.exists(path)


def create(spark: SparkSession, folder: str) -> None:
    """Create a directory and any missing parents."""
    file_system, path = resolve_path(spark, folder)
    file_system.mkdirs(path)


def rename(spark: SparkSession, folder: str, target: str) -> None:
    """Rename a directory if it exists."""
    file_system, path = resolve_path(spark, folder)
    if file_system.exists(path) and not file_system.rename(
        path, resolve_path(spark, target)[1]
    ):
        raise OSError(f"could not rename {folder} to {target}")


def matching(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted relative paths under ``folder`` that match a glob, fetched from the JVM in a single call."""
    escaped_dir = re.sub(r"([*?\[\]{}\\])", r"\\\1", folder)
    file_system, path = resolve_path(spark, f"{escaped_dir}/{pattern}")
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.globStatus(path)
    )
    joined_paths = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        if paths
        else ""
    )
    return sorted(
        "/".join(uri.split("/")[-1 - pattern.count("/") :])
        for uri in joined_paths.split("\0")
        if uri
    )


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted subdirectory names. ``folder`` may be missing, but must not contain files."""
    return matching(spark, folder, "*")


def list_completed_writes(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of subdirectories that Spark marked as complete with ``_SUCCESS``."""
    return sorted(
        marker.removesuffix("/_SUCCESS")
        for marker in matching(spark, folder, "*/_SUCCESS")
    )


def write_marker_file(spark: SparkSession, location: str, words: list[str]) -> None:
    """Write space-separated tokens to a marker file, ending with a newline so partial writes can be detected."""
    file_system, path = resolve_path(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(f"{' '.join(words)}\n".encode())
    finally:
        stream.close()


def read_marker_file(spark: SparkSession, location: str) -> list[str]:
    """Return the tokens in a marker file, or an empty list if it is missing or partially written."""
    file_system, path = resolve_path(spark, location)
    if not file_system.exists(path):
        return []
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode().rpartition("\n")[0].split()
    finally:
        stream.close()
