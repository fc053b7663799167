"""Minimal file system helpers built on Spark's Hadoop connectors."""

import re
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

_MAX_WRITE_WORKERS = 8


class ManagedFolder:
    """A uniquely named folder that this object creates and owns, so it is safe to delete."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/{uuid.uuid4().hex}"
        self._file_system, self._path = _get_filesystem_and_path(spark, self.path)
        self._file_system.mkdirs(self._path)

    def delete(self) -> None:
        """Recursively delete the folder."""
        self._file_system.delete(self._path, True)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def contains_files(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder contains a file at any depth."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    return (
        file_system.exists(hadoop_path)
        and file_system.listFiles(hadoop_path, True).hasNext()
    )


def find_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the files and folders under ``folder`` whose relative path matches a glob pattern."""
    file_system, hadoop_path = _get_filesystem_and_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    if not (statuses := file_system.globStatus(hadoop_path)):
        return []
    # Join the paths in the JVM, since a Py4J round trip takes longer than listing an entry.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\0")
        .split("\0")
    )


def find_files(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Recursively list the files whose name matches a glob pattern, skipping hidden folders."""
    files = find_paths(spark, folder, pattern)
    folder_pattern = "[^._]*"
    while find_paths(spark, folder, folder_pattern):
        files += find_paths(spark, folder, f"{folder_pattern}/{pattern}")
        folder_pattern += "/[^._]*"
    return files


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file, raising ``OSError`` if the destination exists or the rename fails."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if exists(spark, new_path) or not file_system.rename(
        hadoop_path, _get_filesystem_and_path(spark, new_path)[1]
    ):
        raise OSError(f"Cannot rename {path} to {new_path}.")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def write_texts(spark: SparkSession, files: Iterable[tuple[str, str]]) -> None:
    """Write small text files concurrently from ``(path, text)`` pairs."""

    def write_file(file: tuple[str, str]) -> None:
        file_system, hadoop_path = _get_filesystem_and_path(spark, file[0])
        stream = file_system.create(hadoop_path)
        try:
            stream.write(file[1].encode())
        finally:
            stream.close()

    with ThreadPoolExecutor(_MAX_WRITE_WORKERS) as pool:
        list(pool.map(write_file, files))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
