"""File system helpers built on the Hadoop FileSystem API, so they support every URI that Spark can read."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tallylake.errors import StorageError


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers ignore a file or folder with this name."""
    return name.startswith(("_", "."))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def find_data_file(spark: SparkSession, folder: str) -> str | None:
    """Return the first non-hidden file at any depth under the folder, or None, without listing the whole tree."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)

    def walk_files(parent) -> Iterator[str]:
        for status in fs.listStatus(parent):
            path = status.getPath()
            if not is_hidden(path.getName()):
                yield from (
                    walk_files(path) if status.isDirectory() else [path.toString()]
                )

    return next(walk_files(hadoop_path), None) if fs.exists(hadoop_path) else None


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not already exist."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise StorageError(f"Could not move {source} to {target}")


def make_temp_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    path = _make_unique_folder(spark, parent, label)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def scratch_folder(
    spark: SparkSession, parent: str, label: str, keep_on_error: bool = False
) -> Iterator[str]:
    """Create a uniquely named folder that is deleted when the context exits."""
    path = _make_unique_folder(spark, parent, label)
    skip_cleanup = keep_on_error
    try:
        yield path
        skip_cleanup = False
    finally:
        if not skip_cleanup:
            remove_temp_folder(spark, path)


def remove_temp_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a uniquely named temporary folder created by this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def _make_unique_folder(spark: SparkSession, parent: str, label: str) -> str:
    path = qualify_path(spark, f"{parent}/{label}-{uuid.uuid4().hex}")
    make_folder(spark, path)
    return path


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
