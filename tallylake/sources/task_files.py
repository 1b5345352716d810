"""File access from Python workers, where Spark's Hadoop FileSystem API is unavailable."""

import re
from collections.abc import Iterable, Iterator
from functools import partial
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tallylake.runtime.actions import create_local_df
from tallylake.runtime.folders import qualify_path

# Characters that Spark escapes in file URIs, and hidden paths that its readers ignore.
_UNSAFE_URI_CHARS = re.compile(r'[\s\x00-\x1f\x7f-\x9f"#%<>?\[\\\]^`{|}]')
_HIDDEN_PATH_PATTERN = re.compile(r"/(\.[^/]*|_[^/=]*|[^/]*\._COPYING_)(/|$)")

# Connecting to remote storage costs an extra request, so cache connections instead of reconnecting for each file.
_connections: dict[str, tuple[fs.FileSystem, str]] = {}


def resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-qualified URI to an Arrow file system and a path within it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub(r"^file:(//)?", "", uri)
    authority, path = re.fullmatch(
        r"(\w+://[^/]*)(.*)", re.sub(r"^s3[an]:", "s3:", uri)
    ).groups()
    if authority not in _connections:
        _connections[authority] = fs.FileSystem.from_uri(authority)
    file_system, root = _connections[authority]
    return file_system, root.rstrip("/") + path


def list_files(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Each visible ``file`` at or below the paths, named as in Spark's ``_metadata.file_path``.

    Tasks share out what the folders hold and list it. Unlike a reader's listing, the names are never collected.
    """
    paths_df = create_local_df(
        spark,
        [[_escape_uri(qualify_path(spark, path))] for path in paths],
        "file string",
    )
    for recursive in (False, True):
        paths_df = paths_df.mapInArrow(
            partial(_expand_path_batches, recursive), paths_df.schema
        )
        paths_df = paths_df.repartition(spark.sparkContext.defaultParallelism, "file")
    return paths_df


def _expand_path_batches(
    recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entry_uris = [
            _escape_uri(entry)
            for uri in batch["file"].to_pylist()
            for entry in _list_entries(unquote(uri), recursive)
        ]
        yield pa.record_batch({"file": pa.array(entry_uris, pa.string())})


def _list_entries(uri: str, recursive: bool) -> list[str]:
    """List a directory's direct children, or all files under it if ``recursive``. For a file, return just its URI."""
    file_system, path = resolve_arrow_path(uri)
    if file_system.get_file_info(path).is_file:
        return [uri]
    entries = file_system.get_file_info(fs.FileSelector(path, recursive=recursive))
    rel_paths = (
        entry.path.removeprefix(path.rstrip("/"))
        for entry in entries
        if entry.is_file or not recursive
    )
    return [
        uri.rstrip("/") + rel_path
        for rel_path in rel_paths
        if not _HIDDEN_PATH_PATTERN.search(rel_path)
    ]


def _escape_uri(uri: str) -> str:
    return _UNSAFE_URI_CHARS.sub(lambda match: quote(match[0]), uri)
