"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A written table outlives the loss of any executor. It also has a known size, so Spark broadcasts it in a
join only when it really is small.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tallylake.runtime import folders

_workspace_folders: dict[str, str] = {}
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_temp_table_scopes: ContextVar[tuple[list[DataFrame], ...]] = ContextVar(
    "passing_tables", default=()
)


def get_workspace(spark: SparkSession) -> str:
    """Return this application's directory under the checkpoint root. It is deleted when the application exits."""
    root = _get_checkpoint_root(spark)
    if root not in _workspace_folders:
        _workspace_folders[root] = folders.make_temp_folder(spark, root, "tallylake")
    return _workspace_folders[root]


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the workspace."""
    return f"{get_workspace(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet and read it back, computing it once and truncating its lineage."""
    spark = rows.sparkSession
    path = new_temp_path(spark, "table")
    rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    for scope in _temp_table_scopes.get()[-1:]:
        scope.append(materialized_df)
    return materialized_df


def release(*tables: DataFrame) -> None:
    """Delete tables created by :func:`materialize`, which must no longer be in use. Other DataFrames are ignored."""
    for table in tables:
        if path := _materialized_paths.pop(table, None):
            folders.remove_temp_folder(table.sparkSession, path)


def replace_materialized(previous_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize the next state of an iterative computation and release the previous one."""
    materialized_df = materialize(rows)
    release(previous_df)
    return materialized_df


@contextmanager
def passing_tables() -> Iterator[None]:
    """On exit, release tables this thread materialized in the block, except those from :func:`materialize_result`."""
    tables: list[DataFrame] = []
    token = _temp_table_scopes.set((*_temp_table_scopes.get(), tables))
    try:
        yield
    finally:
        _temp_table_scopes.reset(token)
        release(*tables)


def materialize_result(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame that outlives the innermost :func:`passing_tables` scope."""
    token = _temp_table_scopes.set(_temp_table_scopes.get()[:-1])
    try:
        return materialize(rows)
    finally:
        _temp_table_scopes.reset(token)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallylake-"))
    return sc.getCheckpointDir()
