"""Tests for the shared workspace, scratch directories, scoped settings and concurrent actions."""

from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from tallylake.runtime import folders
from tallylake.runtime.actions import run_concurrently
from tallylake.runtime.settings import batched_listing
from tallylake.runtime.workspace import (
    materialize,
    materialize_result,
    passing_tables,
    release,
    replace_materialized,
    get_workspace,
)
from tallylake.sources import task_files
from tests.support import get_file_mtimes, physical_plan, session_settings, write_file

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def test_materialize_writes_to_checkpoint_dir_and_truncates_lineage(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            df = materialize(spark.range(10))
    assert df.count() == 10
    assert get_file_mtimes(tmp_path)
    assert "Range" not in physical_plan(df)


def _input_files_exist(df) -> bool:
    return all(Path(file.removeprefix("file://")).exists() for file in df.inputFiles())


def test_nested_scope_releases_intermediates_and_passes_result_to_parent(spark):
    with passing_tables():
        with passing_tables():
            intermediate_df = materialize(spark.range(3))
            inner_df = materialize_result(intermediate_df.union(intermediate_df))
        assert not _input_files_exist(intermediate_df)
        outer_df = materialize_result(inner_df.distinct())
    assert not _input_files_exist(inner_df)
    assert outer_df.count() == 3


def test_only_workspace_tables_are_released(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "theirs"))
    external_df = spark.read.parquet(str(tmp_path / "theirs"))
    first_df = replace_materialized(external_df, external_df.where("id > 0"))
    second_df = replace_materialized(first_df, first_df.where("id > 1"))
    release(external_df, first_df)
    assert [_input_files_exist(df) for df in (external_df, first_df, second_df)] == [
        True,
        False,
        True,
    ]


def test_workspace_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_workspace(SimpleNamespace(sparkContext=cluster_context, conf={}))


def test_scratch_folder_cleanup_preserves_sibling_directories(spark, tmp_path):
    write_file(tmp_path / "work-of-others" / "kept", "")
    with pytest.raises(KeyError), folders.scratch_folder(
        spark, str(tmp_path), "work"
    ) as scratch_dir:
        folders.touch(spark, f"{scratch_dir}/mine")
        raise KeyError
    assert [path.name for path in tmp_path.iterdir()] == ["work-of-others"]


def test_find_data_file_ignores_uncommitted_output_and_markers(spark, tmp_path):
    for name in (
        "_temporary/0/part-0",
        ".staging/ano=2022/part-0",
        "ano=2022/_SUCCESS",
    ):
        write_file(tmp_path / name, "")
    assert folders.find_data_file(spark, str(tmp_path)) is None
    write_file(tmp_path / "ano=2022" / "part-0", "")
    assert Path(folders.find_data_file(spark, str(tmp_path))).parts[-2:] == (
        "ano=2022",
        "part-0",
    )


def test_tasks_reuse_object_store_connection(monkeypatch):
    mock_fs = Mock()
    mock_fs.FileSystem.from_uri.return_value = ("store", "lake")
    monkeypatch.setattr(task_files, "fs", mock_fs)
    monkeypatch.setattr(task_files, "_connections", {})
    assert task_files.resolve_arrow_path("s3a://lake/bronze/a b%.csv") == (
        "store",
        "lake/bronze/a b%.csv",
    )
    assert task_files.resolve_arrow_path("s3://lake/bronze") == ("store", "lake/bronze")
    mock_fs.FileSystem.from_uri.assert_called_once_with("s3://lake")


def test_scoped_settings_are_restored_and_respect_session_overrides(spark):
    with batched_listing(spark):
        assert spark.conf.get(_LISTING_PARALLELISM_KEY, None) is not None
    assert spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None
    with session_settings(spark, {_LISTING_PARALLELISM_KEY: "3"}):
        with batched_listing(spark):
            assert spark.conf.get(_LISTING_PARALLELISM_KEY) == "3"
        assert spark.conf.get(_LISTING_PARALLELISM_KEY) == "3"


def test_setting_persists_until_last_overlapping_scope_exits(spark):
    first_scope = ExitStack()
    second_scope = ExitStack()
    first_scope.enter_context(batched_listing(spark))
    second_scope.enter_context(batched_listing(spark))
    first_scope.close()
    assert spark.conf.get(_LISTING_PARALLELISM_KEY, None) is not None
    second_scope.close()
    assert spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None


def test_run_concurrently_raises_after_remaining_actions_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            lambda divisor: counts.append(spark.range(6 // divisor).count()),
            [0, 1, 2],
        )
    assert sorted(counts) == [3, 6]
