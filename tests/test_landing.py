"""Tests for landing archives in the bronze layer. The corrupt archives are synthetic."""

import hashlib
import zipfile
from pathlib import Path

import pytest
from pyspark import TaskContext

from tallylake.domains import EXPENSES
from tallylake.errors import LandingError
from tallylake.plans.landing import land_archives, staging_folder
from tallylake.runtime.actions import create_local_df
from tallylake.sources import archives
from tallylake.sources.bronze import read_archives
from tests.downloads import make_download, write_downloads, make_zip
from tests.support import assert_rows, get_file_mtimes, write_file


@pytest.fixture
def land(spark, lake, tmp_path_factory):
    """Provide a function that lands archive table rows in bronze and returns their statuses ordered by archive id."""

    def run(downloads: list[dict], **options) -> list[str]:
        archives_df = read_archives(
            spark, write_downloads(tmp_path_factory.mktemp("downloads"), downloads)
        )
        report_df = land_archives(archives_df.repartition(3), lake.bronze, **options)
        return [row.status for row in sorted(report_df.collect())]

    return run


def _zip_national_csv(content: bytes) -> bytes:
    return make_zip({"x_BRASIL.csv": content})


def _read_files(folder: str) -> dict[str, bytes]:
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def test_lands_first_national_file_for_domain_unchanged(land, lake):
    members = {
        "brasil.pdf": b"notes",
        "x_SP.csv": b"state",
        "sub/x_Brasil.CSV": b"JO\xc3O\r\n",
        "despesas_contratadas_BRASIL.csv": b"",
    }
    assert land(
        [
            make_download(1, make_zip(members)),
            make_download(2, make_zip(members), EXPENSES),
        ]
    ) == ["landed", "landed"]
    assert _read_files(lake.bronze) == {
        "candidatos/ano=2022/id_remessa=1/1-x_Brasil.CSV": b"JO\xc3O\r\n",
        "prestacao_contas/ano=2022/id_remessa=1/2-despesas_contratadas_BRASIL.csv": b"",
    }


def test_lands_earliest_valid_download_and_leaves_no_partial_files(land, lake):
    bad_checksum_zip = make_zip(
        {"x_BRASIL.csv": b"content"}, zipfile.ZIP_STORED
    ).replace(b"content", b"CONTENT")
    downloads = [
        make_download(1, _zip_national_csv(b"later"), minute=9),
        make_download(2, _zip_national_csv(b"cut short")[:-25]),
        make_download(3, bad_checksum_zip),
        make_download(4, make_zip({"x_SP.csv": b"state"})),
        make_download(5, _zip_national_csv(b"first"), minute=1),
        make_download(6, _zip_national_csv(b"same time"), minute=1),
        make_download(7, b"no zip", minute=2),
    ]
    assert land(downloads) == [
        "skipped",
        "unreadable",
        "unreadable",
        "no_member",
        "landed",
        "skipped",
        "skipped",
    ]
    assert list(_read_files(lake.bronze).values()) == [b"first"]


def test_rerun_populates_empty_partitions_without_modifying_landed_files(land, lake):
    land([make_download(1, _zip_national_csv(b"one"), minute=5)])
    first_run_mtimes = get_file_mtimes(lake.bronze)
    Path(lake.bronze, "candidatos/ano=2022/id_remessa=2").mkdir()

    downloads = [
        make_download(2, _zip_national_csv(b"changed")),
        make_download(3, _zip_national_csv(b"two"), release=2),
    ]
    assert land(downloads) == ["skipped", "landed"]
    second_run_mtimes = get_file_mtimes(lake.bronze)
    assert first_run_mtimes.items() < second_run_mtimes.items()
    assert land(downloads) == ["skipped", "skipped"]
    assert get_file_mtimes(lake.bronze) == second_run_mtimes


@pytest.mark.parametrize("step", ["_write", "_move"])
def test_task_retry_after_write_or_move_is_idempotent(land, lake, monkeypatch, step):
    original_step = getattr(archives, step)

    def fail_on_first_attempt(*args):
        result = original_step(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise SystemError("executor lost")
        return result

    monkeypatch.setattr(archives, step, fail_on_first_attempt)
    downloads = [
        make_download(i, _zip_national_csv(b"%d" % i), release=i // 2) for i in range(6)
    ]
    assert land(downloads) == ["landed", "skipped"] * 3
    assert sorted(_read_files(lake.bronze).values()) == [b"0", b"2", b"4"]


def test_repeat_report_returns_original_statuses_for_replayed_batch(land):
    batch = [
        make_download(1, b"no zip"),
        make_download(2, _zip_national_csv(b"one")),
        make_download(3, _zip_national_csv(b"two")),
    ]
    assert (
        land(batch, repeat_report=True)
        == land(batch, repeat_report=True)
        == ["unreadable", "landed", "skipped"]
    )
    assert (
        land(
            [make_download(4, b"no zip"), make_download(5, _zip_national_csv(b"late"))],
            repeat_report=True,
        )
        == ["skipped"] * 2
    )


def test_inspect_targets_returns_file_counts_and_checksums(spark, land, lake):
    land([make_download(1, _zip_national_csv(b"one"))])
    targets_df = spark.range(1, 3).selectExpr(
        "'candidatos' AS dominio", "2022 AS ano", "id AS id_remessa"
    )
    result_df = archives.inspect_targets(targets_df, lake.bronze).drop("dominio", "ano")
    assert_rows(result_df, [(1, 1, hashlib.sha256(b"one").hexdigest()), (2, 0, None)])


def test_names_are_sanitized_to_prevent_path_traversal_and_hidden_files(land, lake):
    assert land(
        [make_download(1, make_zip({"../../_BRASIL.csv": b"one"}), domain="../up")]
    ) == ["landed"]
    assert list(get_file_mtimes(lake.bronze)) == [
        "%2e%2e%2fup/ano=2022/id_remessa=1/1-_BRASIL.csv"
    ]


def test_write_failure_raises_after_other_targets_are_landed(land, lake):
    Path(lake.bronze).mkdir()
    Path(lake.bronze, "blocked").write_bytes(b"in the way")
    with pytest.raises(LandingError, match="1 national files"):
        land(
            [
                make_download(1, _zip_national_csv(b"one"), domain="blocked"),
                make_download(2, _zip_national_csv(b"two")),
            ]
        )
    assert sorted(_read_files(lake.bronze).values()) == [b"in the way", b"two"]


def test_lands_archives_directly_from_source_directory(spark, lake, tmp_path):
    source_dir = tmp_path / "my downloads"
    source_dir.mkdir()
    (source_dir / "100% whole.ZIP").write_bytes(_zip_national_csv(b"x" * 3_000_000))
    (source_dir / "notes.txt").write_bytes(b"notes")
    report_df = land_archives(
        archives.list_archives(spark, str(source_dir), "vagas", 2018), lake.bronze
    )
    assert [(row.status, row.file_bytes) for row in report_df.collect()] == [
        ("landed", 3_000_000)
    ]
    assert list(_read_files(lake.bronze).values()) == [b"x" * 3_000_000]


def test_unavailable_archive_reserves_its_target_without_blocking_others(
    spark, lake, tmp_path
):
    # (release, content) for each download. The first download's file is initially missing.
    downloads = [
        (1, None),
        (1, _zip_national_csv(b"later")),
        (2, b"PK"),
        (2, _zip_national_csv(b"x")[9:]),
        (2, _zip_national_csv(b"other")),
    ]
    rows = [
        (i, release, f"file:{tmp_path}/{i}.zip")
        for i, (release, _) in enumerate(downloads)
    ]
    for i, (_, content) in enumerate(downloads[1:], start=1):
        (tmp_path / f"{i}.zip").write_bytes(content)
    df = create_local_df(
        spark, rows, "id_arquivo bigint, id_remessa bigint, path string"
    )
    df = df.selectExpr(
        "*",
        "'vagas' AS dominio",
        "2022 AS ano",
        "timestamp_seconds(id_arquivo) AS ts_download",
    )

    with pytest.raises(LandingError, match="1 national files"):
        land_archives(df, lake.bronze)
    assert list(_read_files(lake.bronze).values()) == [b"other"]
    (tmp_path / "0.zip").write_bytes(_zip_national_csv(b"first"))
    land_archives(df, lake.bronze)
    assert sorted(_read_files(lake.bronze).values()) == [b"first", b"other"]


def test_resumed_run_cleans_up_only_its_own_staging_directory(land, lake):
    for run_id in ("mine", "../theirs"):
        write_file(Path(staging_folder(lake.bronze, run_id), "unfinished"), run_id)
    land([make_download(1, _zip_national_csv(b"one"))], run_id="mine")
    assert sorted(_read_files(lake.bronze).values()) == [b"../theirs", b"one"]
