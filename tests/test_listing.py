"""Tests for listing bronze files on the executors."""

from unittest.mock import Mock

from pyspark.sql import DataFrameReader

from tallylake.sources.delimited import DelimitedFiles
from tests.support import assert_rows, write_file


def test_reads_headers_without_collecting_file_list(spark, tmp_path, monkeypatch):
    for release in range(40):
        write_file(
            tmp_path / f"id_remessa={release}/file.csv",
            "A;B\n1;2\n" if release % 2 else "B;A\n2;1\n",
        )
    monkeypatch.setattr(
        DataFrameReader,
        "load",
        Mock(side_effect=AssertionError("listed by a second reader")),
    )
    records_df = DelimitedFiles(spark, [str(tmp_path)]).records()
    assert_rows(
        records_df.select("id_remessa", "a", "b"),
        [(release, "1", "2") for release in range(40)],
    )


def test_header_file_paths_match_spark_reader_listing(spark, tmp_path):
    visible = [
        "a.csv",
        "x=%2F/y z/ação\xa0.csv",
        "_k=1/b.csv",
        "p/!\"#$%&'()*+,;<=>?@[\\]^`{|}~.csv",
        "q/r/s/t.csv",
    ]
    hidden = [
        "_SUCCESS",
        ".a.csv",
        "_staging/a.csv",
        "q/_retired/a.csv",
        "q/r/.b.csv",
        "q/a.csv._COPYING_",
    ]
    for name in [*visible, *hidden]:
        write_file(tmp_path / "a lake" / name, "A\n")
    root = str(tmp_path / "a lake")
    spark_paths = (
        spark.read.load(root, "binaryFile", recursiveFileLookup=True)
        .select("_metadata.file_path")
        .collect()
    )
    assert len(spark_paths) == len(visible)
    assert_rows(
        DelimitedFiles(spark, [root], recursiveFileLookup=True).headers.select("file"),
        spark_paths,
    )
