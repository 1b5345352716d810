"""Tests for reading bronze CSV files with varying layouts, and Parquet copies. The malformed files are synthetic."""

import csv
import io
import random
from pathlib import Path

from tallylake.domains import VOTES
from tallylake.sources.bronze import read_bronze
from tests.support import assert_rows, records, session_settings, write_file, write_raw


def _round_trip_bronze(spark, lake, files: dict[str, str], columns=None):
    for name, text in files.items():
        write_file(Path(lake.bronze, VOTES, name), text)
    return read_bronze(spark, lake.bronze, VOTES, columns=columns).drop(
        "ingestion_date"
    )


def test_matches_columns_by_name_ignoring_order_case_and_padding(spark, lake):
    files = {
        "ano=2022/id_remessa=1/a.csv": '"SQ_CANDIDATO";" NM Candidato "\n"1";"JOÃO"\n',
        "ano=2022/id_remessa=2/a b%.csv": "nm_candidato;EXTRA;Sq Candidato;NM_CANDIDATO\r\nRUI;x;2;shadowed\r\n",
        "ano=2018/id_remessa=3/a.csv": "\n\nSQ_CANDIDATO\n3",
        "ano=2018/id_remessa=4/a.csv": "SQ_CANDIDATO\n",
        "ano=2018/id_remessa=5/a.csv": "",
    }
    df = _round_trip_bronze(
        spark, lake, files, ["sq_candidato", "nm_candidato", "sg_uf"]
    )
    assert_rows(
        df,
        [
            ("1", "JOÃO", None, 2022, 1),
            ("2", "RUI", None, 2022, 2),
            ("3", None, None, 2018, 3),
        ],
    )
    assert set(_round_trip_bronze(spark, lake, {}).columns) == {
        "sq_candidato",
        "nm_candidato",
        "extra",
        "ano",
        "id_remessa",
    }


def test_handles_quoting_padding_and_ragged_records(spark, lake):
    lines = [
        "A;B",
        '" x; ""y"" ";"back\\"',
        "",
        '"";',
        "short",
        "1;2;surplus",
        ' padded ;5" disk',
        '#NE;""""',
        "A;B",
    ]
    expected = [
        (' x; "y" ', "back\\"),
        (None, None),
        ("short", None),
        ("1", "2"),
        (" padded ", '5" disk'),
    ]
    expected += [("#NE", '"'), ("A", "B")]
    assert_rows(
        _round_trip_bronze(spark, lake, {"ano=2022/a.csv": "\n".join(lines)}).drop(
            "ano"
        ),
        expected,
    )


def test_round_trip_preserves_latin_1_text(spark, lake):
    rng = random.Random(1)
    alphabet = [chr(code) for code in range(256) if chr(code) not in "\r\n"] + list(
        '";\\ #\t,'
    ) * 60
    rows = [
        ["".join(rng.choices(alphabet, k=rng.randint(0, 6))) for _ in "ABC"]
        for _ in range(20_000)
    ]
    rows.append(['";' * 600_000, " ", ""])
    files = {}
    for quoting in (csv.QUOTE_ALL, csv.QUOTE_MINIMAL):
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=";", quoting=quoting).writerows(
            [list("ABC"), *rows]
        )
        files[f"ano=2022/{quoting}.csv"] = buffer.getvalue()
    assert_rows(
        _round_trip_bronze(spark, lake, files).drop("ano"),
        [[value or None for value in row] for row in rows] * 2,
    )


def test_splits_large_file_into_multiple_partitions(spark, lake):
    files = {
        "ano=2022/a.csv": "A;B\n" + "á;1\n" * 20_000,
        "ano=2022/b.csv": "B;A\n2;é\n",
    }
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        df = _round_trip_bronze(spark, lake, files)
        assert df.rdd.getNumPartitions() > 4
        assert_rows(df.groupBy("a", "b").count(), [("á", "1", 20_000), ("é", "2", 1)])


def test_filters_parquet_copies_by_year(spark, lake):
    for year in (2018, 2022):
        rows = records("sq_candidato ano", [(str(year), year)])
        write_raw(Path(lake.bronze, VOTES, f"ano={year}", "rows.parquet"), VOTES, rows)
    assert_rows(
        read_bronze(spark, lake.bronze, VOTES, [2018, 2030]).select(
            "sq_candidato", "ano"
        ),
        [("2018", 2018)],
    )


def test_returns_no_rows_for_missing_or_empty_files(spark, lake):
    assert (
        _round_trip_bronze(spark, lake, {}, ["sq_candidato"])
        .select("sq_candidato", "ano")
        .isEmpty()
    )
    assert (
        _round_trip_bronze(spark, lake, {"ano=2022/a.csv": ""}, ["sq_candidato"])
        .select("sq_candidato", "ano")
        .isEmpty()
    )


def test_oversized_header_field_does_not_affect_other_files(spark, lake):
    files = {
        "ano=2022/good.csv": "SQ_CANDIDATO\n1\n",
        "ano=2022/long.csv": "x" * 140_000 + "\n2\n",
    }
    assert_rows(
        _round_trip_bronze(spark, lake, files, ["sq_candidato"]),
        [("1", 2022), (None, 2022)],
    )
