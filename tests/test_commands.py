"""End-to-end CLI tests, from synthetic CSV files in the source format to the wide table and its reports."""

import datetime
import os
import subprocess
import sys
from decimal import Decimal
from operator import attrgetter
from pathlib import Path

import pytest

import tallylake
from tallylake.cli import clean, compact, gold, land, quality, report, run
from tallylake.domains import ASSETS, CANDIDATES, EXPENSES, SEATS, VOTES
from tallylake.plans.gold import read_gold
from tallylake.sources.lake import Lake
from tests.downloads import make_zip
from tests.support import assert_rows, get_file_mtimes, write_file

_FILES = {
    CANDIDATES: """\
"SQ_CANDIDATO";" NM Candidato ";"SG_UF";"SG_PARTIDO";"DS_CARGO";"DS_COR_RACA";"DS_GENERO";"NR_TURNO"
"1";" ANA ";"SP";"P1";"PREFEITO";"PARDA";"FEMININO";"1"
"1";"ANA";"SP";"P1";"PREFEITO";"PARDA";"FEMININO";"2"
"2";"JOÃO";"RJ";"P2";"GOVERNADOR";"#NULO";"MASCULINO";"1"
"3";"RUI";"#NE";"P3";"SENADOR";"#NE#";"#NULO#";"1"
""",
    ASSETS: "SQ_CANDIDATO;VR_BEM_CANDIDATO\n1;1000,50\n1;-1\n1;250,25\n2;#NULO#\n2;1.234,56\n9;7,00\n",
    VOTES: "SQ_CANDIDATO;NR_TURNO;QT_VOTOS_NOMINAIS\n1;1;6\n1;1;4\n1;2;99\n2;1;0\n2;#NE;5\n",
    EXPENSES: "SQ_CANDIDATO;VR_DESPESA_CONTRATADA\n1;100,00\n1;0,01\n2;50,00\n3;-3,00\n",
}
_EXPECTED_CAMPAIGNS = [
    (
        2022,
        "1",
        "ANA",
        "SP",
        "P1",
        "PREFEITO",
        "PARDA",
        "FEMININO",
        Decimal("1250.75"),
        Decimal("100.01"),
        10,
        10,
    ),
    (2022, "2", "JOÃO", "RJ", "P2", "GOVERNADOR", None, "MASCULINO", 0, 50, 0, None),
    (2022, "3", "RUI", None, "P3", "SENADOR", "#NE#", None, 0, 0, 0, None),
]
_LANDED_AT = datetime.datetime(2022, 11, 1, 12, tzinfo=datetime.UTC)


def _bucket_args(lake: Lake, *layers: str) -> list[str]:
    return [f"--{layer}_bucket={getattr(lake, layer)}" for layer in layers]


def _write_bronze(lake: Lake, files: dict[str, str], year: int = 2022) -> None:
    for domain, text in files.items():
        path = Path(lake.bronze, domain, f"ano={year}", "x_BRASIL.csv")
        write_file(path, text)
        os.utime(path, (_LANDED_AT.timestamp(), _LANDED_AT.timestamp()))


def _add_name_column(text: str) -> str:
    header, *lines = text.splitlines()
    return "\n".join([f"{header};NM_CANDIDATO", *(f"{line};X" for line in lines)])


def test_standalone_commands_exchange_data_through_storage(
    spark, lake, tmp_path, table_name
):
    _write_bronze(lake, _FILES)
    for domain in _FILES:
        assert (
            clean.main(
                [
                    f"--domain={domain}",
                    "--year=2022",
                    *_bucket_args(lake, "bronze", "silver"),
                ]
            )
            == 0
        )
    assert (
        quality.main([f"--date={_LANDED_AT.date()}", *_bucket_args(lake, "silver")])
        == 0
    )
    assert gold.main(["--year=2022", *_bucket_args(lake, "silver", "gold")]) == 0
    assert_rows(read_gold(spark, lake.gold), _EXPECTED_CAMPAIGNS)

    assert compact.main(_bucket_args(lake, "silver")) == 0
    options = ["--year=2022", "--zero_votes_as_one", f"--table={table_name}"]
    assert gold.main([*options, *_bucket_args(lake, "silver", "gold")]) == 0
    costs_df = spark.sql(f"SELECT sq_candidato, custo_por_voto_reais FROM {table_name}")
    assert_rows(costs_df, [("1", 10), ("2", 50), ("3", 0)])

    output_path = str(tmp_path / "conflicts")
    args = [
        "--report=candidate_key_conflicts",
        f"--output={output_path}",
        *_bucket_args(lake, "silver", "gold"),
    ]
    assert report.main([*args, "--format=csv"]) == 0
    assert report.main(args) == 1
    assert_rows(
        spark.read.csv(output_path, header=True).select("sq_candidato", "row_count"),
        [("1", "2")],
    )


def test_run_publishes_valid_years_and_reports_failed_years(
    spark, lake, caplog, table_name
):
    files_with_names = {
        **_FILES,
        VOTES: _add_name_column(_FILES[VOTES]),
        EXPENSES: _add_name_column(_FILES[EXPENSES]),
    }
    _write_bronze(lake, {**files_with_names, ASSETS: "SQ_CANDIDATO\n"}, 2014)
    _write_bronze(lake, {**files_with_names, ASSETS: _FILES[ASSETS] + "1;-2\n"}, 2018)
    _write_bronze(lake, files_with_names, 2022)
    args = [f"--table={table_name}", *_bucket_args(lake, "bronze", "silver", "gold")]

    assert run.main(args) == 1
    assert f"2014: clean_failed; {ASSETS} of 2014: failed_empty" in caplog.text
    assert (
        f"2018: quality_failed; {ASSETS}: vr_bem_candidato breaks non_negative"
        in caplog.text
    )
    first_run_rows = spark.table(table_name).collect()
    assert_rows(read_gold(spark, lake.gold), _EXPECTED_CAMPAIGNS)

    _write_bronze(lake, {SEATS: "SG_UF;DS_CARGO;QT_VAGA\nSP;PREFEITO;1\n"})
    assert run.main([*args, "--year=2022", f"--also={SEATS}"]) == 0
    assert get_file_mtimes(Path(lake.silver, SEATS))
    assert_rows(spark.table(table_name), first_run_rows)


def test_run_from_archives_infers_columns_and_supports_custom_lake_layout(
    spark, tmp_path, table_name
):
    files = {**_FILES, VOTES: _FILES[VOTES].replace("_NOMINAIS", ";CD_NOVO")}
    files[EXPENSES] = _FILES[EXPENSES].replace("_CONTRATADA", "")
    for domain, text in files.items():
        archive_dir = tmp_path / "downloads" / domain / "ano=2022"
        archive_dir.mkdir(parents=True)
        (archive_dir / "all.zip").write_bytes(
            make_zip({"despesas_contratadas_BRASIL.csv": text.encode("iso-8859-1")})
        )
    lake = Lake(
        f"{tmp_path}/lake/{{domain}}/raw",
        f"{tmp_path}/lake/{{domain}}/silver",
        f"{tmp_path}/gold",
    )
    args = [f"--archives={tmp_path}/downloads", f"--table={table_name}"]

    assert run.main([*args, *_bucket_args(lake, "bronze", "silver", "gold")]) == 0
    assert read_gold(spark, lake.gold).columns[-3:-1] == [
        "total_vr_despesa",
        "total_qt_votos",
    ]
    assert_rows(read_gold(spark, lake.gold), _EXPECTED_CAMPAIGNS)
    votes_df = spark.read.parquet(f"{tmp_path}/lake/{VOTES}/silver/ano=2022")
    assert "cd_novo" in votes_df.columns
    assert (
        quality.main(
            [f"--date={votes_df.first().ingestion_date}", *_bucket_args(lake, "silver")]
        )
        == 0
    )


def test_report_only_publishes_despite_violations_and_failed_rerun_preserves_gold(
    spark, lake, caplog, table_name
):
    args = [f"--table={table_name}", *_bucket_args(lake, "bronze", "silver", "gold")]
    _write_bronze(lake, {**_FILES, ASSETS: _FILES[ASSETS] + "9;-2\n"})
    assert run.main([*args, "--report_only"]) == 0
    assert (
        f"2022: published; {ASSETS}: vr_bem_candidato breaks non_negative"
        in caplog.text
    )

    _write_bronze(
        lake, {**_FILES, CANDIDATES: _FILES[CANDIDATES].replace("DS_GENERO", "OUTRA")}
    )
    assert run.main(args) == 1
    assert f"2022: gold_failed; {CANDIDATES} lacks ds_genero" in caplog.text
    assert_rows(read_gold(spark, lake.gold), _EXPECTED_CAMPAIGNS)


def test_land_fails_until_valid_archive_is_available(spark, lake, tmp_path):
    downloads_dir = tmp_path / "downloads"
    write_file(downloads_dir / "first.zip", "no zip")
    args = [
        f"--archives={downloads_dir}",
        f"--domain={VOTES}",
        "--year=2022",
        *_bucket_args(lake, "bronze"),
    ]
    assert land.main(args) == 1
    (downloads_dir / "second.zip").write_bytes(make_zip({"x_BRASIL.csv": b"A\n1\n"}))
    assert [land.main(args), land.main(args)] == [0, 0]
    assert len(get_file_mtimes(lake.bronze)) == 1


def test_commands_fail_on_empty_lake_without_writing_output(spark, lake, tmp_path):
    assert (
        clean.main(
            [
                f"--domain={VOTES}",
                "--year=2022",
                *_bucket_args(lake, "bronze", "silver"),
            ]
        )
        == 1
    )
    assert quality.main(["--date=2022-11-01", *_bucket_args(lake, "silver")]) == 1
    assert gold.main(["--year=2022", *_bucket_args(lake, "silver", "gold")]) == 1
    assert run.main(_bucket_args(lake, "bronze", "silver", "gold")) == 1
    assert (
        report.main(
            [
                "--report=asset_mix",
                f"--output={tmp_path}/out",
                *_bucket_args(lake, "silver", "gold"),
            ]
        )
        == 1
    )
    assert not get_file_mtimes(tmp_path)


@pytest.mark.parametrize(
    "command",
    [clean, compact, gold, land, quality, report, run],
    ids=attrgetter("__name__"),
)
def test_missing_arguments_are_rejected(command):
    with pytest.raises(SystemExit) as exc_info:
        command.main([])
    assert exc_info.value.code == 2


def test_command_propagates_exit_code_in_subprocess(lake):
    command = [
        sys.executable,
        "-m",
        gold.__name__,
        "--year=2022",
        *_bucket_args(lake, "silver", "gold"),
    ]
    project_root = Path(tallylake.__file__).parents[1]
    result = subprocess.run(
        command, cwd=project_root, capture_output=True, text=True, timeout=300
    )
    assert result.returncode == 1
    assert "No data for 2022" in result.stderr
