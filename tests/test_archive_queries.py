"""Check the archive queries against a reference implementation that extracts and reads archives sequentially."""

import hashlib
from collections import Counter

from tallylake.audits.landed_files import archive_file_gate, archive_header_report
from tallylake.audits.redownloads import skipped_download_changes
from tallylake.crosscheck import get_sql_path, load_query_sql, with_shared_definitions
from tallylake.domains import COLUMNS, EXPENSES
from tallylake.plans.landing import ingest_archives_to_bronze
from tallylake.plans.runs import archives_to_gold, year_run_with_gate
from tallylake.plans.silver import silver_expenses, silver_from_landed_files
from tests.downloads import (
    ExpectedLanding,
    make_download,
    simulate_landing,
    write_downloads,
    write_unpacked_tables,
    make_zip,
)
from tests.support import assert_matches_sql, assert_rows

_NULL_MARKERS = (None, "#NULO", "#NULO#", "#NE")


def _landed_files(data_dir: str) -> list[ExpectedLanding]:
    return [
        landing for landing in simulate_landing(data_dir) if landing.status == "landed"
    ]


def _key_column(file: ExpectedLanding) -> str | None:
    return next(
        (name for name in ("sq_candidato", "nm_candidato") if name in file.names), None
    )


def test_ingestion_reports_every_archive(spark, data_dir):
    expected = []
    for landing in simulate_landing(data_dir):
        metadata = (
            (len(landing.content), hashlib.sha256(landing.content).hexdigest())
            if landing.file_name
            else (None, None)
        )
        expected.append(
            (
                landing.archive,
                landing.domain,
                landing.year,
                landing.release,
                landing.status,
                landing.file_name,
                *metadata,
            )
        )
    assert {row[4] for row in expected} == {
        "landed",
        "skipped",
        "unreadable",
        "no_member",
    }
    assert_rows(ingest_archives_to_bronze(spark, data_dir), expected)


def test_landed_expenses_are_loaded_into_silver(spark, data_dir, tmp_path):
    silver_df = silver_from_landed_files(spark, data_dir)
    sql = f"SELECT ano, {', '.join(COLUMNS[EXPENSES])} FROM ({load_query_sql(silver_expenses)})"
    assert_matches_sql(
        silver_df.drop("id_remessa"), write_unpacked_tables(data_dir, tmp_path), sql
    )

    release_counts = {
        tuple(row) for row in silver_df.groupBy("ano", "id_remessa").count().collect()
    }
    files = [file for file in _landed_files(data_dir) if file.domain == EXPENSES]
    assert release_counts and release_counts <= {
        (file.year, file.release, len(file.records)) for file in files
    }


def test_daily_run_publishes_years_that_pass_quality_gates(spark, data_dir, tmp_path):
    published_years_sql = f"SELECT ano FROM ({get_sql_path(year_run_with_gate).read_text()}) WHERE outcome = 'published'"
    sql = with_shared_definitions(
        f"SELECT * FROM campaigns WHERE ano IN ({published_years_sql})"
    )
    campaigns_df = archives_to_gold(spark, data_dir)
    assert not campaigns_df.isEmpty()
    assert_matches_sql(campaigns_df, write_unpacked_tables(data_dir, tmp_path), sql)


def test_header_report_describes_every_field(spark, data_dir):
    files = _landed_files(data_dir)
    file_counts = Counter(
        (file.domain, file.year, name) for file in files for name in set(file.names)
    )
    expected = []
    for file in files:
        columns = file.names
        roles = {_key_column(file): "key", "nr_turno": "round", "dt_receita": "date"}
        spending_cols = [
            name for name in columns if name.startswith("vr_") and "despesa" in name
        ]
        vote_cols = [
            name for name in columns if name.startswith("qt_") and "votos" in name
        ]
        for index, (raw_name, name) in enumerate(zip(file.header, columns)):
            role = roles.get(name) or {"vr_": "money", "qt_": "count"}.get(
                name[:3], "text"
            )
            usage = (
                ("duplicate", False)
                if name in columns[:index]
                else (role, name in spending_cols[:1] + vote_cols[:1])
            )
            partition = (file.domain, file.year)
            expected.append(
                (
                    file.archive,
                    index + 1,
                    *partition,
                    raw_name,
                    name,
                    *usage,
                    file_counts[*partition, name],
                )
            )
    assert_rows(archive_header_report(spark, data_dir), expected)


def test_file_gate_validates_every_file(spark, data_dir):
    expected = []
    for file in _landed_files(data_dir):
        key_col, row_count = _key_column(file), len(file.records)
        null_key_count = (
            sum(record[key_col] in _NULL_MARKERS for record in file.records)
            if key_col
            else None
        )
        if row_count == 0:
            status = "empty"
        elif key_col is None:
            status = "no_key"
        else:
            status = "null_keys" if 20 * null_key_count > row_count else "passed"
        pass_flags = (status in ("passed", "no_key"), status == "passed")
        expected.append(
            (
                file.archive,
                file.domain,
                file.year,
                key_col,
                row_count,
                null_key_count,
                status,
                *pass_flags,
            )
        )
    assert_rows(archive_file_gate(spark, data_dir), expected)


def test_skipped_downloads_are_compared_record_by_record(spark, data_dir):
    def count_records(file: ExpectedLanding) -> Counter:
        return Counter(
            frozenset(field for field in record.items() if field[1] is not None)
            for record in file.records
        )

    landed_by_release = {
        (file.domain, file.year, file.release): file for file in _landed_files(data_dir)
    }
    expected = []
    for landing, extracted in zip(
        simulate_landing(data_dir), simulate_landing(data_dir, skip=False)
    ):
        if landing.status == "skipped":
            baseline = landed_by_release[landing.domain, landing.year, landing.release]
            new = count_records(extracted)
            old = count_records(baseline)
            status = (
                "identical"
                if extracted.content == baseline.content
                else "same_records" if new == old else "changed"
            )
            diff = (
                status,
                (new & old).total(),
                (new - old).total(),
                (old - new).total(),
            )
            diff = ("unusable", None, None, None) if extracted.content is None else diff
            expected.append(
                (
                    landing.archive,
                    landing.domain,
                    landing.year,
                    landing.release,
                    baseline.archive,
                    *diff,
                )
            )
    assert_rows(skipped_download_changes(spark, data_dir), expected)


def test_download_diff_ignores_layout_but_detects_duplicates_and_case_changes(
    spark, tmp_path
):
    reordered = b'"b";C; a ;A\r\n;;2;9\r\n"x";;1\r\nx;"";1\r\n'
    files = [b"A;B\n1;x\n1;x\n2;\n", reordered, b"A;B\n1;x\n1;X\n2;\n2;\n", b""]
    archives = [
        *(make_zip({"x_BRASIL.csv": content}) for content in (*files, files[0])),
        b"no zip",
    ]
    data_dir = write_downloads(
        tmp_path,
        [make_download(index, content) for index, content in enumerate(archives)],
    )
    expected = [
        (1, "same_records", 3, 0, 0),
        (2, "changed", 2, 2, 1),
        (3, "changed", 0, 0, 3),
    ]
    expected += [(4, "identical", 3, 0, 0), (5, "unusable", None, None, None)]
    assert_rows(
        skipped_download_changes(spark, data_dir).drop(
            "dominio", "ano", "id_remessa", "landed_id"
        ),
        expected,
    )
