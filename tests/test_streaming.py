"""Tests for streaming jobs, covering restarts between deliveries and micro-batch replay after a simulated crash."""

import datetime
from pathlib import Path

import pytest

from tallylake.domains import CANDIDATES, EXPENSES, RECEIPTS, VOTES, bronze_schema
from tallylake.sources.archives import ARCHIVES_SCHEMA
from tallylake.streaming import ingestion, totals
from tallylake.streaming.arrivals import LiveTable, StreamConfig, read_file_stream
from tests.downloads import make_download, write_downloads, make_zip
from tests.support import (
    assert_rows,
    make_clean_df,
    day,
    get_file_mtimes,
    records,
    write_raw,
)


class _StreamingJobDirs:
    """Input, output and checkpoint directories for a streaming job under test."""

    def __init__(self, spark, root: Path) -> None:
        self.spark, self.root = spark, root
        self.table = str(root / "table")
        self.schedule = StreamConfig(str(root / "progress"))

    def deliver(self, domain: str, columns: str, rows: list[tuple]) -> None:
        input_dir = self.root / domain
        write_raw(
            input_dir / f"{len(get_file_mtimes(input_dir))}.parquet",
            domain,
            records(columns, rows),
        )

    def stream(self, domain: str):
        (self.root / domain).mkdir(exist_ok=True)
        return read_file_stream(
            self.spark,
            str(self.root / domain),
            bronze_schema(domain),
            files_per_batch=1,
        )

    def crash_before_last_commit(self) -> None:
        """Delete each query's latest checkpoint commit to simulate a crash after the last batch was written."""
        for commits_dir in Path(self.schedule.checkpoint).glob("*/commits"):
            last_batch_id = max(
                int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
            )
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def site(spark, tmp_path) -> _StreamingJobDirs:
    return _StreamingJobDirs(spark, tmp_path)


def _process_available_and_read(job: LiveTable):
    job.wait()
    return job.read()


def test_archive_landing_and_logging_are_idempotent(spark, site, lake):
    def run_job():
        archives = read_file_stream(spark, str(site.root / "inbox"), ARCHIVES_SCHEMA)
        return _process_available_and_read(
            ingestion.start_landing(archives, lake.bronze, site.table, site.schedule)
        )

    # The corrupt download is synthetic test data.
    valid_zip = make_zip({"x_BRASIL.csv": b"12345"})
    corrupt_zip = b"no zip"
    write_downloads(
        site.root / "inbox",
        [
            make_download(1, corrupt_zip),
            make_download(2, valid_zip),
            make_download(3, valid_zip),
        ],
        "first",
    )
    run_job()
    initial_mtimes = get_file_mtimes(lake.bronze)
    site.crash_before_last_commit()
    write_downloads(
        site.root / "inbox",
        [make_download(4, corrupt_zip), make_download(5, valid_zip, release=2)],
        "second",
    )

    assert_rows(
        ingestion.summarize_landing(run_job()).drop("last_landed"),
        [(CANDIDATES, 2022, 5, 2, 2, 1, 10)],
    )
    assert initial_mtimes.items() < get_file_mtimes(lake.bronze).items()


def test_redelivered_receipts_are_deduplicated_in_silver(site):
    def run_job():
        return _process_available_and_read(
            ingestion.start_deduplicated_silver(
                site.stream(RECEIPTS), site.table, site.schedule
            )
        )

    columns = "sq_receita nm_candidato vr_receita ingestion_date"
    site.deliver(
        RECEIPTS,
        columns,
        [
            ("1", "ANA", "5", day(0)),
            ("1", " ANA", "5,0", day(0)),
            ("x", None, "0", day(0)),
        ],
    )
    run_job()
    site.crash_before_last_commit()
    late_rows = [
        ("1", "ANA", "5"),
        ("1", "ANA", "6"),
        ("x", "#NE", "-0"),
        (None, "x", "0"),
    ]
    site.deliver(RECEIPTS, columns, [(*row, day(400)) for row in late_rows])

    expected = [
        ("1", "ANA", 5.0),
        ("1", "ANA", 6.0),
        ("x", None, 0.0),
        (None, "x", 0.0),
    ]
    assert_rows(run_job().select("sq_receita", "nm_candidato", "vr_receita"), expected)


def test_hot_key_duplicates_are_reduced_before_state_store(site):
    site.deliver(RECEIPTS, "sq_receita", [["flood"], ["flood"], ["other"]] * 20_000)
    job = ingestion.start_deduplicated_silver(
        site.stream(RECEIPTS), site.table, site.schedule
    )
    assert_rows(
        _process_available_and_read(job).select("sq_receita"), [["flood"], ["other"]]
    )
    (state_operator,) = job.queries[0].lastProgress.stateOperators
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < 100


def test_votes_are_counted_exactly_once_and_totals_update_while_running(site):
    columns = "sq_candidato nr_turno sg_uf qt_votos_nominais ingestion_date"
    site.deliver(
        VOTES, columns, [("1", "1", None, "5", day(3)), ("2", "1", "SP", None, day(0))]
    )
    _process_available_and_read(
        totals.start_vote_totals(site.stream(VOTES), site.table, site.schedule)
    )
    site.crash_before_last_commit()

    site.deliver(
        VOTES,
        columns,
        [("1", "01", None, "-1", day(1)), ("1", "1º", None, "9", day(9))],
    )
    job = totals.start_vote_totals(
        site.stream(VOTES),
        site.table,
        StreamConfig(site.schedule.checkpoint, "1 second"),
    )
    try:
        job.queries[0].processAllAvailable()
        assert job.queries[0].isActive
        assert_rows(
            job.read(),
            [
                (2022, 1, None, "1", 2, 4, 0, day(3)),
                (2022, 1, "SP", "2", 1, 0, 0, day(0)),
            ],
        )
    finally:
        job.stop()


def test_late_expenses_update_their_event_time_week(spark, site):
    undated_path = str(site.root / "undated")

    def run_job():
        return _process_available_and_read(
            totals.start_weekly_spending(
                site.stream(EXPENSES), site.table, undated_path, site.schedule
            )
        )

    columns = "dt_despesa vr_despesa_contratada ingestion_date"
    site.deliver(
        EXPENSES,
        columns,
        [
            ("02/10/2022", "1", day(30)),
            ("03/10/2022", "2", day(30)),
            (None, "9", day(30)),
        ],
    )
    run_job()
    site.crash_before_last_commit()
    site.deliver(
        EXPENSES, columns, [("02/10/2022", "4", day(31)), ("31/09/2022", "9", day(31))]
    )

    expected = [
        (datetime.date(2022, 9, 26), 2, 5, 1, 4),
        (datetime.date(2022, 10, 3), 1, 2, 0, 0),
    ]
    assert_rows(run_job().drop("ano", "sg_partido"), expected)
    assert_rows(
        spark.read.parquet(undated_path).select("dt_despesa"), [[None], ["31/09/2022"]]
    )


def test_partial_delivery_alert_clears_when_remaining_rows_arrive(site):
    def run_monitor():
        metrics = _process_available_and_read(
            totals.start_quality_monitor(
                site.stream(EXPENSES), site.table, site.schedule
            )
        )
        return metrics.select("ingestion_date", "row_count", "alert")

    columns = "sq_candidato nm_candidato vr_despesa_contratada ingestion_date"
    site.deliver(
        EXPENSES, columns, [(None, "ANA", "-1", day(0)), ("1", "ANA", "-2", day(1))]
    )
    assert_rows(run_monitor(), [(day(0), 1, True), (day(1), 1, True)])
    site.deliver(EXPENSES, columns, [("1", "ANA", "5", day(0))] * 19)
    assert_rows(run_monitor(), [(day(0), 20, False), (day(1), 1, True)])


def test_cost_per_vote_updates_when_either_stream_advances(spark, site):
    candidates = make_clean_df(
        spark, CANDIDATES, "sq_candidato", [["1"], ["1"], ["2"], [None]]
    )

    def run_job():
        job = totals.start_cost_per_vote(
            site.stream(EXPENSES),
            site.stream(VOTES),
            candidates,
            site.table,
            site.schedule,
        )
        return _process_available_and_read(job).drop("ano")

    site.deliver(
        EXPENSES,
        "sq_candidato vr_despesa_contratada",
        [("1", "30"), ("9", "5"), (None, "5")],
    )
    assert_rows(run_job(), [("1", 30, 0, None), ("2", 0, 0, None)])
    site.crash_before_last_commit()
    site.deliver(
        VOTES,
        "sq_candidato nr_turno qt_votos_nominais",
        [("1", "1", "6"), ("1", "2", "99")],
    )
    assert_rows(run_job(), [("1", 30, 6, 5), ("2", 0, 0, None)])
