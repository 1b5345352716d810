"""Tests for lake maintenance: silver partitions, backfills, compaction and review of a rebuilt year."""

from decimal import Decimal
from pathlib import Path

import pytest

from tallylake.domains import EXPENSES
from tallylake.errors import ColumnsError, QualityError
from tallylake.operators.cleaning import clean_for_silver
from tallylake.plans.backfill import backfill, find_failed_deliveries
from tallylake.plans.compaction import compact_silver
from tallylake.plans.gold import read_gold
from tallylake.plans.versions import compare_versions, replace_after_review
from tallylake.reports.measures import TOTAL_SPENDING
from tallylake.sources import merging
from tallylake.sources.silver import (
    DELIVERY_KEY,
    read_ingestion_dates,
    read_silver,
    replace_silver_years,
)
from tests.support import (
    assert_rows,
    make_campaigns_df,
    day,
    get_file_mtimes,
    physical_plan,
    make_raw_df,
)


def _create_expenses_df(spark, rows):
    """Create a silver expenses DataFrame from (year, days after the election, name, amount) tuples."""
    dated_rows = [(year, day(offset), *rest) for year, offset, *rest in rows]
    return clean_for_silver(
        make_raw_df(
            spark,
            EXPENSES,
            "ano ingestion_date nm_candidato vr_despesa_contratada",
            dated_rows,
        )
    )


def _read_candidate_names(spark, table) -> list[str]:
    return sorted(row.nm_candidato for row in read_silver(spark, str(table)).collect())


def test_replacing_year_removes_stale_partitions_and_year_level_files(spark, tmp_path):
    table = str(tmp_path)
    year_partitioned_df = _create_expenses_df(
        spark, [(2018, 1, "other", "1"), (2022, 1, "loose", "1")]
    )
    year_partitioned_df.write.partitionBy("ano").parquet(table, "append")
    replace_silver_years(
        _create_expenses_df(spark, [(2022, 0, "stale", "1"), (2022, 1, "old", "1")]),
        table,
        [2022],
    )
    replace_silver_years(
        _create_expenses_df(spark, [(2022, 1, "new", "1"), (2022, 2, "late", "1")]),
        table,
        [2022],
    )
    assert _read_candidate_names(spark, table) == ["late", "new", "other"]
    assert_rows(
        read_ingestion_dates(spark, table, [day(1)]).select("ano", "nm_candidato"),
        [(2018, "other"), (2022, "new")],
    )


def test_backfill_overwrites_only_failed_partitions(spark, tmp_path):
    table = str(tmp_path)
    rows = [
        (2018, 1, "same day", "1"),
        (2022, 0, "", "-1"),
        (2022, 1, "gone", "1"),
        (2022, 1, "typo", "-2"),
    ]
    replace_silver_years(
        _create_expenses_df(spark, [*rows, (2022, 2, None, "1")]), table, [2018, 2022]
    )
    failed_deliveries = find_failed_deliveries(spark, table)
    assert failed_deliveries == [(2022, day(1)), (2022, day(2))]
    unaffected_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(table).items()
        if "2018" in path[:8] or str(day(0)) in path
    }

    with pytest.raises(ColumnsError):
        backfill(
            _create_expenses_df(spark, rows).drop("sg_uf"), table, failed_deliveries
        )
    with pytest.raises(QualityError, match="non_negative"):
        backfill(_create_expenses_df(spark, rows), table, failed_deliveries)
    for _ in range(2):
        backfill(
            _create_expenses_df(
                spark, [(2022, 1, "typo", "2"), (2022, 0, "not asked for", "1")]
            ),
            table,
            failed_deliveries,
        )
        assert _read_candidate_names(spark, table) == ["", "same day", "typo"]
    assert (
        len(unaffected_mtimes) == 2
        and unaffected_mtimes.items() < get_file_mtimes(table).items()
    )
    assert not (tmp_path / f"ano=2022/ingestion_date={day(2)}").exists()


class TestCompaction:
    NAMES = ["alone", *["copy"] * 60]

    @pytest.fixture
    def table(self, spark, tmp_path) -> str:
        df = _create_expenses_df(
            spark, [(2022, int(name == "copy"), name, "1") for name in self.NAMES]
        ).coalesce(1)
        df.write.option("maxRecordsPerFile", 10).partitionBy(*DELIVERY_KEY).parquet(
            str(tmp_path), "append"
        )
        return str(tmp_path)

    def test_merges_files_to_target_size_and_skips_compacted_partitions(
        self, spark, table
    ):
        schema = read_silver(spark, table).schema
        initial_mtimes = get_file_mtimes(table)
        target_bytes = (
            sum(
                Path(table, name).stat().st_size
                for name in initial_mtimes
                if str(day(1)) in name
            )
            // 2
            + 1
        )
        single_file_stats, multi_file_stats = sorted(
            compact_silver(spark, table, target_bytes).collect()
        )
        assert (
            single_file_stats.files_before,
            single_file_stats.files_after,
            multi_file_stats.files_before,
        ) == (1, 1, 6) and multi_file_stats.files_after <= 2
        assert len(initial_mtimes.items() & get_file_mtimes(table).items()) == 1

        compact_silver(spark, table)
        compacted_mtimes = get_file_mtimes(table)
        compact_silver(spark, table)
        assert len(compacted_mtimes) == 2 and get_file_mtimes(table) == compacted_mtimes
        assert (
            _read_candidate_names(spark, table),
            read_silver(spark, table).schema,
        ) == (self.NAMES, schema)

    def test_uses_one_task_per_output_file_without_shuffle(
        self, spark, table, monkeypatch
    ):
        _create_expenses_df(spark, [(2022, 0, "late", "1")]).write.partitionBy(
            *DELIVERY_KEY
        ).parquet(table, "append")
        original_overwrite = merging.overwrite_partitions
        writes = []

        def spy_overwrite(df, *args, **kwargs):
            writes.append(
                ("Exchange" in physical_plan(df), df.rdd.glom().map(len).collect())
            )
            original_overwrite(df, *args, **kwargs)

        monkeypatch.setattr(merging, "overwrite_partitions", spy_overwrite)
        compact_silver(spark, table)
        assert [(is_shuffled, sorted(sizes)) for is_shuffled, sizes in writes] == [
            (False, [2, 60])
        ]
        assert _read_candidate_names(spark, table) == [*self.NAMES, "late"]

    def test_partition_twice_the_target_size_produces_two_files(self, spark, table):
        target_bytes = (
            sum(
                path.stat().st_size
                for path in Path(table).glob(f"ano=*/*={day(1)}/*.parquet")
            )
            // 2
            + 1
        )
        assert [
            row.files_after
            for row in sorted(compact_silver(spark, table, target_bytes).collect())
        ] == [1, 2]

    def test_recovers_from_interruption_between_delete_and_write(
        self, spark, table, monkeypatch
    ):
        def interrupted_overwrite(*args, **kwargs):
            for path in Path(table).glob(f"ano=*/*={day(1)}/*.parquet"):
                path.unlink()
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(merging, "overwrite_partitions", interrupted_overwrite)
            compact_silver(spark, table)
        compact_silver(spark, table)
        assert _read_candidate_names(spark, table) == self.NAMES


class TestReview:
    COLUMNS = ["sq_candidato", "sg_uf", "nm_candidato", TOTAL_SPENDING]
    FIRST = [
        ("same", "01", "ANA", None),
        ("gone", "AC", "RUI", 1),
        (None, "SP", "EVA", 1),
    ]
    SECOND = [
        ("same", "01", "ANA", None),
        ("new", None, "IVO", 2),
        (None, "RJ", "Eva", 1),
    ]

    def test_computes_diff_before_replacing_year(self, spark, lake):
        def review(diff_df):
            assert_rows(read_gold(spark, lake.gold).select(*self.COLUMNS), self.FIRST)

        assert (
            replace_after_review(
                make_campaigns_df(spark, self.COLUMNS, self.FIRST), lake.gold, [2022]
            ).count()
            == 3
        )
        result_df = replace_after_review(
            make_campaigns_df(spark, self.COLUMNS, self.SECOND),
            lake.gold,
            [2022],
            review,
        )
        expected = [
            ("gone", "removed", None, "AC", None),
            ("new", "added", None, None, Decimal(2)),
        ]
        expected.append((None, "changed", "nm_candidato,sg_uf", "SP", Decimal(1)))
        diff_columns = [
            "sq_candidato",
            "change",
            "changed_columns",
            "old_sg_uf",
            f"new_{TOTAL_SPENDING}",
        ]
        assert_rows(result_df.select(*diff_columns), expected)
        assert_rows(read_gold(spark, lake.gold).select(*self.COLUMNS), self.SECOND)

    def test_rejected_version_is_not_published(self, spark, lake):
        def reject(diff_df):
            raise QualityError(f"{diff_df.count()} rows differ")

        replace_after_review(
            make_campaigns_df(spark, self.COLUMNS, self.FIRST), lake.gold, [2022]
        )
        published_mtimes = get_file_mtimes(lake.gold)
        with pytest.raises(QualityError, match="3 rows"):
            replace_after_review(
                make_campaigns_df(spark, self.COLUMNS, []), lake.gold, [2022], reject
            )
        assert get_file_mtimes(lake.gold) == published_mtimes

    def test_column_missing_from_one_version_is_treated_as_null(self, spark):
        version_df = make_campaigns_df(spark, self.COLUMNS, self.FIRST)
        diff_df = compare_versions(version_df, version_df.drop(TOTAL_SPENDING)).select(
            "sq_candidato", "changed_columns"
        )
        assert_rows(diff_df, [("gone", TOTAL_SPENDING), (None, TOTAL_SPENDING)])
