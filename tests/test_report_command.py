"""Tests that each CLI report run on silver and gold matches its query run on the raw tables."""

import sys

from tallylake.cli import report
from tallylake.crosscheck import get_sql_path, load_query_sql
from tallylake.domains import ALL_DOMAINS
from tallylake.plans.gold import publish_gold
from tallylake.plans.inputs import read_raw_tables
from tallylake.plans.silver import clean_tables, store_silver_unchecked
from tallylake.runtime.actions import run_concurrently
from tests.support import assert_matches_sql, sample_data_dir


def test_reports_run_on_silver_and_gold(spark, lake, tmp_path, subtests):
    data_dir = sample_data_dir("sf0.001")
    store_silver_unchecked(
        clean_tables(read_raw_tables(spark, data_dir, ALL_DOMAINS)), lake.silver
    )
    publish_gold(spark, lake.silver, lake.gold)

    def run_report(name: str) -> int:
        bucket_args = [f"--silver_bucket={lake.silver}", f"--gold_bucket={lake.gold}"]
        return report.main(
            [f"--report={name}", f"--output={tmp_path / name}", *bucket_args]
        )

    for name, exit_code in zip(
        report.REPORTS, run_concurrently(spark, run_report, report.REPORTS)
    ):
        with subtests.test(name):
            assert exit_code == 0
            output_df = spark.read.parquet(str(tmp_path / name))
            query = getattr(sys.modules[report.REPORTS[name][0].__module__], name)
            if get_sql_path(query).exists():
                assert_matches_sql(output_df, data_dir, load_query_sql(query))
            else:
                assert not output_df.isEmpty()
