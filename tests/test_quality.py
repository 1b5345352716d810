"""Tests for key validation, data quality rules and the audits that use them."""

import pytest
from pyspark.sql import functions as F

from tallylake.audits.deliveries import enforce_delivery
from tallylake.audits.raw_values import split_expenses
from tallylake.domains import EXPENSES, RECEIPTS, VOTES
from tallylake.errors import MissingDataError, QualityError
from tallylake.operators.quality import Rule, check_keys, check_rules, enforce_rules
from tallylake.plans.silver import clean_tables, store_silver_unchecked
from tallylake.runtime.actions import create_local_df
from tallylake.sources.lake import read_with_merged_schema, table_path
from tests.support import assert_rows, make_clean_df, day, make_raw_df


@pytest.mark.parametrize(
    ("column", "filled", "nulls", "expected"),
    [
        ("sq_candidato", 0, 0, ("sq_candidato", 0, 0, "empty")),
        ("sq_candidato", 19, 1, ("sq_candidato", 20, 1, "passed")),
        ("sq_candidato", 18, 1, ("sq_candidato", 19, 1, "null_keys")),
        ("nm_candidato", 18, 1, ("nm_candidato", 19, 1, "null_keys")),
        ("sg_uf", 0, 3, (None, 3, None, "no_key")),
    ],
)
def test_key_check_allows_up_to_five_percent_nulls(
    spark, column, filled, nulls, expected
):
    df = create_local_df(spark, [["1"]] * filled + [[None]] * nulls, f"{column} string")
    assert_rows(check_keys(df), [expected])


def test_key_check_prefers_id_over_name(spark):
    assert (
        check_keys(make_clean_df(spark, VOTES, "sq_candidato", [["1"]])).first().verdict
        == "passed"
    )


def test_reports_all_rule_violations_before_failing(spark):
    rows = [("ANA", "-2,5"), ("", "-1"), ("RUI", "-3"), (None, "-0,00"), ("BIA", "-9")]
    report = check_rules(
        make_clean_df(spark, EXPENSES, "nm_candidato vr_despesa_contratada", rows)
    )
    assert_rows(
        report,
        [
            ("non_negative", "vr_despesa_contratada", 5, 2, False),
            ("not_null", "nm_candidato", 5, 1, False),
        ],
    )
    with pytest.raises(
        QualityError, match="not_null in 1 of 5 rows.*non_negative in 2 of 5 rows"
    ):
        enforce_rules(report)


def test_table_without_applicable_rules_passes(spark):
    report = check_rules(spark.range(3))
    assert report.isEmpty()
    enforce_rules(report)


def test_custom_rules_replace_default_rules(spark):
    report = check_rules(spark.range(5), rules=[Rule("small", "id", F.col("id") > 2)])
    assert_rows(report, [("small", "id", 5, 2, False)])


def test_delivery_check_filters_by_ingestion_date_and_fails_on_missing_data(
    spark, lake
):
    expenses = [("ANA", "5", day(0)), ("ANA", "-5", day(1))]
    raw_tables = {
        EXPENSES: make_raw_df(
            spark,
            EXPENSES,
            "nm_candidato vr_despesa_contratada ingestion_date",
            expenses,
        ),
        VOTES: make_raw_df(
            spark, VOTES, "nm_candidato ingestion_date", [(None, day(1))]
        ),
        RECEIPTS: make_raw_df(spark, RECEIPTS, "nm_candidato", [["ANA"]]).drop(
            "ingestion_date"
        ),
    }
    store_silver_unchecked(clean_tables(raw_tables), lake.silver)

    enforce_delivery(spark, lake.silver, day(0))
    with pytest.raises(
        QualityError, match=f"{EXPENSES}.*non_negative.*{VOTES}.*not_null"
    ):
        enforce_delivery(spark, lake.silver, day(1))
    with pytest.raises(MissingDataError):
        enforce_delivery(spark, lake.silver, day(2))
    with pytest.raises(MissingDataError, match=VOTES):
        enforce_delivery(spark, lake.silver, day(0), [EXPENSES, VOTES])


def test_expenses_route_to_silver_or_quarantine_and_valid_rerun_clears_quarantine(
    spark, lake, tmp_path
):
    columns = "sq_candidato nm_candidato vr_despesa_contratada"
    quarantine_path = str(tmp_path / "quarantine")
    rows = [
        ("1", " ANA", "5,5"),
        ("1", "ANA", "-1"),
        ("#NE", None, "-2"),
        ("2", "RUI", "1.234,56"),
    ]
    rejected_df = split_expenses(
        make_raw_df(spark, EXPENSES, columns, rows), lake.silver, quarantine_path
    )
    assert_rows(
        rejected_df.select(*columns.split(), "reasons"),
        [
            (*rows[2], "null_key,null_name,negative_amount"),
            (*rows[3], "malformed_amount"),
        ],
    )
    silver_df = read_with_merged_schema(spark, table_path(lake.silver, EXPENSES))
    assert_rows(
        silver_df.select(*columns.split()), [("1", "ANA", 5.5), ("1", "ANA", None)]
    )

    assert split_expenses(
        make_raw_df(spark, EXPENSES, columns, rows[:2]), lake.silver, quarantine_path
    ).isEmpty()
