"""Tests for the wide table: row filtering, aggregation and handling of missing inputs."""

from decimal import Decimal

import pytest

from tallylake.domains import ASSETS, CANDIDATES, EXPENSES, MONEY_PREFIX, VOTES
from tallylake.errors import MissingDataError
from tallylake.functions.amounts import cost_per_vote
from tallylake.operators.wide import (
    EXPENSES_FACT,
    VOTES_FACT,
    Fact,
    WideSpec,
    build_wide,
    name_match_column,
)
from tallylake.reports.measures import (
    COST_PER_VOTE,
    TOTAL_ASSETS,
    TOTAL_SPENDING,
    TOTAL_VOTES,
)
from tallylake.runtime.actions import create_local_df
from tests.support import assert_rows, make_clean_df


def _create_input_tables(spark, keys=("1",), assets=(), expenses=(), votes=()):
    return {
        CANDIDATES: make_clean_df(
            spark, CANDIDATES, "sq_candidato", [[key] for key in keys]
        ),
        ASSETS: make_clean_df(spark, ASSETS, "sq_candidato vr_bem_candidato", assets),
        EXPENSES: make_clean_df(
            spark, EXPENSES, "sq_candidato vr_despesa_contratada", expenses
        ),
        VOTES: make_clean_df(
            spark, VOTES, "sq_candidato nr_turno qt_votos_nominais", votes
        ),
    }


def test_aggregates_only_first_round_facts_for_registered_candidates(spark):
    tables = _create_input_tables(
        spark,
        keys=["1", "1", "2", None, "#NE"],
        expenses=[
            ("1", "100"),
            ("1", "100"),
            ("1", "-50"),
            ("2", None),
            ("9", "7"),
            (None, "7"),
        ],
        votes=[
            ("1", "1", "6"),
            ("1", "01", "4"),
            ("1", "2", "99"),
            ("1", None, "99"),
            (None, "1", "5"),
        ],
    )
    wide_df = build_wide(tables).select(
        "sq_candidato", TOTAL_ASSETS, TOTAL_SPENDING, TOTAL_VOTES, COST_PER_VOTE
    )
    assert_rows(
        wide_df, [("1", 0, 150, 10, 15), ("2", 0, 0, 0, None), (None, 0, 0, 0, None)]
    )


def test_amounts_are_rounded_only_after_they_are_summed(spark):
    assert build_wide(
        _create_input_tables(spark, assets=[("1", "0,0025")] * 2)
    ).first()[TOTAL_ASSETS] == Decimal("0.01")


def test_totals_are_null_on_overflow(spark):
    tables = _create_input_tables(
        spark,
        assets=[("1", "9999999999999,995")],
        expenses=[("1", "1e30"), ("1", "5")],
        votes=[("1", "1", str(2**63 - 1)), ("1", "1", "1")],
    )
    assert_rows(
        build_wide(tables).select(
            TOTAL_ASSETS, TOTAL_SPENDING, TOTAL_VOTES, COST_PER_VOTE
        ),
        [[None] * 4],
    )


def test_candidate_deduplication_keeps_first_row_in_sort_order(spark):
    rows = [
        ("1", "B", "AC"),
        ("1", "A", "SP"),
        ("2", "A", "AC"),
        ("2", None, "SP"),
        ("3", "A", ""),
    ]
    wide_df = build_wide(
        {
            CANDIDATES: make_clean_df(
                spark, CANDIDATES, "sq_candidato nm_candidato sg_uf", rows
            )
        }
    )
    assert_rows(
        wide_df.select("sq_candidato", "nm_candidato", "sg_uf"),
        [rows[1], rows[3], ("3", "A", None)],
    )


def test_cost_per_vote_is_the_exact_quotient_rounded_half_up(spark):
    cases = [
        ("2.01", 2, "1.01", "1.01"),
        ("-2.01", 2, "-1.01", "-1.01"),
        ("5000000000.00", 10**12 + 1, "0.00", "0.00"),
        ("100000000.00", 1, None, None),
        ("50.00", 0, None, "50.00"),
        ("50.00", -2, "-25.00", "50.00"),
        ("50.00", None, None, None),
    ]
    df = create_local_df(
        spark,
        [(Decimal(case[0]), case[1]) for case in cases],
        "spent decimal(15,2), votes bigint",
    )
    cost_columns = (
        cost_per_vote("spent", "votes", clamp_votes).cast("string")
        for clamp_votes in (False, True)
    )
    assert_rows(df.select(df.spent.cast("string"), "votes", *cost_columns), cases)


def test_missing_or_invalid_fact_tables_are_skipped_with_warning(spark, caplog):
    tables = _create_input_tables(spark)
    wide_df = build_wide(
        {**tables, ASSETS: tables[ASSETS].drop("vr_bem_candidato"), VOTES: None}
    )
    assert [
        name for name in wide_df.columns if name.startswith(("total_", "custo_"))
    ] == [TOTAL_SPENDING]
    assert ASSETS in caplog.text and VOTES in caplog.text


def test_candidates_table_is_required(spark):
    with pytest.raises(MissingDataError):
        build_wide({**_create_input_tables(spark), CANDIDATES: None})


def test_rejects_facts_with_duplicate_total_column(spark):
    tables = _create_input_tables(spark)
    with pytest.raises(ValueError, match=TOTAL_SPENDING):
        build_wide(
            {**tables, "copy": tables[EXPENSES]},
            WideSpec((EXPENSES_FACT, Fact("copy", MONEY_PREFIX))),
        )


def test_sums_all_votes_when_round_column_is_missing(spark):
    tables = _create_input_tables(spark, votes=[("1", "1", "6"), ("1", "2", "4")])
    assert (
        build_wide({**tables, VOTES: tables[VOTES].drop("nr_turno")}).first()[
            TOTAL_VOTES
        ]
        == 10
    )


def test_fact_without_ids_is_joined_by_name_unless_ambiguous(spark):
    candidates = [
        ("1", "ANA"),
        ("2", "RUI"),
        ("3", "RUI"),
        ("4", "BIA"),
        ("5", None),
        ("6", None),
    ]
    votes = [
        (" ANA ", "1", "6"),
        ("ana", "1", "9"),
        ("RUI", "1", "4"),
        ("BIA", "2", "9"),
        (None, "1", "9"),
    ]
    tables = {
        CANDIDATES: make_clean_df(
            spark, CANDIDATES, "sq_candidato nm_candidato", candidates
        ),
        VOTES: make_clean_df(
            spark, VOTES, "nm_candidato nr_turno qt_votos_nominais", votes
        ).drop("sq_candidato"),
    }
    expected = [("1", "matched", 6), ("2", "ambiguous", None), ("3", "ambiguous", None)]
    expected += [(key, "unmatched", 0) for key in "456"]
    assert_rows(
        build_wide(tables).select(
            "sq_candidato", name_match_column(VOTES_FACT), TOTAL_VOTES
        ),
        expected,
    )
