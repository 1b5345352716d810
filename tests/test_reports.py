"""Tests for boundaries, ties and overflow in reports, using hand-checkable data."""

import datetime
from decimal import Decimal

import pytest

from tallylake.domains import EXPENSES, RECEIPTS, SEATS, VOTES
from tallylake.models.regression import fit_vote_elasticities
from tallylake.reports import (
    compliance,
    contests,
    funding,
    returns,
    spending,
    suppliers,
    voting,
)
from tallylake.reports.measures import (
    COST_PER_VOTE,
    TOTAL_ASSETS,
    TOTAL_SPENDING,
    TOTAL_VOTES,
)
from tests.support import DEFAULT_CONTEST, assert_rows, make_campaigns_df, make_clean_df


def test_tied_costs_share_a_rank_and_are_all_included(spark):
    rows = [(cost, 1, cost) for cost in (1, 2, 2, 2, 3)] + [(0, 5, 0)]
    cheapest = contests.cheapest_campaigns(
        make_campaigns_df(spark, [TOTAL_SPENDING, TOTAL_VOTES, COST_PER_VOTE], rows)
    )
    expected = [("0", 1, 5, 2.0), *((key, 2, 5, 2.0) for key in "123")]
    assert_rows(
        cheapest.select("sq_candidato", "cost_rank", "eligible", "contest_cost"),
        expected,
    )


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [
        ([0, 0, 0, 8, -5, None], (4, 8, 0.75, 1.0, 1)),
        ([5] * 4, (4, 20, 0.0, 0.25, 2)),
        ([0], (1, 0, None, None, None)),
    ],
)
def test_inequality_for_concentrated_equal_and_zero_spending(spark, amounts, expected):
    campaigns = make_campaigns_df(
        spark, [TOTAL_SPENDING], [[amount] for amount in amounts]
    )
    assert_rows(
        contests.measure_inequality(campaigns).drop(*DEFAULT_CONTEST), [expected]
    )


def test_quotient_ties_favor_larger_party_and_seats_are_capped_at_list_size(spark):
    rows = [("SOLO", 900), ("A", 50), ("B", 60), ("B", 30), ("B", 10)]
    seats = make_clean_df(
        spark,
        SEATS,
        "sg_uf ds_cargo qt_vaga",
        [("SP", "DEPUTADO FEDERAL", count) for count in "233"],
    )
    allocation = contests.allocate_seats(
        make_campaigns_df(spark, ["sg_partido", TOTAL_VOTES], rows), seats
    )
    assert_rows(
        allocation.select("seat", "sg_partido", "votes"),
        [(1, "SOLO", 900), (2, "B", 60), (3, "B", 30)],
    )


def test_outliers_must_strictly_exceed_iqr_fence(spark):
    amounts = ["10"] * 4 + ["20"] * 5 + ["50", "50,01", "50,01"]
    outliers = spending.find_outliers(
        make_clean_df(
            spark, EXPENSES, "vr_despesa_contratada", [[amount] for amount in amounts]
        )
    )
    assert_rows(
        outliers.select("amount", "q1", "q3", "group_rows"),
        [(Decimal("50.01"), 10, 20, 12)] * 2,
    )


def test_trailing_week_window_uses_calendar_days(spark):
    rows = [
        ("1", "01/09/2022", "1"),
        ("1", "07/09/2022", "2"),
        ("1", "08/09/2022", "4"),
        ("1", "no date", "8"),
    ]
    daily_totals = funding.trace_fundraising(
        make_clean_df(spark, RECEIPTS, "sq_candidato dt_receita vr_receita", rows)
    )
    expected = [
        (datetime.date(2022, 9, day), *sums)
        for day, *sums in [(1, 1, 1), (7, 3, 3), (8, 6, 7)]
    ]
    assert_rows(
        daily_totals.select("dt_receita", "week_amount", "running_amount"), expected
    )


def test_expense_within_multiple_donation_windows_counts_once(spark):
    donations = [
        ("1", "x", day, "1") for day in ("01/08/2022", "02/08/2022", "02/08/2022")
    ]
    expenses = [
        ("31/07/2022", "1"),
        ("01/08/2022", "2"),
        ("01/09/2022", "4"),
        ("02/09/2022", "8"),
        (None, "16"),
    ]
    columns = "sq_candidato nr_cpf_cnpj_fornecedor dt_despesa vr_despesa_contratada"
    paid_donors = funding.find_paid_donors(
        make_clean_df(
            spark,
            RECEIPTS,
            "sq_candidato nr_cpf_cnpj_doador dt_receita vr_receita",
            donations,
        ),
        make_clean_df(
            spark, EXPENSES, columns, [("1", "x", *expense) for expense in expenses]
        ),
    )
    assert_rows(paid_donors, [(2022, "1", "x", 3, 3, 5, 31, 6)])


def test_campaign_similarity_thresholds_are_inclusive(spark):
    rows = [(key, f"common{i}") for key in ("20", "110", "3") for i in range(6)]
    rows += [
        (key, f"{key}-{i}")
        for key, unique_count in (("20", 7), ("110", 7), ("3", 8))
        for i in range(unique_count)
    ]
    pairs = suppliers.pair_campaigns(
        make_clean_df(spark, EXPENSES, "sq_candidato nr_cpf_cnpj_fornecedor", rows)
    )
    assert_rows(pairs, [(2022, "110", "20", 13, 13, 6, 0.3)])


def test_vote_overflow_does_not_change_municipality_winner(spark):
    max_long = str(2**63 - 1)
    counts = [
        ("big", "x", max_long),
        ("big", "x", max_long),
        ("big", "y", "1"),
        ("small", "x", "5"),
    ]
    rows = [("1", "A", *count) for count in counts]
    votes = make_clean_df(
        spark,
        VOTES,
        "nr_turno ds_cargo sq_candidato cd_municipio qt_votos_nominais",
        rows,
    )
    assert voting.lead_per_town(votes).where("cd_municipio = 'x'").first()[4:] == (
        "big",
        None,
        "small",
        5,
        None,
        None,
    )
    concentration = voting.measure_concentration(votes).select(
        "sq_candidato", "votes", "stronghold"
    )
    assert_rows(concentration, [("big", None, "x"), ("small", 5, "x")])


def test_regression_recovers_known_coefficients_and_returns_null_when_ill_posed(spark):
    rows = [
        ("exact", size**2, size % 3, 3 * size * (size % 3 + 1)) for size in range(1, 11)
    ]
    rows += [("few", *row[1:]) for row in rows[:9]]
    rows += [("collinear", size, size - 1, size % 4 + 1) for size in range(1, 11)]
    rows += [("constant", size, 7, size) for size in range(1, 11)]
    fits = fit_vote_elasticities(
        make_campaigns_df(
            spark, ["ds_cargo", TOTAL_SPENDING, TOTAL_ASSETS, TOTAL_VOTES], rows
        )
    )
    null_fits = [(name, None, None, None) for name in ("few", "collinear", "constant")]
    assert_rows(
        fits.drop("ano", "n", "intercept"), [("exact", 0.5, 1.0, 1.0), *null_fits]
    )


def test_zero_variance_is_detected_despite_rounding_in_partition_means(spark):
    rows = [
        (f"office {group}", size, size % 5, 7 + group)
        for group in range(20)
        for size in range(1, 90 + 7 * group)
    ]
    campaigns = make_campaigns_df(
        spark, ["ds_cargo", TOTAL_SPENDING, TOTAL_ASSETS, TOTAL_VOTES], rows
    ).repartition(7)
    assert fit_vote_elasticities(campaigns).dropna(subset="intercept").isEmpty()

    constant_assets_df = campaigns.withColumn(
        TOTAL_ASSETS, campaigns[TOTAL_VOTES] * Decimal("0.01")
    )
    correlations = returns.correlate_measures(constant_assets_df)
    assert correlations.dropna(how="all", subset=["pearson", "spearman"]).isEmpty()


def test_exactly_thirty_percent_meets_the_gender_quota(spark):
    gender_counts = {"MET": (3, 7), "SHORT": (2, 8), "ONLY": (1, 0)}
    rows = [("UNKNOWN", None)]
    for party, (women, men) in gender_counts.items():
        rows += [(party, "FEMININO")] * women + [(party, "MASCULINO")] * men
    actual = compliance.check_gender_quota(
        make_campaigns_df(spark, ["sg_partido", "ds_genero"], rows)
    )
    expected = [
        ("MET", True, 0),
        ("SHORT", False, 2),
        ("ONLY", False, 1),
        ("UNKNOWN", None, 0),
    ]
    assert_rows(actual.select("sg_partido", "compliant", "shortfall"), expected)


def test_front_candidacy_baseline_includes_only_rivals(spark):
    receipts = [
        (key, "FUNDO ESPECIAL", amount) for key, amount in [("0", "900"), ("1", "100")]
    ]
    flagged_df = compliance.find_front_candidacies(
        make_campaigns_df(spark, [TOTAL_VOTES], [[0], [60], [40]]),
        make_clean_df(
            spark, RECEIPTS, "sq_candidato ds_fonte_receita vr_receita", receipts
        ),
    )
    assert_rows(
        flagged_df.select("sq_candidato", "funds_per_vote", "rivals_funds_per_vote"),
        [("0", 900.0, 1.0)],
    )
