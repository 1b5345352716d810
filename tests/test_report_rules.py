"""Tests for tie-breaking, null handling and boundaries in breakdowns and audits, using hand-checkable data."""

from decimal import Decimal

from tallylake.audits import deliveries, digits, raw_values, totals
from tallylake.domains import (
    ALLIANCES,
    ASSETS,
    CANDIDATES,
    EXPENSES,
    RECEIPTS,
    SEATS,
    VOTES,
)
from tallylake.reports import (
    breakdowns,
    compliance,
    contests,
    funding,
    returns,
    spending,
    suppliers,
    voting,
    wealth,
)
from tallylake.reports.measures import (
    COST_PER_VOTE,
    TOTAL_ASSETS,
    TOTAL_SPENDING,
    TOTAL_VOTES,
)
from tests.support import (
    DEFAULT_CONTEST,
    assert_rows,
    make_campaigns_df,
    make_clean_df,
    day,
    make_raw_df,
)

_EXPENSE_AMOUNT_COLUMN = "vr_despesa_contratada"


def test_profile_assigns_each_raw_value_to_one_category(spark):
    values = [None, "#NE", "#NE#", "1.234,56", "", "-1", "-3,0", "-2", "1e30"]
    profile = raw_values.profile_columns(
        make_raw_df(spark, EXPENSES, _EXPENSE_AMOUNT_COLUMN, zip(values)).select(
            "ano", _EXPENSE_AMOUNT_COLUMN
        )
    )
    assert_rows(
        profile, [(2022, _EXPENSE_AMOUNT_COLUMN, 9, 1, 1, 3, 2, 2, len("1.234,56"))]
    )


def test_reconcile_assigns_fact_rows_to_first_matching_category(spark):
    rows = [
        ("0", "1", "5"),
        ("0", None, "1"),
        (None, "2", "2"),
        (None, "1", "4"),
        ("9", "1", "8"),
    ]
    votes = make_clean_df(spark, VOTES, "sq_candidato nr_turno qt_votos_nominais", rows)
    empty_facts = [
        make_clean_df(spark, domain, "", []) for domain in (ASSETS, EXPENSES)
    ]
    actual = totals.reconcile(
        make_campaigns_df(spark, [TOTAL_VOTES], [[3]]), *empty_facts, votes
    ).drop("ano", "dominio")
    excluded = [("other_round", 2, 1, 3), ("null_key", 1, 0, 4), ("orphan", 1, 1, 8)]
    assert_rows(
        actual, [("counted", 1, 1, 5, 3, 2), *((*row, None, None) for row in excluded)]
    )


def test_duplicate_detection_ignores_ingestion_date_and_compares_raw_values(spark):
    rows = [("1", "2,5", day(offset)) for offset in (0, 0, 9)] + [
        ("1", "2,50", day(0)),
        *[("1", None, day(0))] * 2,
    ]
    duplicates = totals.measure_duplicates(
        make_raw_df(
            spark,
            EXPENSES,
            f"sq_candidato {_EXPENSE_AMOUNT_COLUMN} ingestion_date",
            rows,
        ),
        _EXPENSE_AMOUNT_COLUMN,
    )
    assert_rows(duplicates, [(2022, "1", 2, 3, 3, 5)])


def test_null_state_group_is_distinct_from_subtotal(spark):
    columns = ["sg_uf", TOTAL_SPENDING, TOTAL_VOTES, COST_PER_VOTE]
    rows = [(None, 8, 8, 1), ("SP", 8, 2, 4), ("SP", 4, 0, None)]
    place_totals = breakdowns.totals_by_place(make_campaigns_df(spark, columns, rows))
    actual = place_totals.where("level IN ('state', 'year')").select(
        "level", "sg_uf", "pooled_cost", "median_cost"
    )
    assert_rows(
        actual,
        [
            ("state", None, 1.0, 1.0),
            ("state", "SP", 6.0, 4.0),
            ("year", None, 2.0, 2.5),
        ],
    )


def test_previous_vote_share_is_null_when_party_skipped_election(spark):
    rows = [
        (2014, "A", 1),
        (2014, "B", 3),
        (2018, "B", 0),
        (2022, "A", 1),
        (2022, "B", 1),
    ]
    parties = breakdowns.compare_parties(
        make_campaigns_df(spark, ["ano", "sg_partido", TOTAL_VOTES], rows)
    )
    actual = parties.where("ano > 2014").select(
        "ano", "sg_partido", "vote_share", "previous_vote_share"
    )
    assert_rows(
        actual,
        [(2018, "B", None, 0.75), (2022, "A", 0.5, None), (2022, "B", 0.5, None)],
    )


def test_null_gender_forms_group_and_median_ignores_null_assets(spark):
    campaigns = make_campaigns_df(
        spark, ["ds_genero", TOTAL_ASSETS], [("F", 1), ("F", 2), ("F", None), (None, 9)]
    )
    cube = breakdowns.totals_by_gender_and_race(campaigns).where(
        "level IN ('gender', 'all')"
    )
    expected = [
        ("gender", "F", 0.75, 1.5),
        ("gender", None, 0.25, 9.0),
        ("all", None, 1.0, 2.0),
    ]
    assert_rows(
        cube.select("level", "ds_genero", "candidate_share", "median_assets"), expected
    )


def test_party_in_two_alliances_counts_once_under_min_alliance_id(spark):
    rows = [
        ("SP", "A", "20"),
        ("SP", "A", "110"),
        ("SP", "A", "110"),
        ("SP", "B", "20"),
    ]
    alliances = make_clean_df(spark, ALLIANCES, "sg_uf sg_partido sq_coligacao", rows)
    campaigns = make_campaigns_df(
        spark, ["sg_partido", TOTAL_SPENDING], [("A", 1), ("B", 2), ("C", 4), (None, 8)]
    )
    actual = breakdowns.totals_by_alliance(campaigns, alliances).select(
        "sq_coligacao", "spending"
    )
    assert_rows(actual, [("110", 1), ("20", 2), (None, 12)])


def test_repeated_seat_counts_are_not_summed(spark):
    seat_counts = [("SP", "2"), ("SP", "4"), ("AC", "1"), ("RJ", "0")]
    seat_rows = [
        (state, DEFAULT_CONTEST["ds_cargo"], count) for state, count in seat_counts
    ]
    campaigns = make_campaigns_df(
        spark, ["sg_uf", TOTAL_SPENDING], [("SP", 6), ("SP", None), ("RJ", 1)]
    )
    seat_metrics = contests.relate_to_seats(
        campaigns, make_clean_df(spark, SEATS, "sg_uf ds_cargo qt_vaga", seat_rows)
    )
    actual = seat_metrics.select(
        "sg_uf", "seats", "candidates_per_seat", "spending_per_seat"
    )
    assert_rows(
        actual, [("SP", 4, 0.5, 1.5), ("AC", 1, 0.0, 0.0), ("RJ", None, None, None)]
    )


def test_equal_spending_shares_a_decile(spark):
    campaigns = make_campaigns_df(
        spark, [TOTAL_SPENDING, TOTAL_VOTES], [(5, 1), (5, 1), (5, 1), (8, 4), (0, 9)]
    )
    outcomes = [
        (str(key), "ELEITO" if key % 3 == 0 else "NÃO ELEITO") for key in range(5)
    ]
    candidates = make_clean_df(
        spark, CANDIDATES, "sq_candidato ds_sit_tot_turno", outcomes
    )
    deciles = returns.return_by_decile(campaigns, candidates)
    actual = deciles.select("decile", "candidates", "votes_per_thousand", "elected")
    assert_rows(actual, [(1, 3, 200.0, 1), (8, 1, 500.0, 1)])


def test_wealth_growth_handles_election_gaps_zero_baseline_and_ambiguous_names(spark):
    rows = [(2014, "Ana", 100), (2022, "ANA", 150), (2018, "RUI", 0), (2022, "RUI", 5)]
    rows += [(2018, "EVA", 1), (2018, "EVA", 2), (2022, "EVA", 3)]
    birth_dates = [(row[0], str(key), "01/02/1970") for key, row in enumerate(rows)]
    candidates = make_clean_df(
        spark, CANDIDATES, "ano sq_candidato dt_nascimento", birth_dates
    )
    growth = wealth.follow_wealth(
        make_campaigns_df(spark, ["ano", "nm_candidato", TOTAL_ASSETS], rows),
        candidates,
    )
    assert_rows(
        growth.select("sq_candidato", "previous_ano", "growth"),
        [("1", 2014, 0.5), ("3", 2018, None)],
    )


def test_decimal_overflow_preserves_asset_order_and_shares(spark):
    rows = [("1", "CASA", "1e25"), ("1", "TERRENO", "1e30"), ("1", "CARRO", "1e20")]
    assets_by_type = wealth.split_by_kind(
        make_clean_df(
            spark, ASSETS, "sq_candidato ds_tipo_bem_candidato vr_bem_candidato", rows
        )
    )
    total = 1e30 + 1e25 + 1e20
    expected = [
        ("CASA", None, 1e25 / total, False),
        ("TERRENO", None, 1e30 / total, True),
    ]
    assert_rows(
        assets_by_type.drop("ano", "sq_candidato", "entries"),
        [*expected, ("CARRO", 10**20, 1e20 / total, False)],
    )


def test_breach_requires_exceeding_limit_and_breach_date_ignores_undated_expenses(
    spark,
):
    limits = [(key, "10") for key in ("at", "above", "undated", "huge")] + [
        ("at", "5"),
        ("free", "0"),
    ]
    expenses = [
        ("at", "10", "02/10/2022"),
        ("above", "10", "02/10/2022"),
        ("above", "0,01", "03/10/2022"),
    ]
    expenses += [("undated", "6", None), ("undated", "6", "02/10/2022")]
    expenses += [("free", "1", None), ("huge", "1e30", "02/10/2022")]
    breaches = spending.find_breaches(
        make_clean_df(
            spark,
            EXPENSES,
            f"sq_candidato {_EXPENSE_AMOUNT_COLUMN} dt_despesa",
            expenses,
        ),
        make_clean_df(
            spark, CANDIDATES, "sq_candidato vr_despesa_max_campanha", limits
        ),
    )
    expected = [
        ("above", Decimal("0.01"), day(1)),
        ("undated", 2, None),
        ("huge", None, day(0)),
    ]
    assert_rows(breaches.select("sq_candidato", "excess", "crossed_on"), expected)


def test_public_funds_denominator_includes_unknown_gender(spark):
    candidates = make_campaigns_df(
        spark, ["ds_genero", "ds_cor_raca"], [("FEMININO", "BRANCA"), (None, "PARDA")]
    )
    rows = [
        ("0", "FUNDO ESPECIAL", "1"),
        ("1", "FUNDO PARTIDARIO", "3"),
        ("1", None, "4"),
    ]
    rows.append(("unregistered", "FUNDO ESPECIAL", "9"))
    receipts = make_clean_df(
        spark, RECEIPTS, "sq_candidato ds_fonte_receita vr_receita", rows
    )
    assert_rows(
        funding.share_public_funds(receipts, candidates),
        [(2022, None, 8, 4, 0.5, 0.25, 0.75)],
    )


def test_supplier_ties_and_name_variants_resolve_to_min_value(spark):
    rows = [("20", "B", "1", "4"), ("110", "Z", "1", "2"), ("110", "Y", None, "2")]
    rows += [("110", "Z", "2", "-2"), ("3", "C", "1", "2")]
    expenses = make_clean_df(
        spark,
        EXPENSES,
        f"nr_cpf_cnpj_fornecedor nm_fornecedor sq_candidato {_EXPENSE_AMOUNT_COLUMN}",
        rows,
    )
    top_suppliers = suppliers.rank_suppliers(expenses, places=2).drop(
        "ano", "ds_origem_despesa"
    )
    assert_rows(top_suppliers, [(1, "110", "Y", 4, 1, 0.4), (2, "20", "B", 4, 1, 0.4)])


def test_first_round_shares_include_eliminated_candidates(spark):
    rows = [("a", "SP", "1", "2"), ("b", "SP", "1", "6"), ("a", "SP", "2", "5")]
    rows += [("a", "SP", "2", "-3"), ("a", "AC", "1", "1")]
    votes = make_clean_df(
        spark, VOTES, "sq_candidato sg_uf nr_turno qt_votos_nominais", rows
    ).fillna({"ds_cargo": "X"})
    expected = [("a", "SP", 2, 5, 0.25, 1.0, 0.75), ("a", "AC", 1, 0, 1.0, None, None)]
    assert_rows(voting.compare_rounds(votes).drop("ano", "ds_cargo"), expected)


def test_completeness_is_computed_per_election(spark):
    rows = [
        (2022, day(0)),
        (2022, day(7)),
        (2022, day(7)),
        (2022, day(7)),
        (2018, day(7)),
    ]
    completeness = deliveries.compute_cumulative_completeness(
        {VOTES: make_raw_df(spark, VOTES, "ano ingestion_date", rows)}
    )
    actual = completeness.select(
        "ano", "days_after_first", "rows_so_far", "share_so_far"
    )
    assert_rows(actual, [(2022, 0, 1, 0.25), (2022, 7, 4, 1.0), (2018, 0, 1, 1.0)])


def test_matching_section_results_are_not_conflicts(spark):
    rows = [("same", "5", "5"), ("same", "5", None), ("differs", "5", "5")]
    rows += [("differs", "7", "7"), ("invalid", "5", "6")]
    votes = make_clean_df(
        spark, VOTES, "nr_secao qt_votos_nominais qt_votos_nominais_validos", rows
    )
    conflicts = totals.find_conflicting_results(
        votes.fillna("1").fillna({"nr_turno": 1})
    )
    actual = conflicts.select("nr_secao", "surplus_votes", "impossible_reports")
    assert_rows(actual, [("differs", 5, 0), ("invalid", 0, 1)])


def test_first_digit_counts_exclude_amounts_below_ten(spark):
    expenses = make_clean_df(
        spark,
        EXPENSES,
        _EXPENSE_AMOUNT_COLUMN,
        zip(["9,99", "10", "019", "-500", None, "250", "7e30"]),
    )
    actual = digits.compare_first_digits(expenses).select("digit", "expenses", "share")
    assert_rows(
        actual,
        [
            (digit, count, count / 4)
            for digit, count in enumerate([2, 1, 0, 0, 0, 0, 1, 0, 0], start=1)
        ],
    )


def test_donor_dependence_breaks_ties_by_min_id_and_excludes_party_funds(spark):
    donations = [("20", "4"), ("110", "3"), ("110", "1"), ("3", "2"), (None, "50")]
    rows = [("1", "PESSOA FISICA", *donation) for donation in donations] + [
        ("1", "PARTIDO", "7", "90")
    ]
    receipts = make_clean_df(
        spark,
        RECEIPTS,
        "sq_candidato ds_origem_receita nr_cpf_cnpj_doador vr_receita",
        rows,
    )
    assert_rows(
        funding.measure_donor_dependence(receipts),
        [(2022, "1", 3, 10, "110", 0.4, 100 / 36)],
    )


def test_self_funding_is_flagged_only_when_it_exceeds_known_assets(spark):
    campaigns = make_campaigns_df(spark, [TOTAL_ASSETS], [[5], [5], [None], [-5]])
    rows = [
        (str(key), "RECURSOS PROPRIOS", amount)
        for key, amount in enumerate(["5,004", "5,01", "9", "0"])
    ]
    receipts = make_clean_df(
        spark, RECEIPTS, "sq_candidato ds_origem_receita vr_receita", rows
    )
    actual = compliance.find_unexplained_self_funding(campaigns, receipts).select(
        "sq_candidato", "excess"
    )
    assert_rows(actual, [("1", Decimal("0.01"))])
