"""Compute a report, audit or model from silver and gold, and write it to a new folder."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallylake.audits import digits, totals
from tallylake.cli.common import add_layers, execute
from tallylake.domains import (
    ALLIANCES,
    ASSETS,
    CAMPAIGNS,
    CANDIDATES,
    EXPENSES,
    RECEIPTS,
    SEATS,
    VOTES,
)
from tallylake.models import anomalies, categories, elected, regression, styles
from tallylake.networks import identities, transfers
from tallylake.operators.cleaning import with_exact_money
from tallylake.plans.gold import read_gold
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
from tallylake.sources.lake import table_path
from tallylake.sources.silver import read_silver

# Maps each report name to (function, *input tables).
REPORTS = {
    "approx_distinct_donors": (funding.estimate_donors, RECEIPTS),
    "approx_expense_quantiles": (spending.estimate_percentiles, EXPENSES),
    "approx_frequent_suppliers": (suppliers.find_frequent_suppliers, EXPENSES),
    "asset_growth": (wealth.follow_wealth, CAMPAIGNS, CANDIDATES),
    "asset_mix": (wealth.split_by_kind, ASSETS),
    "audit_sample": (spending.draw_sample, EXPENSES),
    "campaign_anomaly_scores": (
        anomalies.score_campaigns,
        CANDIDATES,
        ASSETS,
        EXPENSES,
        VOTES,
        RECEIPTS,
    ),
    "candidate_key_conflicts": (totals.find_key_conflicts, CANDIDATES),
    "cheapest_per_contest": (contests.cheapest_campaigns, CAMPAIGNS),
    "coalition_totals": (breakdowns.totals_by_alliance, CAMPAIGNS, ALLIANCES),
    "cost_per_seat": (contests.relate_to_seats, CAMPAIGNS, SEATS),
    "cost_per_vote_rollup": (breakdowns.totals_by_place, CAMPAIGNS),
    "donor_dependence": (funding.measure_donor_dependence, RECEIPTS),
    "donor_supplier_overlap": (funding.find_paid_donors, RECEIPTS, EXPENSES),
    "elected_classifier": (elected.predict_election, CAMPAIGNS, CANDIDATES),
    "expense_category_classifier": (categories.predict_categories, EXPENSES),
    "expense_first_digits": (digits.compare_first_digits, EXPENSES),
    "expense_outliers": (spending.find_outliers, EXPENSES),
    "front_candidacies": (compliance.find_front_candidacies, CAMPAIGNS, RECEIPTS),
    "gender_quota_compliance": (compliance.check_gender_quota, CAMPAIGNS),
    "gender_race_cube": (breakdowns.totals_by_gender_and_race, CAMPAIGNS),
    "gold_reconciliation": (totals.reconcile, CAMPAIGNS, ASSETS, EXPENSES, VOTES),
    "link_persons": (identities.resolve_persons, CANDIDATES),
    "municipality_winners": (voting.lead_per_town, VOTES),
    "party_efficiency": (breakdowns.compare_parties, CAMPAIGNS),
    "party_money_trace": (transfers.trace_party_money, RECEIPTS, CANDIDATES),
    "public_funds_share": (funding.share_public_funds, RECEIPTS, CAMPAIGNS),
    "receipts_running_total": (funding.trace_fundraising, RECEIPTS),
    "recover_missing_keys": (identities.suggest_keys, EXPENSES, CAMPAIGNS),
    "return_by_spending_decile": (returns.return_by_decile, CAMPAIGNS, CANDIDATES),
    "runoff_swing": (voting.compare_rounds, VOTES),
    "seat_allocation": (contests.allocate_seats, CAMPAIGNS, SEATS),
    "section_result_conflicts": (totals.find_conflicting_results, VOTES),
    "self_funding_beyond_assets": (
        compliance.find_unexplained_self_funding,
        CAMPAIGNS,
        RECEIPTS,
    ),
    "shared_supplier_pairs": (suppliers.pair_campaigns, EXPENSES),
    "spending_inequality": (contests.measure_inequality, CAMPAIGNS),
    "spending_limit_breaches": (spending.find_breaches, EXPENSES, CANDIDATES),
    "spending_profile_clusters": (styles.cluster_campaigns, EXPENSES),
    "top_suppliers": (suppliers.rank_suppliers, EXPENSES),
    "transfer_influence": (transfers.rank_patrons, RECEIPTS, CANDIDATES),
    "transfer_rings": (transfers.find_rings, RECEIPTS, CANDIDATES),
    "vote_concentration": (voting.measure_concentration, VOTES),
    "votes_regression": (regression.fit_vote_elasticities, CAMPAIGNS),
    "wealth_spending_votes_correlation": (returns.correlate_measures, CAMPAIGNS),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a report. Fails if a required input table is missing or the output folder already exists."""
    parser = argparse.ArgumentParser(prog="tallylake-report", description=__doc__)
    parser.add_argument(
        "--report",
        required=True,
        choices=REPORTS,
        metavar="NAME",
        help="one of: %(choices)s",
    )
    parser.add_argument(
        "--output", required=True, help="folder to create for the result"
    )
    parser.add_argument(
        "--format",
        choices=("parquet", "csv", "json"),
        default="parquet",
        help="format of the result",
    )
    add_layers(parser, "silver", "gold")
    return execute(parser, _report, argv)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    def read(domain: str) -> DataFrame:
        if domain == CAMPAIGNS:
            return read_gold(spark, args.gold_bucket)
        return with_exact_money(
            read_silver(spark, table_path(args.silver_bucket, domain))
        )

    report_fn, *domains = REPORTS[args.report]
    report_fn(*map(read, domains)).write.save(args.output, args.format, header=True)


if __name__ == "__main__":
    sys.exit(main())
